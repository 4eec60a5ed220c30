"""Data for the dashboard's sales panels, computed for all saved filters at once."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number

from tillwise.functions.dates import format_month
from tillwise.functions.money import total
from tillwise.operators import measures, sales, series
from tillwise.operators.filtered_sales import (
    BASKET_COLUMNS,
    CELL_KEYS,
    LINE_COLUMNS,
    FilteredSales,
)
from tillwise.operators.filters import Selection, fill_missing_filters, match_filters
from tillwise.operators.frames import explode_structs, make_struct, union_all
from tillwise.operators.ranking import with_share_of_total, top_n_per_group
from tillwise.operators.reports import TOP_PRODUCTS, get_best_sellers
from tillwise.schemas import TOTAL
from tillwise.session import run_concurrently
from tillwise.store import Store
from tillwise.workspace import materialize, stage

DIMENSIONS = ("region", "category")


@dataclass(frozen=True)
class FilterSummary:
    """Aggregated sales per filter, at the three grains used by the panels.

    Attributes:
        kpis: The four KPIs for each filter that matches at least one line.
        cells: Totals per filter, month, region and category.
        products: Totals per filter, product name and category.
    """

    kpis: DataFrame
    cells: DataFrame
    products: DataFrame

    def per(self, dimension: str) -> DataFrame:
        """Aggregate by filter and one dimension: month, region or category."""
        return sales.sum_by(self.cells, ["filter_id", dimension])


def summarize_filters(store: Store, filters: DataFrame) -> FilterSummary:
    """Join the prefiltered store tables once and aggregate the result to all three grains."""
    return summarize_lines(
        stage(_prefilter_lines(store, filters)[LINE_COLUMNS]), store, filters
    )


def summarize_lines(
    lines: DataFrame, store: Store, filters: DataFrame
) -> FilterSummary:
    """Like `summarize_filters`, but for order lines that are already joined and staged."""
    matched = FilteredSales.of(lines[LINE_COLUMNS], filters)
    products = sales.aggregate_by_product_name(
        matched.product_totals(), store, ["filter_id"]
    )
    dfs = [matched.kpis(), matched.monthly_cells(), products]
    return FilterSummary(
        *run_concurrently(store.spark, *[partial(materialize, df) for df in dfs])
    )


def panels(summary: FilterSummary, n_products: int = TOP_PRODUCTS) -> DataFrame:
    """Return all five panels as ``(filter_id, panel, label, value)``."""

    def to_panel(
        name: str, df: DataFrame, label: Column, value: str = "net_amount"
    ) -> DataFrame:
        panel_df = df.select("filter_id", lit(name), label, value)
        return panel_df.toDF("filter_id", "panel", "label", "value")

    kpi_cards = explode_structs(
        make_struct(kpi=lit(name), figure=col(name).cast(TOTAL))
        for name in measures.KPIS
    )
    trend = series.fill_months(summary.per("month"), ["filter_id"])
    totals = sales.sum_by(summary.products, ["filter_id", "product_name"])
    top_n = top_n_per_group(
        totals, ["filter_id"], [desc("net_amount"), "product_name"], n_products
    )
    return union_all(
        [
            to_panel(
                "kpi", summary.kpis.select("filter_id", kpi_cards), col("kpi"), "figure"
            ),
            to_panel("trend", trend, format_month("month")),
            *[to_panel(name, summary.per(name), col(name)) for name in DIMENSIONS],
            to_panel("top_products", top_n, col("product_name")),
        ]
    )


def aggregate_daily_cells(store: Store) -> DataFrame:
    """Aggregate sales by day, region and category, which is enough to filter additive measures."""
    return sales.sum_by(sales.sales_wide(store), CELL_KEYS)


def filtered_kpis(store: Store, filters: DataFrame) -> DataFrame:
    """Return each filter's four KPIs as numbers and as text, with zeros if nothing matches."""
    baskets = sales.aggregate_category_baskets(
        Selection.covering(filters).narrow(store)
    )
    kpis = FilteredSales.of(stage(baskets[BASKET_COLUMNS]), filters).kpis()
    return measures.format_kpis(fill_missing_filters(kpis, filters))


def filtered_trend(store: Store, filters: DataFrame) -> DataFrame:
    """Return monthly revenue per filter, zero-filled between its first and last matching months."""
    monthly = series.monthly_revenue(_match_daily_cells(store, filters), ["filter_id"])
    return series.fill_months(monthly, ["filter_id"])


def filtered_revenue_shares(store: Store, filters: DataFrame) -> DataFrame:
    """Compute revenue, share and rank by region and by category for each filter."""
    keys = ["filter_id", "dimension"]
    totals = (
        _match_daily_cells(store, filters)
        .unpivot(["filter_id", "net_amount"], list(DIMENSIONS), "dimension", "label")
        .groupBy(*keys, "label")
        .agg(total("net_amount").alias("revenue"))
    )
    position = row_number().over(
        Window.partitionBy(*keys).orderBy(desc("revenue"), "label")
    )
    return with_share_of_total(totals, "revenue", keys).withColumn("position", position)


def filtered_top_products(
    store: Store, filters: DataFrame, n: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top ``n`` products by revenue for each filter."""
    lines = _prefilter_lines(store, filters).select(
        *CELL_KEYS, "product_id", "net_amount"
    )
    matched = FilteredSales.of(stage(lines), filters)
    products = sales.aggregate_by_product_name(
        matched.product_totals(), store, ["filter_id"]
    )
    top_n = get_best_sellers(
        products.withColumnRenamed("net_amount", "revenue"), "filter_id", n=n
    )
    return top_n.select("filter_id", "position", "product_name", "category", "revenue")


def _prefilter_lines(store: Store, filters: DataFrame) -> DataFrame:
    """Return lines that may match any filter. A sort-merge join co-locates each order's lines."""
    filtered_store = Selection.covering(filters).narrow(store)
    return sales.get_enriched_lines(filtered_store, order_join="merge")


def _match_daily_cells(store: Store, filters: DataFrame) -> DataFrame:
    return match_filters(
        aggregate_daily_cells(Selection.covering(filters).narrow(store)), filters
    )
