"""Data for every visual on the BI report's four pages, computed for each saved filter.

All visuals share a long-format schema: ``(filter_id, page, visual, series, label, measure, value)``.
Slicers propagate to a table only through the report's relationships. Sales are filtered by all
three slicers, segments only by customer region, and the forecast, a disconnected table, by none.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, format_string, last_day, lit, when

from tillwise.functions.columns import ColumnOrName, as_column
from tillwise.functions.dates import format_month
from tillwise.functions.money import safe_divide
from tillwise.operators import forecasts, measures, segment_reports, series
from tillwise.operators.dashboard import FilterSummary
from tillwise.operators.filters import (
    fill_missing_filters,
    match_filters,
    match_regions,
)
from tillwise.operators.frames import (
    join_lookup,
    explode_structs,
    make_struct,
    union_all,
)
from tillwise.operators.ranking import with_share_of_total
from tillwise.operators.reports import get_best_sellers
from tillwise.operators.segments import CHAMPIONS
from tillwise.workspace import materialize

# Display names for the summed columns in the report.
_MEASURE_ALIASES = {"net_amount": "total_revenue", "quantity": "units_sold"}


def build_overview_page(
    summary: FilterSummary, daily_cells: DataFrame, filters: DataFrame
) -> DataFrame:
    """Build the KPI cards, monthly revenue with month-over-month growth, and revenue by region."""
    months = series.fill_months(summary.per("month"), ["filter_id"])
    prior_revenue = _compute_prior_month_revenue(daily_cells, filters)
    trend = join_lookup(
        months, prior_revenue, ["filter_id", "month"], {"revenue": "prior"}
    ).withColumn("revenue_mom", safe_divide(col("net_amount") - col("prior"), "prior"))
    return _build_page(
        "overview",
        _build_visual(
            "kpi_cards", fill_missing_filters(summary.kpis, filters), measures.KPIS
        ),
        _build_visual(
            "trend", trend, ["net_amount", "revenue_mom"], label=format_month("month")
        ),
        _build_visual("regions", summary.per("region"), ["net_amount"], label="region"),
    )


def build_products_page(
    summary: FilterSummary, daily_cells: DataFrame, filters: DataFrame
) -> DataFrame:
    """Build each category's best sellers, subtotal (with a null label) and discounts."""
    group_cols = ["filter_id", "category"]
    products = summary.products.withColumn("revenue", col("net_amount"))
    matrix = union_all(
        [get_best_sellers(products, *group_cols), summary.per("category")]
    )
    discounts = measures.discount_rate(match_filters(daily_cells, filters), group_cols)
    return _build_page(
        "products",
        _build_visual(
            "matrix", matrix, ["net_amount", "quantity"], "category", "product_name"
        ),
        _build_visual("discounts", discounts, measures.DISCOUNTS, label="category"),
    )


def build_forecast_page(forecast: DataFrame, filters: DataFrame) -> DataFrame:
    """Build the monthly actual and forecast series, up to each filter's forecast horizon."""
    filtered_forecast = forecasts.forecast_view(forecast, filters)
    points = forecasts.sum_forecast_revenue(
        filtered_forecast, ["filter_id", "type", "month"]
    )
    return _build_page(
        "forecast",
        _build_visual(
            "line", points, ["forecast_revenue"], "type", format_month("month")
        ),
    )


def build_segments_page(
    segments: DataFrame, customers: DataFrame, filters: DataFrame
) -> DataFrame:
    """Build the Champions card, segment sizes, scatter grid and top customers per segment.

    Customers are pre-aggregated or ranked per region before the join to the filters. A customer
    missing from the store has no region, so appears only when the region slicer is unset.
    """
    segments_with_region = materialize(
        join_lookup(segments, customers, ["customer_id"], ["region"])
    )
    grid = (
        match_regions(
            segment_reports.build_scatter_grid(segments_with_region, ["region"]),
            filters,
        )
        .groupBy("filter_id", "segment", "frequency", "spend_from")
        .agg(F.sum("customers").alias("customers"))
    )
    sizes = grid.groupBy("filter_id", "segment").agg(
        F.sum("customers").alias("customers")
    )
    champions = sizes.filter(col("segment") == CHAMPIONS).select(
        "filter_id", col("customers").alias("champions_customers")
    )

    n = segment_reports.TOP_CUSTOMERS_PER_SEGMENT
    candidates = segment_reports.top_customers(
        segments_with_region, n, ["region", "segment"]
    ).drop("position")
    matched = match_regions(candidates, filters)
    top_customers = segment_reports.top_customers(matched, n, ["filter_id", "segment"])

    shares = with_share_of_total(sizes, "customers", ["filter_id"])
    cell_label = format_string("%d orders, spend from %d", "frequency", "spend_from")
    return _build_page(
        "segments",
        _build_visual(
            "champions_card",
            fill_missing_filters(champions, filters),
            ["champions_customers"],
        ),
        _build_visual("sizes", shares, ["customers", "share"], "segment"),
        _build_visual("scatter", grid, ["customers"], "segment", cell_label),
        _build_visual(
            "top_customers",
            top_customers,
            ["position", "monetary"],
            "segment",
            "customer_id",
        ),
    )


def _compute_prior_month_revenue(
    daily_cells: DataFrame, filters: DataFrame
) -> DataFrame:
    """Compute revenue per filter and month over the filter's date range shifted back one month.

    This gives the first selected month a baseline, and compares a partially selected month with the
    same days of the previous month. A month-end date maps to the previous month's end.
    """
    prior_end_date = add_months("end_date", -1)
    is_month_end = col("end_date") == last_day("end_date")
    shifted_filters = filters.withColumns(
        {
            "start_date": add_months("start_date", -1),
            "end_date": when(is_month_end, last_day(prior_end_date)).otherwise(
                prior_end_date
            ),
        }
    )
    monthly = series.monthly_revenue(
        match_filters(daily_cells, shifted_filters), ["filter_id"]
    )
    return monthly.withColumn("month", add_months("month", 1))


def _build_visual(
    name: str,
    df: DataFrame,
    measure_cols: Sequence[str],
    series_col: ColumnOrName | None = None,
    label: ColumnOrName | None = None,
) -> DataFrame:
    def cast_to_string(value: ColumnOrName | None) -> Column:
        return (lit(None) if value is None else as_column(value)).cast("string")

    def build_measure_struct(column: str) -> Column:
        display_name = lit(_MEASURE_ALIASES.get(column, column))
        return make_struct(measure=display_name, value=col(column).cast("double"))

    return df.select(
        "filter_id",
        lit(name).alias("visual"),
        cast_to_string(series_col).alias("series"),
        cast_to_string(label).alias("label"),
        explode_structs(map(build_measure_struct, measure_cols)),
    )


def _build_page(name: str, *visuals: DataFrame) -> DataFrame:
    return union_all(visuals).select(
        "filter_id",
        lit(name).alias("page"),
        "visual",
        "series",
        "label",
        "measure",
        "value",
    )
