"""Standard reports over the whole store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, grouping, lit, when

from tillwise.functions.money import rounded_ratio, total
from tillwise.operators import measures, sales, series
from tillwise.operators.frames import union_all
from tillwise.operators.ranking import top_n_per_group
from tillwise.schemas import MONEY
from tillwise.store import Store

TOP_PRODUCTS = 10


def headline_kpis(store: Store) -> DataFrame:
    """Return one row with total revenue, order count, average order value and buyer count."""
    customer_totals = measures.aggregate_by_customer(sales.order_totals(store))
    return measures.aggregate_by_group(customer_totals).select(*measures.kpis())


def revenue_by_region(store: Store) -> DataFrame:
    """Return revenue and order count per customer region, highest revenue first."""
    customer_totals = measures.aggregate_by_customer(sales.order_totals(store))
    return (
        sales.with_region(customer_totals, store)
        .groupBy("region")
        .agg(total("net_amount").alias("revenue"), F.sum("orders").alias("orders"))
        .orderBy(desc("revenue"), "region")
    )


def revenue_by_category(store: Store) -> DataFrame:
    """Return revenue and units sold per product category, highest revenue first."""
    return sum_revenue_and_units(sales.product_totals(store), "category").orderBy(
        desc("revenue"), "category"
    )


def discount_by_category(store: Store) -> DataFrame:
    """Return the unweighted mean line discount (%) and discount, gross and net sums by category."""
    mean_discount = rounded_ratio(F.sum("discount_pct") * 100, F.sum("n_items"))
    return (
        sales.product_totals(store)
        .groupBy("category")
        .agg(
            mean_discount.cast(MONEY).alias("avg_discount_pct"),
            total("discount_amount").alias("total_discount_given"),
            total("gross_amount").alias("gross_revenue"),
            total("net_amount").alias("net_revenue"),
        )
        .orderBy(desc("total_discount_given"), "category")
    )


def mom_growth(store: Store) -> DataFrame:
    """Return monthly revenue and its percent change from the previous month with sales."""
    return series.growth_over_previous_row(
        series.monthly_revenue(sales.order_totals(store))
    )


def sum_revenue_and_units(lines: DataFrame, *by: str) -> DataFrame:
    """Aggregate ``revenue`` and ``units_sold`` per group."""
    return lines.groupBy(*by).agg(
        total("net_amount").alias("revenue"), F.sum("quantity").alias("units_sold")
    )


def get_best_sellers(products: DataFrame, *by: str, n: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top ``n`` products by ``revenue`` per group, breaking ties by ascending name."""
    return top_n_per_group(
        products, by, [desc("revenue"), "product_name", "category"], n
    )


def top_products(store: Store, n: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top ``n`` products by revenue, highest first."""
    return (
        _product_revenue(store)
        .orderBy(desc("revenue"), "product_name", "category")
        .limit(n)
    )


def category_product_matrix(store: Store, n: int = TOP_PRODUCTS) -> DataFrame:
    """Return each category's top products, with subtotals and a grand total over all products."""
    products = _product_revenue(store)
    best_sellers = get_best_sellers(products, "category", n=n).withColumn(
        "level", lit("product")
    )
    totals = products.rollup("category").agg(
        when(grouping("category") == 1, "total").otherwise("category").alias("level"),
        total("revenue").alias("revenue"),
        F.sum("units_sold").alias("units_sold"),
    )
    return union_all([best_sellers, totals]).select(
        "level", "category", "product_name", "position", "revenue", "units_sold"
    )


def _product_revenue(store: Store) -> DataFrame:
    return sum_revenue_and_units(
        sales.product_totals(store), "product_name", "category"
    )
