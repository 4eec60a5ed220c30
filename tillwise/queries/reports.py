"""Sales reports over the whole store."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import (
    cube,
    measures,
    merchandising,
    reports,
    sales,
    series,
    timeline,
)
from tillwise.sources.dataset import read_store, read_table
from tillwise.sources.warehouse import Warehouse

_REGION_AND_CATEGORY = ("region", "category")


def headline_kpis(spark: SparkSession, dataset: str) -> DataFrame:
    """Return total revenue, order count, average order value and distinct buyer count."""
    return reports.headline_kpis(read_store(spark, dataset))


def revenue_by_region(spark: SparkSession, dataset: str) -> DataFrame:
    """Return revenue and order count for each customer region."""
    return reports.revenue_by_region(read_store(spark, dataset))


def warehouse_revenue_by_region(spark: SparkSession, dataset: str) -> DataFrame:
    """Run the regional revenue report on an order warehouse with the TPC-H schema."""
    return reports.revenue_by_region(Warehouse(spark, dataset))


def revenue_by_category(spark: SparkSession, dataset: str) -> DataFrame:
    """Return revenue and units sold for each product category."""
    return reports.revenue_by_category(read_store(spark, dataset))


def discount_by_category(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each category's mean line discount, total discount, and gross and net revenue."""
    return reports.discount_by_category(read_store(spark, dataset))


def discount_rate(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each category's value-weighted discount rate."""
    return measures.discount_rate(
        sales.product_totals(read_store(spark, dataset)), ["category"]
    )


def top_products(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return reports.top_products(read_store(spark, dataset))


def category_product_matrix(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each category's top ten products by revenue, with subtotals and a grand total."""
    return reports.category_product_matrix(read_store(spark, dataset))


def bi_measure_cube(spark: SparkSession, dataset: str) -> DataFrame:
    """The sales and discount measures for every combination of region, category and month."""
    return cube.measure_cube(read_store(spark, dataset))


def sales_wide(spark: SparkSession, dataset: str) -> DataFrame:
    """Return order lines denormalized with their order, customer region and product."""
    return sales.sales_wide(read_store(spark, dataset))


def monthly_revenue(spark: SparkSession, dataset: str) -> DataFrame:
    """Return monthly revenue by region and category."""
    return series.monthly_revenue(sales_wide(spark, dataset), _REGION_AND_CATEGORY)


def mom_growth(spark: SparkSession, dataset: str) -> DataFrame:
    """Return monthly revenue with its percent change from the previous month that had sales."""
    return reports.mom_growth(read_store(spark, dataset))


def mom_growth_calendar(spark: SparkSession, dataset: str) -> DataFrame:
    """Return gap-filled monthly revenue and month-over-month growth by region and category."""
    return series.growth_over_previous_month(
        monthly_revenue(spark, dataset), _REGION_AND_CATEGORY
    )


def calendar_orders(spark: SparkSession, dataset: str) -> DataFrame:
    """Return a date dimension covering full calendar years, with daily order counts."""
    return timeline.build_order_calendar(read_table(spark, dataset, "shop_orders"))


def revenue_to_date(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each region's daily, month-to-date, year-to-date and prior year-to-date revenue."""
    return timeline.revenue_to_date(
        sales.order_totals_with_region(read_store(spark, dataset)), ["region"]
    )


def monthly_top_products(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the top ten products by revenue per region and month, with their prior-month rank."""
    return timeline.monthly_top_products(read_store(spark, dataset))


def revenue_bridge(spark: SparkSession, dataset: str) -> DataFrame:
    """Decompose each category's yearly revenue change by volume, price, discount and assortment."""
    return merchandising.revenue_bridge(read_store(spark, dataset))


def products_bought_together(spark: SparkSession, dataset: str) -> DataFrame:
    """Return support, confidence and lift for product pairs that occur in at least two orders."""
    return merchandising.products_bought_together(read_store(spark, dataset))
