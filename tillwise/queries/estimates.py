"""Approximate queries based on sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from tillwise.functions.money import safe_divide
from tillwise.operators import rfm, sales, sampling, sketches
from tillwise.operators.customer_history import get_paying_customers
from tillwise.plans import explore, publish
from tillwise.queries.inputs import read_filters, temporary_outputs
from tillwise.sources.dataset import read_store, read_table

CUSTOMER_DRAWS = 10_000
ORDERS_PER_CUSTOMER = 4


def approx_filtered_kpis(spark: SparkSession, dataset: str) -> DataFrame:
    """Save daily summaries and estimate each saved filter's KPIs using only those summaries."""
    summaries = publish.save_daily_summaries(
        read_store(spark, dataset), temporary_outputs(spark)
    )
    return sketches.estimate_kpis_from_summaries(
        summaries, read_filters(spark, dataset)
    )


def approx_rolling_customers(spark: SparkSession, dataset: str) -> DataFrame:
    """Return trailing 30-day revenue and approximate distinct buyer counts per region."""
    return sketches.estimate_rolling_customers(
        sales.order_totals_with_region(read_store(spark, dataset)), ["region"]
    )


def approx_order_value_quantiles(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate order value quantiles by region and year."""
    orders = sales.order_totals_with_region(read_store(spark, dataset))
    orders_with_year = orders.withColumn("order_year", year("order_date"))
    return sketches.order_value_quantiles(orders_with_year, ["region", "order_year"])


def approx_rfm_scores(spark: SparkSession, dataset: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend."""
    return sketches.rfm_scores(rfm.rfm_metrics(read_store(spark, dataset)))


def approx_frequent_products(spark: SparkSession, dataset: str) -> DataFrame:
    """Find products that appear on at least 0.5% of a region's order lines."""
    return sketches.find_frequent_products(
        sales.get_lines_with_region(read_store(spark, dataset))
    )


def sampled_revenue_estimate(spark: SparkSession, dataset: str) -> DataFrame:
    """Save a 10% sample of orders and use it to estimate revenue per category."""
    return explore.estimate_category_revenue(
        read_store(spark, dataset), temporary_outputs(spark)
    )


def calendar_weight(spark: SparkSession, dataset: str) -> DataFrame:
    """Adjust each order's revenue for seasonality and annual growth."""
    orders = sales.all_order_totals(read_store(spark, dataset))
    return sampling.with_calendar_weight(orders, "order_date").select(
        "order_id",
        "weight",
        col("net_amount").alias("revenue"),
        safe_divide("net_amount", "weight").alias("adjusted_revenue"),
    )


def weighted_sample(spark: SparkSession, dataset: str) -> DataFrame:
    """Sample 10,000 customers with replacement, weighted by spend."""
    customers = get_paying_customers(read_store(spark, dataset))
    return sampling.weighted_sample(
        customers, "customer_id", "monetary", CUSTOMER_DRAWS
    )


def sample_per_group(spark: SparkSession, dataset: str) -> DataFrame:
    """Sample up to four orders per customer, so that large accounts do not dominate an audit."""
    orders = read_table(spark, dataset, "shop_orders")
    sampled_orders = sampling.sample_per_group(
        orders, ["customer_id"], "order_id", ORDERS_PER_CUSTOMER
    )
    return sampled_orders.select(
        "customer_id", "slot", "order_id", col("group_size").alias("n_orders")
    )
