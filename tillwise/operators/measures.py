"""Sales measures shared by all reports, dashboards and BI pages.

Distinct counts are exact. Computing two distinct counts in one aggregation would make Spark expand
every row into three. Instead, sales are aggregated by order, then by customer, then by the report's
groups, and each step counts the rows of the previous one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from tillwise.functions.display import format_count, format_dollars
from tillwise.functions.money import safe_divide, rounded_ratio
from tillwise.operators.sales import sum_by

KPIS = ("total_revenue", "total_orders", "avg_order_value", "unique_customers")
DISCOUNTS = ("gross_revenue", "total_discount_given", "discount_rate")


def aggregate_by_order(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate lines or baskets to one row per group and order."""
    return sum_by(sales, [*by, "customer_id", "order_id", "order_date"])


def aggregate_by_customer(orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate order-level rows to one row per group and customer, with a count of ``orders``."""
    return sum_by(orders, [*by, "customer_id"], count("*").alias("orders"))


def aggregate_by_group(customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll up `aggregate_by_customer` rows by group, with ``orders`` and ``customers`` counts."""
    counts = [
        zeroifnull(F.sum("orders")).alias("orders"),
        count("*").alias("customers"),
    ]
    return sum_by(customers, by, *counts)


def kpis() -> list[Column]:
    """Return the four KPI columns for the output of `aggregate_by_group`."""
    avg_order_value = rounded_ratio("net_amount", "orders")
    values = [col("net_amount"), col("orders"), avg_order_value, col("customers")]
    return [value.alias(name) for name, value in zip(KPIS, values)]


def discounts() -> list[Column]:
    """Return the three discount measures for aggregated amounts. The rate is weighted by value."""
    gross = col("gross_amount")
    discount = col("discount_amount")
    values = [gross, discount, safe_divide(discount, gross)]
    return [value.alias(name) for name, value in zip(DISCOUNTS, values)]


def compute_sales_kpis(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the four KPIs per group from lines or baskets."""
    return aggregate_by_group(
        aggregate_by_customer(aggregate_by_order(sales, by), by), by
    ).select(*by, *kpis())


def discount_rate(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the total discount, gross revenue and their ratio per group."""
    gross, discount, rate = discounts()
    return sum_by(sales, by).select(*by, discount, gross, rate)


def format_kpis(kpi_df: DataFrame) -> DataFrame:
    """Add a display text column for each of the four KPI cards."""
    return kpi_df.withColumns(
        {
            "revenue_text": format_dollars("total_revenue", places=0),
            "orders_text": format_count("total_orders"),
            "order_value_text": format_dollars("avg_order_value", places=2),
            "customers_text": format_count("unique_customers"),
        }
    )
