"""Recency, frequency and monetary (RFM) metrics for customers with at least one purchase."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, desc

from tillwise.functions.money import total
from tillwise.operators import sales
from tillwise.operators.frames import scalar_aggregate
from tillwise.store import Store

RFM_METRICS = ("recency_days", "frequency", "monetary")


def customer_totals(orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each customer's last order date, order count and spend from one row per order."""
    return orders.groupBy(*by, "customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        count("*").alias("frequency"),
        total("net_amount").alias("monetary"),
    )


def combine_totals(partial_totals: DataFrame) -> DataFrame:
    """Merge partial `customer_totals` aggregates into one row per customer."""
    return partial_totals.groupBy("customer_id").agg(
        F.max("last_order_date").alias("last_order_date"),
        F.sum("frequency").alias("frequency"),
        total("monetary").alias("monetary"),
    )


def recency(as_of: Column) -> Column:
    """Return ``recency_days``, the number of days from a customer's last order to ``as_of``."""
    return datediff(as_of, "last_order_date").alias("recency_days")


def with_recency(totals: DataFrame, as_of: Column) -> DataFrame:
    """Add recency to stored customer totals. Recency is not stored because it changes daily."""
    return totals.select(
        "customer_id", "last_order_date", recency(as_of), "frequency", "monetary"
    )


def figures(totals: DataFrame, store: Store) -> DataFrame:
    """Compute RFM metrics from `customer_totals`.

    Recency is relative to the store's latest order (with or without lines) rather than today,
    so the metrics are reproducible for an unchanged store.
    """
    latest_order_date = scalar_aggregate(store.orders, F.max("order_date"))
    return totals.select(
        "customer_id", recency(latest_order_date), "frequency", "monetary"
    )


def rfm_metrics(store: Store) -> DataFrame:
    """Compute RFM metrics for every buyer."""
    return figures(customer_totals(sales.order_totals(store)), store)


def rfm_report(store: Store) -> DataFrame:
    """Return `rfm_metrics` sorted by descending spend."""
    return rfm_metrics(store).orderBy(desc("monetary"), "customer_id")
