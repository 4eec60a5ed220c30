"""Streaming aggregates computed from the feed alone.

Running totals are kept in Spark's state store, and each micro-batch upserts the rows it changed.
Upserts overwrite entire rows, so replaying a batch is idempotent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window

from tillwise import schemas
from tillwise.functions.money import safe_divide, rounded_ratio, total
from tillwise.operators import rfm
from tillwise.operators.frames import first_values, scalar_aggregate
from tillwise.operators.reports import (
    TOP_PRODUCTS,
    get_best_sellers,
    sum_revenue_and_units,
)
from tillwise.operators.sales import with_month
from tillwise.schemas import DATE, INT, LONG, TEXT, TOTAL
from tillwise.sources.tables import Table
from tillwise.streaming.dedup import build_additive_facts, deduplicate_feed_lines
from tillwise.streaming.job import StreamJob, with_batch_staging

_PRODUCT_RANKING_SCHEMA = schemas.schema(
    month=DATE,
    position=INT,
    product_name=TEXT,
    category=TEXT,
    revenue=TOTAL,
    units_sold=LONG,
)


def order_totals(feed: DataFrame, folder: str) -> StreamJob:
    """Build a job that totals each order, taking customer and date from its lowest ``line_id``."""
    header = first_values("line_id", "customer_id", "order_date")
    lines = deduplicate_feed_lines(
        feed,
        "sent_at",
        "order_id",
        "customer_id",
        "order_date",
        "quantity",
        "net_amount",
    )
    orders = lines.groupBy("order_id").agg(
        header["customer_id"].alias("customer_id"),
        header["order_date"].alias("order_date"),
        count("*").alias("n_items"),
        F.sum("quantity").alias("units"),
        total("net_amount").alias("revenue"),
        F.max("sent_at").alias("last_sent_at"),
    )
    return _build_upsert_job(orders, ["order_id"], folder)


def daily_kpis(feed: DataFrame, folder: str) -> StreamJob:
    """Build a job for the four KPIs by day and region. Late lines count toward their order date."""
    group_keys = ["order_date", "region"]
    facts = build_additive_facts(
        feed, group_keys, {"orders": "order_id", "customers": "customer_id"}
    )
    kpis = facts.groupBy(*group_keys).agg(
        total("net_amount").alias("total_revenue"),
        F.sum("orders").alias("total_orders"),
        rounded_ratio(F.sum("net_amount"), F.sum("orders")).alias("avg_order_value"),
        F.sum("customers").alias("unique_customers"),
    )
    return _build_upsert_job(kpis, group_keys, folder)


def sliding_revenue(
    feed: DataFrame, folder: str, length: str = "24 hours", every: str = "6 hours"
) -> StreamJob:
    """Build a job for revenue and discount rate by category and sliding UTC ``sent_at`` window."""
    lines = deduplicate_feed_lines(
        feed, "sent_at", "category", "gross_amount", "discount_amount", "net_amount"
    )
    windowed = lines.groupBy(window("sent_at", length, every), "category").agg(
        count("*").alias("n_lines"),
        total("net_amount").alias("revenue"),
        safe_divide(F.sum("discount_amount"), F.sum("gross_amount")).alias(
            "discount_rate"
        ),
    )
    updates = windowed.select(col("window.start").alias("window_start"), "*").drop(
        "window"
    )
    return _build_upsert_job(updates, ["window_start", "category"], folder)


def customer_rfm(feed: DataFrame, folder: str) -> StreamJob:
    """Build a job that maintains recency, frequency and monetary (RFM) metrics per customer.

    Recency is computed on read; storing it would require updating every row for each new day.
    """

    def with_recency(totals: DataFrame) -> DataFrame:
        return rfm.with_recency(
            totals, scalar_aggregate(totals, F.max("last_order_date"))
        )

    facts = build_additive_facts(feed, ["customer_id"], {"orders": "order_id"})
    totals = facts.groupBy("customer_id").agg(
        F.max("line_date").alias("last_order_date"),
        F.sum("orders").alias("frequency"),
        total("net_amount").alias("monetary"),
    )
    return _build_upsert_job(totals, ["customer_id"], folder, with_recency)


def top_products(feed: DataFrame, folder: str, n: int = TOP_PRODUCTS) -> StreamJob:
    """Build a job that maintains the top ``n`` products for each month.

    A sales return can drop a product from the ranking and promote any other, so totals are stored
    for all products and the months affected by each micro-batch are re-ranked from them.
    """
    spark = feed.sparkSession
    group_keys = ("month", "product_name", "category")
    lines = deduplicate_feed_lines(
        with_month(feed), *group_keys, "quantity", "net_amount"
    )
    updates = sum_revenue_and_units(lines, *group_keys)
    totals = Table(spark, f"{folder}/product_totals", updates.schema, group_keys)
    ranking = Table(spark, f"{folder}/table", _PRODUCT_RANKING_SCHEMA, ("month",))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals.upsert(batch_df, batch_id=batch_id)
        affected_totals = totals.read().join(
            batch_df.select("month").distinct(), "month", "left_semi"
        )
        ranking.upsert(
            get_best_sellers(affected_totals, "month", n=n), batch_id=batch_id
        )

    return StreamJob(
        updates, folder, with_batch_staging(spark, write_batch), ranking.read_or_empty
    )


def _build_upsert_job(
    updates: DataFrame,
    key_columns: Sequence[str],
    folder: str,
    transform_result: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamJob:
    table = Table(
        updates.sparkSession, f"{folder}/table", updates.schema, tuple(key_columns)
    )
    return StreamJob(
        updates,
        folder,
        write_batch=lambda batch_df, _: table.upsert(batch_df),
        result=lambda: transform_result(table.read_or_empty()),
    )
