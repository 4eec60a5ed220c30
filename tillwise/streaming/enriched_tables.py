"""Streaming aggregates of the feed, enriched with stored customers, products or segments.

Spark cannot apply skew join optimization to a hot customer key in a stateful stream. The stream
therefore only deduplicates, and each micro-batch is aggregated, joined as a static DataFrame and
added to the table's running totals. The table records its last batch ID, so replays are idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit

from tillwise import schemas
from tillwise.functions.money import total
from tillwise.operators.filtered_sales import CELL_KEYS
from tillwise.operators.filters import match_filters
from tillwise.operators.frames import join_lookup, union_all
from tillwise.operators.sales import with_month
from tillwise.operators.segments import UNSEGMENTED
from tillwise.schemas import DATE, LONG, TEXT, TOTAL
from tillwise.sources.tables import Table
from tillwise.store import Store
from tillwise.streaming.dedup import build_additive_facts, deduplicate_feed_lines
from tillwise.streaming.job import StreamJob, with_batch_staging

_DAILY_SALES_SCHEMA = schemas.schema(
    order_date=DATE, region=TEXT, category=TEXT, n_lines=LONG, revenue=TOTAL
)
_FILTERED_TREND_SCHEMA = schemas.schema(
    filter_id=LONG, month=DATE, n_lines=LONG, revenue=TOTAL
)
_SEGMENT_MEMBERS_SCHEMA = schemas.schema(customer_id=TEXT, segment=TEXT)
_SEGMENT_SALES_SCHEMA = schemas.schema(
    segment=TEXT, month=DATE, buyers=LONG, revenue=TOTAL
)


def build_filtered_trend_job(
    feed: DataFrame, store: Store, filters: DataFrame, folder: str
) -> StreamJob:
    """Build a job that maintains monthly revenue for each saved filter.

    Region and category are looked up in the store, falling back to the line's own values. Lines
    are aggregated by day, region and category, and the trend is derived from those aggregates, so
    a filter added, edited or removed before a restart applies to both historical and new lines.
    """
    spark = feed.sparkSession
    daily_sales = Table(spark, f"{folder}/cells", _DAILY_SALES_SCHEMA, tuple(CELL_KEYS))
    trend = Table(
        spark, f"{folder}/table", _FILTERED_TREND_SCHEMA, ("filter_id", "month")
    )

    def refresh_trend() -> None:
        recomputed = _sum_by_key(
            with_month(match_filters(daily_sales.read_or_empty(), filters)), trend
        )
        existing = trend.read_or_empty()
        deleted_keys = existing.select(*trend.key).join(
            recomputed, list(trend.key), "left_anti"
        )
        upserts = recomputed.join(existing, existing.columns, "left_anti")
        trend.upsert(union_all([upserts, deleted_keys]), remove_if=isnull("n_lines"))

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        lines = join_lookup(
            lines, store.customers, ["customer_id"], {"region": "stored_region"}
        )
        lines = join_lookup(
            lines, store.products, ["product_name"], {"category": "stored_category"}
        )
        increments = lines.select(
            "order_date",
            coalesce("stored_region", "region").alias("region"),
            coalesce("stored_category", "category").alias("category"),
            lit(1).alias("n_lines"),
            col("net_amount").alias("revenue"),
        )
        _upsert_running_totals(daily_sales, increments, batch_id)
        refresh_trend()

    lines = deduplicate_feed_lines(
        feed, *CELL_KEYS, "customer_id", "product_name", "net_amount"
    )
    writer = with_batch_staging(spark, write_batch)
    return StreamJob(
        lines, folder, writer, trend.read_or_empty, on_resume=refresh_trend
    )


def build_segment_sales_job(
    feed: DataFrame, segments: DataFrame, folder: str
) -> StreamJob:
    """Build a job that maintains distinct buyers and revenue per stored segment and month.

    Segment assignments are snapshotted when the job is first built, so a later refit cannot split
    a buyer's monthly sales across two segments. Start the job in a new folder to use new segments.
    """
    spark = feed.sparkSession
    table = Table(spark, f"{folder}/table", _SEGMENT_SALES_SCHEMA, ("segment", "month"))
    members = Table(spark, f"{folder}/members", _SEGMENT_MEMBERS_SCHEMA)
    if not members.exists():
        members.replace(segments)
    group_keys = ["customer_id", "month"]

    def write_batch(facts: DataFrame, batch_id: int) -> None:
        customer_totals = facts.groupBy(*group_keys).agg(
            F.sum("buyers").alias("buyers"), total("net_amount").alias("revenue")
        )
        segmented = join_lookup(
            customer_totals, members.read(), ["customer_id"], ["segment"]
        )
        _upsert_running_totals(
            table, segmented.fillna({"segment": UNSEGMENTED}), batch_id
        )

    facts = build_additive_facts(
        with_month(feed), group_keys, {"buyers": "customer_id"}
    )
    return StreamJob(
        facts, folder, with_batch_staging(spark, write_batch), table.read_or_empty
    )


def _upsert_running_totals(table: Table, increments: DataFrame, batch_id: int) -> None:
    """Add a micro-batch's increments to the table's running totals by key."""
    totals = _sum_by_key(increments, table)
    if table.exists():
        existing = table.read().join(totals, list(table.key), "left_semi")
        totals = _sum_by_key(totals.unionByName(existing), table)
    table.upsert(totals, batch_id=batch_id)


def _sum_by_key(df: DataFrame, table: Table) -> DataFrame:
    """Group ``df`` by the table's key and sum each non-key column in the table's schema."""
    sums = [
        F.sum(name).alias(name) for name in table.schema.names if name not in table.key
    ]
    return df.groupBy(*table.key).agg(*sums)
