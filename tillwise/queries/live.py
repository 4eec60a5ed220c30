"""Queries that run a streaming job over an entire dataset and return its final table."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.segments import assign_segments
from tillwise.queries.inputs import read_filters
from tillwise.sources.dataset import read_store, table_path
from tillwise.streaming import enriched_tables, landing, live_tables
from tillwise.streaming.sources import read_export_stream, read_feed_stream
from tillwise.workspace import create_scratch_folder


def stream_land_lines(spark: SparkSession, dataset: str) -> DataFrame:
    """Ingest each feed line exactly once, as either accepted or quarantined."""
    return landing.land_lines(
        _read_feed_stream(spark, dataset), _folder(spark)
    ).catch_up()


def stream_load_exports(spark: SparkSession, dataset: str) -> DataFrame:
    """Load the CSV exports incrementally and return load statistics for each file."""
    lines = read_export_stream(spark, table_path(dataset, "export_lines"))
    return landing.build_load_exports_job(lines, _folder(spark)).catch_up()


def stream_order_totals(spark: SparkSession, dataset: str) -> DataFrame:
    """Aggregate order totals from lines that arrive separately and out of order."""
    return live_tables.order_totals(
        _read_feed_stream(spark, dataset), _folder(spark)
    ).catch_up()


def stream_daily_kpis(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute the four KPIs per day and region incrementally from the feed."""
    return live_tables.daily_kpis(
        _read_feed_stream(spark, dataset), _folder(spark)
    ).catch_up()


def stream_sliding_revenue(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute revenue and discount rate per category over 24-hour windows with a 6-hour slide."""
    return live_tables.sliding_revenue(
        _read_feed_stream(spark, dataset), _folder(spark)
    ).catch_up()


def stream_top_products(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute each month's top ten products by revenue incrementally from the feed."""
    return live_tables.top_products(
        _read_feed_stream(spark, dataset), _folder(spark)
    ).catch_up()


def stream_customer_rfm(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value incrementally from the feed."""
    return live_tables.customer_rfm(
        _read_feed_stream(spark, dataset), _folder(spark)
    ).catch_up()


def stream_filtered_trend(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute monthly feed revenue per saved filter, using the store's regions and categories."""
    store = read_store(spark, dataset)
    filters = read_filters(spark, dataset)
    job = enriched_tables.build_filtered_trend_job(
        _read_feed_stream(spark, dataset), store, filters, _folder(spark)
    )
    return job.catch_up()


def stream_segment_sales(spark: SparkSession, dataset: str) -> DataFrame:
    """Aggregate the feed's buyers and revenue by customer segments derived from the store."""
    segments = assign_segments(read_store(spark, dataset))
    return enriched_tables.build_segment_sales_job(
        _read_feed_stream(spark, dataset), segments, _folder(spark)
    ).catch_up()


def _read_feed_stream(spark: SparkSession, dataset: str) -> DataFrame:
    return read_feed_stream(spark, table_path(dataset, "order_feed"))


def _folder(spark: SparkSession) -> str:
    return create_scratch_folder(spark, "stream")
