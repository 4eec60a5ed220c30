"""Customer metrics, and segment reports based on the default centroids."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import customer_history, rfm, segment_reports, segments
from tillwise.operators.activity import CategoryActivity
from tillwise.operators.segments import Z_SCORE_COLUMNS, DEFAULT_CENTROIDS, Buyers
from tillwise.plans import segment
from tillwise.queries.inputs import temporary_outputs
from tillwise.sources.dataset import read_store


def rfm_metrics(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each buyer's recency, order count and spend, sorted by spend descending."""
    return rfm.rfm_report(read_store(spark, dataset))


def rfm_features(spark: SparkSession, dataset: str) -> DataFrame:
    """Return z-scores of each buyer's recency, log order count and log spend."""
    return Buyers.of(read_store(spark, dataset)).scored.select(
        "customer_id", *Z_SCORE_COLUMNS
    )


def assign_segments(spark: SparkSession, dataset: str) -> DataFrame:
    """Assign each buyer to the segment of the nearest default centroid."""
    return segments.assign_segments(read_store(spark, dataset))


def label_clusters(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the mean RFM metrics, score and label of each default centroid's cluster."""
    scored_buyers = Buyers.of(read_store(spark, dataset)).scored
    clustered_buyers = segments.assign_clusters(
        scored_buyers, list(DEFAULT_CENTROIDS.values())
    )
    return segments.label_clusters(segments.profile_clusters(clustered_buyers))


def segment_counts(spark: SparkSession, dataset: str) -> DataFrame:
    """Count customers per segment, largest segment first."""
    return segment_reports.segment_counts(assign_segments(spark, dataset))


def segment_customer_count(spark: SparkSession, dataset: str) -> DataFrame:
    """Count customers in the Champions segment."""
    return segment_reports.count_segment_customers(assign_segments(spark, dataset))


def segment_summary(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each segment's size, share and mean recency, frequency and spend."""
    return segment_reports.segment_summary(assign_segments(spark, dataset))


def segment_points(spark: SparkSession, dataset: str) -> DataFrame:
    """Return one point per customer for the frequency-versus-spend scatter plot."""
    return segment_reports.segment_points(assign_segments(spark, dataset))


def segment_scatter_grid(spark: SparkSession, dataset: str) -> DataFrame:
    """Aggregate the frequency-versus-spend scatter plot into logarithmic spend bins."""
    return segment_reports.build_scatter_grid(assign_segments(spark, dataset))


def top_customers(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the top twenty customers by spend, with their RFM metrics and segment."""
    n = segment_reports.TOP_CUSTOMERS
    return segment_reports.top_customers(assign_segments(spark, dataset), n)


def top_customers_per_segment(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the top ten customers by spend in each segment."""
    n = segment_reports.TOP_CUSTOMERS_PER_SEGMENT
    return segment_reports.top_customers(
        assign_segments(spark, dataset), n, by=["segment"]
    )


def champions_by_region(spark: SparkSession, dataset: str) -> DataFrame:
    """Count Champions per region, with their share of the region's segmented customers."""
    store = read_store(spark, dataset)
    return segment_reports.champions_by_region(
        store.customers, segments.assign_segments(store)
    )


def sales_by_segment(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute the four KPIs for each segment, overall and by category."""
    activity = CategoryActivity.of(read_store(spark, dataset))
    return activity.sales_by_segment(activity.buyers().assign())


def win_back_list(spark: SparkSession, dataset: str) -> DataFrame:
    """Write the mailing list of At Risk customers, with each customer's top category to promote."""
    store = read_store(spark, dataset)
    outputs = temporary_outputs(spark)
    return segment.write_win_back_list(store, segments.assign_segments(store), outputs)


def segment_migration(spark: SparkSession, dataset: str) -> DataFrame:
    """Summarize customer segment transitions from the end of 2024 to the end of 2025."""
    store = read_store(spark, dataset)
    return customer_history.segment_migration(
        store, date(2024, 12, 31), date(2025, 12, 31)
    )


def cohort_retention(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    return customer_history.cohort_retention(read_store(spark, dataset))


def rfm_snapshots(spark: SparkSession, dataset: str) -> DataFrame:
    """Write each customer's RFM metrics as of each quarter end."""
    return segment.backfill_snapshots(
        read_store(spark, dataset), temporary_outputs(spark)
    )


def customer_revenue_concentration(spark: SparkSession, dataset: str) -> DataFrame:
    """Rank paying customers by spend descending, with the cumulative share of total spend."""
    return customer_history.revenue_concentration(read_store(spark, dataset))
