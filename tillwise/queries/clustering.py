"""Customer segments fitted with k-means."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import segment_fitting
from tillwise.operators.segments import DEFAULT_CENTROIDS, Buyers
from tillwise.plans import segment
from tillwise.queries.inputs import read_filters, temporary_outputs
from tillwise.sources.dataset import read_store


def segment_customers(spark: SparkSession, dataset: str) -> DataFrame:
    """Cluster the buyers into four named segments, save them and read them back."""
    outputs = temporary_outputs(spark)
    segment.segment_customers(read_store(spark, dataset), outputs)
    return outputs.segments.read()


def fit_clusters(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the clusters from ten k-means restarts and save the best run as the segment model."""
    return segment.train_model(read_store(spark, dataset), temporary_outputs(spark))


def refine_centroids(spark: SparkSession, dataset: str) -> DataFrame:
    """Refine the default centroids on current customer data."""
    buyers = Buyers.of(read_store(spark, dataset))
    return segment_fitting.refine_centroids(buyers, list(DEFAULT_CENTROIDS.values()))


def choose_cluster_count(spark: SparkSession, dataset: str) -> DataFrame:
    """Evaluate clusterings for k = 2 to 8 to check whether k = 4 fits the customer data."""
    return segment_fitting.compare_cluster_counts(Buyers.of(read_store(spark, dataset)))


def refit_filtered_segments(spark: SparkSession, dataset: str) -> DataFrame:
    """Refit customer segments on the order lines matching each saved filter."""
    return segment.segment_filters(
        read_store(spark, dataset), read_filters(spark, dataset)
    )
