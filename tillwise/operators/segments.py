"""Customer segments: RFM clusters labeled by their rank in recency, frequency and spend."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    get,
    lit,
    log1p,
    raise_error,
    rank,
    row_number,
    try_element_at,
)

from tillwise import schemas
from tillwise.operators import kmeans, rfm
from tillwise.operators.frames import join_lookup
from tillwise.operators.scaling import Features, Scaler
from tillwise.store import Store
from tillwise.workspace import materialize, stage

CHAMPIONS = "Champions"
LOYAL = "Loyal Mid-Value"
AT_RISK = "At Risk"
LOW_VALUE = "New / Low-Value"
UNSEGMENTED = "Unsegmented"

# Segment names, ordered from the highest-scoring cluster to the lowest.
SEGMENT_NAMES = (CHAMPIONS, LOYAL, AT_RISK, LOW_VALUE)

Z_SCORE_COLUMNS = ("z_recency", "z_frequency", "z_monetary")

# Maps each segment name to its centroid, with coordinates in Z_SCORE_COLUMNS order.
NamedCentroids = Mapping[str, Sequence[float]]

# Representative centroids for reports that must not depend on a fitted model.
DEFAULT_CENTROIDS: NamedCentroids = {
    CHAMPIONS: (-0.5, 1.0, 1.0),
    LOYAL: (-0.3, 0.0, 0.0),
    AT_RISK: (2.0, -0.5, -0.5),
    LOW_VALUE: (0.0, -1.5, -1.5),
}


def features() -> Features:
    """Return the clustering features. Frequency and spend are log-transformed due to long tails."""
    feature_exprs = [
        col("recency_days").cast("double"),
        log1p("frequency"),
        log1p("monetary"),
    ]
    return dict(zip(Z_SCORE_COLUMNS, feature_exprs))


def can_be_scored() -> Column:
    """Check that ``log1p`` of spend is defined; product returns can push spend to -1 or below."""
    return col("monetary") > -1


@dataclass(frozen=True)
class Buyers:
    """Materialized RFM metrics for the store's buyers, ready for clustering or assignment.

    Attributes:
        scored: Customers that can be scored, with their RFM metrics and z-scores.
        set_aside: RFM metrics of the remaining customers, which are excluded from scaling.
    """

    scored: DataFrame
    set_aside: DataFrame
    scaler: Scaler

    @classmethod
    def of(cls, store: Store) -> "Buyers":
        """Build `Buyers` from a store."""
        return cls.from_figures(rfm.rfm_metrics(store))

    @classmethod
    def from_figures(cls, metrics: DataFrame) -> "Buyers":
        """Build `Buyers` from a DataFrame of RFM metrics."""
        metrics = materialize(metrics)
        scorable = metrics.filter(can_be_scored())
        scaler = Scaler.fit(scorable, features())
        return cls(
            scaler.transform(scorable, features()),
            metrics.filter(~can_be_scored()),
            scaler,
        )

    def assign(self, centroids: NamedCentroids = DEFAULT_CENTROIDS) -> DataFrame:
        """Assign each scored buyer to the segment with the nearest centroid."""
        return with_nearest_segment(self.scored, centroids).select(
            schemas.CUSTOMER_SEGMENTS.names
        )


@dataclass(frozen=True)
class SegmentModel:
    """A fitted scaler and centroids for assigning segments without refitting."""

    scaler: Scaler
    centroids: NamedCentroids

    def assign(self, metrics: DataFrame) -> DataFrame:
        """Assign customers to the nearest segment, dropping those that cannot be scored."""
        scored = self.scaler.transform(metrics.filter(can_be_scored()), features())
        return with_nearest_segment(scored, self.centroids).select(
            schemas.CUSTOMER_SEGMENTS.names
        )


def with_nearest_segment(scored: DataFrame, centroids: NamedCentroids) -> DataFrame:
    """Add the ``segment`` with the nearest centroid, choosing the first on ties."""
    cluster = kmeans.nearest_cluster(Z_SCORE_COLUMNS, list(centroids.values()))
    return scored.withColumn("segment", get(lit(list(centroids)), cluster))


def assign_clusters(
    scored: DataFrame, centroids: Sequence[Sequence[float] | Column]
) -> DataFrame:
    """Add the index of the nearest centroid as ``cluster``."""
    return scored.withColumn(
        "cluster", kmeans.nearest_cluster(Z_SCORE_COLUMNS, centroids)
    )


def assign_segments(
    store: Store, centroids: NamedCentroids = DEFAULT_CENTROIDS
) -> DataFrame:
    """Standardize features across current buyers and assign each buyer to the nearest segment."""
    return Buyers.of(store).assign(centroids)


def profile_clusters(clustered: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each cluster's customer count and the means of its unscaled RFM metrics.

    Means are computed from exact sums so that equal means tie when ranked.
    """
    means = [
        (F.sum(name).cast(schemas.TOTAL) / count("*"))
        .cast("double")
        .alias(f"avg_{name}")
        for name in rfm.RFM_METRICS
    ]
    return clustered.groupBy(*by, "cluster").agg(count("*").alias("customers"), *means)


def label_clusters(
    profile: DataFrame, by: Sequence[str] = (), names: Sequence[str] = SEGMENT_NAMES
) -> DataFrame:
    """Add each cluster's ``score`` and ``segment``.

    The score is frequency rank plus spend rank minus recency rank, with tied ranks averaged.
    Names are assigned by descending score, then descending spend.
    """
    group_window = Window.partitionBy(*by)

    def average_rank(metric_col: str) -> Column:
        rank_window = group_window.orderBy(metric_col)
        return (rank().over(rank_window) + count("*").over(rank_window)) / 2

    recency_rank, frequency_rank, monetary_rank = (
        average_rank(f"avg_{name}") for name in rfm.RFM_METRICS
    )
    score_window = group_window.orderBy(desc("score"), desc("avg_monetary"), "cluster")
    label = try_element_at(lit(list(names)), row_number().over(score_window))
    no_label_error = raise_error(
        f"There are more clusters than the {len(names)} segment names"
    )
    scored = profile.withColumn("score", frequency_rank + monetary_rank - recency_rank)
    return scored.withColumn("segment", coalesce(label, no_label_error))


def label_customers(clustered: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each customer's ``segment``, based on the rank of their cluster within its group."""
    labels = stage(label_clusters(profile_clusters(clustered, by), by))
    return join_lookup(clustered, labels, [*by, "cluster"], ["segment"])
