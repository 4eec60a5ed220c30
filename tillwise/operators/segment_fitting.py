"""Fit customer segmentation models with k-means."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    map_from_entries,
    max_by,
    struct,
)

from tillwise.errors import NotEnoughDataError
from tillwise.operators import kmeans, rfm, sales, segments
from tillwise.operators.filtered_sales import BASKET_COLUMNS, FilteredSales
from tillwise.operators.filters import Selection
from tillwise.operators.frames import create_local_df
from tillwise.operators.scaling import standardize_within
from tillwise.operators.segments import (
    Z_SCORE_COLUMNS,
    SEGMENT_NAMES,
    Buyers,
    SegmentModel,
)
from tillwise.schemas import CUSTOMER_SEGMENTS, DOUBLE, INT, LONG, schema
from tillwise.store import Store
from tillwise.workspace import materialize, stage

N_CLUSTERS = len(SEGMENT_NAMES)
CLUSTER_COUNTS = range(2, 9)
REFINE_TOLERANCE = 0.0001


def fit_model(buyers: Buyers, seed: int = kmeans.SEED) -> SegmentModel:
    """Fit four clusters, keep the best of ten restarts and label the clusters by rank."""
    return build_segment_model(
        buyers, kmeans.fit(buyers.scored, Z_SCORE_COLUMNS, [N_CLUSTERS], seed=seed)
    )


def build_segment_model(buyers: Buyers, clusters: DataFrame) -> SegmentModel:
    """Build a model from the ``chosen`` clusters. Raises `NotEnoughDataError` if there are none."""
    best_clusters = clusters.filter("chosen").select("cluster", *Z_SCORE_COLUMNS)
    centroids = [tuple(row[1:]) for row in sorted(best_clusters.collect())]
    if not centroids:
        raise NotEnoughDataError(
            f"{N_CLUSTERS} segments need at least {N_CLUSTERS} customers with different figures"
        )
    profile = segments.profile_clusters(
        segments.assign_clusters(buyers.scored, centroids)
    )
    labels = sorted(
        segments.label_clusters(profile).select("cluster", "segment").collect()
    )
    return SegmentModel(
        buyers.scaler, {name: centroids[cluster] for cluster, name in labels}
    )


def compare_restarts(buyers: Buyers, seed: int = kmeans.SEED) -> DataFrame:
    """Return the four clusters of each of ten restarts; ``chosen`` marks the lowest-cost run."""
    fits = kmeans.fit(buyers.scored, Z_SCORE_COLUMNS, [N_CLUSTERS], seed=seed)
    return fits.drop("population", "k").withColumnRenamed("size", "customers")


def compare_cluster_counts(
    buyers: Buyers,
    cluster_counts: Sequence[int] = CLUSTER_COUNTS,
    seed: int = kmeans.SEED,
) -> DataFrame:
    """Return the best clustering for each ``k``, scored by the Calinski-Harabasz variance ratio.

    Any ``k`` at or above the number of distinct points leaves no within-cluster variance and is
    skipped.
    """
    n_customers, n_distinct = buyers.scored.agg(
        count("*"), count_distinct(*Z_SCORE_COLUMNS)
    ).first()
    valid_k_values = [k for k in cluster_counts if k < n_distinct]
    fits = kmeans.fit(buyers.scored, Z_SCORE_COLUMNS, valid_k_values, seed=seed).filter(
        "chosen"
    )

    # Total sum of squares: every non-constant z-score column has unit variance.
    total_ss = n_customers * sum(stddev > 0 for stddev in buyers.scaler.deviations)
    k = col("k")
    within_ss = F.sum("cost").over(Window.partitionBy("population", "k"))
    variance_ratio = ((total_ss - within_ss) / (k - 1)) / (
        within_ss / (n_customers - k)
    )
    best_k = max_by(k, struct("variance_ratio", -k)).over(
        Window.partitionBy("population")
    )
    return fits.withColumn("variance_ratio", variance_ratio).select(
        "k",
        "cluster",
        *Z_SCORE_COLUMNS,
        col("size").alias("customers"),
        "cost",
        "variance_ratio",
        (k == best_k).alias("chosen"),
    )


def refine_centroids(
    buyers: Buyers,
    centroids: Sequence[Sequence[float]],
    tolerance: float = REFINE_TOLERANCE,
) -> DataFrame:
    """Warm-start k-means on current buyers from ``centroids``, preserving segment identities."""
    model = kmeans.refine(buyers.scored, Z_SCORE_COLUMNS, centroids, tolerance)
    rows = [
        (cluster, *centroid, size, model.passes)
        for cluster, (centroid, size) in enumerate(
            zip(model.means.tolist(), model.sizes.tolist())
        )
    ]
    output_schema = schema(
        cluster=INT,
        **dict.fromkeys(Z_SCORE_COLUMNS, DOUBLE),
        customers=LONG,
        rounds=INT,
    )
    return create_local_df(buyers.scored.sparkSession, rows, output_schema)


def segment_within_filters(
    store: Store, filters: DataFrame, seed: int = kmeans.SEED
) -> DataFrame:
    """Segment customers independently for each saved filter, using only its matching lines.

    RFM metrics, scaling, clusters and labels are all computed per filter, with recency relative
    to the filter's latest order. Filters with too few customers produce no rows.
    """
    by = ["filter_id"]
    baskets = sales.aggregate_category_baskets(
        Selection.covering(filters).narrow(store)
    )
    filtered_sales = FilteredSales.of(stage(baskets[BASKET_COLUMNS]), filters)
    totals = materialize(filtered_sales.customer_totals())
    latest_dates = stage(
        totals.groupBy(*by).agg(F.max("last_order_date").alias("latest"))
    )
    metrics = (
        totals.join(latest_dates, by)
        .select(*by, "customer_id", rfm.recency(col("latest")), "frequency", "monetary")
        .filter(segments.can_be_scored())
    )
    scored = materialize(standardize_within(metrics, segments.features(), by))

    fits = kmeans.fit(
        scored, Z_SCORE_COLUMNS, [N_CLUSTERS], population="filter_id", seed=seed
    ).filter("chosen")
    centroid_map = map_from_entries(
        collect_list(struct("cluster", array(*Z_SCORE_COLUMNS)))
    )
    models = fits.groupBy(col("population").alias("filter_id")).agg(
        centroid_map.alias("centroids")
    )
    centroids = [col("centroids")[cluster] for cluster in range(N_CLUSTERS)]
    clustered = segments.assign_clusters(scored.join(stage(models), by), centroids)
    return segments.label_customers(clustered, by).select(*by, *CUSTOMER_SEGMENTS.names)
