"""Tests for feature scaling, k-means and cluster labelling on synthetic customers."""

from decimal import Decimal

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from tests.support import brute_force
from tests.support.compare import assert_same_rows, texts, tuples
from tests.support.datasets import create_df
from tillwise.errors import NotEnoughDataError
from tillwise.operators import kmeans, segment_fitting, segments
from tillwise.operators.scaling import Scaler, standardize_within
from tillwise.operators.segments import Z_SCORE_COLUMNS, SEGMENT_NAMES, Buyers

RFM_SCHEMA = (
    "customer_id string, recency_days int, frequency long, monetary decimal(22,2)"
)
PROFILE_SCHEMA = (
    "cluster int, avg_recency_days double, avg_frequency double, avg_monetary double"
)
POINT_SCHEMA = "shop long, x double, y double"
FEATURE_COLUMNS = ["x", "y"]

# The second and third profiles tie on frequency and on the resulting score.
TYPICAL_RFM_VALUES = [(10, 12, 3000), (200, 5, 900), (40, 5, 700), (300, 1, 80)]


def buyers(spark, rfm_values: list[tuple]) -> Buyers:
    rows = [
        (f"C{n:03}", r, f, Decimal(f"{m:.2f}"))
        for n, (r, f, m) in enumerate(rfm_values)
    ]
    return Buyers.from_figures(create_df(spark, RFM_SCHEMA, rows))


def generate_points(spark, shops: int = 1):
    points = np.random.default_rng(2).normal(size=(900, 2))
    return points, create_df(
        spark, POINT_SCHEMA, [(n % shops, *point) for n, point in enumerate(points)]
    )


def test_z_scores_use_population_stddev_and_are_zero_for_constant_features(spark):
    df = create_df(spark, POINT_SCHEMA, [(1, x, 0.1) for x in (1.0, 2.0, 3.0)])
    features = {"zx": col("x"), "zy": col("y")}
    scaled_df = Scaler.fit(df, features).transform(df, features).select("zx", "zy")
    assert texts(scaled_df, ordered=True) == ["-1.22474 0", "0 0", "1.22474 0"]


def test_groups_are_standardized_independently(spark):
    df = create_df(
        spark, "shop long, x long", [(1, 1), (1, 3), (2, 100), (2, 900), (3, 5)]
    )
    scaled_df = standardize_within(df, {"z": col("x")}, ["shop"])
    assert texts(scaled_df) == ["1 1 -1", "1 3 1", "2 100 -1", "2 900 1", "3 5 0"]


def test_tied_ranks_are_averaged_and_score_ties_are_broken_by_spend(spark):
    profile_df = create_df(
        spark,
        PROFILE_SCHEMA,
        [(3 - n, *means) for n, means in enumerate(TYPICAL_RFM_VALUES)],
    )
    assert texts(
        segments.label_clusters(profile_df).select("cluster", "score", "segment")
    ) == [
        "0 -2 New / Low-Value",
        "1 2.5 At Risk",
        "2 2.5 Loyal Mid-Value",
        "3 7 Champions",
    ]


def test_raises_when_clusters_outnumber_segment_names(spark):
    profile_df = create_df(
        spark,
        PROFILE_SCHEMA,
        [(n, *means) for n, means in enumerate(TYPICAL_RFM_VALUES)],
    )
    with pytest.raises(
        SparkRuntimeException, match="more clusters than the 2 segment names"
    ):
        segments.label_clusters(profile_df, names=["Good", "Bad"]).collect()


def test_equidistant_point_is_assigned_to_first_tied_centroid(spark):
    nearest = kmeans.nearest_cluster(
        FEATURE_COLUMNS, [(5.0, 5.0), (1.0, 0.0), (-1.0, 0.0)]
    )
    assert tuples(create_df(spark, POINT_SCHEMA, [(0, 0.0, 0.0)]).select(nearest)) == [
        (1,)
    ]


def test_recovers_and_labels_well_separated_clusters(spark):
    jittered_rfm = [
        (r + n % 3, f, m * (1 + n / 1000))
        for r, f, m in TYPICAL_RFM_VALUES
        for n in range(25)
    ]
    population = buyers(spark, [*jittered_rfm, (5, 1, -1)])
    assigned_df = segment_fitting.fit_model(population).assign(population.scored)
    actual = [row.segment for row in assigned_df.orderBy("customer_id").collect()]
    assert actual == [name for name in SEGMENT_NAMES for _ in range(25)]
    assert texts(population.set_aside) == ["C100 5 1 -1.00"]


def test_inertia_is_near_optimal_despite_extreme_outlier(spark):
    rng = np.random.default_rng(4)
    inliers = [(int(rng.integers(5)), 1, rng.normal(50, 1)) for _ in range(200)]
    scored_df = buyers(spark, [*inliers, (1400, 7000, 1e6)]).scored
    points = np.array(tuples(scored_df.select(*Z_SCORE_COLUMNS)))
    costs = (
        kmeans.fit(scored_df, Z_SCORE_COLUMNS, [4, 8])
        .where("chosen")
        .groupBy("k")
        .sum("cost")
        .collect()
    )
    assert len(costs) == 2
    for k, cost in costs:
        assert cost <= 1.05 * brute_force.best_kmeans_inertia(points, k)


def test_four_distinct_points_yield_four_segments_even_when_close(spark):
    population = buyers(
        spark, [(9, 2, 50.00), (9, 2, 50.01), (9, 2, 50.02)] + [(1, 9, 9000)] * 50
    )
    assigned_df = segment_fitting.fit_model(population).assign(population.scored)
    assert assigned_df.select("segment").distinct().count() == 4


def test_rejects_three_distinct_points_regardless_of_customer_count(spark):
    with pytest.raises(NotEnoughDataError, match="4 customers with different figures"):
        segment_fitting.fit_model(buyers(spark, TYPICAL_RFM_VALUES[:3] * 10))


def test_compares_only_k_below_distinct_point_count(spark):
    comparison_df = segment_fitting.compare_cluster_counts(
        buyers(spark, TYPICAL_RFM_VALUES * 3)
    )
    assert texts(comparison_df.select("k").distinct()) == ["2", "3"]


def test_refine_matches_lloyds_algorithm_and_preserves_empty_cluster_centroid(spark):
    points, df = generate_points(spark)
    initial_centroids = [(-1.0, 0.0), (99.0, 99.0), (0.5, 0.5), (0.5, -1.0)]
    centroids, labels, iterations = brute_force.fit_kmeans(
        points, np.array(initial_centroids), tolerance=0.02
    )
    model = kmeans.refine(
        df.repartition(3), FEATURE_COLUMNS, initial_centroids, tolerance=0.02
    )

    assert model.means == pytest.approx(centroids)
    assert (model.passes, list(model.sizes)) == (iterations, list(np.bincount(labels)))
    assert list(model.means[1]) == [99, 99]


def test_refine_stops_at_max_passes(spark):
    model = kmeans.refine(
        generate_points(spark)[1],
        FEATURE_COLUMNS,
        [(0, 0), (0, 0.1)],
        tolerance=0,
        max_passes=2,
    )
    assert model.passes == 2


def test_fit_is_independent_of_partitioning_and_model_batching(spark, monkeypatch):
    _, df = generate_points(spark, shops=3)
    baseline_df = kmeans.fit(df.coalesce(1), FEATURE_COLUMNS, [3], population="shop")
    monkeypatch.setattr(kmeans, "_MODELS_PER_PASS", 20)
    monkeypatch.setattr(kmeans, "_MAX_COLLECTED_SUMS", 0)
    batched_df = kmeans.fit(df.repartition(5), FEATURE_COLUMNS, [3], population="shop")
    assert baseline_df.where("chosen").count() == 9
    assert_same_rows(batched_df, baseline_df)


def test_every_restart_converges_on_full_data_and_lowest_cost_is_chosen(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(rng.uniform(0, 90, size=(40, 2)).repeat(200, axis=0), 0.3)
    df = create_df(spark, POINT_SCHEMA, [(0, *point) for point in points])
    fits_df = kmeans.fit(df.coalesce(1), FEATURE_COLUMNS, [7])
    assert_same_rows(kmeans.fit(df.repartition(3), FEATURE_COLUMNS, [7]), fits_df)

    costs = {}
    for (restart, chosen), clusters in fits_df.toPandas().groupby(
        ["restart", "chosen"]
    ):
        centroids = clusters[FEATURE_COLUMNS].to_numpy()
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        means = [
            points[distances.argmin(axis=1) == cluster].mean(axis=0)
            for cluster in range(7)
        ]
        costs[restart, chosen] = distances.min(axis=1).sum()
        assert clusters.cost.sum() == pytest.approx(costs[restart, chosen])
        assert centroids == pytest.approx(np.array(means), abs=0.05)
    (chosen_cost,) = [cost for (_, chosen), cost in costs.items() if chosen]
    assert len(costs) == 10 and chosen_cost == pytest.approx(min(costs.values()))
    assert max(costs.values()) > 1.01 * chosen_cost
