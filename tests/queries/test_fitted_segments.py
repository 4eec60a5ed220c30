"""Check segment RFM metrics against DuckDB and clusters against a reference k-means."""

import numpy as np
import pandas as pd
import pytest

from tests.support import brute_force
from tests.support.compare import assert_same_rows, run_sql, run_sql_to_pandas
from tillwise.operators.rfm import RFM_METRICS
from tillwise.operators.segments import (
    Z_SCORE_COLUMNS,
    SEGMENT_NAMES,
    DEFAULT_CENTROIDS,
)
from tillwise.queries import shared_sql

SCORED_BUYERS_SQL = (
    f"WITH {shared_sql.CUSTOMER_RFM} SELECT * FROM figures WHERE monetary > -1"
)

FILTERED_BUYERS_SQL = f"""
WITH {shared_sql.FILTERED_SALES},
figures AS (
    SELECT filter_id, customer_id,
           max(max(order_date)) OVER (PARTITION BY filter_id) - max(order_date) AS recency_days,
           count(DISTINCT order_id) AS frequency, sum(net_amount) AS monetary
    FROM matched GROUP BY filter_id, customer_id
)
SELECT * FROM figures WHERE monetary > -1
QUALIFY count(DISTINCT (recency_days, frequency, monetary)) OVER (PARTITION BY filter_id) >= 4
"""


def get_scaled_features(customers: pd.DataFrame) -> np.ndarray:
    return brute_force.standardize_rfm(customers[list(RFM_METRICS)].to_numpy(float))


def assert_segment_quality(customers: pd.DataFrame) -> None:
    means = customers[list(RFM_METRICS)].astype(float).groupby(customers.segment).mean()
    ranks = means.round(9).rank()
    means["score"] = ranks.frequency + ranks.monetary - ranks.recency_days
    assert (
        tuple(means.sort_values(["score", "monetary"], ascending=False).index)
        == SEGMENT_NAMES
    )

    points = get_scaled_features(customers)
    labels = customers.segment.map(SEGMENT_NAMES.index).to_numpy()
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert (brute_force.assign_clusters(points, centroids) == labels).mean() >= 0.99
    if len(customers) >= 100:
        assert brute_force.scatter(
            points, labels
        ) <= 1.05 * brute_force.best_kmeans_inertia(points, 4)


def assert_converged(clusters: pd.DataFrame, points: np.ndarray) -> None:
    assert list(clusters.cluster) == list(range(len(clusters)))
    assert clusters.z_monetary.is_monotonic_increasing
    centroids = clusters[list(Z_SCORE_COLUMNS)].to_numpy()
    labels = brute_force.assign_clusters(points, centroids)
    for row, centroid in zip(clusters.itertuples(), centroids):
        members = points[labels == row.cluster]
        assert row.customers == len(members) > 0
        assert row.cost == pytest.approx(np.square(members - centroid).sum(), abs=1e-9)
        assert np.linalg.norm(members.mean(axis=0) - centroid) <= 0.01


@pytest.mark.query("segment_customers")
def test_clusters_customers_and_labels_segments_by_rank(result, dataset):
    assert_same_rows(result.drop("segment"), run_sql(dataset, SCORED_BUYERS_SQL))
    assert_segment_quality(result.to_pandas())


@pytest.mark.query("refit_filtered_segments")
def test_segments_each_filter_independently(result, dataset):
    assert_same_rows(result.drop("segment"), run_sql(dataset, FILTERED_BUYERS_SQL))
    for _, customers in result.to_pandas().groupby("filter_id"):
        assert_segment_quality(customers)


@pytest.mark.query("fit_clusters")
def test_all_restarts_converge_and_lowest_cost_is_selected(result, dataset):
    points = get_scaled_features(run_sql_to_pandas(dataset, SCORED_BUYERS_SQL))
    actual = result.to_pandas().sort_values("cluster")
    for _, clusters in actual.groupby("restart"):
        assert_converged(clusters, points)

    costs = actual.groupby("restart").cost.sum()
    (selected_restart,) = set(actual.restart[actual.chosen])
    assert list(costs.index) == list(range(1, 11))
    assert costs[selected_restart] == pytest.approx(costs.min(), rel=1e-12)
    assert costs[selected_restart] <= 1.05 * brute_force.best_kmeans_inertia(points, 4)


@pytest.mark.query("choose_cluster_count")
def test_selects_cluster_count_with_highest_variance_ratio(result, dataset):
    points = get_scaled_features(run_sql_to_pandas(dataset, SCORED_BUYERS_SQL))
    total_ss = brute_force.scatter(points, np.zeros(len(points)))
    actual = result.to_pandas().sort_values("cluster")
    assert dict(actual.k.value_counts()) == {k: k for k in range(2, 9)}

    ratios = {}
    for k, clusters in actual.groupby("k"):
        assert_converged(clusters, points)
        within_ss = clusters.cost.sum()
        ratios[k] = (total_ss - within_ss) / (k - 1) / (within_ss / (len(points) - k))
        assert within_ss <= 1.1 * brute_force.best_kmeans_inertia(points, k)
        assert list(clusters.variance_ratio) == pytest.approx([ratios[k]] * k)
    assert set(actual.k[actual.chosen]) == {max(ratios, key=ratios.get)}


@pytest.mark.query("refine_centroids")
def test_refined_centroids_match_reference_lloyd_iterations(result, dataset):
    points = get_scaled_features(run_sql_to_pandas(dataset, SCORED_BUYERS_SQL))
    init_centroids = np.array(list(DEFAULT_CENTROIDS.values()))
    centroids, labels, iterations = brute_force.fit_kmeans(
        points, init_centroids, tolerance=0.0001
    )

    actual = result.to_pandas().sort_values("cluster")
    assert actual[list(Z_SCORE_COLUMNS)].to_numpy() == pytest.approx(centroids)
    assert list(actual.customers) == list(np.bincount(labels, minlength=4))
    assert set(actual.rounds) == {iterations}
