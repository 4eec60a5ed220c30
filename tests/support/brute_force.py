"""Brute-force reference implementations of the models, written independently of the library."""

from collections.abc import Sequence
from functools import cache

import numpy as np
import pandas as pd

SEASONAL_PERIOD = 12
HORIZON = 6


def predict_holt_winters(
    values: Sequence[float],
    weights: Sequence[float],
    initial_state: Sequence[float],
    horizon: int = 0,
) -> np.ndarray:
    """Return one-step-ahead predictions followed by ``horizon`` forecasts.

    ``initial_state`` holds the level, the trend and twelve seasonal components.
    """
    alpha, beta, gamma = weights
    level, trend, *seasonals = initial_state
    predicted = []
    for month, actual in enumerate(values):
        predicted.append(level + trend + seasonals[month % SEASONAL_PERIOD])
        error = actual - predicted[-1]
        level += trend + alpha * error
        trend += alpha * beta * error
        seasonals[month % SEASONAL_PERIOD] += gamma * error
    for step in range(1, horizon + 1):
        predicted.append(
            level + step * trend + seasonals[(len(values) + step - 1) % SEASONAL_PERIOD]
        )
    return np.array(predicted)


def least_squares_predictions(
    values: Sequence[float], weights: tuple, horizon: int = 0
) -> np.ndarray:
    """Run `predict_holt_winters` from the initial state that minimizes squared error."""
    residuals = np.array(values) - predict_holt_winters(
        values, weights, [0.0] * (SEASONAL_PERIOD + 2)
    )
    initial_state = np.linalg.lstsq(
        _initial_state_design_matrix(len(values), weights), residuals, rcond=1e-10
    )[0]
    return predict_holt_winters(values, weights, initial_state.tolist(), horizon)


def grid_search_min_sse(values: Sequence[float]) -> float:
    """Return the minimum SSE over all valid smoothing parameters, in steps of 0.1."""
    return min(
        float(
            np.square(
                least_squares_predictions(values, (a / 10, b / 10, g / 10)) - values
            ).sum()
        )
        for a in range(11)
        for b in range(a + 1)
        for g in range(11 - a)
    )


def assert_least_squares_fit(
    forecast_pdf: pd.DataFrame, values: Sequence[float]
) -> None:
    """Assert that a series' predictions, ordered by month, match the best-fitting valid model."""
    ((alpha, beta, gamma),) = set(
        zip(forecast_pdf.alpha, forecast_pdf.beta, forecast_pdf.gamma)
    )
    assert 0 <= beta <= alpha <= 1 and 0 <= gamma <= 1 - alpha
    expected = least_squares_predictions(values, (alpha, beta, gamma), HORIZON)
    np.testing.assert_allclose(
        forecast_pdf.predicted, expected, atol=1e-7 * (1 + np.abs(values).max())
    )
    sse = np.square(forecast_pdf.predicted.to_numpy()[:-HORIZON] - values).sum()
    assert sse <= grid_search_min_sse(values) * (1 + 1e-9) + 1e-6


@cache
def _initial_state_design_matrix(months: int, weights: tuple) -> np.ndarray:
    basis_vectors = np.eye(SEASONAL_PERIOD + 2).tolist()
    return np.column_stack(
        [
            predict_holt_winters([0.0] * months, weights, vector)
            for vector in basis_vectors
        ]
    )


def standardize_rfm(rfm: np.ndarray) -> np.ndarray:
    """Log-transform frequency and spend, then standardize all RFM features for clustering."""
    features = np.column_stack([rfm[:, 0], np.log1p(rfm[:, 1:])])
    stddevs = np.where(np.ptp(features, axis=0) > 0, features.std(axis=0), np.inf)
    return (features - features.mean(axis=0)) / stddevs


def assign_clusters(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid."""
    return np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)


def scatter(points: np.ndarray, labels: np.ndarray) -> float:
    """Return the within-cluster sum of squares (inertia)."""
    clusters = [points[labels == label] for label in set(labels)]
    return float(
        sum(np.square(cluster - cluster.mean(axis=0)).sum() for cluster in clusters)
    )


def fit_kmeans(
    points: np.ndarray, centroids: np.ndarray, tolerance: float = 0.0
) -> tuple[np.ndarray, np.ndarray, int]:
    """Run Lloyd's algorithm and return the final centroids, last labels and iteration count."""
    iterations, shift = 0, np.inf
    while shift > tolerance and iterations < 300:
        labels = assign_clusters(points, centroids)
        new_centroids = centroids.copy()
        for label in set(labels):
            new_centroids[label] = points[labels == label].mean(axis=0)
        shift = np.linalg.norm(new_centroids - centroids, axis=1).max()
        centroids = new_centroids
        iterations = iterations + 1
    return centroids, labels, iterations


def best_kmeans_inertia(points: np.ndarray, k: int) -> float:
    """Return the lowest inertia of ten k-means runs initialized from random distinct points."""
    rng = np.random.default_rng(1)
    unique_points = np.unique(points, axis=0)
    initializations = [rng.choice(unique_points, k, replace=False) for _ in range(10)]
    return min(
        scatter(points, fit_kmeans(points, centroids)[1])
        for centroids in initializations
    )
