"""The NumPy steps of k-means that run inside Spark tasks.

This module is serialized to the executors with each task, so it imports nothing from the package.
Batches contain the population, a row hash (``lot``) used for sampling, and the features.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa

# Centroids keyed by population, then by model id.
Models = Mapping[int, Mapping[int, np.ndarray]]

# The shifts and multipliers of the SplitMix64 hash.
_MIXING_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def sample_candidates(
    batches: Iterable[pa.RecordBatch], models: Models, salts: Mapping[int, np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Compute the cost of each partial centroid set, and sample one next centroid per salt.

    Each point gets an exponentially distributed key whose rate is its squared distance to the
    nearest centroid. Taking the minimum key over all points samples in proportion to that squared
    distance. Yields one row of ``(model, trial, cost, winner)`` per model and trial, where
    ``winner`` is the minimum key followed by that point's coordinates.
    """
    costs, samples = defaultdict(float), {}
    for model_id, centroids, row_hashes, points in _iter_model_batches(batches, models):
        weights = (
            _find_nearest_centroids(points, centroids)[1]
            if len(centroids)
            else np.ones(len(row_hashes))
        )
        costs[model_id] += weights.sum()
        for trial, salt in enumerate(salts[model_id]):
            with np.errstate(divide="ignore"):
                sampling_keys = (
                    -np.log(_hash_to_uniform(row_hashes.view(np.uint64) ^ salt))
                    / weights
                )
            candidate = [sampling_keys.min(), *points[:, sampling_keys.argmin()]]
            samples[model_id, trial] = min(
                candidate, samples.get((model_id, trial), candidate)
            )
    rows = [
        {"model": model_id, "trial": trial, "cost": costs[model_id], "winner": sample}
        for (model_id, trial), sample in samples.items()
    ]
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def sum_clusters(
    batches: Iterable[pa.RecordBatch], models: Models
) -> Iterator[pa.RecordBatch]:
    """Assign a partition's points for every model of their population, and sum them by cluster.

    Yields one row of ``(model, cluster, outlier, sums)`` per non-empty cluster. ``sums`` holds the
    point count, the sum of squared distances and the coordinate sums. ``outlier`` holds the squared
    distance and coordinates of the model's worst-fitting point.
    """
    sums = defaultdict(float)
    outliers = defaultdict(list)
    for model_id, centroids, _, points in _iter_model_batches(batches, models):
        labels, distances = _find_nearest_centroids(points, centroids)
        weights = [None, distances, *points]
        sums[model_id] += np.column_stack(
            [np.bincount(labels, w, len(centroids)) for w in weights]
        )
        farthest = distances.argmax()
        outliers[model_id] = max(
            outliers[model_id], [distances[farthest], *points[:, farthest]]
        )
    rows = [
        {
            "model": model_id,
            "cluster": cluster,
            "outlier": outliers[model_id],
            "sums": cluster_sums,
        }
        for model_id, model_sums in sums.items()
        for cluster, cluster_sums in enumerate(model_sums)
        if cluster_sums[0]
    ]
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _iter_model_batches(
    batches: Iterable[pa.RecordBatch], models: Models
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the model id, centroids, row hashes and (features, n) points per batch and model."""
    for batch in batches:
        populations, row_hashes, *features = (
            column.to_numpy() for column in batch.columns
        )
        for population in models.keys() & np.unique(populations).tolist():
            mask = populations == population
            points = np.array([feature[mask] for feature in features])
            for model_id, centroids in models[population].items():
                yield model_id, centroids, row_hashes[mask], points


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distances = sum(
        (feature - centres[:, None]) ** 2
        for feature, centres in zip(points, centroids.T)
    )
    return distances.argmin(axis=0), distances.min(axis=0)


def _hash_to_uniform(bits: np.ndarray) -> np.ndarray:
    """Hash integers to uniform values in (0, 1) that appear independent even for similar inputs."""
    for shift, multiplier in _MIXING_STEPS:
        bits = (bits ^ (bits >> shift)) * np.uint64(multiplier)
    return ((bits >> 12) + 0.5) / 2**52
