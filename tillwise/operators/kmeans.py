"""Batched k-means across multiple restarts, cluster counts and populations.

Fitting the models sequentially would take hundreds of passes over the data, so all models share
each pass. Every restart is initialized from all points with greedy k-means++ (Arthur and
Vassilvitskii, 2007), which takes one pass per centroid. Lloyd's algorithm then runs each restart to
convergence, and restarts are compared by their cost on all points.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import batched, groupby, starmap
from operator import add, attrgetter

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, lit, rint, xxhash64

from tillwise.operators import kmeans_tasks
from tillwise.operators.frames import create_local_df, make_struct, union_all
from tillwise.schemas import BOOLEAN, DOUBLE, INT, LONG, VECTOR, schema
from tillwise.workspace import cached, materialize

cloudpickle.register_pickle_by_value(kmeans_tasks)

RESTARTS = 10
SEED = 42
MAX_PASSES = 300

# A fit has converged when no centroid moves by more than this fraction of the RMS cluster radius.
FIT_TOLERANCE = 0.003
_ROUNDING_ERROR = 1e-12

# Over-relaxation factor for the step of a centroid that keeps moving in the same direction. Any
# factor below 2 still lowers the cost, and slow drifts take about half as many passes.
_OVERSHOOT = 1.9

# Maximum number of models that share a pass and are held in memory; larger jobs run in batches.
_MODELS_PER_PASS = 5_000

# Above this many rows, per-task cluster sums are merged in a shuffle before they are collected.
_MAX_COLLECTED_SUMS = 20_000


@dataclass
class Clustering:
    """A k-means model and the statistics from its latest pass over the points.

    Attributes:
        centroids: The centroids used to assign the points in that pass.
        means: The mean of each cluster's members, or the centroid itself if the cluster is empty.
        sizes: The number of members of each cluster.
        costs: Each cluster's sum of squared distances to its centroid.
        outlier: The point farthest from its centroid.
    """

    centroids: np.ndarray
    population: int = 0
    restart: int = 1
    passes: int = 0
    means: np.ndarray = field(init=False)
    sizes: np.ndarray = field(init=False)
    costs: np.ndarray = field(init=False)
    outlier: Sequence[float] | None = field(init=False)
    _last_steps: np.ndarray | float = field(init=False, default=0.0)

    @property
    def k(self) -> int:
        """The number of clusters."""
        return len(self.centroids)

    def record_pass(self, cluster_rows: Sequence[Row]) -> None:
        """Update the statistics from partial sums, given as one or more rows per non-empty cluster."""
        k, n_features = self.centroids.shape
        totals = np.zeros((k, 2 + n_features))
        for row in cluster_rows:
            totals[row.cluster] += row.sums
        sizes, costs, coordinate_sums = np.split(totals, [1, 2], axis=1)
        self.passes += 1
        self.means = np.divide(
            coordinate_sums, sizes, out=self.centroids.copy(), where=sizes > 0
        )
        self.sizes, self.costs = sizes.ravel().astype(np.int64), costs.ravel()
        self.outlier = (
            max(row.outlier for row in cluster_rows)[1:] if cluster_rows else None
        )

    def moved_centroids(self, tolerance: float) -> np.ndarray | None:
        """Return the cluster means, or None if all are within ``tolerance`` of their centroids."""
        max_shift = np.linalg.norm(self.means - self.centroids, axis=1).max()
        return self.means if max_shift > tolerance else None

    def improved_centroids(self) -> np.ndarray | None:
        """Return the next centroids, or None if converged. Reseed an empty cluster at the outlier."""
        if not self.sizes.all():
            reseeded = self.means.copy()
            reseeded[self.sizes.argmin()] = self.outlier
            return reseeded
        radius = np.sqrt(self.costs.sum() / self.sizes.sum())
        if self.moved_centroids(FIT_TOLERANCE * radius + _ROUNDING_ERROR) is None:
            return None
        steps = self.means - self.centroids
        same_direction = (steps * self._last_steps).sum(axis=1, keepdims=True) > 0
        self._last_steps = steps
        return self.centroids + steps * np.where(same_direction, _OVERSHOOT, 1)


@dataclass
class _SeedingState:
    """The k-means++ state of one restart. The sets in ``options`` differ in their last centroid."""

    population: int
    restart: int
    options: list[np.ndarray]


def nearest_cluster(
    features: Sequence[str], centroids: Sequence[Sequence[float] | Column]
) -> Column:
    """Return the index of a row's nearest centroid (the lowest on ties), without a shuffle."""

    def build_candidate(index: int, centroid: Sequence[float] | Column) -> Column:
        squares = [
            F.pow(col(name) - centroid[axis], 2) for axis, name in enumerate(features)
        ]
        return make_struct(distance=reduce(add, squares), cluster=lit(index))

    return array_min(array(*starmap(build_candidate, enumerate(centroids))))["cluster"]


def fit(
    df: DataFrame,
    features: Sequence[str],
    cluster_counts: Sequence[int],
    population: str | None = None,
    restarts: int = RESTARTS,
    seed: int = SEED,
) -> DataFrame:
    """Cluster rows by their standardized features, with several restarts per cluster count.

    Returns one row of ``(population, k, restart, cluster, *features, size, cost, chosen)`` per
    cluster, numbered in ascending order of the last feature. ``chosen`` flags the lowest-cost
    restart (the first on ties). A population with fewer than ``k`` distinct points yields no rows.

    Args:
        population: An integer column whose groups are clustered independently. By default all rows
            belong to population 0.
    """
    key_fields = {"population": LONG, "k": INT, "restart": INT, "cluster": INT}
    feature_fields = dict.fromkeys(features, DOUBLE)
    output_schema = schema(
        **key_fields, **feature_fields, size=LONG, cost=DOUBLE, chosen=BOOLEAN
    )
    spark, results = df.sparkSession, []
    if not cluster_counts:
        return create_local_df(spark, [], output_schema)
    batch_size = max(1, _MODELS_PER_PASS // (restarts * len(cluster_counts)))
    with cached(_points(df, features, population)) as points:
        for populations in batched(
            _iter_populations(points) if population else [0], batch_size
        ):
            models = _initialize_models(
                points, populations, cluster_counts, restarts, seed
            )
            _iterate_until_converged(
                points, models, Clustering.improved_centroids, MAX_PASSES
            )
            batch_df = create_local_df(spark, _iter_cluster_rows(models), output_schema)
            results.append(
                materialize(batch_df) if len(populations) == batch_size else batch_df
            )
    return union_all(results) if results else create_local_df(spark, [], output_schema)


def refine(
    df: DataFrame,
    features: Sequence[str],
    centroids: Sequence[Sequence[float]],
    tolerance: float,
    max_passes: int = MAX_PASSES,
) -> Clustering:
    """Run Lloyd's algorithm from the given centroids. Clusters keep their indices, even if empty."""
    model = Clustering(np.array(centroids, dtype=float))
    with cached(_points(df, features)) as points:
        _iterate_until_converged(
            points, [model], lambda m: m.moved_centroids(tolerance), max_passes
        )
    return model


def _points(
    df: DataFrame, features: Sequence[str], population: str | None = None
) -> DataFrame:
    group = col(population) if population else lit(0)
    # Round before hashing: a feature's last digits depend on the summation order used to scale it.
    rounded = [rint(col(name) * 1e6) for name in features]
    row_hash = xxhash64(*df.drop(*features).columns, *rounded).alias("lot")
    return df.select(group.cast("long").alias("population"), row_hash, *features)


def _n_features(points: DataFrame) -> int:
    return len(points.drop("population", "lot").columns)


def _iter_populations(points: DataFrame) -> Iterator[int]:
    populations = materialize(points.select("population").distinct())
    return (row.population for row in populations.toLocalIterator())


def _initialize_models(
    points: DataFrame,
    populations: Sequence[int],
    cluster_counts: Sequence[int],
    restarts: int,
    seed: int,
) -> list[Clustering]:
    """Initialize all models with greedy k-means++.

    The centroids for a smaller ``k`` are a prefix of those for a larger one. Each pass scores the
    candidate sets from the previous pass and samples the next candidates for each of them.
    """
    empty_centroids = np.empty((0, _n_features(points)))
    states = [
        _SeedingState(population, restart, [empty_centroids])
        for population in populations
        for restart in range(1, restarts + 1)
    ]
    models = []
    n_trials = 2 + int(np.log(max(cluster_counts)))
    for k in range(max(cluster_counts) + 1):
        samples = (
            _sample_candidates(points, states, n_trials if k else 1, [seed, k])
            if states
            else []
        )
        for state, results in zip(states, samples):
            best = (
                _argmin_cost([trials[0].cost for trials in results])
                if results[0]
                else 0
            )
            centroids = state.options[best]
            if k in cluster_counts:
                models.append(Clustering(centroids, state.population, state.restart))
            sampled_points = [
                trial.winner[1:] for trial in results[best] if trial.cost > 0
            ]
            state.options = [np.vstack([centroids, point]) for point in sampled_points]
        states = [state for state in states if state.options]
    return models


def _sample_candidates(
    points: DataFrame, states: Sequence[_SeedingState], n_trials: int, seed: list[int]
) -> list[list[list[Row]]]:
    """Return the ``cost`` and sampled point (``winner``) by state, candidate set and trial."""
    candidates = [(state, centroids) for state in states for centroids in state.options]
    models = _group_by_population(
        (state.population, centroids) for state, centroids in candidates
    )
    salts = {
        model_id: np.random.SeedSequence([*seed, state.restart]).generate_state(
            n_trials, np.uint64
        )
        for model_id, (state, _) in enumerate(candidates)
    }
    partial_results = points.mapInArrow(
        lambda batches: kmeans_tasks.sample_candidates(batches, models, salts),
        schema(model=LONG, trial=LONG, cost=DOUBLE, winner=VECTOR),
    )
    combined = partial_results.groupBy("model", "trial").agg(
        F.sum("cost").alias("cost"), F.min("winner").alias("winner")
    )
    results = [[] for _ in candidates]
    for row in sorted(combined.collect()):
        results[row.model].append(row)
    results_iter = iter(results)
    return [[next(results_iter) for _ in state.options] for state in states]


def _argmin_cost(costs: Sequence[float]) -> int:
    """Return the index of the first minimum cost, ignoring rounding error from summation order."""
    return int(np.argmax(np.array(costs) <= min(costs) * (1 + _ROUNDING_ERROR)))


def _iterate_until_converged(
    points: DataFrame,
    models: Sequence[Clustering],
    get_next_centroids: Callable[[Clustering], np.ndarray | None],
    max_passes: int,
) -> None:
    """Update the models in shared passes until each converges or reaches ``max_passes``."""
    n_partitions = points.rdd.getNumPartitions()
    while models:
        sums = _compute_partial_sums(points, models)
        if n_partitions * sum(model.k for model in models) > _MAX_COLLECTED_SUMS:
            sums = _merge_partial_sums(sums, _n_features(points))
        rows_by_model = defaultdict(list)
        for row in sums.collect():
            rows_by_model[row.model].append(row)
        unconverged = []
        for model_id, model in enumerate(models):
            model.record_pass(rows_by_model[model_id])
            centroids = get_next_centroids(model)
            if centroids is not None and model.passes < max_passes:
                model.centroids = centroids
                unconverged.append(model)
        models = unconverged


def _group_by_population(
    models: Iterable[tuple[int, np.ndarray]],
) -> kmeans_tasks.Models:
    by_population = defaultdict(dict)
    for model_id, (population, centroids) in enumerate(models):
        by_population[population][model_id] = centroids
    return by_population


def _compute_partial_sums(points: DataFrame, models: Sequence[Clustering]) -> DataFrame:
    """Assign points to clusters for every model, and compute per-partition cluster sums."""
    by_population = _group_by_population(
        (model.population, model.centroids) for model in models
    )
    return points.mapInArrow(
        lambda batches: kmeans_tasks.sum_clusters(batches, by_population),
        schema(model=LONG, cluster=LONG, outlier=VECTOR, sums=VECTOR),
    )


def _merge_partial_sums(partial_sums: DataFrame, n_features: int) -> DataFrame:
    sums = array(*[F.sum(col("sums")[index]) for index in range(2 + n_features)])
    return partial_sums.groupBy("model", "cluster").agg(
        sums.alias("sums"), F.max("outlier").alias("outlier")
    )


def _iter_cluster_rows(models: Sequence[Clustering]) -> Iterator[tuple]:
    get_key = attrgetter("population", "k")
    for key, group in groupby(sorted(models, key=get_key), get_key):
        candidates = list(group)
        best_model = candidates[
            _argmin_cost([model.costs.sum() for model in candidates])
        ]
        for model in candidates:
            for cluster, index in enumerate(np.lexsort(model.centroids.T)):
                stats = (
                    int(model.sizes[index]),
                    float(model.costs[index]),
                    model is best_model,
                )
                yield *key, model.restart, cluster, *model.centroids[
                    index
                ].tolist(), *stats
