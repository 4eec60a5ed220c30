"""Approximate nearest neighbour search using stable projections and a kd-tree (Sun et al., 2014).

A low-dimensional Gaussian projection scales each squared distance by a chi-square variable.
Candidates are visited in order of projected distance and verified against their original vectors.
The search stops once the chi-square test indicates, at the given confidence, that any point closer
than the current k-th neighbour would already have been visited.

The top of the tree is fitted to a bounded sample and partitions all rows into shards; tasks build
the subtrees. A query probes its home shard first, and the same test on the resulting distance bound
selects the other shards to probe. Oversized cells and query groups are split evenly to limit skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    inline,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tillwise.functions.draws import deterministic_uniform
from tillwise.llm.batches import list_column, offsets, concat_ranges
from tillwise.llm.kd_tree import KdTree, squared_norms
from tillwise.operators.ranking import top_n_per_group
from tillwise.session import get_shuffle_partitions
from tillwise.workspace import stage

_LEAF_ROWS = 64
_VERIFY_BATCH_SIZE = 256
_PROBE_BATCH_SIZE = 8_192
_SAMPLES_PER_CELL = 8

_RESULT_SCHEMA = pa.schema(
    {
        "ids": pa.list_(pa.int64()),
        "distances": pa.list_(pa.float64()),
        "bound": pa.float64(),
    }
)


@dataclass(frozen=True)
class _SearchParams:
    """Search parameters sent to each task. ``reach`` is the stopping test's chi-square quantile."""

    directions: np.ndarray
    k: int
    reach: float

    def vectors(self, rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        values = (
            pa.chunked_array(rows["embedding"]).combine_chunks().flatten().to_numpy()
        )
        return values.astype(np.float64).reshape(-1, len(self.directions))

    def project(self, vectors: np.ndarray) -> np.ndarray:
        # Unlike matmul, einsum rounds identical vectors the same way regardless of row position.
        return np.einsum("ij,jk->ik", vectors, self.directions)

    def may_stop(
        self, projected_sq_distance: np.ndarray | float, bound: float
    ) -> np.ndarray | bool:
        """Return whether a point within ``bound`` is unlikely at this squared projected distance."""
        return projected_sq_distance > self.reach * bound * bound


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    num_projections: int = 12,
    confidence: float = 0.97,
    shard_rows: int = 8_192,
    sample_rows: int = 65_536,
    seed: int = 42,
) -> DataFrame:
    """Return each query's k neighbours as ``query_id``, ``rank``, ``vec_id`` and Euclidean ``score``.

    Both inputs need ``vec_id`` and ``embedding``; a query never matches its own id. Each true
    neighbour is found with a probability of roughly ``confidence`` or higher, and scores are exact.
    Ties are broken by the smaller id. If there are fewer than k candidates, all are returned. Every
    row is indexed: ``sample_rows`` only caps the sample used to compute the shard boundaries.

    Rows are skipped if the id is null, or if the vector is null, all zeros, has non-finite values or
    differs from the most common dimension. Neighbours are deduplicated by id, keeping the minimum
    distance. Empty input gives empty output. Other columns are ignored regardless of their names.
    """
    if not 0 < confidence < 1 or k < 1:
        raise ValueError(
            "The confidence must lie between 0 and 1, and k must be positive"
        )
    length = size("embedding")
    length_counts = (
        _filter_valid_vectors(vectors).groupBy(length.alias("length")).count()
    )
    dimension, num_vectors = length_counts.orderBy(desc("count"), "length").first() or (
        1,
        0,
    )
    vectors, queries = (
        _filter_valid_vectors(rows).where(length == dimension)
        for rows in (vectors, queries)
    )
    directions = np.random.default_rng(seed).standard_normal(
        (dimension, num_projections)
    )
    search = _SearchParams(
        directions, k, chi_square_quantile(confidence, num_projections)
    )

    top = _fit_partition_tree(
        vectors, search, num_vectors, shard_rows, sample_rows, seed
    )
    vectors_with_cells = stage(_assign_cells(vectors, search, top))
    cell_sizes = vectors_with_cells.groupBy("cell").count().toArrow()
    shards_per_cell = np.ones(len(top.leaves), np.int64)
    shards_per_cell[cell_sizes["cell"].to_numpy()] = -(
        -cell_sizes["count"].to_numpy() // shard_rows
    )
    shards = _assign_shards(vectors_with_cells, shards_per_cell)

    home_probes = _assign_shards(_assign_cells(queries, search, top), shards_per_cell)
    home_results = stage(
        _probe_shards(
            shards, home_probes.withColumn("bound", lit(math.inf)), search, shard_rows
        )
    )
    bounded_queries = home_results.select("vec_id", "embedding", "bound", "shard")
    cross_shard_probes = bounded_queries.mapInArrow(
        partial(_route_queries, search, top, shards_per_cell), bounded_queries.schema
    )
    results = home_results.unionByName(
        _probe_shards(shards, cross_shard_probes, search, shard_rows)
    )

    candidates = results.select(
        col("vec_id").alias("query_id"), inline(arrays_zip("ids", "distances"))
    )
    unique_candidates = candidates.groupBy("query_id", col("ids").alias("vec_id")).agg(
        F.min("distances").alias("score")
    )
    ranked = top_n_per_group(unique_candidates, ["query_id"], ["score", "vec_id"], k)
    return ranked.select("query_id", col("position").alias("rank"), "vec_id", "score")


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile (inverse CDF) by bisection."""

    def cdf(value: float) -> float:
        powers = (degrees_of_freedom / 2 + term for term in range(int(value) + 100))
        return sum(
            math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 10.0 * degrees_of_freedom + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_rows = rows.where(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_rows.select(col("vec_id").cast("long"), "embedding")


def _fit_partition_tree(
    vectors: DataFrame,
    search: _SearchParams,
    num_vectors: int,
    shard_rows: int,
    sample_rows: int,
    seed: int,
) -> KdTree:
    """Fit a kd-tree to a projected sample, sizing each leaf to cover slightly less than a shard."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"point": list_column(search.project(search.vectors(batch)))}
            )

    sampling_rate = min(1.0, sample_rows / max(num_vectors, 1))
    sample = vectors.where(
        deterministic_uniform("vec_id", seed, "tree") < sampling_rate
    )
    projected = sample.mapInArrow(project, "point array<double>")
    points = projected.orderBy(xxhash64("point")).limit(sample_rows).toArrow()["point"]
    points = (
        points.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, search.directions.shape[1])
    )
    return KdTree(points, max(_SAMPLES_PER_CELL, 0.9 * sampling_rate * shard_rows))


def _assign_cells(rows: DataFrame, search: _SearchParams, top: KdTree) -> DataFrame:
    @arrow_udf("long")
    def find_cell(embeddings: pa.Array) -> pa.Array:
        vectors = search.vectors(pa.table({"embedding": embeddings}))
        return pa.array(top.leaf_of(search.project(vectors)))

    return rows.withColumn("cell", find_cell("embedding"))


def _assign_shards(rows: DataFrame, parts: np.ndarray) -> DataFrame:
    """Hash-partition each cell's rows into shards. The tree's sample size bounds the cell count."""
    layout = {
        "cell": np.arange(len(parts)),
        "first": offsets(parts)[:-1],
        "parts": parts,
    }
    cells = broadcast(rows.sparkSession.createDataFrame(pa.table(layout)))
    shard = col("first") + pmod(xxhash64("vec_id", "embedding"), col("parts"))
    return rows.join(cells, "cell", "left").select(
        "vec_id", "embedding", shard.alias("shard")
    )


def _route_queries(
    search: _SearchParams,
    top: KdTree,
    parts: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Route each query to all non-home shards whose cells are not pruned by the stopping test."""
    shard_offsets = offsets(parts)
    for batch in batches:
        points = search.project(search.vectors(batch))
        queries = batch.drop_columns("shard")
        for row_index, (point, bound, home_shard) in enumerate(
            zip(points, batch["bound"], batch["shard"])
        ):
            cells = np.flatnonzero(
                ~search.may_stop(top.leaf_distances(point), bound.as_py())
            )
            shards = np.setdiff1d(
                concat_ranges(shard_offsets[cells], parts[cells]),
                home_shard.as_py(),
                True,
            )
            for start in range(0, len(shards), _PROBE_BATCH_SIZE):
                shard_batch = pa.array(shards[start : start + _PROBE_BATCH_SIZE])
                yield queries.take(np.full(len(shard_batch), row_index)).append_column(
                    "shard", shard_batch
                )


def _probe_shards(
    shards: DataFrame, probes: DataFrame, search: _SearchParams, block_rows: int
) -> DataFrame:
    """Run each probe against its shard, in blocks of about ``block_rows`` queries."""
    block_counts = stage(
        probes.groupBy("shard").agg(ceil(count("*") / block_rows).alias("blocks"))
    )

    def group_by_block(rows: DataFrame, block: Column) -> GroupedData:
        rows_with_blocks = (
            rows.join(block_counts, "shard")
            .select(*rows.columns, block)
            .toDF(*rows.columns, "block")
        )
        # Search cost scales with rows times queries, so partitions must not be coalesced by size.
        repartitioned = rows_with_blocks.repartition(
            get_shuffle_partitions(rows.sparkSession), "shard", "block"
        )
        return repartitioned.groupBy("shard", "block")

    grouped_vectors = group_by_block(
        shards, explode(sequence(lit(0), col("blocks") - 1))
    )
    grouped_probes = group_by_block(
        probes, pmod(xxhash64("embedding", "vec_id"), col("blocks"))
    )
    schema = StructType(
        [*probes.drop("bound").schema, *from_arrow_schema(_RESULT_SCHEMA)]
    )
    return grouped_vectors.cogroup(grouped_probes).applyInArrow(
        partial(_search_shard, search), schema
    )


def _search_shard(search: _SearchParams, rows: pa.Table, queries: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    ids = rows["vec_id"].to_numpy()
    vectors = search.vectors(rows)
    tree = KdTree(search.project(vectors), _LEAF_ROWS)
    query_vectors = search.vectors(queries)
    results = [
        _verify_candidates(
            search, tree.nearest_first(point, _VERIFY_BATCH_SIZE), ids, vectors, *query
        )
        for point, *query in zip(
            search.project(query_vectors),
            queries["vec_id"].to_numpy(),
            query_vectors,
            queries["bound"].to_numpy(),
        )
    ]
    result_table = queries.select(["vec_id", "embedding", "shard"])
    for i, field in enumerate(_RESULT_SCHEMA):
        result_table = result_table.append_column(
            field, pa.array([row[i] for row in results], field.type)
        )
    return result_table


def _verify_candidates(
    search: _SearchParams,
    candidates: Iterator[tuple[np.ndarray, float]],
    ids: np.ndarray,
    vectors: np.ndarray,
    query_id: int,
    query: np.ndarray,
    bound: float,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Verify candidates until the stopping test passes; return top-k ids, distances and new bound."""
    best_ids = np.empty(0, np.int64)
    best_distances = np.empty(0)
    for indices, lower_bound in candidates:
        distances = np.sqrt(squared_norms(vectors[indices] - query))
        is_match = (distances <= bound) & (ids[indices] != query_id)
        if is_match.any():
            best_ids = np.append(best_ids, ids[indices][is_match])
            best_distances = np.append(best_distances, distances[is_match])
            order = np.lexsort((best_ids, best_distances))
            first_occurrences = np.sort(
                np.unique(best_ids[order], return_index=True)[1]
            )
            order = order[first_occurrences[: search.k]]
            best_ids = best_ids[order]
            best_distances = best_distances[order]
            if len(best_distances) == search.k:
                bound = best_distances[-1]
        if search.may_stop(lower_bound, bound):
            break
    return best_ids, best_distances, bound
