"""Distributed connected components for graphs too large for a single machine.

Each task first reduces its own edges to a spanning star forest. Large-star and small-star steps
(Kiveris et al., 2014) then merge the stars across tasks; the number of iterations is logarithmic
in the length of the longest path.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, when

from tillwise.llm.skew import salted_join
from tillwise.workspace import stage

EDGE_SCHEMA = "high long, low long"

_EDGES_PER_FOREST = 500_000


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots get no row.

    ``edges_df`` has the columns ``high`` and ``low``, with ``high > low``.
    """
    edges_df = stage(edges_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = _small_star(_large_star(edges_df))
    return edges_df.select(col("high").alias("node"), col("low").alias("root"))


def reduce_partition_edges(
    edge_batches: Iterable[np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Reduce a partition's edges, given as (2, n) arrays, to fewer with the same connectivity."""
    empty_edges = np.empty((2, 0), np.int64)
    forest = empty_edges
    for edges in edge_batches:
        forest = _contract_to_stars(np.hstack([forest, edges]))
        if forest.shape[1] > _EDGES_PER_FOREST:
            yield pa.record_batch({"high": forest[0], "low": forest[1]})
            forest = empty_edges
    yield pa.record_batch({"high": forest[0], "low": forest[1]})


def _contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Connect each node directly to its component's minimum, using hooking and pointer jumping."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    children = np.flatnonzero(parent != np.arange(len(nodes)))
    return np.stack([nodes[children], nodes[parent[children]]])


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest lower neighbour, if any."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("high", "low")
    joined_df = salted_join(edges_df, min_neighbours_df, ["low"], "left")
    return stage(
        joined_df.select("high", coalesce("lowest", "low").alias("low")).distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the smallest of them."""
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined_df = salted_join(edges_df, _min_neighbours(edges_df), ["high"])
    return stage(
        joined_df.select(high.alias("high"), col("lowest").alias("low")).distinct()
    )


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that every node is a leaf (its only neighbour is lower) or a root (all are higher)."""
    endpoints_df = edges_df.unpivot([], ["high", "low"], "end", "node")
    is_high = col("end") == "high"
    role_count = count_if(is_high) + bool_or(~is_high).cast("long")
    return (
        endpoints_df.groupBy("node")
        .agg(role_count.alias("roles"))
        .filter(col("roles") > 1)
        .isEmpty()
    )
