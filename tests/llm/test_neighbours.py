"""Test nearest-neighbour recall and scores against a brute-force search."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.made_up import with_conflicting_columns
from tests.support.compare import sorted_tuples, texts
from tests.support.datasets import create_df
from tillwise.llm import neighbours, queries
from tillwise.llm.kd_tree import KdTree

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(
    results, vectors: np.ndarray, query_ids: range, k: int = 10
) -> float:
    """Return recall@k, asserting that every score and rank is correct."""
    rows, hits = sorted_tuples(results), 0
    assert [row[:2] for row in rows] == [
        (q, rank + 1) for q in query_ids for rank in range(k)
    ]
    for i, query_id in enumerate(query_ids):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        _, _, ids, scores = zip(*rows[i * k : (i + 1) * k])
        assert scores == pytest.approx(distances[list(ids)], rel=1e-12)
        assert list(zip(scores, ids)) == sorted(zip(scores, ids))
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:k]))
    return hits / len(rows)


def test_recall_on_sample_dataset(spark, samples):
    corpus_dir = str(samples / "sf0.1")
    table = pq.read_table(f"{corpus_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    result_df = queries.embedding_neighbours(spark, corpus_dir)
    assert compute_recall(result_df, vectors, range(0, len(vectors), 100)) >= 0.95


def test_recall_across_shards_and_blocks_with_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(1)
    vectors = 3 * rng.normal(size=(20, 32))[rng.integers(20, size=3_000)]
    vectors += rng.normal(size=vectors.shape)
    vectors[::3] = vectors[0]
    vectors_df = create_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    query_df = vectors_df.filter("vec_id % 20 = 0")
    results = neighbours.find_nearest_neighbours(
        vectors_df, query_df, shard_rows=64, sample_rows=500
    ).toArrow()
    assert compute_recall(results, vectors, range(0, 3_000, 20)) >= 0.95
    assert [row[2] for row in sorted_tuples(results) if row[0] == 60] == list(
        range(0, 30, 3)
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
        [1.0],
    ]
    valid_rows = [
        (0, [1.0, 1.0]),
        (2, [1.0, 2.0]),
        (1, [2.0, 1.0]),
        (1, [2.0, 1.0]),
        (3, [4.0, 5.0]),
    ]
    rows = [
        *valid_rows,
        (3, [9.0, 9.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = with_conflicting_columns(create_df(spark, VECTOR_SCHEMA, rows))
    result_df = neighbours.find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert texts(result_df) == ["0 1 1 1", "0 2 2 1", "0 3 3 5"]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    query_df = create_df(spark, VECTOR_SCHEMA, [(0, [1.0])])
    assert neighbours.find_nearest_neighbours(
        create_df(spark, VECTOR_SCHEMA, rows), query_df
    ).isEmpty()


def test_kd_tree_yields_all_points_in_distance_order():
    points = np.random.default_rng(2).integers(6, size=(900, 3)).astype(float)
    tree = KdTree(points, leaf_size=8)
    query_point = np.array([1.2, 7.0, 2.5])
    distances = ((points - query_point) ** 2).sum(axis=1)
    visited = []
    for indices, lower_bound in tree.nearest_first(query_point, step=16):
        visited += indices.tolist()
        assert lower_bound <= np.delete(distances, visited).min(initial=np.inf) + 1e-9
    assert (
        sorted(visited) == list(range(900))
        and (np.diff(distances[visited]) >= -1e-9).all()
    )
    assert all(i in tree.leaves[leaf] for i, leaf in enumerate(tree.leaf_of(points)))


@pytest.mark.parametrize(
    ("probability", "degrees", "tabled"),
    [(0.95, 1, 3.841), (0.5, 6, 5.348), (0.99, 12, 26.217)],
)
def test_chi_square_quantiles(probability, degrees, tabled):
    assert neighbours.chi_square_quantile(probability, degrees) == pytest.approx(
        tabled, abs=1e-3
    )
