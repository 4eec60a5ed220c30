"""Test SimHash, Hamming search and connected components against brute force on synthetic data."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, spark_partition_id

from tests.llm.made_up import documents, edge_case_rows, generate_text
from tests.support.compare import texts, tuples
from tests.support.datasets import create_df, settings
from tillwise.llm import simhash
from tillwise.llm.components import find_component_roots
from tillwise.llm.skew import salted_join


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints: set[int], max_distance: int) -> dict[int, int]:
    """Map each fingerprint to the smallest fingerprint in its connected component."""
    roots = {}
    for root in sorted(fingerprints):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += [
                    fp
                    for fp in fingerprints
                    if ((fp ^ node) % 2**64).bit_count() <= max_distance
                ]
    return roots


def test_fingerprints_and_components_match_brute_force(spark):
    rng = random.Random(3)
    rows = edge_case_rows(1_000)
    for _ in range(20):
        words = generate_text(rng, 400).split()
        for _ in range(8):
            rows.append((rng.randrange(-(10**6), 10**6), " ".join(words)))
            words[rng.randrange(400)] = "EDITED"
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = reference_components(set(fingerprints), 4)
    doc_roots = [
        (doc_id, roots[fp])
        for (doc_id, _), fp in zip(rows, fingerprints)
        if doc_id is not None
    ]
    min_id_by_root = {root: doc_id for doc_id, root in sorted(doc_roots, reverse=True)}
    expected = [
        (row[0], f"{fp:016x}", min_id_by_root.get(roots[fp]))
        for row, fp in zip(rows, fingerprints)
    ]

    assert len(set(roots.values())) < len(roots) / 2
    assert Counter(
        tuples(simhash.find_near_duplicates(documents(spark, rows)))
    ) == Counter(expected)


@pytest.mark.parametrize(("max_distance", "segments"), [(4, 3), (4, 2), (7, 4), (1, 3)])
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, max_distance, segments
):
    rng, fingerprints = random.Random(max_distance), set()
    for _ in range(300):
        value = rng.getrandbits(64)
        flipped_bits = rng.sample(range(64), max_distance + rng.randrange(2))
        fingerprints |= {
            value - 2**63,
            (value ^ sum(1 << bit for bit in flipped_bits)) - 2**63,
        }
    dense_cluster = {rng.getrandbits(14) for _ in range(300)}
    fingerprints_df = create_df(
        spark, "fingerprint long", [(value,) for value in fingerprints | dense_cluster]
    )

    edges = simhash.build_hamming_edges(
        fingerprints_df, max_distance, segments, block_size=40
    )
    expected = reference_components(fingerprints | dense_cluster, max_distance)
    assert dict(tuples(find_component_roots(edges))) == {
        node: root for node, root in expected.items() if node != root
    }


def test_dense_cluster_yields_bounded_edge_count(spark):
    edges = simhash.build_hamming_edges(
        spark.range(2_048).toDF("fingerprint"), 4, block_size=100
    )
    assert edges.count() < 10 * 2_048


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(5).sample(range(-500, 500), 60)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])]
    roots = dict(
        tuples(find_component_roots(create_df(spark, "high long, low long", edges)))
    )
    assert roots == dict.fromkeys(sorted(nodes)[1:], min(nodes))


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(30_000).withColumn("team", greatest("id", lit(20_000)))
    teams_df = spark.range(20_000, 29_000).select(
        col("id").alias("team"), lit(1).alias("known")
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        joined_df = salted_join(skewed_df, teams_df, ["team"], "left")
        partition_stats = (
            joined_df.groupBy(spark_partition_id())
            .agg(count("*"), F.sum("known"))
            .collect()
        )
    _, row_counts, match_counts = zip(*partition_stats)
    assert (sum(row_counts), sum(match_counts)) == (30_000, 29_000) and max(
        row_counts
    ) < 8_000


def test_dedup_keeps_one_row_per_component_and_preserves_schema(spark):
    rows = [
        (5, "A b c"),
        (2, "a  b c"),
        (2, "a  b c"),
        (2, "a B c"),
        (None, "a b c"),
        (None, "x"),
    ]
    docs = documents(spark, [*rows, (8, None), (7, " ")])
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes and texts(deduped_df.select("doc_id")) == [
        "None",
        "2",
        "7",
    ]


def test_empty_input_returns_empty_result(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).isEmpty()
