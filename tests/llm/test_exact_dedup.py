"""Test exact deduplication against a brute-force grouping of synthetic texts."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, count

from tests.llm.made_up import documents, edge_case_rows
from tests.support.compare import assert_same_rows, run_sql, texts, tuples
from tillwise.llm import exact_dedup, queries, queries_sql


def brute_force_dedup(rows: list[tuple]) -> Counter:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    expected = Counter()
    for text, ids in ids_by_text.items():
        canonical_id = max(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update(
            (doc_id, canonical_id, len(ids), doc_id == canonical_id, digest)
            for doc_id in ids
        )
    return expected


def test_query_matches_reference_sql(spark, sample):
    expected = run_sql(sample, queries_sql.EXACT_DUPLICATE_GROUPS)
    assert_same_rows(queries.exact_duplicate_groups(spark, sample), expected)


@pytest.mark.parametrize(
    "rows", [[], [(1, "One"), (2, "one "), *edge_case_rows(3)]], ids=["none", "odd"]
)
def test_only_identical_texts_are_grouped(spark, rows):
    result_df = exact_dedup.find_exact_duplicates(documents(spark, rows))
    assert Counter(tuples(result_df)) == brute_force_dedup(rows)


@pytest.mark.parametrize(("key_bits", "buckets"), [(63, 8), (3, 2)])
def test_index_handles_bucket_splits_hash_collisions_and_overflow_pages(
    spark, tmp_path, key_bits, buckets
):
    rows = [(n, "copied" if n % 2 else f"text {n % 3000}") for n in range(9_000)]
    docs = documents(spark, rows)
    index = exact_dedup.build_index(
        docs, str(tmp_path), bucket_bytes=20_000, key_bits=key_bits
    )
    assert Counter(tuples(index.duplicates())) == brute_force_dedup(rows)

    pages = spark.read.parquet(str(tmp_path / "pages"))
    assert pages.select("bucket").distinct().count() >= buckets
    assert pages.filter(col("text") == b"copied").count() > 1
    reopened_index = exact_dedup.TextIndex(spark, str(tmp_path))
    assert texts(reopened_index.copies_of("text 14")) == ["14", "3014", "6014"]


def test_unique_texts_are_indexed_without_storing_their_content(spark, tmp_path):
    rows = [(n, f"text {n % 990}") for n in range(1_000)]
    index = exact_dedup.build_index(documents(spark, rows), str(tmp_path))
    assert Counter(tuples(index.duplicates())) == brute_force_dedup(rows)

    pages = spark.read.parquet(str(tmp_path / "pages"))
    assert tuple(pages.agg(count("*"), count("text")).first()) == (990, 10)
    assert texts(index.copies_of("text 500")) == ["500"]
    assert texts(index.copies_of("text 5")) == ["5", "995"]
    assert texts(index.copies_of("text 990")) == []


def test_only_buckets_over_capacity_split_and_directory_doubles_as_needed():
    loads = np.array([1, 1, 1, 1, 2, 2, 9, 3])
    assert exact_dedup.grow_directory(loads, capacity=20).tolist() == [1]
    assert exact_dedup.grow_directory(loads, capacity=12).tolist() == [2, 2, 6, 7]
    assert exact_dedup.grow_directory(loads, capacity=4).tolist() == [
        2,
        2,
        2,
        2,
        6,
        6,
        14,
        15,
    ]


def test_dedup_keeps_one_row_per_text_and_preserves_schema(spark):
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (2, "b"),
        (3, None),
        (4, ""),
        (None, "c"),
        (None, "c"),
    ]
    docs = documents(spark, rows)
    deduped_df = exact_dedup.drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert texts(deduped_df.select("doc_id", "text")) == ["None c", "2 a", "2 b", "4 "]
