"""Tests that the key filter has no false negatives and a low false positive rate."""

import pytest
from pyspark.sql.functions import col, format_string, when

from tests.support.compare import assert_same_rows
from tillwise import key_filter


def make_keyed_rows(spark, stop: int, step: int = 1):
    """Create a DataFrame with ``id`` and ``key`` columns; the first row has a null key."""
    key_col = when(col("id") > 0, format_string("K%d", "id"))
    return spark.range(0, stop, step, 2).withColumn("key", key_col)


@pytest.mark.parametrize(
    ("max_blocks", "most"), [(key_filter.MAX_BLOCKS, 2_200), (3, 20_000)]
)
def test_no_false_negatives_even_when_filter_is_saturated(
    spark, monkeypatch, max_blocks, most
):
    monkeypatch.setattr(key_filter, "MAX_BLOCKS", max_blocks)
    df = make_keyed_rows(spark, 20_000)
    keys_df = make_keyed_rows(spark, 20_000, 10).select("key")
    marked_rows = key_filter.mark_candidates(df, keys_df, "candidate").collect()
    candidate_ids = {row.id for row in marked_rows if row.candidate}
    assert len(marked_rows) == 20_000
    assert candidate_ids >= set(range(0, 20_000, 10)) and len(candidate_ids) <= most


@pytest.mark.parametrize(
    ("n_keys", "max_blocks"), [(0, 999), (50, 999), (6_000, 999), (6_000, 3)]
)
def test_prefiltered_joins_match_unfiltered_joins(
    spark, monkeypatch, n_keys, max_blocks
):
    monkeypatch.setattr(key_filter, "MAX_BLOCKS", max_blocks)
    df = make_keyed_rows(spark, 10_000).union(make_keyed_rows(spark, 20))
    keys_df = (
        make_keyed_rows(spark, 3 * n_keys, 3)
        .union(make_keyed_rows(spark, n_keys, 300))
        .select("key")
    )
    unmatched_df = df.join(keys_df, "key", "left_anti").select(df.columns)
    assert_same_rows(key_filter.anti_join(df, keys_df), unmatched_df)
    assert_same_rows(
        key_filter.narrow(df, keys_df).join(keys_df, "key"), df.join(keys_df, "key")
    )
