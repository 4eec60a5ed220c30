"""Tests for distributed row numbering, running totals and top-N, against an in-memory sort."""

from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import desc

from tests.support.compare import sorted_tuples, texts
from tests.support.datasets import create_df, settings
from tillwise.operators import ranking

SCHEMA = "id long, team string, points long"
_random = Random(5)
ROWS = [
    (n, _random.choice("aaab"), _random.choice([7, 7, 7, -3, n])) for n in range(600)
]
RANKED_ROWS = sorted(ROWS, key=lambda row: (-row[2], row[0]))


@pytest.fixture
def rows(spark):
    """Yield `ROWS` as a DataFrame, with AQE partition coalescing disabled."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield create_df(spark, SCHEMA, ROWS).repartition(5)


def test_row_numbers_are_contiguous_across_partitions(rows):
    numbered_df = ranking.number_rows(rows, [desc("points"), "id"], "number")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert sorted_tuples(numbered_df) == sorted(
        (*row, n) for n, row in enumerate(RANKED_ROWS, 1)
    )


def test_running_totals_accumulate_across_partitions(rows):
    totals = list(accumulate(points for _, _, points in RANKED_ROWS))
    expected = [
        (*row, n + 1, totals[n], totals[-1]) for n, row in enumerate(RANKED_ROWS)
    ]
    result_df = ranking.running_total(rows, [desc("points"), "id"], "points")
    assert sorted_tuples(result_df) == sorted(expected)


@pytest.mark.parametrize("automatic_up_to", ["1000", "2"])
def test_top_n_is_identical_with_and_without_window_group_limit(
    spark, rows, automatic_up_to
):
    expected = [
        (*row, rank)
        for team in "ab"
        for rank, row in enumerate(
            [row for row in RANKED_ROWS if row[1] == team][:50], 1
        )
    ]
    with settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": automatic_up_to}
    ):
        top_n_df = ranking.top_n_per_group(rows, ["team"], [desc("points"), "id"], 50)
        assert sorted_tuples(top_n_df) == sorted(expected)


def test_shares_are_null_when_group_total_is_zero(spark):
    totals_df = create_df(
        spark, SCHEMA, [(1, "a", 1), (2, "a", 3), (3, "b", 2), (4, "b", -2)]
    )
    shares_df = ranking.with_share_of_total(totals_df, "points", ["team"]).select(
        "id", "share"
    )
    assert texts(shares_df) == ["1 0.25", "2 0.75", "3 None", "4 None"]
