"""Tests that weighting and sampling are unbiased and independent of input partitioning."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, collect_list, floor, sort_array

from tests.support.compare import sorted_tuples, texts
from tests.support.datasets import create_df, settings
from tillwise.operators import sampling

WEIGHTS = {"": "0.50", "a": "0.25", "b": "0.00", "c": "-3.00", "d": "0.01", "e": "0.24"}


@pytest.fixture
def weighted(spark):
    rows = [(key, Decimal(weight)) for key, weight in WEIGHTS.items()]
    return create_df(spark, "key string, weight decimal(22,2)", rows)


def test_sample_is_proportional_to_weights_and_skips_non_positive_weights(weighted):
    draws = sorted_tuples(sampling.weighted_sample(weighted, "key", "weight", 20_000))
    assert [draw for draw, _, _ in draws] == list(range(1, 20_001))
    shares = {
        key: n / len(draws) for key, n in Counter(key for _, key, _ in draws).items()
    }
    assert shares == pytest.approx({"": 0.5, "a": 0.25, "d": 0.01, "e": 0.24}, abs=0.01)


@pytest.mark.parametrize(
    ("kind", "number"), [("double", float), ("decimal(20,15)", Decimal)]
)
def test_tiny_weights_are_sampled_proportionally(spark, kind, number):
    rows = [(n, number("4e-10" if n else "1e-7")) for n in range(1_001)]
    weights_df = create_df(spark, f"key int, weight {kind}", rows)
    keys = [
        row.key
        for row in sampling.weighted_sample(
            weights_df, "key", "weight", 9_000
        ).collect()
    ]
    assert len(keys) == 9_000 and len(set(keys)) > 990
    assert keys.count(0) / len(keys) == pytest.approx(0.2, abs=0.02)


def test_sample_depends_on_seed_but_not_partitioning(spark, weighted):
    def draw_sample(df, seed):
        return sorted_tuples(sampling.weighted_sample(df, "key", "weight", 200, seed))

    baseline = draw_sample(weighted, seed=1)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert draw_sample(weighted.repartition(4), seed=1) == baseline
    assert draw_sample(weighted, seed=2) != baseline


def test_every_subset_of_a_group_is_equally_likely(spark):
    df = spark.range(12_000).withColumn("team", floor(col("id") / 4))
    sample_df = sampling.sample_per_group(df, ["team"], "id", n=2)
    subsets_df = sample_df.groupBy("team").agg(
        sort_array(collect_list(col("id") % 4)).alias("ids")
    )
    counts = [row["count"] for row in subsets_df.groupBy("ids").count().collect()]
    assert counts == pytest.approx([500] * 6, abs=75)

    repartitioned_sample_df = sampling.sample_per_group(
        df.repartition(3), ["team"], "id", n=2
    )
    assert sorted_tuples(repartitioned_sample_df) == sorted_tuples(sample_df)


def test_sampled_orders_include_all_line_items(spark):
    items_df = spark.range(30_000).select(
        (col("id") % 10_000).cast("string").alias("order_id")
    )
    order_sizes = (
        sampling.sample_orders(items_df, one_in=10)
        .groupBy("order_id")
        .count()
        .collect()
    )
    assert {row["count"] for row in order_sizes} == {3}
    assert len(order_sizes) == pytest.approx(1_000, abs=120)


def test_revenue_estimate_extrapolates_from_order_totals(spark):
    lines = [("O1", Decimal(1)), ("O1", Decimal(2)), ("O2", Decimal(-4))]
    sample_df = create_df(spark, "order_id string, net_amount decimal(12,2)", lines)
    (estimate,) = sampling.estimate_revenue(sample_df, [], one_in=10).collect()
    assert estimate == (2, Decimal(-10), pytest.approx((90 * 25) ** 0.5))


def test_calendar_weight_accepts_custom_factors(spark):
    days_df = create_df(spark, "day date", [(date(2020, 1, 31),), (date(2021, 12, 1),)])
    weighted_days_df = sampling.with_calendar_weight(
        days_df, "day", range(1, 13), {2021: 0.5}
    )
    assert texts(weighted_days_df) == ["2020-01-31 1", "2021-12-01 6"]
    with pytest.raises(ValueError, match="each month"):
        sampling.with_calendar_weight(days_df, "day", [1.0] * 11)
