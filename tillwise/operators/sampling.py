"""Weights and deterministic sampling. A seed selects the same rows regardless of partitioning."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    element_at,
    explode,
    floor,
    lit,
    month,
    sequence,
    sqrt,
    when,
)

from tillwise.functions.draws import deterministic_uniform
from tillwise.functions.money import safe_divide, round_money, total
from tillwise.operators.ranking import running_total, top_n_per_group

SEED = 42

# Order volume relative to a baseline month (January to December) and a baseline year.
MONTH_FACTORS = (0.75, 0.8, 0.9, 0.95, 1.0, 1.05, 1.05, 1.0, 1.0, 1.15, 1.35, 1.5)
YEAR_FACTORS: Mapping[int, float] = {2023: 0.9, 2024: 1.0, 2025: 1.12}

# Maximum number of bins over [0, 1) for the range join in weighted sampling.
_MAX_SLICES = 100_000


def with_calendar_weight(
    df: DataFrame,
    date_col: str,
    month_factors: Sequence[float] = MONTH_FACTORS,
    year_factors: Mapping[int, float] = YEAR_FACTORS,
) -> DataFrame:
    """Add ``weight``: the date's month factor times its year factor (1 for an unlisted year)."""
    if len(month_factors) != len(MONTH_FACTORS):
        raise ValueError(
            f"Expected a factor for each month, but got {len(month_factors)}"
        )
    month_weights = lit([float(factor) for factor in month_factors])
    year_weight = lit(1.0)
    for year, factor in year_factors.items():
        year_weight = when(F.year(date_col) == year, float(factor)).otherwise(
            year_weight
        )
    return df.withColumn(
        "weight", element_at(month_weights, month(date_col)) * year_weight
    )


def weighted_sample(
    df: DataFrame, key: str, weight_col: str, n: int, seed: int = SEED
) -> DataFrame:
    """Sample ``n`` rows with replacement, in proportion to a positive weight, numbered in ``draw``.

    Each row gets an interval of [0, 1) proportional to its weight, and each draw is a uniform
    point in [0, 1). Assigning both to equal-width bins turns the range join into an equi-join.

    Args:
        key: A unique column that fixes the row order, making the result deterministic.
        weight_col: A numeric column of any type and scale. Rows with non-finite weights are
            never sampled.
    """
    n_bins = min(n, _MAX_SLICES)

    def get_bin(point_col: str) -> Column:
        return floor(col(point_col) * n_bins)

    weight = col(weight_col)
    intervals = (
        running_total(df.filter((weight > 0) & (weight < math.inf)), [key], weight)
        .withColumn("_from", safe_divide(col("running_total") - weight, "grand_total"))
        .withColumn("_until", safe_divide("running_total", "grand_total"))
        .withColumn("_slice", explode(sequence(get_bin("_from"), get_bin("_until"))))
    )
    draws = (
        df.sparkSession.range(1, n + 1)
        .select(col("id").cast("int").alias("draw"))
        .withColumn("_point", deterministic_uniform("draw", seed, "weighted sample"))
        .withColumn("_slice", get_bin("_point"))
    )
    point = col("_point")
    sampled = draws.join(intervals, "_slice").filter(
        (col("_from") <= point) & (point < col("_until"))
    )
    return sampled.select("draw", *df.columns)


def sample_per_group(
    df: DataFrame, by: Sequence[str], key: str, n: int, seed: int = SEED
) -> DataFrame:
    """Sample up to ``n`` rows per group uniformly without replacement.

    Adds ``slot`` and ``group_size`` columns.

    Args:
        key: A column that is unique within each group.
    """
    randomized = df.withColumn(
        "_lot", deterministic_uniform(key, seed, "sample per group")
    )
    sampled = top_n_per_group(randomized, by, ["_lot", key], n)
    group_sizes = df.groupBy(*by).agg(count("*").alias("group_size"))
    return sampled.join(group_sizes, list(by)).select(
        *df.columns, col("position").alias("slot"), "group_size"
    )


def sample_orders(items: DataFrame, one_in: int, seed: int = SEED) -> DataFrame:
    """Sample orders independently with probability ``1 / one_in`` and return all their items."""
    return items.filter(
        deterministic_uniform("order_id", seed, "order sample") < 1 / one_in
    )


def estimate_revenue(sample: DataFrame, by: Sequence[str], one_in: int) -> DataFrame:
    """Estimate revenue and its standard error per group from `sample_orders` (Horvitz-Thompson)."""
    order_value = col("value")
    variance = F.sum(F.pow(order_value, 2)) * (one_in * (one_in - 1))
    return (
        sample.groupBy(*by, "order_id")
        .agg(total("net_amount").alias("value"))
        .groupBy(*by)
        .agg(
            count("*").alias("sampled_orders"),
            round_money(F.sum(order_value) * one_in).alias("estimated_revenue"),
            sqrt(variance).alias("standard_error"),
        )
    )
