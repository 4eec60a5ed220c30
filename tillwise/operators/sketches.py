"""Approximate reports built on mergeable sketches, whose size is bounded regardless of data volume.

Revenue and row counts stay exact; only distinct counts, quantiles and frequencies are estimated.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
    zeroifnull,
)

from tillwise.functions.money import total
from tillwise.operators import rfm
from tillwise.operators.filters import fill_missing_filters, match_filters
from tillwise.operators.frames import join_lookup
from tillwise.operators.timeline import build_date_spine
from tillwise.schemas import TOTAL
from tillwise.workspace import materialize

# 2**14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of 0.8%.
REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

PERCENTILES = (25, 50, 75, 90, 99)
QUINTILES = (0.2, 0.4, 0.6, 0.8)


def daily_summaries(lines: DataFrame) -> DataFrame:
    """Aggregate exact revenue and order and customer HLL sketches by day, region and category."""
    return lines.groupBy("order_date", "region", "category").agg(
        total("net_amount").alias("revenue"),
        _distinct_sketch("order_id").alias("order_sketch"),
        _distinct_sketch("customer_id").alias("customer_sketch"),
    )


def estimate_kpis_from_summaries(summaries: DataFrame, filters: DataFrame) -> DataFrame:
    """Return revenue and estimated order and customer counts for each saved filter.

    Uses only the summaries, without scanning the sales lines.
    """
    kpis = (
        match_filters(summaries, filters)
        .groupBy("filter_id")
        .agg(
            total("revenue").alias("total_revenue"),
            hll_sketch_estimate(hll_union_agg("order_sketch")).alias("approx_orders"),
            hll_sketch_estimate(hll_union_agg("customer_sketch")).alias(
                "approx_customers"
            ),
        )
    )
    return fill_missing_filters(kpis, filters)


def estimate_rolling_customers(
    orders: DataFrame, keys: Sequence[str], days: int = 30
) -> DataFrame:
    """Return revenue and estimated distinct customers over the trailing ``days``, per key and day.

    Orders are pre-aggregated into daily sketches, so the window merges only one row per day.
    """
    daily = materialize(
        orders.groupBy(*keys, "order_date").agg(
            total("net_amount").alias("revenue"),
            _distinct_sketch("customer_id").alias("buyers"),
        )
    )
    daily_sales = daily.withColumnRenamed("order_date", "calendar_date")
    filled = join_lookup(
        build_date_spine(daily, keys),
        daily_sales,
        [*keys, "calendar_date"],
        ["revenue", "buyers"],
    )
    rolling_window = (
        Window.partitionBy(*keys).orderBy("calendar_date").rowsBetween(1 - days, 0)
    )
    approx_customers = hll_sketch_estimate(hll_union_agg("buyers").over(rolling_window))
    return filled.select(
        *keys,
        "calendar_date",
        zeroifnull(F.sum("revenue").over(rolling_window)).cast(TOTAL).alias("revenue"),
        zeroifnull(approx_customers).alias("approx_customers"),
    )


def order_value_quantiles(
    orders: DataFrame, keys: Sequence[str], percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return approximate order value percentiles, one row per group and percentile."""
    fractions = [percentile / 100 for percentile in percentiles]
    aggregated = orders.groupBy(*keys).agg(
        count("*").alias("orders"),
        percentile_approx("net_amount", fractions, QUANTILE_ACCURACY).alias(
            "order_value"
        ),
        lit(list(percentiles)).alias("percentile"),
    )
    pairs = inline(arrays_zip("percentile", "order_value"))
    return aggregated.select(*keys, "orders", pairs).select(
        *keys, "percentile", "orders", "order_value"
    )


def rfm_scores(metrics: DataFrame) -> DataFrame:
    """Score each RFM metric from 1 (worst) to 5 (best) by quintile, without a global sort."""
    metrics = materialize(metrics)
    quintiles = [
        percentile_approx(name, QUINTILES, QUANTILE_ACCURACY)
        for name in rfm.RFM_METRICS
    ]
    cutoffs = dict(zip(rfm.RFM_METRICS, metrics.agg(*quintiles).first()))

    def count_cutoffs_below(name: str) -> Column:
        return sum(
            ((col(name) > cutoff).cast("int") for cutoff in cutoffs[name] or []), lit(0)
        )

    return metrics.withColumns(
        {
            "r_score": len(QUINTILES) + 1 - count_cutoffs_below("recency_days"),
            "f_score": 1 + count_cutoffs_below("frequency"),
            "m_score": 1 + count_cutoffs_below("monetary"),
        }
    )


def find_frequent_products(lines: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find products on at least ``min_share`` of a region's lines, using a frequent-items sketch.

    A sketch that tracks n products has a count error of at most 3.5/n of the lines, here an eighth
    of ``min_share``. A threshold of ``0.75 * min_share`` therefore gives no false negatives above
    ``min_share`` and no false positives below half of it.
    """
    k = math.ceil(2 / min_share)
    max_tracked = math.ceil(3.5 * 8 / min_share)
    top_k = call_function("approx_top_k", col("product_id"), lit(k), lit(max_tracked))
    return (
        lines.groupBy("region")
        .agg(count("*").alias("region_lines"), top_k.alias("top"))
        .select(
            "region", inline("top").alias("product_id", "approx_lines"), "region_lines"
        )
        .filter(col("approx_lines") >= 0.75 * min_share * col("region_lines"))
    )


def _distinct_sketch(column: str) -> Column:
    """Build an HLL sketch of an id column, hashing first because HLL ignores empty strings."""
    return hll_sketch_agg(xxhash64(column), REGISTER_BITS)
