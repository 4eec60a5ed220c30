"""Sketch tests on synthetic sales lines with cardinality far too high for exact counts."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, floor, length, lit, when

from tillwise import schemas
from tillwise.operators import sketches
from tillwise.operators.frames import create_local_df

NUM_LINES = 600_000


@pytest.fixture
def lines(spark):
    """Generate two-line orders over three days for 100,001 customers, nearly all active daily."""
    order_id = floor(col("id") / 2)
    return spark.range(NUM_LINES, numPartitions=7).withColumns(
        {
            "order_id": order_id.cast("string"),
            "customer_id": (order_id % 100_001).cast("string"),
            "order_date": date_add(lit(date(2024, 1, 1)), (order_id % 3).cast("int")),
            "region": lit("East"),
            "category": (col("id") % 2).cast("string"),
            "net_amount": col("id").cast(schemas.MONEY),
        }
    )


def test_merging_daily_summaries_does_not_double_count_ids(spark, lines):
    filters_df = create_local_df(
        spark, [(1, "All", None, None, None, None, 6)], schemas.REPORT_FILTERS
    )
    (kpis,) = sketches.estimate_kpis_from_summaries(
        sketches.daily_summaries(lines), filters_df
    ).collect()
    assert kpis.total_revenue == sum(range(NUM_LINES))
    assert kpis.approx_orders == pytest.approx(300_000, rel=0.03)
    assert kpis.approx_customers == pytest.approx(100_001, rel=0.03)


def test_daily_sketch_size_is_bounded(lines):
    max_sketch_bytes = (
        sketches.daily_summaries(lines).agg(F.max(length("order_sketch"))).first()[0]
    )
    assert max_sketch_bytes < 2**sketches.REGISTER_BITS + 100


def test_rolling_window_counts_repeat_customers_once(lines):
    daily_estimates = sketches.estimate_rolling_customers(
        lines, ["region"], days=2
    ).collect()
    assert [row.approx_customers for row in daily_estimates] == pytest.approx(
        [100_000] * 3, rel=0.03
    )


def test_quantiles_are_within_rank_error_bound(lines):
    for row in sketches.order_value_quantiles(lines, ["region"]).collect():
        assert float(row.order_value) / NUM_LINES == pytest.approx(
            row.percentile / 100, abs=0.002
        )


def test_finds_frequent_product_in_long_tail_and_excludes_product_below_threshold(
    lines,
):
    line_id = col("id")
    product_id = (
        when(line_id % 200 == 0, -1).when(line_id % 402 == 1, -2).otherwise(line_id)
    )
    (result,) = sketches.find_frequent_products(
        lines.withColumn("product_id", product_id)
    ).collect()
    assert (result.product_id, result.region_lines) == (-1, NUM_LINES)
    assert result.approx_lines == pytest.approx(NUM_LINES / 200, abs=NUM_LINES / 1_600)
