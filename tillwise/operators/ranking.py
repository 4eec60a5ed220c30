"""Top-N, row numbers and running totals without moving a whole table or group to one partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    zeroifnull,
)

from tillwise.functions.columns import ColumnOrName
from tillwise.functions.money import safe_divide
from tillwise.workspace import materialize

# `monotonically_increasing_id` stores the row index within a partition in the lower 33 bits.
_ROW_INDEX_BITS = 33

_ID_RANGE_BITS = 16


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group in sort order, with a 1-based ``position``.

    Each task keeps only its local top ``n`` rows per group before the shuffle, so large groups
    do not cause skew. Spark applies this optimization automatically for small ``n``.
    """
    limit_threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if not by:
        df = df.orderBy(*order_by).limit(n)
    elif n > int(limit_threshold):
        sharded = df.withColumn("_shard", spark_partition_id())
        df = _take_top_n(sharded, [*by, "_shard"], order_by, n).drop("_shard")
    return _take_top_n(df, by, order_by, n)


def with_share_of_total(
    totals: DataFrame, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``share`` of its group total, or null if the total is zero.

    Intended for small, aggregated chart data, such as one row per region or segment.
    """
    return totals.withColumn(
        "share", safe_divide(value, F.sum(value).over(Window.partitionBy(*by)))
    )


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1. The sort order must have no ties."""
    partitioned = _range_partition_with_offsets(df, order_by, lit(0))
    return partitioned.select(*df.columns, col("_position").alias(output_col))


def number_by_id(df: DataFrame, ids: DataFrame, output_col: str) -> DataFrame:
    """Add 1-based row numbers ordered by a unique integer id, without materializing the rows.

    Fixed id ranges need no sampling, so their offsets can be computed separately from the rows.

    Args:
        ids: Only the id column of ``df``, from whichever source is cheapest to read.
    """
    (id_col,) = ids.columns
    id_range = shiftright(id_col, _ID_RANGE_BITS).alias("_id_range")
    range_counts = running_total(ids.groupBy(id_range).count(), ["_id_range"], "count")
    offset = col("running_total") - col("count")
    offsets = range_counts.select("_id_range", offset.alias("_offset"))
    row_number = F.row_number().over(Window.partitionBy("_id_range").orderBy(id_col))
    numbered = (
        df.select("*", id_range)
        .withColumn("_place", row_number)
        .join(offsets, "_id_range")
    )
    return numbered.select(
        *df.columns, (col("_offset") + col("_place")).alias(output_col)
    )


def running_total(
    df: DataFrame, order_by: Sequence[ColumnOrName], value: ColumnOrName
) -> DataFrame:
    """Add each row's ``position``, its inclusive ``running_total`` and the ``grand_total``."""
    running_window = Window.partitionBy("_range").orderBy("_position")
    return _range_partition_with_offsets(df, order_by, value).select(
        *df.columns,
        col("_position").alias("position"),
        (col("_sum_before") + F.sum(value).over(running_window)).alias("running_total"),
        col("_sum_of_all").alias("grand_total"),
    )


def _take_top_n(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def _range_partition_with_offsets(
    df: DataFrame, order_by: Sequence[ColumnOrName], value: ColumnOrName
) -> DataFrame:
    """Range-partition the rows and add the row count and sum of all preceding partitions.

    Spark samples to find the range boundaries, so the sorted rows are materialized: the offsets
    and the rows must use the same partitioning, even after executor loss. There is one row of
    offsets per shuffle partition, which bounds the size of both the window and the broadcast.
    """
    row_number = monotonically_increasing_id().bitwiseAND(2**_ROW_INDEX_BITS - 1) + 1
    partitioned = materialize(
        df.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), "_place": row_number}
        )
    )
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy("_range")
        .agg(count("*").alias("rows"), F.sum(value).alias("sum"))
        .select(
            "_range",
            zeroifnull(F.sum("rows").over(preceding_window)).alias("_rows_before"),
            zeroifnull(F.sum("sum").over(preceding_window)).alias("_sum_before"),
            F.sum("sum").over(Window.partitionBy()).alias("_sum_of_all"),
        )
    )
    position = col("_rows_before") + col("_place")
    return partitioned.join(broadcast(offsets), "_range").withColumn(
        "_position", position
    )
