"""Streaming deduplication and exact distinct counts of lines, orders and customers."""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tillwise.operators.feed import get_complete_lines
from tillwise.operators.frames import explode_structs, make_struct


def deduplicate_stream(stream: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Emit the first row for each key. Rows that share a key must be exact duplicates.

    Spark's streaming deduplication shuffles every row, so a heavily duplicated row would skew a
    single task. To limit this, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.cast(batch.schema).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key_columns)
    )


def deduplicate_feed_lines(feed: DataFrame, *columns: str) -> DataFrame:
    """Return ``line_id`` and the given columns of complete feed lines, deduplicated by line ID."""
    return deduplicate_stream(
        get_complete_lines(feed).select("line_id", *columns), ["line_id"]
    )


def build_additive_facts(
    feed: DataFrame, group_keys: Sequence[str], distinct_counts: Mapping[str, str]
) -> DataFrame:
    """Convert complete feed lines to additive facts that sum to revenue and exact distinct counts.

    Streaming does not support distinct aggregations, and collecting a set per group would grow one
    state row without bound. Instead, each line is exploded into one fact for the line and one for
    each counted ID, and the facts are deduplicated within their group. The state store holds one
    small row per fact, evenly distributed across tasks.

    Returns the ``group_keys`` columns, a 0/1 indicator column for each count, and ``net_amount``
    and ``line_date``, which are null except in line facts.

    Args:
        distinct_counts: Maps each output count name to the column whose distinct values it counts.
    """

    def build_fact(kind: str, id_column: Column) -> Column:
        is_line = lit(kind == "line")
        return make_struct(
            kind=lit(kind),
            subject=id_column.cast("string"),
            net_amount=when(is_line, col("net_amount")),
            line_date=when(is_line, col("order_date")),
        )

    id_columns = {"line": "line_id", **distinct_counts}
    exploded = explode_structs(
        build_fact(kind, col(name)) for kind, name in id_columns.items()
    )
    facts = deduplicate_stream(
        get_complete_lines(feed).select(*group_keys, exploded),
        [*group_keys, "kind", "subject"],
    )
    indicators = [
        (col("kind") == name).cast("long").alias(name) for name in distinct_counts
    ]
    return facts.select(*group_keys, *indicators, "net_amount", "line_date")
