"""Clean the order feed, whose denormalized lines may be incomplete, duplicated or late-arriving.

Rows with the same ``line_id`` are exact duplicates, and a lower ``line_id`` was sent earlier.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when

from tillwise.key_filter import mark_candidates
from tillwise.schemas import ORDER_FIELDS
from tillwise.workspace import stage


def missing_field() -> Column:
    """Return the name of a line's first null order field, or null if the line is complete."""
    return coalesce(*[when(isnull(name), name) for name in ORDER_FIELDS])


def get_complete_lines(feed: DataFrame) -> DataFrame:
    """Return rows where all twelve order fields are non-null, including duplicates."""
    return feed.dropna(subset=list(ORDER_FIELDS))


def deduplicate_complete_lines(
    feed: DataFrame, columns: Sequence[str] = ORDER_FIELDS
) -> DataFrame:
    """Deduplicate complete lines, returning ``line_id`` and the given columns.

    Duplicates are detected from the IDs alone, so full rows are shuffled only for candidates.
    """
    duplicate_ids = stage(
        feed.groupBy("line_id").count().filter(col("count") > 1).select("line_id")
    )
    lines = mark_candidates(
        get_complete_lines(feed).select("line_id", *columns), duplicate_ids, "_copied"
    )
    unique_lines = lines.filter(~col("_copied"))
    duplicate_candidates = lines.filter("_copied")
    return unique_lines.unionByName(duplicate_candidates.distinct()).drop("_copied")


def get_incomplete_lines(feed: DataFrame) -> DataFrame:
    """Return distinct incomplete lines, naming the first null order field in ``missing_field``."""
    annotated = feed.withColumn("missing_field", missing_field())
    return annotated.filter(isnotnull("missing_field")).distinct()
