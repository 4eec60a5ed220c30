"""Logging helpers for job output row counts and rejected records."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillwise.operators.quality import table_counts
from tillwise.sources.tables import save_table

logger = logging.getLogger("tillwise")

_MAX_LOGGED_ROWS = 20


def report_row_counts(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Log and return the row count of each table, computed in a single Spark action."""
    collected_counts = dict(table_counts(tables).collect())
    counts = {name: collected_counts[name] for name in tables}
    logger.info(
        "Rows: %s", ", ".join(f"{name} {count:,}" for name, count in counts.items())
    )
    return counts


def warn_if_not_empty(df: DataFrame, message: str) -> None:
    """Log a warning with the row count and up to `_MAX_LOGGED_ROWS` rows if `df` is not empty."""
    sample_rows = df.limit(_MAX_LOGGED_ROWS + 1).collect()
    if sample_rows:
        count = len(sample_rows) if len(sample_rows) <= _MAX_LOGGED_ROWS else df.count()
        formatted_rows = ", ".join(
            str(tuple(row)) for row in sample_rows[:_MAX_LOGGED_ROWS]
        )
        logger.warning("%s (%d): %s", message, count, formatted_rows)


def set_aside(rejected_df: DataFrame, folder: str, message: str) -> int:
    """Quarantine rejected rows in `folder`, warn if there are any, and return the row count."""
    count = save_table(rejected_df, folder).count()
    if count:
        logger.warning("%s: %d, listed in %s", message, count, folder)
    return count
