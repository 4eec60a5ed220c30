"""Streaming sources for the order feed and the CSV exports."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillwise import schemas
from tillwise.sources import files
from tillwise.sources.exports import is_archive, with_source_file

# Maximum files per micro-batch. Each batch is checkpointed, so a job can resume mid-backlog.
FILES_PER_BATCH = 1_000


def read_feed_stream(
    spark: SparkSession, source: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream feed lines from Parquet files arriving in a folder, or from a single file."""
    reader = _build_stream_reader(spark, files_per_batch).schema(schemas.ORDER_FEED)
    return reader.parquet(_to_stream_source_path(spark, source))


def read_export_stream(
    spark: SparkSession, source: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream raw export lines from a Parquet archive or from CSV files.

    An archive yields ``file_name`` and ``line_text``; CSV files yield `with_source_file` columns.
    """
    reader = _build_stream_reader(spark, files_per_batch)
    path = _to_stream_source_path(spark, source)
    if is_archive(source):
        return (
            reader.schema(schemas.EXPORT_LINES)
            .parquet(path)
            .select("file_name", "line_text")
        )
    return with_source_file(reader.text(path))


def _build_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    # The default maxFileAge would skip files more than a week older than the latest file seen.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def _to_stream_source_path(spark: SparkSession, path: str) -> str:
    """Convert a file path to an exact-match glob, as Spark only streams from folders and globs."""
    if not files.is_file(spark, path):
        return path
    folder, separator, file_name = path.rpartition("/")
    escaped_name = re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", file_name)
    return f"{folder}{separator}{{{escaped_name}}}"
