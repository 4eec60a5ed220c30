"""Read CSV sales exports as raw text lines, with their source file and line order.

Exports are either CSV files, each with the layout defined by its header, or a Parquet archive of
lines in the declared layout. A path ending in ``.parquet`` is treated as an archive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
)

from tillwise import schemas
from tillwise.operators.ranking import running_total
from tillwise.sources import files
from tillwise.workspace import stage


def is_archive(source: str) -> bool:
    """Return whether the path is a Parquet archive of lines rather than CSV files."""
    return source.rstrip("/").endswith(".parquet")


def read_export_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read ``(line_id, file_name, line_text)`` from a CSV file, a folder of them, or an archive."""
    if is_archive(source):
        return spark.read.schema(schemas.EXPORT_LINES).parquet(
            files.require_path(spark, source)
        )
    return stage_with_line_ids(scan_csv_lines(spark, source))


def scan_csv_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read CSV files as text lines, each with its file split and scan position."""
    return with_scan_position(
        with_source_file(spark.read.text(files.require_path(spark, source)))
    )


def with_source_file(text_df: DataFrame) -> DataFrame:
    """Project a text scan or stream to ``file_name, line_text, path, split_start``."""
    # Spark URI-encodes the name. Escape literal plus signs so they are not decoded as spaces.
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    return text_df.select(
        file_name.alias("file_name"),
        col("value").alias("line_text"),
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
    )


def with_scan_position(lines: DataFrame) -> DataFrame:
    """Add ``scan_position``, increasing within each split. Must be applied directly to the scan."""
    return lines.withColumn("scan_position", monotonically_increasing_id())


def stage_with_line_ids(scanned_lines: DataFrame) -> DataFrame:
    """Assign sequential line IDs from 1 across files in name order, without sorting the lines.

    A task reads each file split in order, so a line's ID is its position in the split plus the
    line count of all earlier splits. Staging pins the split boundaries, which could otherwise
    change between scans.
    """
    lines = stage(scanned_lines)
    split_keys = ["path", "split_start"]
    split_stats = lines.groupBy("file_name", *split_keys).agg(
        count("*").alias("lines"), F.max("scan_position").alias("last_position")
    )
    offsets = running_total(split_stats, ["file_name", *split_keys], "lines").select(
        *split_keys, (col("running_total") - col("last_position")).alias("offset")
    )
    line_id = (col("scan_position") + col("offset")).alias("line_id")
    data_columns = lines.drop(*split_keys, "scan_position").columns
    return lines.join(stage(offsets), split_keys).select(line_id, *data_columns)
