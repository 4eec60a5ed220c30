"""Import and export of denormalized sales lines: the full load from CSV, and the CSV export."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, isnull, spark_partition_id

from tillwise import schemas
from tillwise.errors import MalformedLinesError, MissingDataError
from tillwise.operators import constraints, layouts, parsing
from tillwise.operators.frames import first_values
from tillwise.operators.normalize import normalize
from tillwise.operators.quality import profile_dataset
from tillwise.plans.outputs import OutputPaths
from tillwise.plans.reporting import (
    logger,
    report_row_counts,
    set_aside,
    warn_if_not_empty,
)
from tillwise.session import run_concurrently, get_shuffle_partitions
from tillwise.sources import exports
from tillwise.sources.csv_tables import CsvTable
from tillwise.sources.written_store import write_store
from tillwise.store import Store
from tillwise.workspace import stage

# Spark pads part-file numbers to five digits, so with more partitions names would sort incorrectly.
MAX_EXPORT_PARTITIONS = 100_000

_OTHER_HEADER = "Files with an unexpected header"


@dataclass(frozen=True)
class LoadReport:
    """The row count of each written table, and the number of quarantined lines."""

    row_counts: dict[str, int]
    rejected_lines: int


def read_sales(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse export lines, and warn about files with an unexpected header.

    Returns every data line with its status and fields; only rejected lines keep ``line_text``.

    Args:
        strict: Raise `MalformedLinesError` if any line is rejected.
    """
    _warn_on_unexpected_headers(lines)
    return _filter_data_lines(parsing.parse_lines(lines), strict)


def load_store(source: str, outputs: OutputPaths, strict: bool = False) -> LoadReport:
    """Overwrite the store with the contents of CSV exports, and quarantine malformed lines.

    The new tables are validated against the store's constraints before they replace the old ones.
    A file is rejected and its lines quarantined if its header duplicates an order field or omits
    one with no default. If no file remains, raises `MissingDataError` and leaves the store as is.

    Args:
        source: A CSV file, a folder of CSV files, or a Parquet archive of their lines.
        strict: Fail before writing anything if any line is malformed.
    """
    stage_source = _stage_archive if exports.is_archive(source) else _stage_csv_files
    parsed = _filter_data_lines(stage_source(outputs.spark, source), strict)
    rejected = parsed.filter(parsing.is_rejected()).select(
        "line_id", "file_name", col("status").alias("reason"), "line_text"
    )

    def load_valid_lines() -> dict[str, int]:
        return import_store(normalize(parsed.filter(parsing.is_loadable())), outputs)

    def quarantine_rejected_lines() -> int:
        return set_aside(rejected, outputs.path("rejected_lines"), "Malformed lines")

    return LoadReport(
        *run_concurrently(outputs.spark, load_valid_lines, quarantine_rejected_lines)
    )


def import_store(store: Store, outputs: OutputPaths) -> dict[str, int]:
    """Validate the four tables, overwrite the persisted store and return their row counts."""
    written = write_store(store, outputs.store_folder, audit=check_store)
    return report_row_counts(written.read().tables())


def check_store(store: Store) -> None:
    """Raise `ConstraintError` if the tables violate a key, uniqueness or not-null constraint."""
    constraints.enforce_constraints(constraints.count_violations(store.tables()))


def validate_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Count store constraint violations in denormalized lines; if ``strict``, raise on any."""
    violations = constraints.count_line_violations(lines)
    if strict:
        constraints.enforce_constraints(violations)
    return violations


def sales_export(outputs: OutputPaths) -> CsvTable:
    """Return the CSV table that `export_sales` writes."""
    return CsvTable(outputs.spark, outputs.path("sales_export"), schemas.SALES_LINE)


def export_sales(lines: DataFrame, outputs: OutputPaths) -> Row:
    """Write denormalized lines to CSV in date order, and return a profile of the exported data.

    The sort key includes the source partition id, so that rows with a skewed or null date can be
    split across several files.
    """
    with_partition_id = lines.select(
        *schemas.ORDER_FIELDS, spark_partition_id().alias("origin")
    )
    sort_cols = [asc_nulls_last("order_date"), "origin", "order_id"]
    if get_shuffle_partitions(outputs.spark) > MAX_EXPORT_PARTITIONS:
        partitioned = with_partition_id.repartitionByRange(
            MAX_EXPORT_PARTITIONS, *sort_cols
        )
    else:
        partitioned = with_partition_id.repartitionByRange(*sort_cols)
    export = sales_export(outputs)
    folder = export.replace(partitioned.sortWithinPartitions(*sort_cols).drop("origin"))
    profile = profile_dataset(export.read()).first()
    logger.info(
        "Wrote %(n_rows)d lines from %(first_date)s to %(last_date)s, with %(customers)d customers "
        "and %(orders)d orders, to %(folder)s",
        {**profile.asDict(), "folder": folder},
    )
    return profile


def _stage_archive(spark: SparkSession, source: str) -> DataFrame:
    lines = stage(parsing.parse_lines(exports.read_export_lines(spark, source)))
    _warn_on_unexpected_headers(lines)
    return lines


def _stage_csv_files(spark: SparkSession, source: str) -> DataFrame:
    lines = exports.scan_csv_lines(spark, source)
    file_layouts = stage(layouts.detect_file_layouts(lines))
    warn_if_not_empty(
        file_layouts.filter(layouts.has_nonstandard_header()).select("file_name"),
        _OTHER_HEADER,
    )
    rejected_files = file_layouts.select("file_name", "refusal").dropna()
    warn_if_not_empty(rejected_files, "Refused files")
    if file_layouts.filter(isnull("refusal")).isEmpty():
        example = "".join(
            f": {name} {reason}" for name, reason in rejected_files.take(1)
        )
        raise MissingDataError(f"No readable CSV file in {source}{example}")
    return exports.stage_with_line_ids(layouts.parse_by_header(lines, file_layouts))


def _warn_on_unexpected_headers(lines: DataFrame) -> None:
    warn_if_not_empty(parsing.find_unexpected_headers(lines), _OTHER_HEADER)


def _filter_data_lines(parsed: DataFrame, strict: bool) -> DataFrame:
    if strict:
        _raise_if_malformed(parsed.filter(parsing.is_rejected()))
    return parsed.filter(~parsing.is_skipped())


def _raise_if_malformed(rejected: DataFrame) -> None:
    first_line_expr = first_values("line_id", "line_id", "file_name", "status")
    count, first_line = rejected.agg(F.count("*"), first_line_expr).first()
    if count:
        raise MalformedLinesError(
            f"Malformed lines: {count}. The first is line {first_line.line_id} of the export, "
            f"in {first_line.file_name} ({first_line.status})"
        )
