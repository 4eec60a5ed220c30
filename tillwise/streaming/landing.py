"""Exactly-once ingestion of raw feed lines and CSV export files into landing tables."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, datediff, lit, zeroifnull

from tillwise import schemas
from tillwise.functions.dates import utc_date
from tillwise.functions.money import total
from tillwise.operators import layouts, parsing
from tillwise.operators.feed import get_complete_lines, get_incomplete_lines
from tillwise.operators.frames import union_all
from tillwise.schemas import DATE, LONG, TEXT, TOTAL
from tillwise.session import run_concurrently
from tillwise.sources.exports import with_scan_position
from tillwise.sources.tables import AppendTable
from tillwise.streaming.dedup import deduplicate_stream
from tillwise.streaming.job import StreamJob, with_batch_staging
from tillwise.workspace import staged

_LOADED_LINES_SCHEMA = schemas.schema(
    file_name=TEXT, **schemas.column_types(schemas.SALES_LINE)
)
_REJECTED_LINES_SCHEMA = schemas.schema(file_name=TEXT, reason=TEXT, line_text=TEXT)
_LOAD_AUDIT_SCHEMA = schemas.schema(
    file_name=TEXT,
    loaded=LONG,
    rejected=LONG,
    skipped=LONG,
    revenue=TOTAL,
    first_date=DATE,
    last_date=DATE,
)


@dataclass(frozen=True)
class LandedFeed:
    """The output tables of `land_lines`."""

    accepted: AppendTable
    quarantine: AppendTable

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "LandedFeed":
        """Return the tables in a job's folder."""
        return cls(
            AppendTable(spark, f"{folder}/accepted", schemas.ORDER_FEED),
            AppendTable(spark, f"{folder}/quarantine", schemas.QUARANTINED_FEED),
        )

    def arrivals(self) -> DataFrame:
        """Return each line's destination, quarantine reason and order-to-send delay in days."""
        accepted = self.accepted.read().withColumn("destination", lit("accepted"))
        quarantined = self.quarantine.read().withColumn(
            "destination", lit("quarantine")
        )
        return union_all([accepted, quarantined]).select(
            "line_id",
            "destination",
            "missing_field",
            "order_id",
            "order_date",
            "net_amount",
            datediff(utc_date("sent_at"), "order_date").alias("days_late"),
        )


@dataclass(frozen=True)
class LandedExports:
    """The output tables of `build_load_exports_job`."""

    lines: AppendTable
    quarantine: AppendTable
    entries: AppendTable

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "LandedExports":
        """Return the tables in a job's folder."""
        return cls(
            AppendTable(spark, f"{folder}/lines", _LOADED_LINES_SCHEMA),
            AppendTable(spark, f"{folder}/quarantine", _REJECTED_LINES_SCHEMA),
            AppendTable(spark, f"{folder}/ledger", _LOAD_AUDIT_SCHEMA),
        )

    def ledger(self) -> DataFrame:
        """Aggregate load audit entries by file. An archived file may span several micro-batches."""
        return (
            self.entries.read()
            .groupBy("file_name")
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("loaded", "rejected", "skipped")
                ],
                total("revenue").alias("revenue"),
                F.min("first_date").alias("first_date"),
                F.max("last_date").alias("last_date"),
            )
        )


def land_lines(feed: DataFrame, folder: str) -> StreamJob:
    """Build a job that deduplicates the feed, appends complete lines and quarantines the rest."""
    spark = feed.sparkSession
    tables = LandedFeed.at(spark, folder)

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            partial(tables.accepted.append, get_complete_lines(lines), batch_id),
            partial(tables.quarantine.append, get_incomplete_lines(lines), batch_id),
        )

    lines = deduplicate_stream(feed, ["line_id"])
    return StreamJob(
        lines, folder, with_batch_staging(spark, write_batch), tables.arrivals
    )


def build_load_exports_job(export_lines: DataFrame, folder: str) -> StreamJob:
    """Build a job that appends parsed export lines, quarantines malformed ones and audits loads."""
    spark = export_lines.sparkSession
    tables = LandedExports.at(spark, folder)

    def write_batch(parsed: DataFrame, batch_id: int) -> None:
        rejected = parsed.filter(parsing.is_rejected()).withColumnRenamed(
            "status", "reason"
        )
        run_concurrently(
            spark,
            partial(
                tables.lines.append, parsed.filter(parsing.is_loadable()), batch_id
            ),
            partial(tables.quarantine.append, rejected, batch_id),
            partial(tables.entries.append, _build_load_audit_entries(parsed), batch_id),
        )

    def parse_and_write(lines: DataFrame, batch_id: int) -> None:
        if "split_start" not in lines.columns:
            with_batch_staging(spark, write_batch)(parsing.parse_lines(lines), batch_id)
            return
        # A micro-batch contains whole CSV files, so each line can be parsed with its file's header.
        with staged(spark, with_scan_position(lines)) as staged_lines:
            parsed = layouts.parse_by_header(
                staged_lines, layouts.detect_file_layouts(staged_lines)
            )
            with_batch_staging(spark, write_batch)(parsed, batch_id)

    return StreamJob(export_lines, folder, parse_and_write, tables.ledger)


def _build_load_audit_entries(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy("file_name").agg(
        count_if(parsing.is_loadable()).alias("loaded"),
        count_if(parsing.is_rejected()).alias("rejected"),
        count_if(parsing.is_skipped()).alias("skipped"),
        zeroifnull(total("net_amount")).alias("revenue"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
