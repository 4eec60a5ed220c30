"""Check that batch boundaries, arrival order and restarts do not affect a stream's final output.

The synthetic feed is out of order and has many duplicates. It arrives in three files: the first is
processed normally, the second fails just before its table is published, and then the job restarts.
"""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import tiny_shop
from tests.support.compare import assert_same_rows, run_sql, texts
from tests.support.failures import stopped_before_publishing
from tillwise.operators.feed import get_complete_lines
from tillwise.operators.segments import assign_segments
from tillwise.queries import live_sql
from tillwise.sources.dataset import read_store, read_table, table_path
from tillwise.streaming import enriched_tables, landing, live_tables
from tillwise.streaming.job import StreamJob
from tillwise.streaming.sources import read_export_stream, read_feed_stream


def run_with_restart(
    job: StreamJob, source_path: str, inbox: Path, failing_table: str = "table"
):
    rows = pq.read_table(source_path)

    def write_part(part: int) -> None:
        pq.write_table(
            rows.take(list(range(part, len(rows), 3))), inbox / f"{part}.parquet"
        )

    write_part(0)
    job.catch_up()
    write_part(1)
    with stopped_before_publishing(failing_table):
        job.catch_up()
    write_part(2)
    return job.catch_up()


@pytest.mark.parametrize(
    ("make_job", "sql"),
    [
        pytest.param(
            live_tables.order_totals, live_sql.STREAM_ORDER_TOTALS, id="orders"
        ),
        pytest.param(live_tables.daily_kpis, live_sql.STREAM_DAILY_KPIS, id="kpis"),
        pytest.param(
            live_tables.sliding_revenue, live_sql.STREAM_SLIDING_REVENUE, id="windows"
        ),
        pytest.param(
            live_tables.top_products, live_sql.STREAM_TOP_PRODUCTS, id="products"
        ),
        pytest.param(
            live_tables.customer_rfm, live_sql.STREAM_CUSTOMER_RFM, id="customers"
        ),
    ],
)
def test_live_table_recovers_after_restart(
    spark, awkward, inbox, folder, make_job, sql
):
    job = make_job(read_feed_stream(spark, str(inbox)), folder)
    result = run_with_restart(job, table_path(awkward, "order_feed"), inbox)
    assert_same_rows(result, run_sql(awkward, sql))


def test_filtered_trend_recovers_after_restart(spark, awkward, inbox, folder):
    store = read_store(spark, awkward)
    filters = read_table(spark, awkward, "report_filters")
    job = enriched_tables.build_filtered_trend_job(
        read_feed_stream(spark, str(inbox)), store, filters, folder
    )
    result = run_with_restart(job, table_path(awkward, "order_feed"), inbox)
    assert_same_rows(result, run_sql(awkward, live_sql.STREAM_FILTERED_TREND))


def test_updated_filters_apply_to_all_lines_after_restart(spark, awkward, folder):
    store = read_store(spark, awkward)
    filters = read_table(spark, awkward, "report_filters")
    feed = read_feed_stream(spark, table_path(awkward, "order_feed"))
    renumbered = filters.withColumn("filter_id", filters.filter_id.bitwiseXOR(3))
    enriched_tables.build_filtered_trend_job(feed, store, renumbered, folder).catch_up()
    result = enriched_tables.build_filtered_trend_job(
        feed, store, filters, folder
    ).catch_up()
    assert_same_rows(result, run_sql(awkward, live_sql.STREAM_FILTERED_TREND))


def test_segment_sales_recovers_after_restart(spark, awkward, inbox, folder):
    segments = assign_segments(read_store(spark, awkward))
    job = enriched_tables.build_segment_sales_job(
        read_feed_stream(spark, str(inbox)), segments, folder
    )
    result = run_with_restart(job, table_path(awkward, "order_feed"), inbox)
    assert_same_rows(result, run_sql(awkward, live_sql.STREAM_SEGMENT_SALES))


def test_feed_ingestion_recovers_after_restart(spark, awkward, inbox, folder):
    job = landing.land_lines(read_feed_stream(spark, str(inbox)), folder)
    result = run_with_restart(
        job, table_path(awkward, "order_feed"), inbox, "quarantine"
    )
    assert_same_rows(result, run_sql(awkward, live_sql.STREAM_LAND_LINES))

    complete_lines = get_complete_lines(
        read_table(spark, awkward, "order_feed")
    ).distinct()
    assert_same_rows(
        landing.LandedFeed.at(spark, folder).accepted.read(), complete_lines
    )


def test_archived_export_ledger_recovers_after_restart(spark, awkward, inbox, folder):
    job = landing.build_load_exports_job(read_export_stream(spark, str(inbox)), folder)
    result = run_with_restart(job, table_path(awkward, "export_lines"), inbox, "lines")
    assert_same_rows(result, run_sql(awkward, live_sql.STREAM_LOAD_EXPORTS))


def test_incoming_csv_files_are_loaded_exactly_once(spark, tmp_path_factory, folder):
    exports = tmp_path_factory.mktemp("exports")
    job = landing.build_load_exports_job(
        read_export_stream(spark, str(exports)), folder
    )
    (exports / "first quarter.csv").write_text(tiny_shop.csv_text(tiny_shop.LINES[:6]))
    with stopped_before_publishing("ledger"):
        job.catch_up()
    april = tiny_shop.csv_text([*tiny_shop.LINES[6:], "", "junk"]).splitlines()
    (exports / "april.csv").write_text(
        "\n".join(",".join(line.split(",")[::-1]) for line in april)
    )

    assert texts(job.catch_up()) == [
        "april.csv 2 1 2 70.99 2024-04-10 2024-04-30",
        "first quarter.csv 6 0 1 226.65 2024-01-05 2024-02-29",
    ]
    tables = landing.LandedExports.at(spark, folder)
    expected_lines = tiny_shop.flat_lines(spark).drop("line_id")
    assert_same_rows(tables.lines.read().drop("file_name"), expected_lines)
    assert texts(tables.quarantine.read()) == ["april.csv shape junk"]
