"""Check how individual late-arriving order lines update live tables, using synthetic data."""

import os
from dataclasses import replace
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import texts
from tests.support.datasets import make_feed_line, create_df, write_rows
from tillwise import schemas
from tillwise.streaming import enriched_tables, live_tables
from tillwise.streaming.sources import read_feed_stream


@pytest.fixture
def feed(spark, inbox):
    return read_feed_stream(spark, str(inbox), files_per_batch=1)


@pytest.fixture
def send(inbox):
    """Return a function that writes order lines to a new source file and returns its path."""
    file_ids = count()

    def write_feed_file(*lines: tuple):
        path = inbox / f"{next(file_ids)}.parquet"
        write_rows(path, schemas.ORDER_FEED, lines)
        return path

    return write_feed_file


def test_first_line_sets_order_attributes_even_when_years_late(feed, send, folder):
    job = live_tables.order_totals(feed, folder)
    assert job.catch_up().isEmpty()
    send(make_feed_line(2))
    assert texts(job.catch_up().drop("last_sent_at")) == ["N1 C1 2024-05-01 1 1 40.00"]

    old_time = datetime(2020, 1, 1, tzinfo=UTC)
    first_line = make_feed_line(
        1, sent_at=old_time, customer_id="C7", order_date=date(2020, 1, 1)
    )
    os.utime(send(first_line, make_feed_line(2)), (old_time.timestamp(),) * 2)
    assert texts(job.catch_up().drop("last_sent_at")) == ["N1 C7 2020-01-01 2 2 80.00"]


def test_product_return_promotes_next_product_into_top_n(feed, send, folder):
    job = live_tables.top_products(feed, folder, n=1)
    send(
        make_feed_line(1),
        make_feed_line(2, product_name="Whisk", net_amount=Decimal(7)),
    )
    assert texts(job.catch_up()) == ["2024-05-01 1 Kettle Kitchen 40.00 1"]
    send(make_feed_line(3, quantity=-1, net_amount=Decimal(-40)))
    assert texts(job.catch_up()) == ["2024-05-01 1 Whisk Kitchen 7.00 1"]


def test_written_but_uncommitted_batch_is_not_double_counted(spark, feed, send, folder):
    segments = create_df(
        spark, "customer_id string, segment string", [("C1", "At Risk")]
    )
    job = enriched_tables.build_segment_sales_job(feed, segments, folder)

    def write_then_fail(batch_df, batch_id):
        job.write_batch(batch_df, batch_id)
        raise OSError("stopped by the test")

    send(make_feed_line(1), make_feed_line(2, customer_id="C2"))
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        replace(job, write_batch=write_then_fail).catch_up()
    send(make_feed_line(1), make_feed_line(3))
    assert texts(job.catch_up()) == [
        "At Risk 2024-05-01 1 80.00",
        "Unsegmented 2024-05-01 1 40.00",
    ]


def test_restarted_job_uses_initial_segment_snapshot(spark, feed, send, folder):
    for line_id, segment in enumerate(["At Risk", "Champions"]):
        send(make_feed_line(line_id))
        segments = create_df(
            spark, "customer_id string, segment string", [("C1", segment)]
        )
        result = enriched_tables.build_segment_sales_job(
            feed, segments, folder
        ).catch_up()
    assert texts(result) == ["At Risk 2024-05-01 1 80.00"]


def test_long_running_job_processes_backlog_one_file_per_batch(feed, send, folder):
    send(make_feed_line(1))
    send(make_feed_line(2), make_feed_line(3, order_id="N2"))
    job = live_tables.daily_kpis(feed, folder)
    query = job.start(every="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert texts(job.result()) == ["2024-05-01 East 120.00 2 60.00 1"]
