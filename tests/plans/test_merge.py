"""Tests for merging a synthetic feed into the tiny shop and refreshing its summary tables."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support.compare import assert_same_rows, texts
from tests.support.datasets import make_feed_line, settings
from tests.support.failures import stopped_before_publishing
from tillwise import schemas
from tillwise.operators import sales
from tillwise.operators.feed import deduplicate_complete_lines
from tillwise.operators.frames import create_local_df
from tillwise.operators.increments import OrderChanges
from tillwise.plans import load, merge, refresh

FEED = [
    make_feed_line(
        5,
        customer_id="C9",
        region="South",
        product_name="kettle",
        unit_price=Decimal(9),
    ),
    make_feed_line(
        4, customer_id="C9", region="North", product_name="Rake", category="Garden"
    ),
    make_feed_line(
        4, customer_id="C9", region="North", product_name="Rake", category="Garden"
    ),
    make_feed_line(
        6, order_id="O6", order_date=date(2024, 1, 2), customer_id="C2", region="Moon"
    ),
    make_feed_line(
        7, order_id="O6", order_date=date(2024, 1, 2), customer_id="C2", region="Moon"
    ),
    make_feed_line(8, order_id="O1", quantity=None),
]


def feed(spark, lines=FEED):
    return create_local_df(spark, lines, schemas.ORDER_FEED)


def contents(store) -> dict[str, set[str]]:
    return {name: set(texts(df)) for name, df in store.tables().items()}


def assert_feed_is_merged(outputs, original_store) -> None:
    store = outputs.open_store()
    load.check_store(store)
    before = contents(original_store)
    after = contents(store)
    assert {name: after[name] - before[name] for name in after} == {
        "customers": {"C9 C9 None North 2024-05-01", "C2 C2 None East 2024-01-02"},
        "products": {"5 Rake Garden 40.00", "6 kettle Kitchen 9.00"},
        "orders": {"N1 C9 2024-05-01", "O6 C2 2024-01-02"},
        "order_items": {
            f"{ids} 1 0.00 40.00 0.00 40.00"
            for ids in ("9 N1 5", "10 N1 6", "11 O6 1", "12 O6 1")
        },
    }
    assert {name: before[name] - after[name] for name in after} == {
        "customers": {"C2 C2 None East 2024-02-01"},
        "products": set(),
        "orders": {"O6 C4 2024-04-30"},
        "order_items": {"8 O6 4 1 0.00 7.50 0.00 7.50"},
    }
    assert_totals_match_rebuild(outputs)


def assert_totals_match_rebuild(outputs) -> None:
    order_totals = sales.order_totals(outputs.open_store())
    for summary in refresh.SUMMARIES:
        assert_same_rows(
            merge.read_summary(outputs, summary), summary.summarize(order_totals)
        )


def test_apply_feed_is_idempotent(spark, outputs, tiny_store):
    load.import_store(tiny_store, outputs)
    for _ in range(2):
        merge.apply_feed(feed(spark), outputs)
    assert_feed_is_merged(outputs, tiny_store)
    assert texts(merge.quarantine(outputs).read()[["line_id", "missing_field"]]) == [
        "8 quantity"
    ]

    merge.apply_feed(
        feed(spark, [make_feed_line(9, order_date=date(2024, 3, 3))]), outputs
    )
    assert texts(outputs.open_store().orders.filter("order_id = 'N1'")) == [
        "N1 C1 2024-03-03"
    ]
    assert_totals_match_rebuild(outputs)


@pytest.mark.parametrize("unfinished", ["customer_totals", "order_items", "orders"])
def test_interrupted_merge_completes_on_retry(spark, outputs, tiny_store, unfinished):
    load.import_store(tiny_store, outputs)
    with stopped_before_publishing(unfinished):
        merge.apply_feed(feed(spark), outputs)
    merge.apply_feed(feed(spark), outputs)
    assert_feed_is_merged(outputs, tiny_store)


def refresh_summary_twice(summary, store, lines, folder):
    """Build the summary table, refresh it twice with the same feed lines and return it."""
    table = summary.table(store.spark, str(folder))
    summary.rebuild(table, store)
    for _ in range(2):
        summary.refresh(
            table,
            OrderChanges.of(
                store, deduplicate_complete_lines(feed(store.spark, lines))
            ),
        )
    return table


def test_refresh_writes_only_affected_months(spark, tiny_store, tmp_path):
    table = refresh_summary_twice(refresh.MONTHLY_TOTALS, tiny_store, FEED, tmp_path)
    affected_rows = ["2024-01-01 219.65 3", "2024-04-01 63.49 1", "2024-05-01 80.00 1"]
    assert (
        texts(spark.read.schema(table.schema).parquet(table.versions.current().path))
        == affected_rows
    )
    assert texts(table.read()) == sorted([*affected_rows, "2024-02-01 87.00 2"])


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_customer_totals_use_previous_order_when_latest_is_reassigned(
    spark, tiny_store, tmp_path, broadcast_limit
):
    order_updates = [
        make_feed_line(
            1, order_id="O5", customer_id="C2", order_date=date(2024, 4, 10)
        ),
        make_feed_line(2, order_id="O4", customer_id="C3", order_date=date(2023, 1, 1)),
        make_feed_line(3, order_id="O6", customer_id="C2", order_date=date(2024, 1, 1)),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        table = refresh_summary_twice(
            refresh.CUSTOMER_TOTALS, tiny_store, order_updates, tmp_path
        )
    assert texts(table.read()) == [
        "C1 2024-01-31 1 36.00",
        "C2 2024-04-10 3 140.00",
        "C3 2024-01-05 2 143.65",
    ]
