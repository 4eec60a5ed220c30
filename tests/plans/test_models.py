"""Tests for the outputs, input validation and logging of the forecast and segmentation jobs."""

import logging
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from tests.support import tiny_shop
from tests.support.compare import assert_same_rows, texts
from tillwise.errors import MissingDataError
from tillwise.plans import forecast, segment
from tillwise.sources.dataset import read_table
from tillwise.sources.tables import load_table


def test_saved_forecast_has_actuals_and_predictions_rounded_to_cents(
    awkward_store, outputs
):
    report = forecast.forecast_revenue(awkward_store, outputs, horizon=2)
    assert (report.actual_rows, report.forecast_rows, report.refusal) == (38, 2, None)

    saved_rows = sorted(outputs.forecast.read().collect())
    predictions = sorted(report.predictions.collect())
    assert saved_rows[:38] == [
        (row.month, row.actual, "actual") for row in predictions[:38]
    ]
    assert saved_rows[38:] == [
        (row.month, round(Decimal(row.predicted), 2), "forecast")
        for row in predictions[38:]
    ]


def test_forecast_excludes_orders_after_cutoff_date(awkward_store, outputs):
    forecast.forecast_revenue(
        awkward_store, outputs, horizon=1, through=date(2025, 10, 31)
    )
    last_months = texts(outputs.forecast.read().drop("revenue"))[-2:]
    assert last_months == ["2025-10-01 actual", "2025-11-01 forecast"]


def test_forecast_rejects_missing_months_unless_fill_gaps_is_set(
    awkward_store, outputs, caplog
):
    orders_with_gap = awkward_store.orders.filter(
        "trunc(order_date, 'month') != '2023-07-01'"
    )
    store = replace(awkward_store, orders=orders_with_gap)
    assert forecast.forecast_revenue(store, outputs, fill_gaps=True).refusal is None
    assert "2023-07-01 0.00 actual" in texts(outputs.forecast.read())

    report = forecast.forecast_revenue(store, outputs)
    assert (
        "no sales in 1 of its inner months" in report.refusal
        and report.refusal in caplog.text
    )
    assert outputs.forecast.read().isEmpty()


def test_forecast_rejects_insufficient_history(spark, outputs):
    report = forecast.forecast_revenue(
        tiny_shop.store(spark, tiny_shop.LINES[:4]), outputs
    )
    assert report.refusal == "the series has 2 months, and a seasonal model needs 24"


def test_products_with_insufficient_history_are_listed(
    spark, tiny_store, outputs, caplog
):
    assert forecast.forecast_products(tiny_store, outputs).isEmpty()
    skipped_df = load_table(spark, outputs.path("unforecast_products"))
    assert texts(skipped_df) == ["1 1", "2 2", "3 1", "4 2"]
    assert "Products with too little history: 4" in caplog.text


def test_filters_with_insufficient_data_are_logged(
    spark, awkward, awkward_store, caplog
):
    filters = read_table(spark, awkward, "report_filters").filter(
        "filter_id IN (1, 2, 3)"
    )
    forecast.forecast_filters(awkward_store, filters)
    segment.segment_filters(awkward_store, filters)
    assert "Filters with too little history (2)" in caplog.text
    assert "Filters with too few customers (1): (3, 'Swapped')" in caplog.text


def test_segments_are_reported_then_cleared_when_input_is_rejected(
    spark, awkward_store, outputs, caplog
):
    caplog.set_level(logging.INFO, "tillwise")
    report = segment.segment_customers(awkward_store, outputs)
    unscored_df = load_table(spark, outputs.path("unscored_customers"))
    assert report.set_aside == unscored_df.count() and "owes one 587 1 -1.00" in texts(
        unscored_df
    )
    assert (
        sum(row.customers for row in report.summary) == outputs.segments.read().count()
    )
    assert all(
        f"{row.segment}: {row.customers} customers" in caplog.text
        for row in report.summary
    )

    three_customer_store = tiny_shop.store(spark, tiny_shop.LINES[:-1])
    assert (
        "at least 4 customers"
        in segment.segment_customers(three_customer_store, outputs).refusal
    )
    assert outputs.segments.read().isEmpty()


def test_reloaded_model_reproduces_segment_assignments(awkward_store, outputs):
    with pytest.raises(MissingDataError, match="segment_model"):
        segment.score_customers(awkward_store, outputs)
    selected_df = segment.train_model(awkward_store, outputs).filter("chosen")
    scored_df = segment.score_customers(awkward_store, outputs)
    assert texts(scored_df.groupBy("segment").count().drop("segment")) == texts(
        selected_df[["customers"]]
    )

    # Scaling parameters are saved too, so a customer's segment is independent of the scoring batch.
    predicate = "customer_id LIKE 'C3%'"
    subset_store = replace(awkward_store, orders=awkward_store.orders.filter(predicate))
    assert_same_rows(
        segment.score_customers(subset_store, outputs), scored_df.filter(predicate)
    )
