"""Test money, date, formatting and random expressions against exact Python arithmetic."""

import math
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.support import datasets
from tests.support.compare import tuples
from tests.support.datasets import create_df
from tillwise.functions import dates, display, money
from tillwise.functions.draws import deterministic_uniform

AMOUNTS = st.integers(-(10**19), 10**19).map(lambda cents: Decimal(cents).scaleb(-2))


def evaluate_expression(spark, schema, rows, expression) -> list:
    return [
        value for (value,) in tuples(create_df(spark, schema, rows).select(expression))
    ]


def decimal_rows(*values: str) -> list[tuple]:
    return [(Decimal(value),) for value in values]


def round_to_cents(amount: Fraction) -> Decimal:
    cents = math.floor(abs(amount) * 100 + Fraction(1, 2))
    return Decimal(cents if amount >= 0 else -cents).scaleb(-2)


@settings(max_examples=15, deadline=None, database=None)
@given(pairs=st.lists(st.tuples(AMOUNTS, AMOUNTS), min_size=1, max_size=60))
@example(pairs=[(Decimal("0.05"), Decimal(2)), (Decimal("0.05"), Decimal(-2))])
@example(
    pairs=[(Decimal("49999999999999.99"), Decimal(10**16)), (Decimal(1), Decimal(0))]
)
def test_ratio_rounds_half_away_from_zero_without_double_rounding(spark, pairs):
    actual = evaluate_expression(
        spark, "a decimal(22,2), b decimal(22,2)", pairs, money.rounded_ratio("a", "b")
    )
    assert actual == [
        round_to_cents(Fraction(a) / Fraction(b)) if b else None for a, b in pairs
    ]


def test_discount_rounds_half_cent_away_from_zero(spark):
    rows = [(Decimal("24.90"), Decimal("0.05")), (Decimal("-24.90"), Decimal("0.05"))]
    actual = evaluate_expression(
        spark, "a decimal(12,2), b decimal(5,2)", rows, money.compute_discount("a", "b")
    )
    assert actual == [Decimal("1.25"), Decimal("-1.25")]


def test_power_of_two_floor_is_exact_at_boundaries(spark):
    rows = decimal_rows(
        "-0.99", "0.99", "1.00", "7.99", "8.00", str(2**53 - 1), str(2**53)
    )
    actual = evaluate_expression(
        spark, "a decimal(22,2)", rows, money.power_of_two_floor("a")
    )
    assert actual == [0, 0, 1, 4, 8, 2**52, 2**53]


def test_format_dollars_rounds_half_away_from_zero_and_avoids_negative_zero(spark):
    rows = decimal_rows("1234.50", "-1234.50", "-0.49", "2.50")
    whole_dollars = evaluate_expression(
        spark, "a decimal(22,2)", rows, display.format_dollars("a", places=0)
    )
    with_cents = evaluate_expression(
        spark, "a decimal(22,2)", rows, display.format_dollars("a", places=2)
    )
    assert whole_dollars == ["$1,235", "$-1,235", "$0", "$3"]
    assert with_cents == ["$1,234.50", "$-1,234.50", "$-0.49", "$2.50"]


def test_date_functions_handle_leap_day(spark):
    dates_df = create_df(
        spark, "a date, b date", [(date(2024, 2, 29), date(2025, 1, 1))]
    )
    result_df = dates_df.select(
        dates.month_start_date("a"),
        dates.format_month("a"),
        dates.format_iso_date("a"),
        dates.quarter_end_date("a"),
        dates.year_end_date("a"),
        dates.calendar_months_between("a", "b"),
    )
    assert tuples(result_df) == [
        (
            date(2024, 2, 1),
            "2024-02",
            "2024-02-29",
            date(2024, 3, 31),
            date(2024, 12, 31),
            11,
        )
    ]


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2026, 1, 1, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    with datasets.settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        actual = evaluate_expression(
            spark, "a timestamp", zip(timestamps), dates.utc_date("a")
        )
    assert actual == [timestamp.date() for timestamp in timestamps]


def test_random_values_are_uniform_and_independent_across_seeds_and_streams(spark):
    streams = [(1, "a"), (2, "a"), (1, "b")]
    values = np.array(
        tuples(
            spark.range(20_000).select(
                *[deterministic_uniform("id", *stream) for stream in streams]
            )
        )
    )
    assert 0 <= values.min() and values.max() < 1
    assert np.abs(np.sort(values[:, 0]) - np.linspace(0, 1, len(values))).max() < 0.015
    assert np.abs(np.corrcoef(values.T) - np.eye(3)).max() < 0.03
