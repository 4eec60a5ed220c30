"""Holt-Winters tests on synthetic series, against a reference loop and an exhaustive search."""

from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from tests.support import brute_force
from tests.support.compare import texts
from tests.support.datasets import create_df
from tillwise.operators import forecasts, holt_winters, series

SEASONAL_PATTERN = [-60, -50, -30, -20, 0, 10, 10, 0, 0, 20, 50, 70]
_noise = np.random.default_rng(11).normal

SERIES = {
    "clean": [1000 + 10 * t + SEASONAL_PATTERN[t % 12] for t in range(36)],
    "noisy": [1000 + 5 * SEASONAL_PATTERN[t % 12] + _noise(0, 80) for t in range(41)],
    "wandering": np.cumsum(_noise(0, 100, 60)),
    "accelerating": [t**3 for t in range(36)],
    "shortest": _noise(500, 100, 24),
    "one sale": [0] * 29 + [99.5],
    "all zero": [0] * 25,
    "huge returns": _noise(-1e13, 1e12, 30),
    "twenty years": _noise(100, 30, 240),
    "too short": [1] * 23,
}
MODELLED_SERIES = [name for name in SERIES if name != "too short"]


def get_series_values(name: str) -> np.ndarray:
    return np.round(SERIES[name], 2).astype(float)


def monthly(spark, *names: str):
    rows = [
        (name, date(2023 + t // 12, t % 12 + 1, 1), Decimal(f"{value:.2f}"))
        for name in names
        for t, value in enumerate(get_series_values(name))
    ]
    return create_df(
        spark, "name string, month date, revenue decimal(22,2)", rows[::-1]
    )


def build_histories(spark, *names: str):
    return holt_winters.histories(monthly(spark, *names), ["name"])


@pytest.fixture(scope="module")
def fitted(spark):
    predictions_df = holt_winters.predictions(
        holt_winters.fit(build_histories(spark, *SERIES)), ["name"]
    )
    return dict(list(predictions_df.orderBy("month").toPandas().groupby("name")))


def test_skips_series_shorter_than_two_years(fitted):
    assert set(fitted) == set(MODELLED_SERIES)


def test_fit_recovers_trend_and_seasonality_of_noiseless_series(fitted):
    expected = [*SERIES["clean"], 1300, 1320, 1350, 1370, 1400, 1420]
    assert list(fitted["clean"].predicted) == pytest.approx(expected)


@pytest.mark.parametrize("name", MODELLED_SERIES)
def test_fit_is_as_accurate_as_exhaustive_search(fitted, name):
    brute_force.assert_least_squares_fit(fitted[name], get_series_values(name))


def test_fit_is_independent_of_other_series(spark, fitted):
    single_series_df = holt_winters.predictions(
        holt_winters.fit(build_histories(spark, "accelerating"))
    )
    predicted = [row.predicted for row in single_series_df.orderBy("month").collect()]
    assert predicted == pytest.approx(list(fitted["accelerating"].predicted))


@pytest.mark.parametrize("name", ["clean", "noisy", "shortest"])
def test_smoothing_matches_reference_for_horizon_over_one_year(spark, name):
    values = get_series_values(name)
    weights = (0.5, 0.25, 0.4)
    level = values[:12].mean()
    initial_state = [level, (values[12:24].mean() - level) / 12, *(values[:12] - level)]
    expected = brute_force.predict_holt_winters(
        values, weights, initial_state, horizon=15
    )

    models = holt_winters.smooth(
        build_histories(spark, name), holt_winters.SmoothingWeights(*weights)
    )
    forecast_rows = holt_winters.project(models, horizon=15).orderBy("month").collect()
    assert [row.forecast for row in forecast_rows] == pytest.approx(expected[-15:])
    assert forecast_rows[0].sse == pytest.approx(
        np.square(expected[:-15] - values).sum()
    )


def test_rejects_horizon_below_one_month(spark):
    with pytest.raises(ValueError, match="at least one month"):
        holt_winters.project(
            holt_winters.smooth(build_histories(spark, "clean")), horizon=0
        )


def test_backtest_does_not_leak_future_data(spark):
    backtest_rows = forecasts.run_backtest(
        build_histories(spark, "one sale"), [6, 7], holt_winters.fit
    ).collect()
    assert {(row.origin, row.forecast) for row in backtest_rows} == {
        (date(2024, 12, 1), 0)
    }
    assert max(row.actual for row in backtest_rows) == Decimal("99.50")


def test_decomposition_recovers_seasonality_with_zero_remainder(spark):
    components = (
        series.decompose(monthly(spark, "clean"), ["name"]).orderBy("month").collect()
    )
    assert [row.season for row in components] == pytest.approx(
        SEASONAL_PATTERN * 3, abs=1e-9
    )
    assert [row.remainder for row in components] == pytest.approx(
        [None] * 6 + [0] * 24 + [None] * 6
    )


def test_counts_gaps_and_marks_series_not_ready(spark):
    incomplete_df = monthly(spark, "clean").where(
        "month NOT IN ('2023-05-01', '2024-12-01', '2025-01-01')"
    )
    assert texts(series.find_series_gaps(incomplete_df)) == [
        "2023-01-01 2025-12-01 33 3 2 False"
    ]
