"""Check forecast input series against DuckDB and fitted models against a grid search."""

import numpy as np
import pandas as pd
import pytest

from tests.support import brute_force
from tests.support.brute_force import HORIZON, SEASONAL_PERIOD
from tests.support.compare import run_sql_to_pandas
from tillwise.queries import dashboards_sql
from tillwise.queries.shared_sql import DATED_LINES, WIDE, aligned_series_sql

# The grid search is slow, so it runs on only about this many series per result.
MAX_GRID_SEARCH_SERIES = 12


def query_aligned_series(
    dataset: str, source: str, keys: str, condition: str = "TRUE"
) -> pd.DataFrame:
    sql = f"WITH {WIDE}, {aligned_series_sql(source, keys)} SELECT * FROM series WHERE {condition}"
    return run_sql_to_pandas(dataset, sql)


def group_by_series(df: pd.DataFrame, keys: list[str], order_by: str = "month") -> dict:
    return dict(list(df.sort_values(order_by).groupby(keys)))


def assert_fitted(
    result: pd.DataFrame, expected: pd.DataFrame, keys: list[str]
) -> None:
    fits = group_by_series(result, keys)
    series = group_by_series(expected, keys)
    assert series and fits.keys() == series.keys()
    for key, fit_df in fits.items():
        months = pd.date_range(
            series[key].month.iloc[0], periods=len(fit_df), freq="MS"
        )
        assert list(fit_df.month) == list(months.date)
        assert list(fit_df.actual) == [*series[key].revenue, *[None] * HORIZON]
    for key in list(fits)[:: 1 + len(fits) // MAX_GRID_SEARCH_SERIES]:
        brute_force.assert_least_squares_fit(
            fits[key], series[key].revenue.to_numpy(float)
        )


@pytest.mark.query("forecast_revenue")
def test_fits_total_revenue_and_labels_actual_and_forecast_months(result, dataset):
    result_df = result.to_pandas()
    totals_sql = (
        f"WITH {DATED_LINES} SELECT month, sum(net_amount) AS revenue FROM dated_lines"
    )
    expected = run_sql_to_pandas(dataset, f"{totals_sql} GROUP BY month")
    assert_fitted(result_df.assign(shop=1), expected.assign(shop=1), ["shop"])
    assert list(result_df.type) == [
        "forecast" if a is None else "actual" for a in result_df.actual
    ]


@pytest.mark.query("fit_product_forecasts")
def test_fits_products_with_at_least_24_months_of_sales(result, dataset):
    has_history = "product_id IN (SELECT product_id FROM monthly GROUP BY 1 HAVING count(*) >= 24)"
    expected = query_aligned_series(dataset, "dated_lines", "product_id", has_history)
    result_df = result.to_pandas()
    assert_fitted(result_df, expected, ["product_id"])


@pytest.mark.query("refit_filtered_forecasts")
def test_fits_one_model_per_filter_with_enough_history(result, dataset):
    trends = run_sql_to_pandas(dataset, dashboards_sql.MONTHLY_TREND)
    expected = trends.groupby("filter_id").filter(
        lambda months: len(months) >= 2 * SEASONAL_PERIOD
    )
    result_df = result.to_pandas()
    assert_fitted(result_df, expected, ["filter_id"])


@pytest.mark.query("fit_forecast_hierarchy")
def test_hierarchical_forecasts_are_reconciled_bottom_up(result, dataset):
    keys = ["region", "category"]
    result_df = result.to_pandas()
    leaves = result_df.dropna(subset=keys)
    assert_fitted(
        leaves,
        query_aligned_series(dataset, "wide", "region, category", "months >= 24"),
        keys,
    )

    totals = result_df.drop(leaves.index)
    assert totals[["actual", "alpha", "beta", "gamma"]].isna().all(axis=None)
    for group_keys in (["region"], ["category"], []):
        level = totals[
            (totals[keys].notna() == [key in group_keys for key in keys]).all(axis=1)
        ]
        expected_sums = (
            leaves[leaves.actual.isna()].groupby([*group_keys, "month"]).predicted.sum()
        )
        predicted = level.set_index([*group_keys, "month"]).predicted.sort_index()
        pd.testing.assert_series_equal(predicted, expected_sums)


@pytest.mark.query("rolling_refit_backtest")
def test_backtest_trains_only_on_months_up_to_each_origin(result, dataset):
    source = "dated_lines JOIN shop_products USING (product_id)"
    series = group_by_series(
        query_aligned_series(dataset, source, "category"), ["category"]
    )
    expected_folds = {
        (category, months.month.iloc[n_train - 1]): (list(months.revenue), n_train)
        for (category,), months in series.items()
        for n_train in range(
            max(2 * SEASONAL_PERIOD, len(months) - 17), len(months) - 5
        )
    }
    result_df = result.to_pandas()
    folds = group_by_series(result_df, ["category", "origin"], "horizon")
    assert expected_folds and folds.keys() == expected_folds.keys()

    for key, fold in folds.items():
        revenue, n_train = expected_folds[key]
        train = np.array(revenue[:n_train], float)
        params = fold.iloc[0][["alpha", "beta", "gamma"]]
        predicted = brute_force.least_squares_predictions(train, tuple(params), HORIZON)
        assert list(fold.actual) == revenue[n_train:][:HORIZON]
        assert list(fold.year_before) == revenue[n_train - SEASONAL_PERIOD :][:HORIZON]
        assert list(fold.predicted) == pytest.approx(predicted[n_train:], abs=1e-4)
        assert fold.sse.iloc[0] == pytest.approx(
            np.square(predicted[:n_train] - train).sum()
        )


@pytest.mark.query("rolling_refit_backtest")
@pytest.mark.parametrize("dataset", ["sample"], indirect=True)
def test_forecast_beats_seasonal_naive_baseline_on_holdout(result):
    df = result.to_pandas()
    actual = df.actual.astype(float)
    baseline = df.year_before.astype(float)
    assert (df.predicted - actual).abs().sum() < (baseline - actual).abs().sum()
