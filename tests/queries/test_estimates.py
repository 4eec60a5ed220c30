"""Check sketch and sampling error bounds against exact results from DuckDB."""

from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tests.support.compare import assert_same_rows, run_sql, run_sql_to_pandas
from tillwise.queries import customers_sql, dashboards_sql
from tillwise.queries.shared_sql import DATED_LINES

REGIONAL_LINES_CTE = f"""{DATED_LINES},
lines AS (SELECT * FROM dated_lines JOIN shop_customers USING (customer_id))"""

TRAILING_DAYS_SQL = f"""
WITH {REGIONAL_LINES_CTE},
span AS (SELECT generate_series(min(order_date), max(order_date), INTERVAL 1 DAY) FROM lines),
days AS (
    SELECT region, CAST(unnest((FROM span)) AS DATE) AS calendar_date FROM lines GROUP BY region
)
SELECT days.region, calendar_date, coalesce(sum(net_amount), 0) AS revenue,
       count(DISTINCT customer_id) AS customers
FROM days LEFT JOIN lines
    ON lines.region = days.region AND order_date BETWEEN calendar_date - 29 AND calendar_date
GROUP BY ALL
"""

ORDER_VALUES_SQL = f"""
WITH {REGIONAL_LINES_CTE}
SELECT region, year(order_date) AS order_year, order_id, sum(net_amount) AS value
FROM lines GROUP BY ALL
"""

PRODUCT_COUNTS_SQL = f"""
WITH {REGIONAL_LINES_CTE}
SELECT region, product_id, count(*) AS lines,
       CAST(sum(count(*)) OVER (PARTITION BY region) AS BIGINT) AS region_lines
FROM lines GROUP BY region, product_id
"""

BASKETS_SQL = """
SELECT category, count(*) AS orders, sum(value) AS revenue, sum(value ** 2) AS squares
FROM (
    SELECT category, order_id, CAST(sum(net_amount) AS DOUBLE) AS value
    FROM order_items JOIN shop_products USING (product_id) GROUP BY ALL
) GROUP BY category
"""


def join_with_exact(result: pd.DataFrame, exact: pd.DataFrame) -> pd.DataFrame:
    """Join estimates to exact results, asserting that all shared columns match."""
    joined = result.merge(exact)
    assert len(joined) == len(result) == len(exact) > 0
    return joined


def within_tolerance(
    estimate: pd.Series, exact: pd.Series, rel_tol: float
) -> pd.Series:
    return (estimate - exact).abs() <= np.where(exact == 0, 0, rel_tol * exact + 2)


@pytest.mark.query("approx_filtered_kpis")
def test_approx_kpis_are_within_tolerance(result, dataset):
    actual = result.to_pandas()
    joined = join_with_exact(
        actual, run_sql_to_pandas(dataset, dashboards_sql.FILTERED_KPIS)
    )
    assert within_tolerance(joined.approx_orders, joined.total_orders, 0.05).all()
    assert within_tolerance(
        joined.approx_customers, joined.unique_customers, 0.05
    ).all()


@pytest.mark.query("approx_rolling_customers")
def test_approx_rolling_customers_are_within_tolerance(result, dataset):
    actual = result.to_pandas()
    joined = join_with_exact(actual, run_sql_to_pandas(dataset, TRAILING_DAYS_SQL))
    assert within_tolerance(joined.approx_customers, joined.customers, 0.05).all()


@pytest.mark.query("approx_order_value_quantiles")
def test_approx_quantiles_are_observed_values_within_rank_error(result, dataset):
    groups = (
        run_sql_to_pandas(dataset, ORDER_VALUES_SQL)
        .groupby(["region", "order_year"])
        .value
    )
    actual = list(result.to_pandas().itertuples(index=False))
    expected = [
        (*group, percent) for group in groups.groups for percent in (25, 50, 75, 90, 99)
    ]
    assert sorted(row[:3] for row in actual) == expected
    for row in actual:
        values = groups.get_group(row[:2])
        assert row.orders == len(values) and row.order_value in set(values)
        assert 100 * (values < row.order_value).mean() <= row.percentile + 0.5
        assert 100 * (values <= row.order_value).mean() >= row.percentile - 0.5


@pytest.mark.query("approx_rfm_scores")
def test_approx_rfm_score_boundaries_match_quintiles(result, dataset):
    metrics = result.drop(["r_score", "f_score", "m_score"])
    assert_same_rows(metrics, run_sql(dataset, customers_sql.RFM_METRICS))

    df = result.to_pandas()
    asc_scores = {
        "recency_days": 6 - df.r_score,
        "frequency": df.f_score,
        "monetary": df.m_score,
    }
    for metric, scores in asc_scores.items():
        assert scores.between(1, 5).all()
        for score in range(1, 5):
            cutoff = df[metric][scores <= score].max()
            below = df[metric] < cutoff
            at_or_below = df[metric] <= cutoff
            assert (at_or_below == (scores <= score)).all()
            assert below.mean() - 0.01 <= score / 5 <= at_or_below.mean() + 0.01


@pytest.mark.query("approx_frequent_products")
def test_includes_all_frequent_products_and_excludes_rare_products(result, dataset):
    actual = result.to_pandas()
    df = run_sql_to_pandas(dataset, PRODUCT_COUNTS_SQL).merge(actual, how="left")
    support = df.lines / df.region_lines
    reported = df.approx_lines.notna()
    assert reported.sum() == len(actual)
    assert reported[support >= 0.005].all() and not reported[support < 0.0025].any()
    assert ((df.approx_lines - df.lines).abs() <= 0.0025 * df.region_lines)[
        reported
    ].all()


@pytest.mark.query("sampled_revenue_estimate")
def test_ten_percent_sample_estimates_revenue_within_five_standard_errors(
    result, dataset
):
    actual = result.to_pandas()
    df = join_with_exact(actual, run_sql_to_pandas(dataset, BASKETS_SQL))
    error = df.estimated_revenue.astype(float) - df.revenue
    assert (
        (df.sampled_orders - df.orders / 10).abs() <= 1.5 * np.sqrt(df.orders)
    ).all()
    assert (error.abs() <= 15 * np.sqrt(df.squares)).all()


@pytest.mark.query("weighted_sample")
def test_samples_customers_in_proportion_to_spend(result, dataset):
    totals = (
        run_sql_to_pandas(dataset, customers_sql.RFM_METRICS)
        .set_index("customer_id")
        .monetary
    )
    spend = totals[totals > Decimal(0)]
    actual = result.to_pandas()
    assert sorted(actual.draw) == list(range(1, 10_001))
    assert list(actual.monetary) == list(spend[actual.customer_id])

    observed = actual.customer_id.value_counts(normalize=True).reindex(
        spend.index, fill_value=0
    )
    residuals = observed - (spend / spend.sum()).astype(float)
    for ordered_residuals in (residuals, residuals.sort_index()):
        assert ordered_residuals.cumsum().abs().max() <= 0.025


@pytest.mark.query("sample_per_group")
def test_samples_up_to_four_orders_per_customer_uniformly(result, dataset):
    orders = run_sql_to_pandas(dataset, "SELECT * FROM shop_orders ORDER BY order_id")
    by_customer = orders.groupby("customer_id").order_id
    orders["n_orders"] = by_customer.transform("size")
    orders["place"] = (by_customer.cumcount() + 0.5) / orders.n_orders

    actual = result.to_pandas()
    sampled = actual.merge(orders)
    assert len(sampled) == len(actual) and sampled.order_id.is_unique
    slots = {
        key: list(range(1, min(size, 4) + 1))
        for key, size in by_customer.size().items()
    }
    assert dict(sampled.groupby("customer_id").slot.agg(sorted)) == slots
    relative_ranks = sampled.place[sampled.n_orders > 4]
    assert abs(relative_ranks.mean() - 0.5) <= 1.5 / len(relative_ranks) ** 0.5
