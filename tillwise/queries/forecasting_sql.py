"""DuckDB reference SQL for the queries in `forecasting`, excluding those that fit models."""

from tillwise.queries.shared_sql import (
    DATED_LINES,
    FEED_LINES,
    SEGMENTS,
    TOTAL_FORECAST,
    WIDE,
    aligned_series_sql,
    holt_winters_sql,
)

SERIES_GAPS = f"""
WITH {DATED_LINES},
steps AS (
    SELECT *, date_diff('month', lag(month) OVER (PARTITION BY product_id ORDER BY month), month)
               AS step
    FROM (SELECT DISTINCT product_id, month FROM dated_lines)
)
SELECT product_id, min(month) AS first_month, max(month) AS last_month,
       CAST(count(*) AS INTEGER) AS n_months,
       CAST(date_diff('month', first_month, last_month) + 1 - n_months AS INTEGER)
           AS missing_months,
       CAST(coalesce(max(step) - 1, 0) AS INTEGER) AS longest_gap,
       missing_months = 0 AND n_months >= 24 AS ready
FROM steps GROUP BY product_id
"""

SEASONAL_DECOMPOSITION = f"""
WITH {WIDE}, {aligned_series_sql("wide", "region, category")},
trends AS (
    SELECT region, category, centre.month, centre.revenue,
           CASE WHEN count(*) = 13 THEN CAST(
               sum(near.revenue * CASE WHEN abs(near.t - centre.t) = 6 THEN 1 ELSE 2 END) AS DOUBLE
           ) / 24 END AS trend
    FROM series centre JOIN series near USING (region, category)
    WHERE abs(near.t - centre.t) <= 6 AND centre.months >= 24
    GROUP BY region, category, centre.month, centre.revenue
),
seasons AS (
    SELECT region, category, calendar_month,
           wave - avg(wave) OVER (PARTITION BY region, category) AS season
    FROM (
        SELECT region, category, month(month) AS calendar_month, avg(revenue - trend) AS wave
        FROM trends GROUP BY ALL
    )
)
SELECT region, category, month, revenue, trend, season, revenue - trend - season AS remainder
FROM trends JOIN seasons USING (region, category) WHERE month(month) = calendar_month
"""

HOLT_WINTERS_SMOOTH = f"""
WITH RECURSIVE {DATED_LINES}, {aligned_series_sql("dated_lines", "product_id")},
{holt_winters_sql("product_id")}
SELECT * FROM future
"""

ACTUAL_AND_FORECAST = f"WITH RECURSIVE {TOTAL_FORECAST} SELECT * FROM total_forecast"

FORECAST_VIEW = f"""
WITH RECURSIVE {TOTAL_FORECAST},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY type ORDER BY month) AS n FROM total_forecast
)
SELECT filter_id, month, type, CAST(revenue AS DOUBLE) AS revenue
FROM report_filters JOIN numbered
    ON type = 'actual' OR n <= greatest(coalesce(forecast_months, 6), 1)
"""

FORECAST_TOTAL = f"""
WITH RECURSIVE {DATED_LINES},
{aligned_series_sql("dated_lines JOIN shop_customers USING (customer_id)", "region")},
{holt_winters_sql("region")}
SELECT region, CAST(year(month) AS INTEGER) AS year, coalesce(sum(revenue), 0) AS actual_revenue,
       coalesce(sum(forecast), 0) AS projected_revenue,
       actual_revenue + projected_revenue AS forecast_revenue
FROM (FROM series WHERE months >= 24 UNION ALL BY NAME FROM future) GROUP BY region, year(month)
"""

FORECAST_BACKTEST = f"""
WITH RECURSIVE {WIDE}, {aligned_series_sql("wide", "region, category")},
{holt_winters_sql("region, category", withheld=6)},
actuals AS (
    SELECT *, lag(revenue, 12) OVER (PARTITION BY region, category ORDER BY month) AS year_before
    FROM series
)
SELECT region, category, avg(abs(forecast - revenue)) AS mae, avg(forecast - revenue) AS bias,
       avg(abs(revenue - year_before)) AS naive_mae
FROM future JOIN actuals USING (region, category, month) GROUP BY ALL
"""

FORECAST_VS_FEED = f"""
WITH RECURSIVE {DATED_LINES}, {FEED_LINES},
{aligned_series_sql("dated_lines JOIN shop_products USING (product_id)", "category")},
{holt_winters_sql("category")}
SELECT category, month, forecast, coalesce(sum(net_amount), 0) AS feed_revenue,
       feed_revenue - forecast AS difference
FROM future LEFT JOIN feed_lines USING (category, month) GROUP BY category, month, forecast
"""

FORECAST_BY_SEGMENT = f"""
WITH RECURSIVE {DATED_LINES}, {SEGMENTS},
{aligned_series_sql("dated_lines JOIN segments USING (customer_id)", "segment")},
{holt_winters_sql("segment")}
SELECT segment, month, forecast FROM future
"""
