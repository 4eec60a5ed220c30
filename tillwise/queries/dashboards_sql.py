"""DuckDB reference SQL for the queries in `dashboards`."""

from tillwise.queries.shared_sql import (
    KPIS,
    FILTERED_SALES,
    SEGMENTS,
    TOTAL_FORECAST,
    WIDE,
    WIDE_COLUMNS,
    month_range_sql,
)

_TREND = f"""
SELECT filter_id, month, coalesce(sum(net_amount), 0) AS revenue
FROM (
    SELECT filter_id, {month_range_sql("min(month)", "max(month)")} AS month
    FROM matched GROUP BY filter_id
) LEFT JOIN matched USING (filter_id, month)
GROUP BY filter_id, month
"""

_REVENUE_BY_DIMENSION = """
SELECT filter_id, 'region' AS dimension, region AS label, sum(net_amount) AS revenue
FROM matched GROUP BY ALL
UNION ALL
SELECT filter_id, 'category', category, sum(net_amount) FROM matched GROUP BY ALL
"""


def _format_dollars_sql(amount: str, scale: int) -> str:
    rounded = f"round({amount}, {scale})"
    cents = f"right(CAST({rounded} AS VARCHAR), {scale + 1})" if scale else "''"
    dollars = f"format('{{:,}}', CAST(trunc(abs({rounded})) AS BIGINT))"
    return (
        f"'$' || CASE WHEN {rounded} < 0 THEN '-' ELSE '' END || {dollars} || {cents}"
    )


FILTER_DOMAINS = f"""
WITH {WIDE},
choices AS (
    SELECT 'first_date' AS field, CAST(min(order_date) AS VARCHAR) AS value FROM wide
    UNION SELECT 'last_date', CAST(max(order_date) AS VARCHAR) FROM wide
    UNION SELECT 'region', region FROM wide
    UNION SELECT 'category', category FROM wide
)
SELECT *, CAST(row_number() OVER (PARTITION BY field ORDER BY value) AS INTEGER) AS position
FROM choices WHERE value IS NOT NULL
"""

FILTER_SALES = f"""
WITH {WIDE}
SELECT {WIDE_COLUMNS} FROM wide
WHERE order_date BETWEEN DATE '2024-02-29' AND DATE '2025-11-30'
  AND region IN ('Norvale', 'Estmere', 'Isles & Capes')
  AND category IN ('Kitchenware', 'Garden', 'Décor')
"""

DASHBOARD_PANELS = f"""
WITH {FILTERED_SALES},
cards AS (
    SELECT filter_id, CAST(COLUMNS(* EXCLUDE (filter_id)) AS DECIMAL(22, 2))
    FROM (SELECT filter_id, {KPIS} FROM matched GROUP BY filter_id)
)
SELECT filter_id, 'kpi' AS panel, label, value
FROM cards UNPIVOT (
    value FOR label IN (total_revenue, total_orders, avg_order_value, unique_customers)
)
UNION ALL SELECT filter_id, 'trend', strftime(month, '%Y-%m'), revenue FROM ({_TREND})
UNION ALL SELECT * FROM ({_REVENUE_BY_DIMENSION})
UNION ALL
SELECT filter_id, 'top_products', product_name, sum(net_amount)
FROM matched GROUP BY filter_id, product_name
QUALIFY row_number() OVER (PARTITION BY filter_id ORDER BY sum(net_amount) DESC, product_name) <= 10
"""

FILTERED_KPIS = f"""
WITH {FILTERED_SALES},
cards AS (
    SELECT filter_id, coalesce(total_revenue, 0) AS total_revenue, total_orders,
           coalesce(avg_order_value, 0) AS avg_order_value, unique_customers
    FROM (
        SELECT filter_id, {KPIS}
        FROM report_filters LEFT JOIN matched USING (filter_id) GROUP BY filter_id
    )
)
SELECT *, {_format_dollars_sql("total_revenue", 0)} AS revenue_text,
       format('{{:,}}', total_orders) AS orders_text,
       {_format_dollars_sql("avg_order_value", 2)} AS order_value_text,
       format('{{:,}}', unique_customers) AS customers_text
FROM cards
"""

MONTHLY_TREND = f"WITH {FILTERED_SALES} {_TREND}"

FILTERED_REVENUE_SHARES = f"""
WITH {FILTERED_SALES}
SELECT *, CAST(revenue AS DOUBLE) / nullif(sum(revenue) OVER chart, 0) AS share,
       CAST(row_number() OVER (chart ORDER BY revenue DESC, label) AS INTEGER) AS position
FROM ({_REVENUE_BY_DIMENSION}) WINDOW chart AS (PARTITION BY filter_id, dimension)
"""

FILTERED_TOP_PRODUCTS = f"""
WITH {FILTERED_SALES}
SELECT filter_id,
       CAST(row_number() OVER (
           PARTITION BY filter_id ORDER BY sum(net_amount) DESC, product_name, category
       ) AS INTEGER) AS position,
       product_name, category, sum(net_amount) AS revenue
FROM matched GROUP BY filter_id, product_name, category QUALIFY position <= 10
"""

EXPORT_BI_EXTRACTS = f"""
WITH RECURSIVE {TOTAL_FORECAST}, {SEGMENTS}
SELECT 'forecast' AS extract_name, CAST(month AS VARCHAR) AS row_key,
       CAST(revenue AS DOUBLE) AS amount, type AS label, NULL AS recency_days, NULL AS frequency
FROM total_forecast
UNION ALL
SELECT 'segments', customer_id, CAST(monetary AS DOUBLE), segment, recency_days, frequency
FROM segments
"""
