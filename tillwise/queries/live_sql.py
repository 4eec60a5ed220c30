"""DuckDB reference SQL that computes the final tables of the queries in `live` in one batch."""

from tillwise.queries.shared_sql import (
    FEED_LINES,
    FILTER_PREDICATE,
    KPIS,
    PARSED_LINES,
    SEGMENTS,
)
from tillwise.schemas import ORDER_FIELDS

_FIRST_NULL_FIELD_CASES = " ".join(
    f"WHEN {name} IS NULL THEN '{name}'" for name in ORDER_FIELDS
)

STREAM_LAND_LINES = f"""
SELECT line_id, CASE WHEN missing_field IS NULL THEN 'accepted' ELSE 'quarantine' END
           AS destination,
       missing_field, order_id, order_date, net_amount,
       CAST(CAST(make_timestamp(epoch_us(sent_at)) AS DATE) - order_date AS INTEGER) AS days_late
FROM (SELECT DISTINCT *, CASE {_FIRST_NULL_FIELD_CASES} END AS missing_field FROM order_feed)
"""

STREAM_LOAD_EXPORTS = f"""
WITH {PARSED_LINES}
SELECT file_name, count(*) FILTER (status = 'ok') AS loaded,
       count(*) FILTER (status NOT IN ('ok', 'skipped')) AS rejected,
       count(*) FILTER (status = 'skipped') AS skipped,
       coalesce(sum(net_amount) FILTER (status = 'ok'), 0) AS revenue,
       min(order_date) FILTER (status = 'ok') AS first_date,
       max(order_date) FILTER (status = 'ok') AS last_date
FROM judged_lines GROUP BY file_name
"""

STREAM_ORDER_TOTALS = f"""
WITH {FEED_LINES}
SELECT order_id, arg_min(customer_id, line_id) AS customer_id,
       arg_min(order_date, line_id) AS order_date, count(*) AS n_items,
       CAST(sum(quantity) AS BIGINT) AS units, sum(net_amount) AS revenue,
       max(sent_at) AS last_sent_at
FROM feed_lines GROUP BY order_id
"""

STREAM_DAILY_KPIS = f"""
WITH {FEED_LINES} SELECT order_date, region, {KPIS} FROM feed_lines GROUP BY order_date, region
"""

STREAM_SLIDING_REVENUE = f"""
WITH {FEED_LINES}
SELECT to_timestamp((floor(epoch(sent_at) / 21600) - steps_back) * 21600) AS window_start, category,
       count(*) AS n_lines, sum(net_amount) AS revenue,
       CAST(sum(discount_amount) AS DOUBLE) / nullif(sum(gross_amount), 0) AS discount_rate
FROM (SELECT *, unnest(range(4)) AS steps_back FROM feed_lines) GROUP BY ALL
"""

STREAM_TOP_PRODUCTS = f"""
WITH {FEED_LINES}
SELECT month,
       CAST(row_number() OVER (
           PARTITION BY month ORDER BY sum(net_amount) DESC, product_name, category
       ) AS INTEGER) AS position,
       product_name, category, sum(net_amount) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units_sold
FROM feed_lines GROUP BY month, product_name, category QUALIFY position <= 10
"""

STREAM_CUSTOMER_RFM = f"""
WITH {FEED_LINES}
SELECT customer_id, max(order_date) AS last_order_date,
       CAST((SELECT max(order_date) FROM feed_lines) - last_order_date AS INTEGER) AS recency_days,
       count(DISTINCT order_id) AS frequency, sum(net_amount) AS monetary
FROM feed_lines GROUP BY customer_id
"""

STREAM_FILTERED_TREND = f"""
WITH {FEED_LINES},
lines AS (
    SELECT order_date, month, net_amount, coalesce(c.region, f.region) AS region,
           coalesce(p.category, f.category) AS category
    FROM feed_lines f
    LEFT JOIN shop_customers c USING (customer_id) LEFT JOIN shop_products p USING (product_name)
)
SELECT filter_id, month, count(*) AS n_lines, sum(net_amount) AS revenue
FROM lines JOIN report_filters ON {FILTER_PREDICATE} GROUP BY ALL
"""

STREAM_SEGMENT_SALES = f"""
WITH {FEED_LINES}, {SEGMENTS}
SELECT coalesce(segment, 'Unsegmented') AS segment, month, count(DISTINCT customer_id) AS buyers,
       sum(net_amount) AS revenue
FROM feed_lines LEFT JOIN segments USING (customer_id) GROUP BY ALL
"""
