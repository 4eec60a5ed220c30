"""DuckDB reference SQL for the queries in `customers`."""

from tillwise.queries.shared_sql import (
    DATED_LINES,
    CUSTOMER_RFM,
    KPIS,
    SEGMENTS,
    WIDE,
    month_range_sql,
    rounded_quotient_sql,
    segmented,
)

_RFM_COLUMNS = "customer_id, recency_days, frequency, monetary"


def _average_rank_sql(column: str) -> str:
    return f"(rank() OVER (ORDER BY {column}) + (count(*) OVER (PARTITION BY {column}) - 1) / 2)"


RFM_METRICS = (
    f"WITH {CUSTOMER_RFM} SELECT * FROM figures ORDER BY monetary DESC, customer_id"
)

RFM_FEATURES = f"WITH {SEGMENTS} SELECT customer_id, z_recency, z_frequency, z_monetary FROM scored"

ASSIGN_SEGMENTS = f"WITH {SEGMENTS} SELECT {_RFM_COLUMNS}, segment FROM segments"

LABEL_CLUSTERS = f"""
WITH {SEGMENTS},
profile AS (
    SELECT cluster, count(*) AS customers, avg(recency_days) AS avg_recency_days,
           avg(frequency) AS avg_frequency, avg(monetary) AS avg_monetary
    FROM segments GROUP BY cluster
),
rated AS (
    SELECT *, {_average_rank_sql("avg_frequency")} + {_average_rank_sql("avg_monetary")}
              - {_average_rank_sql("avg_recency_days")} AS score
    FROM profile
)
SELECT *, ['Champions', 'Loyal Mid-Value', 'At Risk', 'New / Low-Value'][
    row_number() OVER (ORDER BY score DESC, avg_monetary DESC, cluster)] AS segment
FROM rated
"""

SEGMENT_COUNTS = f"""
WITH {SEGMENTS}
SELECT segment, count(*) AS customers FROM segments GROUP BY ALL ORDER BY customers DESC, segment
"""

SEGMENT_CUSTOMER_COUNT = f"""
WITH {SEGMENTS}
SELECT count(DISTINCT customer_id) AS customers FROM segments WHERE segment = 'Champions'
"""

SEGMENT_SUMMARY = f"""
WITH {SEGMENTS}
SELECT segment, count(*) AS customers, count(*) / (SELECT count(*) FROM segments) AS share,
       {rounded_quotient_sql("sum(recency_days)", "count(*)", 1)} AS avg_recency_days,
       {rounded_quotient_sql("sum(frequency)", "count(*)", 1)} AS avg_frequency,
       {rounded_quotient_sql("sum(monetary)", "count(*)", 1)} AS avg_monetary
FROM segments GROUP BY segment ORDER BY avg_monetary DESC, segment
"""

SEGMENT_POINTS = f"""
WITH {SEGMENTS} SELECT customer_id, frequency, monetary, recency_days, segment FROM segments
"""

SEGMENT_SCATTER_GRID = f"""
WITH {SEGMENTS}
SELECT segment, frequency,
       coalesce(list_max([power FOR power IN [CAST(1 AS BIGINT) << n FOR n IN range(62)]
                          IF power <= monetary]), 0) AS spend_from,
       count(*) AS customers, sum(monetary) AS total_monetary, avg(recency_days) AS avg_recency_days
FROM segments GROUP BY ALL
"""

TOP_CUSTOMERS = f"""
WITH {SEGMENTS}
SELECT CAST(row_number() OVER (ORDER BY monetary DESC, customer_id) AS INTEGER) AS position,
       {_RFM_COLUMNS}, segment
FROM segments QUALIFY position <= 20
"""

TOP_CUSTOMERS_PER_SEGMENT = f"""
WITH {SEGMENTS}
SELECT segment,
       CAST(row_number() OVER (PARTITION BY segment ORDER BY monetary DESC, customer_id) AS INTEGER)
           AS position,
       {_RFM_COLUMNS}
FROM segments QUALIFY position <= 10
"""

CHAMPIONS_BY_REGION = f"""
WITH {SEGMENTS}
SELECT region, count(segment) AS segmented, count(*) FILTER (segment = 'Champions') AS champions,
       champions / nullif(segmented, 0) AS champion_share
FROM shop_customers LEFT JOIN segments USING (customer_id) GROUP BY region
"""

SALES_BY_SEGMENT = f"""
WITH {WIDE}, {SEGMENTS}
SELECT segment, category, {KPIS}
FROM wide JOIN segments USING (customer_id) GROUP BY segment, ROLLUP (category)
"""

WIN_BACK_LIST = f"""
WITH {DATED_LINES}, {SEGMENTS},
favourites AS (
    SELECT customer_id, category AS top_category
    FROM dated_lines JOIN shop_products USING (product_id) GROUP BY customer_id, category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(net_amount) DESC, category) = 1
)
SELECT customer_id, email, region, recency_days, monetary, top_category
FROM segments JOIN shop_customers USING (customer_id) LEFT JOIN favourites USING (customer_id)
WHERE segment = 'At Risk' AND email <> ''
"""

SEGMENT_MIGRATION = f"""
WITH {DATED_LINES},
figures AS (
    SELECT as_of, customer_id, as_of - max(order_date) AS recency_days,
           count(DISTINCT order_id) AS frequency, sum(net_amount) AS monetary
    FROM (SELECT *, unnest([DATE '2024-12-31', DATE '2025-12-31']) AS as_of FROM dated_lines)
    WHERE order_date <= as_of GROUP BY as_of, customer_id
),
{segmented("as_of")}
SELECT coalesce(earlier.segment, 'Unsegmented') AS from_segment,
       coalesce(later.segment, 'Unsegmented') AS to_segment,
       count(DISTINCT customer_id) AS customers,
       coalesce(sum(net_amount) FILTER (year(order_date) = 2025), 0) AS revenue
FROM dated_lines
LEFT JOIN (FROM segments WHERE year(as_of) = 2024) earlier USING (customer_id)
LEFT JOIN (FROM segments WHERE year(as_of) = 2025) later USING (customer_id)
WHERE year(order_date) <= 2025 GROUP BY ALL
"""

COHORT_RETENTION = f"""
WITH {DATED_LINES},
lines AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM dated_lines),
grid AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
           {month_range_sql("cohort_month", "(SELECT max(month) FROM lines)")} AS month
    FROM lines GROUP BY cohort_month
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       coalesce(sum(net_amount), 0) AS revenue, active_customers / cohort_size AS retention
FROM grid LEFT JOIN lines USING (cohort_month, month) GROUP BY cohort_month, month, cohort_size
"""

RFM_SNAPSHOTS = f"""
WITH {DATED_LINES},
quarter_ends AS (
    SELECT customer_id, last_day(CAST(unnest(generate_series(
        date_trunc('quarter', min(order_date)), (SELECT max(order_date) FROM dated_lines),
        INTERVAL 3 MONTH)) + INTERVAL 2 MONTH AS DATE)) AS as_of
    FROM dated_lines GROUP BY customer_id
)
SELECT customer_id, as_of, CAST(as_of - max(order_date) AS INTEGER) AS recency_days,
       count(DISTINCT order_id) AS frequency, sum(net_amount) AS monetary
FROM quarter_ends JOIN dated_lines USING (customer_id)
WHERE order_date <= as_of GROUP BY customer_id, as_of
"""

CUSTOMER_REVENUE_CONCENTRATION = f"""
WITH {CUSTOMER_RFM}
SELECT customer_id, monetary, row_number() OVER best_first AS position,
       sum(monetary) OVER best_first AS running_monetary,
       CAST(sum(monetary) OVER best_first AS DOUBLE) / sum(monetary) OVER () AS running_share
FROM figures WHERE monetary > 0 WINDOW best_first AS (ORDER BY monetary DESC, customer_id)
"""
