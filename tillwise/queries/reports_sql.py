"""DuckDB reference SQL for the queries in `reports`."""

from tillwise.queries.shared_sql import (
    DATED_LINES,
    KPIS,
    WIDE,
    WIDE_COLUMNS,
    month_range_sql,
    rounded_quotient_sql,
)

_PRODUCT_LINES = "order_items JOIN shop_products USING (product_id)"
_REVENUE_AND_UNITS = (
    "sum(net_amount) AS revenue, CAST(sum(quantity) AS BIGINT) AS units_sold"
)

HEADLINE_KPIS = f"WITH {DATED_LINES} SELECT {KPIS} FROM dated_lines"

REVENUE_BY_REGION = f"""
WITH {DATED_LINES}
SELECT region, sum(net_amount) AS revenue, count(DISTINCT order_id) AS orders
FROM dated_lines JOIN shop_customers USING (customer_id)
GROUP BY region ORDER BY revenue DESC, region
"""

WAREHOUSE_REVENUE_BY_REGION = """
WITH lines AS (
    SELECT l_orderkey, TRY_CAST(CAST(l_extendedprice AS VARCHAR) AS DECIMAL(12, 2)) AS gross,
           TRY_CAST(CAST(l_discount AS VARCHAR) AS DECIMAL(5, 2)) AS fraction
    FROM lineitem
)
SELECT r_name AS region, sum(gross - round(gross * fraction, 2)) AS revenue,
       count(DISTINCT l_orderkey) AS orders
FROM lines
JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey JOIN region ON n_regionkey = r_regionkey
WHERE gross IS NOT NULL AND fraction IS NOT NULL
GROUP BY r_name ORDER BY revenue DESC, r_name
"""

REVENUE_BY_CATEGORY = f"""
SELECT category, {_REVENUE_AND_UNITS} FROM {_PRODUCT_LINES}
GROUP BY category ORDER BY revenue DESC, category
"""

DISCOUNT_BY_CATEGORY = f"""
SELECT category, {rounded_quotient_sql("100 * sum(discount_pct)", "count(*)")} AS avg_discount_pct,
       sum(discount_amount) AS total_discount_given, sum(gross_amount) AS gross_revenue,
       sum(net_amount) AS net_revenue
FROM {_PRODUCT_LINES} GROUP BY category ORDER BY total_discount_given DESC, category
"""

DISCOUNT_RATE = f"""
SELECT category, sum(discount_amount) AS total_discount_given, sum(gross_amount) AS gross_revenue,
       CAST(total_discount_given AS DOUBLE) / nullif(gross_revenue, 0) AS discount_rate
FROM {_PRODUCT_LINES} GROUP BY category
"""

TOP_PRODUCTS = f"""
SELECT product_name, category, {_REVENUE_AND_UNITS} FROM {_PRODUCT_LINES}
GROUP BY ALL ORDER BY revenue DESC, product_name, category LIMIT 10
"""

CATEGORY_PRODUCT_MATRIX = f"""
SELECT 'product' AS level, category, product_name,
       CAST(row_number() OVER (PARTITION BY category ORDER BY sum(net_amount) DESC, product_name)
            AS INTEGER) AS position,
       {_REVENUE_AND_UNITS}
FROM {_PRODUCT_LINES} GROUP BY category, product_name QUALIFY position <= 10
UNION ALL
SELECT 'category', category, NULL, NULL, {_REVENUE_AND_UNITS}
FROM {_PRODUCT_LINES} GROUP BY category
UNION ALL
SELECT 'total', NULL, NULL, NULL, {_REVENUE_AND_UNITS} FROM {_PRODUCT_LINES} HAVING count(*) > 0
"""

BI_MEASURE_CUBE = f"""
WITH {WIDE}
SELECT region, category, month, sum(net_amount) AS total_revenue,
       count(DISTINCT order_id) AS total_orders,
       CAST(total_revenue AS DOUBLE) / total_orders AS avg_order_value,
       count(DISTINCT customer_id) AS unique_customers, sum(gross_amount) AS gross_revenue,
       sum(discount_amount) AS total_discount_given,
       CAST(total_discount_given AS DOUBLE) / nullif(gross_revenue, 0) AS discount_rate
FROM wide GROUP BY CUBE (region, category, month) HAVING count(*) > 0
"""

SALES_WIDE = f"WITH {WIDE} SELECT {WIDE_COLUMNS} FROM wide"

MONTHLY_REVENUE = f"""
WITH {WIDE} SELECT region, category, month, sum(net_amount) AS revenue FROM wide GROUP BY ALL
"""

MOM_GROWTH = f"""
WITH {DATED_LINES},
monthly AS (
    SELECT month, sum(net_amount) AS revenue, lag(sum(net_amount)) OVER (ORDER BY month) AS previous
    FROM dated_lines GROUP BY month
)
SELECT strftime(month, '%Y-%m') AS month, revenue,
       {rounded_quotient_sql("100 * (revenue - previous)", "previous")} AS mom_growth_pct
FROM monthly ORDER BY monthly.month
"""

MOM_GROWTH_CALENDAR = f"""
WITH monthly AS ({MONTHLY_REVENUE}),
filled AS (
    SELECT region, category, month, coalesce(revenue, 0) AS revenue
    FROM (
        SELECT region, category, {month_range_sql("min(month)", "max(month)")} AS month
        FROM monthly GROUP BY region, category
    ) LEFT JOIN monthly USING (region, category, month)
)
SELECT *, CAST(revenue - lag(revenue) OVER w AS DOUBLE) / nullif(lag(revenue) OVER w, 0)
           AS mom_growth
FROM filled WINDOW w AS (PARTITION BY region, category ORDER BY month)
"""

CALENDAR_ORDERS = """
WITH calendar AS (
    SELECT CAST(unnest(generate_series(
        make_date(year(min(order_date)), 1, 1), make_date(year(max(order_date)), 12, 31),
        INTERVAL 1 DAY)) AS DATE) AS calendar_date
    FROM shop_orders
)
SELECT calendar_date, CAST(year(calendar_date) AS INTEGER) AS year,
       CAST(month(calendar_date) AS INTEGER) AS month, count(order_id) AS orders
FROM calendar LEFT JOIN shop_orders ON order_date = calendar_date GROUP BY calendar_date
"""

REVENUE_TO_DATE = f"""
WITH {DATED_LINES},
daily AS (
    SELECT region, order_date AS calendar_date, sum(net_amount) AS sold
    FROM dated_lines JOIN shop_customers USING (customer_id) GROUP BY ALL
),
days AS (
    SELECT region, CAST(unnest(generate_series(
        (SELECT min(calendar_date) FROM daily), (SELECT max(calendar_date) FROM daily),
        INTERVAL 1 DAY)) AS DATE) AS calendar_date
    FROM (SELECT DISTINCT region FROM daily)
),
running AS (
    SELECT region, calendar_date, coalesce(sold, 0) AS revenue,
           sum(coalesce(sold, 0)) OVER (
               PARTITION BY region, date_trunc('month', calendar_date) ORDER BY calendar_date
           ) AS month_to_date,
           sum(coalesce(sold, 0)) OVER (
               PARTITION BY region, year(calendar_date) ORDER BY calendar_date
           ) AS year_to_date
    FROM days LEFT JOIN daily USING (region, calendar_date)
)
SELECT today.*, last_year.year_to_date AS prior_year_to_date
FROM running today LEFT JOIN running last_year
    ON last_year.region = today.region
    AND last_year.calendar_date = today.calendar_date - INTERVAL 1 YEAR
"""

MONTHLY_TOP_PRODUCTS = f"""
WITH {WIDE},
ranked AS (
    SELECT region, month,
           CAST(row_number() OVER (
               PARTITION BY region, month ORDER BY sum(net_amount) DESC, product_name, product_id
           ) AS INTEGER) AS position,
           product_id, product_name, category, sum(net_amount) AS revenue
    FROM wide GROUP BY region, month, product_id, product_name, category
)
SELECT this.* EXCLUDE (product_id), earlier.position AS previous_position
FROM ranked this LEFT JOIN ranked earlier
    ON earlier.region = this.region AND earlier.product_id = this.product_id
    AND earlier.month = this.month - INTERVAL 1 MONTH
WHERE this.position <= 10
"""

REVENUE_BRIDGE = f"""
WITH yearly AS (
    SELECT category, product_id, year(order_date) AS y, sum(quantity) AS q,
           sum(gross_amount) AS g, sum(net_amount) AS n
    FROM {_PRODUCT_LINES} JOIN shop_orders USING (order_id) GROUP BY ALL
),
compared AS (
    SELECT category, order_year,
           sum(if(y = order_year, q, 0)) AS q1, sum(if(y = order_year - 1, q, 0)) AS q0,
           sum(if(y = order_year, g, 0)) AS g1, sum(if(y = order_year - 1, g, 0)) AS g0,
           sum(if(y = order_year, n, 0)) AS n1, sum(if(y = order_year - 1, n, 0)) AS n0
    FROM (
        SELECT *, unnest(generate_series(min(y) OVER () + 1, max(y) OVER ())) AS order_year
        FROM yearly
    ) GROUP BY category, order_year, product_id
),
valued AS (
    SELECT *, q1 > 0 AND q0 > 0 AS stays, {rounded_quotient_sql("(q1 - q0) * g0", "q0")} AS volume
    FROM compared
)
SELECT category, CAST(order_year AS INTEGER) AS order_year,
       sum(n0) AS previous_revenue, sum(n1) AS revenue,
       sum(if(stays, volume, 0)) AS volume_effect,
       sum(if(stays, g1 - g0 - volume, 0)) AS price_effect,
       sum(if(stays, (n1 - g1) - (n0 - g0), 0)) AS discount_effect,
       sum(if(NOT stays AND q1 > 0, n1 - n0, 0)) AS gained_effect,
       sum(if(NOT stays AND q0 > 0, n1 - n0, 0)) AS lost_effect,
       sum(if(q1 <= 0 AND q0 <= 0, n1 - n0, 0)) AS other_effect
FROM valued GROUP BY ALL
"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH members AS (SELECT DISTINCT order_id, product_id FROM {_PRODUCT_LINES} WHERE quantity > 0),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets,
           count(DISTINCT order_id) OVER () AS n
    FROM members
)
SELECT a.product_id, b.product_id AS with_product_id, count(*) AS orders_together,
       count(*) / a.n AS support, count(*) / a.baskets AS confidence,
       count(*) / a.baskets / (b.baskets / a.n) AS lift,
       CAST(row_number() OVER (
           PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id
       ) AS INTEGER) AS position
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets, a.n HAVING count(*) >= 2
"""
