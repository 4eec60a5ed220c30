"""DuckDB reference SQL for the queries in `loading`."""

from tillwise.queries.shared_sql import PARSED_LINES, WIDE

_CUSTOMERS = """
SELECT customer_id, customer_id AS customer_name, CAST(NULL AS VARCHAR) AS email,
       arg_min(region, line_id) AS region, min(order_date) AS acquired_date
FROM loaded_lines GROUP BY customer_id
"""

_PRODUCTS = """
SELECT row_number() OVER (ORDER BY min(line_id)) AS product_id, product_name,
       arg_min(category, line_id) AS category, arg_min(unit_price, line_id) AS unit_price
FROM loaded_lines GROUP BY product_name
"""

_ORDERS = """
SELECT order_id, arg_min(customer_id, line_id) AS customer_id,
       arg_min(order_date, line_id) AS order_date
FROM loaded_lines GROUP BY order_id
"""

_ITEMS = f"""
SELECT row_number() OVER (ORDER BY line_id) AS order_item_id, order_id, product_id, quantity,
       discount_pct, gross_amount, discount_amount, net_amount
FROM loaded_lines JOIN ({_PRODUCTS}) USING (product_name)
"""

READ_SALES_CSV = f"""
WITH {PARSED_LINES}
SELECT line_id, file_name, status, loaded_lines.* EXCLUDE (line_id)
FROM judged_lines LEFT JOIN loaded_lines USING (line_id)
WHERE status <> 'skipped'
"""

ITEMS_IN_FULL = f"""
SELECT order_item_id, order_id, order_date, customer_id, customer_name, email, region,
       acquired_date, product_id, product_name, category, unit_price, quantity, discount_pct,
       gross_amount, discount_amount, net_amount
FROM ({_ITEMS})
JOIN ({_ORDERS}) USING (order_id)
JOIN ({_CUSTOMERS}) USING (customer_id)
JOIN ({_PRODUCTS}) USING (product_id)
"""

LOAD_STORE = f"WITH {PARSED_LINES} {ITEMS_IN_FULL}"

EXTRACT_CUSTOMERS = f"WITH {PARSED_LINES} {_CUSTOMERS}"

EXTRACT_PRODUCTS = f"WITH {PARSED_LINES} {_PRODUCTS}"

EXTRACT_ORDERS = f"WITH {PARSED_LINES} {_ORDERS}"

EXTRACT_ORDER_ITEMS = f"WITH {PARSED_LINES} {_ITEMS}"

TABLE_COUNTS = """
SELECT 'customers' AS table_name, count(*) AS n_rows FROM shop_customers
UNION ALL SELECT 'products', count(*) FROM shop_products
UNION ALL SELECT 'orders', count(*) FROM shop_orders
UNION ALL SELECT 'order_items', count(*) FROM order_items
"""

WRITE_SALES_CSV = "SELECT * EXCLUDE (line_id, sent_at) FROM order_feed"

QUERY_STORE_SQL = f"""
WITH {WIDE},
buyers AS (
    SELECT region, CAST(year(order_date) AS INTEGER) AS order_year, customer_id,
           count(DISTINCT order_id) AS n_orders, count(DISTINCT category) AS n_categories,
           sum(net_amount) AS spend
    FROM wide GROUP BY ALL
)
SELECT region, order_year, count(*) AS buyers, count(*) FILTER (n_orders >= 2) AS repeat_buyers,
       count(*) FILTER (n_categories >= 2) AS multi_category_buyers, sum(spend) AS revenue
FROM buyers GROUP BY ALL
"""
