"""DuckDB reference SQL for the queries in `merging`, recomputing each result from scratch."""

from tillwise.queries.shared_sql import FEED_LINES, FEED_ORDERS
from tillwise.schemas import STORE_COLUMNS

_MERGED_ORDERS = f"""{FEED_ORDERS},
stored_orders AS (
    SELECT order_id, customer_id, order_date, count(order_item_id) AS n_items,
           CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
           coalesce(sum(net_amount), 0) AS revenue
    FROM shop_orders LEFT JOIN order_items USING (order_id) GROUP BY ALL
),
merged_orders AS (
    SELECT *, CASE WHEN order_id IN (SELECT order_id FROM shop_orders) THEN 'replaced'
                   ELSE 'inserted' END AS action
    FROM feed_orders
    UNION ALL
    SELECT *, 'kept' FROM stored_orders ANTI JOIN feed_orders USING (order_id)
)"""


def _monthly_totals_sql(orders_table: str) -> str:
    return f"""(
        SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sum(revenue) AS revenue,
               count(*) AS orders
        FROM {orders_table} WHERE n_items > 0 GROUP BY ALL
    )"""


MERGE_CUSTOMERS = f"""
WITH {FEED_LINES},
sent AS (
    SELECT customer_id, arg_min(region, line_id) AS first_region, min(order_date) AS first_date
    FROM feed_lines GROUP BY customer_id
)
SELECT customer_id, coalesce(customer_name, customer_id) AS customer_name, email,
       coalesce(region, first_region) AS region, least(acquired_date, first_date) AS acquired_date,
       CASE WHEN shop_customers.customer_id IS NULL THEN 'inserted'
            WHEN first_date < shop_customers.acquired_date THEN 'updated'
            ELSE 'kept' END AS action
FROM shop_customers FULL JOIN sent USING (customer_id)
"""

MERGE_PRODUCTS = f"""
WITH {FEED_LINES}
SELECT *, 'kept' AS action FROM shop_products
UNION ALL
SELECT (SELECT coalesce(max(product_id), 0) FROM shop_products)
           + row_number() OVER (ORDER BY min(line_id)),
       product_name, arg_min(category, line_id), arg_min(unit_price, line_id), 'inserted'
FROM feed_lines ANTI JOIN shop_products USING (product_name) GROUP BY product_name
"""

UPSERT_ORDERS = f"WITH {_MERGED_ORDERS} SELECT * FROM merged_orders"

REFRESH_MONTHLY_REVENUE = f"""
WITH {_MERGED_ORDERS}
SELECT month, coalesce(was.revenue, 0) AS revenue_before, coalesce(now.revenue, 0) AS revenue_after,
       coalesce(was.orders, 0) AS orders_before, coalesce(now.orders, 0) AS orders_after,
       revenue_before <> revenue_after OR orders_before <> orders_after AS changed
FROM {_monthly_totals_sql("stored_orders")} was FULL JOIN {_monthly_totals_sql("merged_orders")} now USING (month)
"""

REFRESH_RFM = f"""
WITH {_MERGED_ORDERS}
SELECT customer_id, max(order_date) AS last_order_date,
       CAST((SELECT max(order_date) FROM merged_orders) - last_order_date AS INTEGER)
           AS recency_days,
       count(*) AS frequency, sum(revenue) AS monetary
FROM merged_orders WHERE n_items > 0 GROUP BY customer_id
"""

_ITEM = "order_id, product_name, quantity, discount_pct, gross_amount, discount_amount, net_amount"

PUBLISH_STORE_TABLES = f"""
WITH {_MERGED_ORDERS},
products AS (SELECT * EXCLUDE (action) FROM ({MERGE_PRODUCTS})),
sent AS (SELECT {_ITEM} FROM feed_lines),
stored AS (
    SELECT {_ITEM} FROM order_items SEMI JOIN feed_orders USING (order_id)
    LEFT JOIN shop_products USING (product_id)
),
changed AS ((FROM sent EXCEPT ALL FROM stored) UNION ALL (FROM stored EXCEPT ALL FROM sent)),
new_items AS (
    SELECT (SELECT coalesce(max(order_item_id), 0) FROM order_items)
               + row_number() OVER (ORDER BY line_id) AS order_item_id, product_id, {_ITEM}
    FROM feed_lines SEMI JOIN changed USING (order_id)
    JOIN (SELECT product_name, min(product_id) AS product_id FROM products GROUP BY ALL)
        USING (product_name)
)
SELECT table_name, {", ".join(STORE_COLUMNS)} FROM (
    SELECT 'customers' AS table_name, * FROM ({MERGE_CUSTOMERS})
    UNION ALL BY NAME SELECT 'products' AS table_name, * FROM products
    UNION ALL BY NAME SELECT 'orders' AS table_name, * FROM merged_orders
    UNION ALL BY NAME SELECT 'order_items' AS table_name, * EXCLUDE (product_name) FROM new_items
    UNION ALL BY NAME
    SELECT 'order_items' AS table_name, * FROM order_items ANTI JOIN changed USING (order_id)
)
"""
