"""DuckDB reference SQL for the queries in `audits`."""

from tillwise.queries.shared_sql import FEED_LINES, FEED_ORDERS

_ITEM_VALUES = "quantity, discount_pct, gross_amount, discount_amount, net_amount"


def _constraint_violations_sql(
    table: str, columns: str, quantifier: str = "DISTINCT"
) -> str:
    subquery = f"(SELECT {quantifier} {columns} FROM order_feed)"
    key, *_ = column_names = columns.split(", ")
    unique_check = f"""
        SELECT '{table}' AS table_name, 'unique' AS rule, '{key}' AS column_name,
               count(*) AS violations
        FROM (SELECT {key} FROM {subquery} GROUP BY {key} HAVING count({key}) > 1)"""
    not_null_checks = [
        f"SELECT '{table}', 'not_null', '{name}', count(*) FROM {subquery} WHERE {name} IS NULL"
        for name in column_names
    ]
    return "\nUNION ALL ".join([unique_check, *not_null_checks])


def _conflicts_sql(entity: str, key: str, field: str) -> str:
    return f"""
        SELECT '{entity}' AS entity, {key} AS entity_key, '{field}' AS field,
               CAST(kept AS VARCHAR) AS kept_value, count(DISTINCT {field}) AS n_values,
               count(*) FILTER ({field} <> kept) AS overruled_lines
        FROM (
            SELECT *, first_value({field}) OVER (PARTITION BY {key} ORDER BY line_id) AS kept
            FROM feed_lines
        ) GROUP BY {key}, kept HAVING n_values > 1"""


CHECK_CONSTRAINTS = f"""
{_constraint_violations_sql("customers", "customer_id, region")}
UNION ALL {_constraint_violations_sql("products", "product_name, category, unit_price")}
UNION ALL {_constraint_violations_sql("orders", "order_id, customer_id, order_date")}
UNION ALL {_constraint_violations_sql("order_items", f"line_id, order_id, product_name, {_ITEM_VALUES}", "ALL")}
"""

APPLY_DEFAULTS = f"""
WITH lines AS (
    SELECT 'legacy' AS source, *, 0.00 AS discount_pct, 0.00 AS discount_amount FROM legacy_lines
    UNION BY NAME
    SELECT 'feed' AS source, * FROM order_feed
)
SELECT source, line_id, order_id, product_name, {_ITEM_VALUES},
       order_id IS NOT NULL AND product_name IS NOT NULL AND list_count([{_ITEM_VALUES}]) = 5
           AS loadable
FROM lines
"""

ORPHAN_ROWS = """
SELECT 'orders_to_customers' AS relationship, count(DISTINCT order_id) AS orphans,
       count(DISTINCT customer_id) AS missing_keys, coalesce(sum(net_amount), 0) AS revenue
FROM shop_orders LEFT JOIN order_items USING (order_id)
WHERE customer_id NOT IN (SELECT customer_id FROM shop_customers)
UNION ALL
SELECT 'items_to_orders', count(*), count(DISTINCT order_id), coalesce(sum(net_amount), 0)
FROM order_items WHERE order_id NOT IN (SELECT order_id FROM shop_orders)
UNION ALL
SELECT 'items_to_products', count(*), count(DISTINCT product_id), coalesce(sum(net_amount), 0)
FROM order_items WHERE product_id NOT IN (SELECT product_id FROM shop_products)
"""

DATASET_PROFILE = """
SELECT count(*) AS n_rows, min(order_date) AS first_date, max(order_date) AS last_date,
       count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders
FROM order_feed
"""

PRICE_LINES = """
SELECT order_item_id, gross AS gross_amount, discount AS discount_amount,
       gross - discount AS net_amount, charged - (gross - discount) AS charged_difference
FROM (
    SELECT order_item_id, net_amount AS charged,
           CAST(unit_price AS DECIMAL(24, 2)) * quantity AS gross,
           round(CAST(gross AS DECIMAL(26, 2)) * discount_pct, 2) AS discount
    FROM order_items JOIN shop_products USING (product_id)
)
"""

AMOUNT_AUDIT = """
SELECT * FROM (
    SELECT line_id, 'gross' AS rule, gross_amount AS stated,
           CAST(unit_price AS DECIMAL(24, 2)) * quantity AS expected
    FROM order_feed
    UNION
    SELECT line_id, 'discount', discount_amount, round(gross_amount * discount_pct, 2)
    FROM order_feed
    UNION
    SELECT line_id, 'net', net_amount, gross_amount - discount_amount FROM order_feed
) WHERE stated <> expected
"""

FIRST_VALUE_CONFLICTS = f"""
WITH {FEED_LINES}
{_conflicts_sql("customer", "customer_id", "region")}
UNION ALL {_conflicts_sql("product", "product_name", "category")}
UNION ALL {_conflicts_sql("product", "product_name", "unit_price")}
UNION ALL {_conflicts_sql("order", "order_id", "customer_id")}
UNION ALL {_conflicts_sql("order", "order_id", "order_date")}
"""

RECONCILE_RESENT_ORDERS = f"""
WITH {FEED_ORDERS},
sent AS (
    SELECT order_id, list_sort(list((product_name, quantity, net_amount))) AS lines
    FROM feed_lines GROUP BY order_id
),
held AS (
    SELECT order_id, list_sort(list((product_name, quantity, net_amount))) AS lines,
           sum(net_amount) AS revenue
    FROM order_items LEFT JOIN shop_products USING (product_id) GROUP BY order_id
)
SELECT order_id, f.customer_id <> o.customer_id OR f.order_date <> o.order_date AS header_changed,
       sent.lines IS DISTINCT FROM held.lines AS lines_changed,
       coalesce(len(held.lines), 0) AS stored_lines, n_items AS feed_lines,
       coalesce(held.revenue, 0) AS stored_revenue, f.revenue AS feed_revenue
FROM feed_orders f
JOIN shop_orders o USING (order_id) JOIN sent USING (order_id) LEFT JOIN held USING (order_id)
"""
