"""DuckDB reference SQL for the only exact query in `estimates`. Sketches and samples have none."""

CALENDAR_WEIGHT = """
SELECT order_id,
       CAST([0.75, 0.8, 0.9, 0.95, 1, 1.05, 1.05, 1, 1, 1.15, 1.35, 1.5][month(order_date)]
            * CASE year(order_date) WHEN 2023 THEN 0.9 WHEN 2025 THEN 1.12 ELSE 1 END AS DOUBLE)
           AS weight,
       coalesce(sum(net_amount), 0) AS revenue, revenue / weight AS adjusted_revenue
FROM shop_orders LEFT JOIN order_items USING (order_id) GROUP BY order_id, order_date
"""
