"""Common table expressions and SQL fragments shared by the DuckDB reference queries.

The queries favour simplicity over performance, so that they validate the Spark plans independently
instead of mirroring them.
"""


def rounded_quotient_sql(numerator: str, denominator: str, scale: int = 2) -> str:
    """Divide and round half away from zero, using integers because DuckDB divides in doubles."""
    dividend = f"CAST(({numerator}) * 100 AS HUGEINT) * {10**scale}"
    divisor = f"CAST(nullif({denominator}, 0) * 100 AS HUGEINT)"
    magnitude = f"((2 * abs({dividend}) + abs({divisor})) // (2 * abs({divisor})))"
    unscaled = (
        f"CAST(sign({dividend}) * sign({divisor}) * {magnitude} AS DECIMAL(30, 0))"
    )
    return f"CAST({unscaled} * {10**-scale:.{scale}f} AS DECIMAL(22, {scale}))"


KPIS = f"""
    sum(net_amount) AS total_revenue,
    count(DISTINCT order_id) AS total_orders,
    {rounded_quotient_sql("sum(net_amount)", "count(DISTINCT order_id)")} AS avg_order_value,
    count(DISTINCT customer_id) AS unique_customers
"""

DATED_LINES = """dated_lines AS (
    SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month
    FROM order_items JOIN shop_orders USING (order_id)
)"""

WIDE = f"""{DATED_LINES},
wide AS (
    SELECT * FROM dated_lines
    JOIN shop_customers USING (customer_id)
    JOIN shop_products USING (product_id)
)"""

WIDE_COLUMNS = """
    order_item_id, order_id, order_date, customer_id, region, product_name, category, quantity,
    discount_pct, gross_amount, discount_amount, net_amount
"""

FILTER_PREDICATE = """
    (start_date IS NULL OR end_date IS NULL OR order_date BETWEEN start_date AND end_date)
    AND (regions IS NULL OR list_contains(regions, region))
    AND (categories IS NULL OR list_contains(categories, category))
"""

FILTERED_SALES = f"""{WIDE},
matched AS (SELECT filter_id, wide.* FROM wide JOIN report_filters ON {FILTER_PREDICATE})"""

FEED_LINES = """feed_lines AS (
    SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month
    FROM (SELECT DISTINCT * FROM order_feed WHERE COLUMNS(*) IS NOT NULL)
)"""

FEED_ORDERS = f"""{FEED_LINES},
feed_orders AS (
    SELECT order_id, arg_min(customer_id, line_id) AS customer_id,
           arg_min(order_date, line_id) AS order_date, count(*) AS n_items,
           CAST(sum(quantity) AS BIGINT) AS units, sum(net_amount) AS revenue
    FROM feed_lines GROUP BY order_id
)"""

PARSED_LINES = r"""split_lines AS (
    SELECT *,
           line_text IN ('', 'order_id,order_date,customer_id,region,product_name,category,'
               || 'unit_price,quantity,discount_pct,gross_amount,discount_amount,net_amount')
               AS skipped,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),){12}') AS well_shaped,
           [CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",][^,]*|),', 1)
           ] AS f
    FROM export_lines
),
typed_lines AS (
    SELECT *, f[1] AS order_id, TRY_CAST(f[2] AS DATE) AS order_date, f[3] AS customer_id,
           f[4] AS region, f[5] AS product_name, f[6] AS category,
           TRY_CAST(f[7] AS DECIMAL(12, 2)) AS unit_price, TRY_CAST(f[8] AS INTEGER) AS quantity,
           TRY_CAST(f[9] AS DECIMAL(5, 2)) AS discount_pct,
           TRY_CAST(f[10] AS DECIMAL(12, 2)) AS gross_amount,
           TRY_CAST(f[11] AS DECIMAL(12, 2)) AS discount_amount,
           TRY_CAST(f[12] AS DECIMAL(12, 2)) AS net_amount
    FROM split_lines
),
judged_lines AS (
    SELECT * EXCLUDE (line_text, skipped, well_shaped, f),
           CASE WHEN skipped THEN 'skipped'
                WHEN NOT well_shaped THEN 'shape'
                WHEN list_contains(f, '') THEN 'missing'
                WHEN regexp_full_match(f[2], '\d{4}-\d\d-\d\d') AND year(order_date) > 0
                     AND regexp_full_match(f[8], '-?\d+')
                     AND list_bool_and([regexp_full_match(n, '-?\d+(\.\d\d?)?') FOR n IN f[7:12]])
                     AND list_count([unit_price, quantity, discount_pct, gross_amount,
                                     discount_amount, net_amount]) = 6
                     THEN 'ok'
                ELSE 'type' END AS status
    FROM typed_lines
),
loaded_lines AS (SELECT * EXCLUDE (file_name, status) FROM judged_lines WHERE status = 'ok')"""

CUSTOMER_RFM = """figures AS (
    SELECT customer_id,
           CAST((SELECT max(order_date) FROM shop_orders) - max(order_date) AS INTEGER)
               AS recency_days,
           count(DISTINCT order_id) AS frequency, sum(net_amount) AS monetary
    FROM order_items JOIN shop_orders USING (order_id)
    GROUP BY customer_id
)"""


def segmented(partition_by: str = "TRUE") -> str:
    """Build the ``scored`` and ``segments`` CTEs from ``figures``, standardized per partition."""

    def z_score(feature: str) -> str:
        return f"""CASE WHEN min({feature}) OVER peers = max({feature}) OVER peers THEN 0 ELSE
            ({feature} - avg({feature}) OVER peers) / stddev_pop({feature}) OVER peers END"""

    return f"""scored AS (
    SELECT *, {z_score("recency_days")} AS z_recency, {z_score("ln(1 + frequency)")} AS z_frequency,
           {z_score("ln(1 + monetary)")} AS z_monetary
    FROM figures WHERE monetary > -1
    WINDOW peers AS (PARTITION BY {partition_by})
),
centroids (cluster, segment, r, f, m) AS (
    VALUES (0, 'Champions', -0.5, 1, 1), (1, 'Loyal Mid-Value', -0.3, 0, 0),
           (2, 'At Risk', 2, -0.5, -0.5), (3, 'New / Low-Value', 0, -1.5, -1.5)
),
segments AS (
    SELECT * FROM (
        SELECT *, (
            SELECT cluster FROM centroids
            ORDER BY (z_recency - r) ** 2 + (z_frequency - f) ** 2 + (z_monetary - m) ** 2, cluster
            LIMIT 1
        ) AS cluster FROM scored
    ) JOIN centroids USING (cluster)
)"""


SEGMENTS = f"{CUSTOMER_RFM},\n{segmented()}"


def month_range_sql(start: str, end: str) -> str:
    """Build a SELECT expression that generates one row per month from start to end, inclusive."""
    return f"CAST(unnest(generate_series({start}, {end}, INTERVAL 1 MONTH)) AS DATE)"


def aligned_series_sql(source: str, keys: str) -> str:
    """Build the ``series`` CTE of zero-filled monthly revenue, indexed by ``t``.

    Each series runs from its key's first sale to the latest month across all keys.
    """
    return f"""monthly AS (
    SELECT {keys}, month, sum(net_amount) AS revenue FROM {source} GROUP BY ALL
),
series AS (
    SELECT {keys}, month, coalesce(revenue, 0) AS revenue,
           row_number() OVER (PARTITION BY {keys} ORDER BY month) AS t,
           count(*) OVER (PARTITION BY {keys}) AS months
    FROM (
        SELECT {keys}, {month_range_sql("min(month)", "(SELECT max(month) FROM monthly)")} AS month
        FROM monthly GROUP BY {keys}
    ) LEFT JOIN monthly USING ({keys}, month)
)"""


def holt_winters_sql(keys: str, withheld: int = 0) -> str:
    """Build the ``future`` CTE, a six-month Holt-Winters forecast.

    Uses the default smoothing parameters and requires WITH RECURSIVE.
    """
    return f"""starts AS (
    SELECT {keys}, max(month) AS last_month, list(CAST(revenue AS DOUBLE) ORDER BY t) AS y,
           avg(revenue) FILTER (t <= 12) AS first_mean,
           avg(revenue) FILTER (t BETWEEN 13 AND 24) AS second_mean
    FROM series WHERE t <= months - {withheld} GROUP BY {keys} HAVING count(*) >= 24
),
states AS (
    SELECT {keys}, last_month, y, 0 AS t, first_mean AS level,
           (second_mean - first_mean) / 12 AS trend, [v - first_mean FOR v IN y[1:12]] AS seasons,
           CAST(0 AS DOUBLE) AS sse
    FROM starts
    UNION ALL
    SELECT {keys}, last_month, y, t + 1, level + trend + 0.3 * e, trend + 0.03 * e,
           list_append(seasons[2:12], seasons[1] + 0.2 * e), sse + e * e
    FROM (SELECT *, y[t + 1] - (level + trend + seasons[1]) AS e FROM states WHERE t < len(y))
),
future AS (
    SELECT {keys}, CAST(last_month + to_months(CAST(h AS INTEGER)) AS DATE) AS month,
           level + h * trend + seasons[h] AS forecast, level, trend, seasons[h] AS season, sse
    FROM (SELECT *, unnest(range(1, 7)) AS h FROM states WHERE t = len(y))
)"""


TOTAL_FORECAST = f"""{DATED_LINES},
{aligned_series_sql("(SELECT *, 1 AS shop FROM dated_lines)", "shop")},
{holt_winters_sql("shop")},
total_forecast AS (
    SELECT month, revenue, 'actual' AS type FROM series
    UNION ALL
    SELECT month, CAST(forecast AS DECIMAL(22, 2)), 'forecast' FROM future
)"""
