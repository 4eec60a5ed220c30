"""The sales measures for every combination of the region, category and month slicers.

An order can span categories, and a customer both categories and months, so distinct counts do not
add up to subtotals. Instead of copying the sales once per subtotal, one row of each order or
customer is marked to stand for it there. Marks do add up, so only the finest cells, which are few,
are copied.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, grouping, lit, row_number, when

from tillwise.functions.money import safe_divide
from tillwise.operators import measures
from tillwise.operators.sales import (
    aggregate_category_baskets,
    sum_by,
    measure_sums,
    with_month,
)
from tillwise.store import Store

SLICERS = ("region", "category", "month")


def measure_cube(store: Store) -> DataFrame:
    """Build the cube of unrounded KPIs and discount measures. Rolled-up dimensions are null."""
    baskets = with_month(aggregate_category_baskets(store)).withColumn(
        "whole_orders", _first_row_flag("order_id")
    )
    purchases = sum_by(
        baskets,
        ["customer_id", *SLICERS],
        count("*").alias("baskets"),
        _sum("whole_orders"),
    )
    buyer_flags = {
        "buyers": _first_row_flag("customer_id"),
        "category_buyers": _first_row_flag("customer_id", "category"),
        "month_buyers": _first_row_flag("customer_id", "month"),
        "cell_buyers": lit(1),
    }
    # Repartition by customer so all three windows share one shuffle.
    flagged = purchases.repartition("customer_id").withColumns(buyer_flags)
    cells = sum_by(
        flagged, SLICERS, *map(_sum, ["baskets", "whole_orders", *buyer_flags])
    )

    all_categories = grouping("category") == 1
    all_months = grouping("month") == 1
    order_count = when(all_categories, F.sum("whole_orders")).otherwise(
        F.sum("baskets")
    )
    customer_count = (
        when(all_categories & all_months, F.sum("buyers"))
        .when(all_months, F.sum("category_buyers"))
        .when(all_categories, F.sum("month_buyers"))
        .otherwise(F.sum("cell_buyers"))
    )
    return (
        cells.cube(*SLICERS)
        .agg(
            order_count.alias("orders"),
            customer_count.alias("customers"),
            *measure_sums(cells)
        )
        .select(*SLICERS, *measures.kpis(), *measures.discounts())
        .withColumn("avg_order_value", safe_divide("total_revenue", "total_orders"))
    )


def _first_row_flag(*keys: str) -> Column:
    """Return 1 for the first row per key, else 0. Assumes one row per key, category and month."""
    order_cols = [name for name in ("category", "month") if name not in keys]
    return (
        row_number().over(Window.partitionBy(*keys).orderBy(*order_cols)) == 1
    ).cast("int")


def _sum(name: str) -> Column:
    return F.sum(name).alias(name)
