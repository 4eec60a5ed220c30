"""Customer purchase totals by order or by category, computed once for reuse.

A job that needs both customer metrics and a sales breakdown derives them from these totals, so it
joins the items to their orders only once.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, lit, row_number

from tillwise.functions.money import total
from tillwise.operators import measures, rfm, sales
from tillwise.operators.frames import join_lookup, union_all
from tillwise.operators.segments import Buyers
from tillwise.store import Store
from tillwise.workspace import materialize, stage


@dataclass(frozen=True)
class Activity:
    """A store and partial aggregates of its `rfm.customer_totals`, several rows per customer."""

    store: Store
    totals: DataFrame

    def buyers(self) -> Buyers:
        """Combine the partial totals into the same result as `Buyers.of` for the store."""
        return Buyers.from_figures(
            rfm.figures(rfm.combine_totals(self.totals), self.store)
        )


class MonthlyActivity(Activity):
    """Customer totals with a ``month`` column, one row per order.

    Few customers order twice in a month, so pre-aggregating by customer and month would only add a
    shuffle.
    """

    @classmethod
    def of(cls, store: Store) -> Self:
        """Build the monthly activity for a store."""
        return cls.of_orders(store, sales.order_totals(store))

    @classmethod
    def of_orders(cls, store: Store, orders: DataFrame) -> Self:
        """Build the monthly activity from the store's precomputed order totals."""
        staged_orders = stage(orders.select("customer_id", "order_date", "net_amount"))
        partial_totals = sales.with_month(staged_orders).select(
            "month",
            "customer_id",
            col("order_date").alias("last_order_date"),
            lit(1).cast("long").alias("frequency"),
            col("net_amount").alias("monetary"),
        )
        return cls(store, partial_totals)

    def revenue(self) -> DataFrame:
        """Return the total ``revenue`` for each ``month`` that has order lines."""
        return self.totals.groupBy("month").agg(total("monetary").alias("revenue"))

    def revenue_by_segment(self, segments: DataFrame) -> DataFrame:
        """Return monthly revenue per segment, based on current segment membership."""
        monthly_spend = self.totals.groupBy("customer_id", "month").agg(
            total("monetary").alias("spend")
        )
        return (
            monthly_spend.join(segments.select("customer_id", "segment"), "customer_id")
            .groupBy("segment", "month")
            .agg(total("spend").alias("revenue"))
        )


class CategoryActivity(Activity):
    """Totals per customer and ``category``, which is null for products missing from the store.

    An order counts towards ``baskets`` in each of its categories, but towards ``frequency`` only in
    the first. Nulls sort last, so the first is a known category whenever the order has one.
    """

    @classmethod
    def of(cls, store: Store) -> Self:
        """Build the category activity for a store."""
        lines = join_lookup(
            store.order_items, store.products, ["product_id"], ["category"]
        )
        order_window = Window.partitionBy("order_id").orderBy(
            asc_nulls_last("category")
        )
        totals = (
            sales.sum_by(lines, ["order_id", "category"])
            .withColumn("is_first", row_number().over(order_window) == 1)
            .join(store.orders, "order_id")
            .groupBy("customer_id", "category")
            .agg(
                F.max("order_date").alias("last_order_date"),
                count_if("is_first").alias("frequency"),
                total("net_amount").alias("monetary"),
                count("*").alias("baskets"),
            )
        )
        return cls(store, materialize(totals))

    def sales_by_segment(self, segments: DataFrame) -> DataFrame:
        """Return the four KPIs per segment and category, for customers and products in the store.

        A null category marks the rollup across all categories.
        """
        categorized = self.totals.dropna(subset="category")
        spend = col("monetary").alias("net_amount")
        category_totals = categorized.select(
            "customer_id", "category", col("baskets").alias("orders"), spend
        )
        overall_totals = rfm.combine_totals(categorized).select(
            "customer_id", col("frequency").alias("orders"), spend
        )
        members = segments.join(self.store.customers, "customer_id", "left_semi")
        group_cols = ["segment", "category"]
        customer_totals = union_all([category_totals, overall_totals]).join(
            members, "customer_id"
        )
        return measures.aggregate_by_group(customer_totals, group_cols).select(
            *group_cols, *measures.kpis()
        )
