"""Aggregate sales for all saved filters at once, without duplicating each line per filter.

Filters select by date, region and category, so all lines in one such cell match the same filters.
Filters are therefore evaluated against the much smaller set of cells. Each line is tagged with its
cell's matches as one bitmask per bank of 64 filters. Lines are then aggregated, and only the
aggregates are exploded to one row per filter.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count,
    explode,
    floor,
    getbit,
    lit,
    row_number,
    sequence,
)

from tillwise.functions.money import total
from tillwise.operators import measures, sales
from tillwise.operators.filters import match_filters
from tillwise.operators.frames import union_all
from tillwise.workspace import stage

CELL_KEYS = ["order_date", "region", "category"]
BASKET_COLUMNS = [*CELL_KEYS, "customer_id", "order_id", "net_amount"]
LINE_COLUMNS = [*BASKET_COLUMNS, "product_id", "quantity"]

_MATCH_COLUMNS = ["bank", "mask"]
_FILTERS_PER_MASK = 64


@dataclass(frozen=True)
class FilteredSales:
    """Order lines or baskets together with the filters they match.

    Attributes:
        cells: Totals per cell, with a ``mask`` for each ``bank`` that has a matching filter.
        places: Maps each ``filter_id`` to ``place``, its zero-based index across all banks.
    """

    rows: DataFrame
    cells: DataFrame
    places: DataFrame

    @classmethod
    def of(cls, df: DataFrame, filters: DataFrame) -> "FilteredSales":
        """Match filters to ``df``, which should be staged because it is read several times."""
        filter_index = row_number().over(Window.orderBy("filter_id")) - 1
        cells = sales.sum_by(df, CELL_KEYS)
        bank = floor(col("filter_id") / _FILTERS_PER_MASK).alias("bank")
        bit = call_function(
            "shiftleft", lit(1).cast("long"), col("filter_id") % _FILTERS_PER_MASK
        )
        matched = (
            match_filters(cells, filters.withColumn("filter_id", filter_index))
            .groupBy(*cells.columns, bank)
            .agg(bit_or(bit).alias("mask"))
        )
        return cls(
            df, stage(matched), filters.select("filter_id", filter_index.alias("place"))
        )

    def monthly_cells(self) -> DataFrame:
        """Aggregate sales by filter, month, region and category."""
        return self._sums(sales.with_month(self.cells), ["month", "region", "category"])

    def product_totals(self) -> DataFrame:
        """Aggregate sales by filter and product."""
        return self._sums(self._tagged(), ["product_id"])

    def customer_totals(self) -> DataFrame:
        """Compute ``last_order_date``, ``frequency`` and ``monetary`` per filter and customer."""
        spend = sales.sum_by(self._tagged(), [*_MATCH_COLUMNS, "customer_id"])
        return self._with_ids(
            _explode_filter_mask(union_all([self._order_counts(), spend]))
            .groupBy("place", "customer_id")
            .agg(
                F.max("order_date").alias("last_order_date"),
                F.sum("orders").alias("frequency"),
                total("net_amount").alias("monetary"),
            )
        )

    def kpis(self) -> DataFrame:
        """Compute the four KPIs for each filter that matches at least one line."""
        order_counts = self._order_counts().drop("order_date")
        orders_per_customer = (
            _explode_filter_mask(order_counts)
            .groupBy("place", "customer_id")
            .agg(F.sum("orders").alias("orders"))
        )
        revenue = _explode_filter_mask(self.cells.select(*_MATCH_COLUMNS, "net_amount"))
        totals = (
            union_all([orders_per_customer, revenue])
            .groupBy("place")
            .agg(
                total("net_amount").alias("net_amount"),
                F.sum("orders").alias("orders"),
                count("orders").alias("customers"),
            )
        )
        return self._with_ids(totals).select("filter_id", *measures.kpis())

    def _tagged(self) -> DataFrame:
        return self.rows.join(self.cells.select(*CELL_KEYS, *_MATCH_COLUMNS), CELL_KEYS)

    def _sums(self, tagged: DataFrame, keys: list[str]) -> DataFrame:
        exploded = _explode_filter_mask(sales.sum_by(tagged, [*_MATCH_COLUMNS, *keys]))
        return self._with_ids(sales.sum_by(exploded, ["place", *keys]))

    def _order_counts(self) -> DataFrame:
        """Return the order count and latest order date per customer, bank and mask.

        An order matches a filter if any of its lines does.
        """
        return (
            self._tagged()
            .groupBy("order_id", "customer_id", "order_date", "bank")
            .agg(bit_or("mask").alias("mask"))
            .groupBy("customer_id", *_MATCH_COLUMNS)
            .agg(count("*").alias("orders"), F.max("order_date").alias("order_date"))
        )

    def _with_ids(self, totals: DataFrame) -> DataFrame:
        return self.places.join(totals, "place").drop("place")


def _explode_filter_mask(totals: DataFrame) -> DataFrame:
    """Explode each mask into one row per set bit, with the filter index in ``place``."""
    bits = totals.withColumn(
        "bit", explode(sequence(lit(0), lit(_FILTERS_PER_MASK - 1)))
    )
    set_bits = bits.filter(getbit("mask", "bit") == 1)
    return set_bits.withColumn("place", col("bank") * _FILTERS_PER_MASK + col("bit"))
