"""Incremental updates to saved aggregates when orders are upserted.

Incoming orders are added to the saved totals, and the existing orders they replace are subtracted.
A resulting row with a count of zero should be deleted. The stored orders and items are filtered to
the affected keys at scan time, so neither table is shuffled in full.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, isnull, xxhash64, zeroifnull

from tillwise.functions.money import total
from tillwise.key_filter import anti_join, narrow
from tillwise.operators import rfm, sales
from tillwise.operators.frames import first_values, join_lookup, union_all
from tillwise.schemas import ORDERS
from tillwise.store import Store
from tillwise.workspace import stage


@dataclass(frozen=True)
class OrderChanges:
    """A feed's changes to a store's orders, computed once and shared across saved aggregates.

    Attributes:
        store: The store before the feed is merged into it.
        sent: The incoming orders with their customer, date and ``net_amount``.
        resent: The existing versions of those orders.
        replaced: The existing versions that have lines, with their ``net_amount``.
    """

    store: Store
    sent: DataFrame
    resent: DataFrame
    replaced: DataFrame

    @classmethod
    def of(cls, store: Store, lines: DataFrame) -> "OrderChanges":
        """Build the change set from complete lines with unique ``line_id`` values."""
        header = first_values("line_id", "customer_id", "order_date").alias("header")
        totals = lines.groupBy("order_id").agg(
            header, total("net_amount").alias("net_amount")
        )
        incoming = stage(totals.select("order_id", "header.*", "net_amount"))
        existing = stage(
            _join_stored_rows(store.orders, incoming.select("order_id"), "order_id")
        )
        existing_items = _join_stored_rows(
            store.order_items[["order_id", "net_amount"]], existing, "order_id"
        )
        return cls(
            store, incoming, existing, sales.sum_by(stage(existing_items), ORDERS.names)
        )

    def orders_after(self) -> DataFrame:
        """Return the orders table after upserting the incoming orders."""
        unchanged = self.store.orders.join(self.resent, "order_id", "left_anti")
        return unchanged.unionByName(self.sent.select(ORDERS.names))

    def fingerprint(self) -> int:
        """Return a deterministic hash of the incoming orders, independent of row order."""
        digest = self.sent.agg(zeroifnull(bit_xor(xxhash64(*self.sent.columns))))
        return digest.first()[0] % 2**64


def monthly_totals(orders: DataFrame) -> DataFrame:
    """Aggregate order-level rows into monthly ``revenue`` and a count of ``orders``."""
    return (
        sales.with_month(orders)
        .groupBy("month")
        .agg(total("net_amount").alias("revenue"), count("*").alias("orders"))
    )


def changed_months(saved: DataFrame, changes: OrderChanges) -> DataFrame:
    """Return updated `monthly_totals` for the months affected by the changes."""
    retractions = _negate_columns(monthly_totals(changes.replaced), "revenue", "orders")
    deltas = monthly_totals(changes.sent).unionByName(retractions)
    return (
        union_all([saved.join(deltas, "month", "left_semi"), deltas])
        .groupBy("month")
        .agg(total("revenue").alias("revenue"), F.sum("orders").alias("orders"))
    )


def changed_customer_totals(saved: DataFrame, changes: OrderChanges) -> DataFrame:
    """Return updated `rfm.customer_totals` for the customers affected by the changes.

    Unlike a sum, a maximum date cannot be updated by subtraction. It is recomputed, but only for
    customers whose latest order is replaced and who have no incoming order on or after that date.
    """
    incoming = rfm.customer_totals(changes.sent)
    replaced = rfm.customer_totals(changes.replaced)
    latest_replaced = saved.join(
        replaced, ["customer_id", "last_order_date"], "left_semi"
    )
    to_recompute = stage(
        join_lookup(
            latest_replaced,
            incoming,
            ["customer_id"],
            {"last_order_date": "arriving_date"},
        )
        .filter(
            isnull("arriving_date") | (col("arriving_date") < col("last_order_date"))
        )
        .select("customer_id", "frequency", "monetary")
    )
    retractions = _negate_columns(replaced, "frequency", "monetary").drop(
        "last_order_date"
    )
    deltas = union_all([incoming, retractions])
    affected = saved.join(deltas, "customer_id", "left_semi")
    others = affected.join(to_recompute, "customer_id", "left_anti")
    return rfm.combine_totals(
        union_all(
            [
                others,
                to_recompute,
                _get_latest_unchanged_order_dates(to_recompute, changes),
                deltas,
            ]
        )
    )


def _get_latest_unchanged_order_dates(
    customers: DataFrame, changes: OrderChanges
) -> DataFrame:
    """Return the date of each customer's latest stored order that has lines and is not replaced."""
    customer_orders = narrow(changes.store.orders, customers.select("customer_id"))
    unchanged = stage(anti_join(customer_orders, changes.resent.select("order_id")))
    return (
        _join_stored_rows(changes.store.order_items, unchanged, "order_id")
        .groupBy("customer_id")
        .agg(F.max("order_date").alias("last_order_date"))
        .join(customers, "customer_id", "left_semi")
    )


def _join_stored_rows(stored: DataFrame, staged: DataFrame, join_key: str) -> DataFrame:
    """Inner join a large stored table to staged rows, pre-filtering it to the few matching keys."""
    return narrow(stored, staged.select(join_key)).join(staged, join_key)


def _negate_columns(totals: DataFrame, *columns: str) -> DataFrame:
    return totals.withColumns({name: -col(name) for name in columns})
