"""Read and write the store as Parquet tables in a folder.

A full write publishes all four tables atomically, so a reader never sees new orders with stale
order items. Subsequent merges upsert into each table of the current version separately.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from tillwise import schemas
from tillwise.session import run_concurrently
from tillwise.sources.tables import Table
from tillwise.sources.versions import VersionHistory
from tillwise.store import Store


@dataclass(frozen=True)
class StoreTables:
    """The four persisted tables. Items are keyed by order, as an order's lines update together."""

    customers: Table
    products: Table
    orders: Table
    order_items: Table

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "StoreTables":
        """Return the tables located directly under a path."""
        order_key = ("order_id",)
        return cls(
            customers=Table(
                spark, f"{path}/customers", schemas.CUSTOMERS, ("customer_id",)
            ),
            products=Table(
                spark, f"{path}/products", schemas.PRODUCTS, ("product_id",)
            ),
            orders=Table(
                spark, f"{path}/orders", schemas.ORDERS, order_key, "order_date"
            ),
            order_items=Table(
                spark, f"{path}/order_items", schemas.ORDER_ITEMS, order_key
            ),
        )

    @classmethod
    def current(cls, spark: SparkSession, folder: str) -> "StoreTables":
        """Return the tables of the latest committed version in a store folder."""
        return cls.at(spark, VersionHistory(spark, folder).current().path)

    def read(self, start: date | None = None, end: date | None = None) -> Store:
        """Read the tables into a `Store`. Raises `MissingDataError` naming a missing table.

        If dates are given, orders are filtered to that inclusive range and other years are pruned.
        """
        return Store(
            self.customers.read(),
            self.products.read(),
            self.orders.read(start, end),
            self.order_items.read(),
        )

    def compact(self) -> None:
        """Compact each table modified by merges, so that reads no longer need an anti-join."""
        run_concurrently(
            self.orders.spark, *[table.compact for table in vars(self).values()]
        )


def open_store(
    spark: SparkSession, folder: str, start: date | None = None, end: date | None = None
) -> Store:
    """Read the latest store version in a folder, optionally filtering orders by date range."""
    return StoreTables.current(spark, folder).read(start, end)


def write_store(
    store: Store, folder: str, audit: Callable[[Store], None] | None = None
) -> StoreTables:
    """Write and publish a new store version, replacing the current one in the folder.

    Args:
        audit: Validates the written tables before they are published. If it raises, the previous
            version remains current.
    """
    with VersionHistory(store.spark, folder).publish() as path:
        tables = StoreTables.at(store.spark, path)
        write_tasks = [
            partial(getattr(tables, name).replace, df)
            for name, df in store.tables().items()
        ]
        run_concurrently(store.spark, *write_tasks)
        if audit:
            audit(tables.read())
    return tables


def is_store_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the last store write succeeded and all four tables still exist."""
    if not VersionHistory(spark, folder).is_finished():
        return False
    return all(
        table.exists() for table in vars(StoreTables.current(spark, folder)).values()
    )
