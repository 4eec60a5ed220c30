"""The store data model: the four related source tables for all reports."""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Store:
    """Customers, products, orders and order items.

    The first column of each table is its primary key, and product names are also unique. Foreign
    keys are not enforced: a report drops only the rows that have no match in a table it joins.
    """

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that the tables belong to."""
        return self.orders.sparkSession

    def tables(self) -> dict[str, DataFrame]:
        """Return the four tables keyed by name, with parent tables before child tables."""
        return {field.name: getattr(self, field.name) for field in fields(self)}
