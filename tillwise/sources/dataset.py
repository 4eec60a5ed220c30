"""Readers for a shop dataset, which has one ``<name>.parquet`` file or folder per table."""

from pyspark.sql import DataFrame, SparkSession

from tillwise import schemas
from tillwise.store import Store

TABLE_SCHEMAS = {
    "shop_customers": schemas.CUSTOMERS,
    "shop_products": schemas.PRODUCTS,
    "shop_orders": schemas.ORDERS,
    "order_items": schemas.ORDER_ITEMS,
    "export_lines": schemas.EXPORT_LINES,
    "order_feed": schemas.ORDER_FEED,
    "legacy_lines": schemas.LEGACY_LINES,
    "report_filters": schemas.REPORT_FILTERS,
}


def table_path(dataset: str, name: str) -> str:
    """Return the path of the named table in a dataset."""
    return f"{dataset}/{name}.parquet"


def read_table(spark: SparkSession, dataset: str, name: str) -> DataFrame:
    """Read one table of a dataset with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(dataset, name))


def read_store(spark: SparkSession, dataset: str) -> Store:
    """Read the four store tables from a dataset."""
    return Store(
        customers=read_table(spark, dataset, "shop_customers"),
        products=read_table(spark, dataset, "shop_products"),
        orders=read_table(spark, dataset, "shop_orders"),
        order_items=read_table(spark, dataset, "order_items"),
    )
