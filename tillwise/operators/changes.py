"""Change detection between incoming order lines and the store.

The functions take complete lines and return only the rows that differ from the store. They return
no rows once the changes are applied, so a merge is idempotent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct, zeroifnull

from tillwise import schemas
from tillwise.key_filter import anti_join, narrow
from tillwise.operators import normalize
from tillwise.operators.frames import scalar_aggregate
from tillwise.operators.quality import compare_lines, get_stored_items
from tillwise.store import Store
from tillwise.workspace import stage


def find_changed_customers(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return new customers, and existing ones whose lines show an earlier ``acquired_date``.

    Incoming lines never overwrite an existing customer's name, email or region.
    """
    details = struct("customer_name", "email", "region")
    existing = customers.select(
        "customer_id",
        details.alias("stored"),
        col("acquired_date").alias("stored_date"),
    )
    return (
        normalize.extract_customers(lines)
        .join(existing, "customer_id", "left")
        .filter(isnull("stored_date") | (col("acquired_date") < col("stored_date")))
        .withColumn("details", coalesce("stored", details))
        .select("customer_id", "details.*", "acquired_date")
    )


def find_new_products(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Return products whose names are not in the catalogue, with ids after the current maximum."""
    new_products = normalize.first_sightings(lines).join(
        products, "product_name", "left_anti"
    )
    return normalize.number_products(
        new_products, after_id=_max_id(products, "product_id")
    )


def find_changed_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return orders that are new, or whose first line has a different customer or date.

    Existing orders are prefiltered by the incoming ids to avoid shuffling the rest.
    """
    existing = narrow(orders, lines.select("order_id"))
    return normalize.extract_orders(lines).join(
        existing, schemas.ORDERS.names, "left_anti"
    )


def find_changed_items(store: Store, lines: DataFrame) -> DataFrame:
    """Return all lines, as items with new ids, of orders whose lines differ from the stored items.

    Each ``line_id`` must be unique, and the products must already be in the store's catalogue.
    """
    existing_items = stage(get_stored_items(store, lines))
    existing_order_ids = stage(existing_items.select("order_id").distinct())
    matched_lines = narrow(lines, existing_order_ids).join(
        existing_order_ids, "order_id"
    )
    unchanged = compare_lines(
        existing_items, matched_lines, schemas.ITEM_VALUES
    ).filter(~col("lines_changed"))
    changed_lines = anti_join(lines, stage(unchanged.select("order_id")))
    max_item_id = _max_id(store.order_items, "order_item_id")
    return normalize.extract_order_items(changed_lines, store.products, max_item_id)


def _max_id(table: DataFrame, id_column: str) -> Column:
    return scalar_aggregate(table, zeroifnull(F.max(id_column)))
