"""Normalize flat order lines into the store's four tables.

When lines have conflicting values for a customer, product or order, the line with the lowest
``line_id`` takes precedence, regardless of row order. Each table is a grouped aggregate, so hot keys
are partially aggregated in each task before the shuffle. Selecting a first value makes Spark sort
its input, so customers and products are first deduplicated with a hash aggregate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, least, lit

from tillwise import schemas
from tillwise.operators.frames import first_values, join_lookup
from tillwise.operators.ranking import number_by_id, number_rows
from tillwise.store import Store
from tillwise.workspace import stage


def normalize(lines: DataFrame) -> Store:
    """Split complete lines with unique ``line_id`` values into a store's tables."""
    products = stage(extract_products(lines))
    return Store(
        customers=extract_customers(lines),
        products=products,
        orders=extract_orders(lines),
        order_items=extract_order_items(lines, products),
    )


def extract_customers(lines: DataFrame) -> DataFrame:
    """Return one row per customer, with the earliest order date as the acquisition date.

    Lines have no name or address, so the id is used as the name and the email is null.
    """
    regions = lines.groupBy("customer_id", "region").agg(
        _lowest("line_id"), _lowest("order_date")
    )
    customers = regions.groupBy("customer_id").agg(
        first_values("line_id", "region").alias("first"),
        F.min("order_date").alias("acquired_date"),
    )
    return customers.select(
        "customer_id",
        col("customer_id").alias("customer_name"),
        lit(None).cast(schemas.TEXT).alias("email"),
        "first.region",
        "acquired_date",
    )


def extract_products(lines: DataFrame) -> DataFrame:
    """Return one row per product name, numbered from 1 in order of first occurrence."""
    return number_products(first_sightings(lines))


def first_sightings(lines: DataFrame) -> DataFrame:
    """Return each product name with the ``line_id``, category and price of its first line."""
    variants = lines.groupBy("product_name", "category", "unit_price").agg(
        _lowest("line_id")
    )
    first_line = first_values("line_id", "line_id", "category", "unit_price").alias(
        "first"
    )
    return (
        variants.groupBy("product_name")
        .agg(first_line)
        .select("product_name", "first.*")
    )


def number_products(
    first_occurrences: DataFrame, after_id: Column | int = 0
) -> DataFrame:
    """Build products from their first occurrences, assigning consecutive ids after ``after_id``."""
    numbered = number_rows(first_occurrences, ["line_id"], "number")
    products = numbered.withColumn("product_id", col("number") + after_id)
    return products.select(schemas.PRODUCTS.names)


def extract_orders(lines: DataFrame) -> DataFrame:
    """Return one row per order, with the customer and date from its first line."""
    first_line = first_values("line_id", "customer_id", "order_date")
    return (
        lines.groupBy("order_id")
        .agg(first_line.alias("first"))
        .select("order_id", "first.*")
    )


def extract_order_items(
    lines: DataFrame, products: DataFrame, after_id: Column | int = 0
) -> DataFrame:
    """Return one item per line, with its source amounts and sequential ids after ``after_id``.

    If several products share a name, the lowest product id is used. Names are long, so they are
    replaced with ids before the lines are sorted.
    """
    product_lookup = products.groupBy("product_name").agg(_lowest("product_id"))
    items = join_lookup(lines, product_lookup, ["product_name"], ["product_id"]).select(
        "line_id", "order_id", "product_id", *schemas.ITEM_VALUES
    )
    numbered = number_by_id(items, lines.select("line_id"), "number")
    with_ids = numbered.withColumn("order_item_id", col("number") + after_id)
    return with_ids.select(schemas.ORDER_ITEMS.names)


def apply_defaults(lines: DataFrame) -> DataFrame:
    """Add missing discount columns with a default of zero. Existing nulls are preserved."""
    missing = [name for name in schemas.DISCOUNT_FIELDS if name not in lines.columns]
    defaults = [
        lit(0).cast(schemas.SALES_LINE[name].dataType).alias(name) for name in missing
    ]
    return lines.select("*", *defaults)


def candidate_items(lines: DataFrame) -> DataFrame:
    """Select the item columns from lines of any layout, flagging complete rows as ``loadable``."""
    required = ["order_id", "product_name", *schemas.ITEM_VALUES]
    return (
        apply_defaults(lines)
        .select("line_id", *required)
        .withColumn("loadable", least(*map(isnotnull, required)))
    )


def _lowest(column: str) -> Column:
    return F.min(column).alias(column)
