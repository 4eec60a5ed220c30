"""Joined views of the store, from line grain to order grain.

Spark cannot eliminate an unused inner join, and each inner join drops unmatched rows. Reports
should therefore use the narrowest view that has the columns they need.

Broadcast joins are never forced. Spark broadcasts a side only when it is below the session's
threshold, and otherwise splits shuffle partitions skewed by a hot product, customer or order. To
allow this, every join here has either plain shuffles on both sides or one side pre-aggregated by
the join key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from tillwise.functions.dates import month_start_date
from tillwise.functions.money import total
from tillwise.operators.frames import join_lookup
from tillwise.schemas import ITEM_VALUES, STORE_COLUMNS
from tillwise.store import Store

AMOUNT_COLUMNS = ("gross_amount", "discount_amount", "net_amount")


def measure_sums(sales: DataFrame) -> list[Column]:
    """Build a sum for each quantity or amount column present, aliased to the column's name.

    Spark prunes any sums that a report does not use.
    """
    agg_funcs = {"quantity": F.sum, **dict.fromkeys(AMOUNT_COLUMNS, total)}
    return [
        agg_funcs[name](name).alias(name) for name in sales.columns if name in agg_funcs
    ]


def sum_by(sales: DataFrame, by: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Aggregate each group, returning ``extra_aggs`` followed by `measure_sums`."""
    return sales.groupBy(*by).agg(*extra_aggs, *measure_sums(sales))


def with_month(sales: DataFrame) -> DataFrame:
    """Add ``month``, the first day of the order's month."""
    return sales.withColumn("month", month_start_date("order_date"))


def join_item_products(store: Store) -> DataFrame:
    """Join items to products to add the product name, category and list price."""
    return store.order_items.join(store.products, "product_id")


def dated_lines(store: Store) -> DataFrame:
    """Join items to orders to add the customer and order date."""
    return store.order_items.join(store.orders, "order_id")


def with_region(sales: DataFrame, store: Store) -> DataFrame:
    """Add the customer's region, dropping rows with no matching customer."""
    return sales.join(store.customers.select("customer_id", "region"), "customer_id")


def get_lines_with_region(store: Store) -> DataFrame:
    """Return `dated_lines` with the customer's region.

    Orders are joined to customers first to avoid shuffling the items by customer.
    """
    return store.order_items.join(with_region(store.orders, store), "order_id")


def get_enriched_lines(store: Store, order_join: str | None = None) -> DataFrame:
    """Return `get_lines_with_region` with all product columns. ``order_join`` is a join hint."""
    orders = with_region(store.orders, store)
    return join_item_products(store).join(
        orders.hint(order_join) if order_join else orders, "order_id"
    )


def get_all_dated_lines(store: Store) -> DataFrame:
    """Return `dated_lines` with region and category, null for unmatched customers or products."""
    items = join_lookup(store.order_items, store.products, ["product_id"], ["category"])
    orders = join_lookup(store.orders, store.customers, ["customer_id"], ["region"])
    return items.join(orders, "order_id")


def aggregate_by_product_name(
    totals: DataFrame, store: Store, by: Sequence[str] = ()
) -> DataFrame:
    """Roll up totals from ``product_id``, the cheaper grouping key for lines, to product name."""
    return sum_by(
        totals.join(store.products, "product_id"), [*by, "product_name", "category"]
    )


def sales_wide(store: Store) -> DataFrame:
    """Return the wide analysis view: items with their order, customer region and product."""
    return get_enriched_lines(store).select(
        "order_item_id",
        "order_id",
        "order_date",
        "customer_id",
        "region",
        "product_name",
        "category",
        *ITEM_VALUES,
    )


def denormalize_items(store: Store) -> DataFrame:
    """Return items with all order, customer and product columns."""
    orders = store.orders.join(store.customers, "customer_id")
    return join_item_products(store).join(orders, "order_id").select(*STORE_COLUMNS)


def aggregate_items(items: DataFrame, *by: str) -> DataFrame:
    """Sum item measures by the given columns, with the item count in ``n_items``."""
    return sum_by(items, by, count("*").alias("n_items"))


def order_totals(store: Store) -> DataFrame:
    """Return one row per order that has lines, with its customer, date and summed measures."""
    return aggregate_items(store.order_items, "order_id").join(store.orders, "order_id")


def all_order_totals(store: Store) -> DataFrame:
    """Return `order_totals` plus the orders without lines, whose totals are filled with zeros."""
    totals = aggregate_items(store.order_items, "order_id")
    zero_filled = {
        name: zeroifnull(name) for name in ("n_items", "quantity", *AMOUNT_COLUMNS)
    }
    return store.orders.join(totals, "order_id", "left").withColumns(zero_filled)


def order_totals_with_region(store: Store) -> DataFrame:
    """Return `order_totals` with the customer's region."""
    return with_region(order_totals(store), store)


def aggregate_category_baskets(store: Store) -> DataFrame:
    """Return `sales_wide` aggregated to one row per order and category.

    This is the coarsest grain that still supports counting orders and filtering by date, region
    and category. Pre-aggregation reduces even a large order to a few rows before the order join.
    """
    baskets = aggregate_items(join_item_products(store), "order_id", "category")
    return baskets.join(with_region(store.orders, store), "order_id")


def product_totals(store: Store) -> DataFrame:
    """Return one row per sold product with the sums of its measures and ``discount_pct``."""
    extra_aggs = [
        count("*").alias("n_items"),
        F.sum("discount_pct").alias("discount_pct"),
    ]
    return sum_by(store.order_items, ["product_id"], *extra_aggs).join(
        store.products, "product_id"
    )
