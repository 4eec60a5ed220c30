"""Data quality reports: row counts, orphan rows, conflicting values and order reconciliation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    struct,
    zeroifnull,
)

from tillwise.functions.money import total
from tillwise.key_filter import narrow
from tillwise.operators.frames import (
    first_values,
    join_lookup,
    explode_structs,
    make_struct,
    union_all,
)
from tillwise.operators.sales import aggregate_items, sum_by
from tillwise.store import Store
from tillwise.workspace import stage

# Maps each entity in the denormalized lines to its key and the fields that key should determine.
_ENTITIES = {
    "customer": ("customer_id", ["region"]),
    "product": ("product_name", ["category", "unit_price"]),
    "order": ("order_id", ["customer_id", "order_date"]),
}


def profile_dataset(lines: DataFrame) -> DataFrame:
    """Return one row with the row count, date range and distinct customer and order counts."""
    order_stats = lines.groupBy("order_id", "customer_id").agg(
        count("*").alias("n_rows"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
    return order_stats.agg(
        zeroifnull(F.sum("n_rows")).alias("n_rows"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        count_distinct("customer_id").alias("customers"),
        count_distinct("order_id").alias("orders"),
    )


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table as ``(table_name, n_rows)``."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("n_rows"))
        for name, df in tables.items()
    )


def orphan_rows(store: Store) -> DataFrame:
    """Report the orphan count, distinct missing keys and affected revenue per foreign key."""
    orphan_orders = stage(
        store.orders.join(store.customers, "customer_id", "left_anti")
    )
    orphan_order_items = store.order_items.join(orphan_orders, "order_id")
    missing_customers = sum_by(
        union_all(
            [orphan_orders, orphan_order_items.select("customer_id", "net_amount")]
        ),
        ["customer_id"],
        count("order_id").alias("n_orders"),
    )

    def find_missing_keys(parent_df: DataFrame, key: str) -> DataFrame:
        return aggregate_items(store.order_items, key).join(parent_df, key, "left_anti")

    def summarize(
        relationship: str, missing_keys: DataFrame, count_col: str
    ) -> DataFrame:
        return missing_keys.agg(
            lit(relationship).alias("relationship"),
            zeroifnull(F.sum(count_col)).alias("orphans"),
            count("*").alias("missing_keys"),
            zeroifnull(total("net_amount")).alias("revenue"),
        )

    return union_all(
        [
            summarize("orders_to_customers", missing_customers, "n_orders"),
            summarize(
                "items_to_orders",
                find_missing_keys(store.orders, "order_id"),
                "n_items",
            ),
            summarize(
                "items_to_products",
                find_missing_keys(store.products, "product_id"),
                "n_items",
            ),
        ]
    )


def find_first_value_conflicts(lines: DataFrame) -> DataFrame:
    """Report conflicting fields in complete lines: the value loaded and the lines it overrides."""
    field_values = explode_structs(
        make_struct(
            entity=lit(entity),
            entity_key=col(key),
            field=lit(field),
            value=col(field).cast("string"),
        )
        for entity, (key, fields) in _ENTITIES.items()
        for field in fields
    )
    group_keys = ["entity", "entity_key", "field"]
    value_counts = (
        lines.select("line_id", field_values)
        .groupBy(*group_keys, "value")
        .agg(F.min("line_id").alias("first_line"), count("*").alias("lines"))
    )
    first_seen = first_values("first_line", "value", "lines")
    return (
        value_counts.groupBy(*group_keys)
        .agg(
            first_seen["value"].alias("kept_value"),
            count("*").alias("n_values"),
            (F.sum("lines") - first_seen["lines"]).alias("overruled_lines"),
        )
        .filter(col("n_values") > 1)
    )


def get_stored_items(store: Store, lines: DataFrame) -> DataFrame:
    """Return stored items for the orders in ``lines``, with ``product_name`` where available."""
    order_ids = stage(lines.select("order_id").distinct())
    items = narrow(store.order_items, order_ids).join(order_ids, "order_id")
    return join_lookup(items, store.products, ["product_id"], ["product_name"])


def compare_lines(
    items: DataFrame, lines: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Compare each order's stored items and feed lines as multisets of product and values.

    ``items`` comes from `get_stored_items`. Identical lines are counted on each side rather than
    paired, so orders of any size need only an aggregation. An item without a product name never
    matches a line.
    """
    match_keys = list(
        dict.fromkeys(["order_id", "product_name", "net_amount", *value_cols])
    )
    combined = union_all(
        df.select(*match_keys, lit(is_stored).alias("stored"))
        for df, is_stored in ((items, True), (lines, False))
    )
    line_counts = combined.groupBy(*match_keys).agg(
        count_if("stored").alias("in_store"), count_if(~col("stored")).alias("in_feed")
    )
    return line_counts.groupBy("order_id").agg(
        bool_or(col("in_store") != col("in_feed")).alias("lines_changed"),
        F.sum("in_store").alias("stored_lines"),
        F.sum("in_feed").alias("feed_lines"),
        total(col("net_amount") * col("in_store")).alias("stored_revenue"),
        total(col("net_amount") * col("in_feed")).alias("feed_revenue"),
    )


def reconcile_resent_orders(store: Store, lines: DataFrame) -> DataFrame:
    """Compare resent orders with their stored versions, returning change flags and both totals.

    Most orders in a feed are new, so the feed is filtered to resent orders before the item lookup.
    """
    header = struct("customer_id", "order_date")
    resent = stage(
        lines.join(store.orders.select("order_id", header.alias("stored")), "order_id")
    )
    header_changed = min_by(header != col("stored"), "line_id")
    header_diffs = resent.groupBy("order_id").agg(
        header_changed.alias("header_changed")
    )
    line_diffs = compare_lines(
        get_stored_items(store, resent), resent, ["quantity", "net_amount"]
    )
    return header_diffs.join(line_diffs, "order_id")
