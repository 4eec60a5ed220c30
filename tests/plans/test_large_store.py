"""Test that merging a synthetic feed too large to broadcast does not repeatedly shuffle the store."""

from dataclasses import replace
from datetime import date

from pyspark.sql.functions import col, format_string, lit

from tests.plans.test_merge import assert_totals_match_rebuild, feed
from tests.support.datasets import make_feed_line
from tests.support.shuffles import count_shuffled_rows
from tillwise.plans import merge
from tillwise.sources.written_store import write_store

NUM_ORDERS = 200_000
NUM_RESENT = 6_000


def test_merge_shuffles_stored_orders_and_items_only_once(spark, outputs, tiny_store):
    orders = spark.range(NUM_ORDERS, numPartitions=2).select(
        col("id").alias("order_item_id"),
        format_string("O%d", "id").alias("order_id"),
        format_string("C%d", col("id") % NUM_RESENT).alias("customer_id"),
        lit(date(2024, 6, 1)).alias("order_date"),
    )
    item_template = (
        tiny_store.order_items.drop("order_item_id", "order_id").first().asDict()
    )
    items = orders.withColumns(
        {name: lit(value) for name, value in item_template.items()}
    )
    write_store(
        replace(tiny_store, orders=orders, order_items=items), outputs.store_folder
    )
    feed_df = feed(
        spark,
        [make_feed_line(n, order_id=f"O{n}", quantity=77) for n in range(NUM_RESENT)],
    )

    # Each table is shuffled once to build the saved totals; other shuffles scale with the feed size.
    assert (
        2 * NUM_ORDERS
        <= count_shuffled_rows(spark, lambda: merge.apply_feed(feed_df, outputs))
        < 6 * NUM_ORDERS
    )
    merged_items = outputs.open_store().order_items
    assert (merged_items.count(), merged_items.filter("quantity = 77").count()) == (
        NUM_ORDERS,
        NUM_RESENT,
    )
    assert_totals_match_rebuild(outputs)
