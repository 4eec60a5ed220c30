"""Queries that merge the feed into persisted copies of the store's tables and aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when, zeroifnull

from tillwise.functions.dates import format_iso_date
from tillwise.operators import rfm, sales
from tillwise.operators.feed import deduplicate_complete_lines
from tillwise.operators.frames import join_lookup, scalar_aggregate, union_all
from tillwise.operators.increments import OrderChanges
from tillwise.plans import merge, publish, refresh
from tillwise.queries.inputs import read_feed, temporary_outputs
from tillwise.schemas import CUSTOMER_SEGMENTS, ORDERS, REVENUE_FORECAST, STORE_COLUMNS
from tillwise.session import run_concurrently
from tillwise.sources.csv_tables import read_csv
from tillwise.sources.dataset import read_store, read_table
from tillwise.sources.written_store import StoreTables, write_store
from tillwise.store import Store
from tillwise.workspace import stage


def merge_customers(spark: SparkSession, dataset: str) -> DataFrame:
    """Merge the feed into the customer table and label each row inserted, updated or kept."""
    original = read_table(spark, dataset, "shop_customers")
    outputs = temporary_outputs(spark)
    table = StoreTables.at(spark, outputs.folder).customers
    _, valid_lines = run_concurrently(
        spark,
        lambda: table.replace(original),
        lambda: merge.quarantine_incomplete_lines(read_feed(spark, dataset), outputs),
    )
    merge.merge_customers(table, valid_lines)

    action = (
        when(isnull("date_before"), "inserted")
        .when(col("acquired_date") != col("date_before"), "updated")
        .otherwise("kept")
    )
    joined = join_lookup(
        table.read(), original, ["customer_id"], {"acquired_date": "date_before"}
    )
    return joined.select(*original.columns, action.alias("action"))


def merge_products(spark: SparkSession, dataset: str) -> DataFrame:
    """Merge the feed into the product table and label each row inserted or kept."""
    original = read_table(spark, dataset, "shop_products")
    outputs = temporary_outputs(spark)
    table = StoreTables.at(spark, outputs.folder).products
    _, valid_lines = run_concurrently(
        spark,
        lambda: table.replace(original),
        lambda: merge.quarantine_incomplete_lines(read_feed(spark, dataset), outputs),
    )
    merge.merge_products(table, valid_lines)

    action = when(isnull("name_before"), "inserted").otherwise("kept")
    joined = join_lookup(
        table.read(), original, ["product_id"], {"product_name": "name_before"}
    )
    return joined.select(*original.columns, action.alias("action"))


def upsert_orders(spark: SparkSession, dataset: str) -> DataFrame:
    """Upsert the feed's orders and return all order totals, marked inserted, replaced or kept."""
    original = read_store(spark, dataset)
    outputs = temporary_outputs(spark)
    tables, valid_lines = run_concurrently(
        spark,
        lambda: write_store(original, outputs.store_folder),
        lambda: stage(
            deduplicate_complete_lines(
                merge.quarantine_incomplete_lines(read_feed(spark, dataset), outputs)
            )
        ),
    )
    merge.upsert_orders(tables, valid_lines)

    feed_order_ids = valid_lines.select("order_id").distinct()
    actions = join_lookup(
        feed_order_ids, original.orders, ["order_id"], ["order_date"]
    ).withColumn("action", when(isnull("order_date"), "inserted").otherwise("replaced"))
    return join_lookup(
        sales.all_order_totals(tables.read()), actions, ["order_id"], ["action"]
    ).select(
        *ORDERS.names,
        "n_items",
        col("quantity").alias("units"),
        col("net_amount").alias("revenue"),
        coalesce("action", lit("kept")).alias("action"),
    )


def refresh_monthly_revenue(spark: SparkSession, dataset: str) -> DataFrame:
    """Compare persisted monthly totals before and after applying the feed, flagging changes."""
    store = read_store(spark, dataset)
    before, after, _ = _refresh_summary(
        refresh.MONTHLY_TOTALS, store, read_feed(spark, dataset)
    )
    joined = before.toDF("month", "revenue_before", "orders_before").join(
        after.toDF("month", "revenue_after", "orders_after"), "month", "full"
    )
    metric_columns = [
        "revenue_before",
        "revenue_after",
        "orders_before",
        "orders_after",
    ]
    revenue_changed = col("revenue_before") != col("revenue_after")
    orders_changed = col("orders_before") != col("orders_after")
    filled = joined.select(
        "month", *[zeroifnull(name).alias(name) for name in metric_columns]
    )
    return filled.withColumn("changed", revenue_changed | orders_changed)


def refresh_rfm(spark: SparkSession, dataset: str) -> DataFrame:
    """Apply the feed to the persisted customer totals and return the updated RFM metrics."""
    store = read_store(spark, dataset)
    _, totals, changes = _refresh_summary(
        refresh.CUSTOMER_TOTALS, store, read_feed(spark, dataset)
    )
    return rfm.with_recency(
        totals, scalar_aggregate(changes.orders_after(), F.max("order_date"))
    )


def publish_store_tables(spark: SparkSession, dataset: str) -> DataFrame:
    """Publish the store before and after applying the feed, then read it back as plain Parquet."""
    outputs = temporary_outputs(spark)
    write_store(read_store(spark, dataset), outputs.store_folder)
    published_tables = publish.publish_store_tables(outputs.store_folder, outputs)
    merge.apply_feed(read_feed(spark, dataset), outputs)
    publish.publish_store_tables(outputs.store_folder, outputs)
    published_rows = union_all(
        spark.read.parquet(table.path).withColumn("table_name", lit(name))
        for name, table in published_tables.items()
    )
    return published_rows.select("table_name", *STORE_COLUMNS)


def refresh_outputs(spark: SparkSession, dataset: str) -> DataFrame:
    """Publish the forecast and segment extracts, refresh them with the feed, and read them back."""
    outputs = temporary_outputs(spark)
    tables = write_store(read_store(spark, dataset), outputs.store_folder)
    extracts = publish.refit_and_export(tables.read(), outputs).extracts
    report = publish.refresh_outputs(
        outputs.store_folder, read_feed(spark, dataset), outputs
    )

    fit_columns = ["predicted", "alpha", "beta", "gamma"]
    months = read_csv(spark, extracts["forecast"].path, REVENUE_FORECAST)
    month_rows = join_lookup(
        months, report.forecast.predictions, ["month"], fit_columns
    ).select(
        lit("forecast").alias("extract_name"),
        format_iso_date("month").alias("row_key"),
        "type",
        when(col("type") == "actual", col("revenue")).alias("actual"),
        when(col("type") == "forecast", col("revenue")).alias("forecast"),
        *fit_columns,
    )
    customers = read_csv(spark, extracts["segments"].path, CUSTOMER_SEGMENTS)
    customer_rows = customers.withColumnRenamed("customer_id", "row_key")
    return union_all(
        [month_rows, customer_rows.withColumn("extract_name", lit("segments"))]
    )


def _refresh_summary(
    summary: refresh.OrderSummary, store: Store, feed: DataFrame
) -> tuple[DataFrame, DataFrame, OrderChanges]:
    """Build a summary table and apply the feed; return (before, after, order changes)."""
    table = summary.table(store.spark, temporary_outputs(store.spark).folder)
    _, changes = run_concurrently(
        store.spark,
        lambda: summary.rebuild(table, store),
        lambda: OrderChanges.of(
            store, deduplicate_complete_lines(feed, [*ORDERS.names, "net_amount"])
        ),
    )
    before = table.read()
    summary.refresh(table, changes)
    return before, table.read(), changes
