"""Incremental merge of the order feed into the persisted store, avoiding a full reload.

Each step writes only the rows that differ from the stored ones. Merges are idempotent: rerunning
completes an interrupted merge, and repeating a finished one changes nothing.
"""

from functools import partial

from pyspark.sql import DataFrame

from tillwise import schemas
from tillwise.operators import changes, constraints
from tillwise.operators.feed import (
    get_complete_lines,
    get_incomplete_lines,
    deduplicate_complete_lines,
)
from tillwise.operators.increments import OrderChanges
from tillwise.plans import refresh
from tillwise.plans.outputs import OutputPaths
from tillwise.plans.reporting import report_row_counts
from tillwise.session import run_concurrently
from tillwise.sources.tables import Table
from tillwise.sources.versions import VersionHistory
from tillwise.sources.written_store import StoreTables
from tillwise.workspace import stage


def quarantine(outputs: OutputPaths) -> Table:
    """Return the quarantine table of incomplete feed lines, accumulated across all merges."""
    folder = outputs.path("feed_quarantine")
    return Table(outputs.spark, folder, schemas.QUARANTINED_FEED, ("line_id",))


def quarantine_incomplete_lines(feed: DataFrame, outputs: OutputPaths) -> DataFrame:
    """Quarantine the feed's incomplete lines, and return the complete ones, including duplicates.

    Duplicates do not affect customers or products, so those two merges need not shuffle the feed.
    """
    quarantine(outputs).upsert(get_incomplete_lines(feed))
    return get_complete_lines(feed)


def merge_customers(customers: Table, lines: DataFrame) -> None:
    """Insert new customers from accepted lines; backdate acquisition dates for earlier orders."""
    customers.upsert(changes.find_changed_customers(customers.read(), lines))


def merge_products(products: Table, lines: DataFrame) -> None:
    """Insert new products from accepted lines; raise if any would duplicate an id or a name."""
    existing = products.read()
    new_products = stage(changes.find_new_products(existing, lines))
    catalogue = existing.dropDuplicates(["product_name"]).unionByName(new_products)
    constraints.enforce_constraints(
        constraints.count_violations({"products": catalogue})
    )
    products.upsert(new_products)


def upsert_orders(tables: StoreTables, lines: DataFrame) -> None:
    """Upsert each order in the accepted lines, replacing its stored items with exactly those lines.

    ``line_id`` must be unique. Products are written before the items that reference them.
    """

    def upsert_items() -> None:
        merge_products(tables.products, lines)
        tables.order_items.upsert(changes.find_changed_items(tables.read(), lines))

    def upsert_headers() -> None:
        tables.orders.upsert(changes.find_changed_orders(tables.orders.read(), lines))

    run_concurrently(lines.sparkSession, upsert_items, upsert_headers)


def apply_feed(
    feed: DataFrame, outputs: OutputPaths, store_folder: str | None = None
) -> dict[str, int]:
    """Merge a feed into the store and its summary tables; return the store's row counts.

    Summaries are stored alongside their source tables, so a full load resets them. They can be
    updated incrementally only if the last merge finished; otherwise they are rebuilt first.

    Args:
        store_folder: The path of the persisted store. Defaults to the one in the output folder.
    """
    spark = outputs.spark
    version_path = (
        VersionHistory(spark, store_folder or outputs.store_folder).current().path
    )
    tables = StoreTables.at(spark, version_path)
    merge_history = VersionHistory(spark, f"{version_path}/merges")
    summaries_in_sync = merge_history.is_finished()
    lines = stage(
        deduplicate_complete_lines(quarantine_incomplete_lines(feed, outputs))
    )
    order_changes = OrderChanges.of(tables.read(), lines)

    def refresh_summary(summary: refresh.OrderSummary) -> None:
        summary.refresh(summary.table(spark, version_path), order_changes)

    def refresh_summaries() -> None:
        if not summaries_in_sync:
            refresh.rebuild_summaries(order_changes.store, version_path)
        run_concurrently(
            spark, *[partial(refresh_summary, summary) for summary in refresh.SUMMARIES]
        )

    with merge_history.publish():
        run_concurrently(
            spark,
            partial(merge_customers, tables.customers, lines),
            partial(upsert_orders, tables, lines),
            refresh_summaries,
        )
    return report_row_counts(tables.read().tables())


def read_summary(outputs: OutputPaths, summary: refresh.OrderSummary) -> DataFrame:
    """Read one of the summary tables maintained by `apply_feed`."""
    version_path = VersionHistory(outputs.spark, outputs.store_folder).current().path
    return summary.table(outputs.spark, version_path).read()
