"""Incremental refresh of summary tables for new, late-arriving and corrected orders."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillwise import schemas
from tillwise.operators import increments, rfm, sales
from tillwise.operators.increments import OrderChanges
from tillwise.session import run_concurrently
from tillwise.sources.tables import Table
from tillwise.store import Store
from tillwise.workspace import staged


@dataclass(frozen=True)
class OrderSummary:
    """A summary table in which every order with lines contributes to exactly one row.

    Attributes:
        schema: The table schema. The first column is the primary key.
        order_count: The name of the column holding each row's order count.
        summarize: Aggregates order totals into summary rows.
        changed_rows: Computes, from the stored rows, the new value of each row affected by a feed.
    """

    name: str
    schema: StructType
    order_count: str
    summarize: Callable[[DataFrame], DataFrame]
    changed_rows: Callable[[DataFrame, OrderChanges], DataFrame]

    def table(self, spark: SparkSession, folder: str) -> Table:
        """Return this summary's table under ``folder``."""
        return Table(
            spark, f"{folder}/{self.name}", self.schema, (self.schema.names[0],)
        )

    def rebuild(self, table: Table, store: Store) -> None:
        """Recompute the summary from the full store and overwrite the table."""
        table.replace(self.summarize(sales.order_totals(store)))

    def refresh(self, table: Table, changes: OrderChanges) -> None:
        """Apply a feed's changes to the store's summary, upserting only the affected rows.

        Rows with no remaining orders are deleted. The table records the last applied batch id,
        so repeating a refresh is a no-op.
        """
        table.upsert(
            self.changed_rows(table.read(), changes),
            remove_if=col(self.order_count) == 0,
            batch_id=changes.fingerprint(),
        )


MONTHLY_TOTALS = OrderSummary(
    name="monthly_totals",
    schema=schemas.MONTHLY_TOTALS,
    order_count="orders",
    summarize=increments.monthly_totals,
    changed_rows=increments.changed_months,
)
CUSTOMER_TOTALS = OrderSummary(
    name="customer_totals",
    schema=schemas.CUSTOMER_TOTALS,
    order_count="frequency",
    summarize=rfm.customer_totals,
    changed_rows=increments.changed_customer_totals,
)
SUMMARIES = (MONTHLY_TOTALS, CUSTOMER_TOTALS)


def rebuild_summaries(store: Store, folder: str) -> None:
    """Rebuild all summaries under ``folder`` from the full store, joining items to orders once."""
    spark = store.spark
    totals = sales.order_totals(store).select("customer_id", "order_date", "net_amount")
    with staged(spark, totals) as orders:
        writes = [
            partial(summary.table(spark, folder).replace, summary.summarize(orders))
            for summary in SUMMARIES
        ]
        run_concurrently(spark, *writes)
