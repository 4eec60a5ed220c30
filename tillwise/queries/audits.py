"""Data quality checks on incoming order lines and on the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwise.operators import normalize, pricing, quality
from tillwise.operators.feed import deduplicate_complete_lines
from tillwise.operators.frames import union_all
from tillwise.plans import load
from tillwise.queries.inputs import read_feed
from tillwise.schemas import ITEM_VALUES, ORDER_FIELDS, ORDERS
from tillwise.sources.dataset import read_store, read_table


def check_constraints(spark: SparkSession, dataset: str) -> DataFrame:
    """Count the feed's violations of each key, uniqueness and not-null constraint."""
    return load.validate_lines(read_feed(spark, dataset))


def apply_defaults(spark: SparkSession, dataset: str) -> DataFrame:
    """Union legacy and feed lines in a common item schema, defaulting missing discounts to zero."""
    items_by_source = {
        "legacy": normalize.candidate_items(read_table(spark, dataset, "legacy_lines")),
        "feed": normalize.candidate_items(read_feed(spark, dataset)).distinct(),
    }
    return union_all(
        items.select(lit(source).alias("source"), "*")
        for source, items in items_by_source.items()
    )


def orphan_rows(spark: SparkSession, dataset: str) -> DataFrame:
    """Count stored orphan rows per foreign key, with the revenue missing from reports as a result."""
    return quality.orphan_rows(read_store(spark, dataset))


def dataset_profile(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the feed's row count, date range and distinct customer and order counts."""
    return quality.profile_dataset(read_feed(spark, dataset))


def price_lines(spark: SparkSession, dataset: str) -> DataFrame:
    """Reprice each item at list price and compute the difference from the charged amount."""
    return pricing.compare_with_list_price(read_store(spark, dataset))


def amount_audit(spark: SparkSession, dataset: str) -> DataFrame:
    """Return feed lines whose stated amounts violate a pricing rule."""
    return pricing.audit_amounts(read_feed(spark, dataset))


def first_value_conflicts(spark: SparkSession, dataset: str) -> DataFrame:
    """Report conflicting customer, product and order values in the feed, and what a load discards."""
    entity_columns = [name for name in ORDER_FIELDS if name not in ITEM_VALUES]
    return quality.find_first_value_conflicts(
        deduplicate_complete_lines(read_feed(spark, dataset), entity_columns)
    )


def reconcile_resent_orders(spark: SparkSession, dataset: str) -> DataFrame:
    """Compare orders resent in the feed with their stored versions."""
    comparison_columns = [*ORDERS.names, "product_name", "quantity", "net_amount"]
    lines = deduplicate_complete_lines(read_feed(spark, dataset), comparison_columns)
    return quality.reconcile_resent_orders(read_store(spark, dataset), lines)
