"""Pricing rules: gross is price times quantity, and net is gross minus a discount rounded to cents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillwise.functions.money import compute_discount, gross_price, subtract_amount
from tillwise.operators.frames import explode_structs, make_struct
from tillwise.operators.sales import AMOUNT_COLUMNS, join_item_products
from tillwise.store import Store


def price_lines(lines: DataFrame) -> DataFrame:
    """Compute gross, discount and net from ``unit_price``, ``quantity`` and ``discount_pct``."""
    return (
        lines.withColumn("gross_amount", gross_price("unit_price", "quantity"))
        .withColumn("discount_amount", compute_discount("gross_amount", "discount_pct"))
        .withColumn("net_amount", subtract_amount("gross_amount", "discount_amount"))
    )


def compare_with_list_price(store: Store) -> DataFrame:
    """Reprice each item at its product's list price, and compute how much more was charged."""
    repriced = price_lines(
        join_item_products(store).withColumnRenamed("net_amount", "charged")
    )
    difference = subtract_amount("charged", "net_amount").alias("charged_difference")
    return repriced.select("order_item_id", *AMOUNT_COLUMNS, difference)


def audit_amounts(lines: DataFrame) -> DataFrame:
    """Return one row per line and violated pricing rule.

    Each rule is checked against the line's own source values, and skipped if any of them is null.
    The violations are deduplicated rather than the input lines, as there are far fewer of them.
    """
    rules = {
        "gross": ("gross_amount", gross_price("unit_price", "quantity")),
        "discount": (
            "discount_amount",
            compute_discount("gross_amount", "discount_pct"),
        ),
        "net": ("net_amount", subtract_amount("gross_amount", "discount_amount")),
    }
    checks = explode_structs(
        make_struct(rule=lit(rule), stated=col(column), expected=expected)
        for rule, (column, expected) in rules.items()
    )
    return (
        lines.select("line_id", checks)
        .filter(col("stated") != col("expected"))
        .distinct()
    )
