"""Tests for normalizing flat sales lines into tables and enforcing table constraints."""

import pytest
from pyspark.sql.functions import col, desc, lit, nullif

from tests.support import tiny_shop
from tests.support.compare import assert_same_rows, texts
from tillwise.errors import ConstraintError
from tillwise.operators import constraints, normalize, pricing, sales
from tillwise.schemas import DISCOUNT_FIELDS, ORDER_FIELDS


def test_customer_acquisition_date_is_first_purchase_date(tiny_store):
    assert texts(tiny_store.customers) == [
        "C1 C1 None East 2024-01-31",
        "C2 C2 None East 2024-02-01",
        "C3 C3 None West 2024-01-05",
        "C4 C4 None North 2024-04-30",
    ]


def test_product_ids_are_assigned_by_first_appearance(spark):
    products_df = normalize.extract_products(
        tiny_shop.flat_lines(spark, tiny_shop.LINES[::-1])
    )
    product_ids_df = products_df.select("product_id", "product_name")
    assert texts(product_ids_df) == ["1 Whisk", "2 Lantern", "3 Spade", "4 Kettle"]


def test_joining_normalized_tables_reconstructs_source_lines(spark, tiny_store):
    joined_df = (
        sales.get_enriched_lines(tiny_store)
        .orderBy("order_item_id")
        .select(*ORDER_FIELDS)
    )
    assert_same_rows(
        joined_df, tiny_shop.flat_lines(spark).drop("line_id"), ordered=True
    )


def test_conflicts_resolve_to_first_line_regardless_of_row_order(spark):
    conflicting_line = (
        "O1,2023-12-24,C1,West,Kettle,Gifts,45.00,1,0.00,45.00,0.00,44.00"
    )
    lines_df = tiny_shop.flat_lines(
        spark, [*tiny_shop.LINES, conflicting_line, conflicting_line]
    )
    store = normalize.normalize(
        lines_df.repartition(3).sortWithinPartitions(desc("line_id"))
    )

    assert "C1 C1 None East 2023-12-24" in texts(store.customers)
    assert "1 Kettle Kitchen 40.00" in texts(store.products)
    assert "O1 C3 2024-01-05" in texts(store.orders)
    assert texts(store.order_items)[8:] == [
        f"{n} O1 1 1 0.00 45.00 0.00 44.00" for n in (9, 10)
    ]


def test_missing_discount_columns_default_to_zero_but_explicit_nulls_are_preserved(
    spark,
):
    lines_df = tiny_shop.flat_lines(spark).drop(*DISCOUNT_FIELDS)
    explicit_null_df = lines_df.withColumn(
        "discount_pct", lit(None).cast("decimal(5,2)")
    )
    columns = [*DISCOUNT_FIELDS, "loadable"]
    assert set(texts(normalize.candidate_items(lines_df).select(columns))) == {
        "0.00 0.00 True"
    }
    assert set(texts(normalize.candidate_items(explicit_null_df).select(columns))) == {
        "None 0.00 False"
    }


def test_computed_amounts_match_source_amounts_for_valid_lines(spark):
    lines_df = tiny_shop.flat_lines(spark)
    assert_same_rows(
        pricing.price_lines(lines_df.drop(*sales.AMOUNT_COLUMNS)), lines_df
    )
    assert pricing.audit_amounts(lines_df).isEmpty()


def test_valid_store_with_null_emails_has_no_constraint_violations(tiny_store):
    violations_df = constraints.count_violations(tiny_store.tables())
    assert set(texts(violations_df.select("violations"))) == {"0"}
    constraints.enforce_constraints(violations_df)


def test_constraint_error_lists_each_violated_constraint(tiny_store):
    products_df = tiny_store.products
    customers_df = tiny_store.customers
    tables = {
        "products": products_df.union(
            products_df.withColumn("product_id", -col("product_id"))
        ),
        "customers": customers_df.withColumn("region", nullif("region", lit("East"))),
    }
    with pytest.raises(ConstraintError) as exc_info:
        constraints.enforce_constraints(constraints.count_violations(tables))
    assert str(exc_info.value) == (
        "Broken rules: not_null on customers.region (2), unique on products.product_name (4)"
    )
