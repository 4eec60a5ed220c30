"""Map a TPC-H order warehouse to the store schema so that every report can run on it."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DecimalType

from tillwise.functions.money import compute_discount, subtract_amount
from tillwise.schemas import DATE, FRACTION, INT, MONEY, TEXT
from tillwise.sources.dataset import table_path
from tillwise.store import Store

# Enough precision for any gross amount multiplied by any discount fraction.
_LINE_AMOUNT_TYPE = "decimal(16,2)"


class Warehouse(Store):
    """A store over ``lineitem``, ``orders``, ``part``, ``customer``, ``nation`` and ``region``.

    Keys remain numeric. The warehouse has no email addresses or sign-up dates, and its line
    numbers are not unique, so ``email``, ``acquired_date`` and ``order_item_id`` are null. Tables
    are loaded lazily, so those that a report does not need may be absent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._session, self._folder = spark, folder

    @cached_property
    def customers(self) -> DataFrame:
        return _build_customers(
            self._read("customer"), self._read("nation"), self._read("region")
        )

    @cached_property
    def products(self) -> DataFrame:
        return _build_products(self._read("part"))

    @cached_property
    def orders(self) -> DataFrame:
        return _build_orders(self._read("orders"))

    @cached_property
    def order_items(self) -> DataFrame:
        return _build_order_items(self._read("lineitem"))

    def _read(self, name: str) -> DataFrame:
        return self._session.read.parquet(table_path(self._folder, name))


def _build_customers(
    customer: DataFrame, nation: DataFrame, region: DataFrame
) -> DataFrame:
    nation_regions = nation.join(region, col("n_regionkey") == col("r_regionkey"))
    return customer.join(
        nation_regions, col("c_nationkey") == col("n_nationkey")
    ).select(
        col("c_custkey").alias("customer_id"),
        col("c_name").alias("customer_name"),
        lit(None).cast(TEXT).alias("email"),
        col("r_name").alias("region"),
        lit(None).cast(DATE).alias("acquired_date"),
    )


def _build_products(part: DataFrame) -> DataFrame:
    return part.select(
        col("p_partkey").alias("product_id"),
        col("p_name").alias("product_name"),
        col("p_type").alias("category"),
        col("p_retailprice").try_cast(MONEY).alias("unit_price"),
    )


def _build_orders(orders: DataFrame) -> DataFrame:
    return orders.select(
        col("o_orderkey").alias("order_id"),
        col("o_custkey").alias("customer_id"),
        col("o_orderdate").cast(DATE).alias("order_date"),
    )


def _build_order_items(lineitem: DataFrame) -> DataFrame:
    """Build order items, dropping rows with a null, non-finite or overflowing price or discount."""
    valid_lines = lineitem.filter(
        _is_in_decimal_range("l_extendedprice", MONEY)
        & _is_in_decimal_range("l_discount", FRACTION)
    ).select(
        lit(None).cast("long").alias("order_item_id"),
        col("l_orderkey").alias("order_id"),
        col("l_partkey").alias("product_id"),
        col("l_quantity").try_cast(INT).alias("quantity"),
        col("l_discount").try_cast(FRACTION).alias("discount_pct"),
        col("l_extendedprice").try_cast(MONEY).alias("gross_amount"),
    )
    discount = compute_discount("gross_amount", "discount_pct")
    return valid_lines.withColumns(
        {
            "discount_amount": discount.cast(_LINE_AMOUNT_TYPE),
            "net_amount": subtract_amount("gross_amount", discount).cast(
                _LINE_AMOUNT_TYPE
            ),
        }
    )


def _is_in_decimal_range(column: str, decimal_type: DecimalType) -> Column:
    """Check if a rounded double fits the decimal type. Comparing is far cheaper than casting."""
    overflow_threshold = (10**decimal_type.precision - 0.5) / 10**decimal_type.scale
    return F.abs(column) < overflow_threshold
