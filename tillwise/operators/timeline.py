"""Calendar-based reports: the date dimension, period-to-date totals and monthly rankings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    month,
    struct,
    trunc,
    year,
    zeroifnull,
)

from tillwise.functions.dates import MONTHS_PER_YEAR, date_sequence, year_end_date
from tillwise.functions.money import total
from tillwise.operators.frames import join_lookup, scalar_aggregate
from tillwise.operators.ranking import top_n_per_group
from tillwise.operators.reports import TOP_PRODUCTS
from tillwise.operators.sales import get_lines_with_region
from tillwise.operators.series import monthly_revenue
from tillwise.schemas import TOTAL
from tillwise.store import Store
from tillwise.workspace import materialize, stage


def daily_revenue(sales: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum ``net_amount`` by key and ``order_date``."""
    return sales.groupBy(*keys, "order_date").agg(
        total("net_amount").alias("net_amount")
    )


def build_date_spine(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key and ``calendar_date``, covering the date range across all keys."""
    dates = scalar_aggregate(
        daily, date_sequence(F.min("order_date"), F.max("order_date"))
    )
    keys_with_dates = daily.select(*keys).distinct().withColumn("days", dates)
    return keys_with_dates.select(*keys, explode("days").alias("calendar_date"))


def build_order_calendar(orders: DataFrame) -> DataFrame:
    """Build a gap-free date dimension with daily order counts, spanning the orders' full years."""
    day = col("calendar_date")
    daily = materialize(
        orders.groupBy(col("order_date").alias("calendar_date")).agg(
            count("*").alias("orders")
        )
    )
    date_range = daily.agg(
        date_sequence(trunc(F.min(day), "year"), year_end_date(F.max(day))).alias(
            "days"
        )
    )
    calendar = date_range.select(explode("days").alias("calendar_date"))
    return join_lookup(calendar, daily, ["calendar_date"], ["orders"]).select(
        day,
        year(day).alias("year"),
        month(day).alias("month"),
        zeroifnull("orders").alias("orders"),
    )


def revenue_to_date(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return gap-free daily revenue with month-to-date, year-to-date and prior-year YTD totals."""
    day = col("calendar_date")
    daily = materialize(daily_revenue(sales, keys))
    daily_sales = daily.withColumnRenamed("order_date", "calendar_date")
    filled = join_lookup(
        build_date_spine(daily, keys),
        daily_sales,
        [*keys, "calendar_date"],
        ["net_amount"],
    )

    ytd_window = Window.partitionBy(*keys, "year").orderBy(day)
    mtd_window = Window.partitionBy(*keys, "year", month(day)).orderBy(day)
    revenue = zeroifnull("net_amount")
    running_totals = filled.withColumn("year", year(day)).select(
        *keys,
        day,
        revenue.alias("revenue"),
        F.sum(revenue).over(mtd_window).cast(TOTAL).alias("month_to_date"),
        F.sum(revenue).over(ytd_window).cast(TOTAL).alias("year_to_date"),
    )
    return join_lookup(
        running_totals.withColumn("year_before", add_months(day, -MONTHS_PER_YEAR)),
        running_totals.withColumnRenamed("calendar_date", "year_before"),
        on=[*keys, "year_before"],
        columns={"year_to_date": "prior_year_to_date"},
    ).select(*running_totals.columns, "prior_year_to_date")


def monthly_top_products(store: Store, n: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top ``n`` products per region and month, with their previous month's rank.

    The previous rank may be outside the top ``n``. Ranking all of a month's products would sort
    them in a single task, so it is computed by counting the products that sort at or before each
    top product. This compares each product with at most ``n`` others and aggregates in parallel.
    """
    group_keys = ["region", "month"]
    product_revenue = monthly_revenue(
        get_lines_with_region(store), ["region", "product_id"]
    )
    totals = stage(
        product_revenue.join(store.products.drop("unit_price"), "product_id")
    )
    sort_cols = [-col("revenue"), col("product_name"), col("product_id")]
    top_products = stage(top_n_per_group(totals, group_keys, sort_cols, n))

    previous_totals = totals.withColumns(
        {"month": add_months("month", 1), "standing": struct(*sort_cols)}
    )
    previous_sort_keys = top_products.join(
        previous_totals, [*group_keys, "product_id"]
    ).select(*group_keys, "position", col("standing").alias("leader_standing"))
    previous_ranks = (
        previous_totals.join(stage(previous_sort_keys), group_keys)
        .filter(col("standing") <= col("leader_standing"))
        .groupBy(*group_keys, "position")
        .agg(count("*").cast("int").alias("previous_position"))
    )
    rankings = top_products.select(
        *group_keys, "position", "product_name", "category", "revenue"
    )
    return join_lookup(
        rankings, previous_ranks, [*group_keys, "position"], ["previous_position"]
    )
