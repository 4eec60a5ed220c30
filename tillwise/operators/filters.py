"""Dashboard date, region and category filtering, for one selection or all saved filters."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_set,
    every,
    explode,
    flatten,
    isnotnull,
    lit,
    row_number,
    size,
    when,
    zeroifnull,
)

from tillwise.functions.dates import format_iso_date
from tillwise.operators.frames import explode_structs, make_struct
from tillwise.store import Store

_FILTER_COLUMNS = ("start_date", "end_date", "regions", "categories")

# Longer region or category lists are not worth pushing down to the scan.
_MAX_PUSHDOWN_VALUES = 1_000


@dataclass(frozen=True)
class Selection:
    """One set of filter criteria. See `filter_sales` for their semantics."""

    start: date | None = None
    end: date | None = None
    regions: Collection[str] | None = None
    categories: Collection[str] | None = None

    @classmethod
    def covering(cls, filters: DataFrame) -> "Selection":
        """Build a selection that includes every line matched by any saved filter."""

        def collect_selected_values(column: str) -> Column:
            values = array_distinct(array_compact(flatten(collect_set(column))))
            can_push_down = every(isnotnull(column)) & (
                size(values) <= _MAX_PUSHDOWN_VALUES
            )
            return when(can_push_down, values)

        bounds = [F.min("start_date"), F.max("end_date")]
        dates = [when(every(has_date_range()), bound) for bound in bounds]
        return cls(
            *filters.agg(
                *dates,
                collect_selected_values("regions"),
                collect_selected_values("categories"),
            ).first()
        )

    def narrow(self, store: Store) -> Store:
        """Filter each source table directly so its predicate is pushed down to the scan."""
        return replace(
            store,
            orders=filter_sales(store.orders, self.start, self.end),
            customers=filter_sales(store.customers, regions=self.regions),
            products=filter_sales(store.products, categories=self.categories),
        )


def filter_sales(
    sales: DataFrame,
    start: date | None = None,
    end: date | None = None,
    regions: Collection[str] | None = None,
    categories: Collection[str] | None = None,
) -> DataFrame:
    """Filter sales by date, region and category. Spark pushes each predicate down to its scan.

    Both dates are inclusive. An omitted criterion matches all rows and an empty list matches none.
    """
    if start is not None:
        sales = sales.filter(col("order_date") >= start)
    if end is not None:
        sales = sales.filter(col("order_date") <= end)
    if regions is not None:
        sales = sales.filter(col("region").isin(list(regions)))
    if categories is not None:
        sales = sales.filter(col("category").isin(list(categories)))
    return sales


def match_filters(sales: DataFrame, filters: DataFrame) -> DataFrame:
    """Return each sales row once per saved filter it matches, with that ``filter_id``.

    A filter's date range applies only if both bounds are set. A null list matches every value and
    an empty list matches none; duplicate and null entries are ignored. Intended for sales
    aggregated by day, region and category; use `FilteredSales` for finer grains.
    """
    in_range = col("order_date").between(col("start_date"), col("end_date"))
    in_categories = col("categories").isNull() | array_contains(
        "categories", col("category")
    )
    return (
        _join_by_region(sales, filters.select("filter_id", *_FILTER_COLUMNS))
        .filter((~has_date_range() | in_range) & in_categories)
        .select("filter_id", *sales.columns)
    )


def match_regions(df: DataFrame, filters: DataFrame) -> DataFrame:
    """Like `match_filters`, but for customer-level rows, where only the region filter applies."""
    matched = _join_by_region(df, filters.select("filter_id", "regions"))
    return matched.select("filter_id", *df.columns)


def has_date_range() -> Column:
    """Return whether a saved filter has both a start and an end date."""
    return col("start_date").isNotNull() & col("end_date").isNotNull()


def fill_missing_filters(totals: DataFrame, filters: DataFrame) -> DataFrame:
    """Return one row of totals per filter, with zeros for filters that matched nothing."""
    zero_filled = {
        name: zeroifnull(name) for name in totals.columns if name != "filter_id"
    }
    return (
        filters.select("filter_id")
        .join(totals, "filter_id", "left")
        .withColumns(zero_filled)
    )


def find_unmatched_filters(df: DataFrame, filters: DataFrame) -> DataFrame:
    """Return the ID and name of each filter that has no rows in ``df``."""
    matched_ids = df.select("filter_id").distinct()
    return filters.select("filter_id", "filter_name").join(
        matched_ids, "filter_id", "left_anti"
    )


def get_filter_options(sales: DataFrame) -> DataFrame:
    """Return the available date bounds, regions and categories as ``(field, value, position)``."""
    cells = sales.groupBy("region", "category").agg(
        F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date")
    )
    null_choice = lit(None).cast("string")
    choices = explode_structs(
        [
            make_struct(field=lit("first_date"), choice=null_choice),
            make_struct(field=lit("last_date"), choice=null_choice),
            make_struct(field=lit("region"), choice=col("region")),
            make_struct(field=lit("category"), choice=col("category")),
        ]
    )
    value = (
        when(col("field") == "first_date", format_iso_date(F.min("first_date")))
        .when(col("field") == "last_date", format_iso_date(F.max("last_date")))
        .otherwise(col("choice"))
    )
    position = row_number().over(Window.partitionBy("field").orderBy("value"))
    return (
        cells.select("first_date", "last_date", choices)
        .groupBy("field", "choice")
        .agg(value.alias("value"))
        .select("field", "value", position.alias("position"))
    )


def _join_by_region(df: DataFrame, filters: DataFrame) -> DataFrame:
    """Equi-join rows to the filters that include their region.

    A filter gets one join key per selected region, or a null wildcard if it allows all regions.
    Each row joins on both its own region and the wildcard. This scales to any number of filters:
    Spark broadcasts a small filter table and falls back to a shuffle join for a large one.
    """
    wildcard = lit(None).cast("string")
    filter_keys = coalesce(array_distinct(array_compact("regions")), array(wildcard))
    row_keys = when(col("region").isNull(), array(wildcard)).otherwise(
        array("region", wildcard)
    )
    return df.withColumn("_sought", explode(row_keys)).join(
        filters.withColumn("_ticked", explode(filter_keys)),
        col("_sought").eqNullSafe(col("_ticked")),
    )
