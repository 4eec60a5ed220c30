"""Key, uniqueness and not-null constraints, which Parquet cannot enforce by itself."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    zeroifnull,
)

from tillwise import schemas
from tillwise.errors import ConstraintError
from tillwise.operators.frames import make_struct, union_all


@dataclass(frozen=True)
class TableConstraints:
    """A table's unique and nullable columns. Columns not in ``optional`` must be non-null."""

    unique: tuple[str, ...]
    optional: tuple[str, ...] = ()


STORE_CONSTRAINTS = {
    "customers": TableConstraints(unique=("customer_id",), optional=("email",)),
    "products": TableConstraints(unique=("product_id", "product_name")),
    "orders": TableConstraints(unique=("order_id",)),
    "order_items": TableConstraints(unique=("order_item_id",)),
}


def count_violations(
    tables: Mapping[str, DataFrame],
    constraints: Mapping[str, TableConstraints] = STORE_CONSTRAINTS,
) -> DataFrame:
    """Return one ``(table_name, rule, column_name, violations)`` row per rule, including zeros.

    ``not_null`` counts rows with a null, and ``unique`` counts values found in more than one row.
    """
    return union_all(
        _count_table_violations(df, constraints[name]).select(
            lit(name).alias("table_name"), "*"
        )
        for name, df in tables.items()
    )


def count_line_violations(lines: DataFrame) -> DataFrame:
    """Count the violations flat lines would cause if normalized without resolving conflicts."""
    tables = {
        "customers": lines.select("customer_id", "region").distinct(),
        "products": lines.select("product_name", "category", "unit_price").distinct(),
        "orders": lines.select("order_id", "customer_id", "order_date").distinct(),
        "order_items": lines.select(
            "line_id", "order_id", "product_name", *schemas.ITEM_VALUES
        ),
    }
    constraints = {
        name: TableConstraints(unique=(df.columns[0],)) for name, df in tables.items()
    }
    return count_violations(tables, constraints)


def enforce_constraints(violations: DataFrame) -> None:
    """Raise a `ConstraintError` listing every violated constraint, if there are any."""
    failures = sorted(violations.filter(col("violations") > 0).collect())
    if failures:
        messages = [
            f"{rule} on {table}.{column} ({n})" for table, rule, column, n in failures
        ]
        raise ConstraintError("Broken rules: " + ", ".join(messages))


def _count_table_violations(df: DataFrame, constraints: TableConstraints) -> DataFrame:
    """Count violations in one pass per unique column. The first pass also counts nulls."""
    key, *other_unique_cols = constraints.unique
    required_cols = [name for name in df.columns if name not in constraints.optional]
    other_counts = [
        _count_duplicates_and_nulls(df, name, []) for name in other_unique_cols
    ]
    return union_all(
        [_count_duplicates_and_nulls(df, key, required_cols), *other_counts]
    )


def _count_duplicates_and_nulls(
    df: DataFrame, unique_col: str, required_cols: list[str]
) -> DataFrame:
    def build_result(rule: str, column: str, violations: Column) -> Column:
        return make_struct(
            rule=lit(rule), column_name=lit(column), violations=violations
        )

    counts_by_value = df.groupBy(unique_col).agg(
        count(unique_col).alias("_copies"),
        *[count_if(isnull(name)).alias(f"_null_{name}") for name in required_cols],
    )
    results = array(
        build_result("unique", unique_col, count_if(col("_copies") > 1)),
        *[
            build_result("not_null", name, zeroifnull(F.sum(f"_null_{name}")))
            for name in required_cols
        ],
    )
    return counts_by_value.agg(results.alias("findings")).select(inline("findings"))
