"""Helpers for combining and reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, min_by, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a small set of driver-side rows, such as model parameters.

    Converting through Arrow lets Spark know the table's size and avoids needing a Python worker.
    """
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def scalar_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return a global aggregate as a scalar subquery that other DataFrames can use."""
    return df.agg(agg_expr).scalar()


def make_struct(**fields: Column) -> Column:
    """Build a struct with the given field names and values."""
    return struct(*[value.alias(name) for name, value in fields.items()])


def explode_structs(structs: Iterable[Column]) -> Column:
    """Return a generator column that expands each input row into one row per struct."""
    return inline(array(*structs))


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    columns: Sequence[str] | Mapping[str, str],
) -> DataFrame:
    """Left-join columns from a lookup table that is unique on ``on``. Unmatched rows get nulls.

    Args:
        columns: The columns to add, or a mapping from column name to alias.
    """
    aliases = (
        columns if isinstance(columns, Mapping) else {name: name for name in columns}
    )
    lookup_cols = [col(name).alias(alias) for name, alias in aliases.items()]
    return df.join(lookup.select(*on, *lookup_cols), list(on), "left")


def first_values(order_by: str, *columns: str) -> Column:
    """Aggregate each group to a struct of ``columns`` from its row with the lowest ``order_by``."""
    return min_by(struct(*columns), order_by)
