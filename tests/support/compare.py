"""Helpers for comparing Spark results with DuckDB results."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(dataset: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with each table of the dataset registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(dataset).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def run_sql_to_pandas(dataset: str, sql: str) -> pd.DataFrame:
    """Return the result of `run_sql` as a pandas DataFrame, preserving decimal precision."""
    return run_sql(dataset, sql).to_pandas()


def tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples sorted by their non-float columns, nulls first."""

    def sort_key(row: tuple) -> list[tuple]:
        return [
            (0,) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]

    return sorted(tuples(result), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, ordered: bool = False
) -> None:
    """Assert that column names and rows match: floats within a tolerance, other values exactly."""
    assert actual.schema.names == expected.schema.names
    collect_rows = tuples if ordered else sorted_tuples
    actual_rows = collect_rows(actual)
    expected_rows = collect_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return type(got) is type(wanted) and got == wanted


def texts(result: DataFrame, ordered: bool = False) -> list[str]:
    """Format rows as strings such as ``East 159.49 3``, preserving decimal scale."""
    rows = tuples(result) if ordered else sorted_tuples(result)
    return [" ".join(_format_value(value) for value in row) for row in rows]


def _format_value(value: object) -> str:
    return f"{value:.6g}" if isinstance(value, float) else str(value)
