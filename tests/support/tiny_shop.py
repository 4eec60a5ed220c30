"""Small synthetic retail dataset with eight order lines.

Covers multi-category orders, month ends, a leap day, a month with no sales (March), two discounts
that require half-cent rounding, and customers who first appear out of ID order.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillwise import schemas
from tillwise.operators.frames import create_local_df
from tillwise.operators.normalize import normalize
from tillwise.operators.parsing import EXPECTED_HEADER
from tillwise.store import Store

LINES = [
    "O1,2024-01-05,C3,West,Kettle,Kitchen,40.00,2,0.00,80.00,0.00,80.00",
    "O1,2024-01-05,C3,West,Lantern,Garden,24.90,1,0.05,24.90,1.25,23.65",
    "O2,2024-01-31,C1,East,Kettle,Kitchen,40.00,1,0.10,40.00,4.00,36.00",
    "O3,2024-02-01,C2,East,Spade,Garden,15.00,4,0.00,60.00,0.00,60.00",
    "O4,2024-02-29,C3,West,Whisk,Kitchen,7.50,2,0.20,15.00,3.00,12.00",
    "O4,2024-02-29,C3,West,Spade,Garden,15.00,1,0.00,15.00,0.00,15.00",
    "O5,2024-04-10,C1,East,Lantern,Garden,24.90,3,0.15,74.70,11.21,63.49",
    "O6,2024-04-30,C4,North,Whisk,Kitchen,7.50,1,0.00,7.50,0.00,7.50",
]

_FIELD_PARSERS = {schemas.TEXT: str, schemas.DATE: date.fromisoformat, schemas.INT: int}


def csv_text(lines: list[str] = LINES) -> str:
    """Return the lines as the contents of a CSV export, including the header."""
    return "\n".join([EXPECTED_HEADER, *lines, ""])


def typed(line: str) -> tuple:
    """Parse an unquoted CSV line into its twelve typed values."""
    fields = zip(schemas.SALES_LINE, line.split(","), strict=True)
    return tuple(
        _FIELD_PARSERS.get(field.dataType, Decimal)(value) for field, value in fields
    )


def flat_lines(spark: SparkSession, lines: list[str] = LINES) -> DataFrame:
    """Parse the lines into a DataFrame with non-consecutive ``line_id`` values."""
    schema = schemas.schema(
        line_id=schemas.LONG, **schemas.column_types(schemas.SALES_LINE)
    )
    return create_local_df(
        spark, [(10 * i, *typed(line)) for i, line in enumerate(lines)], schema
    )


def store(spark: SparkSession, lines: list[str] = LINES) -> Store:
    """Normalize the lines into an in-memory `Store`."""
    tables = normalize(flat_lines(spark, lines)).tables()
    return Store(
        **{
            name: create_local_df(spark, df.collect(), df.schema)
            for name, df in tables.items()
        }
    )
