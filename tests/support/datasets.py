"""Helpers for building DataFrames and Parquet datasets from test rows."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise import schemas
from tillwise.operators.frames import create_local_df
from tillwise.schemas import DATE, DOUBLE, INT, LONG, TEXT, schema
from tillwise.sources.dataset import TABLE_SCHEMAS

WAREHOUSE_SCHEMAS = {
    "region": schema(r_regionkey=INT, r_name=TEXT),
    "nation": schema(n_nationkey=INT, n_regionkey=INT),
    "customer": schema(c_custkey=LONG, c_name=TEXT, c_nationkey=INT),
    "part": schema(p_partkey=LONG, p_name=TEXT, p_type=TEXT, p_retailprice=DOUBLE),
    "orders": schema(o_orderkey=LONG, o_custkey=LONG, o_orderdate=DATE),
    "lineitem": schema(
        l_orderkey=LONG,
        l_partkey=LONG,
        l_quantity=DOUBLE,
        l_extendedprice=DOUBLE,
        l_discount=DOUBLE,
    ),
}


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    return create_local_df(spark, rows, StructType.fromDDL(schema_ddl))


def write_rows(path: Path, table_schema: StructType, rows: Iterable[tuple]) -> None:
    """Write rows to a single Parquet file."""
    records = [dict(zip(table_schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(table_schema)), path)


def write_dataset(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write a complete dataset and return its path. Omitted tables are written empty."""
    for name, table_schema in {**TABLE_SCHEMAS, **WAREHOUSE_SCHEMAS}.items():
        write_rows(folder / f"{name}.parquet", table_schema, tables.get(name, []))
    return str(folder)


def make_feed_line(line_id: int, **overrides: object) -> tuple:
    """Build a feed line from valid defaults, applying any field overrides."""
    defaults = {
        "line_id": line_id,
        "sent_at": datetime(2024, 5, 2, 12, tzinfo=UTC),
        "order_id": "N1",
        "order_date": date(2024, 5, 1),
        "customer_id": "C1",
        "region": "East",
        "product_name": "Kettle",
        "category": "Kitchen",
        "unit_price": Decimal("40.00"),
        "quantity": 1,
        "discount_pct": Decimal("0.00"),
        "gross_amount": Decimal("40.00"),
        "discount_amount": Decimal("0.00"),
        "net_amount": Decimal("40.00"),
    }
    assert overrides.keys() <= defaults.keys()
    return tuple({**defaults, **overrides}[name] for name in schemas.ORDER_FEED.names)


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
