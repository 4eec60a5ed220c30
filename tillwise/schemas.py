"""Explicit schemas for every table the library reads or writes.

Explicit schemas avoid a schema inference pass and keep monetary values exact. Revenue always means
``net_amount``, and ``discount_pct`` is a fraction: 0.05 is five percent.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
VECTOR = ArrayType(DOUBLE)
FRACTION = DecimalType(5, 2)
MONEY = DecimalType(12, 2)
TOTAL = DecimalType(22, 2)
PRICED_AMOUNT = DecimalType(26, 2)


def schema(**columns: DataType) -> StructType:
    """Build a schema from column names and types, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def column_types(table_schema: StructType) -> dict[str, DataType]:
    """Map each column name in a schema to its data type."""
    return {field.name: field.dataType for field in table_schema}


SALES_LINE = schema(
    order_id=TEXT,
    order_date=DATE,
    customer_id=TEXT,
    region=TEXT,
    product_name=TEXT,
    category=TEXT,
    unit_price=MONEY,
    quantity=INT,
    discount_pct=FRACTION,
    gross_amount=MONEY,
    discount_amount=MONEY,
    net_amount=MONEY,
)
ORDER_FIELDS = tuple(SALES_LINE.names)
ITEM_VALUES = (
    "quantity",
    "discount_pct",
    "gross_amount",
    "discount_amount",
    "net_amount",
)
DISCOUNT_FIELDS = ("discount_pct", "discount_amount")

EXPORT_LINES = schema(line_id=LONG, file_name=TEXT, line_text=TEXT)
ORDER_FEED = schema(line_id=LONG, sent_at=TIMESTAMP, **column_types(SALES_LINE))
QUARANTINED_FEED = schema(**column_types(ORDER_FEED), missing_field=TEXT)
LEGACY_LINES = schema(
    line_id=LONG,
    **{
        field.name: field.dataType
        for field in SALES_LINE
        if field.name not in DISCOUNT_FIELDS
    },
)
REPORT_FILTERS = schema(
    filter_id=LONG,
    filter_name=TEXT,
    start_date=DATE,
    end_date=DATE,
    regions=ArrayType(TEXT),
    categories=ArrayType(TEXT),
    forecast_months=INT,
)

CUSTOMERS = schema(
    customer_id=TEXT, customer_name=TEXT, email=TEXT, region=TEXT, acquired_date=DATE
)
PRODUCTS = schema(product_id=LONG, product_name=TEXT, category=TEXT, unit_price=MONEY)
ORDERS = schema(order_id=TEXT, customer_id=TEXT, order_date=DATE)
ORDER_ITEMS = schema(
    order_item_id=LONG,
    order_id=TEXT,
    product_id=LONG,
    **{name: SALES_LINE[name].dataType for name in ITEM_VALUES},
)
STORE_COLUMNS = (
    "order_item_id",
    "order_id",
    "order_date",
    *CUSTOMERS.names,
    *PRODUCTS.names,
    *ITEM_VALUES,
)

REVENUE_FORECAST = schema(month=DATE, revenue=TOTAL, type=TEXT)
CUSTOMER_SEGMENTS = schema(
    customer_id=TEXT, recency_days=INT, frequency=LONG, monetary=TOTAL, segment=TEXT
)
CUSTOMER_TOTALS = schema(
    customer_id=TEXT, last_order_date=DATE, frequency=LONG, monetary=TOTAL
)
MONTHLY_TOTALS = schema(month=DATE, revenue=TOTAL, orders=LONG)
