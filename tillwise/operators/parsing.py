"""Parse the text lines of CSV exports into typed order lines.

Spark's CSV reader is too permissive for a load that must account for every line: it repairs
unclosed quotes, reads ``41,30`` as 4130 and rounds extra decimals. This module validates each line
independently with built-in expressions, and records a reason for every rejected line.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    get,
    inline,
    isnotnull,
    least,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import DataType, DateType, DecimalType, IntegerType

from tillwise.schemas import ORDER_FIELDS, SALES_LINE

EXPECTED_HEADER = ",".join(ORDER_FIELDS)

# Line statuses. The three rejection reasons are checked in this order.
OK = "ok"
SKIPPED = "skipped"
BAD_SHAPE = "shape"
MISSING_FIELD = "missing"
BAD_TYPE = "type"

# The status of every data line in a file whose header cannot be mapped to the order fields.
BAD_HEADER = "header"

# A field is either quoted, with inner quotes doubled, or any text up to the next comma that does
# not start with a quote. Possessive quantifiers keep the match linear on lines of any length.
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
_ANY_FIELD = rf'{_QUOTED_FIELD}|(?!")[^,]*+'
_NON_EMPTY_FIELD = rf'[^",][^,]*+|(?!""(?!")){_QUOTED_FIELD}'

# The only accepted formats for typed values in an export.
_TYPE_PATTERNS = {
    DateType: r"(?!0000)\d{4}-\d\d-\d\d",
    IntegerType: r"-?\d++",
    DecimalType: r"-?\d++(?:\.\d\d?+)?+",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into a ``status`` and twelve fields, which are null unless it is ``ok``.

    Empty lines and headers are ``skipped`` wherever they appear. A valid line needs only one
    pattern match and has its text set to null; only the remaining lines are checked for a rejection
    reason. Supports streaming DataFrames.
    """
    text = col("line_text")
    typed_fields = [
        get("_fields", index).try_cast(field.dataType).alias(field.name)
        for index, field in enumerate(SALES_LINE)
    ]
    status = (
        when(least(*map(isnotnull, ORDER_FIELDS)), OK)
        .when(text.isin("", EXPECTED_HEADER), SKIPPED)
        .when(
            ~text.rlike(_build_line_pattern(_ANY_FIELD for _ in ORDER_FIELDS)),
            BAD_SHAPE,
        )
        .when(
            ~text.rlike(_build_line_pattern(_NON_EMPTY_FIELD for _ in ORDER_FIELDS)),
            MISSING_FIELD,
        )
        .otherwise(BAD_TYPE)
    )
    # Exploding a single-element array evaluates it once. With a plain column, predicate pushdown
    # would repeat the parsing for every filter.
    parsed = (
        lines.withColumn(
            "_fields", when(matches_line_pattern(text), split_fields(text))
        )
        .select(*lines.columns, inline(array(struct(*typed_fields))))
        .withColumn("status", status)
    )
    values = [when(is_loadable(), col(name)).alias(name) for name in ORDER_FIELDS]
    unparsed_text = when(~is_loadable(), text)
    return parsed.withColumn("line_text", unparsed_text).select(
        *lines.columns, "status", *values
    )


def matches_line_pattern(text: Column) -> Column:
    """Check whether a line has the twelve fields in schema order, each in its type's format."""
    return text.rlike(
        _build_line_pattern(
            _build_field_pattern(field.dataType) for field in SALES_LINE
        )
    )


def split_raw_fields(text: Column) -> Column:
    """Split a line into fields, keeping quotes. Joining with commas restores a well-formed line."""
    return regexp_extract_all(concat(text, lit(",")), lit(f"({_ANY_FIELD}),"), 1)


def split_fields(text: Column) -> Column:
    """Split a well-formed line into unquoted fields."""
    unquoted = transform(split_raw_fields(text), _unquote)
    return when(text.contains('"'), unquoted).otherwise(split(text, ","))


def is_loadable() -> Column:
    """Check whether a parsed line is a valid order line."""
    return col("status") == OK


def is_skipped() -> Column:
    """Check whether a parsed line is empty or a header."""
    return col("status") == SKIPPED


def is_rejected() -> Column:
    """Check whether a parsed line is a malformed data line."""
    return ~col("status").isin(OK, SKIPPED)


def find_unexpected_headers(lines: DataFrame) -> DataFrame:
    """Return the files that do not start with the expected header, with their first ``line_id``."""
    first_header_id = F.min(when(col("line_text") == EXPECTED_HEADER, col("line_id")))
    return (
        lines.groupBy("file_name")
        .agg(F.min("line_id").alias("line_id"), first_header_id.alias("header_id"))
        .filter(~col("line_id").eqNullSafe(col("header_id")))
        .drop("header_id")
    )


def _build_line_pattern(field_patterns: Iterable[str]) -> str:
    """Build a regex for a whole line from the pattern of each field."""
    return r"\A" + ",".join(f"(?:{field})" for field in field_patterns) + r"\z"


def _build_field_pattern(data_type: DataType) -> str:
    pattern = _TYPE_PATTERNS.get(type(data_type))
    return f'{pattern}|"{pattern}"' if pattern else _NON_EMPTY_FIELD


def _unquote(field: Column) -> Column:
    inner = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), inner).otherwise(field)
