"""Map CSV fields to the schema using the column names in each file's header.

Columns may be in any order, extra columns are ignored, and a missing discount column defaults to
zero. A file that starts with an order line instead of a header is assumed to use the standard layout.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    get,
    isnull,
    lit,
    min_by,
    size,
    when,
)

from tillwise.operators import parsing
from tillwise.operators.frames import join_lookup
from tillwise.schemas import DISCOUNT_FIELDS, ORDER_FIELDS


def detect_file_layouts(lines: DataFrame) -> DataFrame:
    """Return each file's ``path``, ``file_name``, ``header``, column ``names`` and ``refusal``.

    ``lines`` must include the ``split_start`` of each line's file split, and a ``scan_position``
    that increases within a split. ``header`` and ``names`` are null for a file without a header.
    ``refusal`` is the header validation error, if any.
    """
    text = col("line_text")
    first_split = lines.filter((col("split_start") == 0) & (text != ""))
    first_line = min_by(text, "scan_position")
    header = when(~parsing.matches_line_pattern(first_line), first_line).alias("header")
    headers = first_split.groupBy("path", "file_name").agg(header)
    with_names = headers.withColumn("names", parsing.split_fields(col("header")))
    return with_names.withColumn("refusal", coalesce(*map(_header_error, ORDER_FIELDS)))


def has_nonstandard_header() -> Column:
    """Check whether a file in `detect_file_layouts` lacks the expected header."""
    return ~col("header").eqNullSafe(parsing.EXPECTED_HEADER)


def parse_by_header(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse lines like `parsing.parse_lines`, using the layout of each line's file.

    Every data line in a file with an invalid header is rejected with the status ``header``.
    """
    custom_layouts = layouts.filter(col("header") != parsing.EXPECTED_HEADER)
    if custom_layouts.isEmpty():
        return parsing.parse_lines(lines)
    text = col("line_text")
    original_text = col("_original")
    with_layout = join_lookup(
        lines, custom_layouts, ["path"], ["header", "names", "refusal"]
    ).withColumns({"_original": text, "_raw": parsing.split_raw_fields(text)})
    is_well_formed = (size("_raw") == size("names")) & (array_join("_raw", ",") == text)
    normalized_text = (
        when(isnull("header"), text)
        .when((text == col("header")) | (text == ""), "")
        .when(
            is_well_formed & isnull("refusal"),
            concat_ws(",", *map(_raw_value, ORDER_FIELDS)),
        )
    )
    normalized = with_layout.withColumns(
        {"line_text": normalized_text, "_unfit": isnull(normalized_text)}
    )
    error_status = when(isnull("refusal"), parsing.BAD_SHAPE).otherwise(
        parsing.BAD_HEADER
    )
    parsed = parsing.parse_lines(
        normalized.drop("header", "names", "_raw")
    ).withColumns(
        {
            "status": when(col("_unfit"), error_status).otherwise(col("status")),
            "line_text": when(~parsing.is_loadable(), original_text),
        }
    )
    return parsed.select(*lines.columns, "status", *ORDER_FIELDS)


def _header_error(field: str) -> Column:
    occurrences = size("names") - size(array_remove("names", field))
    is_missing = (occurrences == 0) & lit(field not in DISCOUNT_FIELDS)
    return when(occurrences > 1, f"repeats {field}").when(is_missing, f"lacks {field}")


def _raw_value(field: str) -> Column:
    index = (array_position("names", field) - 1).cast("int")
    return coalesce(get("_raw", index), lit("0"))
