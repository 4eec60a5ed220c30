"""Calendar arithmetic. Results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_format,
    date_from_unix_date,
    date_sub,
    floor,
    month,
    sequence,
    transform,
    trunc,
    unix_date,
    unix_seconds,
    year,
)

from tillwise.functions.columns import ColumnOrName

ISO_DATE_FORMAT = "yyyy-MM-dd"
MONTHS_PER_YEAR = 12
MONTHS_PER_QUARTER = 3
SECONDS_PER_DAY = 86_400


def month_start_date(date: ColumnOrName) -> Column:
    """Return the first day of the date's month."""
    return trunc(date, "month")


def format_month(date: ColumnOrName) -> Column:
    """Format the date as ``yyyy-MM``."""
    return date_format(date, "yyyy-MM")


def format_iso_date(date: ColumnOrName) -> Column:
    """Format the date as ``yyyy-MM-dd``."""
    return date_format(date, ISO_DATE_FORMAT)


def quarter_end_date(date: ColumnOrName) -> Column:
    """Return the last day of the date's calendar quarter."""
    return date_sub(add_months(trunc(date, "quarter"), MONTHS_PER_QUARTER), 1)


def year_end_date(date: ColumnOrName) -> Column:
    """Return 31 December of the date's year."""
    return date_sub(add_months(trunc(date, "year"), MONTHS_PER_YEAR), 1)


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of month."""
    return (year(end) - year(start)) * MONTHS_PER_YEAR + month(end) - month(start)


def date_sequence(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of all dates from ``start`` to ``end``, inclusive."""
    epoch_days = sequence(unix_date(start), unix_date(end))
    return transform(epoch_days, date_from_unix_date)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
