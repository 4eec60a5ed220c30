"""Number formatting for KPI cards."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, format_number, lit

from tillwise.functions.columns import ColumnOrName
from tillwise.functions.money import round_money


def format_count(count: ColumnOrName) -> Column:
    """Format an integer with commas as thousands separators."""
    return format_number(count, 0)


def format_dollars(amount: ColumnOrName, places: int) -> Column:
    """Format an amount in dollars, such as ``$1,235`` or ``$-12.50``.

    The amount is rounded first, because ``format_number`` alone would round half to even.
    """
    return concat(lit("$"), format_number(round_money(amount, places), places))
