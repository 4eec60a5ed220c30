"""Exact arithmetic on monetary amounts. Rounding is always half away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, length, lit, try_divide, try_mod, when
from pyspark.sql.types import DecimalType

from tillwise.functions.columns import ColumnOrName, as_column
from tillwise.schemas import PRICED_AMOUNT, TOTAL


def total(amount: ColumnOrName) -> Column:
    """Sum amounts to a fixed decimal type, so re-aggregating partial sums does not widen it."""
    return F.sum(amount).cast(TOTAL)


def round_money(amount: ColumnOrName, places: int = 2) -> Column:
    """Round a decimal or a double to a decimal with the given number of places."""
    return as_column(amount).cast(DecimalType(TOTAL.precision, places))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int = 2
) -> Column:
    """Divide two amounts or counts and round once. Return null if the denominator is zero.

    Decimal division already rounds, so rounding its result risks double rounding. The quotient is
    instead truncated exactly to one extra place, which cannot move it across a rounding boundary.
    """
    scale_factor = 10 ** (places + 1)
    scaled = as_column(numerator).cast(PRICED_AMOUNT) * scale_factor
    truncated = try_divide(scaled - try_mod(scaled, denominator), denominator)
    return round_money(truncated / scale_factor, places)


def gross_price(unit_price: ColumnOrName, quantity: ColumnOrName) -> Column:
    """Return the price of a line item before discount."""
    return (as_column(unit_price) * as_column(quantity)).cast(PRICED_AMOUNT)


def compute_discount(gross: ColumnOrName, rate: ColumnOrName) -> Column:
    """Return the discount on a gross amount, rounded to whole cents."""
    return (as_column(gross) * as_column(rate)).cast(PRICED_AMOUNT)


def subtract_amount(amount: ColumnOrName, deduction: ColumnOrName) -> Column:
    """Subtract a deduction from a line item amount."""
    return (as_column(amount) - as_column(deduction)).cast(PRICED_AMOUNT)


def power_of_two_floor(amount: ColumnOrName) -> Column:
    """Round the amount down to a power of two, or return 0 if it is below 1.

    Uses the bit length, because a floating-point logarithm can be slightly low at an exact power.
    """
    integer_part = as_column(amount).cast("long")
    power = call_function(
        "shiftleft", lit(1).cast("long"), length(F.bin(integer_part)) - 1
    )
    return when(integer_part >= 1, power).otherwise(0)
