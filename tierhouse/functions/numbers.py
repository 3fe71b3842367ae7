"""Numeric parsing and division that return null instead of raising, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    format_number,
    lit,
    replace,
    try_divide,
    when,
    zeroifnull,
)

# Longer exponents are out of range for a decimal, and expanding them would stall a task.
_NUMBER_PATTERN = (
    r"\A\s*[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?0*[0-9]{1,4})?\s*\z"
)
# Fast path for typical integers, which parse several times faster without an intermediate decimal.
_SMALL_INT_PATTERN = r"\A[0-9]{1,9}\z"


def parse_decimal(value: Column, data_type: str) -> Column:
    """Parse a decimal, rounding half away from zero. Return null on invalid input or overflow."""
    text = value.cast("string")
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast(data_type))


def parse_int(value: Column) -> Column:
    """Parse a number and truncate it toward zero. Return null on invalid input or overflow."""
    text = value.cast("string")
    # The decimal cast would round 0.99...9 up to 1. In any number that fits an int, the twelfth
    # consecutive nine is fractional, so lowering it stops the carry and preserves the integer part.
    no_carry = replace(text, lit("999999999999"), lit("999999999998"))
    fallback = parse_decimal(no_carry, "decimal(38,28)").try_cast("int")
    return when(text.rlike(_SMALL_INT_PATTERN), text.try_cast("int")).otherwise(
        fallback
    )


def ratio(part: Column, whole: Column) -> Column:
    """Return ``part / whole`` as a double, or null when the divisor is null or 0."""
    return try_divide(part.cast("double"), whole.cast("double"))


def growth(value: Column, baseline: Column) -> Column:
    """Return the relative change from ``baseline``. A null value is treated as 0, giving -1."""
    return ratio(zeroifnull(value) - baseline, baseline)


def format_whole_dollars(amount: Column) -> Column:
    """Format an amount like ``$1,235``. Round first, as ``format_number`` rounds half to even."""
    rounded = F.round(amount, 0)
    return concat(
        when(rounded < 0, "-$").otherwise("$"), format_number(F.abs(rounded), 0)
    )
