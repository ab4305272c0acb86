"""Exact integer arithmetic and strict number parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, when, zeroifnull

from linewise.functions.text import matches

SIGNED_INTEGER_PATTERN = "[+-]?[0-9]+"

# Wide enough to sum BIGINT values without overflow.
WIDE_DECIMAL = "decimal(38,0)"


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an optional sign followed by ASCII digits; return null on other input or overflow.

    A plain cast is too lenient because it trims whitespace.
    """
    return when(matches(text, SIGNED_INTEGER_PATTERN), text.try_cast(data_type))


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide by a positive integer without converting to double."""
    quotient = call_function("div", value, lit(divisor))
    return quotient - (value % divisor < 0).cast("long")


def sum_or_zero(value: Column | str) -> Column:
    """Sum integers, returning 0 instead of null when there are no values."""
    return zeroifnull(F.sum(value))


def try_cast_bigint(value: Column | str) -> Column:
    """Cast a ``WIDE_DECIMAL`` value to BIGINT, returning null on overflow."""
    return (col(value) if isinstance(value, str) else value).try_cast("bigint")


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents, rounding half away from zero; 0 if null or non-finite."""
    is_finite = F.abs(amount) < float("inf")
    return when(is_finite, F.round(amount * 100).cast("long")).otherwise(0)
