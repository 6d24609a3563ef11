"""Strict number parsing and exact decimal arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, count, lit, nullifzero, trim, when

from starmill.functions.text import as_column
from starmill.schemas import AMOUNT, TOTAL

# Spark's casts also accept exponents, tabs and bare decimal points, so validate the format first.
_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def _parse(text: Column | str, pattern: str, data_type: str) -> Column:
    text = trim(text)
    return when(text.rlike(pattern), text.try_cast(data_type))


def parse_integer(text: Column | str) -> Column:
    """Parse optionally signed digits as a 32-bit integer."""
    return _parse(text, _INTEGER, "int")


def parse_amount(text: Column | str) -> Column:
    """Parse a signed decimal, rounding half away from zero to cents."""
    return _parse(text, _DECIMAL, AMOUNT)


def parse_measure(text: Column | str) -> Column:
    """Parse a signed decimal, rounding half away from zero to a 32-bit integer."""
    return _parse(text, _DECIMAL, "decimal(12,0)").try_cast("int")


def total(amount: Column | str) -> Column:
    """Return the exact sum of an amount column."""
    return F.sum(amount).cast(TOTAL)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide and truncate towards zero, without converting to floating point."""
    return call_function("div", dividend, lit(divisor))


def prorate(units: Column, weight: Column, total_weight: Column) -> Column:
    """Truncate ``units * weight / total_weight`` towards zero; the product may exceed 64 bits."""
    fits_in_long = F.abs(units.cast("double") * weight) < 1e18
    decimal_product = units.cast("decimal(19,0)") * weight.cast("decimal(19,0)")
    return when(fits_in_long, integer_divide(units * weight, total_weight)).otherwise(
        integer_divide(decimal_product, total_weight)
    )


def ratio(
    numerator: Column | str, denominator: Column | str, places: int = 2
) -> Column:
    """Divide two counts or amounts, rounding half away from zero; return null for a zero divisor.

    Decimal division already rounds its last digit, so double rounding can push up a value just
    below the midpoint. Truncating to one extra digit first avoids this.
    """
    scale_factor = 10 ** (places + 1)
    scaled_quotient = integer_divide(
        as_column(numerator).cast("decimal(30,2)") * scale_factor,
        nullifzero(denominator).cast("decimal(30,2)"),
    )
    return (scaled_quotient.cast("decimal(19,0)") / scale_factor).cast(
        f"decimal(18,{places})"
    )


def mean(value: Column | str, places: int = 2) -> Column:
    """Return the exactly rounded mean of a group's non-null values."""
    return ratio(F.sum(value), count(value), places)


def percent(part: Column | str, whole: Column | str) -> Column:
    """Return ``part`` as a percentage of ``whole``, with the same rounding as ``ratio``."""
    return ratio(as_column(part) * 100, whole)


def growth(value: Column | str, base: Column) -> Column:
    """Return the percentage change from ``base``, or null if ``base`` is null or zero."""
    return percent(as_column(value) - base, base)
