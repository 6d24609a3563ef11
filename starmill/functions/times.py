"""Expressions for timezone-naive timestamps, all independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit, trim, when

from starmill.functions.numbers import integer_divide
from starmill.functions.text import as_column
from starmill.schemas import TIME

_TIME_SYNTAX = r"\A[1-9]\d{3}-\d\d?-\d\d?(?: \d\d?(?::\d\d?){0,2})?\z"


def parse_time(text: Column | str) -> Column:
    """Parse ``year-month-day[ hour[:minute[:second]]]``; return null for a bad format or date."""
    text = trim(text)
    return when(text.rlike(_TIME_SYNTAX), text.try_cast(TIME))


def time_literal(value: date | str) -> Column:
    """Convert a date or timestamp to a timezone-naive timestamp literal."""
    return lit(str(value)).cast(TIME)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of whole seconds from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("bigint")


def hour_number(timestamp: Column | str) -> Column:
    """Return a monotonic hour index since ``date.min``; null maps to 0 so it sorts first."""
    hours = integer_divide(seconds_between(time_literal(date.min), timestamp), 3600)
    return greatest(hours, lit(0))
