"""Strict string casts that return null unless the entire string is well formed.

Spark's built-in casts are too lenient for raw data: they parse ``2023`` as January 1 and
``1.5d`` or ``NaN`` as numbers, which would turn malformed input into plausible values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"(?!0000)\d{4}-\d{1,2}-\d{1,2}"
_PADDED_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_INTEGER = r"\d{1,9}"


def strict_date(text: Column) -> Column:
    """Parse a valid year-month-day date; leading zeros on the month and day are optional."""
    return F.when(_matches(text, _DATE), text.try_cast("date"))


def padded_date(text: Column) -> Column:
    """Parse a valid date formatted exactly as ``YYYY-MM-DD``."""
    return F.when(_matches(text, _PADDED_DATE), text.try_cast("date"))


def compact_date(text: Column) -> Column:
    """Parse a valid date formatted as ``YYYYMMDD``, as used in dated folder names."""
    return padded_date(
        F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 3))
    )


def strict_number(text: Column) -> Column:
    """Parse a finite number with an optional sign, decimal point and exponent."""
    number = text.try_cast("double")
    return F.when(_matches(text, _NUMBER) & (F.abs(number) < math.inf), number)


def strict_integer(text: Column) -> Column:
    """Parse an unsigned integer of one to nine digits."""
    return F.when(_matches(text, _INTEGER), text.try_cast("int"))


def zero_fill(text: Column, width: int) -> Column:
    """Left-pad with zeros. Unlike ``lpad``, this never truncates a longer string."""
    return F.when(F.length(text) < width, F.lpad(text, width, "0")).otherwise(text)


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
