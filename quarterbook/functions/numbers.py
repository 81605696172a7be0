"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clip(value: Column, limit: float) -> Column:
    """Clamp a non-null ``value`` between ``-limit`` and ``limit``."""
    return F.greatest(F.lit(-limit), F.least(F.lit(limit), value))


def row_median(values: Column) -> Column:
    """Return the median of the non-null numbers in a short array, or null if there are none."""
    ordered = F.sort_array(F.array_compact(values))
    size = F.array_size(ordered)
    return (
        F.get(ordered, F.shiftright(size - 1, 1))
        + F.get(ordered, F.shiftright(size, 1))
    ) / 2
