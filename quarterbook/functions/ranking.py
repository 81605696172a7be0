"""Sort keys packed into a struct, so that ``min`` selects the top-ranked row.

Spark partially aggregates ``min`` before the shuffle. However many duplicates a key has, each task
shuffles only its top-ranked row, which sorting within each key would not guarantee.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

SortTerm = tuple[Column, ...]

# Fields with this prefix are used only for ordering; the rest are the row's original columns.
SORT_FIELD_PREFIX = "_by_"

_NULL_DATE_SENTINEL = 2**31 - 1


def ranking(*terms: SortTerm) -> Column:
    """Build a sort key struct where smaller ranks higher; earlier terms take precedence."""
    return F.struct(*chain.from_iterable(terms))


def smallest(name: str) -> SortTerm:
    """Sort by a column in ascending order, nulls last."""
    return (*lowest(f"{name}_null", F.isnull(name)), F.col(name))


def latest(name: str) -> SortTerm:
    """Sort by a date column in descending order, nulls last."""
    age = F.coalesce(-F.unix_date(name), F.lit(_NULL_DATE_SENTINEL))
    return (*lowest(f"{name}_age", age), F.col(name))


def lowest(label: str, score: Column) -> SortTerm:
    """Sort by a computed, non-null score in ascending order."""
    return (score.alias(SORT_FIELD_PREFIX + label),)
