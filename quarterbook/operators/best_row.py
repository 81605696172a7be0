"""Rank-based deduplication to one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.functions.ranking import SORT_FIELD_PREFIX


def deduplicate_by_rank(
    df: DataFrame, keys: Sequence[str], rank: Column, *aggregates: Column
) -> DataFrame:
    """Keep the row with the smallest ``rank`` for each key, including null keys.

    ``rank`` comes from :func:`quarterbook.functions.ranking.ranking`. The result contains the keys,
    the columns named in the ranking and ``aggregates``, computed over all rows for each key.
    """
    grouped = df.groupBy(*keys).agg(F.min(rank).alias("best"), *aggregates)
    fields = grouped.schema["best"].dataType.names
    best_columns = [
        f"best.{name}" for name in fields if not name.startswith(SORT_FIELD_PREFIX)
    ]
    return grouped.select(*keys, *best_columns, *grouped.columns[len(keys) + 1 :])
