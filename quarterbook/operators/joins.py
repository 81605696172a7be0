"""Joins that scale linearly and can be split across tasks when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_HASHED_ROW = 64


def lookup(
    df: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``dimension`` with one row per key, using null-safe equality.

    Dimensions grow with the data, so there is no broadcast hint: Spark broadcasts only below its
    size threshold. Otherwise the null-safe keys force a separate shuffle on each side, even if it
    was just grouped by the same columns. This lets adaptive query execution split a skewed key
    across several tasks.
    """
    return _null_safe_join(df, dimension, keys, how)


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows of ``left`` whose key exists in ``right``, using null-safe equality."""
    return _null_safe_join(left, right, keys, "left_semi")


def anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], *conditions: Column
) -> DataFrame:
    """Return rows of ``left`` with no match in ``right`` on ``keys`` and all ``conditions``."""
    return _null_safe_join(left, right, keys, "left_anti", *conditions)


def broadcast_prefilter(
    df: DataFrame, keys_df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df``, but only if a broadcast can avoid the shuffle.

    ``keys_df`` consists of string key columns and is read twice. If it is too large to broadcast,
    ``df`` is returned unfiltered, so callers that need an exact filter must join after reducing it.
    """
    if (
        keys_df.agg(estimate_broadcast_bytes(keys_df.columns)).first()[0] or 0
    ) > max_bytes:
        return df
    return semi_join(df, F.broadcast(keys_df), keys_df.columns)


def estimate_broadcast_bytes(keys: Sequence[str]) -> Column:
    """Return an aggregate that estimates the broadcast memory of these string or date columns."""
    return F.sum(F.octet_length(F.concat_ws("", *keys)) + _BYTES_PER_HASHED_ROW)


def as_of_join(
    df: DataFrame, versions: DataFrame, keys: Sequence[str], day: str, since: str
) -> DataFrame:
    """Join each row to the version of its key with the latest ``since`` on or before its ``day``.

    ``versions`` has one row per key and ``since``. Its non-key columns are added to ``df``, and are
    null where no version applies or a key or date is null.

    Rows are never joined to every version of their key. Only each key's distinct dates are sorted
    with its versions, so window size is bounded by the date range rather than the row count.
    """
    version_columns = [name for name in versions.columns if name not in keys]
    changes = versions.dropna(subset=[*keys, since]).select(
        *keys, F.col(since).alias(day), F.struct(*version_columns).alias("_version")
    )
    lookup_dates = df.select(*keys, day).distinct()
    is_lookup_row = F.isnull("_version")
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(day, is_lookup_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    versions_by_date = (
        changes.unionByName(lookup_dates, allowMissingColumns=True)
        .withColumn("_valid", F.last("_version", ignorenulls=True).over(running_window))
        .filter(is_lookup_row)
        .select(*keys, day, "_valid.*")
    )
    return lookup(df, versions_by_date, [*keys, day])


def _null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *conditions: Column,
) -> DataFrame:
    key_aliases = {key: f"_right_{key}" for key in keys}
    key_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(key_aliases), [*key_conditions, *conditions], how
    )
    return joined.drop(*key_aliases.values())
