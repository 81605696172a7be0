"""Exact quantiles of groups that are too large for one task.

Spark's ``median`` and ``percentile`` collect all values of a group in one buffer. That is fine for
one company's quarters, but not for a group that grows with the number of companies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.operators.execution import materialize
from quarterbook.operators.joins import lookup

MAX_SORTED_ROWS = 1_000_000
_NUM_BUCKETS = 100


def cumulative_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a cumulative histogram of ``value_col`` per key, for :func:`value_at_rank`.

    ``n`` is the row count for a value, ``n_up_to`` the inclusive running count, and ``n_total`` the
    count for the key. Each window holds one row per distinct value, so cardinality must be low.
    """
    return _with_running_totals(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("n")), keys, value_col
    )


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Aggregate :func:`cumulative_counts` to the smallest value with running count >= ``rank``."""
    return F.min(F.when(F.col("n_up_to") >= rank, F.col(value_col)))


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    max_sorted: int = MAX_SORTED_ROWS,
) -> DataFrame:
    """Compute the exact ``median`` and count (``n_values``) of a non-null column per key.

    No task sorts more than ``max_sorted`` rows of a group: larger groups are first reduced by
    repeatedly collapsing buckets that do not contain the median. ``df`` is read more than once.
    """
    if max_sorted < 2 * _NUM_BUCKETS:
        raise ValueError(
            f"a group cannot be narrowed to fewer than {2 * _NUM_BUCKETS} rows"
        )
    weighted = df.select(*keys, value_col, F.lit(1).alias("n"))
    while (
        not weighted.groupBy(*keys)
        .count()
        .filter(F.col("count") > max_sorted)
        .isEmpty()
    ):
        weighted = materialize(
            _collapse_non_median_buckets(weighted, keys, value_col), "median"
        )

    histogram = weighted.groupBy(*keys, value_col).agg(F.sum("n").alias("n"))
    lower, upper = (value_at_rank(value_col, rank) for rank in _median_ranks())
    return (
        _with_running_totals(histogram, keys, value_col)
        .groupBy(*keys)
        .agg((lower / 2 + upper / 2).alias("median"), F.sum("n").alias("n_values"))
    )


def _collapse_non_median_buckets(
    weighted: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Bucket each group and collapse each bucket without the median into one weighted row.

    Bucket boundaries are approximate, but counts are exact, so the median is preserved.
    """
    percentiles = [i / _NUM_BUCKETS for i in range(1, _NUM_BUCKETS)]
    boundaries = weighted.groupBy(*keys).agg(
        F.percentile_approx(value_col, percentiles).alias("cuts")
    )
    # A value equal to a boundary gets its own bucket; the final aggregation merges its duplicates.
    n_below = F.array_size(
        F.filter("cuts", lambda boundary: boundary < F.col(value_col))
    )
    bucket_id = 2 * n_below + F.array_contains("cuts", F.col(value_col)).cast("int")
    bucketed = lookup(weighted, boundaries, keys).withColumn("slice", bucket_id)

    bucket_key = [*keys, "slice"]
    buckets = bucketed.groupBy(*bucket_key).agg(
        F.min(value_col).alias("least"), F.sum("n").alias("n")
    )
    lower, upper = _median_ranks()
    excludes_median = (F.col("n_up_to") < lower) | (
        F.col("n_up_to") - F.col("n") >= upper
    )
    collapsed = (
        _with_running_totals(buckets, keys, "slice")
        .filter(excludes_median)
        .select(*bucket_key, "least")
    )
    return (
        lookup(bucketed.drop("cuts"), collapsed, bucket_key)
        .groupBy(*keys, F.coalesce("least", value_col).alias(value_col))
        .agg(F.sum("n").alias("n"))
    )


def _with_running_totals(
    histogram: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    window = Window.partitionBy(*keys)
    return histogram.withColumns(
        {
            "n_up_to": F.sum("n").over(window.orderBy(order_col)),
            "n_total": F.sum("n").over(window),
        }
    )


def _median_ranks() -> tuple[Column, Column]:
    midpoint = F.col("n_total") / 2
    return midpoint, midpoint + 0.5
