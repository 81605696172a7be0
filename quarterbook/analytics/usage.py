"""Warehouse usage metrics: query counts and data scanned per user."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW_DAYS = 7
BYTES_PER_GB = 1_000_000_000
SECONDS_PER_DAY = 86_400


def recent_usage(query_log: DataFrame, as_of: datetime) -> DataFrame:
    """Return queries and GB scanned per user since a week before ``as_of``, highest usage first.

    A timezone-naive ``as_of`` is treated as UTC.
    """
    cutoff = as_of.replace(tzinfo=as_of.tzinfo or timezone.utc) - timedelta(
        days=WINDOW_DAYS
    )
    # Use decimals to avoid overflow and to round ties correctly at 0.01 GB precision.
    bytes_scanned = F.sum(F.col("total_bytes_processed").cast("decimal(20,0)"))
    gb_scanned = (F.round(bytes_scanned, -7) / BYTES_PER_GB).cast("double")
    return (
        query_log.filter(_is_select_statement() & (F.col("creation_time") >= cutoff))
        .groupBy("user_email")
        .agg(F.count("*").alias("queries"), gb_scanned.alias("gb_scanned"))
        .orderBy(*_usage_sort_order())
    )


def top_users_by_usage(
    query_log: DataFrame, as_of: datetime, top: int = 20
) -> DataFrame:
    """Return the first ``top`` users from :func:`recent_usage`, ranked from 1."""
    # The limit is applied first, so this unpartitioned window holds at most `top` rows.
    position = F.row_number().over(Window.orderBy(*_usage_sort_order()))
    return (
        recent_usage(query_log, as_of)
        .limit(top)
        .select(position.alias("position"), "*")
    )


def detect_usage_spikes(
    query_log: DataFrame, min_bytes: int = BYTES_PER_GB
) -> DataFrame:
    """Return days when a user scanned at least ``min_bytes`` and more than their prior 7-day total.

    This catches reports with a missing date filter. Each user's first week is excluded.
    """
    user_window = Window.partitionBy("user_email").orderBy(F.unix_date("day"))
    prior_week_bytes = F.sum("bytes_scanned").over(
        user_window.rangeBetween(-WINDOW_DAYS, -1)
    )
    bytes_scanned = F.col("bytes_scanned")
    return (
        _daily_usage(query_log)
        .withColumn("week_before_bytes", F.coalesce(prior_week_bytes, F.lit(0)))
        .withColumn("days_known", F.datediff("day", F.min("day").over(user_window)))
        .filter(F.col("days_known") >= WINDOW_DAYS)
        .filter(
            (bytes_scanned >= min_bytes) & (bytes_scanned > F.col("week_before_bytes"))
        )
        .drop("days_known")
    )


def sliding_usage(query_log: DataFrame) -> DataFrame:
    """Aggregate queries and bytes per user over seven-day windows sliding daily at midnight UTC."""
    # Pre-aggregate by day so that daily totals, not individual jobs, explode into seven windows.
    days_back = F.explode(F.lit(list(range(WINDOW_DAYS))))
    daily_df = _daily_usage(query_log).withColumn("days_back", days_back)
    return merge_partial_usage(
        daily_df.withColumn("window_start", F.date_sub("day", "days_back"))
    )


def merge_partial_usage(partial_usage: DataFrame) -> DataFrame:
    """Merge partial aggregates from :func:`sliding_usage`."""
    return partial_usage.groupBy("window_start", "user_email").agg(
        F.sum("queries").alias("queries"), F.sum("bytes_scanned").alias("bytes_scanned")
    )


def _daily_usage(query_log: DataFrame) -> DataFrame:
    """Aggregate queries and bytes per user and UTC day, regardless of the session time zone."""
    epoch_day = F.floor(F.unix_seconds("creation_time") / SECONDS_PER_DAY).cast("int")
    return (
        query_log.filter(_is_select_statement())
        .groupBy("user_email", F.date_from_unix_date(epoch_day).alias("day"))
        .agg(
            F.count("*").alias("queries"),
            F.sum("total_bytes_processed").alias("bytes_scanned"),
        )
    )


def _is_select_statement() -> Column:
    return F.col("statement_type") == "SELECT"


def _usage_sort_order() -> tuple[Column, Column]:
    return F.desc_nulls_last("gb_scanned"), F.asc_nulls_last("user_email")
