"""Stream the live query log into a usage report over sliding seven-day windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.analytics.usage import merge_partial_usage, sliding_usage
from quarterbook.operators.execution import cached
from quarterbook.plans.warehouse import USAGE_WINDOWS, Warehouse
from quarterbook.streaming.runner import MicroBatch, run_stream


def track_usage(
    query_log: DataFrame, warehouse: Warehouse, every: str | None = None
) -> None:
    """Incrementally update query counts and bytes per user for each seven-day window.

    Jobs can arrive days late and must all be counted. A watermark would drop some, and without one
    the state would grow unbounded. Instead, each batch is merged into the stored report, reading
    and rewriting only the affected month partitions.
    """
    report = warehouse.table(USAGE_WINDOWS)
    month = F.trunc("window_start", "month")

    def merge_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(report):
            return
        with cached(
            sliding_usage(batch.rows).withColumn("window_month", month)
        ) as updates:
            months = [
                start
                for (start,) in updates.select("window_month").distinct().collect()
            ]
            stored = report.read_or_empty(updates.schema).filter(
                F.col("window_month").isin(months)
            )
            totals = merge_partial_usage(updates.unionByName(stored)).withColumn(
                "window_month", month
            )
            report.replace(totals, months, batch.progress)

    run_stream(query_log, warehouse.checkpoint(USAGE_WINDOWS), merge_batch, every=every)
