"""Streaming jobs that update the fact table and trailing revenue from raw facts.

Restatements can arrive years late, so there is no watermark. The stored table serves as the
state. Merges keep the top-ranked row per key, so replaying a batch is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarterbook.analytics.revenue import is_revenue, latest_trailing_sum
from quarterbook.models import names
from quarterbook.models.fact_table import FactTable
from quarterbook.models.staging import stage_facts
from quarterbook.operators.execution import cached
from quarterbook.plans.warehouse import TRAILING_REVENUE, Warehouse
from quarterbook.streaming.runner import MicroBatch, run_stream


def merge_facts(
    raw_facts: DataFrame, warehouse: Warehouse, every: str | None = None
) -> None:
    """Merge incoming facts into the fact table, keeping it equivalent to a full rebuild."""

    def write_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as batch_df:
            warehouse.facts.merge(batch_df)

    run_stream(
        stage_facts(raw_facts),
        warehouse.checkpoint(names.FACTS),
        write_batch,
        every=every,
    )


def track_trailing_revenue(
    raw_facts: DataFrame, warehouse: Warehouse, every: str | None = None
) -> None:
    """Incrementally update each company's latest trailing revenue.

    All revenue facts are retained, not just the last four, because a fact can drop out and bring
    an older one back into the window. Only the companies in a batch are recomputed.
    """
    state_dir = warehouse.checkpoint(TRAILING_REVENUE)
    revenue_table = FactTable(warehouse.spark, f"{state_dir}/facts")

    def write_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as batch_df, cached(
            batch_df.select("cik").distinct()
        ) as affected:
            revenue_table.merge(batch_df)
            updates = latest_trailing_sum(revenue_table.of_companies(affected))
            warehouse.trailing_revenue.upsert(updates, in_place_of=affected)

    run_stream(
        stage_facts(raw_facts).filter(is_revenue()),
        f"{state_dir}/stream",
        write_batch,
        every=every,
    )
