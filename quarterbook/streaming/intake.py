"""Streaming ingestion of landed lines and fetched documents, plus data quality monitoring.

Each job takes a streaming DataFrame and the warehouse that holds its tables and its checkpoint.
``every`` is the trigger interval passed to :func:`quarterbook.streaming.runner.run_stream`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.ingest.facts import extract_reported_facts
from quarterbook.models import names
from quarterbook.models.staging import stage_facts
from quarterbook.operators.copies import without_nearby_copies
from quarterbook.operators.execution import cached
from quarterbook.plans.warehouse import REJECTED_LINES, Warehouse
from quarterbook.quality.quarantine import failing_rows, fails_tests
from quarterbook.sources.inputs import FACT_FIELDS
from quarterbook.sources.landing import loaded_rows, parse_lines, rejected_lines
from quarterbook.streaming.runner import MicroBatch, run_stream

OBSERVATIONS = "observations"
RUN_VERDICTS = "run_verdicts"
STREAM_QUARANTINE = "quarantine_streamed_facts"


def load_lines(
    lines: DataFrame, dataset: str, warehouse: Warehouse, every: str | None = None
) -> None:
    """Append landed lines to their raw table, routing malformed ones to the rejected lines table.

    The tables track the write ID loaded for each file. The first batch with a new write ID
    replaces that file's rows, and later batches with the same ID append to them.
    """

    def write_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as batch_df:
            # Collects only one entry per run day.
            write_ids = dict(
                batch_df.groupBy("path").agg(F.max("landing")["id"]).collect()
            )
            latest_keys = [path + write_id for path, write_id in write_ids.items()]
            parsed_df = batch_df.filter(
                F.concat("path", "landing.id").isin(latest_keys)
            )
            for table, df in (
                (warehouse.raw(dataset), loaded_rows(parsed_df, dataset)),
                (warehouse.table(REJECTED_LINES), rejected_lines(parsed_df)),
            ):
                if batch.is_new_to(table):
                    progress = table.progress()
                    changed = [
                        path
                        for path, write_id in write_ids.items()
                        if progress.get(path) != write_id
                    ]
                    table.replace(df, changed, {**batch.progress, **write_ids})

    checkpoint = warehouse.checkpoint(f"load_{dataset}")
    run_stream(parse_lines(lines, dataset), checkpoint, write_batch, every=every)


def collect_observations(
    fact_documents: DataFrame, warehouse: Warehouse, every: str | None = None
) -> None:
    """Flatten facts documents and append their observations, deduplicated across all fetches.

    Each fetch repeats a company's full history, so deduplication state can never expire. The
    state is keyed by observation, which avoids skew from large companies.
    """
    fields = [name for name in FACT_FIELDS if name != "ticker"]
    # Adding 0.0 normalizes -0.0, since the state store compares keys byte by byte.
    facts = extract_reported_facts(fact_documents).withColumn("val", F.col("val") + 0.0)

    def write_batch(batch: MicroBatch) -> None:
        batch.append_once(warehouse.table(OBSERVATIONS), batch.rows)

    new_facts = without_nearby_copies(facts.select(*fields)).dropDuplicates()
    run_stream(
        new_facts,
        warehouse.checkpoint(OBSERVATIONS),
        write_batch,
        every=every,
        state_output="append",
    )


def monitor_quality(
    raw_facts: DataFrame, warehouse: Warehouse, every: str | None = None
) -> None:
    """Run the staging tests on incoming facts, quarantine failures and record pass/fail per run.

    Batch counts are added to the stored totals, so late-arriving rows count toward their own run.
    """
    results = warehouse.table(RUN_VERDICTS)
    quarantine = warehouse.table(STREAM_QUARANTINE)
    metrics = {
        "n_rows": F.count("*"),
        "null_periods": F.count_if(F.isnull("period_end_date")),
        "null_concepts": F.count_if(F.isnull("concept")),
        "null_values": F.count_if(F.isnull("value")),
        "failing_rows": F.count_if(fails_tests(names.STAGED_FACTS)),
    }

    def write_batch(batch: MicroBatch) -> None:
        batch.append_once(quarantine, failing_rows(batch.rows, names.STAGED_FACTS))
        if not batch.is_new_to(results):
            return
        counts = batch.rows.groupBy("run_date").agg(
            *[c.alias(n) for n, c in metrics.items()]
        )
        totals = (
            counts.union(results.read_or_empty(counts.schema).select(*counts.columns))
            .groupBy("run_date")
            .agg(*[F.sum(name).alias(name) for name in metrics])
        )
        results.overwrite(
            totals.withColumn("passed", F.col("failing_rows") == 0), batch.progress
        )

    run_stream(
        stage_facts(raw_facts),
        warehouse.checkpoint(RUN_VERDICTS),
        write_batch,
        every=every,
    )
