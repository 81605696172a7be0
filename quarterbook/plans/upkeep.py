"""Raw table maintenance: roll back a bad run or remove duplicates that no model needs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quarterbook.models import names
from quarterbook.models.dimensions import concept_dimension
from quarterbook.models.staging import stage_facts, stage_submissions
from quarterbook.operators.execution import run_concurrently
from quarterbook.operators.joins import lookup
from quarterbook.plans.warehouse import RAW_TABLES, Warehouse
from quarterbook.quality.quarantine import passing_rows
from quarterbook.sources.landing import DATASET_FIELDS, FACTS, SUBMISSIONS
from quarterbook.sources.table import ALL_PARTITIONS


class RecordLossError(RuntimeError):
    """Raised when deduplication would lose records. The table is left unchanged."""


def roll_back(warehouse: Warehouse, run_date: date, screen: bool = False) -> None:
    """Remove a run from an existing warehouse and recompute the models from the remaining runs.

    No raw files are rewritten, and only the facts from that run are recomputed. Every step is
    idempotent, so an interrupted job is safe to retry. Set ``screen`` if the models were built
    with it.
    """
    for dataset in RAW_TABLES:
        warehouse.raw(dataset).drop("run_date", run_date)
    facts = stage_facts(warehouse.raw_rows(FACTS))
    submissions = stage_submissions(warehouse.raw_rows(SUBMISSIONS))
    if screen:
        facts = passing_rows(facts, names.STAGED_FACTS)
        submissions = passing_rows(submissions, names.STAGED_SUBMISSIONS)
    run_concurrently(
        warehouse.spark,
        partial(warehouse.facts.recompute_run, run_date, facts),
        partial(warehouse.table(names.CONCEPTS).overwrite, concept_dimension(facts)),
        partial(warehouse.companies.rebuild, submissions),
        partial(warehouse.snapshot.rebuild, submissions),
    )


def drop_redundant_copies(warehouse: Warehouse) -> DataFrame:
    """Deduplicate raw records, keeping one copy each from their earliest and latest runs.

    Records are compared on their source fields, ignoring run metadata. The models depend only on
    when a record was first and last seen, so they are unaffected. Returns the row counts before
    and after per table, run and company.
    """
    steps = (
        partial(_deduplicate_raw_table, warehouse, dataset) for dataset in RAW_TABLES
    )
    return reduce(DataFrame.union, run_concurrently(warehouse.spark, *steps))


def _deduplicate_raw_table(warehouse: Warehouse, dataset: str) -> DataFrame:
    raw_df = warehouse.raw_rows(dataset)
    fields = DATASET_FIELDS[dataset]
    first, last = (agg_fn(F.struct("run_date", "path")) for agg_fn in (F.min, F.max))
    n_runs = F.when(first["run_date"].eqNullSafe(last["run_date"]), 1).otherwise(2)
    records = raw_df.groupBy(*fields).agg(
        F.slice(F.array(first, last), 1, n_runs).alias("runs")
    )

    def check_no_record_loss(written_df: DataFrame) -> None:
        if _count_and_checksum(written_df, fields) != _count_and_checksum(
            raw_df, fields
        ):
            raise RecordLossError(
                f"thinning {RAW_TABLES[dataset].name} would lose records"
            )

    deduplicated_df = records.select(*fields, F.inline("runs"))
    warehouse.raw(dataset).replace(
        deduplicated_df, ALL_PARTITIONS, audit=check_no_record_loss
    )

    def count_rows(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("run_date", "cik").agg(F.count("*").alias(alias))

    counts_after = count_rows(warehouse.raw_rows(dataset), "rows_after")
    counts = lookup(
        count_rows(raw_df, "rows_before"), counts_after, ["run_date", "cik"]
    ).fillna(0)
    return counts.select(F.lit(RAW_TABLES[dataset].name).alias("source_table"), "*")


def _count_and_checksum(df: DataFrame, fields: Sequence[str]) -> Row:
    """Return the count and checksum of the distinct records."""
    # xxhash64 skips nulls, so also hash a null indicator for each field.
    hashes = df.select(
        F.xxhash64(*fields, *map(F.isnull, fields)).alias("record")
    ).distinct()
    return hashes.agg(F.count("*"), F.bit_xor("record")).first()
