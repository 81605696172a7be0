"""Named queries that build the models from the raw tables in a data directory.

Queries that persist a table write it to a new directory under ``spark.checkpoint.dir`` and return
the stored data. Incremental queries replay the raw tables one run at a time.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.concepts import REVENUES
from quarterbook.models import replay
from quarterbook.models.compaction import compact
from quarterbook.models.dimensions import (
    company_dimension,
    concept_dimension,
    name_history,
    ticker_intervals,
)
from quarterbook.models.fact_history import changes_by_run, known_on, find_restatements
from quarterbook.models.facts import FACT_COLUMNS, normalize, quarterly_facts
from quarterbook.models.filings import deduplicate_filings, link_amendments
from quarterbook.models.fiscal_calendar import with_fiscal_period, year_end_months
from quarterbook.models.snapshot import history_from_loads, with_company_version
from quarterbook.models.staging import stage_facts, stage_submissions
from quarterbook.sources.inputs import RAW_FACTS, RAW_SUBMISSIONS

RECENT_SINCE = date(2020, 1, 1)
LOOKUP_CIK = "0009000001"
YEAR_ENDS = (date(2021, 12, 31), date(2022, 12, 31), date(2023, 12, 31))


def stg_companyfacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw facts cast to their staging types."""
    return stage_facts(RAW_FACTS.read(spark, data_dir))


def stg_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw submissions cast to their staging types."""
    return stage_submissions(RAW_SUBMISSIONS.read(spark, data_dir))


def facts_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the preferred observation per company, concept and period."""
    return normalize(stg_companyfacts(spark, data_dir))


def fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table as a view, so report filters are pushed down to the raw scan."""
    return quarterly_facts(stg_companyfacts(spark, data_dir))


def dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company with its latest name and ticker."""
    return company_dimension(stg_submissions(spark, data_dir))


def dim_concept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each concept with its display label."""
    return concept_dimension(RAW_FACTS.read(spark, data_dir))


def filings_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per company and filing, with the first and last runs that listed it."""
    return deduplicate_filings(stg_submissions(spark, data_dir))


def amendment_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each amendment to its original report."""
    return link_amendments(filings_deduplicated(spark, data_dir))


def company_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's names with the range of runs in which each was valid."""
    return name_history(RAW_SUBMISSIONS.read(spark, data_dir))


def ticker_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker assignment with its validity interval and whether it is current."""
    return ticker_intervals(stg_submissions(spark, data_dir))


def company_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored company history after one snapshot per run."""
    return replay.replay_snapshots(stg_submissions(spark, data_dir)).read()


def facts_with_company_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fact to the company version that was valid on its filing date."""
    history = history_from_loads(stg_submissions(spark, data_dir))
    return with_company_version(fact_rows(spark, data_dir), history)


def facts_by_fiscal_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the fiscal year and quarter of each fact's own period, not those of its filing."""
    year_ends = year_end_months(stg_submissions(spark, data_dir))
    return with_fiscal_period(fact_rows(spark, data_dir), year_ends)


def facts_as_of(
    spark: SparkSession, data_dir: str, days: tuple[date, ...] = YEAR_ENDS
) -> DataFrame:
    """Return a point-in-time view of the fact table for each date in ``days``."""
    return known_on(stg_companyfacts(spark, data_dir), days)


def fact_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's change feed: each run's inserts, updates and deletes."""
    return changes_by_run(stg_companyfacts(spark, data_dir))


def restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every restatement of a previously reported value by a later filing."""
    return find_restatements(stg_companyfacts(spark, data_dir))


def fact_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full build and return the stored, partitioned and clustered fact table."""
    return (
        replay.replay_full_build(stg_companyfacts(spark, data_dir))
        .read()
        .select(*FACT_COLUMNS)
    )


def fact_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after append-only builds, with the build date of each row."""
    table = replay.replay_appends(stg_companyfacts(spark, data_dir))
    return table.read().withColumnRenamed("loaded_on", "built_on")


def fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after one upsert per run, with the run that loaded each row."""
    return replay.replay_merges(stg_companyfacts(spark, data_dir)).read()


def fact_backfill(
    spark: SparkSession,
    data_dir: str,
    first_period: date = date(2022, 4, 1),
    last_period: date = date(2023, 9, 30),
) -> DataFrame:
    """Build the fact table from the first run, then backfill a period range from all runs."""
    staged = stg_companyfacts(spark, data_dir)
    table = replay.replay_first_run(staged)
    table.backfill(staged, first_period, last_period)
    in_range = F.col("period_end_date").between(first_period, last_period)
    return table.read().select(
        *FACT_COLUMNS, F.coalesce(in_range, F.lit(False)).alias("rebuilt")
    )


def fact_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly row and file counts before and after compacting the append-only fact table."""
    return compact(replay.replay_appends(stg_companyfacts(spark, data_dir)))


def fact_row_counts(
    spark: SparkSession, data_dir: str, first_period: date = RECENT_SINCE
) -> DataFrame:
    """Count all stored facts, and those from ``first_period`` onward using partition pruning."""
    return replay.replay_full_build(stg_companyfacts(spark, data_dir)).row_counts(
        first_period
    )


def fact_point_lookup(
    spark: SparkSession,
    data_dir: str,
    cik: str = LOOKUP_CIK,
    concept: str = REVENUES,
    first_period: date = RECENT_SINCE,
) -> DataFrame:
    """Look up recent values for one company and concept in the stored fact table."""
    table = replay.replay_full_build(stg_companyfacts(spark, data_dir))
    return table.lookup(cik, concept, first_period)
