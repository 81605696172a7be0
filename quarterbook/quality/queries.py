"""Named data quality queries. Each takes a Spark session and a data directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.analytics.queries import income_statement_wide
from quarterbook.models import replay
from quarterbook.models import queries as models
from quarterbook.models.staging import FACT_CASTS, SUBMISSION_CASTS
from quarterbook.quality import audits, plausibility, profiles
from quarterbook.quality.model_checks import check_all
from quarterbook.quality.quarantine import malformed_rows, malformed_values
from quarterbook.quality.validation import quick_sample, validate
from quarterbook.session import scratch_folder
from quarterbook.sources.inputs import (
    FACT_FIELDS,
    RAW_FACTS,
    RAW_SUBMISSIONS,
    SUBMISSION_FIELDS,
)
from quarterbook.sources.table import Table


def model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all model checks on the unfiltered models, without stopping on failure."""
    staged = models.stg_companyfacts(spark, data_dir), models.stg_submissions(
        spark, data_dir
    )
    return check_all(*staged).drop("model_rows")


def fact_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, store and validate the fact table, returning per-check and overall results."""
    return validate(
        replay.replay_full_build(models.stg_companyfacts(spark, data_dir))
    ).report


def validation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 1,000 fact rows for a quick validation."""
    return quick_sample(models.fact_rows(spark, data_dir))


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts whose company is missing from the company dimension."""
    return audits.find_orphan_facts(
        models.stg_companyfacts(spark, data_dir), models.dim_company(spark, data_dir)
    )


def staging_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed raw rows to quarantine tables and summarize their malformed values."""
    quarantines = {}
    for source, casts in ((RAW_FACTS, FACT_CASTS), (RAW_SUBMISSIONS, SUBMISSION_CASTS)):
        table = Table(spark, scratch_folder(spark, f"malformed-{source.name}"))
        table.overwrite(malformed_rows(source.read(spark, data_dir), casts))
        quarantines[source.name] = table.read()
    return malformed_values(quarantines)


def duplicate_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accession numbers duplicated within a run, with the cause of each."""
    return audits.find_duplicate_accessions(models.stg_submissions(spark, data_dir))


def raw_reload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each run's load was new to its raw table."""
    return _for_both_raw_tables(audits.reload_profile, spark, data_dir)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per raw column and run, compared with the previous run."""
    return _for_both_raw_tables(profiles.missing_cells, spark, data_dir)


def incremental_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the append-only fact table with a full rebuild to find missing or stale rows."""
    stored = replay.replay_appends(models.stg_companyfacts(spark, data_dir)).read()
    return audits.detect_drift(stored, models.fact_rows(spark, data_dir))


def facts_filings_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each filing that has or should have facts appears in both sources."""
    return audits.reconcile(
        models.stg_companyfacts(spark, data_dir),
        models.filings_deduplicated(spark, data_dir),
    )


def gross_profit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods where revenue minus cost of revenue differs from reported gross profit."""
    return plausibility.gross_profit_mismatches(income_statement_wide(spark, data_dir))


def value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values over 100 times the median magnitude for their company and concept."""
    return plausibility.oversized_values(models.fact_rows(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each company's quarterly series."""
    return plausibility.missing_quarters(models.fact_rows(spark, data_dir))


def contested_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts for which an equal-priority observation has a different value."""
    return plausibility.find_conflicting_ties(models.stg_companyfacts(spark, data_dir))


def ttm_distortions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which four-row trailing sums are valid TTM revenue, and why the others are not."""
    return plausibility.trailing_sum_faults(models.fact_rows(spark, data_dir))


def approx_filer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct companies and filings per year and overall from stored per-run sketches."""
    counts = profiles.FilerCounts(spark, scratch_folder(spark, "filer-counts"))
    counts.add_new_runs(models.stg_submissions(spark, data_dir))
    return counts.estimates()


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the raw USD values per run and concept."""
    return profiles.value_quantiles(models.stg_companyfacts(spark, data_dir))


def approx_heavy_filers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the companies that account for roughly 1% or more of the raw facts."""
    return profiles.find_heavy_hitters(RAW_FACTS.read(spark, data_dir))


def _for_both_raw_tables(
    profile: Callable[[DataFrame, tuple[str, ...]], DataFrame],
    spark: SparkSession,
    data_dir: str,
) -> DataFrame:
    facts, submissions = (
        profile(source.read(spark, data_dir), fields).select(
            F.lit(source.name).alias("source_table"), "*"
        )
        for source, fields in (
            (RAW_FACTS, FACT_FIELDS),
            (RAW_SUBMISSIONS, SUBMISSION_FIELDS),
        )
    )
    return facts.union(submissions)
