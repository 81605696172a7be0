"""Named queries that replay the tables in a data directory through a streaming job.

The input is replayed in three batches. The job is restarted for each one and resumes from its
checkpoint. Each query returns the job's final output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterbook.models.facts import FACT_COLUMNS
from quarterbook.plans.warehouse import USAGE_WINDOWS, Warehouse
from quarterbook.sources.inputs import (
    FACT_DOCUMENTS,
    FACT_FIELDS,
    QUERY_LOG,
    RAW_FACTS,
    RAW_SUBMISSIONS,
)
from quarterbook.sources.landing import FACTS, extract_run_day
from quarterbook.streaming import facts, filings, intake, usage
from quarterbook.streaming.replay import replay, replay_landing


def stream_raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw facts table from a stream of landed fact files."""
    warehouse = Warehouse.scratch(spark)
    for lines in replay_landing(spark, data_dir, FACTS):
        intake.load_lines(lines, FACTS, warehouse)
    return warehouse.raw_rows(FACTS).select(
        extract_run_day("path").alias("run_day"), *FACT_FIELDS
    )


def stream_document_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract deduplicated observations from a stream of facts documents."""
    warehouse = Warehouse.scratch(spark)
    for documents in replay(FACT_DOCUMENTS.read(spark, data_dir), order="fetch_id"):
        intake.collect_observations(documents, warehouse)
    return warehouse.read(intake.OBSERVATIONS)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute staging test results per run from a stream of raw facts."""
    warehouse = Warehouse.scratch(spark)
    for raw_facts in replay(RAW_FACTS.read(spark, data_dir)):
        intake.monitor_quality(raw_facts, warehouse)
    return warehouse.read(intake.RUN_VERDICTS)


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of raw facts into the fact table."""
    warehouse = Warehouse.scratch(spark)
    for raw_facts in replay(RAW_FACTS.read(spark, data_dir)):
        facts.merge_facts(raw_facts, warehouse)
    return warehouse.facts.read().select(*FACT_COLUMNS)


def stream_ttm_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's latest trailing revenue from a stream of raw facts."""
    warehouse = Warehouse.scratch(spark)
    for raw_facts in replay(RAW_FACTS.read(spark, data_dir)):
        facts.track_trailing_revenue(raw_facts, warehouse)
    return warehouse.read(facts.TRAILING_REVENUE)


def stream_company_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each company's latest name and filing activity from a stream of submissions."""
    warehouse = Warehouse.scratch(spark)
    for submissions in replay(RAW_SUBMISSIONS.read(spark, data_dir)):
        filings.profile_companies(submissions, warehouse)
    return warehouse.read(filings.COMPANY_PROFILES)


def stream_new_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each filing once, even though every run lists it again."""
    warehouse = Warehouse.scratch(spark)
    for submissions in replay(RAW_SUBMISSIONS.read(spark, data_dir)):
        filings.announce_filings(submissions, warehouse)
    return warehouse.read(filings.NEW_FILINGS)


def stream_fact_filing_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the fact and submission streams to find filings that have arrived on both."""
    warehouse = Warehouse.scratch(spark)
    raw_facts = RAW_FACTS.read(spark, data_dir).select("cik", "accn", "run_date")
    submissions = RAW_SUBMISSIONS.read(spark, data_dir).select(
        "cik", "accession_no", "run_date"
    )
    for streams in zip(replay(raw_facts), replay(submissions), strict=True):
        filings.match_filings(*streams, warehouse)
    return warehouse.read(filings.COMPLETE_FILINGS)


def stream_usage_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage per user over sliding seven-day windows from an out-of-order query log."""
    warehouse = Warehouse.scratch(spark)
    for query_log in replay(QUERY_LOG.read(spark, data_dir), order="job_id"):
        usage.track_usage(query_log, warehouse)
    return warehouse.read(USAGE_WINDOWS).drop("window_month")
