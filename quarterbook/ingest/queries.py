"""Named queries on fetched documents and landing files. Each takes a session and a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.ingest.facts import (
    concept_selection,
    extract_concepts,
    extract_reported_facts,
)
from quarterbook.ingest.reports import (
    coverage_by_concept,
    validate_documents,
    find_required_refetches,
)
from quarterbook.ingest.schema_inference import infer_fields
from quarterbook.ingest.submissions import FILING_ARRAYS, explode_filings
from quarterbook.ingest.tickers import ticker_map, watched_companies
from quarterbook.operators.execution import repartition_small_scan
from quarterbook.sources.documents import read_fact_documents, read_submission_documents
from quarterbook.sources.inputs import LANDED_LINES, TICKER_DIRECTORY, WATCHLISTS


def ticker_cik_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each ticker to its current CIK."""
    return ticker_map(TICKER_DIRECTORY.read(spark, data_dir))


def select_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watchlist companies to ingest."""
    return watched_companies(
        WATCHLISTS.read(spark, data_dir), TICKER_DIRECTORY.read(spark, data_dir)
    )


def flatten_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten submissions documents into one row per filing."""
    filings = explode_filings(read_submission_documents(spark, data_dir))
    return filings.select(
        "fetch_id", "position", "cik", "company_name", *FILING_ARRAYS.values()
    )


def flatten_companyfacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten facts documents into one row per observation of the selected concepts."""
    id_cols = ("fetch_id", "concept", "unit", "position")
    return extract_reported_facts(read_fact_documents(spark, data_dir)).select(
        *id_cols, "cik", "period_end_date", "val", "accn", "fy", "fp", "form", "filed"
    )


def available_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each facts document's concepts in document order, with unit and observation counts."""
    concepts = extract_concepts(read_fact_documents(spark, data_dir))
    return concepts.select(
        "fetch_id", "position", "cik", "concept", "n_units", "n_observations"
    )


def select_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the concepts to ingest from each facts document, with the selection mode."""
    return concept_selection(read_fact_documents(spark, data_dir)).select(
        "fetch_id", F.explode_outer("selected").alias("concept"), "cik", "mode"
    )


def concept_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how widely each concept is reported and selected, to evaluate the target list."""
    return coverage_by_concept(read_fact_documents(spark, data_dir))


def document_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unreadable, empty or malformed documents, whose companies need a refetch."""
    return _read_validated_documents(spark, data_dir).filter(F.isnotnull("problem"))


def refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List refetches for watchlist companies whose latest document is missing or invalid."""
    return find_required_refetches(
        select_companies(spark, data_dir), _read_validated_documents(spark, data_dir)
    )


def landing_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the fields and types of the landing files."""
    return infer_fields(
        repartition_small_scan(LANDED_LINES.read(spark, data_dir), "line_id")
    )


def _read_validated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_documents(
        read_fact_documents(spark, data_dir), read_submission_documents(spark, data_dir)
    )
