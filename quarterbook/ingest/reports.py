"""Validation and concept coverage reports for fetched documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.ingest.facts import (
    NO_SELECTION,
    concept_selection,
    validate_fact_documents,
)
from quarterbook.ingest.submissions import validate_submission_documents
from quarterbook.operators.execution import materialize
from quarterbook.operators.joins import lookup
from quarterbook.sources.landing import FACTS, SUBMISSIONS


def validate_documents(
    fact_documents: DataFrame, submission_documents: DataFrame
) -> DataFrame:
    """Return every document with its ``kind`` and first ``problem`` (null if valid)."""
    facts = validate_fact_documents(fact_documents).withColumn("kind", F.lit(FACTS))
    submissions = validate_submission_documents(submission_documents).withColumn(
        "kind", F.lit(SUBMISSIONS)
    )
    return facts.unionByName(submissions).select(
        "kind", "fetch_id", "cik", "run_date", "problem"
    )


def find_required_refetches(
    companies: DataFrame, validated_documents: DataFrame
) -> DataFrame:
    """Return each company and document kind whose latest fetch is missing or invalid.

    ``reason`` is that fetch's problem, or 'missing' if the document was never fetched.
    ``last_sound`` is the run date of the latest valid document.
    """
    fetches = validated_documents.groupBy("cik", "kind").agg(
        F.max_by("problem", F.struct("run_date", "fetch_id")).alias("problem"),
        F.max("run_date").alias("last_fetched"),
        F.max(F.when(F.isnull("problem"), F.col("run_date"))).alias("last_sound"),
    )
    kinds = F.explode(F.lit([FACTS, SUBMISSIONS]))
    expected_documents = companies.select("cik").distinct().withColumn("kind", kinds)
    reason = F.when(F.isnull("last_fetched"), "missing").otherwise(F.col("problem"))
    return (
        lookup(expected_documents, fetches, ["cik", "kind"])
        .select("cik", "kind", reason.alias("reason"), "last_fetched", "last_sound")
        .filter(F.isnotnull("reason"))
    )


def coverage_by_concept(fact_documents: DataFrame) -> DataFrame:
    """Count the companies that report each concept, and those for which it is ingested.

    A concept that is widely reported but rarely selected is a candidate for the target list.
    Each company is represented by its latest document with at least one concept.
    """
    latest_selection = F.max_by(
        F.struct("offers", "selected"), F.struct("run_date", "fetch_id")
    )
    companies = materialize(
        concept_selection(fact_documents)
        .filter(F.col("mode") != NO_SELECTION)
        .groupBy("cik")
        .agg(latest_selection.alias("newest"))
        .select("cik", "newest.*"),
        "company-concepts",
    )
    is_selected = F.array_contains("selected", F.col("concept"))
    return (
        companies.select("selected", F.inline("offers"))
        .groupBy("concept")
        .agg(
            F.count("*").alias("n_companies"),
            F.count_if(is_selected).alias("n_selected"),
            F.sum("n_observations").alias("n_observations"),
        )
        .withColumn("company_share", F.col("n_companies") / companies.count())
    )
