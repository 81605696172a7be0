"""Deduplicate repeatedly loaded submissions into filings and link amendments to originals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.functions.ranking import latest, ranking, smallest
from quarterbook.operators.best_row import deduplicate_by_rank
from quarterbook.operators.joins import as_of_join

FILING_KEY = ("cik", "accession_no")
AMENDMENT_SUFFIX = "/A"


def deduplicate_filings(submissions: DataFrame) -> DataFrame:
    """Return the latest row per company and filing, with first and last run dates and row count.

    A joint filing keeps one row for each of its companies.
    """
    rank = ranking(
        latest("last_seen"), latest("filed"), smallest("form"), latest("report_period")
    )
    valid_df = submissions.filter(F.isnotnull("accession_no"))
    return deduplicate_by_rank(
        valid_df.withColumn("last_seen", F.col("run_date")),
        FILING_KEY,
        rank,
        F.min("run_date").alias("first_seen"),
        F.count("*").alias("copies"),
    ).select(
        *FILING_KEY,
        "form",
        "filed",
        "report_period",
        "first_seen",
        "last_seen",
        "copies",
    )


def latest_filing_dates(submissions: DataFrame, *attributes: str) -> DataFrame:
    """Return the latest ``filed`` per company, run and ``attributes``, including null keys.

    Deduplicating by rank sorts each task's entire input, while a max date needs only one entry per
    group. Ranking these pre-aggregated rows keeps that sort small regardless of file layout.
    """
    return submissions.groupBy("cik", "run_date", *attributes).agg(
        F.max("filed").alias("filed")
    )


def link_amendments(filings: DataFrame) -> DataFrame:
    """Link each amendment to the latest earlier filing of its company, base form and period."""
    join_keys = ["cik", "base_form", "report_period"]
    base_form = F.left("form", F.length("form") - len(AMENDMENT_SUFFIX))
    amendments = filings.filter(F.col("form").endswith(AMENDMENT_SUFFIX)).select(
        *FILING_KEY, "form", "filed", "report_period", base_form.alias("base_form")
    )
    originals = (
        filings.withColumnsRenamed({"form": "base_form", "filed": "original_filed"})
        .groupBy(*join_keys, "original_filed")
        .agg(F.max("accession_no").alias("original_accession_no"))
    )
    return as_of_join(
        amendments, originals, join_keys, day="filed", since="original_filed"
    ).select(
        *FILING_KEY,
        "form",
        "filed",
        "original_accession_no",
        F.datediff("filed", "original_filed").alias("days_after"),
    )
