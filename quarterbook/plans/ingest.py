"""Ingest fetched documents for watchlist companies into dated landing files."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.ingest.facts import (
    NO_SELECTION,
    extract_dated_observations,
    extract_selected_facts,
)
from quarterbook.ingest.submissions import explode_filings
from quarterbook.ingest.tickers import watched_companies
from quarterbook.operators.execution import cached, run_concurrently, materialize
from quarterbook.sources.documents import Documents, fingerprints_by_day
from quarterbook.sources.landing import FACTS, SUBMISSIONS, write_to_landing
from quarterbook.sources.table import Table


def ingest(
    documents: Documents,
    watchlists: DataFrame,
    landing_dir: str,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Write facts and submissions for the ``watchlists`` tickers to the landing directory.

    ``days`` are the run dates to ingest, by default all dates with fetched documents. Each day
    overwrites only its own files, so reruns are idempotent. Returns a report with one row per day
    and ticker that has a document, also stored in the landing directory's ``report`` table.
    """
    spark = watchlists.sparkSession
    days = documents.run_dates() if days is None else sorted(set(days))
    fetches = _latest_fetches(
        documents, watched_companies(watchlists, documents.directory), days
    )

    report = _report_table(spark, landing_dir)
    extracted = extract_dated_observations(
        extract_selected_facts(fetches[FACTS]), keep_empty=True
    )
    # Cache so that each document is parsed only once for both the landing files and the report.
    with (
        cached(extracted.drop("position", "val", "fy")) as observations,
        cached(explode_filings(fetches[SUBMISSIONS], keep_empty=True)) as submissions,
    ):
        facts = observations.filter(F.isnotnull("period_end_date"))
        filings = submissions.filter(F.isnotnull("position"))
        run_concurrently(
            spark,
            lambda: write_to_landing(facts, landing_dir, FACTS, days),
            lambda: write_to_landing(filings, landing_dir, SUBMISSIONS, days),
        )
        report.replace(_build_report(observations, submissions), days)
    return report.read().filter(F.col("run_date").isin(days))


def ingest_files(
    source_dir: str,
    watchlists: DataFrame,
    landing_dir: str,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Run :func:`ingest` on a download directory, by default only for new or changed days."""
    spark = watchlists.sparkSession
    report = _report_table(spark, landing_dir)
    fingerprints = fingerprints_by_day(spark, source_dir)
    if days is None:
        ingested = report.progress()
        days = [
            day
            for day, current in fingerprints.items()
            if ingested.get(str(day)) != current
        ]
    df = ingest(
        Documents.from_files(spark, source_dir, days), watchlists, landing_dir, days
    )
    report.append(
        df.limit(0),
        {str(day): fingerprints[day] for day in days if day in fingerprints},
    )
    return df


def _report_table(spark: SparkSession, landing_dir: str) -> Table:
    return Table(spark, f"{landing_dir}/report", partition_by=("run_date",))


def _latest_fetches(
    documents: Documents, companies: DataFrame, days: list[date]
) -> dict[str, DataFrame]:
    """Return the latest document per dataset, company and day, with one row per ticker.

    The latest fetch IDs are selected and materialized first to give Spark accurate size statistics.
    Unless there are too many IDs, they are broadcast, which avoids shuffling the documents.
    """
    documents_by_dataset = {
        dataset: df.filter(F.col("run_date").isin(days)).withColumn(
            "dataset", F.lit(dataset)
        )
        for dataset, df in (
            (FACTS, documents.facts),
            (SUBMISSIONS, documents.submissions),
        )
    }
    latest_fetch_ids = materialize(
        reduce(DataFrame.unionByName, documents_by_dataset.values())
        .groupBy("dataset", "cik", "run_date")
        .agg(F.max("fetch_id").alias("fetch_id"))
        .join(companies, "cik")
        .select("dataset", "fetch_id", "ticker"),
        "chosen-fetches",
    )
    return {
        dataset: df.join(latest_fetch_ids, ["dataset", "fetch_id"]).drop("dataset")
        for dataset, df in documents_by_dataset.items()
    }


def _build_report(observations: DataFrame, submissions: DataFrame) -> DataFrame:
    group_keys = ("run_date", "ticker", "cik")
    return (
        observations.select(
            *group_keys, F.col("period_end_date").alias("period"), "mode"
        )
        .unionByName(
            submissions.select(*group_keys, "position"), allowMissingColumns=True
        )
        .groupBy(*group_keys, "mode")
        .agg(
            F.count("position").alias("submission_rows"),
            F.count("period").alias("fact_rows"),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("submission_rows").alias("submission_rows"),
            F.sum("fact_rows").alias("fact_rows"),
            F.coalesce(F.max("mode"), F.lit(NO_SELECTION)).alias("mode"),
        )
    )
