"""Readers for fetched JSON documents, stored either in tables or as individual files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.functions.casts import compact_date
from quarterbook.operators.execution import materialize, repartition_small_scan
from quarterbook.sources.files import Folder
from quarterbook.sources.inputs import (
    FACT_DOCUMENTS,
    SUBMISSION_DOCUMENTS,
    TICKER_DIRECTORY,
    run_dates,
)
from quarterbook.sources.landing import DAY_GLOB, FACTS, SUBMISSIONS

_PATH_DATE_PATTERN = r"/(\d{8})/(?:[a-z]+/)?[^/]+\z"


@dataclass(frozen=True)
class Documents:
    """The three document types read during ingestion. Each row has a ``fetch_id`` and a ``body``.

    ``facts`` and ``submissions`` also have the requested ``cik`` and the ``run_date``.
    """

    directory: DataFrame
    facts: DataFrame
    submissions: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> Documents:
        """Read the document tables in ``data_dir``."""
        return cls(
            TICKER_DIRECTORY.read(spark, data_dir),
            read_fact_documents(spark, data_dir),
            read_submission_documents(spark, data_dir),
        )

    @classmethod
    def from_files(
        cls, spark: SparkSession, location: str, days: Sequence[date] | None = None
    ) -> Documents:
        """Read all ticker directory files and the company documents for ``days``, laid out as::

        YYYYMMDD/tickers.json
        YYYYMMDD/companyfacts/CIK<number>.json
        YYYYMMDD/submissions/CIK<number>.json
        """
        folder = Folder(spark, location)
        path = F.col("_metadata.file_path")
        path_date = F.regexp_extract(path, _PATH_DATE_PATTERN, 1)

        day_globs = (
            [DAY_GLOB] if days is None else [f"{day:%Y%m%d}" for day in set(days)]
        )

        def read_files(patterns: list[str], filename_glob: str) -> DataFrame:
            uris = [
                folder.uri(match)
                for pattern in patterns
                for match in folder.find(pattern)
            ]
            return spark.read.text(uris, wholetext=True, pathGlobFilter=filename_glob)

        def read_company_documents(doc_type: str) -> DataFrame:
            return read_files(
                [f"{day}/{doc_type}" for day in day_globs], "CIK*.json"
            ).select(
                F.xxhash64(path).alias("fetch_id"),
                F.regexp_extract(path, r"CIK([^/]*)\.json\z", 1).alias("cik"),
                compact_date(path_date).alias("run_date"),
                F.col("value").alias("body"),
            )

        directory = read_files([f"{DAY_GLOB}/tickers.json"], "*").select(
            path_date.cast("bigint").alias("fetch_id"), F.col("value").alias("body")
        )
        return cls(
            directory,
            read_company_documents(FACTS),
            read_company_documents(SUBMISSIONS),
        )

    def run_dates(self) -> list[date]:
        """Return the dates on which facts or submissions documents were fetched, oldest first."""
        return run_dates(
            self.facts.select("run_date").union(self.submissions.select("run_date"))
        )

    def as_first_fetched(self) -> Documents:
        """Deduplicate the documents, keeping the first fetch per company and run date."""

        def keep_first(df: DataFrame) -> DataFrame:
            first_fetches = df.groupBy("cik", "run_date").agg(
                F.min("fetch_id").alias("fetch_id")
            )
            # With their size known, Spark can broadcast the IDs and avoid shuffling the documents.
            ids = materialize(first_fetches.select("fetch_id"), "first-fetches")
            return df.join(ids, "fetch_id", "left_semi")

        return replace(
            self, facts=keep_first(self.facts), submissions=keep_first(self.submissions)
        )


def fingerprints_by_day(spark: SparkSession, location: str) -> dict[date, str]:
    """Fingerprint each day's documents by path, size and modification time to detect changes."""
    folder = Folder(spark, location)
    uris = [folder.uri(day) for day in folder.find(DAY_GLOB)]
    files = spark.read.load(
        uris, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    fingerprint = F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    day = compact_date(F.regexp_extract("path", _PATH_DATE_PATTERN, 1))
    return dict(
        files.groupBy(day.alias("day"))
        .agg(fingerprint.alias("stamp"))
        .dropna()
        .collect()
    )


def read_fact_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the facts documents, repartitioned across all cores because parsing dominates I/O."""
    return repartition_small_scan(FACT_DOCUMENTS.read(spark, data_dir), "fetch_id")


def read_submission_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the submissions documents, repartitioned across all cores to parallelize parsing."""
    return repartition_small_scan(
        SUBMISSION_DOCUMENTS.read(spark, data_dir), "fetch_id"
    )
