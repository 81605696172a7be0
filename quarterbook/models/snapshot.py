"""Company snapshot, stored as a type 2 slowly changing dimension (SCD2).

A company gets a new version whenever a snapshot detects a newer filing. Each version is valid
from that filing date (inclusive) to the start of the next version (exclusive).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterbook.functions.ranking import latest, ranking, smallest
from quarterbook.models.facts import FACT_KEY
from quarterbook.models.filings import latest_filing_dates
from quarterbook.operators.best_row import deduplicate_by_rank
from quarterbook.operators.joins import as_of_join
from quarterbook.sources.table import Progress, Table

VERSION_COLUMNS = ("cik", "valid_from", "valid_to", "company_name", "version_id")


class CompanySnapshot:
    """Company history table stored at ``location``.

    Open versions are in a separate partition, so a snapshot never rereads closed versions.
    Closing a version and opening its successor are committed atomically.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.storage = Table(spark, location, partition_by=("is_open",))

    def read(self) -> DataFrame:
        """Return all versions; ``valid_to`` is null for each company's open version."""
        return self.storage.read().select(*VERSION_COLUMNS)

    def take(self, submissions: DataFrame, progress: Progress | None = None) -> None:
        """Open a version for each company that is new or has filed after its open version began.

        Rows processed by an earlier snapshot have no effect, so only the latest run's staged
        submissions are needed.
        """
        candidates = _latest_filing(submissions, "cik").withColumn(
            "is_stored", F.lit(False)
        )
        if self.storage.exists():
            open_versions = (
                self.storage.read()
                .filter("is_open")
                .withColumn("is_stored", F.lit(True))
            )
            candidates = candidates.unionByName(
                open_versions.select(*candidates.columns)
            )
        versions = _build_versions(candidates, seen_order=~F.col("is_stored"))
        versions = versions.withColumn("is_open", F.isnull("valid_to"))
        self.storage.replace(versions, partitions=[True], progress=progress)

    def rebuild(self, submissions: DataFrame, progress: Progress | None = None) -> None:
        """Rebuild the history as if a snapshot had been taken after each run in ``submissions``."""
        versions = history_from_loads(submissions).withColumn(
            "is_open", F.isnull("valid_to")
        )
        self.storage.replace(versions, partitions=[True, False], progress=progress)


def history_from_loads(submissions: DataFrame) -> DataFrame:
    """Compute, in a single pass, the versions that one snapshot per run would produce."""
    return _build_versions(
        _latest_filing(submissions, "cik", "run_date"), F.col("run_date")
    )


def with_company_version(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Join each fact to its company's name as of the filing date."""
    return as_of_join(
        facts.select(*FACT_KEY, "value", "filed"),
        history.select("cik", "company_name", "valid_from"),
        keys=["cik"],
        day="filed",
        since="valid_from",
    )


def _latest_filing(submissions: DataFrame, *keys: str) -> DataFrame:
    filings = latest_filing_dates(
        submissions.filter(F.isnotnull("filed")), "company_name"
    )
    candidates = filings.withColumn("seen_on", F.col("run_date"))
    rank = ranking(latest("filed"), latest("seen_on"), smallest("company_name"))
    return deduplicate_by_rank(candidates, keys, rank).select(
        *keys, F.col("filed").alias("valid_from"), "company_name"
    )


def _build_versions(candidates: DataFrame, seen_order: Column) -> DataFrame:
    """Keep candidates that start after all preceding ones, ending each where the next starts."""
    window = Window.partitionBy("cik").orderBy(seen_order)
    previous_max = F.max("valid_from").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        candidates.withColumn(
            "is_later", F.coalesce(F.col("valid_from") > previous_max, F.lit(True))
        )
        .filter("is_later")
        .withColumn("valid_to", F.lead("valid_from").over(window))
        .withColumn("version_id", F.concat_ws("@", "cik", "valid_from"))
        .select(*VERSION_COLUMNS)
    )
