"""The company and concept dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterbook.concepts import CONCEPT_LABELS
from quarterbook.functions.ranking import latest, ranking, smallest
from quarterbook.operators.joins import lookup
from quarterbook.sources.table import Progress, Table

_COMPANY_ATTRIBUTES = ("company_name", "ticker")


class CompanyTable:
    """The stored company dimension at ``location``.

    Each name and ticker is stored with the dates used to rank it, so a new run can be merged
    without rereading earlier runs.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.storage = Table(spark, location)

    def read(self) -> DataFrame:
        """Return the rows of :func:`company_dimension` over all ingested submissions."""
        return _drop_ranking_dates(self.storage.read())

    def rebuild(self, submissions: DataFrame, progress: Progress | None = None) -> None:
        """Overwrite the table with the companies in the staged ``submissions``."""
        self.storage.overwrite(
            _select_best_candidates(_attribute_candidates(submissions)), progress
        )

    def merge(self, submissions: DataFrame, progress: Progress | None = None) -> None:
        """Upsert companies from staged submissions. This operation is idempotent."""
        candidates = _attribute_candidates(submissions)
        stored = self.storage.read_or_empty(candidates.schema)
        self.storage.overwrite(
            _select_best_candidates(candidates.union(stored)), progress
        )


def company_dimension(submissions: DataFrame) -> DataFrame:
    """Return one row per company in the staged submissions, with its latest name and ticker."""
    return _drop_ranking_dates(
        _select_best_candidates(_attribute_candidates(submissions))
    )


def latest_non_null(column: str) -> Column:
    """Aggregate to the latest non-null value of ``column``, by filing date and then run date."""
    return F.min(_ranked_value(column))[column].alias(column)


def concept_label(concept_col: str = "concept") -> Column:
    """Return a concept's display label, falling back to the concept name."""
    labels = F.create_map(
        *[F.lit(text) for pair in CONCEPT_LABELS.items() for text in pair]
    )
    return F.coalesce(labels[F.col(concept_col)], concept_col)


def concept_dimension(facts: DataFrame) -> DataFrame:
    """Return one row per distinct concept in ``facts``, with its display label."""
    return (
        facts.select("concept").distinct().withColumn("concept_label", concept_label())
    )


def name_history(submissions: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of company names from all loads, versioned by run date.

    Each run writes a company's current name to all of its rows, so names are first deduplicated
    to one per company and run. Reverting to an earlier name starts a new version.
    """
    by_run = Window.partitionBy("cik").orderBy("run_date")
    return (
        submissions.filter(F.col("company_name") != "")
        .groupBy("cik", "run_date")
        .agg(F.min("company_name").alias("company_name"))
        .withColumn("name_before", F.lag("company_name").over(by_run))
        .filter(~F.col("company_name").eqNullSafe(F.col("name_before")))
        .select(
            "cik",
            F.row_number().over(by_run).alias("version"),
            "company_name",
            F.col("run_date").alias("valid_from"),
            F.lead("run_date").over(by_run).alias("valid_to"),
        )
    )


def ticker_intervals(submissions: DataFrame) -> DataFrame:
    """Return the first and last run dates and the status of each ticker and company pair.

    The ``status`` is 'passed_on' if another company has used the ticker since, 'replaced' if the
    company has since appeared only under other tickers, and otherwise 'current'. Ticker is a safe
    join key only for 'current' rows.
    """
    intervals = (
        submissions.filter(F.col("ticker") != "")
        .groupBy("ticker", "cik")
        .agg(
            F.min("run_date").alias("first_seen"), F.max("run_date").alias("last_seen")
        )
    )
    enriched = intervals
    for key in ("ticker", "cik"):
        last_seen_df = intervals.groupBy(key).agg(
            F.max("last_seen").alias(f"{key}_last_seen")
        )
        enriched = lookup(enriched, last_seen_df, [key])
    status = (
        F.when(F.col("last_seen") < F.col("ticker_last_seen"), "passed_on")
        .when(F.col("last_seen") < F.col("cik_last_seen"), "replaced")
        .otherwise("current")
    )
    return enriched.select(*intervals.columns, status.alias("status"))


def _ranked_value(column: str) -> Column:
    """Combine ``column`` with its ranking dates, or return null if the value is null."""
    rank = ranking(latest("filed"), latest("run_date"), smallest(column))
    return F.when(F.isnotnull(column), rank)


def _attribute_candidates(submissions: DataFrame) -> DataFrame:
    return submissions.select(
        "cik", *[_ranked_value(name).alias(name) for name in _COMPANY_ATTRIBUTES]
    )


def _select_best_candidates(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy("cik").agg(
        *[F.min(name).alias(name) for name in _COMPANY_ATTRIBUTES]
    )


def _drop_ranking_dates(ranked: DataFrame) -> DataFrame:
    return ranked.select("cik", *[f"{name}.{name}" for name in _COMPANY_ATTRIBUTES])
