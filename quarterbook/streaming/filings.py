"""Streaming jobs over raw submissions: company profiles, new filings and completed filings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.concepts import ANNUAL_FORM
from quarterbook.functions.ranking import latest, ranking, smallest
from quarterbook.models.dimensions import latest_non_null
from quarterbook.models.filings import FILING_KEY
from quarterbook.models.staging import stage_submissions
from quarterbook.operators.best_row import deduplicate_by_rank
from quarterbook.operators.copies import without_nearby_copies
from quarterbook.operators.execution import cached
from quarterbook.operators.joins import broadcast_prefilter
from quarterbook.plans.warehouse import COMPANY_PROFILES, Warehouse
from quarterbook.sources.table import Table
from quarterbook.streaming.runner import MicroBatch, run_stream

NEW_FILINGS = "new_filings"
COMPLETE_FILINGS = "complete_filings"

MATCH_WINDOW_DAYS = 100


def profile_companies(
    raw_submissions: DataFrame, warehouse: Warehouse, every: str | None = None
) -> None:
    """Maintain a company dimension with each company's latest name and filing activity.

    Deduplication state is keyed by filing, and per-company state is only a few aggregates, so a
    company with millions of filings does not cause task skew.
    """
    submissions = stage_submissions(raw_submissions)
    distinct_filings = (
        submissions.filter(F.isnotnull("accession_no"))
        .select(*FILING_KEY)
        .transform(without_nearby_copies)
        .dropDuplicates()
        .withColumnRenamed("accession_no", "new_filing")
    )
    profiles = (
        submissions.unionByName(distinct_filings, allowMissingColumns=True)
        .groupBy("cik")
        .agg(
            latest_non_null("company_name"),
            F.count("new_filing").alias("n_filings"),
            F.max("filed").alias("last_filed"),
            F.max(F.when(F.col("form") == ANNUAL_FORM, F.col("filed"))).alias(
                "last_annual_filed"
            ),
        )
    )

    def write_batch(batch: MicroBatch) -> None:
        warehouse.profiles.upsert(batch.rows)

    checkpoint = warehouse.checkpoint(COMPANY_PROFILES)
    run_stream(profiles, checkpoint, write_batch, every=every, state_output="update")


def announce_filings(
    raw_submissions: DataFrame, warehouse: Warehouse, every: str | None = None
) -> None:
    """Append one row per company and filing, taken from the first run that lists it.

    The output table doubles as the deduplication state, so replaying a batch is idempotent.
    """
    target_table = warehouse.table(NEW_FILINGS)

    def write_batch(batch: MicroBatch) -> None:
        rank = ranking(smallest("first_seen"), smallest("form"), latest("filed"))
        with cached(
            deduplicate_by_rank(batch.rows, FILING_KEY, rank)
        ) as deduplicated_df:
            target_table.append(
                _exclude_existing_filings(target_table, deduplicated_df)
            )

    submissions = (
        stage_submissions(raw_submissions)
        .filter(F.isnotnull("accession_no"))
        .select(*FILING_KEY, F.col("run_date").alias("first_seen"), "form", "filed")
    )
    run_stream(submissions, warehouse.checkpoint(NEW_FILINGS), write_batch, every=every)


def match_filings(
    raw_facts: DataFrame,
    raw_submissions: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> None:
    """Mark a filing complete once its facts and submission arrive within 100 days of each other.

    Each stream must be ordered by ``run_date``; either may be ahead. This guarantees that the
    first batch to complete a filing also contains its earliest match.

    A stream-stream join would buffer 100 days of events, nearly all for filings that are already
    complete. Instead, only unmatched events are buffered, in a state table next to the checkpoint,
    and evicted once the other stream advances past their match window.
    """
    target_table = warehouse.table(COMPLETE_FILINGS)
    state_dir = warehouse.checkpoint(COMPLETE_FILINGS)
    pending = Table(warehouse.spark, f"{state_dir}/waiting")

    def write_batch(batch: MicroBatch) -> None:
        with (
            cached(
                batch.rows.union(pending.read_or_empty(batch.rows.schema)).distinct()
            ) as events,
            cached(
                _with_first_match_date(_exclude_existing_filings(target_table, events))
            ) as candidates,
        ):
            matched = candidates.filter(F.isnotnull("matched_on"))
            target_table.append(matched.select(*FILING_KEY, "matched_on").distinct())
            unmatched = candidates.filter(
                F.isnull("matched_on") & _is_within_match_window(batch.rows)
            )
            pending.overwrite(unmatched.select(*events.columns))

    def to_filing_events(df: DataFrame, side: str) -> DataFrame:
        return df.select(*FILING_KEY, "run_date", F.lit(side).alias("side")).dropna()

    fact_events = to_filing_events(
        raw_facts.withColumnRenamed("accn", "accession_no"), "figures"
    )
    submission_events = to_filing_events(raw_submissions, "listing")
    run_stream(
        fact_events.union(submission_events),
        f"{state_dir}/stream",
        write_batch,
        every=every,
    )


def _with_first_match_date(events: DataFrame) -> DataFrame:
    """Add the earliest run date whose trailing 100-day window contains both sides of the filing."""
    by_filing = Window.partitionBy(*FILING_KEY)
    match_window = by_filing.orderBy(F.unix_date("run_date")).rangeBetween(
        -MATCH_WINDOW_DAYS, 0
    )
    first_match = F.min(F.when(F.col("has_both"), F.col("run_date"))).over(by_filing)
    has_both = F.min("side").over(match_window) != F.max("side").over(match_window)
    return events.withColumn("has_both", has_both).withColumn("matched_on", first_match)


def _is_within_match_window(batch_df: DataFrame) -> Column:
    """Check whether a row can still match, given the other stream's latest run in ``batch_df``."""
    in_window = F.lit(True)
    for side, latest_run in batch_df.groupBy("side").agg(F.max("run_date")).collect():
        is_recent = F.datediff(F.lit(latest_run), "run_date") <= MATCH_WINDOW_DAYS
        in_window &= (F.col("side") == side) | is_recent
    return in_window


def _exclude_existing_filings(table: Table, filings: DataFrame) -> DataFrame:
    """Anti-join against ``table``, shuffling it only if the cached ``filings`` is very large."""
    if not table.exists():
        return filings
    existing = broadcast_prefilter(table.read(), filings.select(*FILING_KEY))
    return filings.join(existing, list(FILING_KEY), "left_anti")
