"""Fact history: point-in-time snapshots, per-run change logs and restatements."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.functions.ranking import ranking, smallest
from quarterbook.models.facts import FACT_KEY, is_quarterly, preference_rank
from quarterbook.operators.best_row import deduplicate_by_rank


def known_on(staged: DataFrame, as_of_dates: Sequence[date]) -> DataFrame:
    """Return point-in-time facts for each of ``as_of_dates``, excluding later restatements.

    Backtests need this view to avoid the look-ahead bias of the current table.
    All dates share one scan and one shuffle.
    """

    def best_as_of(as_of_date: date) -> Column:
        best = F.min(F.when(F.col("filed") <= as_of_date, F.col("rank")))
        return F.struct(F.lit(as_of_date).alias("as_of"), best.alias("best"))

    return (
        staged.filter(F.col("filed") <= max(as_of_dates))
        .withColumn("rank", preference_rank())
        .groupBy(*FACT_KEY)
        .agg(F.array(*map(best_as_of, sorted(set(as_of_dates)))).alias("views"))
        .select(*FACT_KEY, F.inline("views"))
        .filter(is_quarterly("best.fp", "best.form"))
        .select(
            "as_of", *FACT_KEY, "best.unit", "best.value", "best.accn", "best.filed"
        )
    )


def changes_by_run(staged: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that each run causes in the fact table.

    An update is a change of value, unit or filing. To avoid rebuilding the table for each run,
    this takes a running minimum over each key's best rank per run, at most one row per day.
    """
    by_run = Window.partitionBy(*FACT_KEY).orderBy("run_date")
    fact = F.when(
        is_quarterly("winner.fp", "winner.form"),
        F.struct("winner.value", "winner.unit", "winner.accn"),
    )
    change = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    return (
        staged.groupBy(*FACT_KEY, "run_date")
        .agg(F.min(preference_rank()).alias("best"))
        .withColumn("winner", F.min("best").over(by_run))
        .select(*FACT_KEY, "run_date", fact.alias("new"))
        .withColumn("old", F.lag("new").over(by_run))
        .filter(~F.col("new").eqNullSafe(F.col("old")))
        .select(
            "run_date",
            *FACT_KEY,
            change.alias("change"),
            F.col("old.value").alias("old_value"),
            F.col("new.value").alias("new_value"),
            F.col("new.unit").alias("new_unit"),
            F.col("new.accn").alias("new_accn"),
        )
    )


def find_restatements(staged: DataFrame) -> DataFrame:
    """Return the reports that changed a fact's previously reported value.

    Values are compared within the same unit. Rows are deduplicated to one per filing date before
    the window is applied, so the number of calendar days bounds each window partition.
    """
    series_key = ("cik", "concept", "unit", "period_end_date")
    valid_df = staged.dropna(
        subset=["concept", "unit", "period_end_date", "filed", "value"]
    )
    reports = deduplicate_by_rank(
        valid_df, (*series_key, "filed"), ranking(smallest("accn"), smallest("value"))
    )
    by_filing = Window.partitionBy(*series_key).orderBy("filed")
    value = F.col("value")
    previous = F.col("previous_value")
    return (
        reports.withColumn("previous_value", F.lag("value").over(by_filing))
        .withColumn("previous_filed", F.lag("filed").over(by_filing))
        .filter(value != previous)
        .withColumn("change_ratio", F.try_divide(value - previous, F.abs(previous)))
    )
