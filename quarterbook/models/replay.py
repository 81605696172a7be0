"""Replay historical loads to build tables as if a job had run after each one.

Each function takes staged rows and writes its table to a new directory under
``spark.checkpoint.dir``. Use this to evaluate a load strategy against real history before
adopting it in a warehouse.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.models.fact_table import FactTable
from quarterbook.models.snapshot import CompanySnapshot
from quarterbook.session import default_settings, scratch_folder
from quarterbook.sources.inputs import run_dates


def replay_full_build(staged: DataFrame) -> FactTable:
    """Return the fact table after one full build."""
    table = _new_fact_table(staged)
    with default_settings(staged.sparkSession):
        table.rebuild(staged)
    return table


def replay_first_run(staged: DataFrame) -> FactTable:
    """Return the fact table after a full build from the first run only."""
    return replay_full_build(staged.filter(F.col("run_date") == _run_dates(staged)[0]))


def replay_appends(staged: DataFrame) -> FactTable:
    """Return the fact table after one append-only build per run."""
    table = _new_fact_table(staged)
    with default_settings(staged.sparkSession):
        for run_date in _run_dates(staged):
            table.append_new_periods(
                staged.filter(F.col("run_date") == run_date), built_on=run_date
            )
    return table


def replay_merges(staged: DataFrame) -> FactTable:
    """Return the fact table after one merge per run."""
    table = _new_fact_table(staged)
    with default_settings(staged.sparkSession):
        for run_date in _run_dates(staged):
            table.merge(staged.filter(F.col("run_date") == run_date))
    return table


def replay_snapshots(submissions: DataFrame) -> CompanySnapshot:
    """Return the company history after one snapshot per run."""
    spark = submissions.sparkSession
    snapshot = CompanySnapshot(spark, scratch_folder(spark, "snapshot"))
    with default_settings(spark):
        for run_date in _run_dates(submissions):
            snapshot.take(submissions.filter(F.col("run_date") == run_date))
    return snapshot


def _new_fact_table(staged: DataFrame) -> FactTable:
    return FactTable(staged.sparkSession, scratch_folder(staged.sparkSession, "facts"))


def _run_dates(df: DataFrame) -> list[date]:
    """Return the run dates, or today for empty input so that an empty table is still created."""
    return run_dates(df) or [date.today()]
