"""Daily incremental refresh of an existing warehouse.

Each landing file goes through two stages, load and merge. A stage marks the file as processed in
the same commit as its last table write, so an interrupted refresh resumes from the stored progress.
A stage reads the raw rows of other files only when the current file has been rewritten.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.models import names
from quarterbook.models.dimensions import concept_dimension
from quarterbook.models.staging import stage_facts, stage_submissions
from quarterbook.plans.load import load_files
from quarterbook.plans.warehouse import LOAD_LOG, Warehouse
from quarterbook.quality.quarantine import failing_rows, passing_rows
from quarterbook.sources.landing import (
    FACTS,
    SUBMISSIONS,
    LandedFile,
    list_landed_files,
)
from quarterbook.sources.table import ALL_PARTITIONS, Table

LOAD = "load"
MERGE = "merge"


class Step(NamedTuple):
    """A load or merge stage for a single landing file."""

    file: LandedFile
    stage: str


def refresh(warehouse: Warehouse, landing_dir: str, screen: bool = False) -> list[Step]:
    """Load and merge all pending landing files, and return the steps that were run.

    With ``screen``, rows that would fail a staging test are quarantined, as in a screened build.
    A rewritten file replaces its previous rows, so facts it no longer contains are removed.
    """
    steps = pending_steps(warehouse, landing_dir)
    for step in steps:
        run_step(warehouse, landing_dir, step, screen)
    return steps


def pending_steps(warehouse: Warehouse, landing_dir: str) -> list[Step]:
    """Return the steps that have not completed, oldest run day first."""
    load_progress = warehouse.table(LOAD_LOG).progress()
    merge_progress = {
        FACTS: warehouse.facts.storage.progress(),
        SUBMISSIONS: warehouse.snapshot.storage.progress(),
    }
    return [
        Step(file, stage)
        for file in list_landed_files(warehouse.spark, landing_dir)
        for stage, progress in (
            (LOAD, load_progress),
            (MERGE, merge_progress[file.dataset]),
        )
        if not file.is_recorded_in(progress)
    ]


def run_step(
    warehouse: Warehouse, landing_dir: str, step: Step, screen: bool = False
) -> None:
    """Run a step returned by :func:`pending_steps`."""
    file = step.file
    if step.stage == LOAD:
        load_files(warehouse, landing_dir, [file])
        return
    model, stage_fn, merge_fn = {
        FACTS: (names.STAGED_FACTS, stage_facts, _merge_facts),
        SUBMISSIONS: (names.STAGED_SUBMISSIONS, stage_submissions, _merge_submissions),
    }[file.dataset]
    raw = warehouse.raw_rows(file.dataset)
    new = stage_fn(raw.filter(F.col("path") == file.path))
    all_staged = stage_fn(raw)
    if screen:
        quarantine = warehouse.quarantine(model)
        if file.path in quarantine.progress():
            quarantine.replace(
                failing_rows(all_staged, model), ALL_PARTITIONS, file.progress
            )
        else:
            quarantine.append(failing_rows(new, model), file.progress)
        new = passing_rows(new, model)
        all_staged = passing_rows(all_staged, model)
    merge_fn(warehouse, file, new, all_staged)


def _merge_facts(
    warehouse: Warehouse, file: LandedFile, new: DataFrame, all_staged: DataFrame
) -> None:
    facts = warehouse.facts
    concepts = warehouse.table(names.CONCEPTS)
    if concepts.exists():
        source_df = concepts.read().select("concept").union(new.select("concept"))
        source_df = (
            all_staged
            if _has_processed_file(file, facts.storage, concepts)
            else source_df
        )
        concepts.replace(concept_dimension(source_df), ALL_PARTITIONS, file.progress)
    if facts.storage.exists():
        facts.recompute_run(file.run_date, all_staged)
    facts.merge(new, file.progress)


def _merge_submissions(
    warehouse: Warehouse, file: LandedFile, new: DataFrame, all_staged: DataFrame
) -> None:
    if _has_processed_file(
        file, warehouse.companies.storage, warehouse.snapshot.storage
    ):
        warehouse.companies.rebuild(all_staged, file.progress)
        warehouse.snapshot.rebuild(all_staged, file.progress)
    else:
        warehouse.companies.merge(new, file.progress)
        warehouse.snapshot.take(new, file.progress)


def _has_processed_file(file: LandedFile, *tables: Table) -> bool:
    """Return whether any of the tables has processed this or an earlier version of the file."""
    return any(file.path in table.progress() for table in tables)
