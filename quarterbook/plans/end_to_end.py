"""End-to-end pipeline in a single job: ingest, load, build and validate."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from quarterbook.plans.build import build
from quarterbook.plans.ingest import ingest
from quarterbook.plans.load import load
from quarterbook.plans.warehouse import LOAD_LOG, Warehouse
from quarterbook.quality.validation import validate
from quarterbook.quality.verdict import CheckReport
from quarterbook.sources.documents import Documents
from quarterbook.sources.landing import FACTS, SUBMISSIONS

VALIDATION_RESULTS = "validation_results"


class PipelineResult(NamedTuple):
    """Results of the model tests and fact table validation."""

    build: CheckReport
    validation: CheckReport


def run_all(
    warehouse: Warehouse,
    documents: Documents,
    watchlists: DataFrame,
    landing_dir: str,
    run_dates: Sequence[date] | None = None,
) -> PipelineResult:
    """Process the documents for ``run_dates`` (all by default) into a validated fact table.

    Rows that would fail a staging test are quarantined. An error in one stage stops all later
    stages. Each stage overwrites its own output, so a failed job can safely be rerun.
    """
    ingest(documents, watchlists, landing_dir, run_dates)
    return load_and_build(warehouse, landing_dir)


def load_and_build(warehouse: Warehouse, landing_dir: str) -> PipelineResult:
    """Run the load, build and validate stages of :func:`run_all`."""
    load(warehouse, landing_dir)
    return PipelineResult(
        build_from_raw(warehouse, screen=True), validate_stored(warehouse)
    )


def build_from_raw(warehouse: Warehouse, screen: bool = False) -> CheckReport:
    """Build all models from the warehouse's raw tables."""
    load_progress = warehouse.table(LOAD_LOG).progress()
    raw_facts = warehouse.raw_rows(FACTS)
    raw_submissions = warehouse.raw_rows(SUBMISSIONS)
    return build(
        warehouse, raw_facts, raw_submissions, screen=screen, progress=load_progress
    )


def validate_stored(warehouse: Warehouse) -> CheckReport:
    """Validate the stored fact table and write the report to the warehouse."""
    result = validate(warehouse.facts)
    warehouse.table(VALIDATION_RESULTS).overwrite(result.report)
    return result
