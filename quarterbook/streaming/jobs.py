"""Registry of streaming jobs, bound to their file sources.

Each job takes a warehouse, a source directory and an optional trigger interval. The load jobs read
from the landing zone. The others read Parquet from a subdirectory named after each input table.
"""

from __future__ import annotations

from collections.abc import Callable

from quarterbook.plans.warehouse import Warehouse
from quarterbook.sources.inputs import (
    FACT_DOCUMENTS,
    QUERY_LOG,
    RAW_FACTS,
    RAW_SUBMISSIONS,
    InputTable,
)
from quarterbook.sources.landing import FACTS, SUBMISSIONS, stream_lines
from quarterbook.streaming import facts, filings, intake, usage

StreamJob = Callable[[Warehouse, str, str | None], None]


def _make_landing_job(dataset: str) -> StreamJob:
    def run(
        warehouse: Warehouse, landing_dir: str, trigger_interval: str | None
    ) -> None:
        lines = stream_lines(warehouse.spark, landing_dir, dataset)
        intake.load_lines(lines, dataset, warehouse, trigger_interval)

    return run


def _make_table_job(job: Callable[..., None], *tables: InputTable) -> StreamJob:
    def run(
        warehouse: Warehouse, source_dir: str, trigger_interval: str | None
    ) -> None:
        streams = [
            table.stream(warehouse.spark, f"{source_dir}/{table.name}")
            for table in tables
        ]
        job(*streams, warehouse, trigger_interval)

    return run


STREAM_JOBS = {
    "load-facts": _make_landing_job(FACTS),
    "load-submissions": _make_landing_job(SUBMISSIONS),
    "observations": _make_table_job(intake.collect_observations, FACT_DOCUMENTS),
    "quality": _make_table_job(intake.monitor_quality, RAW_FACTS),
    "facts": _make_table_job(facts.merge_facts, RAW_FACTS),
    "trailing-revenue": _make_table_job(facts.track_trailing_revenue, RAW_FACTS),
    "company-profiles": _make_table_job(filings.profile_companies, RAW_SUBMISSIONS),
    "new-filings": _make_table_job(filings.announce_filings, RAW_SUBMISSIONS),
    "complete-filings": _make_table_job(
        filings.match_filings, RAW_FACTS, RAW_SUBMISSIONS
    ),
    "usage": _make_table_job(usage.track_usage, QUERY_LOG),
}
