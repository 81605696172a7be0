"""Tests for redelivered run dates and rollbacks, including recovery from mid-run failures."""

import pytest
from pyspark.sql import functions as F

from quarterbook.models import names
from quarterbook.models.facts import FACT_COLUMNS, quarterly_facts
from quarterbook.models.staging import stage_facts
from quarterbook.plans.end_to_end import build_from_raw
from quarterbook.plans.load import load, load_partitioned
from quarterbook.plans.refresh import refresh
from quarterbook.plans.upkeep import RecordLossError, drop_redundant_copies, roll_back
from quarterbook.plans.warehouse import REJECTED_LINES
from quarterbook.sources import inputs
from quarterbook.sources.landing import FACTS, SUBMISSIONS, write_to_landing
from quarterbook.sources.table import Table
from quarterbook.streaming.jobs import STREAM_JOBS
from tests.support import (
    FIRST_RUN,
    REVENUES,
    SECOND_RUN,
    THIRD_RUN,
    fact,
    raw_facts,
    raw_submissions,
    collect_sorted_rows,
    stopped_before_publishing,
    submission,
    collect_sorted_values,
)


@pytest.fixture
def land_day(spark, landing):
    def write(run_date, *rows, dataset=FACTS):
        df = (raw_facts if dataset == FACTS else raw_submissions)(spark, *rows)
        write_to_landing(
            df.withColumn("run_date", F.lit(run_date)), landing, dataset, [run_date]
        )

    return write


def assert_facts_match_full_rebuild(warehouse):
    rebuilt = quarterly_facts(stage_facts(warehouse.raw_rows(FACTS)))
    assert collect_sorted_rows(
        warehouse.facts.read(), *FACT_COLUMNS
    ) == collect_sorted_rows(rebuilt)


def test_stream_overwrites_redelivered_run_date(
    warehouse, landing, land_day, monkeypatch
):
    def stream_and_collect_values():
        STREAM_JOBS["load-facts"](warehouse, landing, None)
        return collect_sorted_values(warehouse.raw_rows(FACTS), "val")

    # Read one part file per micro-batch so that a single delivery spans several batches.
    monkeypatch.setitem(inputs.FILE_STREAM_OPTIONS, "maxBytesPerTrigger", 1)
    land_day(FIRST_RUN, fact(val=1))
    land_day(SECOND_RUN, fact(val=2))
    assert stream_and_collect_values() == ["1", "2"]
    land_day(SECOND_RUN, fact(val=3))
    with stopped_before_publishing(REJECTED_LINES):
        stream_and_collect_values()
    land_day(SECOND_RUN, fact(val=4), fact(val=5))
    assert stream_and_collect_values() == ["1", "4", "5"]
    land_day(SECOND_RUN)
    assert stream_and_collect_values() == ["1"]


def test_partitioned_load_overwrites_redelivered_run_date(
    spark, landing, land_day, tmp_path
):
    def load_and_collect_values():
        return collect_sorted_values(
            load_partitioned(spark, landing, FACTS, "filed", f"{tmp_path}/raw"), "val"
        )

    land_day(FIRST_RUN, fact(val=1))
    land_day(SECOND_RUN, fact(val=5))
    assert load_and_collect_values() == ["1", "5"]
    land_day(SECOND_RUN, fact(val=5000, filed="2020-01-01"))
    with stopped_before_publishing("raw"):
        load_and_collect_values()
    assert load_and_collect_values() == ["1", "5000"]


def test_refresh_deletes_records_missing_from_corrected_file(
    warehouse, landing, land_day
):
    later_filing = {"filed": "2024-05-01"}
    land_day(FIRST_RUN, fact("2022-03-31", 1))
    land_day(FIRST_RUN, submission(), dataset=SUBMISSIONS)
    load(warehouse, landing)
    build_from_raw(warehouse)
    land_day(
        SECOND_RUN,
        fact(val=5),
        fact("2022-03-31", 2, **later_filing),
        fact(concept="own:Slip"),
    )
    land_day(
        SECOND_RUN, submission(company_name="Slip", **later_filing), dataset=SUBMISSIONS
    )
    refresh(warehouse, landing)

    land_day(SECOND_RUN, fact(val=5000))
    land_day(SECOND_RUN, dataset=SUBMISSIONS)
    with stopped_before_publishing(names.FACTS):
        refresh(warehouse, landing)
    refresh(warehouse, landing)

    assert collect_sorted_values(warehouse.facts.read(), "value") == [1, 5000]
    assert_facts_match_full_rebuild(warehouse)
    assert collect_sorted_values(warehouse.read(names.CONCEPTS), "concept") == [
        REVENUES
    ]
    for name in (names.COMPANIES, names.SNAPSHOT):
        assert collect_sorted_values(warehouse.read(name), "company_name") == [
            "Alder Works"
        ]


def test_rollback_is_idempotent_and_preserves_other_runs(spark, warehouse):
    bad_run = {"run_date": SECOND_RUN, "filed": "2024-05-01"}
    redelivered_fact = fact("2022-03-31", 3, **bad_run)
    facts = [
        fact(val=1),
        fact(val=2, **bad_run),
        fact(concept="own:Slip", **bad_run),
        redelivered_fact,
    ]
    warehouse.import_raw(
        FACTS, raw_facts(spark, *facts, redelivered_fact | {"run_date": THIRD_RUN})
    )
    submissions = submission(), submission(company_name="Slip", **bad_run)
    warehouse.import_raw(SUBMISSIONS, raw_submissions(spark, *submissions))
    build_from_raw(warehouse)

    with stopped_before_publishing(names.FACTS):
        roll_back(warehouse, SECOND_RUN)
    roll_back(warehouse, SECOND_RUN)
    folders = warehouse.facts.storage.folders()
    roll_back(warehouse, SECOND_RUN)

    assert warehouse.facts.storage.folders() == folders
    assert collect_sorted_rows(warehouse.facts.read(), "value", "loaded_on") == [
        (1, FIRST_RUN),
        (3, THIRD_RUN),
    ]
    assert collect_sorted_values(warehouse.read(names.CONCEPTS), "concept") == [
        REVENUES
    ]
    for name in (names.COMPANIES, names.SNAPSHOT):
        assert collect_sorted_values(warehouse.read(name), "company_name") == [
            "Alder Works"
        ]


def test_retention_keeps_first_and_last_duplicate_and_aborts_on_record_loss(
    spark, warehouse, monkeypatch
):
    duplicates = [
        fact(val=1, run_date=run) for run in (FIRST_RUN, SECOND_RUN, THIRD_RUN)
    ]
    warehouse.import_raw(FACTS, raw_facts(spark, *[*duplicates, fact(val="1.0")] * 2))
    original_replace = Table.replace

    def replace_with_record_loss(table, df, *args, **kwargs):
        original_replace(table, df.limit(1), *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(RecordLossError):
        patch.setattr(Table, "replace", replace_with_record_loss)
        drop_redundant_copies(warehouse)
    assert warehouse.raw_rows(FACTS).count() == 8

    drop_redundant_copies(warehouse)
    retained_rows = collect_sorted_rows(warehouse.raw_rows(FACTS), "val", "run_date")
    assert retained_rows == [("1", FIRST_RUN), ("1", THIRD_RUN), ("1.0", FIRST_RUN)]
    assert collect_sorted_rows(
        drop_redundant_copies(warehouse), "rows_before", "rows_after"
    ) == [(1, 1), (2, 2)]
