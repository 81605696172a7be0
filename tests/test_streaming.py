"""Tests for streaming jobs: incremental file ingestion and recovery from mid-batch failures."""

import itertools
import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone

import pytest

from quarterbook.models import names
from quarterbook.plans.warehouse import REJECTED_LINES, USAGE_WINDOWS, Warehouse
from quarterbook.session import CLUSTER_SETTINGS
from quarterbook.sources.inputs import (
    FACT_DOCUMENTS,
    QUERY_LOG,
    RAW_FACTS,
    RAW_SUBMISSIONS,
)
from quarterbook.sources.landing import FACTS
from quarterbook.streaming import facts, filings, intake
from quarterbook.streaming.jobs import STREAM_JOBS
from tests.support import (
    FIRST_RUN,
    SECOND_RUN,
    THIRD_RUN,
    as_line,
    day,
    fact,
    make_facts_body,
    land_file,
    make_observation,
    count_rows_written,
    collect_sorted_rows,
    stopped_before_publishing,
    submission,
    collect_sorted_values,
    write_table,
)


@pytest.fixture
def deliver(landing):
    part_ids = itertools.count()

    def write(table, *rows):
        write_table(
            f"{landing}/{table.name}", table, rows, name=f"part-{next(part_ids)}"
        )

    return write


@pytest.fixture
def run(warehouse, landing):
    def run_job(job, fail_at=None):
        if fail_at:
            with stopped_before_publishing(fail_at):
                STREAM_JOBS[job](warehouse, landing, None)
        STREAM_JOBS[job](warehouse, landing, None)

    return run_job


def test_landed_lines_are_loaded_exactly_once(warehouse, landing, run):
    land_file(
        landing, "raw/20240515/companyfacts.ndjson", as_line(fact(val=2)), "cut off", ""
    )
    run("load-facts", fail_at=REJECTED_LINES)
    land_file(landing, "raw/20240215/companyfacts.ndjson", *[as_line(fact(val=1))] * 2)
    run("load-facts")
    run("load-facts")

    raw_rows = collect_sorted_rows(warehouse.raw_rows(FACTS), "run_date", "val")
    assert raw_rows == [(FIRST_RUN, "1"), (FIRST_RUN, "1"), (SECOND_RUN, "2")]
    assert collect_sorted_values(warehouse.read(REJECTED_LINES), "line") == ["cut off"]


def test_file_with_old_modification_time_is_loaded(warehouse, landing, run):
    land_file(landing, "raw/20240515/companyfacts.ndjson", as_line(fact(val=2)))
    run("load-facts")
    land_file(landing, "raw/20240215/companyfacts.ndjson", as_line(fact(val=1)))
    one_year_ago = time.time() - timedelta(days=365).total_seconds()
    os.utime(
        f"{landing}/raw/20240215/companyfacts.ndjson", (one_year_ago, one_year_ago)
    )
    run("load-facts")
    assert collect_sorted_values(warehouse.raw_rows(FACTS), "val") == ["1", "2"]


def test_job_with_trigger_interval_keeps_loading_new_files(spark, warehouse, landing):
    def land_and_wait(run_date, expected_rows):
        path = f"raw/{run_date}/companyfacts.ndjson"
        land_file(landing, f"{path}.tmp", as_line(fact()))
        os.rename(f"{landing}/{path}.tmp", f"{landing}/{path}")
        deadline = time.monotonic() + 60
        while warehouse.raw_rows(FACTS).count() < expected_rows:
            assert time.monotonic() < deadline and not future.done()

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            STREAM_JOBS["load-facts"], warehouse, landing, "200 milliseconds"
        )
        try:
            land_and_wait("20240215", 1)
            land_and_wait("20240515", 2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    future.result()


def test_observations_are_deduplicated_across_batches(warehouse, deliver, run):
    def deliver_documents(*values):
        body = make_facts_body(*[make_observation(val=value) for value in values])
        deliver(
            FACT_DOCUMENTS, (1, "1", FIRST_RUN, body), (2, "1", FIRST_RUN, "<html>")
        )

    deliver_documents(1, 0, None)
    run("observations")
    deliver_documents("1.0", "-0", "n/a", 2)
    run("observations", fail_at=intake.OBSERVATIONS)
    assert collect_sorted_values(warehouse.read(intake.OBSERVATIONS), "val") == [
        None,
        0,
        1,
        2,
    ]


def test_late_row_is_counted_under_its_run_date(warehouse, deliver, run):
    deliver(RAW_FACTS, fact(), fact(val=None, run_date=SECOND_RUN))
    run("quality")
    deliver(RAW_FACTS, fact("2023", concept=None))
    run("quality", fail_at=intake.RUN_VERDICTS)

    assert collect_sorted_rows(warehouse.read(intake.RUN_VERDICTS)) == [
        (FIRST_RUN, 2, 1, 1, 0, 1, False),
        (SECOND_RUN, 1, 0, 0, 1, 0, True),
    ]
    reasons = collect_sorted_values(warehouse.read(intake.STREAM_QUARANTINE), "reason")
    assert reasons == ["period_end_date is null, concept is null"]


def test_late_superseded_observations_are_ignored(warehouse, deliver, run):
    deliver(RAW_FACTS, fact(val=1), fact("2023-06-30", 2, fp=None, form="8-K"))
    run("facts")
    older_facts = [
        fact(period, 3, filed="2023-08-01") for period in ("2023-03-31", "2023-06-30")
    ]
    deliver(RAW_FACTS, *older_facts, fact("2009-03-31", 4))
    run("facts", fail_at=names.FACTS)
    assert collect_sorted_values(warehouse.facts.read(), "value") == [1, 4]


def test_trailing_revenue_includes_older_fact_after_retraction(warehouse, deliver, run):
    history = [fact(f"{2019 + n}-03-31", 10**n) for n in range(5)]
    deliver(RAW_FACTS, *history, fact(cik="gone"), fact(cik="idle"))
    run("trailing-revenue")
    retraction = {"fp": None, "form": "8-K", "filed": "2024-06-01"}
    deliver(RAW_FACTS, fact(**retraction), fact(cik="gone", **retraction))
    run("trailing-revenue", fail_at=facts.TRAILING_REVENUE)

    assert collect_sorted_rows(warehouse.read(facts.TRAILING_REVENUE)) == [
        ("0000000001", day("2022-03-31"), 1111, 4),
        ("idle", day("2023-03-31"), 100, 1),
    ]


def test_profiles_count_each_filing_once(warehouse, deliver, run):
    deliver(
        RAW_SUBMISSIONS,
        submission(),
        submission(None, cik="2", company_name=None, filed=""),
    )
    run("company-profiles")
    late_filing = submission(
        "a-0", company_name="Old name", form="10-K", filed="2023-02-01"
    )
    deliver(RAW_SUBMISSIONS, submission(company_name=None), late_filing, late_filing)
    run("company-profiles", fail_at=filings.COMPANY_PROFILES)

    assert collect_sorted_rows(warehouse.read(filings.COMPANY_PROFILES)) == [
        ("0000000001", "Alder Works", 2, day("2024-01-10"), day("2023-02-01")),
        ("2", None, 0, None, None),
    ]


def test_new_filing_is_emitted_once_from_earliest_run(warehouse, deliver, run):
    deliver(RAW_SUBMISSIONS, submission(form="10-K", run_date=SECOND_RUN), submission())
    run("new-filings")
    deliver(
        RAW_SUBMISSIONS,
        *[submission(accn, run_date=THIRD_RUN) for accn in ("a-1", "a-2", None)],
    )
    run("new-filings", fail_at=filings.NEW_FILINGS)

    new_filings = collect_sorted_rows(
        warehouse.read(filings.NEW_FILINGS), "accession_no", "first_seen", "form"
    )
    assert new_filings == [("a-1", FIRST_RUN, "10-Q"), ("a-2", THIRD_RUN, "10-Q")]


def test_filings_are_matched_when_one_stream_is_a_year_ahead(warehouse, deliver, run):
    def offset_date(days):
        return FIRST_RUN + timedelta(days)

    fact_offsets = [("just in time", 0), ("too late", 0), ("twice", 0), ("twice", 400)]
    deliver(
        RAW_FACTS,
        *[fact(accn=accn, run_date=offset_date(days)) for accn, days in fact_offsets],
    )
    for batch in (
        [("twice", 100)],
        [("just in time", 100), ("too late", 101), ("twice", 400)],
    ):
        deliver(
            RAW_SUBMISSIONS,
            *[submission(accn, run_date=offset_date(days)) for accn, days in batch],
        )
        run("complete-filings", fail_at=filings.COMPLETE_FILINGS)

    matched_rows = collect_sorted_rows(
        warehouse.read(filings.COMPLETE_FILINGS), "accession_no", "matched_on"
    )
    assert matched_rows == [
        ("just in time", offset_date(100)),
        ("twice", offset_date(100)),
    ]


def test_usage_counts_late_events_and_replayed_batches_once(
    warehouse, deliver, run, tmp_path
):
    def make_log_row(day_of_march):
        return (
            1,
            datetime(2025, 3, day_of_march, tzinfo=timezone.utc),
            None,
            "SELECT",
            10,
        )

    deliver(QUERY_LOG, make_log_row(7))
    run("usage")
    deliver(QUERY_LOG, make_log_row(1))
    run("usage")
    # Simulate a crash after the batch was written but before Spark committed it to the checkpoint.
    for commit_file in tmp_path.glob(
        f"warehouse/checkpoints/{USAGE_WINDOWS}/commits/*1*"
    ):
        commit_file.unlink()
    run("usage")

    windows = collect_sorted_rows(
        warehouse.read(USAGE_WINDOWS), "window_start", "bytes_scanned"
    )
    assert windows[0][0] == day("2025-02-23")
    assert [bytes_scanned for _, bytes_scanned in windows] == [10] * 6 + [20] + [10] * 6


@pytest.mark.parametrize(
    "job",
    [
        "facts",
        "trailing-revenue",
        "company-profiles",
        "new-filings",
        "complete-filings",
    ],
)
def test_small_batch_does_not_rewrite_or_shuffle_history(spark, deliver, run, job):
    def deliver_companies(ciks, **overrides):
        deliver(RAW_FACTS, *[fact(cik=cik, **overrides) for cik in ciks])
        deliver(RAW_SUBMISSIONS, *[submission(cik=cik, **overrides) for cik in ciks])

    deliver_companies(list(map(str, range(2000))))
    run(job)
    deliver_companies(["7", "new"], filed="2024-05-01", run_date=SECOND_RUN)
    assert 0 < count_rows_written(spark, lambda: run(job)) < 200


def test_state_survives_restart_with_cluster_settings(
    spark, deliver, landing, tmp_path
):
    session = spark.newSession()
    for key, value in (
        CLUSTER_SETTINGS | {"spark.sql.shuffle.partitions": "2"}
    ).items():
        session.conf.set(key, value)
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    for accession_numbers in (["a-1"], ["a-1", "a-2"]):
        deliver(RAW_SUBMISSIONS, *map(submission, accession_numbers))
        body = make_facts_body(
            *[make_observation(accn=accn) for accn in accession_numbers]
        )
        deliver(FACT_DOCUMENTS, (1, "1", FIRST_RUN, body))
        for job in ("company-profiles", "observations"):
            STREAM_JOBS[job](warehouse, landing, None)
    assert collect_sorted_values(
        warehouse.read(filings.COMPANY_PROFILES), "n_filings"
    ) == [2]
    assert collect_sorted_values(warehouse.read(intake.OBSERVATIONS), "accn") == [
        "a-1",
        "a-2",
    ]
