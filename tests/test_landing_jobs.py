"""Tests for the ingest and load jobs, which write to and read from the landing zone."""

import json
from pathlib import Path

from quarterbook.ingest.tickers import watchlist
from quarterbook.plans.ingest import ingest
from quarterbook.plans.load import load, load_partitioned
from quarterbook.plans.warehouse import LOAD_LOG, REJECTED_LINES
from quarterbook.sources.landing import FACTS, SUBMISSIONS
from tests.support import (
    FIRST_RUN,
    SECOND_RUN,
    as_line,
    day,
    fact,
    make_facts_body,
    make_fetched_documents,
    land_file,
    make_observation,
    collect_sorted_rows,
    stopped_before_publishing,
    submission,
    make_submissions_body,
    collect_sorted_values,
)

FIRST_FACTS_PATH = "raw/20240215/companyfacts.ndjson"
SECOND_FACTS_PATH = "raw/20240515/companyfacts.ndjson"


def read_landed_records(landing, path):
    part_files = (Path(landing) / path).glob("part-*")
    return [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]


def test_ingest_writes_latest_fetch_once_per_ticker_with_original_values(
    spark, landing
):
    documents = make_fetched_documents(
        spark,
        facts=[
            (1, FIRST_RUN, make_facts_body(make_observation(val=1))),
            (
                1,
                FIRST_RUN,
                make_facts_body(
                    make_observation(val=2.5, form=None), make_observation(val="n/a")
                ),
            ),
            (2, FIRST_RUN, make_facts_body(make_observation())),
            (2, FIRST_RUN, "<html>"),
            (3, FIRST_RUN, make_facts_body(make_observation())),
        ],
        submissions=[(2, SECOND_RUN, make_submissions_body("b-1", "b-2"))],
    )
    report_df = ingest(documents, watchlist(spark, "AAA,AAB,BBB"), landing)

    assert collect_sorted_rows(report_df.drop("cik")) == [
        (FIRST_RUN, "AAA", 0, 2, "target"),
        (FIRST_RUN, "AAB", 0, 2, "target"),
        (FIRST_RUN, "BBB", 0, 0, "none"),
        (SECOND_RUN, "BBB", 2, 0, "none"),
    ]
    base_record = json.loads(as_line(fact(fy=2023)))
    records = [
        record
        for record in read_landed_records(landing, FIRST_FACTS_PATH)
        if record["ticker"] == "AAA"
    ]
    assert records == [
        base_record | {"val": 2.5, "form": None},
        base_record | {"val": "n/a"},
    ]
    assert len(read_landed_records(landing, "raw/20240515/submissions.ndjson")) == 2


def test_ingest_preserves_numeric_literals(spark, landing, warehouse):
    body = make_facts_body(make_observation(val=1, fy=2.0)).replace(": 1,", ": 1e999,")
    ingest(
        make_fetched_documents(spark, facts=[(1, FIRST_RUN, body)]),
        watchlist(spark, "AAA"),
        landing,
    )
    load(warehouse, landing)
    assert collect_sorted_rows(warehouse.raw_rows(FACTS), "val", "fy") == [
        ("1e999", "2.0")
    ]


def test_reingest_overwrites_only_requested_run_date(spark, landing, warehouse):
    fetches = [
        (company, run_date, make_facts_body(make_observation(val=company)))
        for company in (1, 2)
        for run_date in (FIRST_RUN, SECOND_RUN)
    ]
    documents = make_fetched_documents(spark, facts=fetches)
    ingest(documents, watchlist(spark, "AAA"), landing)
    load(warehouse, landing)

    report_df = ingest(documents, watchlist(spark, "BBB"), landing, [SECOND_RUN])
    assert collect_sorted_rows(report_df, "run_date", "ticker") == [(SECOND_RUN, "BBB")]
    assert [
        record["val"] for record in read_landed_records(landing, FIRST_FACTS_PATH)
    ] == [1]
    assert [
        record["val"] for record in read_landed_records(landing, SECOND_FACTS_PATH)
    ] == [2]
    load(warehouse, landing)
    raw_rows = collect_sorted_rows(warehouse.raw_rows(FACTS), "run_date", "val")
    assert raw_rows == [(FIRST_RUN, "1"), (SECOND_RUN, "2")]

    ingest(documents, watchlist(spark, "NONE"), landing, [SECOND_RUN])
    load(warehouse, landing)
    assert collect_sorted_values(warehouse.raw_rows(FACTS), "run_date") == [FIRST_RUN]


def test_load_accounts_for_every_line(landing, warehouse):
    # Synthetic, intentionally malformed lines.
    invalid_lines = ['{"cik": "0000000009", "val"', "null", '{"cik": "9"} trailing']
    valid_lines = [
        as_line(fact()),
        as_line(fact()),
        '{"cik": 42, "val": 1.50, "frame": "x"}\r',
        "{}",
    ]
    land_file(landing, FIRST_FACTS_PATH, *valid_lines, *invalid_lines, "", " \t")
    land_file(landing, f"{FIRST_FACTS_PATH}.tmp", as_line(fact()))
    land_file(landing, "raw/today/companyfacts.ndjson", as_line(fact()))

    assert collect_sorted_rows(load(warehouse, landing)) == [
        (FIRST_FACTS_PATH, "raw_companyfacts", 4, 3, 2, 2)
    ]
    assert collect_sorted_rows(
        warehouse.raw_rows(FACTS).distinct(), "cik", "val", "run_date"
    ) == [
        (None, None, FIRST_RUN),
        ("0000000001", "100", FIRST_RUN),
        ("42", "1.50", FIRST_RUN),
    ]
    rejected_rows = collect_sorted_rows(warehouse.read(REJECTED_LINES))
    assert rejected_rows == [(FIRST_FACTS_PATH, line) for line in sorted(invalid_lines)]


def test_load_is_idempotent_even_after_interruption(landing, warehouse):
    land_file(landing, FIRST_FACTS_PATH, as_line(fact(val=1)), "cut off")
    with stopped_before_publishing(LOAD_LOG):
        load(warehouse, landing)
    load(warehouse, landing)
    initial_files = set(warehouse.raw_rows(FACTS).inputFiles())
    land_file(landing, SECOND_FACTS_PATH, as_line(fact(val=2)))
    load(warehouse, landing)

    assert collect_sorted_values(load(warehouse, landing), "path") == [
        FIRST_FACTS_PATH,
        SECOND_FACTS_PATH,
    ]
    assert collect_sorted_values(warehouse.raw_rows(FACTS), "val") == ["1", "2"]
    assert initial_files < set(warehouse.raw_rows(FACTS).inputFiles())
    assert warehouse.read(REJECTED_LINES).count() == 1


def test_partitioned_load_writes_undated_rows_to_default_partition(
    spark, landing, tmp_path
):
    for run_day, period in (("20240215", "2023-9-30"), ("20240515", "unknown")):
        line = as_line(submission(report_period=period))
        land_file(landing, f"raw/{run_day}/submissions.ndjson", line)
        loaded_df = load_partitioned(
            spark, landing, SUBMISSIONS, "report_period", str(tmp_path / "raw")
        )

    assert collect_sorted_rows(loaded_df, "run_day", "report_period", "filed") == [
        ("20240215", day("2023-09-30"), "2024-01-10"),
        ("20240515", None, "2024-01-10"),
    ]
    partition_dirs = {Path(file).parent.name for file in loaded_df.inputFiles()}
    assert partition_dirs == {
        "partition_year=2023",
        "partition_year=__HIVE_DEFAULT_PARTITION__",
    }
