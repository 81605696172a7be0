from quarterbook.models.dimensions import (
    company_dimension,
    name_history,
    ticker_intervals,
)
from quarterbook.models.fact_history import changes_by_run, known_on, find_restatements
from quarterbook.models.facts import normalize, quarterly_facts
from quarterbook.models.filings import deduplicate_filings, link_amendments
from quarterbook.models.fiscal_calendar import with_fiscal_period, year_end_months
from tests.support import (
    FIRST_RUN,
    SECOND_RUN,
    THIRD_RUN,
    day,
    fact,
    collect_sorted_rows,
    make_staged_facts,
    make_staged_submissions,
    stopped_before_publishing,
    submission,
    collect_sorted_values,
)


def test_normalize_prefers_usd_then_latest_filing_then_smallest_tiebreakers(spark):
    ranked_pairs = [
        ({"unit": "usd", "filed": "2020-01-01"}, {"unit": "USD/shares"}),
        ({"unit": "USD/shares", "filed": None}, {"unit": "usd/shares"}),
        ({"unit": None}, {"unit": "EUR", "filed": "2020-01-01"}),
        ({"filed": "2020-01-01"}, {"filed": "soon"}),
        ({"accn": "z-9"}, {"accn": None}),
        ({"accn": "Z-9"}, {"accn": "a-1"}),
    ]
    rows = [
        fact(val=val, cik=str(case), **overrides)
        for case, pair in enumerate(ranked_pairs)
        for val, overrides in zip((2, 1), pair)
    ]
    normalized = normalize(make_staged_facts(spark, *rows))
    assert collect_sorted_values(normalized, "value") == [2.0] * len(ranked_pairs)
    assert collect_sorted_rows(
        normalize(normalized.union(normalized))
    ) == collect_sorted_rows(normalized)


def test_quarterly_filter_applies_after_deduplication(spark):
    staged = make_staged_facts(
        spark,
        fact(cik="annual report", fp="FY", form="10-K"),
        fact(cik="quarter", fp="Q2", form=None),
        fact(cik="neither", fp=None, form=None),
        fact(cik="outranked"),
        fact(cik="outranked", fp=None, form="8-K", filed="2024-06-01"),
    )
    assert collect_sorted_values(quarterly_facts(staged), "cik") == [
        "annual report",
        "quarter",
    ]


def test_point_in_time_facts_exclude_later_restatements(spark):
    staged = make_staged_facts(
        spark,
        fact(val=1, filed="2023-05-01"),
        fact(val=1, filed="2023-08-01"),
        fact(val=3, filed="2024-05-01"),
        fact(val=9, filed=None),
    )
    dates = [day("2023-04-30"), day("2023-05-01"), day("2024-05-01")]
    assert collect_sorted_rows(known_on(staged, dates), "as_of", "value") == [
        (dates[1], 1.0),
        (dates[2], 3.0),
    ]
    assert collect_sorted_rows(
        find_restatements(staged), "filed", "previous_filed", "change_ratio"
    ) == [(dates[2], day("2023-08-01"), 2.0)]


def test_key_can_be_inserted_deleted_and_reinserted(spark):
    staged = make_staged_facts(
        spark,
        fact(val=1),
        fact(val=2, fp="FY", form="8-K", filed="2024-04-01", run_date=SECOND_RUN),
        fact(val=3, filed="2024-07-01", run_date=THIRD_RUN),
    )
    assert collect_sorted_rows(
        changes_by_run(staged), "run_date", "change", "old_value", "new_value"
    ) == [
        (FIRST_RUN, "insert", None, 1.0),
        (SECOND_RUN, "delete", 1.0, None),
        (THIRD_RUN, "insert", None, 3.0),
    ]


def test_incremental_company_merge_matches_full_rebuild(spark, warehouse):
    newer = [
        submission(
            company_name=None, ticker="new", filed="2024-04-01", run_date=SECOND_RUN
        )
    ]
    older = [submission(), submission(cik="2", company_name=None, ticker=None)]
    for rows in (newer, older, newer):
        warehouse.companies.merge(make_staged_submissions(spark, *rows))
    expected = [("0000000001", "Alder Works", "NEW"), ("2", None, None)]
    assert collect_sorted_rows(warehouse.companies.read()) == expected
    assert (
        collect_sorted_rows(
            company_dimension(make_staged_submissions(spark, *older, *newer))
        )
        == expected
    )


def test_company_snapshot_adds_version_only_for_later_filing(spark, warehouse):
    def take_snapshot(**overrides):
        warehouse.snapshot.take(make_staged_submissions(spark, submission(**overrides)))

    def read_versions():
        return collect_sorted_rows(
            warehouse.snapshot.read(), "valid_from", "valid_to", "company_name"
        )

    first_filed = day("2024-01-10")
    second_filed = day("2024-04-01")
    take_snapshot()
    take_snapshot(company_name="Renamed without filing")
    with stopped_before_publishing("company_snapshot"):
        take_snapshot(company_name="Birch", filed="2024-04-01")
    assert read_versions() == [(first_filed, None, "Alder Works")]
    take_snapshot(company_name="Birch", filed="2024-04-01")
    take_snapshot()
    assert read_versions() == [
        (first_filed, second_filed, "Alder Works"),
        (second_filed, None, "Birch"),
    ]


def test_reverted_company_name_creates_new_version(spark):
    names = {
        FIRST_RUN: "Alder",
        SECOND_RUN: "alder",
        THIRD_RUN: "Alder",
        day("2025-01-01"): "",
    }
    rows = [submission(company_name=name, run_date=run) for run, name in names.items()]
    assert collect_sorted_rows(
        name_history(make_staged_submissions(spark, *rows)).drop("cik")
    ) == [
        (1, "Alder", FIRST_RUN, SECOND_RUN),
        (2, "alder", SECOND_RUN, THIRD_RUN),
        (3, "Alder", THIRD_RUN, None),
    ]


def test_ticker_can_be_replaced_or_reassigned(spark):
    staged = make_staged_submissions(
        spark,
        submission(cik="1", ticker="AAA"),
        submission(cik="2", ticker="BBB"),
        submission(cik="2", ticker="aaa", run_date=SECOND_RUN),
    )
    assert collect_sorted_rows(ticker_intervals(staged), "ticker", "cik", "status") == [
        ("AAA", "1", "passed_on"),
        ("AAA", "2", "current"),
        ("BBB", "2", "replaced"),
    ]


def test_amendment_links_to_latest_preceding_original(spark):
    staged = make_staged_submissions(
        spark,
        submission("old", filed="2024-01-05"),
        submission("original"),
        submission("too late", filed="2024-03-01"),
        submission("other form", form="10-K", filed="2024-01-15"),
        submission("amendment", form="10-Q/A", filed="2024-01-20"),
        submission("undated", form="10-Q/A", report_period=""),
    )
    links = link_amendments(deduplicate_filings(staged))
    assert collect_sorted_rows(
        links, "accession_no", "original_accession_no", "days_after"
    ) == [
        ("amendment", "original", 10),
        ("undated", None, None),
    ]


def test_fiscal_periods_align_to_approximate_september_year_end(spark):
    year_ends = ["2021-10-02", "2022-10-01", "2023-12-31"]
    reports = make_staged_submissions(
        spark, *[submission(form="10-K", report_period=e) for e in year_ends]
    )
    facts = make_staged_facts(
        spark, fact("2022-10-01"), fact("2022-12-31"), fact("2023-04-01")
    )
    labelled = with_fiscal_period(facts, year_end_months(reports))
    assert collect_sorted_rows(labelled, "fiscal_year", "fiscal_quarter") == [
        (2022, 4),
        (2023, 1),
        (2023, 2),
    ]
