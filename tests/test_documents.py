"""Tests for parsing fetched documents. All documents, including malformed ones, are synthetic."""

import json

from quarterbook.ingest.facts import (
    concept_selection,
    validate_fact_documents,
    extract_concepts,
    extract_reported_facts,
)
from quarterbook.ingest.schema_inference import infer_fields
from quarterbook.ingest.submissions import (
    explode_filings,
    validate_submission_documents,
)
from quarterbook.ingest.tickers import ticker_map, watched_companies, watchlist
from quarterbook.sources.inputs import TICKER_DIRECTORY
from tests.support import (
    REVENUES,
    make_facts_body,
    make_df,
    make_observation,
    collect_sorted_rows,
)


def documents(spark, *bodies):
    texts = [json.dumps(body) if isinstance(body, dict) else body for body in bodies]
    return make_df(spark, list(enumerate(texts)), TICKER_DIRECTORY.schema)


def make_body_with_concepts(*concepts, namespace="us-gaap"):
    return {"facts": {namespace: {name: {} for name in concepts}}}


def make_directory_entry(ticker, cik):
    return {"cik_str": cik, "ticker": ticker, "title": "Alder Works"}


def test_ticker_map_keeps_last_entry_per_ticker(spark):
    directory_df = documents(
        spark,
        {
            "0": make_directory_entry("AAA", 1),
            "1": make_directory_entry("BBB", "12345678901"),
            "2": make_directory_entry("CCC", None),
        },
        {
            "9": make_directory_entry("aaa", 2),
            "10": make_directory_entry("Aaa", 4711),
            "11": "AAA",
        },
        json.dumps(
            {"0": make_directory_entry("AAA", 9), "1": make_directory_entry("DDD", 9)}
        )[:-9],
    )
    assert collect_sorted_rows(ticker_map(directory_df)) == [
        ("AAA", "0000004711"),
        ("BBB", "12345678901"),
    ]


def test_watchlist_is_trimmed_and_unknown_tickers_are_dropped(spark):
    directory_df = documents(
        spark,
        {
            "0": make_directory_entry("AAA", 1),
            "1": make_directory_entry("BBB", 1),
            "2": make_directory_entry("", 3),
        },
    )
    watched_df = watched_companies(
        watchlist(spark, " aaa,\tBBB\r\n,,AAA,ZZZ"), directory_df
    )
    assert collect_sorted_rows(watched_df) == [
        ("AAA", "0000000001", 1),
        ("BBB", "0000000001", 1),
    ]


def test_extracts_one_row_per_observation_and_skips_empty_documents(spark):
    body = make_facts_body(
        {"end": "2023-12-31", "val": 2500, "accn": "a-7", "fy": 2023, "fp": "FY"}
    )
    (row,) = extract_reported_facts(
        documents(spark, {}, body, None, body[:-1])
    ).collect()
    assert row.asDict() == {
        "fetch_id": 1,
        "mode": "target",
        "concept": REVENUES,
        "unit": "USD",
        "position": 0,
        "period_end_date": "2023-12-31",
        "val": 2500.0,
        "accn": "a-7",
        "fy": "2023",
        "fp": "FY",
        "form": None,
        "filed": None,
    }


def test_missing_period_end_falls_back_to_fiscal_year(spark):
    years = [2023, 0, "0", "", None]
    body = make_facts_body(
        *[make_observation(end, fy=fy) for fy in years for end in ("", None)], 5, None
    )
    facts_df = extract_reported_facts(documents(spark, body))
    assert collect_sorted_rows(facts_df, "position", "period_end_date") == [
        (0, "2023"),
        (1, "2023"),
        (4, "0"),
        (5, "0"),
    ]


def test_malformed_sections_do_not_affect_valid_facts(spark):
    facts = {
        "dei": "text",
        "other": [1],
        "us-gaap": {
            "GrossProfit": {"units": [1]},
            "NetIncomeLoss": None,
            "Revenues": {
                "units": {"EUR": "n/a", "USD": [7, make_observation(val="12.5")]}
            },
        },
    }
    facts_df = extract_reported_facts(documents(spark, {"facts": facts}))
    assert collect_sorted_rows(facts_df, "concept", "unit", "position", "val") == [
        (REVENUES, "USD", 1, 12.5)
    ]


def test_concepts_are_numbered_in_document_order(spark):
    units = {"units": {"USD": [{}, {}], "EUR": [{}]}}
    facts = {"z": {"B": units, "A": {}}, "skipped": None, "a": {"C": {"units": {}}}}
    concepts_df = extract_concepts(documents(spark, {"facts": facts})).drop("fetch_id")
    assert collect_sorted_rows(concepts_df) == [
        (0, "z:B", 2, 3),
        (1, "z:A", 0, 0),
        (2, "a:C", 0, 0),
    ]


def test_concept_selection_modes(spark):
    selection_df = concept_selection(
        documents(
            spark,
            make_body_with_concepts("OtherSales", "Revenues"),
            make_body_with_concepts(
                "ZSales",
                "ARevenue",
                "BRevenue",
                "NetIncome",
                "SalesIncome",
                namespace="x",
            ),
            make_body_with_concepts("SalesIncome", "Earnings", "Income", namespace="x"),
            make_body_with_concepts("F", "E", "D", "C", "B", "A", namespace="x"),
            make_body_with_concepts(),
        )
    )
    assert collect_sorted_rows(selection_df, "fetch_id", "mode", "selected") == [
        (0, "target", [REVENUES]),
        (1, "keyword", ["x:ZSales", "x:ARevenue", "x:NetIncome", "x:SalesIncome"]),
        (2, "keyword", ["x:SalesIncome", "x:Earnings"]),
        (3, "first", ["x:F", "x:E", "x:D", "x:C", "x:B"]),
        (4, "none", None),
    ]


def test_large_document_is_not_truncated(spark):
    body = make_facts_body(*[make_observation(val=number) for number in range(50_000)])
    totals_df = extract_reported_facts(documents(spark, body)).selectExpr(
        "count(*)", "max(val)"
    )
    assert collect_sorted_rows(totals_df) == [(50_000, 49_999.0)]


def test_explode_filings_returns_one_row_per_accession_number(spark):
    recent = {
        "accessionNumber": ["a-1", None],
        "form": ["10-Q"],
        "filingDate": ["", "x", "extra"],
    }
    body = {"filings": {"recent": recent}}
    filings_df = explode_filings(
        documents(spark, body, {**body, "companyName": None}, {})
    )
    assert collect_sorted_rows(filings_df) == [
        (0, 0, "", "a-1", "10-Q", "", None),
        (0, 1, "", None, None, "x", None),
        (1, 0, None, "a-1", "10-Q", "", None),
        (1, 1, None, None, None, "x", None),
    ]


def test_document_validation_reports_each_problem_type(spark):
    facts_df = documents(
        spark,
        "<html>",
        {"facts": {}},
        {"facts": {"dei": None}},
        make_body_with_concepts("Assets"),
    )
    ragged_body = {
        "filings": {"recent": {"accessionNumber": ["a-1"], "form": ["10-Q"]}}
    }
    submissions_df = documents(spark, None, {"filings": {}}, ragged_body)
    assert collect_sorted_rows(
        validate_fact_documents(facts_df), "fetch_id", "problem"
    ) == list(enumerate(["unreadable", "empty", "bad_namespace", None]))
    assert collect_sorted_rows(
        validate_submission_documents(submissions_df), "fetch_id", "problem"
    ) == list(enumerate(["unreadable", "empty", "ragged"]))


def test_field_types_are_inferred_from_raw_text_of_all_values(spark):
    first_line = '{"n": 1, "x": 1, "on": "2024-02-29", "off": "2024-02-29", "flag": true, "none": null}'
    second_line = (
        '{"n": -0, "x": 1e0, "on": "\\u0032024-01-01", "off": "2023-02-29", "N": "12"}'
    )
    lines = [
        ("raw/20240102/submissions.ndjson", first_line),
        ("raw/20240101/submissions.ndjson", second_line),
        ("raw/20240101/submissions.ndjson", '{"n": "cut'),
        ("raw/20240101/submissions.ndjson.tmp", '{"n": "stray"}'),
    ]
    fields_df = infer_fields(make_df(spark, lines, "path string, line string"))
    assert collect_sorted_rows(fields_df.drop("dataset")) == [
        ("N", "string", 1, 0, 0, "20240101"),
        ("flag", "boolean", 1, 0, 0, "20240102"),
        ("n", "integer", 2, 0, 2, "20240101"),
        ("none", "string", 1, 1, 0, "20240102"),
        ("off", "string", 2, 0, 0, "20240101"),
        ("on", "date", 2, 0, 0, "20240101"),
        ("x", "float", 2, 0, 2, "20240101"),
    ]


def test_numeric_literals_are_preserved_verbatim(spark):
    body = make_facts_body(
        make_observation(fy=1, accn=2, val=3), make_observation(end=None, fy=4)
    )
    for old, new in (
        (": 1,", ": 2023.0,"),
        (": 2,", ": 1.50,"),
        (": 4,", ": 2.023e3,"),
    ):
        body = body.replace(old, new)
    assert collect_sorted_rows(
        extract_reported_facts(documents(spark, body)), "period_end_date", "fy", "accn"
    ) == [
        ("2.023e3", "2.023e3", "a-1"),
        ("2023-03-31", "2023.0", "1.50"),
    ]


def test_parses_documents_with_very_long_or_deeply_nested_values(spark):
    extreme_values = [f'"{"x" * 21_000_000}"', "[" * 1001 + "]" * 1001, "9" * 1001]
    valid_body = make_facts_body(make_observation())
    bodies = [
        valid_body.replace('"units"', f'"description": {value}, "units"')
        for value in extreme_values
    ]
    assert collect_sorted_rows(
        extract_reported_facts(documents(spark, *bodies)), "fetch_id", "val"
    ) == [(fetch_id, 100) for fetch_id in range(len(extreme_values))]
