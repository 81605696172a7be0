"""Synthetic input tables with frequent ties, nulls, duplicates and malformed values.

Each column is sampled from a few values, so keys collide far more often than in real data.
"""

import json
import random
from datetime import date, datetime, timedelta, timezone

from quarterbook.concepts import EPS_DILUTED, REVENUE_CONCEPTS, TARGET_CONCEPTS
from quarterbook.sources import inputs
from tests.support import as_line

CIKS = ["0009000001", "0000000002", "0000000003", "10000000004", "0000000005"]
RUNS = [date(2023, 8, 15), date(2023, 11, 23), date(2024, 3, 3), date(2024, 11, 15)]
TICKERS = ["AAA", "aaa", "BBB", "CCC", "D.D", "", None]
QUARTER_ENDS = [
    f"{year}-{end}"
    for year in range(2020, 2025)
    for end in ("03-31", "06-30", "09-30", "12-31")
]
EDGE_CASE_DATES = [
    "2023-3-31",
    "2022-04-01",
    "2022-07-02",
    "1999-12-31",
    "2023",
    "2023-02-30",
    "",
    None,
]
FILING_DATES = [
    "2021-12-31",
    "2022-01-01",
    "2022-11-05",
    "2023-08-01",
    "2024-02-20",
    "2024-2-2",
]
FORMS = ["10-Q", "10-Q", "10-K", "10-Q/A", "10-K/A", "10-Q/A/A", "8-K", "10-q", None]
MALFORMED_PAYLOADS = [
    '{"facts": {"us-gaap": {',
    "<html>busy</html>",
    "null",
    "[{}]",
    "{} {}",
    "{}",
]


def generate_edge_case_tables(seed=7):
    """Return a mapping from each input table to its generated rows."""
    rng = random.Random(seed)
    facts = [_generate_fact(rng) for _ in range(2500)]
    submissions = [_generate_submission(rng) for _ in range(400)]
    return {
        inputs.RAW_FACTS: facts
        + [{**row, "run_date": rng.choice(RUNS)} for row in facts[:500]],
        inputs.RAW_SUBMISSIONS: submissions + submissions[:50],
        inputs.LANDED_LINES: [(n, *_generate_landing_line(rng)) for n in range(300)],
        inputs.FACT_DOCUMENTS: [
            _generate_fetch_record(rng, n, _generate_facts_body) for n in range(90)
        ],
        inputs.SUBMISSION_DOCUMENTS: [
            _generate_fetch_record(rng, n, _generate_submissions_body)
            for n in range(60)
        ],
        inputs.TICKER_DIRECTORY: [
            (n, _generate_response_body(rng, _generate_directory_body))
            for n in range(8)
        ],
        inputs.WATCHLISTS: list(
            enumerate([" aaa,BBB\t,,AAA", None, "\nd.d\r\n,NONE", "ccc,bbb"])
        ),
        inputs.QUERY_LOG: [_generate_job_record(rng, n) for n in range(400)],
    }


def _choose_with_edge_cases(rng, typical_values, edge_cases, edge_case_rate=0.2):
    return rng.choice(edge_cases if rng.random() < edge_case_rate else typical_values)


def _generate_fact(rng):
    concept = _choose_with_edge_cases(
        rng, TARGET_CONCEPTS, ["us-gaap:revenues", "own:Turnover", "", None], 0.1
    )
    cik = rng.choice(CIKS)
    if cik == CIKS[-1] and concept in REVENUE_CONCEPTS:
        concept = "own:FeeRevenue"
    period = _choose_with_edge_cases(rng, QUARTER_ENDS, EDGE_CASE_DATES, 0.1)
    fiscal_period = {"03-31": "Q1", "06-30": "Q2", "09-30": "Q3"}.get(
        str(period)[5:], "FY"
    )
    unit = "USD/shares" if concept == EPS_DILUTED else "USD"
    is_revenue = concept in (*REVENUE_CONCEPTS, "own:FeeRevenue")
    # The latest quarters appear only in later runs, so an append-only build has new rows to add.
    first_run = {"2024-06-30": 1, "2024-09-30": 2, "2024-12-31": 3}.get(period, 0)
    return {
        "cik": cik,
        "ticker": rng.choice(TICKERS),
        "concept": concept,
        "unit": _choose_with_edge_cases(
            rng, [unit], ["usd", "usd/shares", "USD ", "EUR", "EUR", None], 0.35
        ),
        "period_end_date": period,
        "val": _choose_with_edge_cases(
            rng,
            ["100", "120", "95.5", "1e2"] if is_revenue else ["50", "49", "70", "45.5"],
            [
                "0",
                "-40",
                "250000",
                "+.5",
                "7.",
                "1e999",
                "NaN",
                "1,234",
                "1.5d",
                " 1",
                "",
                None,
            ],
        ),
        "accn": _choose_with_edge_cases(
            rng, [f"a-{n}" for n in range(12)], ["", None], 0.1
        ),
        "fy": _choose_with_edge_cases(
            rng, ["2022", "2023"], ["0", "FY23", "+2023", "1234567890", "", None]
        ),
        "fp": _choose_with_edge_cases(
            rng, [fiscal_period], ["Q4", "FY", "q1", "", None], 0.1
        ),
        "form": rng.choice(FORMS),
        "filed": _choose_with_edge_cases(
            rng, FILING_DATES, ["2023-08-01T10:00", "2023-08-01\n", "", None], 0.1
        ),
        "run_date": rng.choice(RUNS[first_run:]),
    }


def _generate_submission(rng):
    filer_index = rng.randrange(12)
    is_joint = filer_index < 4
    return {
        "cik": CIKS[filer_index] if is_joint else f"{filer_index + 10:010}",
        "ticker": rng.choice(
            TICKERS if is_joint else [f"T{filer_index // 2}", f"t{filer_index}", None]
        ),
        "company_name": rng.choice(
            ["Alder", "alder", "Ålder", "\U0001d400lder", "Ａ", "", None]
        ),
        "accession_no": _choose_with_edge_cases(
            rng,
            [f"{'a' if is_joint else filer_index}-{n}" for n in range(3, 20)],
            ["", None],
            0.05,
        ),
        "form": rng.choice(FORMS),
        "filed": _choose_with_edge_cases(rng, FILING_DATES, EDGE_CASE_DATES),
        "report_period": _choose_with_edge_cases(
            rng, ["2021-09-30", "2022-06-30"], EDGE_CASE_DATES
        ),
        "run_date": rng.choice(RUNS),
    }


def _generate_landing_line(rng):
    dataset, generate_row = rng.choice(
        [("companyfacts", _generate_fact), ("submissions", _generate_submission)]
    )
    suffix = _choose_with_edge_cases(rng, [""], [".tmp"], 0.05)
    path = f"raw/{rng.choice(['20241202', '20250115'])}/{dataset}.ndjson{suffix}"
    overrides = rng.choice(
        [{}, {"val": 12}, {"val": -0.25}, {"cik": 2}, {"final": True, "n": 1}]
    )
    return path, _choose_with_edge_cases(
        rng,
        [as_line({**generate_row(rng), **overrides})],
        [*MALFORMED_PAYLOADS, "", " \t"],
    )


def _generate_response_body(rng, generate_body):
    text = json.dumps(generate_body(rng), indent=rng.choice([None, 1]))
    return _choose_with_edge_cases(
        rng, [text], [*MALFORMED_PAYLOADS, text[:-1], None], 0.15
    )


def _generate_fetch_record(rng, fetch_id, generate_body):
    cik = _choose_with_edge_cases(
        rng, CIKS, [f"{number:010}" for number in range(20, 40)], 0.5
    )
    return (
        fetch_id,
        cik,
        rng.choice(RUNS[:3]),
        _generate_response_body(rng, generate_body),
    )


def _sample_members(rng, members):
    """Return a random sample of about 93% of ``members``, in shuffled order."""
    sampled = [member for member in members.items() if rng.random() < 0.93]
    return dict(rng.sample(sampled, len(sampled)))


def _generate_facts_body(rng):
    def generate_observation():
        members = {
            "start": rng.choice(["2023-01-01", "2023-01-01", "2023-04-01", "2023-1-1"]),
            "end": _choose_with_edge_cases(
                rng, [*QUARTER_ENDS[-8:-4], "2023-07-01"], ["", "soon", None]
            ),
            "val": _choose_with_edge_cases(
                rng, [100, 250, 1.25, -3], ["77", "n/a", "", True, None]
            ),
            "accn": rng.choice(["a-1", "a-2"]),
            "fy": _choose_with_edge_cases(rng, [2023], [0, "0", "", "FY23", None], 0.4),
            "fp": rng.choice(["Q1", "FY", None]),
            "form": rng.choice(FORMS),
            "filed": rng.choice(FILING_DATES),
        }
        return _choose_with_edge_cases(
            rng, [_sample_members(rng, members)], [None, 5, []], 0.05
        )

    def generate_concept():
        series = [generate_observation() for _ in range(rng.randrange(8))]
        units = _sample_members(
            rng, {"USD": series, "EUR": series[:1], "pure": rng.choice([[], "n/a"])}
        )
        return _choose_with_edge_cases(
            rng, [{"label": "x", "units": units}], [{}, {"units": []}, None, 3], 0.15
        )

    def generate_namespace(names):
        members = {
            name: generate_concept()
            for name in rng.sample(names, rng.randrange(len(names) + 1))
        }
        return _choose_with_edge_cases(
            rng, [members], ['{"Revenues": {}}', [{"Revenues": {}}], 1, None], 0.1
        )

    generic = ["Zinc", "Assets", "Mass", "Debt"]
    near_matches = ["ZSales", "ARevenue", "SalesIncome", "NetINCOME", "Earnings"]
    targets = [concept.partition(":")[2] for concept in TARGET_CONCEPTS]
    names = rng.choice(
        [generic, generic + near_matches, generic + targets, near_matches + targets]
    )
    namespaces = {
        "us-gaap": generate_namespace(names),
        rng.choice(["dei", "own", "sales"]): generate_namespace(generic),
    }
    return {
        "facts": _choose_with_edge_cases(
            rng, [_sample_members(rng, namespaces)], [{}, [], None], 0.1
        )
    }


def _generate_submissions_body(rng):
    n_filings = rng.randrange(6)

    def generate_array(values):
        length = _choose_with_edge_cases(
            rng, [n_filings], [n_filings + 1, n_filings // 2], 0.1
        )
        return _choose_with_edge_cases(
            rng, [rng.choices(values, k=length)], ["none", None], 0.05
        )

    recent = {
        "accessionNumber": generate_array(["a-1", "a-2", "a-3", "", None]),
        "form": generate_array(FORMS),
        "filingDate": generate_array(FILING_DATES),
        "reportDate": generate_array(EDGE_CASE_DATES),
    }
    name = rng.choice(['Alder "A" Works', "Ålder", "", None])
    return _sample_members(
        rng, {"companyName": name, "filings": {"recent": _sample_members(rng, recent)}}
    )


def _generate_directory_body(rng):
    def generate_entry():
        numeric_cik = int(rng.choice(CIKS))
        cik = rng.choice([numeric_cik, numeric_cik, str(numeric_cik), None])
        members = _sample_members(
            rng, {"cik_str": cik, "ticker": rng.choice(TICKERS), "title": "Alder"}
        )
        return _choose_with_edge_cases(rng, [members], [None, "AAA", [members]], 0.1)

    return _sample_members(rng, {str(index): generate_entry() for index in range(12)})


def _generate_job_record(rng, job_id):
    week_start = datetime(2025, 2, 22, tzinfo=timezone.utc)
    created_at = week_start + timedelta(
        days=rng.randint(-25, 9), microseconds=rng.choice([0, -1])
    )
    user = _choose_with_edge_cases(
        rng, [f"user{n}@example.test" for n in range(30)], ["USER1@example.test", None]
    )
    statement_type = _choose_with_edge_cases(rng, ["SELECT"], ["select", "MERGE", None])
    bytes_scanned = rng.choice([0, 5_000_000, 1_005_000_000, 2_675_000_000, None, None])
    return job_id, created_at, user, statement_type, bytes_scanned
