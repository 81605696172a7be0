"""Tests that each named query returns the same result as its reference SQL statement."""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from quarterbook.catalog import named_queries
from quarterbook.plans.reports import FACT_REPORTS, report
from quarterbook.sql_statements import list_statement_names
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql_statement,
    collect_types_and_rows,
    write_table,
)

QUERIES = named_queries()

# Query name -> (SQL statement, columns not compared: approximate, model-derived or unspecified).
SQL_REFERENCES = {
    name: (name, ()) for name in QUERIES if name in list_statement_names()
} | {
    "approx_value_quantiles": ("dollar_values_per_run", ("p10", "p50", "p90", "p99")),
    "fact_compaction": ("appended_facts_per_year", ("files_before", "files_after")),
    "peer_clusters": ("peer_features", ("cluster",)),
    "restatement_risk": ("restatement_cases", ("risk",)),
    "revenue_forecast": ("forecast_cases", ("forecast",)),
}


@pytest.fixture(scope="module")
def folders(generated_tables, tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    for table, rows in generate_edge_case_tables().items():
        write_table(edge_case_dir, table, rows)
        write_table(empty_dir, table, [])
    return {
        "generated": generated_tables,
        "awkward": str(edge_case_dir),
        "empty": str(empty_dir),
    }


@pytest.fixture(scope="module")
def runs(spark, folders, request):
    """Run the selected cases concurrently, as one query on small tables leaves most cores idle."""

    def run_query(name, tables):
        return collect_types_and_rows(QUERIES[name](spark, folders[tables]))

    selected = [item for item in request.session.items if item.path == request.path]
    cases = [item.callspec.params for item in selected if "runs" in item.fixturenames]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


def assert_matches_sql_reference(name, data_dir, types, rows):
    statement, excluded_columns = SQL_REFERENCES[name]
    compared_types = [
        (column, dtype) for column, dtype in types if column not in excluded_columns
    ]
    compared_rows = [[row[column] for column, _ in compared_types] for row in rows]
    assert_matches_sql_statement(statement, data_dir, compared_types, compared_rows)
    assert all(
        math.isfinite(row[column]) for row in rows for column in excluded_columns
    )


@pytest.mark.parametrize("tables", ["generated", "awkward", "empty"])
@pytest.mark.parametrize("name", SQL_REFERENCES)
def test_query_matches_sql_reference(name, tables, folders, runs):
    assert_matches_sql_reference(name, folders[tables], *runs[name, tables].result())


@pytest.mark.parametrize("tables", ["awkward", "empty"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in SQL_REFERENCES]
)
def test_query_without_sql_reference_handles_edge_case_and_empty_tables(
    name, tables, runs
):
    _, rows = runs[name, tables].result()
    assert rows or tables == "empty"
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )


def test_reports_on_stored_facts_match_sql_references(spark, folders, warehouse):
    warehouse.facts.rebuild(QUERIES["stg_companyfacts"](spark, folders["awkward"]))
    for name in FACT_REPORTS.keys() & SQL_REFERENCES.keys():
        assert_matches_sql_reference(
            name, folders["awkward"], *collect_types_and_rows(report(warehouse, name))
        )
