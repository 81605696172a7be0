"""Test data builders and result comparison helpers. All companies and figures are synthetic."""

import json
import math
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

from quarterbook.models.staging import stage_facts, stage_submissions
from quarterbook.sources.documents import Documents
from quarterbook.sources.event_log import recorded_events
from quarterbook.sources.files import Folder
from quarterbook.sources.inputs import (
    FACT_DOCUMENTS,
    RAW_FACTS,
    RAW_SUBMISSIONS,
    TICKER_DIRECTORY,
)
from quarterbook.sql_statements import statement

REVENUES = "us-gaap:Revenues"
FIRST_RUN = date(2024, 2, 15)
SECOND_RUN = date(2024, 5, 15)
THIRD_RUN = date(2024, 8, 15)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

day = date.fromisoformat


def fact(period="2023-03-31", val=100, **changes):
    """Build a raw fact with valid defaults, overridden by ``changes``."""
    return {
        "cik": "0000000001",
        "ticker": "AAA",
        "concept": REVENUES,
        "unit": "USD",
        "period_end_date": period,
        "val": None if val is None else str(val),
        "accn": "a-1",
        "fy": "2023",
        "fp": "Q1",
        "form": "10-Q",
        "filed": "2024-01-10",
        "run_date": FIRST_RUN,
        **changes,
    }


def submission(accession_no="a-1", **changes):
    """Build a raw submission with valid defaults, overridden by ``changes``."""
    return {
        "cik": "0000000001",
        "ticker": "AAA",
        "company_name": "Alder Works",
        "accession_no": accession_no,
        "form": "10-Q",
        "filed": "2024-01-10",
        "report_period": "2023-12-31",
        "run_date": FIRST_RUN,
        **changes,
    }


def as_line(row):
    """Serialize a raw row as a JSON line for a landing file, omitting ``run_date``."""
    return json.dumps(
        {name: value for name, value in row.items() if name != "run_date"}
    )


def make_observation(end="2023-03-31", val=100, **changes):
    """Build a facts document observation with valid defaults, overridden by ``changes``."""
    defaults = {
        "accn": "a-1",
        "fy": 2023,
        "fp": "Q1",
        "form": "10-Q",
        "filed": "2024-01-10",
    }
    return {"end": end, "val": val, **defaults, **changes}


def make_facts_body(*observations):
    """Build a JSON facts document containing the given USD revenue observations."""
    return json.dumps(
        {"facts": {"us-gaap": {"Revenues": {"units": {"USD": observations}}}}}
    )


def make_submissions_body(*accession_numbers):
    """Build a JSON submissions document with one 10-Q filing per accession number."""
    n_filings = len(accession_numbers)
    recent = {
        "accessionNumber": accession_numbers,
        "form": ["10-Q"] * n_filings,
        "filingDate": ["2024-01-10"] * n_filings,
        "reportDate": ["2023-12-31"] * n_filings,
    }
    return json.dumps({"companyName": "Alder Works", "filings": {"recent": recent}})


def make_arrow_table(rows, schema):
    """Build an Arrow table from dicts or tuples and a flat schema such as ``"a int, b date"``."""
    columns = [column.split() for column in schema.split(",")]
    names = [name for name, _ in columns]
    records = [row if isinstance(row, dict) else dict(zip(names, row)) for row in rows]
    return pa.Table.from_pylist(
        records, pa.schema([(n, _ARROW_TYPES[t]) for n, t in columns])
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def raw_facts(spark, *rows):
    return make_df(spark, rows, RAW_FACTS.schema)


def raw_submissions(spark, *rows):
    return make_df(spark, rows, RAW_SUBMISSIONS.schema)


def make_staged_facts(spark, *rows):
    return stage_facts(raw_facts(spark, *rows))


def make_staged_submissions(spark, *rows):
    return stage_submissions(raw_submissions(spark, *rows))


def make_fetched_documents(spark, facts=(), submissions=()):
    """Build ``Documents`` from ``(cik, run_date, body)`` tuples given in fetch order."""

    def make_documents_df(fetches):
        rows = [
            (n, f"{cik:010}", run_date, body)
            for n, (cik, run_date, body) in enumerate(fetches)
        ]
        return make_df(spark, rows, FACT_DOCUMENTS.schema)

    cik_by_ticker = {"AAA": 1, "AAB": 1, "BBB": 2, "CCC": 3}
    entries = {
        ticker: {"ticker": ticker, "cik_str": cik}
        for ticker, cik in cik_by_ticker.items()
    }
    directory_df = make_df(spark, [(0, json.dumps(entries))], TICKER_DIRECTORY.schema)
    return Documents(
        directory_df, make_documents_df(facts), make_documents_df(submissions)
    )


def write_table(data_dir, table, rows, name=None):
    """Write an input table in multiple Parquet row groups so that Spark can split it."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    path = Path(data_dir) / f"{name or table.name}.parquet"
    pq.write_table(make_arrow_table(rows, table.schema), path, row_group_size=500)


def land_file(landing_dir, path, *lines):
    file = Path(landing_dir) / path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes("".join(f"{line}\n" for line in lines).encode())


@contextmanager
def stopped_before_publishing(table_name):
    """Inject a failure between writing and publishing a table's files; assert the block raises."""
    original_create_text = Folder.create_text

    def failing_create_text(folder, relative, text):
        if folder.location.endswith(f"/{table_name}"):
            raise OSError("stopped on purpose")
        original_create_text(folder, relative, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(Folder, "create_text", failing_create_text)
        yield


def capture_spark_events(spark, action):
    """Run ``action`` and return the Spark events logged while it ran."""
    with recorded_events(spark) as log_path:
        action()
    lines = spark.read.text(log_path, recursiveFileLookup=True)
    return [json.loads(line) for (line,) in lines.collect()]


def count_rows_written(spark, action):
    """Count the output and shuffle records written by ``action``."""
    task_metrics = [
        event["Task Metrics"]
        for event in capture_spark_events(spark, action)
        if "Task Metrics" in event
    ]
    shuffle_records = sum(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for metrics in task_metrics
    )
    return shuffle_records + sum(
        metrics["Output Metrics"]["Records Written"] for metrics in task_metrics
    )


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, with nulls first."""
    return _sort_rows(tuple(row) for row in df.select(*columns or "*").collect())


def collect_sorted_values(df, column):
    return [value for (value,) in collect_sorted_rows(df, column)]


def collect_types_and_rows(df):
    """Return a DataFrame's dtypes and rows, collecting through Arrow for thread safety.

    ``collect`` silently truncates its result when another thread first uses Spark ML.
    """
    return df.dtypes, [Row(**record) for record in df.toArrow().to_pylist()]


def assert_matches_sql_statement(name, data_dir, dtypes, rows):
    """Assert that ``dtypes`` and ``rows`` match the DuckDB result of SQL statement ``name``."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        cursor = connection.execute(statement(name))
        spark_type_names = {"VARCHAR": "string", "INTEGER": "int"}
        expected_dtypes = [
            (column, spark_type_names.get(str(duckdb_type), str(duckdb_type).lower()))
            for column, duckdb_type, *_ in cursor.description
        ]
        expected_rows = _sort_rows(cursor.fetchall())
    assert dtypes == expected_dtypes
    for actual, expected in zip(_sort_rows(map(tuple, rows)), expected_rows):
        assert all(
            map(_values_match, actual, expected)
        ), f"found {actual}, stated {expected}"
    assert len(rows) == len(expected_rows)


def _sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
