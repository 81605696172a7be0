import json
import time

import pytest

from quarterbook.cli import main
from tests.support import (
    FIRST_RUN,
    SECOND_RUN,
    as_line,
    fact,
    make_facts_body,
    land_file,
    make_observation,
    collect_sorted_rows,
    submission,
    make_submissions_body,
)


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Run a CLI command, expanding ``@name`` to a temp path; return its exit status and output."""

    def run(command_line, *extra_args):
        status = main(
            [
                *(arg.replace("@", f"{tmp_path}/") for arg in command_line.split()),
                *extra_args,
            ]
        )
        return status, "".join(capsys.readouterr())

    return run


def write_downloaded_documents(folder, run_day, *observations):
    ticker_directory = {"0": {"cik_str": 1, "ticker": "AAA", "title": "Alder Works"}}
    land_file(folder, f"{run_day}/tickers.json", json.dumps(ticker_directory, indent=1))
    land_file(
        folder,
        f"{run_day}/companyfacts/CIK0000000001.json",
        make_facts_body(*observations),
    )
    land_file(
        folder,
        f"{run_day}/submissions/CIK0000000001.json",
        make_submissions_body("a-1"),
    )


def test_end_to_end_from_downloaded_files_to_refreshed_warehouse(
    spark, command, tmp_path
):
    ingest_args = "--documents @documents --tickers aaa --landing @landing"
    write_downloaded_documents(
        tmp_path / "documents", "20240215", make_observation(val=1)
    )
    assert command(f"run {ingest_args} --warehouse @house")[0] == 0
    status, output = command("smoke --warehouse @house")
    assert status == 0 and "value_is_double" in output and "trailing_sums" in output

    restated = make_observation(val=2, filed="2024-05-01")
    write_downloaded_documents(
        tmp_path / "documents", "20240515", restated, make_observation("2023-02-30")
    )
    assert command(f"ingest {ingest_args}")[0] == 0
    _, refresh_output = command("refresh --landing @landing --warehouse @house")
    assert (
        "merge raw/20240515/companyfacts.ndjson" in refresh_output
        and "20240215" not in refresh_output
    )
    assert "AAA" not in command(f"ingest {ingest_args}")[1]
    assert "2024-02-15" in command(f"ingest {ingest_args} --day 2024-02-15")[1]

    statement = """
        SELECT company_name, value FROM fact_full_build JOIN dim_company USING (cik)
        WHERE period_end_date IS NOT NULL
    """
    command("sql --warehouse @house --output @result", statement)
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "result"))) == [
        ("Alder Works", 2.0)
    ]

    command("publish --warehouse @house --view published_financials")
    published = collect_sorted_rows(
        spark.table("published_financials"), "concept_label", "value"
    )
    assert published == [("Revenue", 2.0), ("Revenue", 100.0)]

    status, output = command("validate --warehouse @house")
    assert status == 1 and "failed: period_end_date_not_null" in output
    assert "2023-03-31" in command("report ttm_revenue --warehouse @house")[1]
    assert "fact_full_build/data/" not in command("unused --warehouse @house")[1]
    command("compact --warehouse @house")
    assert "fact_full_build/data/" in command("unused --warehouse @house")[1]

    command("rollback 2024-05-15 --warehouse @house")
    assert command("catalog --warehouse @house --database by_command")[0] == 0
    assert collect_sorted_rows(spark.table("by_command.fact_full_build"), "value") == [
        (1.0,)
    ]
    assert "rows_after" in command("retain --warehouse @house")[1]


def test_append_only_load_and_table_maintenance(command, tmp_path):
    for run_day, period in ((FIRST_RUN, "2023-06-30"), (SECOND_RUN, "2023-09-30")):
        lines = [as_line(fact(period)), as_line(fact("2023-03-31", cik=str(run_day)))]
        land_file(
            tmp_path / "landing", f"raw/{run_day:%Y%m%d}/companyfacts.ndjson", *lines
        )
        command(
            "load --landing @landing --warehouse @house --partition-field period_end_date"
        )
        assert period in command(f"append --warehouse @house --day {run_day}")[1]

    partition_count_sql = (
        "SELECT count(*) || ' of 2023' FROM raw_companyfacts_by_period_end_date"
    )
    assert (
        "4 of"
        in command(
            "sql --warehouse @house",
            f"{partition_count_sql} WHERE partition_year = 2023",
        )[1]
    )
    fact_count_sql = "SELECT concat(count(*), ' facts') FROM fact_full_build"
    assert "files_after" in command("compact --warehouse @house")[1]
    assert "3 facts" in command("sql --warehouse @house", fact_count_sql)[1]
    command("consolidate raw_companyfacts --warehouse @house")
    command("backfill --warehouse @house --first 2023-01-01 --last 2023-03-31")
    assert "4 facts" in command("sql --warehouse @house", fact_count_sql)[1]
    assert command("validate --warehouse @house --sample")[0] == 0


def test_stream_processes_landed_files(command, tmp_path):
    land_file(
        tmp_path / "landing", "raw/20240215/submissions.ndjson", as_line(submission())
    )
    assert (
        command("stream load-submissions --inbox @landing --warehouse @house")[0] == 0
    )
    assert (
        "Alder Works" in command("sql --warehouse @house", "TABLE stg_submissions")[1]
    )


def test_usage_lists_users_active_in_last_week(command, tmp_path):
    # Minimal synthetic event logs.
    for user, days_ago in (("ann", 6), ("bo", 8)):
        sql_start_event = {
            "Event": "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
            "executionId": 0,
            "rootExecutionId": 0,
            "time": int(1000 * (time.time() - days_ago * 86_400)),
        }
        app_start_event = {"Event": "SparkListenerApplicationStart", "User": user}
        land_file(
            tmp_path / "logs",
            f"app-{user}",
            json.dumps(app_start_event),
            json.dumps(sql_start_event),
        )
    _, output = command("usage --event-logs @logs")
    assert "|ann " in output and "|bo " not in output


def test_named_query_prints_first_rows(command, generated_tables):
    status, output = command("--rows 3 query usage_top20 --data", generated_tables)
    assert status == 0 and "gb_scanned" in output and "top 3 rows" in output


def test_unknown_query_exits_with_usage_error(command):
    with pytest.raises(SystemExit, match="2"):
        command("query nonsense --data @data")
