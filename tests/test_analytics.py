import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from quarterbook.analytics import currencies, revenue, usage
from quarterbook.analytics.quarters import derive_discrete_quarters
from quarterbook.analytics.scan_cost import compare_scan_costs
from quarterbook.analytics.schedule import estimate_next_reports
from quarterbook.models.facts import quarterly_facts
from quarterbook.sources.event_log import read_query_log
from quarterbook.sources.inputs import QUERY_LOG
from quarterbook.sources.table import Table
from tests.support import (
    FIRST_RUN,
    REVENUES,
    THIRD_RUN,
    day,
    fact,
    make_facts_body,
    make_fetched_documents,
    make_df,
    land_file,
    make_observation,
    collect_sorted_rows,
    make_staged_facts,
    make_staged_submissions,
    submission,
)

PERIOD_END_DATES = [
    "2022-03-31",
    "2022-06-30",
    "2022-09-30",
    "2022-12-31",
    "2023-03-31",
    "2023-09-30",
]
QUARTERS_SCHEMA = "cik string, period_end_date date, revenue double"


def collect_column_by_period(df, column):
    return [value for _, value in collect_sorted_rows(df, "period_end_date", column)]


def make_quarters_df(spark, *revenues):
    return make_df(
        spark,
        [("1", day(end), value) for end, value in zip(PERIOD_END_DATES, revenues)],
        QUARTERS_SCHEMA,
    )


def test_null_value_counts_toward_trailing_row_window(spark):
    facts = make_staged_facts(spark, *map(fact, PERIOD_END_DATES, [1, 2, None, 4, 5]))
    assert collect_column_by_period(
        revenue.trailing_rows_sum(facts), "ttm_revenue"
    ) == [1, 3, 3, 7, 11]


def test_fourth_quarter_is_annual_total_minus_exactly_three_quarters(spark):
    facts = make_staged_facts(
        spark,
        *map(fact, PERIOD_END_DATES[:3], [10, 20, 30]),
        fact(PERIOD_END_DATES[0], 999, concept="us-gaap:SalesRevenueNet"),
        fact(PERIOD_END_DATES[3], 100, fp="FY"),
        fact(PERIOD_END_DATES[4], 50),
        fact("2023-12-31", 500, fp="FY"),
    )
    result_df = revenue.revenue_by_quarter(facts)
    assert collect_column_by_period(result_df, "revenue") == [10, 20, 30, 40, 50]
    assert collect_column_by_period(result_df, "derived") == [
        False,
        False,
        False,
        True,
        False,
    ]


def test_ttm_and_growth_are_null_when_a_quarter_is_missing(spark):
    quarters_df = make_quarters_df(spark, 10, 20, 0, 40, 50, 60)
    ttm_df = revenue.trailing_twelve_months(quarters_df)
    growth_df = revenue.growth_rates(quarters_df)
    assert collect_column_by_period(ttm_df, "ttm_revenue") == [
        None,
        None,
        None,
        70,
        110,
        None,
    ]
    assert collect_column_by_period(growth_df, "qoq_growth") == [
        None,
        1,
        -1,
        None,
        0.25,
        None,
    ]
    assert collect_column_by_period(growth_df, "yoy_growth") == [
        None,
        None,
        None,
        None,
        4,
        None,
    ]


def test_adding_a_large_company_does_not_shift_market_index(spark):
    rows = [
        ("small", day(PERIOD_END_DATES[2]), 10),
        ("small", day(PERIOD_END_DATES[3]), 20),
        ("large", day(PERIOD_END_DATES[3]), 5000),
        ("large", day(PERIOD_END_DATES[4]), 5500),
        ("alone", day(PERIOD_END_DATES[5]), 1),
        ("small", day(PERIOD_END_DATES[0]), -3),
    ]
    assert collect_sorted_rows(
        revenue.market_index(make_df(spark, rows, QUARTERS_SCHEMA))
    ) == [
        (day("2022-07-01"), 1, pytest.approx(50)),
        (day("2022-10-01"), 2, 100),
        (day("2023-01-01"), 1, pytest.approx(110)),
    ]


def test_discrete_quarters_are_derived_from_year_to_date_unless_reported(spark):
    year_to_date = [
        make_observation(*row, start="2022-01-01")
        for row in zip(PERIOD_END_DATES, [10, 30, 60])
    ]
    body = make_facts_body(
        *year_to_date, make_observation(PERIOD_END_DATES[2], 31, start="2022-07-01")
    )
    result_df = derive_discrete_quarters(
        make_fetched_documents(spark, facts=[(1, FIRST_RUN, body)]).facts
    )
    assert collect_column_by_period(result_df, "value") == [10, 20, 31]
    assert collect_column_by_period(result_df, "derived") == [False, True, False]


def test_implied_exchange_rates_apply_across_companies(spark):
    staged_df = make_staged_facts(
        spark,
        *[fact("2022-06-30", value) for value in (110, 220)],
        *[fact("2022-06-30", value, unit="EUR") for value in (100, 200)],
        fact("2021-06-30", 10, cik="2", unit="EUR"),
        fact("2023-06-30", 20, cik="2", unit="EUR/shares"),
    )
    rates = currencies.compute_implied_rates(staged_df)
    assert collect_sorted_rows(rates) == [("EUR", 2022, 1.1, 1)]
    converted_df = currencies.convert_to_dollars(quarterly_facts(staged_df), rates)
    assert collect_sorted_rows(converted_df, "rate_year", "dollar_value") == [
        (None, None),
        (2022, 22),
    ]


def test_report_is_overdue_only_if_missing_from_a_later_fetch(spark):
    staged_df = make_staged_submissions(
        spark,
        submission(cik="fetched in vain", run_date=THIRD_RUN),
        submission(cik="not fetched since"),
        submission(cik="recent", report_period="2024-06-30", filed="2024-08-09"),
        submission(cik="no reports", form="8-K"),
    )
    assert collect_sorted_rows(
        estimate_next_reports(staged_df, THIRD_RUN), "cik", "expected_on", "status"
    ) == [
        ("fetched in vain", day("2024-04-10"), "overdue"),
        ("not fetched since", day("2024-04-10"), "due"),
        ("recent", day("2024-11-08"), "waiting"),
    ]


def test_usage_is_aggregated_in_utc_regardless_of_session_timezone(spark):
    pacific_session = spark.newSession()
    pacific_session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    jobs = [
        (1, datetime(2025, 2, 22, tzinfo=timezone.utc), "ann", "SELECT", 1_005_000_000),
        (
            2,
            datetime(2025, 2, 21, 23, 59, tzinfo=timezone.utc),
            "ann",
            "SELECT",
            10**12,
        ),
    ]
    query_log = make_df(pacific_session, jobs, QUERY_LOG.schema)
    assert collect_sorted_rows(usage.recent_usage(query_log, datetime(2025, 3, 1))) == [
        ("ann", 1, 1.01)
    ]
    windows = collect_sorted_rows(
        usage.sliding_usage(query_log).filter("queries = 1"), "window_start"
    )
    assert windows == [(day("2025-02-15"),), (day("2025-02-22"),)]


def test_usage_is_sorted_by_bytes_scanned_descending(spark):
    now = datetime(2025, 3, 1, tzinfo=timezone.utc)
    bytes_by_user = {"unknown": None, "light": 10**9, None: 10**10, "heavy": 10**10}
    jobs = [
        (1, now, user, "SELECT", bytes_scanned)
        for user, bytes_scanned in bytes_by_user.items()
    ]
    report = usage.recent_usage(make_df(spark, jobs, QUERY_LOG.schema), now)
    assert [row.user_email for row in report.collect()] == [
        "heavy",
        None,
        "light",
        "unknown",
    ]


def test_parses_event_logs_into_query_log(spark, tmp_path):
    def make_sql_event(execution_id, root_execution_id, plan_node):
        return {
            "Event": "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
            "executionId": execution_id,
            "rootExecutionId": root_execution_id,
            "time": 1000 * execution_id,
            "physicalPlanDescription": f"== Physical Plan ==\n(1) {plan_node}",
        }

    def make_stage_events(stage_id, root_execution_id, *task_bytes):
        yield {
            "Event": "SparkListenerStageSubmitted",
            "Stage Info": {"Stage ID": stage_id},
            "Properties": {"spark.sql.execution.root.id": str(root_execution_id)},
        }
        for bytes_read in task_bytes:
            metrics = {"Input Metrics": {"Bytes Read": bytes_read}}
            yield {
                "Event": "SparkListenerTaskEnd",
                "Stage ID": stage_id,
                "Task Metrics": metrics,
            }

    # Minimal synthetic event logs: a single-file log and a rolling log split across two files.
    app_start = {"Event": "SparkListenerApplicationStart"}
    event_logs = {
        "app-1": [
            app_start | {"User": "ann"},
            make_sql_event(0, 0, "Scan parquet"),
            *make_stage_events(0, 0, 5, 6),
        ],
        "eventlog_v2_app-2/events_1_app-2": [
            app_start | {"User": "bo"},
            make_sql_event(0, 0, "Execute InsertIntoHadoopFsRelationCommand"),
            make_sql_event(1, 0, "Scan parquet"),
            make_sql_event(2, 2, "Execute CreateViewCommand"),
        ],
        "eventlog_v2_app-2/events_2_app-2": [
            *make_stage_events(0, 0, 100),
            *make_stage_events(0, 0, 20),
            *make_stage_events(1, 0, 3),
        ],
    }
    for path, events in event_logs.items():
        land_file(tmp_path, path, *map(json.dumps, events))

    query_log = read_query_log(spark, str(tmp_path))
    assert query_log.dtypes == make_df(spark, [], QUERY_LOG.schema).dtypes
    assert collect_sorted_rows(
        query_log, "user_email", "statement_type", "total_bytes_processed"
    ) == [
        ("ann", "SELECT", 11),
        ("bo", "COMMAND", 0),
        ("bo", "INSERT", 123),
    ]


def test_company_lookup_scans_90_percent_fewer_bytes_only_if_sorted(spark, warehouse):
    yearly_facts = make_staged_facts(
        spark, *[fact(f"{year}-12-31") for year in range(2017, 2022)]
    )
    cik_col = F.explode(F.sequence(F.lit(100_000), F.lit(299_999)))
    company_facts = yearly_facts.withColumn("n", cik_col).withColumns(
        {
            "cik": F.col("n").cast("string"),
            "value": F.sqrt("n"),
            "loaded_on": F.col("run_date"),
        }
    )
    table = warehouse.facts
    table.store(company_facts)
    full_scan, recent_scan, lookup_scan = compare_scan_costs(
        table, "123456", REVENUES, day("2020-01-01")
    ).collect()

    assert [scan.rows_returned for scan in (full_scan, recent_scan, lookup_scan)] == [
        1_000_000,
        400_000,
        2,
    ]
    assert full_scan.saving == 0 and full_scan.bytes_read == pytest.approx(
        full_scan.file_bytes, rel=0.2
    )
    assert recent_scan.files_read < full_scan.files_read
    assert recent_scan.saving == pytest.approx(0.6, abs=0.1)
    assert lookup_scan.meets_target and not recent_scan.meets_target

    unsorted_df = table.storage.read().sortWithinPartitions(
        "period_year", "role", F.xxhash64("cik")
    )
    Table(spark, table.storage.location, table.storage.partition_by).overwrite(
        unsorted_df
    )
    assert (
        not compare_scan_costs(table, "123456", REVENUES, day("2020-01-01"))
        .collect()[-1]
        .meets_target
    )
