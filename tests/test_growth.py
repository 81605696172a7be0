"""Scalability tests: larger tables produce more tasks, not larger ones, with no redundant work."""

import pyarrow.parquet as pq
import pytest

from quarterbook.catalog import named_queries
from quarterbook.concepts import COST_OF_REVENUE, GROSS_PROFIT, NET_INCOME, REVENUES
from quarterbook.ingest.facts import extract_dated_observations, extract_selected_facts
from quarterbook.models.queries import facts_normalized
from quarterbook.operators import execution
from quarterbook.quality import audits
from quarterbook.sources.inputs import LANDED_LINES, RAW_FACTS, RAW_SUBMISSIONS
from tests import support
from tests.support import (
    FIRST_RUN,
    SECOND_RUN,
    THIRD_RUN,
    fact,
    collect_sorted_rows,
    submission,
)

RUNS = (FIRST_RUN, SECOND_RUN, THIRD_RUN)
FILES, COPIES = 16, 10
RAW_ROWS = FILES * COPIES * len(RUNS)
SORTING_QUERIES = [
    "facts_normalized",
    "facts_by_fiscal_period",
    "facts_with_company_version",
    "financials_star_report",
    "gross_profit_check",
    "income_statement_wide",
    "incremental_loss_audit",
    "latest_financials",
    "margin_percentiles",
    "validation_sample",
    "value_outliers",
    "reporting_gaps",
    "revenue_leaders",
    "raw_retention",
    "daily_refresh_restart",
    "run_rollback",
    "catalog_publish",
]
ROW_COUNTERS = ("number of output rows", "records read")
MAX_SORT_ROWS_PER_TASK = 400
FACT_QUERIES = [
    "facts_by_fiscal_period",
    "facts_with_company_version",
    "financials_star_report",
    "gross_profit_check",
    "income_statement_wide",
    "incremental_loss_audit",
    "latest_financials",
    "margin_percentiles",
    "validation_sample",
    "value_outliers",
    "reporting_gaps",
    "revenue_leaders",
]


@pytest.fixture(scope="module")
def many_files(tmp_path_factory):
    folder = tmp_path_factory.mktemp("many_files")
    facts = [fact(run_date=run_date) for run_date in RUNS] * COPIES
    for part in range(FILES):
        support.write_table(
            folder / f"{RAW_FACTS.name}.parquet", RAW_FACTS, facts, f"part-{part}"
        )
    support.write_table(folder, RAW_SUBMISSIONS, [submission()])
    line = (1, "raw/20241202/companyfacts.ndjson", support.as_line(fact()))
    support.write_table(folder, LANDED_LINES, [line])
    return str(folder)


@pytest.fixture(scope="module")
def large_splits(spark):
    """Return a session that packs files into default-size splits, as Spark does for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    session.conf.set("spark.sql.files.openCostInBytes", "4m")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


def test_small_split_scan_preserves_caller_session_and_config(large_splits, many_files):
    original_conf = large_splits.conf.getAll
    raw_df = RAW_FACTS.read(large_splits, many_files)
    raw_df.createOrReplaceTempView("in_splits")
    assert raw_df.rdd.getNumPartitions() == 4
    assert collect_sorted_rows(large_splits.sql("SELECT count(*) FROM in_splits")) == [
        (RAW_ROWS,)
    ]
    assert large_splits.conf.getAll == original_conf


@pytest.mark.parametrize("name", SORTING_QUERIES)
def test_each_task_reads_less_than_half_of_raw_table(
    spark, large_splits, many_files, name
):
    query = named_queries()[name]
    events = support.capture_spark_events(
        spark, lambda: query(large_splits, many_files).collect()
    )
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    rows_read = [metrics["Input Metrics"]["Records Read"] for metrics in task_metrics]
    assert sum(rows_read) >= RAW_ROWS
    assert max(rows_read) < RAW_ROWS / 2


def write_row_groups(folder, *row_groups):
    path = folder / f"{RAW_FACTS.name}.parquet"
    path.mkdir()
    for part, facts in enumerate(row_groups):
        pq.write_table(
            support.make_arrow_table(facts, RAW_FACTS.schema),
            path / f"part-{part}.parquet",
        )
    support.write_table(folder, RAW_SUBMISSIONS, [submission(form="10-K")])
    return str(folder)


def get_sort_input_metric_ids(plan, is_sort_input=False):
    """Yield the accumulator IDs of the metrics that count input rows to a plan's Sort nodes."""
    metric_ids = [
        m["accumulatorId"] for m in plan["metrics"] if m["name"] in ROW_COUNTERS
    ]
    if is_sort_input:
        yield from metric_ids
    for child in plan["children"]:
        yield from get_sort_input_metric_ids(
            child, plan["nodeName"] == "Sort" or (is_sort_input and not metric_ids)
        )


def collect_rows_and_max_sort_size(spark, query, folder):
    """Return the query's rows and the maximum number of rows sorted by a single task."""
    rows = []
    events = support.capture_spark_events(
        spark, lambda: rows.extend(collect_sorted_rows(query(spark, folder)))
    )
    plans = [event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event]
    metric_ids = {
        metric_id for plan in plans for metric_id in get_sort_input_metric_ids(plan)
    }
    tasks = [event["Task Info"] for event in events if "Task Metrics" in event]
    sort_sizes = [
        m["Update"]
        for task in tasks
        for m in task["Accumulables"]
        if m["ID"] in metric_ids
    ]
    return rows, max(map(int, sort_sizes))


@pytest.fixture(scope="module")
def one_row_group(tmp_path_factory):
    facts = [
        fact(
            f"{year}-12-31",
            run_date.month * (1000 if year == 2020 else 1),
            cik=f"{company:010}",
            concept=concept,
            fp="FY",
            filed=str(run_date),
            run_date=run_date,
        )
        for company in (1, 2)
        for concept in (REVENUES, COST_OF_REVENUE, GROSS_PROFIT, NET_INCOME, None)
        for year in range(2014, 2024)
        for run_date in RUNS
    ]
    return write_row_groups(tmp_path_factory.mktemp("one_row_group"), facts * 5)


@pytest.mark.parametrize("name", FACT_QUERIES)
def test_large_row_group_sort_is_split_across_tasks(
    spark, one_row_group, monkeypatch, name
):
    query = named_queries()[name]
    expected = collect_sorted_rows(query(spark, one_row_group))
    monkeypatch.setattr(execution, "MAX_SORTED_ROWS", MAX_SORT_ROWS_PER_TASK)
    monkeypatch.setattr(execution, "_SMALLEST_ROW_BYTES", 0)
    rows, max_sort_size = collect_rows_and_max_sort_size(spark, query, one_row_group)
    assert rows and rows == expected
    assert max_sort_size <= MAX_SORT_ROWS_PER_TASK


def test_skewed_key_in_large_row_groups_is_not_shuffled_to_one_task(
    spark, tmp_path, monkeypatch
):
    duplicates = [fact()] * (2 * MAX_SORT_ROWS_PER_TASK)
    folder = write_row_groups(tmp_path, duplicates, duplicates)
    monkeypatch.setattr(execution, "MAX_SORTED_ROWS", MAX_SORT_ROWS_PER_TASK)
    monkeypatch.setattr(execution, "_SMALLEST_ROW_BYTES", 0)
    rows, max_sort_size = collect_rows_and_max_sort_size(
        spark, facts_normalized, folder
    )
    assert len(rows) == 1
    assert max_sort_size == len(duplicates)


@pytest.fixture(scope="module")
def busy_filer(tmp_path_factory):
    """Write one fact and a single row group of many filings for a company renamed in every run."""
    folder = tmp_path_factory.mktemp("busy_filer")
    filings = [
        submission(
            f"a-{n}",
            company_name=name,
            filed=f"2024-{month}-{n % 28 + 1}",
            run_date=run_date,
        )
        for run_date, name, month in zip(
            RUNS, ("Alder Works", "Birch Works", "Cedar Works"), (1, 4, 3)
        )
        for n in range(MAX_SORT_ROWS_PER_TASK)
    ]
    filings.append(
        submission(company_name="Acorn Works", filed=None, run_date=THIRD_RUN)
    )
    path = folder / f"{RAW_SUBMISSIONS.name}.parquet"
    pq.write_table(support.make_arrow_table(filings, RAW_SUBMISSIONS.schema), path)
    support.write_table(folder, RAW_FACTS, [fact(filed="2024-03-01")])
    return str(folder)


def test_company_versions_are_found_without_sorting_all_filings(spark, busy_filer):
    query = named_queries()["facts_with_company_version"]
    rows, max_sort_size = collect_rows_and_max_sort_size(spark, query, busy_filer)
    assert [row[-2:] for row in rows] == [("Alder Works", support.day("2024-01-28"))]
    assert max_sort_size <= MAX_SORT_ROWS_PER_TASK


def test_company_names_are_found_without_sorting_all_filings(spark, busy_filer):
    query = named_queries()["financials_star_report"]
    rows, max_sort_size = collect_rows_and_max_sort_size(spark, query, busy_filer)
    assert [row[3:5] for row in rows] == [("Birch Works", True)]
    assert max_sort_size <= MAX_SORT_ROWS_PER_TASK


def test_duplicate_accessions_are_found_in_one_shuffle(spark):
    filings = [submission(f"a-{n}", cik=cik) for n in range(200) for cik in ("1", "2")]
    duplicates_df = audits.find_duplicate_accessions(
        support.make_staged_submissions(spark, *filings)
    )
    assert support.count_rows_written(spark, duplicates_df.collect) <= len(filings)
    assert set(
        collect_sorted_rows(duplicates_df, "n_companies", "n_tickers", "cause")
    ) == {(2, 1, "joint")}


def test_reload_audit_shuffles_each_record_once(spark):
    facts = [fact(val=n, run_date=run_date) for n in range(200) for run_date in RUNS]
    raw_df = support.raw_facts(spark, *facts)
    profile_df = audits.reload_profile(raw_df, tuple(raw_df.drop("run_date").columns))
    assert support.count_rows_written(spark, profile_df.collect) < len(facts)
    assert collect_sorted_rows(profile_df) == [
        (FIRST_RUN, 200, 200, 200, 1, 1),
        (SECOND_RUN, 200, 200, 0, 1, 0),
        (THIRD_RUN, 200, 200, 0, 1, 0),
    ]


def test_large_merge_does_not_shuffle_facts_of_unaffected_companies(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("quarterbook.models.fact_table.MAX_BROADCAST_BYTES", 0)
    warehouse.facts.rebuild(
        support.make_staged_facts(spark, *(fact(cik=str(n)) for n in range(500)))
    )
    restated_df = support.make_staged_facts(
        spark, fact(cik="7", val=5, filed="2024-05-01")
    )
    assert (
        support.count_rows_written(spark, lambda: warehouse.facts.merge(restated_df))
        < 50
    )
    assert (
        support.collect_sorted_values(warehouse.facts.read(), "value")
        == [5] + [100] * 499
    )


def test_keep_empty_retains_documents_without_dated_observations(spark):
    dated = support.make_observation()
    undated = support.make_observation(None, fy=None)
    bodies = [
        support.make_facts_body(dated),
        support.make_facts_body(undated),
        support.make_facts_body(),
        "{}",
    ]
    documents = support.make_fetched_documents(
        spark, [(n, FIRST_RUN, body) for n, body in enumerate(bodies)]
    )
    observations_df = extract_dated_observations(
        extract_selected_facts(documents.facts), keep_empty=True
    )
    assert collect_sorted_rows(
        observations_df, "fetch_id", "mode", "period_end_date"
    ) == [
        (0, "target", "2023-03-31"),
        (1, "target", None),
        (2, "target", None),
        (3, "none", None),
    ]
