"""Tests for the build, refresh and smoke check jobs and the end-to-end pipeline."""

import pytest
from pyspark.sql import functions as F

from quarterbook.ingest.tickers import watchlist
from quarterbook.models import names
from quarterbook.plans.build import TEST_RESULTS, build
from quarterbook.plans.end_to_end import VALIDATION_RESULTS, build_from_raw, run_all
from quarterbook.plans.load import load
from quarterbook.plans.refresh import refresh
from quarterbook.plans.smoke import smoke
from quarterbook.plans.warehouse import LOAD_LOG
from quarterbook.quality.verdict import ChecksFailedError
from quarterbook.sources.landing import FACTS, SUBMISSIONS
from quarterbook.sources.table import Table
from tests.support import (
    FIRST_RUN,
    REVENUES,
    as_line,
    fact,
    make_facts_body,
    make_fetched_documents,
    land_file,
    make_observation,
    raw_facts,
    raw_submissions,
    collect_sorted_rows,
    make_staged_facts,
    stopped_before_publishing,
    submission,
    make_submissions_body,
    collect_sorted_values,
)


def get_models_with_status(status, result):
    return set(
        collect_sorted_values(result.report.filter(F.col("status") == status), "model")
    )


def test_clean_build_passes_and_registers_view_per_model(spark, warehouse):
    raw_dfs = raw_facts(spark, fact(), fact()), raw_submissions(spark, submission())
    result = build(warehouse, *raw_dfs, view_prefix="clean_")
    result.raise_on_failure()
    assert len(get_models_with_status("passed", result)) == 7
    for model, row_count in collect_sorted_rows(result.report, "model", "row_count"):
        assert spark.table(f"clean_{model}").count() == row_count
    assert collect_sorted_values(warehouse.read(TEST_RESULTS), "passed") == [True] * 8


def test_failed_data_test_skips_only_downstream_models(spark, warehouse):
    raw_dfs = raw_facts(spark, fact(), fact("2023")), raw_submissions(
        spark, submission()
    )
    result = build(warehouse, *raw_dfs, view_prefix="dirty_")

    skipped = {names.NORMALIZED_FACTS, names.CONCEPTS, names.FACTS}
    assert get_models_with_status("failed", result) == {names.STAGED_FACTS}
    assert get_models_with_status("skipped", result) == skipped
    assert not skipped & set(warehouse.table_names())
    assert not any(spark.catalog.tableExists(f"dirty_{model}") for model in skipped)
    assert warehouse.snapshot.read().count() == 1
    with pytest.raises(ChecksFailedError, match="period_end_date not_null"):
        result.raise_on_failure()


@pytest.mark.parametrize(
    ("accession_no", "failed"), [("b-1", names.FACTS), (None, names.STAGED_SUBMISSIONS)]
)
def test_orphan_rows_fail_facts_model_unless_companies_model_is_skipped(
    spark, warehouse, accession_no, failed
):
    raw_dfs = raw_facts(spark, fact()), raw_submissions(
        spark, submission(accession_no, cik="other")
    )
    assert get_models_with_status("failed", build(warehouse, *raw_dfs)) == {failed}


def test_end_to_end_pipeline_can_be_retried_after_failure(spark, warehouse, landing):
    body = make_facts_body(
        make_observation(val=1),
        make_observation("2023-06-30", 2),
        make_observation(None, 3),
    )
    documents = make_fetched_documents(
        spark,
        facts=[
            (1, FIRST_RUN, body),
            (2, FIRST_RUN, make_facts_body(make_observation(val=4))),
        ],
        submissions=[(1, FIRST_RUN, make_submissions_body("a-1", None))],
    )

    def run_pipeline():
        return run_all(warehouse, documents, watchlist(spark, "AAA,BBB"), landing)

    with stopped_before_publishing(LOAD_LOG):
        run_pipeline()
    assert names.COMPANIES not in warehouse.table_names()
    with stopped_before_publishing(VALIDATION_RESULTS):
        run_pipeline()
    results = run_pipeline()

    assert collect_sorted_values(warehouse.facts.read(), "value") == [1, 2, 4]
    assert warehouse.raw_rows(FACTS).count() == 4
    assert warehouse.snapshot.read().count() == 1
    quarantined_df = warehouse.quarantine(names.STAGED_FACTS).read()
    assert collect_sorted_rows(quarantined_df, "value", "reason") == [
        (3, "period_end_date is null")
    ]
    assert warehouse.quarantine(names.STAGED_SUBMISSIONS).read().count() == 1
    assert results.build.failures == (f"{names.FACTS}.cik relationships",)
    assert results.validation.passed
    assert warehouse.read(VALIDATION_RESULTS).count() == 4


def test_refresh_resumes_from_failed_merge(warehouse, landing):
    land_file(landing, "raw/20240215/companyfacts.ndjson", as_line(fact(val=1)))
    land_file(landing, "raw/20240215/submissions.ndjson", as_line(submission()))
    load(warehouse, landing)
    build_from_raw(warehouse, screen=True)
    assert refresh(warehouse, landing) == []

    new_facts = [
        fact(val=2, filed="2024-05-01"),
        fact(val=3, concept="own:Fees"),
        fact("undated", 4),
    ]
    renamed_submission = submission("a-2", company_name="Birch", filed="2024-05-01")
    land_file(landing, "raw/20240515/companyfacts.ndjson", *map(as_line, new_facts))
    land_file(landing, "raw/20240515/submissions.ndjson", as_line(renamed_submission))
    with stopped_before_publishing(names.FACTS):
        refresh(warehouse, landing, screen=True)
    assert collect_sorted_values(warehouse.facts.read(), "value") == [1]

    steps = refresh(warehouse, landing, screen=True)
    assert [(step.file.dataset, step.stage) for step in steps] == [
        (FACTS, "merge"),
        (SUBMISSIONS, "load"),
        (SUBMISSIONS, "merge"),
    ]
    assert refresh(warehouse, landing) == []
    assert collect_sorted_values(warehouse.facts.read(), "value") == [2, 3]
    assert collect_sorted_values(
        warehouse.quarantine(names.STAGED_FACTS).read(), "value"
    ) == [4]
    assert collect_sorted_values(warehouse.read(names.CONCEPTS), "concept") == [
        "own:Fees",
        REVENUES,
    ]
    assert collect_sorted_values(warehouse.companies.read(), "company_name") == [
        "Birch"
    ]
    assert collect_sorted_values(warehouse.snapshot.read(), "company_name") == [
        "Alder Works",
        "Birch",
    ]


def test_all_smoke_checks_fail_on_empty_warehouse(warehouse):
    result = smoke(warehouse)
    assert (
        collect_sorted_rows(result.report, "row_count", "passed") == [(None, False)] * 7
    )
    assert len(result.failures) == 6


def test_smoke_check_reports_unreadable_table(spark, warehouse, tmp_path):
    warehouse.table(names.CONCEPTS).overwrite(spark.range(1))
    assert f"{names.CONCEPTS} exists" not in smoke(warehouse).failures
    for file in tmp_path.rglob("part-*"):
        file.write_text("ruined for this test")
    assert f"{names.CONCEPTS} exists" in smoke(warehouse).failures


def test_smoke_check_infers_partitioning_and_clustering_from_files(spark, warehouse):
    def get_failures_and_warnings():
        result = smoke(warehouse)
        failures = [name for name in result.failures if name.startswith(names.FACTS)]
        return failures, list(result.warnings)

    warehouse.facts.rebuild(make_staged_facts(spark, *[fact(cik=cik) for cik in "123"]))
    stored_df = warehouse.facts.storage.read()
    location = warehouse.facts.storage.location
    assert get_failures_and_warnings() == ([], [])

    unclustered_df = stored_df.coalesce(1).sortWithinPartitions(
        "period_year", "role", F.desc("cik")
    )
    Table(spark, location, partition_by=("period_year", "role")).overwrite(
        unclustered_df
    )
    assert get_failures_and_warnings() == ([], [f"{names.FACTS} clustered"])

    Table(spark, location, cluster_by=("cik",)).overwrite(stored_df)
    assert get_failures_and_warnings() == ([f"{names.FACTS} partitioned"], [])
