"""Tests for reading published tables by name from a session that does not use the library."""

from pathlib import Path

from quarterbook.plans.publication import PUBLISHED_TOMBSTONES, publish_run
from quarterbook.sources.landing import FACTS, SUBMISSIONS
from tests.support import (
    FIRST_RUN,
    SECOND_RUN,
    fact,
    raw_facts,
    raw_submissions,
    collect_sorted_rows,
    stopped_before_publishing,
    submission,
    collect_sorted_values,
)


def test_separate_session_reads_published_runs_with_partition_pruning(spark, warehouse):
    overrides = {"run_date": SECOND_RUN, "filed": "2024-05-01"}
    first_batch = [
        fact("2019-12-31", 1),
        fact("2020-01-01", 2),
        fact(val=3),
        fact(None, 4),
    ]
    second_batch = [
        fact(period, 5 + n, **overrides)
        for n, period in enumerate(("2019-12-31", "2020-01-01"))
    ]
    second_batch.append(fact(fp=None, form="8-K", **overrides))
    warehouse.import_raw(FACTS, raw_facts(spark, *first_batch, *second_batch))
    warehouse.import_raw(SUBMISSIONS, raw_submissions(spark, submission()))
    reader = spark.newSession()

    def read_values(condition="true"):
        df = reader.sql(f"SELECT * FROM filed.fact_full_build WHERE {condition}")
        return collect_sorted_values(df, "value")

    validation, revenue = publish_run(warehouse, "filed", FIRST_RUN)
    assert validation.failures == ("period_end_date_not_null",)
    assert collect_sorted_rows(revenue) == [(4, 1)]
    with stopped_before_publishing(PUBLISHED_TOMBSTONES):
        publish_run(warehouse, "filed", SECOND_RUN)
    assert read_values() == [1, 2, 3, 4]

    publish_run(warehouse, "filed", SECOND_RUN)
    assert read_values() == [4, 5, 6]
    assert collect_sorted_rows(reader.table("filed.dim_company")) == [
        ("0000000001", "Alder Works", "AAA")
    ]
    assert collect_sorted_values(
        reader.table("filed.dim_concept"), "concept_label"
    ) == ["Revenue"]

    for file in Path(warehouse.facts.storage.location).glob(
        "data/*/period_year=2019/*/part-*"
    ):
        file.write_text("ruined for this test")
    assert read_values("period_end_date >= '2020-01-01'") == [6]
