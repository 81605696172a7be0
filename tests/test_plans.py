"""Tests for the physical plan properties the library relies on to scale to large clusters."""

import re

import pytest
from pyspark.sql import functions as F

from quarterbook.catalog import named_queries
from quarterbook.operators.joins import lookup
from quarterbook.plans.smoke import check_layout
from quarterbook.session import default_settings
from tests.support import capture_spark_events, count_rows_written


@pytest.fixture
def plan_of(spark, generated_tables, capsys):
    def explain(name):
        named_queries()[name](spark, generated_tables).explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_nodes(plan):
    """Return the operator names in a formatted plan, with children before their parents."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("stg_companyfacts", 0),
        ("facts_normalized", 1),
        ("facts_as_of", 1),
        ("contested_facts", 1),
        ("dim_company", 1),
        ("filings_deduplicated", 1),
        ("usage_top20", 1),
        ("ttm_revenue", 2),
        ("ttm_revenue_strict", 2),
        ("revenue_growth", 2),
        ("fact_run_changes", 2),
        ("restatement_history", 2),
    ],
)
def test_query_scans_once_and_aggregates_in_jvm_before_first_shuffle(
    plan_of, name, shuffles
):
    nodes = parse_plan_nodes(plan_of(name))
    assert nodes.count("Scan") == 1
    assert nodes.count("Exchange") == shuffles
    assert not shuffles or nodes[nodes.index("Exchange") - 1].endswith("Aggregate")
    assert not any("Python" in node or "Join" in node for node in nodes)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("ttm_revenue", "In(concept"),
        ("income_statement_wide", "In(concept"),
        ("usage_by_user", "GreaterThanOrEqual(creation_time"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, pushed):
    assert pushed in re.search(r"PushedFilters: .*", plan_of(name)).group()


def test_concept_dimension_scan_is_pruned_to_one_column(plan_of):
    assert "ReadSchema: struct<concept:string>" in plan_of("dim_concept")


def test_revenue_leaders_applies_window_group_limit_before_shuffle(plan_of):
    nodes = parse_plan_nodes(plan_of("revenue_leaders"))
    assert nodes[nodes.index("WindowGroupLimit") + 1] == "Exchange"


def test_large_dimension_lookup_uses_skew_join_for_hot_key(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    df = session.range(90_000, numPartitions=8).select(
        skewed_key.alias("key"), F.xxhash64("id")
    )
    joined = lookup(df, df.groupBy("key").count(), ["key"])
    with default_settings(session):
        assert len(joined.collect()) == 90_000
    joined.explain()
    assert "skew=true" in capsys.readouterr().out


def test_layout_check_does_not_shuffle_fact_rows(spark, warehouse, generated_tables):
    warehouse.facts.rebuild(
        named_queries()["stg_companyfacts"](spark, generated_tables)
    )
    shuffled_row_count = count_rows_written(spark, check_layout(warehouse).collect)
    assert 0 < shuffled_row_count < warehouse.facts.read().count() / 50


def test_model_tests_scan_each_raw_table_once(spark, generated_tables):
    query = named_queries()["model_tests"]
    events = capture_spark_events(
        spark, lambda: query(spark, generated_tables).collect()
    )
    plans = [
        e["physicalPlanDescription"]
        for e in events
        if e["Event"].endswith("ExecutionStart")
    ]
    scanned_tables = re.findall(r"/raw_(\w+)\.parquet", "".join(plans))
    assert sorted(scanned_tables) == ["companyfacts", "submissions"]
