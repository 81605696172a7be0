import random
import statistics
import time

import numpy as np
import pytest

from quarterbook.functions.ranking import latest, ranking, smallest
from quarterbook.operators.best_row import deduplicate_by_rank
from quarterbook.operators.components import connected_components
from quarterbook.operators.copies import without_nearby_copies
from quarterbook.operators.execution import cached, run_concurrently, materialize
from quarterbook.operators.fixed_effects import fit_period_effects
from quarterbook.operators.joins import (
    as_of_join,
    lookup,
    broadcast_prefilter,
    anti_join,
)
from quarterbook.operators.quantiles import exact_median
from tests.support import day, make_df, collect_sorted_rows


def test_deduplicate_by_rank_orders_nulls_last_in_both_directions(spark):
    early, late = day("1950-01-01"), day("2024-01-01")
    df = make_df(
        spark,
        [
            ("a", None, 1),
            ("a", early, 2),
            ("b", late, None),
            ("b", late, 9),
            (None, None, None),
        ],
        "key string, filed date, n int",
    )
    deduplicated = deduplicate_by_rank(
        df, ["key"], ranking(latest("filed"), smallest("n"))
    )
    assert collect_sorted_rows(deduplicated) == [
        (None, None, None),
        ("a", early, 2),
        ("b", late, 9),
    ]


def test_null_join_keys_match_each_other_but_not_empty_strings(spark):
    df = make_df(spark, [(None,), ("",), ("a",)], "key string")
    dimension = make_df(spark, [(None, 1), ("a", 2)], "key string, n int")
    assert collect_sorted_rows(lookup(df, dimension, ["key"])) == [
        (None, 1),
        ("", None),
        ("a", 2),
    ]
    assert collect_sorted_rows(anti_join(df, dimension, ["key"])) == [("",)]


def test_broadcast_prefilter_is_skipped_when_keys_exceed_size_limit(spark):
    df = make_df(spark, [("a",), ("b" * 1000,), (None,)], "key string")
    filter_keys = df.filter("key is distinct from 'a'")
    assert collect_sorted_rows(
        broadcast_prefilter(df, filter_keys)
    ) == collect_sorted_rows(filter_keys)
    assert broadcast_prefilter(df, filter_keys, max_bytes=1000) is df


def test_as_of_join_matches_latest_effective_version(spark):
    versions = [
        ("a", 10, "old"),
        ("a", 20, None),
        ("a", None, "undated"),
        (None, 1, "keyless"),
    ]
    rows = [
        ("a", 9),
        ("a", 10),
        ("a", 19),
        ("a", 19),
        ("a", 20),
        ("a", None),
        (None, 5),
        ("b", 5),
    ]
    joined = as_of_join(
        make_df(spark, rows, "key string, at int"),
        make_df(spark, versions, "key string, since int, name string"),
        ["key"],
        day="at",
        since="since",
    )
    assert joined.count() == len(rows)
    assert collect_sorted_rows(
        joined.filter("since is not null or name is not null")
    ) == [
        ("a", 10, 10, "old"),
        ("a", 19, 10, "old"),
        ("a", 19, 10, "old"),
        ("a", 20, 20, None),
    ]


@pytest.mark.parametrize("max_sorted", [200, 1_000_000])
def test_median_is_exact_regardless_of_sort_threshold(spark, max_sorted):
    rng = random.Random(1)
    groups = {
        "even": [rng.lognormvariate(0, 3) for _ in range(60_000)],
        "odd": [float(n) for n in range(10_001)],
        "two values": [0.0] * 15_000 + [1.0] * 15_000,
        "mostly one value": [5.0] * 9000 + [rng.uniform(0, 10) for _ in range(3000)],
        None: [4.0, -1.0],
        "huge": [1.5e308, 1.5e308, 1.5e308],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    materialized = materialize(make_df(spark, rows, "key string, x double"), "values")
    medians = exact_median(materialized, ["key"], "x", max_sorted)
    assert {key: (median, size) for key, median, size in medians.collect()} == {
        key: (statistics.median(values), len(values)) for key, values in groups.items()
    }


@pytest.mark.parametrize("edges_per_task", [0, 50, 1000])
def test_connected_components_handles_long_chains_and_star_graphs(
    spark, edges_per_task
):
    chain = random.Random(2).sample(range(300), 300)
    star_edges = [(1000, leaf) for leaf in range(1001, 1200)]
    edges = [
        *zip(chain, chain[1:]),
        *star_edges,
        (2000, 2001),
        (2001, 2000),
        (3000, 3000),
    ]
    nodes_by_component = {}
    labels = connected_components(make_df(spark, edges, "a int, b int"), edges_per_task)
    for node, component in labels.collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(range(300)),
        list(range(1000, 1200)),
        [2000, 2001],
    ]


def test_period_effects_match_dense_least_squares(spark):
    rng = random.Random(4)
    chain_rows = [
        (unit, unit + step, rng.gauss(unit, 1)) for unit in range(9) for step in (0, 1)
    ]
    dense_rows = [
        (unit, period, rng.gauss(0, 1))
        for unit in range(20, 30)
        for period in (2, 3, 3)
    ]
    connected_rows = [*chain_rows, *dense_rows, (40, 5, 99.0)]
    disconnected_rows = [(50, 20, 1.0), (50, 21, 2.0)]
    observations = make_df(
        spark, connected_rows + disconnected_rows, "unit int, period int, y double"
    )

    units, periods, y = map(np.array, zip(*connected_rows))
    design = np.hstack(
        [periods[:, None] == np.arange(10), units[:, None] == np.unique(units)]
    )
    effects = np.linalg.lstsq(design.astype(float), y)[0][:10]
    assert collect_sorted_rows(fit_period_effects(observations)) == [
        (period, sum(periods == period), pytest.approx(effect - effects[3], abs=1e-5))
        for period, effect in enumerate(effects)
    ]


def test_local_deduplication_preserves_all_distinct_rows(spark):
    distinct_rows = [(None, None), ("", day("2024-01-01")), ("a", None)]
    df = make_df(spark, distinct_rows * 1000, "key string, filed date").coalesce(1)
    assert collect_sorted_rows(without_nearby_copies(df)) == distinct_rows


def test_materialize_writes_to_checkpoint_directory(spark):
    materialized = materialize(spark.range(3), "numbers")
    assert collect_sorted_rows(materialized) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized.inputFiles()
    )


def test_materializing_small_cached_result_writes_few_files(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "500")
    with cached(session.range(5000).selectExpr("id % 1000 AS key").distinct()) as keys:
        assert len(materialize(keys, "keys").inputFiles()) <= 2
    assert not keys.is_cached


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    completed = []

    def run_slow_step():
        time.sleep(0.2)
        completed.append(True)

    assert run_concurrently(spark, lambda: 1, lambda: 2) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, run_slow_step)
    assert completed
