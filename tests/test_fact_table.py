from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quarterbook.models.compaction import CompactionError, compact
from quarterbook.models.fact_table import FactTable
from quarterbook.sources.table import Table
from tests.support import (
    FIRST_RUN,
    REVENUES,
    SECOND_RUN,
    THIRD_RUN,
    day,
    fact,
    collect_sorted_rows,
    make_staged_facts,
    stopped_before_publishing,
    collect_sorted_values,
)


@pytest.fixture
def table(spark, tmp_path):
    return FactTable(spark, str(tmp_path / "facts"))


def list_partition_files(table, year=""):
    uris = table.storage.read().inputFiles()
    return {
        Path(uri.removeprefix("file:")) for uri in uris if f"period_year={year}" in uri
    }


def collect_values_by_period(table):
    return {str(row.period_end_date): row.value for row in table.read().collect()}


def test_rebuild_overwrites_table_with_sorted_year_partitions(spark, table):
    table.rebuild(make_staged_facts(spark, fact("2010-03-31")))
    rows = [fact(cik=cik, concept=concept) for cik in "312" for concept in "ba"]
    table.rebuild(make_staged_facts(spark, *rows, fact("2022-12-31"), fact("no date")))

    assert collect_values_by_period(table) == {
        "2023-03-31": 100,
        "2022-12-31": 100,
        "None": 100,
    }
    assert len(list_partition_files(table)) == 3
    (file,) = list_partition_files(table, 2023)
    stored_rows = pq.ParquetFile(file).read().to_pylist()
    assert [row["cik"] + row["concept"] for row in stored_rows] == [
        "1a",
        "1b",
        "2a",
        "2b",
        "3a",
        "3b",
    ]


def test_recent_reads_prune_earlier_year_partitions(spark, table):
    rows = [
        fact("2019-12-31"),
        fact("2020-01-01", 7),
        fact("2021-03-31", cik="2"),
        fact(None),
    ]
    table.rebuild(make_staged_facts(spark, *rows))
    since = day("2020-01-01")
    assert collect_sorted_rows(table.row_counts(since)) == [(4, 2)]

    for file in list_partition_files(table, 2019):
        file.write_text("ruined for this test")
    assert table.read(since).count() == 2
    assert collect_sorted_values(
        table.lookup("0000000001", REVENUES, since), "value"
    ) == [7]
    assert table.high_water_mark() == day("2021-03-31")


def test_sql_date_filter_prunes_year_partitions(spark, warehouse):
    def select_values(condition):
        return collect_sorted_values(
            spark.sql(f"SELECT * FROM fact_full_build WHERE {condition}"), "value"
        )

    table = warehouse.facts
    later_filing = {"filed": "2024-05-01"}
    table.merge(
        make_staged_facts(
            spark, fact("2019-12-31", 1), fact("2020-01-01", 2), fact(None, 3)
        )
    )
    restated = [
        fact("2019-12-31", 4, **later_filing),
        fact("2020-01-01", 5, **later_filing),
    ]
    table.merge(make_staged_facts(spark, *restated, fact("2020-12-31", 6)))
    warehouse.register_views()
    assert spark.table("fact_full_build").dtypes == table.read().dtypes
    assert collect_sorted_rows(spark.table("fact_full_build")) == collect_sorted_rows(
        table.read()
    )

    for file in list_partition_files(table, 2019):
        file.write_text("ruined for this test")
    assert select_values("period_end_date >= '2020-01-01'") == [5, 6]
    assert select_values("year(period_end_date) = 2020") == [5, 6]


def test_append_loads_only_periods_after_high_water_mark(spark, table):
    initial_rows = [fact("2020-12-31", 1), fact(None, 2)]
    later_rows = [
        fact("2020-12-31", 3, filed="2024-05-01"),
        fact("2019-03-31", 4, cik="newcomer"),
        fact("2021-03-31", 5),
    ]
    table.append_new_periods(make_staged_facts(spark, *initial_rows), FIRST_RUN)
    initial_files = list_partition_files(table)
    staged_df = make_staged_facts(spark, *initial_rows, *later_rows)
    with stopped_before_publishing("facts"):
        table.append_new_periods(staged_df, SECOND_RUN)
    for load_date in (SECOND_RUN, THIRD_RUN):
        table.append_new_periods(staged_df, load_date)

    stored_rows = collect_sorted_rows(table.read(), "value", "loaded_on")
    assert stored_rows == [(1, FIRST_RUN), (2, FIRST_RUN), (5, SECOND_RUN)]
    assert initial_files < list_partition_files(table)


def test_higher_ranked_observation_from_earlier_run_blocks_append(spark, table):
    earnings_release = {"fp": None, "form": "8-K", "filed": "2024-02-01"}
    rows_by_run = {
        FIRST_RUN: [fact("2023-03-31", 1), fact("2023-06-30", 2, **earnings_release)],
        SECOND_RUN: [
            fact("2023-09-30", 3, **earnings_release),
            fact("2023-12-31", 4, **earnings_release),
        ],
        THIRD_RUN: [
            fact("2023-06-30", 5),
            fact("2023-09-30", 6),
            fact("2023-12-31", 7, filed="2024-03-01"),
        ],
    }
    for load_date, rows in rows_by_run.items():
        table.append_new_periods(make_staged_facts(spark, *rows), load_date)
    assert collect_sorted_rows(table.read(), "value", "loaded_on") == [
        (1, FIRST_RUN),
        (7, THIRD_RUN),
    ]


def test_empty_table_high_water_mark_defaults_to_2000_01_01(spark, table):
    table.append_new_periods(make_staged_facts(spark), FIRST_RUN)
    table.append_new_periods(
        make_staged_facts(spark, fact("2000-01-01"), fact("2000-01-02")), THIRD_RUN
    )
    assert list(collect_values_by_period(table)) == ["2000-01-02"]


def test_merge_writes_only_to_changed_year_partitions(spark, table):
    history = [
        fact("2021-03-31", 1),
        fact("2022-03-31", 2),
        fact("2022-06-30", 3),
        fact(None, 4),
    ]
    table.merge(make_staged_facts(spark, *history))
    unchanged_files = list_partition_files(table, 2021)
    updates = [
        fact("2021-03-31", 9, unit="EUR", filed="2024-05-01"),
        fact("2022-03-31", 5, filed="2024-05-01"),
        fact(None, 6, filed="2024-05-01"),
        fact("2015-03-31", 7),
    ]
    staged_df = make_staged_facts(
        spark, *[{**row, "run_date": SECOND_RUN} for row in history + updates]
    )

    with stopped_before_publishing("facts"):
        table.merge(staged_df)
    assert collect_sorted_values(table.read(), "value") == [1, 2, 3, 4]
    table.merge(staged_df)
    assert collect_sorted_values(table.read(), "value") == [1, 3, 5, 6, 7]
    assert list_partition_files(table, 2021) == unchanged_files

    merged_files = list_partition_files(table)
    table.merge(staged_df)
    assert list_partition_files(table) == merged_files


def test_merge_writes_deltas_and_compaction_applies_them(spark, table):
    table.merge(
        make_staged_facts(spark, *[fact(cik=str(n), val=n) for n in range(1000)])
    )
    initial_files = list_partition_files(table)
    later_filing = {"filed": "2024-05-01"}
    changes = [
        fact(cik="1", **later_filing),
        fact(cik="2", fp=None, form="8-K", **later_filing),
        fact(cik="new"),
    ]
    table.merge(make_staged_facts(spark, *changes, fact(cik="3", val=3)))

    assert initial_files < list_partition_files(table)
    assert table.storage.read().count() <= 1000 + 2 * len(changes)
    merged_rows = collect_sorted_rows(table.read())
    assert len(merged_rows) == 1000
    assert collect_sorted_values(
        table.lookup("1", REVENUES, day("2023-01-01")), "value"
    ) == [100]
    compact(table)
    assert collect_sorted_rows(table.read()) == merged_rows
    assert table.storage.read().count() == 1001


@pytest.mark.parametrize("max_bytes", [0, 2**20])
def test_merge_result_is_identical_with_and_without_broadcast(
    spark, table, monkeypatch, max_bytes
):
    monkeypatch.setattr("quarterbook.models.fact_table.MAX_BROADCAST_BYTES", max_bytes)
    later_filing = {"filed": "2024-05-01", "run_date": SECOND_RUN}
    history_df = make_staged_facts(spark, *[fact(cik=str(n), val=n) for n in range(4)])
    restated = fact(cik="1", val=9, **later_filing)
    removed = fact(cik="2", fp=None, form="8-K", **later_filing)
    table.merge(history_df)

    table.merge(make_staged_facts(spark, restated, restated, removed))
    assert collect_sorted_values(table.read(), "value") == [0, 3, 9]
    assert table.storage.read().count() == 8
    table.recompute_run(SECOND_RUN, history_df)
    assert collect_sorted_values(table.read(), "value") == [0, 1, 2, 3]


def test_high_water_mark_moves_back_when_latest_fact_is_removed(spark, table):
    table.merge(make_staged_facts(spark, fact("2021-03-31"), fact()))
    table.merge(make_staged_facts(spark, fact(fp=None, form="8-K", filed="2024-05-01")))
    assert table.high_water_mark() == day("2021-03-31")


def test_removed_key_is_restored_only_by_higher_ranked_observation(spark, table):
    steps = [
        (fact(val=1, filed="2024-01-01"), [1]),
        (fact(val=2, filed="2024-03-01", fp="FY", form="8-K"), []),
        (fact(val=3, filed="2024-02-01"), []),
        (fact(val=4, filed="2024-04-01"), [4]),
    ]
    for row, expected in steps:
        table.merge(make_staged_facts(spark, row))
        assert collect_sorted_values(table.read(), "value") == expected


def test_merge_replaces_appended_fact_only_with_higher_ranked_observation(spark, table):
    earnings_release = fact(val=1, fp=None, form="8-K")
    report = fact(val=3, filed="2024-03-01")
    table.rebuild(make_staged_facts(spark, earnings_release))
    table.append_new_periods(
        make_staged_facts(spark, earnings_release, report), SECOND_RUN
    )
    table.merge(make_staged_facts(spark, fact(val=2, filed="2024-02-01")))
    assert collect_sorted_values(table.read(), "value") == [3]
    table.merge(make_staged_facts(spark, fact(val=4, filed="2024-04-01")))
    assert collect_sorted_values(table.read(), "value") == [4]


def test_backfill_overwrites_only_its_date_range(spark, table):
    periods = [
        "2020-12-31",
        "2021-03-31",
        "2021-04-01",
        "2022-06-30",
        "2023-09-30",
        "2023-10-01",
    ]
    table.rebuild(
        make_staged_facts(spark, *[fact(period, 1) for period in [*periods, None]])
    )
    values_before = collect_values_by_period(table)
    out_of_range_files = list_partition_files(table, 2020)
    backfill_df = make_staged_facts(
        spark, *[fact(period, 2) for period in periods if period[:4] != "2022"]
    )
    start_date = day("2021-04-01")
    end_date = day("2023-09-30")

    with stopped_before_publishing("facts"):
        table.backfill(backfill_df, start_date, end_date)
    assert collect_values_by_period(table) == values_before
    for _ in range(2):
        table.backfill(backfill_df, start_date, end_date)
    del values_before["2022-06-30"]
    assert collect_values_by_period(table) == values_before | {
        "2021-04-01": 2,
        "2023-09-30": 2,
    }
    assert table.read().count() == len(values_before)
    assert list_partition_files(table, 2020) == out_of_range_files
    with pytest.raises(ValueError, match="after its end"):
        table.backfill(backfill_df, end_date, start_date)


@pytest.fixture
def fragmented(spark, table):
    for periods in (["2022-12-31", "2023-03-31", None], ["2023-06-30"]):
        rows = [fact(period, cik=cik) for period in periods for cik in "21"]
        table.append_new_periods(make_staged_facts(spark, *rows), FIRST_RUN)
    return table


def test_compaction_merges_partition_files_in_sort_order(fragmented):
    rows_before = collect_sorted_rows(fragmented.read())
    unchanged_files = list_partition_files(fragmented, 2022)
    with stopped_before_publishing("facts"):
        compact(fragmented)
    report_df = compact(fragmented)

    assert collect_sorted_rows(report_df) == [
        (None, 2, 2, 1, 1),
        (2022, 2, 2, 1, 1),
        (2023, 4, 2, 2, 1),
    ]
    assert collect_sorted_rows(fragmented.read()) == rows_before
    assert list_partition_files(fragmented, 2022) == unchanged_files
    (file,) = list_partition_files(fragmented, 2023)
    assert pq.ParquetFile(file).read()["cik"].to_pylist() == list("1122")


def test_compaction_aborts_when_rewritten_rows_differ(fragmented, monkeypatch):
    original_replace = Table.replace
    initial_files = list_partition_files(fragmented)

    def replace_with_corrupt_rows(table, df, *args, **kwargs):
        original_replace(
            table, df.withColumn("value", F.col("value") + 1), *args, **kwargs
        )

    monkeypatch.setattr(Table, "replace", replace_with_corrupt_rows)
    with pytest.raises(CompactionError):
        compact(fragmented)
    assert list_partition_files(fragmented) == initial_files
