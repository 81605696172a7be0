import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quarterbook.sources.table import Table
from tests.support import make_df, collect_sorted_rows, stopped_before_publishing

SCHEMA = "part string, n int"


@pytest.fixture
def table(spark, tmp_path):
    table = Table(
        spark, str(tmp_path / "numbers"), partition_by=("part",), cluster_by=("n",)
    )
    table.overwrite(
        make_df(spark, [("a/b=c%", 1), ("007", 2), (None, 3)], SCHEMA), {"first": 1}
    )
    return table


def test_missing_table_raises_unless_read_with_empty_fallback(spark, tmp_path):
    table = Table(spark, str(tmp_path / "nothing"))
    assert not table.exists()
    assert table.read_or_empty(SCHEMA).dtypes == [("part", "string"), ("n", "int")]
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_drops_only_specified_partitions(spark, table):
    table.replace(make_df(spark, [("new", 4)], SCHEMA), ["a/b=c%", None], {"second": 2})
    assert collect_sorted_rows(table.read()) == [("007", 2), ("new", 4)]
    assert table.progress() == {"first": 1, "second": 2}


def test_compaction_preserves_rows_and_progress_and_marks_old_files_unused(
    spark, table
):
    table.append(make_df(spark, [("007", 4)], SCHEMA))
    original_rows = collect_sorted_rows(table.read())
    old_files = table.read().inputFiles()
    table.consolidate()

    unused_paths = [Path(path) for path in table.unused_paths()]
    assert len([file for path in unused_paths for file in path.glob("part-*")]) == len(
        old_files
    )
    for path in unused_paths:
        shutil.rmtree(path) if path.is_dir() else path.unlink()
    assert collect_sorted_rows(table.read()) == original_rows
    assert len(table.read().inputFiles()) == len(old_files) - 1
    assert table.progress() == {"first": 1}


def test_overwrite_resets_rows_and_progress_without_affecting_existing_readers(
    spark, table
):
    snapshot_df = table.read()
    table.overwrite(make_df(spark, [], SCHEMA))
    assert collect_sorted_rows(table.read()) == []
    assert table.progress() == {}
    assert collect_sorted_rows(snapshot_df) == [(None, 3), ("007", 2), ("a/b=c%", 1)]


def test_failed_write_leaves_table_unchanged(spark, table):
    original_rows = collect_sorted_rows(table.read())
    updates_df = make_df(spark, [("007", 9)], SCHEMA)
    with stopped_before_publishing("numbers"):
        table.replace(updates_df, ["007"], {"second": 2})
    with pytest.raises(Exception, match="task failed"):
        table.overwrite(
            table.read().withColumn("n", F.raise_error("task failed").cast("int"))
        )
    assert collect_sorted_rows(table.read()) == original_rows
    assert table.progress() == {"first": 1}


def test_concurrent_write_conflict_rejects_later_commit(spark, table):
    def append_concurrently(_):
        table.append(make_df(spark, [("quick", 5)], SCHEMA))

    with pytest.raises(FileExistsError):
        table.replace(
            make_df(spark, [("slow", 6)], SCHEMA), [], audit=append_concurrently
        )
    assert collect_sorted_rows(table.read().filter("n > 4")) == [("quick", 5)]


def test_append_rejects_schema_mismatch(spark, table):
    with pytest.raises(ValueError, match="columns"):
        table.append(make_df(spark, [("a", "1")], "part string, n string"))
