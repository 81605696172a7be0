"""Helpers that control evaluation, caching, checkpointing and parallelism."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarterbook.session import default_settings, scratch_folder

Result = TypeVar("Result")

# A raw row takes about 250 bytes in a sort, so this is roughly 750 MB per task.
MAX_SORTED_ROWS = 3_000_000

_SMALLEST_ROW_BYTES = 4
_MIN_SPLIT_BYTES = 4 * 2**20


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression so the optimizer cannot inline it into downstream filters."""
    return F.explode(F.array(expression))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost cache blocks are recomputed."""
    with default_settings(rows.sparkSession):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Truncate the lineage of ``rows`` by writing them to the shared checkpoint directory.

    The files survive executor loss, and their sizes let Spark decide whether to broadcast them.
    """
    path = scratch_folder(rows.sparkSession, label)
    with default_settings(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently to use cores that would otherwise be idle.

    Results are returned in input order. All steps finish before any exception is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate, based on input file sizes. It is very large if unknown."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_small_scan(scan: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a file scan across all cores only if it is too small for Spark to split."""
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    if estimate_size_bytes(scan) > parallelism * _MIN_SPLIT_BYTES:
        return scan
    return scan.repartition(parallelism, unique_key)


def repartition_for_sort(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition file-backed ``rows`` by ``keys`` if an input partition is too large to sort.

    Parquet row groups cannot be split and can hold many millions of rows, so rows per partition
    are counted first. For a plain scan, this reads no columns. Repartitioning is skipped if key
    skew would prevent it from shrinking the largest partition.
    """
    if rows.isStreaming or not rows.inputFiles():
        return rows
    if estimate_size_bytes(rows) <= MAX_SORTED_ROWS * _SMALLEST_ROW_BYTES:
        return rows
    max_input_rows, total_rows = _max_and_total_task_rows(rows, F.spark_partition_id())
    if max_input_rows <= MAX_SORTED_ROWS:
        return rows
    min_partitions = math.ceil(2 * total_rows / MAX_SORTED_ROWS)
    n_partitions = max(
        min_partitions, rows.sparkSession.sparkContext.defaultParallelism
    )
    max_shuffled_rows, _ = _max_and_total_task_rows(
        rows, F.pmod(F.hash(*keys), n_partitions)
    )
    return (
        rows.repartition(n_partitions, *keys)
        if max_shuffled_rows < max_input_rows
        else rows
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame through Arrow, so reading it requires no Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def _max_and_total_task_rows(rows: DataFrame, partition_id: Column) -> tuple[int, int]:
    partition_counts = rows.select(partition_id.alias("task")).groupBy("task").count()
    max_rows, total_rows = partition_counts.agg(F.max("count"), F.sum("count")).first()
    return max_rows or 0, total_rows or 0
