"""Fact table compaction: merge small, overlapping files and remove superseded rows."""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quarterbook.models.fact_table import (
    BLOCKER,
    FACT,
    TOMBSTONE,
    FactTable,
    year_partition_filter,
)
from quarterbook.models.facts import FACT_KEY
from quarterbook.operators.joins import lookup
from quarterbook.sources.table import MAX_ROWS_PER_FILE


class CompactionError(RuntimeError):
    """Raised when the compacted rows do not match the originals. The table is left unchanged."""


def compact(table: FactTable, rows_per_file: int = MAX_ROWS_PER_FILE // 2) -> DataFrame:
    """Sort and rewrite each fragmented year partition without increasing its file count.

    Superseded rows and their tombstones are dropped. A year from a single write is already sorted
    and is skipped. The new files replace the old ones only after their row count and checksum
    are verified. Returns per-year counts of rows, companies, and files before and after.
    """
    before_df = table.storage.read()
    writes = Counter(table.storage.partitions()).items()
    fragmented = {
        year and int(year) for (year, role), n in writes if n > 1 or role == TOMBSTONE
    }
    if fragmented:
        _rewrite_partitions(table, before_df, fragmented, rows_per_file)

    def count_files(name: str) -> Column:
        return F.count_distinct("_metadata.file_path").alias(name)

    is_fact = F.col("role") == FACT
    files_before = (
        before_df.filter(is_fact)
        .groupBy("period_year")
        .agg(count_files("files_before"))
    )
    stats_after = (
        table.storage.read()
        .filter(is_fact)
        .groupBy("period_year")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("cik").alias("n_companies"),
            count_files("files_after"),
        )
    )
    return lookup(stats_after, files_before, ["period_year"]).select(
        "period_year", "n_rows", "n_companies", "files_before", "files_after"
    )


def _rewrite_partitions(
    table: FactTable, stored: DataFrame, years: set[int | None], rows_per_file: int
) -> None:
    stored = stored.filter(year_partition_filter(years))
    old_checksums = _partition_checksums(table.live(stored, FACT, BLOCKER))
    fact_file = F.when(F.col("role") == FACT, F.col("_metadata.file_path"))
    file_counts = dict(
        stored.groupBy("period_year").agg(F.count_distinct(fact_file)).collect()
    )

    def repartition_year(summary: Row) -> DataFrame:
        n_files = min(
            file_counts[summary.period_year], math.ceil(summary.rows / rows_per_file)
        )
        year_df = stored.filter(F.col("period_year").eqNullSafe(summary.period_year))
        return table.live(year_df, FACT, BLOCKER).repartitionByRange(
            max(n_files, 1), *FACT_KEY
        )

    def verify_checksums(written: DataFrame) -> None:
        if set(_partition_checksums(written)) != set(old_checksums):
            raise CompactionError(
                f"compacting {table.storage.location} would change its rows"
            )

    rewritten = reduce(
        DataFrame.union, map(repartition_year, old_checksums), stored.limit(0)
    )
    table.storage.replace(rewritten, years, keep_tasks=True, audit=verify_checksums)


def _partition_checksums(stored: DataFrame) -> list[Row]:
    """Return the row count and an order-independent checksum for each year."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*stored.columns, *map(F.isnull, stored.columns))
    checksum = F.sum(row_hash.cast("decimal(38,0)")).alias("checksum")
    return (
        stored.groupBy("period_year")
        .agg(F.count("*").alias("rows"), checksum)
        .collect()
    )
