"""Load JSON Lines landing files into the raw tables, each file exactly once."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.functions.casts import strict_date
from quarterbook.operators.execution import cached, run_concurrently
from quarterbook.plans.warehouse import (
    DAY_YEAR_PARTITION_COLUMNS,
    LOAD_LOG,
    RAW_TABLES,
    REJECTED_LINES,
    Warehouse,
)
from quarterbook.sources.landing import (
    BLANK,
    DATASET_FIELDS,
    LOADED,
    REJECTED,
    LandedFile,
    list_landed_files,
    loaded_rows,
    parse_lines,
    read_lines,
    rejected_lines,
    extract_run_day,
)
from quarterbook.sources.table import Table

_LOG_SCHEMA = (
    "path string, target string, loaded_rows bigint, rejected_lines bigint, blank_lines bigint,"
    " companies bigint"
)


def load(warehouse: Warehouse, landing_dir: str) -> DataFrame:
    """Load the pending files for all run days and return the counts per file.

    If a file was rewritten since it was loaded, its previous rows are replaced.
    """
    log = warehouse.table(LOAD_LOG)
    progress = log.progress()
    files = list_landed_files(warehouse.spark, landing_dir)
    pending = [file for file in files if not file.is_recorded_in(progress)]
    if pending:
        load_files(warehouse, landing_dir, pending)
    return log.read_or_empty(_LOG_SCHEMA)


def load_files(
    warehouse: Warehouse, landing_dir: str, files: Sequence[LandedFile]
) -> None:
    """Load ``files`` into their raw tables and write malformed lines to the rejected lines table.

    The load log is written last and marks the files as loaded. A load interrupted before then is
    safe to retry: each file overwrites its previous output, so no rows are duplicated.
    """
    spark = warehouse.spark
    paths = [file.path for file in files]
    with ExitStack() as caches:
        writes, rejects, counts = [], [], []
        for dataset in sorted({file.dataset for file in files}):
            lines = read_lines(
                spark, landing_dir, [f for f in files if f.dataset == dataset]
            )
            parsed = caches.enter_context(cached(parse_lines(lines, dataset)))
            writes.append((warehouse.raw(dataset), loaded_rows(parsed, dataset)))
            rejects.append(rejected_lines(parsed))
            counts.append(_counts(parsed, dataset))
        run_concurrently(
            spark, *(partial(table.replace, df, paths) for table, df in writes)
        )
        warehouse.table(REJECTED_LINES).replace(reduce(DataFrame.union, rejects), paths)
        fingerprints = {file.path: file.stamp for file in files}
        warehouse.table(LOAD_LOG).replace(
            reduce(DataFrame.union, counts), paths, fingerprints
        )


def load_partitioned(
    spark: SparkSession,
    landing_dir: str,
    dataset: str,
    partition_field: str,
    location: str,
) -> DataFrame:
    """Append a dataset's new run days to a table partitioned by the year of ``partition_field``.

    The field is stored as a date. Rows where it is missing or malformed go to a separate partition.
    If a day's file was rewritten, its previous rows are replaced. Returns the table's contents.
    """
    table = Table(spark, location, partition_by=DAY_YEAR_PARTITION_COLUMNS)

    def read_files(*files: LandedFile) -> DataFrame:
        df = loaded_rows(
            parse_lines(read_lines(spark, landing_dir, files), dataset), dataset
        )
        return (
            df.select(
                extract_run_day("path").alias("run_day"), *DATASET_FIELDS[dataset]
            )
            .withColumn(partition_field, strict_date(F.col(partition_field)))
            .withColumn("partition_year", F.year(partition_field))
            .hint("rebalance", "partition_year")
        )

    progress = table.progress()
    for file in list_landed_files(spark, landing_dir, [dataset]):
        if not file.is_recorded_in(progress):
            table.replace(read_files(file), [file.run_day], file.progress)
    return (table.read() if table.exists() else read_files()).drop("partition_year")


def _counts(parsed: DataFrame, dataset: str) -> DataFrame:
    status = F.col("status")
    return parsed.groupBy("path", F.lit(RAW_TABLES[dataset].name).alias("target")).agg(
        F.count_if(status == LOADED).alias("loaded_rows"),
        F.count_if(status == REJECTED).alias("rejected_lines"),
        F.count_if(status == BLANK).alias("blank_lines"),
        F.count_distinct("cik").alias("companies"),
    )
