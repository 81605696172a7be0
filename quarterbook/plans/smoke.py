"""Smoke tests for a deployed warehouse: table existence, row counts and physical layout."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.analytics.revenue import trailing_rows_sum
from quarterbook.models import names
from quarterbook.models.fact_table import FACT
from quarterbook.operators.execution import create_small_dataframe
from quarterbook.plans.warehouse import Warehouse
from quarterbook.quality.validation import validate_rows
from quarterbook.quality.verdict import CheckReport
from quarterbook.sources.inputs import RAW_FACTS, RAW_SUBMISSIONS

CLUSTERED = "clustered"


def smoke(warehouse: Warehouse) -> CheckReport:
    """Smoke test the stored tables. Bad clustering only affects performance, so it is a warning."""
    results = []
    for name in (RAW_FACTS.name, RAW_SUBMISSIONS.name):
        count = _row_count(warehouse, name)
        results.append(("not_empty", name, count, bool(count)))
    counts = {
        n: _row_count(warehouse, n)
        for n in (names.COMPANIES, names.CONCEPTS, names.FACTS)
    }
    results += [
        ("exists", name, count, count is not None) for name, count in counts.items()
    ]

    has_facts = counts[names.FACTS] is not None
    partitioned, clustered = (
        check_layout(warehouse).first() if has_facts else (False, False)
    )
    results.append(("partitioned", names.FACTS, None, partitioned))
    results.append((CLUSTERED, names.FACTS, None, clustered))

    schema = "check_name string, subject string, row_count bigint, passed boolean"
    failed = [
        (check, f"{table} {check}") for check, table, _, passed in results if not passed
    ]
    return CheckReport(
        create_small_dataframe(warehouse.spark, results, schema),
        failures=tuple(label for check, label in failed if check != CLUSTERED),
        warnings=tuple(label for check, label in failed if check == CLUSTERED),
    )


def run_trial_reads(facts: DataFrame) -> tuple[CheckReport, DataFrame]:
    """Run typical consumer queries on a deployed fact table: validation and trailing revenue."""
    revenue_summary = trailing_rows_sum(facts).agg(
        F.count("ttm_revenue").alias("trailing_sums"),
        F.count_distinct("cik").alias("companies"),
    )
    return validate_rows(facts), revenue_summary


def check_layout(warehouse: Warehouse) -> DataFrame:
    """Check that facts are in the correct year partition and sorted within each file.

    Adjacent rows are compared map-side, so only the boundaries of sorted runs are shuffled.
    """
    partition_year = F.regexp_extract(
        "_metadata.file_path", r"/period_year=([^/]+)/", 1
    )
    year_matches = partition_year.try_cast("int").eqNullSafe(F.year("period_end_date"))
    facts = warehouse.facts.storage.read().filter(F.col("role") == FACT)
    layout_df = facts.select(
        F.col("_metadata.file_path").alias("file"),
        "_metadata.row_index",
        "cik",
        "concept",
        ((partition_year == "") | ~year_matches).alias("is_misplaced"),
    )
    sort_key = F.struct("cik", "concept")
    prev_sort_key = F.lag(sort_key).over(
        Window.partitionBy("file").orderBy("row_index")
    )
    return (
        layout_df.mapInArrow(_sorted_run_boundaries, layout_df.schema.toDDL())
        .withColumn("out_of_order", prev_sort_key > sort_key)
        .agg(
            (F.count_if("is_misplaced") == 0).alias("partitioned"),
            (F.count_if("out_of_order") == 0).alias(CLUSTERED),
        )
    )


def _row_count(warehouse: Warehouse, name: str) -> int | None:
    """Return a table's row count, or None if it does not exist or its files cannot be read."""
    try:
        return warehouse.read(name).count()
    except (FileNotFoundError, PySparkException, Py4JJavaError):
        return None


def _sorted_run_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep the first and last row of each sorted run in a file, plus any mispartitioned rows."""
    for batch in batches:
        sort_keys = [(name, "ascending") for name in ("cik", "concept")]
        ranks = np.argsort(pc.sort_indices(batch, sort_keys, null_placement="at_start"))
        files = batch["file"].dictionary_encode().indices
        in_order = (
            (np.diff(files) == 0)
            & (np.diff(batch["row_index"]) == 1)
            & (np.diff(ranks) > 0)
        )
        is_interior = np.append(False, in_order) & np.append(in_order, False)
        yield batch.filter(~is_interior | np.asarray(batch["is_misplaced"]))
