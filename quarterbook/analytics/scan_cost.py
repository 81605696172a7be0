"""I/O savings from partitioning and clustering, measured by running the scans."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from quarterbook.models.fact_table import FactTable
from quarterbook.models.facts import FACT_KEY
from quarterbook.operators.execution import create_small_dataframe
from quarterbook.session import create_isolated_session
from quarterbook.sources.event_log import bytes_read_by_rdd, recorded_events

TARGET_SAVING = 0.9

_REPORT_SCHEMA = (
    "scan string, rows_returned bigint, rows_scanned bigint, files_read bigint, file_bytes bigint,"
    " bytes_read bigint, saving double, meets_target boolean"
)


class ScanCost(NamedTuple):
    """Spark metrics for a scan. ``file_bytes`` is the total size of the files it opened."""

    rdd: int
    rows_returned: int
    rows_scanned: int
    files_read: int
    file_bytes: int


def measure_scan_cost(query: DataFrame) -> ScanCost:
    """Run a filtered file scan to completion on the executors and return its scan metrics."""
    execution = query.select("*")._jdf.queryExecution()
    rows_returned = execution.toRdd().count()
    metrics = execution.executedPlan().collectLeaves().head().metrics()

    def get_metric(name: str) -> int:
        return metrics.apply(name).value()

    metric_values = map(get_metric, ("numOutputRows", "numFiles", "filesSize"))
    return ScanCost(execution.toRdd().id(), rows_returned, *metric_values)


def compare_scan_costs(
    table: FactTable, cik: str, concept: str, first_period: date
) -> DataFrame:
    """Compare a full scan, a date filter and a company lookup that read the same columns.

    Partition pruning skips files, reducing ``files_read`` and ``file_bytes``. Clustering skips
    pages within files, reducing ``rows_scanned``. ``bytes_read`` is the actual task input from
    Spark's event log. ``saving`` is its reduction relative to the full scan, with a target of 90%.

    Opening a file incurs footer, dictionary and read-ahead overhead. On a table of a few
    megabytes this overhead outweighs the data pages, and the target is missed.
    """
    caller_spark = table.storage.spark
    spark = create_isolated_session(table.storage.spark)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    # Vectored reads run outside the task thread and would be missing from its input metrics.
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    table = FactTable(spark, table.storage.location)
    with recorded_events(spark) as event_log:
        costs = {
            "full_scan": measure_scan_cost(table.read().select(*FACT_KEY, "value")),
            "date_filter": measure_scan_cost(
                table.read(first_period).select(*FACT_KEY, "value")
            ),
            "company_lookup": measure_scan_cost(
                table.lookup(cik, concept, first_period)
            ),
        }
    io_df = bytes_read_by_rdd(spark, event_log)
    rdd_bytes = dict(
        io_df.filter(io_df["rdd"].isin([cost.rdd for cost in costs.values()])).collect()
    )

    def build_row(scan_name: str, cost: ScanCost) -> tuple:
        bytes_read = rdd_bytes.get(cost.rdd, 0)
        baseline = rdd_bytes.get(costs["full_scan"].rdd)
        saving = 1 - bytes_read / baseline if baseline else 0.0
        return scan_name, *cost[1:], bytes_read, saving, saving >= TARGET_SAVING

    return create_small_dataframe(
        caller_spark, [build_row(*entry) for entry in costs.items()], _REPORT_SCHEMA
    )
