"""Single-pass profiles of the raw tables, using sketches and aggregates of bounded size."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterbook.models.facts import is_usd
from quarterbook.sources.table import Table

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# The relative rank error of a quantile is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


class FilerCounts:
    """Distinct company and filing counts, stored as HyperLogLog sketches per run and filing year.

    Sketches from different runs merge without double counting, so new runs are processed
    incrementally and older runs are never rescanned.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.storage = Table(spark, location, partition_by=("run_date",))

    def add_new_runs(self, submissions: DataFrame) -> None:
        """Append sketches for the runs of staged submissions that have not been processed yet."""
        processed_dates = [
            date.fromisoformat(day) for (day,) in self.storage.partitions()
        ]

        def sketch(column: str) -> Column:
            # Hash first so that empty strings are counted; the sketch would otherwise skip them.
            hashed = F.when(F.isnotnull(column), F.xxhash64(column))
            return F.hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS)

        self.storage.append(
            submissions.dropna(subset=["run_date", "filed"])
            .filter(~F.col("run_date").isin(processed_dates))
            .groupBy("run_date", F.year("filed").alias("filed_year"))
            .agg(
                sketch("cik").alias("companies"),
                sketch("accession_no").alias("filings"),
            )
        )

    def estimates(self) -> DataFrame:
        """Return the estimated counts per year, plus a grand total row with a null year."""
        counts = [
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in ("companies", "filings")
        ]
        return self.storage.read().rollup("filed_year").agg(*counts)


def value_quantiles(staged_facts: DataFrame) -> DataFrame:
    """Estimate quantiles of USD values per run and concept, to detect distribution drift."""
    quantiles = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_cols = [
        F.col("quantiles")[i].alias(name) for i, name in enumerate(QUANTILES)
    ]
    return (
        staged_facts.filter(is_usd() & F.isnotnull("concept"))
        .groupBy("run_date", "concept")
        .agg(F.count("value").alias("n_values"), quantiles.alias("quantiles"))
        .filter(F.col("n_values") > 0)
        .select("run_date", "concept", "n_values", *quantile_cols)
    )


def find_heavy_hitters(raw_facts: DataFrame, share: float = 0.01) -> DataFrame:
    """Return every company with at least ``share`` of all rows, and none with under half of that.

    A frequent-items sketch finds them in one pass without a counter for every company. With
    ``100 / share`` counters, its error is well within the margin on either side of the threshold.
    """
    top_k = F.lit(int(2 / share))
    num_counters = F.lit(int(100 / share))
    most_frequent = F.call_function("approx_top_k", F.col("cik"), top_k, num_counters)
    return (
        raw_facts.agg(most_frequent.alias("top"), F.count("*").alias("total_rows"))
        .select(F.inline("top").alias("cik", "estimated_rows"), "total_rows")
        .filter(F.col("estimated_rows") >= 0.75 * share * F.col("total_rows"))
    )


def missing_cells(raw: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Count null and empty values per raw column and run, to detect a field dropped from a feed.

    ``change`` is the increase in ``missing_share`` since the previous run.
    """

    def count_missing(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(F.isnull(name)).alias("null_cells"),
            F.count_if(F.col(name) == "").alias("empty_cells"),
        )

    share = (F.col("null_cells") + F.col("empty_cells")) / F.col("n_rows")
    previous_share = F.lag(share).over(
        Window.partitionBy("column_name").orderBy("run_date")
    )
    return (
        raw.groupBy("run_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.array(*map(count_missing, fields)).alias("columns"),
        )
        .select("run_date", "n_rows", F.inline("columns"))
        .select("column_name", "run_date", "n_rows", "null_cells", "empty_cells")
        .withColumns({"missing_share": share, "change": share - previous_share})
    )
