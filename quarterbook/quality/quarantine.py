"""Quarantine rows that contain malformed values or fail a staging check."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.models.staging import Casts
from quarterbook.operators.execution import evaluate_once
from quarterbook.quality.model_checks import required_columns


def malformed_rows(raw: DataFrame, casts: Casts) -> DataFrame:
    """Return the raw rows where a staging cast silently nulls a value, with ``bad_columns``."""
    failed_casts = [
        F.when((F.col(name) != "") & cast(F.col(name)).isNull(), name)
        for name, cast in casts.items()
    ]
    return (
        raw.withColumn("bad_columns", evaluate_once(F.concat_ws(",", *failed_casts)))
        .filter(F.col("bad_columns") != "")
        .withColumn("bad_columns", F.split("bad_columns", ","))
    )


def malformed_values(quarantines: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize the distinct values to repair, given :func:`malformed_rows` keyed by table name."""

    def explode_bad_values(source_table: str, df: DataFrame) -> DataFrame:
        string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
        values_by_column = F.map_from_arrays(F.lit(string_cols), F.array(*string_cols))
        return df.withColumn("column_name", F.explode("bad_columns")).select(
            F.lit(source_table).alias("source_table"),
            "column_name",
            values_by_column[F.col("column_name")].alias("raw_text"),
            "cik",
            "run_date",
        )

    return (
        reduce(
            DataFrame.union,
            (explode_bad_values(name, df) for name, df in quarantines.items()),
        )
        .groupBy("source_table", "column_name", "raw_text")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("cik").alias("n_companies"),
            F.min("run_date").alias("first_run"),
        )
    )


def fails_tests(model: str) -> Column:
    """Return a predicate for rows of a staging ``model`` with a null in any required column."""
    return reduce(operator.or_, map(F.isnull, required_columns(model)))


def passing_rows(staged: DataFrame, model: str) -> DataFrame:
    """Return the rows of a staging ``model`` that pass its checks."""
    return staged.filter(~fails_tests(model))


def failing_rows(staged: DataFrame, model: str) -> DataFrame:
    """Return the rows of a staging ``model`` that fail its checks, with a readable ``reason``."""
    reasons = [
        F.when(F.isnull(name), f"{name} is null") for name in required_columns(model)
    ]
    return staged.filter(fails_tests(model)).withColumn(
        "reason", F.concat_ws(", ", *reasons)
    )
