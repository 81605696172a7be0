"""Schema inference for landing files, to detect new fields and mixed types before a load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.functions.casts import padded_date
from quarterbook.functions.json_text import checked_object, members, unquoted
from quarterbook.sources.landing import (
    extract_dataset,
    is_landing_path,
    extract_run_day,
)


def infer_fields(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each field across all lines (``path``, ``line``).

    Types are 'integer', 'float', 'boolean', 'date' and 'string'. The null and numeric counts help
    identify mixed types, and ``first_day`` is when the field first appeared.
    """
    value_type = F.col("kind")
    type_counts = (
        lines.filter(is_landing_path("path"))
        .select(
            "path", F.inline(members(checked_object("line"))).alias("field", "text")
        )
        .groupBy("path", "field", _infer_value_type(F.col("text")).alias("kind"))
        .count()
    )

    def count_lines(*value_types: str) -> Column:
        return F.sum(F.when(value_type.isin(*value_types), F.col("count")).otherwise(0))

    non_null_count = F.sum("count") - count_lines("null")
    inferred_type = (
        F.when(non_null_count == 0, "string")
        .when(count_lines("integer") == non_null_count, "integer")
        .when(count_lines("integer", "float") == non_null_count, "float")
        .when(count_lines("boolean") == non_null_count, "boolean")
        .when(count_lines("date") == non_null_count, "date")
        .otherwise("string")
    )
    return type_counts.groupBy(extract_dataset("path").alias("dataset"), "field").agg(
        inferred_type.alias("inferred_type"),
        F.sum("count").alias("present_lines"),
        count_lines("null").alias("null_lines"),
        count_lines("integer", "float").alias("number_lines"),
        F.min(extract_run_day("path")).alias("first_day"),
    )


def _infer_value_type(text: Column) -> Column:
    """Infer a value's type from its JSON text."""
    quoted_type = F.when(padded_date(unquoted(text)).isNotNull(), "date").otherwise(
        "string"
    )
    return (
        F.when(text.startswith('"'), quoted_type)
        .when(text == "null", "null")
        .when(text.isin("true", "false"), "boolean")
        .when(text.startswith("[") | text.startswith("{"), "container")
        .when(text.rlike("[.eE]"), "float")
        .otherwise("integer")
    )
