"""Final validation of the stored fact table before downstream consumers read it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.models.fact_table import FactTable
from quarterbook.models.facts import FACT_KEY
from quarterbook.operators.execution import create_small_dataframe
from quarterbook.quality.verdict import CheckReport

REQUIRED_COLUMNS = ("period_end_date", "concept")
SAMPLE_SIZE = 1000


def validate(table: FactTable) -> CheckReport:
    """Validate the schema and all rows of the stored fact table."""
    return validate_rows(table.read())


def validate_rows(facts: DataFrame) -> CheckReport:
    """Check that the period and concept are never null and that ``value`` is a double.

    All checks run in a single pass. The report's last row, 'overall', counts checks, not rows.
    """
    nulls = [
        F.count_if(F.isnull(name)).alias(f"{name}_not_null")
        for name in REQUIRED_COLUMNS
    ]
    unexpected = facts.agg(F.count("*").alias("rows"), *nulls).first().asDict()
    row_count = unexpected.pop("rows")
    unexpected["value_is_double"] = (
        0 if dict(facts.dtypes).get("value") == "double" else row_count
    )
    failures = tuple(name for name, count in unexpected.items() if count)

    results = [(name, row_count, count) for name, count in unexpected.items()]
    results.append(("overall", len(unexpected), len(failures)))
    schema = "check_name string, element_count bigint, unexpected_count bigint"
    report = create_small_dataframe(facts.sparkSession, results, schema).select(
        "*",
        F.try_divide(100 * F.col("unexpected_count"), "element_count").alias(
            "unexpected_percent"
        ),
        (F.col("unexpected_count") == 0).alias("success"),
    )
    return CheckReport(report, failures)


def quick_sample(facts: DataFrame, size: int = SAMPLE_SIZE) -> DataFrame:
    """Return up to ``size`` fact rows for a quick :func:`validate_rows`. Not a random sample."""
    return facts.select(*FACT_KEY, "value").limit(size)
