"""Define and run the data quality checks that every warehouse build must pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.models import names
from quarterbook.models.dimensions import company_dimension
from quarterbook.models.facts import FACT_KEY, is_quarterly, preference_rank
from quarterbook.operators.best_row import deduplicate_by_rank
from quarterbook.operators.execution import run_concurrently, materialize
from quarterbook.operators.joins import lookup

NOT_NULL = "not_null"
UNIQUE = "unique"
RELATIONSHIPS = "relationships"

# Weight column of a pre-aggregated model: the number of source rows that each row represents.
COPIES = "copies"


@dataclass(frozen=True)
class ModelCheck:
    """A check on one column. A relationships check requires its values to exist in ``parent``."""

    model: str
    column: str
    test: str
    parent: str | None = None


MODEL_CHECKS = (
    ModelCheck(names.STAGED_FACTS, "period_end_date", NOT_NULL),
    ModelCheck(names.STAGED_FACTS, "concept", NOT_NULL),
    ModelCheck(names.STAGED_SUBMISSIONS, "accession_no", NOT_NULL),
    ModelCheck(names.NORMALIZED_FACTS, "period_end_date", NOT_NULL),
    ModelCheck(names.COMPANIES, "cik", NOT_NULL),
    ModelCheck(names.COMPANIES, "cik", UNIQUE),
    ModelCheck(names.FACTS, "period_end_date", NOT_NULL),
    ModelCheck(names.FACTS, "cik", RELATIONSHIPS, parent=names.COMPANIES),
)


def required_columns(model: str) -> list[str]:
    """Return the columns of ``model`` that must not be null."""
    return [c.column for c in MODEL_CHECKS if c.model == model and c.test == NOT_NULL]


def run_checks(
    models: Mapping[str, DataFrame], checks: Sequence[ModelCheck] = MODEL_CHECKS
) -> DataFrame:
    """Run the checks and return one row for each, with its ``failures`` and ``model_rows`` counts.

    Not-null and relationships checks count failing rows; a unique check counts duplicated values.
    """
    results = [
        _run_key_check(models, check) for check in checks if check.test != NOT_NULL
    ]
    for name, df in models.items():
        null_checks = [
            check for check in checks if check.model == name and check.test == NOT_NULL
        ]
        if null_checks:
            nulls = {
                check: _sum_or_zero(F.when(F.isnull(check.column), _row_weight(df)))
                for check in null_checks
            }
            results.append(_aggregate_results(df, _sum_or_zero(_row_weight(df)), nulls))
    return reduce(DataFrame.union, results).withColumn("passed", F.col("failures") == 0)


def check_all(staged_facts: DataFrame, staged_submissions: DataFrame) -> DataFrame:
    """Apply :func:`run_checks` to all models, scanning each input only once."""
    row_count = F.count("*").alias(COPIES)
    by_key = deduplicate_by_rank(staged_facts, FACT_KEY, preference_rank(), row_count)
    by_name = staged_submissions.groupBy(
        "cik",
        "company_name",
        "ticker",
        "run_date",
        F.isnull("accession_no").alias("is_unnumbered"),
    ).agg(F.max("filed").alias("filed"), row_count)
    fact_keys, listings = run_concurrently(
        staged_facts.sparkSession,
        lambda: materialize(
            by_key.select(*FACT_KEY, "fp", "form", COPIES), "fact-keys"
        ),
        lambda: materialize(by_name, "listings"),
    )
    accession_placeholder = F.when(~F.col("is_unnumbered"), "")
    return run_checks(
        {
            names.STAGED_FACTS: fact_keys,
            names.STAGED_SUBMISSIONS: listings.withColumn(
                "accession_no", accession_placeholder
            ),
            names.NORMALIZED_FACTS: fact_keys.drop(COPIES),
            names.COMPANIES: company_dimension(listings),
            names.FACTS: fact_keys.drop(COPIES).filter(is_quarterly()),
        }
    )


def _run_key_check(models: Mapping[str, DataFrame], check: ModelCheck) -> DataFrame:
    """Run a unique or relationships check once per distinct value, so skewed keys add no cost."""
    df = models[check.model]
    value_counts = df.groupBy(check.column).agg(F.sum(_row_weight(df)).alias("count"))
    if check.test == UNIQUE:
        failures = F.when(F.col("count") > 1, 1)
    elif check.test == RELATIONSHIPS:
        parent_keys = (
            models[check.parent]
            .select(check.column, F.lit(True).alias("known"))
            .distinct()
        )
        value_counts = lookup(value_counts, parent_keys, [check.column])
        failures = F.when(F.isnull("known"), F.col("count"))
    else:
        raise ValueError(f"unknown test {check.test!r}")
    failure_count = _sum_or_zero(F.when(F.isnotnull(check.column), failures))
    return _aggregate_results(
        value_counts, _sum_or_zero(F.col("count")), {check: failure_count}
    )


def _aggregate_results(
    df: DataFrame, model_rows: Column, failures: Mapping[ModelCheck, Column]
) -> DataFrame:
    results = [
        F.struct(
            F.lit(check.model).alias("model"),
            F.lit(check.column).alias("column_name"),
            F.lit(check.test).alias("test"),
            model_rows.alias("model_rows"),
            count.alias("failures"),
        )
        for check, count in failures.items()
    ]
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def _row_weight(df: DataFrame) -> Column:
    return F.col(COPIES) if COPIES in df.columns else F.lit(1)


def _sum_or_zero(count: Column) -> Column:
    return F.coalesce(F.sum(count), F.lit(0))
