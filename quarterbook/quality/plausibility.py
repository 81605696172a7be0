"""Plausibility checks on fact values: consistency, outliers and reporting gaps.

A series is one company and concept in the fact table. It has at most one row per day, which bounds
the size of the window partitions used here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.analytics.revenue import (
    QUARTERS_PER_YEAR,
    THREE_QUARTERS_DAY_RANGE,
    is_revenue,
    trailing_four_rows_window,
)
from quarterbook.concepts import FISCAL_YEAR
from quarterbook.functions.ranking import ranking, smallest
from quarterbook.models.facts import (
    FACT_KEY,
    is_usd,
    is_quarterly,
    preference_rank,
    priority_terms,
)
from quarterbook.operators.best_row import deduplicate_by_rank


def gross_profit_mismatches(statements: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Return the periods where revenue minus cost of revenue differs from reported gross profit."""
    metric_cols = ("revenue", "cost_of_revenue", "gross_profit")
    revenue, cost, profit = map(F.col, metric_cols)
    return statements.select(
        "cik",
        "period_end_date",
        *metric_cols,
        (revenue - cost - profit).alias("difference"),
    ).filter(F.abs("difference") > tolerance)


def oversized_values(
    facts: DataFrame, factor: float = 100.0, min_rows: int = 8
) -> DataFrame:
    """Return the USD values that exceed ``factor`` times the ``typical`` magnitude of their series.

    This catches amounts reported in dollars instead of thousands. ``typical`` is the median, which
    is robust to the outlier itself. Series with fewer than ``min_rows`` values are skipped.
    """
    window = Window.partitionBy("cik", "concept")
    magnitude = F.abs("value")
    return (
        facts.filter(is_usd() & (F.col("value") != 0))
        .dropna(subset=["concept", "period_end_date"])
        .withColumns(
            {
                "typical": F.median(magnitude).over(window),
                "n": F.count("*").over(window),
            }
        )
        .filter((F.col("n") >= min_rows) & (magnitude > factor * F.col("typical")))
        .select(
            *FACT_KEY, "value", "typical", (magnitude / F.col("typical")).alias("ratio")
        )
    )


def missing_quarters(facts: DataFrame, max_days: int = 135) -> DataFrame:
    """Find consecutive periods in a series more than ``max_days`` (default 1.5 quarters) apart."""
    window = Window.partitionBy("cik", "concept").orderBy("period_end_date")
    return (
        facts.dropna(subset=["concept", "period_end_date", "value"])
        .select(
            "cik",
            "concept",
            F.col("period_end_date").alias("last_period"),
            F.lead("period_end_date").over(window).alias("next_period"),
        )
        .withColumn("gap_days", F.datediff("next_period", "last_period"))
        .filter(F.col("gap_days") > max_days)
    )


def find_conflicting_ties(staged_facts: DataFrame) -> DataFrame:
    """Find facts chosen by a tie-break between equal-priority observations with different values.

    The usual cause is a filing that reports both the quarter and the year to date for one end date.
    ``lowest_value`` and ``highest_value`` give the range of the tied observations.
    """

    def min_among_ties(column: str) -> Column:
        return F.min(ranking(*priority_terms(), smallest(column)))[column]

    deduped = deduplicate_by_rank(
        staged_facts.withColumn("negated", -F.col("value")),
        FACT_KEY,
        preference_rank(),
        min_among_ties("value").alias("lowest_value"),
        (-min_among_ties("negated")).alias("highest_value"),
    )
    return deduped.filter(
        is_quarterly() & (F.col("lowest_value") < F.col("highest_value"))
    ).select(*FACT_KEY, "unit", "filed", "value", "lowest_value", "highest_value")


def trailing_sum_faults(facts: DataFrame) -> DataFrame:
    """Return each four-row trailing revenue sum, flagging why it may not be a valid TTM total.

    A sum is ``sound`` if it covers four dated values in one unit, none of them for a full year,
    and the first and last period ends are three quarters apart.
    """
    window = trailing_four_rows_window()
    unit = F.coalesce(F.upper("unit"), F.lit(""))
    is_usable = F.isnotnull("value") & F.isnotnull("period_end_date")
    is_complete = F.count_if(is_usable).over(window) == QUARTERS_PER_YEAR
    span_days = F.datediff("period_end_date", F.min("period_end_date").over(window))
    flags = {
        "incomplete": ~is_complete,
        "has_whole_year": F.bool_or(F.col("fp").eqNullSafe(FISCAL_YEAR)).over(window),
        "mixed_units": F.min(unit).over(window) != F.max(unit).over(window),
        "wrong_span": is_complete & ~span_days.between(*THREE_QUARTERS_DAY_RANGE),
    }
    return (
        facts.filter(is_revenue())
        .withColumns({"ttm_revenue": F.sum("value").over(window), **flags})
        .select(*FACT_KEY, "ttm_revenue", *flags, (~F.greatest(*flags)).alias("sound"))
    )
