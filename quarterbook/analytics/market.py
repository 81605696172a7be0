"""Market-wide reports. Groups grow with the number of companies, so none is buffered in full."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.concepts import FISCAL_YEAR, PERIODIC_FORMS
from quarterbook.functions.numbers import clip
from quarterbook.models.facts import is_usd
from quarterbook.operators.execution import materialize
from quarterbook.operators.joins import lookup
from quarterbook.operators.quantiles import (
    cumulative_counts,
    exact_median,
    value_at_rank,
)

BASIS_POINTS = 10_000


def largest_companies(statements: DataFrame, top: int = 10) -> DataFrame:
    """Return each year's ``top`` companies by annual revenue, with their market share.

    Each task keeps only its local ``top`` rows per year before the shuffle.
    """
    annual = _latest_per_year(statements.filter(F.col("revenue") > 0), "revenue")
    revenue_window = Window.partitionBy("period_year").orderBy(F.desc("revenue"), "cik")
    top_companies = annual.withColumn(
        "position", F.row_number().over(revenue_window)
    ).filter(F.col("position") <= top)
    totals = annual.groupBy("period_year").agg(F.sum("revenue").alias("market"))
    market_share = F.col("revenue") / F.col("market")
    return lookup(top_companies, totals, ["period_year"]).select(
        "period_year", "position", "cik", "revenue", market_share.alias("share")
    )


def margin_ranks(statements: DataFrame) -> DataFrame:
    """Return, per company and year, the fraction of companies with an equal or lower net margin.

    Margins are clipped to [-100%, 100%] and bucketed into whole basis points. This gives a small
    histogram per year and avoids sorting all of the year's companies in a single task.
    """
    annual = _latest_per_year(
        statements.filter(F.isnotnull("net_margin")), "net_margin"
    )
    margins = annual.withColumn(
        "points", F.floor(BASIS_POINTS * clip(F.col("net_margin"), 1.0))
    )
    histogram = cumulative_counts(margins, ["period_year"], "points")
    return lookup(margins, histogram, ["period_year", "points"]).select(
        *annual.columns,
        (F.col("n_up_to") / F.col("n_total")).alias("percentile"),
        F.col("n_total").alias("n_companies"),
    )


def annual_rollup(facts: DataFrame) -> DataFrame:
    """Compute totals and exact medians of annual USD values per concept and year.

    The row with a null year is the concept's subtotal across all years.
    """
    group_cols = ["concept", "period_year"]
    rollup_years = F.array(F.year("period_end_date"), F.lit(None))
    annual_facts = materialize(
        facts.filter((F.col("fp") == FISCAL_YEAR) & is_usd())
        .dropna(subset=["concept", "period_end_date", "value"])
        .select(
            "concept", F.explode(rollup_years).alias("period_year"), "cik", "value"
        ),
        "annual-figures",
    )
    totals = annual_facts.groupBy(*group_cols).agg(
        F.count("*").alias("n_facts"),
        F.count_distinct("cik").alias("n_companies"),
        F.sum("value").alias("total_value"),
    )
    medians = exact_median(annual_facts, group_cols, "value")
    return lookup(
        totals,
        medians.select(*group_cols, F.col("median").alias("median_value")),
        group_cols,
    )


def compute_filing_lags(filings: DataFrame) -> DataFrame:
    """Summarise the lag in days from period end to filing date, by form and filing year.

    Lags are whole days, so a histogram gives exact percentiles for any number of filings.
    """
    group_cols = ["form", "filed_year"]
    lags = (
        filings.filter(F.col("form").isin(*PERIODIC_FORMS))
        .select(
            "form",
            F.year("filed").alias("filed_year"),
            F.datediff("filed", "report_period").alias("days"),
        )
        .filter(F.col("days") >= 0)
    )

    def percentile(percent: int) -> Column:
        return value_at_rank("days", F.col("n_total") * percent / 100)

    return (
        cumulative_counts(lags, group_cols, "days")
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("n_filings"),
            (F.sum(F.col("days") * F.col("n")) / F.sum("n")).alias("mean_days"),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
            F.max("days").alias("max_days"),
        )
    )


def _latest_per_year(statements: DataFrame, metric_col: str) -> DataFrame:
    """Return the latest annual value per company and year; a fiscal year-end change yields two."""
    return (
        statements.filter("annual")
        .groupBy(F.year("period_end_date").alias("period_year"), "cik")
        .agg(F.max_by(metric_col, "period_end_date").alias(metric_col))
    )
