"""Revenue time series: discrete quarters, trailing sums and growth rates.

The input is the fact table, which has at most two revenue rows per company and date. Window
partitions are therefore bounded by the number of dates, even if the raw data is skewed by company.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quarterbook.concepts import (
    FISCAL_QUARTERS,
    FISCAL_YEAR,
    REVENUE_CONCEPTS,
    REVENUES,
)
from quarterbook.models.facts import FACT_KEY, is_usd
from quarterbook.operators.fixed_effects import fit_period_effects

QUARTERS_PER_YEAR = 4

# Inclusive ranges of days between period end dates. They allow for 52/53-week fiscal years.
ONE_QUARTER_DAY_RANGE = (80, 100)
THREE_QUARTERS_DAY_RANGE = (250, 300)
WITHIN_YEAR_DAY_RANGE = (1, 300)
ONE_YEAR_DAY_RANGE = (355, 375)


def is_revenue() -> Column:
    """Return a predicate that matches either of the two revenue concepts."""
    return F.col("concept").isin(*REVENUE_CONCEPTS)


def trailing_four_rows_window() -> WindowSpec:
    """Return the four-row rolling window used by :func:`trailing_rows_sum`."""
    return Window.partitionBy("cik").orderBy(*_row_order()).rowsBetween(-3, 0)


def trailing_rows_sum(facts: DataFrame) -> DataFrame:
    """Approximate trailing revenue as the sum of a company's current and three preceding rows.

    Rows are summed regardless of period length, currency or gaps between periods. Use
    :func:`trailing_twelve_months` when the values must be comparable.
    """
    rolling_sum = F.sum("value").over(trailing_four_rows_window())
    return facts.filter(is_revenue()).select(
        *FACT_KEY, rolling_sum.alias("ttm_revenue")
    )


def latest_trailing_sum(facts: DataFrame) -> DataFrame:
    """Return the latest :func:`trailing_rows_sum` per company, with the number of rows summed."""
    recency_window = Window.partitionBy("cik").orderBy(
        *(col.desc() for col in _row_order())
    )
    return (
        facts.filter(is_revenue())
        .withColumn("age", F.row_number().over(recency_window))
        .filter(F.col("age") <= QUARTERS_PER_YEAR)
        .groupBy("cik")
        .agg(
            F.max("period_end_date").alias("period_end_date"),
            F.sum("value").alias("ttm_revenue"),
            F.count("*").cast("int").alias("n_rows"),
        )
    )


def revenue_by_quarter(facts: DataFrame) -> DataFrame:
    """Return one USD revenue value per company and quarter.

    Annual reports give the full-year total instead of Q4. Q4 is ``derived`` as that total minus
    the other quarters, provided that exactly three were reported.
    """
    usd_revenue = facts.filter(is_revenue() & is_usd()).dropna(
        subset=["period_end_date", "value"]
    )
    prior_period = F.lag("period_end_date").over(
        Window.partitionBy("cik").orderBy(*_row_order())
    )
    deduplicated = usd_revenue.withColumn("period_before", prior_period).filter(
        ~F.col("period_end_date").eqNullSafe(F.col("period_before"))
    )

    reported_revenue = F.when(F.col("fp").isin(*FISCAL_QUARTERS), F.col("value"))
    is_annual = F.col("fp") == FISCAL_YEAR
    fiscal_year_window = _lookback_window(WITHIN_YEAR_DAY_RANGE)
    derived_q4 = F.when(
        is_annual
        & (F.count(reported_revenue).over(fiscal_year_window) == QUARTERS_PER_YEAR - 1),
        F.col("value") - F.sum(reported_revenue).over(fiscal_year_window),
    )
    return deduplicated.select(
        "cik",
        "period_end_date",
        F.coalesce(reported_revenue, derived_q4).alias("revenue"),
        is_annual.alias("derived"),
    ).filter(F.isnotnull("revenue"))


def trailing_twelve_months(quarters: DataFrame) -> DataFrame:
    """Sum four consecutive quarters from :func:`revenue_by_quarter`; null if any is missing."""
    period_window = _period_end_window()
    span_days = F.datediff(
        "period_end_date", F.lag("period_end_date", 3).over(period_window)
    )
    rolling_sum = F.sum("revenue").over(period_window.rowsBetween(-3, 0))
    ttm_revenue = F.when(span_days.between(*THREE_QUARTERS_DAY_RANGE), rolling_sum)
    return quarters.select(
        "cik", "period_end_date", "revenue", ttm_revenue.alias("ttm_revenue")
    )


def growth_rates(quarters: DataFrame) -> DataFrame:
    """Compute quarter-on-quarter and year-on-year revenue growth as fractions.

    Prior quarters are matched by date, so a missing one gives null instead of a wrong comparison.
    """

    def compute_growth(day_range: tuple[int, int]) -> Column:
        prior_revenue = F.last("revenue").over(_lookback_window(day_range))
        return F.when(
            prior_revenue > 0, (F.col("revenue") - prior_revenue) / prior_revenue
        )

    return quarters.select(
        "cik",
        "period_end_date",
        "revenue",
        compute_growth(ONE_QUARTER_DAY_RANGE).alias("qoq_growth"),
        compute_growth(ONE_YEAR_DAY_RANGE).alias("yoy_growth"),
    )


def market_index(quarters: DataFrame) -> DataFrame:
    """Compute a market revenue index per calendar quarter, base 100 in the best-covered quarter.

    A simple total jumps whenever a company enters or leaves the dataset. Decomposing log revenue
    into company and quarter fixed effects means only within-company changes move the index.
    """
    period = (
        F.year("period_end_date") * QUARTERS_PER_YEAR + F.quarter("period_end_date") - 1
    )
    observations = quarters.filter(F.col("revenue") > 0).select(
        F.col("cik").alias("unit"), period.alias("period"), F.log("revenue").alias("y")
    )
    year = F.floor(F.col("period") / QUARTERS_PER_YEAR).cast("int")
    first_month = (F.col("period") - year * QUARTERS_PER_YEAR) * 3 + 1
    return fit_period_effects(observations).select(
        F.make_date(year, first_month, F.lit(1)).alias("quarter_start"),
        "n_rows",
        (100 * F.exp("effect")).alias("index_value"),
    )


def _row_order() -> tuple[Column, Column]:
    """Return sort keys: period end date (nulls first), then the general revenue concept first."""
    return F.col("period_end_date"), F.col("concept") != REVENUES


def _period_end_window() -> WindowSpec:
    return Window.partitionBy("cik").orderBy(F.unix_date("period_end_date"))


def _lookback_window(day_range: tuple[int, int]) -> WindowSpec:
    min_days, max_days = day_range
    return _period_end_window().rangeBetween(-max_days, -min_days)
