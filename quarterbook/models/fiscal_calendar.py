"""Derive the fiscal year and quarter of each fact.

The columns ``fy`` and ``fp`` describe the filing, not the fact: last year's revenue, repeated
for comparison in this year's report, carries this year's ``fy``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.concepts import ANNUAL_FORM
from quarterbook.models.facts import FACT_KEY
from quarterbook.operators.joins import lookup

# A 52/53-week period can end a few days after its nominal month end.
_PERIOD_END_TOLERANCE_DAYS = 10


def year_end_months(submissions: DataFrame) -> DataFrame:
    """Per company, the month in which most of its annual reports end; on a tie, the newer one."""
    annual = submissions.filter(
        (F.col("form") == ANNUAL_FORM) & F.isnotnull("report_period")
    )
    most_common_month = F.max_by("month", F.struct("n_years", "last_period"))
    return (
        annual.groupBy(
            "cik", F.month(_nominal_period_end("report_period")).alias("month")
        )
        .agg(
            F.count_distinct("report_period").alias("n_years"),
            F.max("report_period").alias("last_period"),
        )
        .groupBy("cik")
        .agg(most_common_month.alias("year_end_month"))
    )


def with_fiscal_period(facts: DataFrame, year_ends: DataFrame) -> DataFrame:
    """Add ``fiscal_year`` (the calendar year it ends in) and ``fiscal_quarter`` to each fact.

    Both are null if the fact has no period or the company has no annual report.
    """
    period_end = _nominal_period_end("period_end_date")
    year_end_month = F.col("year_end_month")
    month_offset = F.pmod(F.month(period_end) - year_end_month - 1, 12)
    return lookup(facts, year_ends, ["cik"]).select(
        *FACT_KEY,
        "unit",
        "value",
        "year_end_month",
        (F.year(period_end) + (F.month(period_end) > year_end_month).cast("int")).alias(
            "fiscal_year"
        ),
        (F.floor(month_offset / 3) + 1).cast("int").alias("fiscal_quarter"),
    )


def _nominal_period_end(period_col: str) -> Column:
    return F.date_sub(period_col, _PERIOD_END_TOLERANCE_DAYS)
