"""USD conversion for companies that report only in a foreign currency.

The warehouse has no exchange rate table, but some companies report the same fact in two currencies
in one filing. The ratio between those values is the rate the filer actually used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.models.facts import FACT_KEY
from quarterbook.operators.execution import materialize
from quarterbook.operators.joins import as_of_join, broadcast_prefilter
from quarterbook.operators.quantiles import exact_median

DOLLAR = "USD"


def filter_foreign_currency_filers(staged_facts: DataFrame) -> DataFrame:
    """Prefilter to companies that have reported in a foreign currency; other rows may remain."""
    companies = staged_facts.filter(_is_foreign()).select("cik").distinct()
    return broadcast_prefilter(staged_facts, materialize(companies, "foreign-filers"))


def compute_implied_rates(staged_facts: DataFrame) -> DataFrame:
    """Compute median USD per unit by currency and period year, from ``n_figures`` value pairs.

    If a filing has multiple values for a period, such as quarterly and year-to-date, the largest
    absolute values in each currency are compared.
    """
    filing_fact_key = (*FACT_KEY, "accn")
    currency = F.upper("unit")
    # Window partitions are bounded: each has at most one row per three-letter currency code.
    usd_amount = F.max(F.when(F.col("currency") == DOLLAR, F.col("size")))
    ratios = (
        staged_facts.filter(currency.rlike(r"\A[A-Z]{3}\z"))
        .groupBy(*filing_fact_key, currency.alias("currency"))
        .agg(F.max(F.abs("value")).alias("size"))
        .filter(F.col("size") > 0)
        .withColumn(
            "ratio",
            usd_amount.over(Window.partitionBy(*filing_fact_key)) / F.col("size"),
        )
        .filter(F.col("currency") != DOLLAR)
        .dropna()
        .select("currency", F.year("period_end_date").alias("period_year"), "ratio")
    )
    medians = exact_median(
        materialize(ratios, "ratios"), ["currency", "period_year"], "ratio"
    )
    return medians.withColumnsRenamed(
        {"median": "dollars_per_unit", "n_values": "n_figures"}
    )


def convert_to_dollars(facts: DataFrame, rates: DataFrame) -> DataFrame:
    """Return foreign currency facts, including per-share amounts, with their ``dollar_value``.

    A year with no rate falls back to the latest prior rate; ``rate_year`` records the year used.
    If there is no such rate, the fact is kept with a null ``dollar_value``.
    """
    foreign_df = facts.filter(_is_foreign()).withColumns(
        {"currency": _currency(), "period_year": F.year("period_end_date")}
    )
    rates = rates.select(
        "currency", F.col("period_year").alias("rate_year"), "dollars_per_unit"
    )
    dollar_value = F.col("value") * F.col("dollars_per_unit")
    return as_of_join(
        foreign_df, rates, ["currency"], day="period_year", since="rate_year"
    ).select(
        *FACT_KEY, "unit", "value", "rate_year", dollar_value.alias("dollar_value")
    )


def _currency() -> Column:
    """Extract the currency code from a monetary or per-share unit; empty for other units."""
    return F.regexp_extract(F.upper("unit"), r"\A([A-Z]{3})(?:/SHARES)?\z", 1)


def _is_foreign() -> Column:
    return ~_currency().isin("", DOLLAR)
