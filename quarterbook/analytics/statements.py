"""Reporting views of the facts: income statements, latest values and a denormalised BI table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook import concepts
from quarterbook.models.dimensions import concept_label
from quarterbook.models.facts import FACT_KEY
from quarterbook.operators.joins import lookup


def income_statements(facts: DataFrame) -> DataFrame:
    """Pivot facts into one row of USD line items and margins per company and period.

    Unreported line items stay null and are not derived from the others.
    """
    concept = F.col("concept")
    usd_unit = F.when(concept == concepts.EPS_DILUTED, "usd/shares").otherwise("usd")
    usd_facts = facts.filter(
        concept.isin(*concepts.TARGET_CONCEPTS) & (F.lower("unit") == usd_unit)
    ).dropna(subset=["period_end_date", "value"])

    def line_item(concept_name: str) -> Column:
        return F.max(F.when(concept == concept_name, F.col("value")))

    def margin(profit_col: str) -> Column:
        return F.when(F.col("revenue") > 0, F.col(profit_col) / F.col("revenue"))

    return (
        usd_facts.groupBy("cik", "period_end_date")
        .agg(
            F.bool_or(F.col("fp").eqNullSafe(concepts.FISCAL_YEAR)).alias("annual"),
            F.coalesce(
                line_item(concepts.REVENUES), line_item(concepts.SALES_REVENUE)
            ).alias("revenue"),
            line_item(concepts.COST_OF_REVENUE).alias("cost_of_revenue"),
            line_item(concepts.GROSS_PROFIT).alias("gross_profit"),
            line_item(concepts.NET_INCOME).alias("net_income"),
            line_item(concepts.EPS_DILUTED).alias("eps_diluted"),
        )
        .withColumns(
            {"gross_margin": margin("gross_profit"), "net_margin": margin("net_income")}
        )
    )


def latest_figures(facts: DataFrame) -> DataFrame:
    """Return the value for the latest period per company and concept.

    Period ends after the filing date are excluded as typos that would keep ranking as the latest.
    """
    valid_facts = facts.dropna(subset=["concept", "value"]).filter(
        F.col("period_end_date") <= F.col("filed")
    )
    latest_record = F.max(F.struct("period_end_date", "unit", "value", "fp", "filed"))
    return (
        valid_facts.groupBy("cik", "concept")
        .agg(latest_record.alias("newest"))
        .select("cik", "concept", "newest.*")
    )


def star_report(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Enrich facts with company names and concept labels, keeping facts with no matching company.

    Labels are computed with the same expression as the concept dimension. A join would be skewed,
    shuffling most of the table to the six tasks that handle the standard concepts.
    """
    company_names = companies.select("cik", "company_name", F.lit(True).alias("known"))
    return lookup(facts, company_names, ["cik"]).select(
        *FACT_KEY,
        "company_name",
        F.isnotnull("known").alias("known_company"),
        concept_label().alias("concept_label"),
        "unit",
        "value",
        "fp",
        "form",
    )
