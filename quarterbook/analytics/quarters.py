"""Discrete quarterly values derived from year-to-date values.

Quarterly and year-to-date values share an end date and differ only in their start date. The raw
table does not store the start date, so this module reads the source documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.analytics.revenue import ONE_QUARTER_DAY_RANGE
from quarterbook.concepts import EPS_DILUTED, TARGET_CONCEPTS
from quarterbook.functions.casts import padded_date, strict_number
from quarterbook.functions.ranking import latest, lowest, ranking, smallest
from quarterbook.ingest.facts import explode_observations, extract_selected_facts
from quarterbook.models.facts import FACT_KEY
from quarterbook.operators.best_row import deduplicate_by_rank

# Earnings per share is not additive across quarters because the share count changes.
ADDITIVE_CONCEPTS = tuple(
    concept for concept in TARGET_CONCEPTS if concept != EPS_DILUTED
)


def derive_discrete_quarters(fact_documents: DataFrame) -> DataFrame:
    """Return one USD value per company, concept and quarter.

    A directly reported quarter is used as is. Otherwise it is ``derived`` as the difference
    between two cumulative periods that share a start date and end one quarter apart.
    """
    min_days, max_days = ONE_QUARTER_DAY_RANGE
    prior_quarter_window = (
        Window.partitionBy("cik", "concept", "start")
        .orderBy(F.unix_date("period_end_date"))
        .rangeBetween(-max_days, -min_days)
    )
    period_days = F.datediff("period_end_date", "start")
    value = F.when(period_days.between(min_days, max_days), F.col("val")).when(
        period_days > max_days, F.col("val") - F.last("val").over(prior_quarter_window)
    )
    candidates = (
        _latest_dollar_amounts(fact_documents)
        .withColumns({"value": value, "derived": period_days > max_days})
        .filter(F.isnotnull("value"))
    )
    rank = ranking(smallest("derived"), latest("start"), smallest("value"))
    return deduplicate_by_rank(candidates, FACT_KEY, rank).select(
        *FACT_KEY, "value", "derived"
    )


def _latest_dollar_amounts(fact_documents: DataFrame) -> DataFrame:
    """Return the latest reported USD amount per company, concept, start date and end date."""
    observations = (
        explode_observations(extract_selected_facts(fact_documents))
        .filter(F.col("concept").isin(*ADDITIVE_CONCEPTS) & (F.col("unit") == "USD"))
        .select(
            "cik",
            "concept",
            "fetch_id",
            padded_date(F.col("start")).alias("start"),
            padded_date(F.col("end")).alias("period_end_date"),
            padded_date(F.col("filed")).alias("filed"),
            strict_number(F.col("val_json")).alias("val"),
        )
        .dropna()
    )
    latest_fetch = lowest("fetch_age", F.bitwise_not("fetch_id"))
    rank = ranking(latest("filed"), latest_fetch, smallest("val"))
    return deduplicate_by_rank(observations, (*FACT_KEY, "start"), rank)
