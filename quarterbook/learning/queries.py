"""Named queries that train and apply models on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterbook.analytics.queries import income_statement_wide, quarterly_revenue
from quarterbook.learning.forecast import backtest
from quarterbook.learning.labels import extract_fallback_revenue, suggest_labels
from quarterbook.learning.peers import peer_groups
from quarterbook.learning.restatements import score_year
from quarterbook.models.queries import facts_normalized, stg_companyfacts


def revenue_forecast(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Return quarterly revenue forecasts for ``year``, with actuals and a naive baseline."""
    return backtest(quarterly_revenue(spark, data_dir), year)


def restatement_risk(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Return the restatement risk and outcome of each net income first filed in ``year``."""
    return score_year(stg_companyfacts(spark, data_dir), year)


def peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies into four peer groups by size and margins."""
    return peer_groups(income_statement_wide(spark, data_dir))


def concept_label_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a standard label for each fallback or company-specific concept."""
    return suggest_labels(facts_normalized(spark, data_dir))


def fallback_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly revenue for companies not covered by the standard revenue concepts."""
    suggestions = concept_label_suggestions(spark, data_dir)
    return extract_fallback_revenue(stg_companyfacts(spark, data_dir), suggestions)
