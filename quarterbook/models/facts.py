"""Ranking, deduplication and filtering rules for the fact table.

Every run reloads a company's history, later filings repeat or restate old periods, and some
values are reported in two currencies. One observation is kept per company, concept and period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.concepts import DOLLAR_UNITS, FISCAL_QUARTERS, PERIODIC_FORMS
from quarterbook.functions.ranking import SortTerm, latest, lowest, ranking, smallest
from quarterbook.operators.best_row import deduplicate_by_rank
from quarterbook.operators.execution import repartition_for_sort

FACT_KEY = ("cik", "concept", "period_end_date")
FACT_COLUMNS = (
    "cik",
    "ticker",
    "concept",
    "unit",
    "period_end_date",
    "value",
    "accn",
    "filed",
    "fy",
    "fp",
    "form",
)

_TIE_BREAKERS = ("accn", "value", "unit", "ticker", "fy", "fp", "form")


def is_usd() -> Column:
    """Check whether a fact is a plain dollar amount."""
    return F.col("unit").isin(*DOLLAR_UNITS)


def priority_terms() -> tuple[SortTerm, SortTerm]:
    """Return sort terms that rank by unit (USD, USD-based, other), then by latest filing."""
    unit_rank = F.when(is_usd(), 1).when(F.col("unit").contains("USD"), 2).otherwise(3)
    return lowest("unit_rank", unit_rank), latest("filed")


def preference_rank(*extra_terms: SortTerm) -> Column:
    """Rank observations by :func:`priority_terms`, with all other columns breaking ties.

    This makes the result deterministic regardless of row order or batch boundaries.
    ``extra_terms`` break ties between observations that are equal in every column.
    """
    return ranking(*priority_terms(), *map(smallest, _TIE_BREAKERS), *extra_terms)


def is_quarterly(fp_col: str = "fp", form_col: str = "form") -> Column:
    """Whether an observation is for a fiscal quarter or from a quarterly or annual report."""
    is_periodic = F.col(fp_col).isin(*FISCAL_QUARTERS) | F.col(form_col).isin(
        *PERIODIC_FORMS
    )
    return F.coalesce(is_periodic, F.lit(False))


def normalize(staged: DataFrame, count_ahead: bool = True) -> DataFrame:
    """Deduplicate to the top-ranked row per company, concept and period, including null keys.

    Disabling ``count_ahead`` keeps this lazy, but each task then sorts all the rows it scans.
    """
    candidates = repartition_for_sort(staged, FACT_KEY) if count_ahead else staged
    return deduplicate_by_rank(candidates, FACT_KEY, preference_rank()).select(
        *FACT_COLUMNS
    )


def normalize_with_load_date(staged: DataFrame) -> DataFrame:
    """Like :func:`normalize`, adding ``loaded_on``: the first run that loaded the selected row."""
    candidates = repartition_for_sort(staged, FACT_KEY).withColumnRenamed(
        "run_date", "loaded_on"
    )
    deduplicated = deduplicate_by_rank(
        candidates, FACT_KEY, preference_rank(smallest("loaded_on"))
    )
    return deduplicated.select(*FACT_COLUMNS, "loaded_on")


def quarterly_facts(staged: DataFrame) -> DataFrame:
    """Return the fact table rows: the top-ranked observations that are quarterly.

    The filter deliberately runs after deduplication. A key whose top-ranked observation fails it
    is dropped instead of falling back to a stale value.
    """
    return normalize(staged).filter(is_quarterly())
