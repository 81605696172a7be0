"""Estimate the probability that a newly reported net income will be restated.

Late filers and companies with prior restatements restate more often. A logistic regression
combines the two signals. To avoid data leakage, features are computed as of each figure's first
filing date, and the model is trained only on filings made before the year being scored.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.concepts import FISCAL_YEAR, NET_INCOME
from quarterbook.learning.linear import fit_score
from quarterbook.operators.execution import materialize

# Smooth each company's restatement rate with a prior of one restatement in ten figures.
PRIOR_RESTATED = 1
PRIOR_REPORTED_AGAIN = 10

# A figure first seen later than this is a comparative in a newer report, not a late filing.
_MAX_DELAY_DAYS = 200
# A figure is normally reported again within this time, as a comparative in next year's report.
_DAYS_TO_NEXT_REPORT = 400
_FEATURES = (
    "is_comparison",
    "log_delay",
    "is_annual",
    "log_track_record",
    "time_observed",
)


def score_year(staged_facts: DataFrame, year: int) -> DataFrame:
    """Return the ``risk`` and ``restated`` outcome of each net income first filed in ``year``."""
    cutoff_date = date(year, 1, 1)
    cases = materialize(
        _with_features(_build_restatement_cases(staged_facts)), "restatement-cases"
    )

    # Recent examples are right-censored: they have had little time to be restated. Train with
    # observation time as a feature and score at the full window to avoid underestimating risk.
    time_observed = F.least(
        F.datediff(F.lit(cutoff_date), "first_filed") / _DAYS_TO_NEXT_REPORT, F.lit(1)
    )
    label = F.coalesce(F.col("restated_on") < cutoff_date, F.lit(False)).cast("double")
    train_df = cases.filter(F.col("first_filed") < cutoff_date).withColumns(
        {"time_observed": time_observed, "label": label}
    )
    prior_log_odds = math.log(PRIOR_RESTATED / (PRIOR_REPORTED_AGAIN - PRIOR_RESTATED))
    estimator = LogisticRegression(regParam=0.002, tol=1e-4)
    log_odds = fit_score(estimator, train_df, _FEATURES, default=prior_log_odds)

    return (
        cases.filter(F.year("first_filed") == year)
        .withColumn("time_observed", F.lit(1.0))
        .select(
            "cik",
            "period_end_date",
            "first_filed",
            F.isnotnull("restated_on").alias("restated"),
            (1 / (1 + F.exp(-log_odds))).alias("risk"),
        )
    )


def _build_restatement_cases(staged_facts: DataFrame) -> DataFrame:
    """Find when net income was first filed, re-reported and restated, per company and period."""
    case_keys = ("cik", "period_end_date")
    filing_window = Window.partitionBy(*case_keys).orderBy("filed")
    filed = F.col("filed")
    return (
        staged_facts.filter((F.col("concept") == NET_INCOME) & (F.col("unit") == "USD"))
        .dropna(subset=["period_end_date", "filed", "value"])
        .groupBy(*case_keys, "filed")
        .agg(
            F.min("value").alias("value"),
            F.bool_or(F.col("fp").eqNullSafe(FISCAL_YEAR)).alias("annual"),
        )
        .withColumn("is_first", F.row_number().over(filing_window) == 1)
        .withColumn("differs", F.col("value") != F.first("value").over(filing_window))
        .groupBy(*case_keys)
        .agg(
            F.min("filed").alias("first_filed"),
            F.min_by("annual", "filed").alias("annual"),
            F.min(F.when(~F.col("is_first"), filed)).alias("repeated_on"),
            F.min(F.when(F.col("differs"), filed)).alias("restated_on"),
        )
    )


def _with_features(cases: DataFrame) -> DataFrame:
    """Add each case's filing delay and its company's restatement rate as of the first filing date.

    Each case is exploded into up to three dated events, and running counts per company give the
    point-in-time rate. There is one case per period, which bounds the window partition size.
    """
    event_cols = ("first_filed", "repeated_on", "restated_on")
    cumulative_window = Window.partitionBy("cik").orderBy("day")

    def count_to_date(event: str) -> Column:
        return F.count_if(F.col("event") == event).over(cumulative_window)

    restatement_rate = (count_to_date("restated_on") + PRIOR_RESTATED) / (
        count_to_date("repeated_on") + PRIOR_REPORTED_AGAIN
    )
    delay_days = F.datediff("first_filed", "period_end_date")
    is_original_report = delay_days.between(1, _MAX_DELAY_DAYS)
    dated_events = F.explode(
        F.map_from_arrays(F.lit(list(event_cols)), F.array(*event_cols))
    )
    return (
        cases.select("*", dated_events.alias("event", "day"))
        .filter(F.isnotnull("day"))
        .withColumn("log_track_record", F.log(restatement_rate))
        .filter(F.col("event") == "first_filed")
        .select(
            "cik",
            "period_end_date",
            "first_filed",
            "restated_on",
            "log_track_record",
            (~is_original_report).cast("double").alias("is_comparison"),
            F.when(is_original_report, F.log(delay_days / 45))
            .otherwise(0.0)
            .alias("log_delay"),
            F.col("annual").cast("double").alias("is_annual"),
        )
    )
