"""Next filing date estimates, so ingestion can fetch only the companies that are due."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.concepts import PERIODIC_FORMS

DAYS_PER_QUARTER = 91
# An annual report may take this much longer than a quarterly one without being late.
GRACE_DAYS = 45


def estimate_next_reports(submissions: DataFrame, as_of: date) -> DataFrame:
    """Estimate the next periodic filing date for each company in the staged submissions.

    The estimate is the last period end plus one quarter and the company's median filing lag.
    ``status`` is 'overdue' if the last fetch was more than ``GRACE_DAYS`` after that date, 'due' if
    the date is on or before ``as_of``, and 'waiting' otherwise. Companies with no periodic reports
    are omitted.
    """
    is_report = F.col("form").isin(*PERIODIC_FORMS) & (
        F.col("report_period") <= F.col("filed")
    )
    # Aggregate to one row per period first, so the number of periods bounds the median's buffer.
    median_lag = F.ceil(F.median(F.datediff("first_filed", "period"))).cast("int")
    expected_date = F.date_add("last_period", DAYS_PER_QUARTER + F.col("usual_delay"))
    status = (
        F.when(F.datediff("last_fetched", expected_date) > GRACE_DAYS, "overdue")
        .when(expected_date <= as_of, "due")
        .otherwise("waiting")
    )
    return (
        submissions.groupBy(
            "cik", F.when(is_report, F.col("report_period")).alias("period")
        )
        .agg(F.min("filed").alias("first_filed"), F.max("run_date").alias("run_date"))
        .groupBy("cik")
        .agg(
            F.max("period").alias("last_period"),
            F.max("run_date").alias("last_fetched"),
            median_lag.alias("usual_delay"),
        )
        .filter(F.isnotnull("last_period"))
        .withColumns({"expected_on": expected_date, "status": status})
    )
