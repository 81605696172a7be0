"""Cast raw strings to their staging types. Malformed values become null; no rows are dropped."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.functions.casts import strict_date, strict_integer, strict_number

Casts = Mapping[str, Callable[[Column], Column]]

FACT_CASTS: Casts = {
    "period_end_date": strict_date,
    "val": strict_number,
    "fy": strict_integer,
    "filed": strict_date,
}
SUBMISSION_CASTS: Casts = {"filed": strict_date, "report_period": strict_date}


def stage_facts(raw: DataFrame) -> DataFrame:
    """Cast dates and fiscal year, uppercase the ticker and convert ``val`` to numeric ``value``."""
    return _apply_casts(raw, FACT_CASTS).withColumnRenamed("val", "value")


def stage_submissions(raw: DataFrame) -> DataFrame:
    """Cast the date columns of raw submissions and uppercase the ticker."""
    return _apply_casts(raw, SUBMISSION_CASTS)


def _apply_casts(raw: DataFrame, casts: Casts) -> DataFrame:
    typed_columns = {name: cast(F.col(name)) for name, cast in casts.items()}
    return raw.withColumns({"ticker": F.upper("ticker"), **typed_columns})
