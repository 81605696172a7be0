"""Forecast a company's next quarterly revenue from its own history.

Revenue has trend and seasonality, and occasional values are off by a factor of a thousand. Five
base forecasts are computed on a log scale, and their median (``anchor``) gives an estimate that is
robust to a single outlier. A ridge regression across all companies then predicts the residual,
using each base forecast's deviation from the median as a feature.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.analytics.revenue import ONE_YEAR_DAY_RANGE
from quarterbook.functions.numbers import clip, row_median
from quarterbook.learning.linear import fit_score
from quarterbook.operators.execution import materialize

MIN_HISTORY = 5

_TWO_YEARS_DAY_RANGE = (720, 740)
_DAYS_PER_YEAR = 365.25
# Clip log differences so that outliers in the training data do not dominate the regression.
_MAX_LEAN = 0.3
_MAX_ERROR = 0.1
# The largest exponent that keeps a forecast positive and finite.
_MAX_LOG = 700.0


def backtest(quarters: DataFrame, year: int) -> DataFrame:
    """Forecast each quarter that ends in ``year`` using a model trained on earlier years.

    Expects one revenue row per company and quarter. A forecast requires five prior quarters.
    Returns the ``forecast``, the ``actual`` revenue and a naive previous-quarter ``baseline``.
    """
    features_df, feature_cols = _with_features(quarters.filter(F.col("revenue") > 0))
    period_year = F.year("period_end_date")
    features_df = materialize(
        features_df.filter(period_year <= year), "forecast-features"
    )

    residual = clip(F.log("actual") - F.col("anchor"), _MAX_ERROR)
    train_df = features_df.filter(period_year < year).withColumn("label", residual)
    ridge = LinearRegression(solver="normal", regParam=0.001)
    correction = fit_score(ridge, train_df, feature_cols, default=0.0)

    forecast = F.exp(clip(F.col("anchor") + correction, _MAX_LOG))
    return features_df.filter(period_year == year).select(
        "cik", "period_end_date", "actual", "baseline", forecast.alias("forecast")
    )


def _with_features(quarters: DataFrame) -> tuple[DataFrame, list[str]]:
    """Build features using only each quarter's date and its company's earlier quarters."""
    window = Window.partitionBy("cik").orderBy(F.unix_date("period_end_date"))

    def get_lagged_level(day_range: tuple[int, int]) -> Column:
        return F.last("level").over(window.rangeBetween(-day_range[1], -day_range[0]))

    history = (
        quarters.withColumn("level", F.log("revenue"))
        .withColumn("year_ago", get_lagged_level(ONE_YEAR_DAY_RANGE))
        .withColumn("growth", F.col("level") - F.col("year_ago"))
        .select(
            "cik",
            "period_end_date",
            "year_ago",
            F.col("revenue").alias("actual"),
            F.lag("revenue").over(window).alias("baseline"),
            F.lag("period_end_date").over(window).alias("last_period"),
            F.lag("growth").over(window).alias("last_growth"),
            get_lagged_level(_TWO_YEARS_DAY_RANGE).alias("two_years_ago"),
            F.collect_list("growth").over(window.rowsBetween(-8, -1)).alias("growths"),
            F.collect_list("level").over(window.rowsBetween(-4, -1)).alias("levels"),
            F.row_number().over(window).alias("place"),
        )
        .filter(F.col("place") > MIN_HISTORY)
        .withColumn("trend", F.coalesce(row_median(F.col("growths")), F.lit(0.0)))
    )

    trend = F.col("trend")
    years_elapsed = F.datediff("period_end_date", "last_period") / _DAYS_PER_YEAR
    base_forecasts = {
        "from_last_quarter": F.log("baseline") + trend * years_elapsed,
        # The midpoint of the last four quarters is 1.5 quarters before the most recent one.
        "from_last_year": row_median(F.col("levels"))
        + trend * (years_elapsed + 1.5 / 4),
        "from_season": F.col("year_ago") + trend,
        "from_older_season": F.col("two_years_ago") + 2 * trend,
        "from_momentum": F.col("year_ago") + F.col("last_growth"),
    }
    deviations = {
        name: clip(F.coalesce(F.col(name) - F.col("anchor"), F.lit(0.0)), _MAX_LEAN)
        for name in base_forecasts
    }
    feature_cols = [*base_forecasts, "trend"]
    features_df = (
        history.withColumns(base_forecasts)
        .withColumn("anchor", row_median(F.array(*base_forecasts)))
        .withColumns({**deviations, "trend": clip(trend, _MAX_LEAN)})
        .select("cik", "period_end_date", "actual", "baseline", "anchor", *feature_cols)
    )
    return features_df, feature_cols
