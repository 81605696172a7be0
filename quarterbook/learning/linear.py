"""Fit linear models with Spark ML and apply them as plain column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_score(
    estimator: Estimator,
    train_df: DataFrame,
    feature_cols: Sequence[str],
    default: float,
) -> Column:
    """Fit on ``feature_cols`` and ``label``, and return the linear predictor as a column.

    Returns ``default`` as a literal if the training set is empty.
    """
    if train_df.isEmpty():
        return F.lit(default)
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    model = estimator.fit(assembler.transform(train_df))
    terms = (
        float(weight) * F.col(name)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    return sum(terms, F.lit(float(model.intercept)))
