"""Cluster companies into peer groups by size and margins using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.functions.numbers import clip
from quarterbook.operators.execution import materialize

FEATURES = ["log_revenue", "gross_margin", "net_margin"]

# If within-cluster variance exceeds this fraction of the total, the fit is probably a poor local
# optimum and is retried with another seed.
ACCEPTABLE_SPREAD = 0.5
MAX_STARTS = 6


def peer_groups(statements: DataFrame, groups: int = 4) -> DataFrame:
    """Assign each company with known margins to a ``cluster``, numbered from 0.

    Features are medians across a company's periods, which makes them robust to an outlier quarter.
    They are standardised so that size does not outweigh the margins.
    """
    companies = materialize(_build_company_profiles(statements), "peer-features")
    if companies.isEmpty():
        return companies.withColumn("cluster", F.lit(0))
    assembled_df = VectorAssembler(inputCols=FEATURES, outputCol="raw").transform(
        companies
    )
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(
        assembled_df
    )
    scaled_df = scaler.transform(assembled_df)
    model = _fit_best_kmeans(scaled_df, groups, varying=int(scaler.std.numNonzeros()))
    return model.transform(scaled_df).select("cik", *FEATURES, "cluster")


def _build_company_profiles(statements: DataFrame) -> DataFrame:
    """Compute median features per company. Group size is bounded by one statement per day."""
    return (
        statements.dropna(subset=["gross_margin", "net_margin"])
        .groupBy("cik")
        .agg(
            F.median(F.log("revenue")).alias("log_revenue"),
            clip(F.median("gross_margin"), 1.0).alias("gross_margin"),
            clip(F.median("net_margin"), 1.0).alias("net_margin"),
        )
    )


def _fit_best_kmeans(scaled_df: DataFrame, groups: int, varying: int) -> KMeansModel:
    """Try seeds until a fit has no empty clusters and acceptable cost, or return the best fit."""
    attempts = []
    for seed in range(MAX_STARTS):
        k_means = KMeans(
            k=groups, seed=seed, maxIter=200, tol=2e-3, predictionCol="cluster"
        )
        model = k_means.fit(scaled_df)
        cluster_sizes, cost = model.summary.clusterSizes, model.summary.trainingCost
        n_empty = groups - sum(size > 0 for size in cluster_sizes)
        total_sum_of_squares = varying * (sum(cluster_sizes) - 1)
        if cost == 0 or (
            not n_empty and cost <= ACCEPTABLE_SPREAD * total_sum_of_squares
        ):
            return model
        attempts.append((n_empty, cost, seed, model))
    return min(attempts)[-1]
