"""Grouping of related companies by CIK."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.operators.components import connected_components
from quarterbook.operators.joins import lookup


def group_related_companies(submissions: DataFrame) -> DataFrame:
    """Group companies that are transitively connected by joint filings or shared tickers.

    Expects staged submissions. The group ID is the lowest CIK in the group; a company with no
    links forms its own group.
    """
    members = connected_components(_build_company_edges(submissions)).withColumnRenamed(
        "node", "cik"
    )
    groups = members.groupBy("component").agg(
        F.min("cik").alias("group_id"), F.count("*").alias("group_size")
    )
    grouped = lookup(members, groups, ["component"])
    return lookup(submissions.select("cik").distinct(), grouped, ["cik"]).select(
        "cik",
        F.coalesce("group_id", "cik").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _build_company_edges(submissions: DataFrame) -> DataFrame:
    """Link CIKs sharing a filing or ticker to the lowest: all-pairs connectivity in O(n) edges."""
    join_keys = ["kind", "name"]
    identifiers = (
        submissions.select(
            "cik", F.posexplode(F.array("accession_no", "ticker")).alias(*join_keys)
        )
        .filter(F.col("name") != "")
        .distinct()
    )
    min_ciks = (
        identifiers.groupBy(*join_keys)
        .agg(F.min("cik").alias("b"), F.count("*").alias("users"))
        .filter(F.col("users") > 1)
    )
    return lookup(identifiers, min_ciks, join_keys, "inner").select(
        F.col("cik").alias("a"), "b"
    )
