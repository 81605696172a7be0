"""Select the companies to ingest by resolving watchlists against the ticker directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.functions.casts import zero_fill
from quarterbook.functions.json_text import checked_object, members, text_fields
from quarterbook.operators.execution import evaluate_once

CIK_WIDTH = 10


def ticker_map(directory: DataFrame) -> DataFrame:
    """Map each uppercased ticker to its zero-padded company identifier (``cik``).

    Tickers can be reassigned to another company, so keep the latest entry per ticker, ordered by
    ``fetch_id`` and then position in the page. Malformed pages and incomplete entries are ignored.
    """
    entries = members(checked_object("body"))["value"]
    ticker = F.col("entry.ticker")
    cik = F.col("entry.cik_str")
    return (
        directory.select("fetch_id", F.posexplode(entries).alias("place", "entry"))
        .withColumn(
            "entry", evaluate_once(text_fields(F.col("entry"), ("ticker", "cik_str")))
        )
        .filter(ticker.isNotNull() & cik.isNotNull())
        .groupBy(F.upper(ticker).alias("ticker"))
        .agg(
            F.max_by(zero_fill(cik, CIK_WIDTH), F.struct("fetch_id", "place")).alias(
                "cik"
            )
        )
    )


def watchlist(spark: SparkSession, tickers: str) -> DataFrame:
    """Build a single-row watchlist from a comma-separated setting such as ``"abc, XYZ"``."""
    return spark.range(1).select(
        F.col("id").alias("list_id"), F.lit(tickers).alias("tickers")
    )


def watched_companies(watchlists: DataFrame, directory: DataFrame) -> DataFrame:
    """Return one row per watched ticker found in the directory, with its watchlist count."""
    ticker = F.upper(F.btrim("entry", F.lit(" \t\r\n")))
    watchlist_counts = (
        watchlists.select("list_id", F.explode(F.split("tickers", ",")).alias("entry"))
        .select("list_id", ticker.alias("ticker"))
        .filter(F.col("ticker") != "")
        .groupBy("ticker")
        .agg(F.count_distinct("list_id").alias("n_lists"))
    )
    return ticker_map(directory).join(watchlist_counts, "ticker")
