"""Audits of loads and builds: duplicates, missing records and source reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.concepts import PERIODIC_FORMS
from quarterbook.models.facts import FACT_KEY, quarterly_facts
from quarterbook.models.filings import FILING_KEY
from quarterbook.operators.execution import materialize
from quarterbook.operators.joins import lookup, broadcast_prefilter, anti_join


def find_duplicate_accessions(submissions: DataFrame) -> DataFrame:
    """Find accession numbers that are duplicated within a staged run and classify the cause.

    ``cause`` is 'joint' for a filing by several companies, 'tickers' for one company with several
    share classes, and 'repeat' for a load that ran twice. Only 'repeat' indicates an error.

    A filing has few companies and tickers, so they are counted with ``collect_set``. Two distinct
    counts would triple the rows and shuffle them twice.
    """
    cause = (
        F.when(F.col("n_companies") > 1, "joint")
        .when(F.col("n_tickers") > 1, "tickers")
        .otherwise("repeat")
    )
    return (
        submissions.filter(F.isnotnull("accession_no"))
        .groupBy("run_date", "accession_no")
        .agg(
            F.count("*").alias("n_rows"),
            F.size(F.collect_set("cik")).cast("bigint").alias("n_companies"),
            F.size(F.collect_set("ticker")).cast("bigint").alias("n_tickers"),
        )
        .filter(F.col("n_rows") > 1)
        .withColumn("cause", cause)
    )


def reload_profile(raw: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Count the records and companies in each run of a raw table, and how many of them are new.

    A record is identified by the raw values of ``fields``. Each is shuffled once with its set of
    run dates, which has at most one entry per day. Row and company counts read only two columns.
    """

    def count_by_run(
        df: DataFrame, keys: Sequence[str], total_col: str, new_col: str
    ) -> DataFrame:
        # Wrap in a struct so that collect_set keeps a null run_date.
        runs = F.collect_set(F.struct("run_date")).alias("runs")
        return (
            df.groupBy(*keys)
            .agg(runs, F.min("run_date").alias("first_run"))
            .select("first_run", F.inline("runs"))
            .groupBy("run_date")
            .agg(
                F.count("*").alias(total_col),
                F.count_if(F.col("run_date") == F.col("first_run")).alias(new_col),
            )
        )

    counts = (
        raw.groupBy("run_date")
        .agg(F.count("*").alias("n_rows"))
        .unionByName(count_by_run(raw, fields, "distinct_records", "new_records"), True)
        .unionByName(
            count_by_run(
                raw.dropna(subset="cik"), ["cik"], "companies", "new_companies"
            ),
            True,
        )
    )
    totals = [F.sum(name).alias(name) for name in counts.columns[1:]]
    return counts.fillna(0).groupBy("run_date").agg(*totals)


def find_orphan_facts(staged_facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the fact rows whose company is missing from the company dimension.

    Unmatched companies are found first from ``cik`` alone, so that few rows need normalizing.
    """
    fact_ciks = staged_facts.select("cik").dropna().distinct()
    unmatched = materialize(
        anti_join(fact_ciks, companies, ["cik"]), "unknown-companies"
    )
    orphans = lookup(
        quarterly_facts(broadcast_prefilter(staged_facts, unmatched)),
        unmatched,
        ["cik"],
        "inner",
    )
    return orphans.select(*FACT_KEY, "ticker", "value", "accn")


def detect_drift(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return the keys on which a stored fact table differs from a rebuild.

    ``status`` is 'missing' or 'extra' for a key on one side only, and 'stale' when the value or
    unit differs. Keys are compared null-safely.
    """

    def prepare_side(facts: DataFrame, name: str) -> DataFrame:
        return facts.select(
            F.struct(*FACT_KEY).alias("key"),
            F.struct("value", "unit").alias(name),
            F.col("accn").alias(f"{name}_accn"),
        )

    status = (
        F.when(F.isnull("stored"), "missing")
        .when(F.isnull("rebuilt"), "extra")
        .otherwise("stale")
    )
    return (
        prepare_side(stored, "stored")
        .join(prepare_side(rebuilt, "rebuilt"), "key", "full")
        .filter(~F.col("stored").eqNullSafe(F.col("rebuilt")))
        .select(
            "key.*",
            status.alias("status"),
            F.col("stored.value").alias("stored_value"),
            F.col("rebuilt.value").alias("rebuilt_value"),
            "stored_accn",
            "rebuilt_accn",
        )
    )


def reconcile(staged_facts: DataFrame, filings: DataFrame) -> DataFrame:
    """Reconcile the filings referenced by facts against the filings table.

    'facts_only' marks facts from an unlisted filing, and 'filing_only' a quarterly or annual
    report without facts. Other forms are not expected to have facts.
    """
    referenced = (
        staged_facts.filter(F.isnotnull("accn"))
        .groupBy("cik", F.col("accn").alias("accession_no"))
        .agg(
            F.count_distinct("concept").alias("n_concepts"),
            F.max("filed").alias("facts_filed"),
        )
    )
    has_facts = F.isnotnull("n_concepts")
    is_listed = F.isnotnull("listed")
    status = (
        F.when(~is_listed, "facts_only")
        .when(has_facts, "matched")
        .otherwise("filing_only")
    )
    listed = filings.select(*FILING_KEY, "form", "filed", F.lit(True).alias("listed"))
    return (
        referenced.join(listed, list(FILING_KEY), "full")
        .filter(has_facts | F.col("form").isin(*PERIODIC_FORMS))
        .select(
            *FILING_KEY,
            status.alias("status"),
            "form",
            F.coalesce("n_concepts", F.lit(0)).alias("n_concepts"),
            (F.col("facts_filed") == F.col("filed")).alias("same_filed"),
        )
    )
