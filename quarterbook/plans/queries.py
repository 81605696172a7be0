"""Named queries that run a batch job on the tables in a data directory and return its result.

Each uses a new warehouse and landing directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.concepts import REVENUE_CONCEPTS
from quarterbook.models import names
from quarterbook.models.facts import FACT_COLUMNS, FACT_KEY
from quarterbook.models.queries import (
    RECENT_SINCE,
    dim_concept,
    stg_companyfacts,
    stg_submissions,
)
from quarterbook.models.staging import stage_facts
from quarterbook.operators.execution import run_concurrently
from quarterbook.operators.joins import lookup
from quarterbook.plans.build import build
from quarterbook.plans.end_to_end import run_all
from quarterbook.plans.ingest import ingest
from quarterbook.plans.load import load, load_partitioned
from quarterbook.plans.publication import publish_run
from quarterbook.plans.refresh import pending_steps, refresh, run_step
from quarterbook.plans.smoke import smoke
from quarterbook.plans.upkeep import drop_redundant_copies, roll_back
from quarterbook.plans.warehouse import Warehouse
from quarterbook.session import (
    create_isolated_session,
    default_settings,
    scratch_folder,
)
from quarterbook.sources.documents import Documents
from quarterbook.sources.inputs import (
    LANDED_LINES,
    RAW_FACTS,
    RAW_SUBMISSIONS,
    WATCHLISTS,
    run_dates,
)
from quarterbook.sources.landing import (
    FACTS,
    SUBMISSIONS,
    extract_dataset,
    restore_files,
)

# Per-company summary that a downstream consumer runs against the published tables.
_COMPANY_SUMMARY_SQL = """
    SELECT
        :run_date AS run_date, fact.cik, company_name,
        total_rows, recent_rows, invalid_rows, n_labels, ttm_revenue
    FROM (
        SELECT
            cik,
            sum(total_rows) AS total_rows,
            sum(recent_rows) AS recent_rows,
            sum(invalid_rows) AS invalid_rows,
            count(DISTINCT concept_label) AS n_labels
        FROM (
            SELECT
                cik, concept,
                count(*) AS total_rows,
                count_if(period_end_date >= :recent_since) AS recent_rows,
                count_if(period_end_date IS NULL OR concept IS NULL) AS invalid_rows
            FROM {database}.fact_full_build
            GROUP BY cik, concept
        )
        LEFT JOIN {database}.dim_concept USING (concept)
        GROUP BY cik
    ) AS fact
    LEFT JOIN {database}.dim_company AS company ON fact.cik <=> company.cik
    LEFT JOIN (
        SELECT cik, sum(value) AS ttm_revenue
        FROM (
            SELECT cik, value, row_number() OVER latest_first AS place
            FROM {database}.fact_full_build
            WHERE concept IN {revenue_concepts}
            WINDOW latest_first AS (PARTITION BY cik ORDER BY period_end_date DESC, concept DESC)
        )
        WHERE place <= 4
        GROUP BY cik
    ) AS revenue ON fact.cik <=> revenue.cik
"""


def ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the watchlist companies' documents and return the line counts per day and ticker."""
    documents = Documents.from_tables(spark, data_dir)
    watchlists = WATCHLISTS.read(spark, data_dir)
    return ingest(documents, watchlists, scratch_folder(spark, "landing"))


def raw_load_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw tables and return loaded, rejected and blank line counts per landing file."""
    return load(
        Warehouse.scratch(spark), _restore_landing(spark, data_dir, FACTS, SUBMISSIONS)
    )


def raw_load_partitioned(
    spark: SparkSession, data_dir: str, partition_field: str = "filed"
) -> DataFrame:
    """Load the landed submissions into a table partitioned by ``partition_field`` and return it."""
    landing_dir = _restore_landing(spark, data_dir, SUBMISSIONS)
    location = scratch_folder(spark, "submissions")
    return load_partitioned(spark, landing_dir, SUBMISSIONS, partition_field, location)


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build from the raw tables with and without screening, and return each model's results."""
    raw_dfs = RAW_FACTS.read(spark, data_dir), RAW_SUBMISSIONS.read(spark, data_dir)

    def run_build(mode: str, screen: bool) -> DataFrame:
        result = build(
            Warehouse.scratch(spark), *raw_dfs, screen=screen, view_prefix=f"{mode}_"
        )
        return result.report.select(F.lit(mode).alias("mode"), "*")

    unscreened_report, screened_report = run_concurrently(
        spark,
        partial(run_build, "as_is", screen=False),
        partial(run_build, "screened", screen=True),
    )
    return unscreened_report.union(screened_report)


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline and return the fact table, flagging unknown companies."""
    warehouse = Warehouse.scratch(spark)
    documents = Documents.from_tables(spark, data_dir)
    watchlists = WATCHLISTS.read(spark, data_dir)
    run_all(warehouse, documents, watchlists, scratch_folder(spark, "landing"))
    known_companies = warehouse.companies.read().select(
        "cik", F.lit(True).alias("known")
    )
    return lookup(warehouse.facts.read(), known_companies, ["cik"]).select(
        *FACT_COLUMNS, F.isnotnull("known").alias("known_company")
    )


def daily_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a refresh before its last merge, restart it and return the fact table.

    The restart is given only the warehouse and landing paths.
    """
    location = scratch_folder(spark, "warehouse")
    warehouse = Warehouse(spark, location)
    run_concurrently(
        spark,
        partial(warehouse.import_raw, FACTS, RAW_FACTS.read(spark, data_dir)),
        partial(warehouse.facts.rebuild, stg_companyfacts(spark, data_dir)),
    )

    landing_dir = _restore_landing(spark, data_dir, FACTS)
    for step in pending_steps(warehouse, landing_dir)[:-1]:
        run_step(warehouse, landing_dir, step)

    restarted = Warehouse(spark, location)
    refresh(restarted, landing_dir)
    return restarted.facts.read().select(*FACT_COLUMNS)


def smoke_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy the raw tables, dimensions and facts, and return the smoke test report."""
    return smoke(_create_deployed_warehouse(spark, data_dir)).report


def same_day_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun every day with refetched documents and return each fact's change status."""
    warehouse = Warehouse.scratch(spark)
    landing_dir = scratch_folder(spark, "landing")
    documents = Documents.from_tables(spark, data_dir)
    watchlists = WATCHLISTS.read(spark, data_dir)
    days = documents.run_dates() or [date.today()]

    def build_facts(source_documents: Documents, alias: str) -> DataFrame:
        with default_settings(spark):
            for day in days:
                ingest(source_documents, watchlists, landing_dir, [day])
                refresh(warehouse, landing_dir)
        fact_values = F.struct("value", "unit", "accn")
        return warehouse.facts.read().select(*FACT_KEY, fact_values.alias(alias))

    old, new = F.max("old"), F.max("new")
    status = (
        F.when(new.isNull(), "withdrawn")
        .when(old.isNull(), "added")
        .when(old != new, "changed")
        .otherwise("kept")
    )
    before = build_facts(documents.as_first_fetched(), "old")
    after = build_facts(documents, "new")
    raw = stage_facts(warehouse.raw_rows(FACTS)).select(
        *FACT_KEY, F.lit(True).alias("is_raw")
    )
    return (
        before.unionByName(after, allowMissingColumns=True)
        .unionByName(raw, allowMissingColumns=True)
        .groupBy(*FACT_KEY)
        .agg(
            F.when(F.coalesce(old, new).isNotNull(), status).alias("status"),
            old["value"].alias("old_value"),
            new["value"].alias("new_value"),
            F.count("is_raw").alias("raw_rows"),
        )
        .filter(F.isnotnull("status"))
    )


def run_rollback(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 5, 15)
) -> DataFrame:
    """Roll back one run and return the fact table, flagging the rows that changed."""
    warehouse = _create_deployed_warehouse(spark, data_dir)
    before = warehouse.facts.read().select(
        *FACT_COLUMNS, F.lit(True).alias("as_before")
    )
    with default_settings(spark):
        warehouse.snapshot.rebuild(stg_submissions(spark, data_dir))
        roll_back(warehouse, run_date)
    comparison = lookup(warehouse.facts.read(), before, FACT_COLUMNS)
    return lookup(
        comparison, warehouse.companies.read().drop("ticker"), ["cik"]
    ).select(*FACT_COLUMNS, F.isnull("as_before").alias("repaired"), "company_name")


def raw_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw row counts per run and company, before and after deduplication."""
    return drop_redundant_copies(_create_raw_warehouse(spark, data_dir))


def catalog_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the models after each run and query company summaries from a separate session."""
    warehouse = _create_raw_warehouse(spark, data_dir)
    reader = create_isolated_session(spark)
    database = f"quarterbook_{uuid.uuid4().hex}"
    summary_table = warehouse.table("answers")
    summary_sql = _COMPANY_SUMMARY_SQL.format(
        database=database, revenue_concepts=REVENUE_CONCEPTS
    )
    raw = warehouse.raw_rows(FACTS).unionByName(warehouse.raw_rows(SUBMISSIONS), True)
    with default_settings(spark):
        for day in run_dates(raw) or [date.today()]:
            validation, revenue_summary = publish_run(warehouse, database, day)
            check_results = {
                "validations": validation.report,
                "revenue_trials": revenue_summary,
            }
            summary_df = reader.sql(
                summary_sql, {"run_date": day, "recent_since": RECENT_SINCE}
            )
            run_concurrently(
                spark,
                partial(summary_table.append, summary_df),
                *(
                    partial(
                        warehouse.table(name).append,
                        df.withColumn("run_date", F.lit(day)),
                    )
                    for name, df in check_results.items()
                ),
            )
    return summary_table.read()


def _create_raw_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse with both raw tables."""
    warehouse = Warehouse.scratch(spark)
    run_concurrently(spark, *_raw_import_steps(warehouse, data_dir))
    return warehouse


def _create_deployed_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse with both raw tables, the fact table and both dimensions."""
    warehouse = Warehouse.scratch(spark)
    run_concurrently(
        spark,
        *_raw_import_steps(warehouse, data_dir),
        partial(warehouse.facts.rebuild, stg_companyfacts(spark, data_dir)),
        partial(warehouse.companies.rebuild, stg_submissions(spark, data_dir)),
        partial(
            warehouse.table(names.CONCEPTS).overwrite, dim_concept(spark, data_dir)
        ),
    )
    return warehouse


def _raw_import_steps(warehouse: Warehouse, data_dir: str) -> list[partial]:
    return [
        partial(warehouse.import_raw, dataset, table.read(warehouse.spark, data_dir))
        for dataset, table in ((FACTS, RAW_FACTS), (SUBMISSIONS, RAW_SUBMISSIONS))
    ]


def _restore_landing(spark: SparkSession, data_dir: str, *datasets: str) -> str:
    landing_dir = scratch_folder(spark, "landing")
    archive = LANDED_LINES.read(spark, data_dir)
    restore_files(archive.filter(extract_dataset("path").isin(*datasets)), landing_dir)
    return landing_dir
