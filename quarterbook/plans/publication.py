"""Publish the fact table and both dimensions as persistent views that any session can query.

Each view points to a snapshot of its table's files. The files are immutable and each view is
updated atomically, so readers always see a complete table, even if a job is interrupted.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.models import names
from quarterbook.models.dimensions import concept_dimension
from quarterbook.models.fact_table import FACT, TOMBSTONE, build_calendar_sql
from quarterbook.models.facts import FACT_COLUMNS, FACT_KEY
from quarterbook.models.staging import stage_facts, stage_submissions
from quarterbook.operators.execution import run_concurrently
from quarterbook.plans.smoke import run_trial_reads
from quarterbook.plans.warehouse import Warehouse
from quarterbook.quality.verdict import CheckReport
from quarterbook.session import create_isolated_session
from quarterbook.sources.landing import FACTS, SUBMISSIONS

PUBLISHED_TOMBSTONES = "published_tombstones"

_FACTS_SQL = """
    SELECT {columns}
    FROM (
        SELECT /*+ BROADCAST(calendar) */ {columns}, version
        FROM {files}
        LEFT SEMI JOIN ({calendar}) AS calendar USING (period_year, period_end_date)
        WHERE {is_current}
        UNION ALL
        SELECT {undated_columns}, version FROM {files} WHERE {is_current} AND period_year IS NULL
    ) AS fact
    LEFT ANTI JOIN parquet.`{tombstones}` AS tombstone
        ON {same_key} AND fact.version < tombstone.version
"""
_COMPANIES_SQL = (
    "SELECT cik, company_name.company_name, ticker.ticker FROM parquet.`{}`"
)


def publish_run(
    warehouse: Warehouse, database: str, run_date: date
) -> tuple[CheckReport, DataFrame]:
    """Merge one loaded run into the models and publish them. This is idempotent."""
    run_filter = F.col("run_date") == run_date
    facts = stage_facts(warehouse.raw_rows(FACTS).filter(run_filter))
    submissions = stage_submissions(warehouse.raw_rows(SUBMISSIONS).filter(run_filter))
    concepts = warehouse.table(names.CONCEPTS)
    new_concepts = facts.select("concept")
    existing_concepts = concepts.read_or_empty(new_concepts.schema).select("concept")
    run_concurrently(
        warehouse.spark,
        partial(warehouse.facts.merge, facts),
        partial(warehouse.companies.merge, submissions),
        partial(
            concepts.overwrite, concept_dimension(existing_concepts.union(new_concepts))
        ),
    )
    return publish_models(warehouse, database)


def publish_models(
    warehouse: Warehouse, database: str
) -> tuple[CheckReport, DataFrame]:
    """Publish the currently stored models and smoke test them from a separate session.

    Returns the validation report and the trailing revenue summary. Neither blocks publication.
    """
    spark = warehouse.spark
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {warehouse.location!r}"
    )
    view_queries = {
        names.COMPANIES: _COMPANIES_SQL.format(*warehouse.companies.storage.folders()),
        names.CONCEPTS: "TABLE parquet.`{}`".format(
            *warehouse.table(names.CONCEPTS).folders()
        ),
        names.FACTS: _prepare_facts_sql(warehouse, f"{database}.fact_files"),
    }
    for name, query in view_queries.items():
        create_or_alter_view(spark, f"{database}.{name}", query)
    return run_trial_reads(
        create_isolated_session(spark).table(f"{database}.{names.FACTS}")
    )


def create_or_alter_view(spark: SparkSession, view: str, query: str) -> None:
    """Create a view, or alter it if it exists. Replacing it would briefly drop the view."""
    command = "ALTER" if spark.catalog.tableExists(view) else "CREATE"
    spark.sql(f"{command} VIEW {view} AS {query}")


def _prepare_facts_sql(warehouse: Warehouse, table: str) -> str:
    """Register the fact partitions in the catalog as ``table`` and return the fact view's query."""
    spark = warehouse.spark
    storage = warehouse.facts.storage
    stored = storage.read()
    tombstones = warehouse.table(PUBLISHED_TOMBSTONES)
    tombstones.overwrite(
        stored.filter(F.col("role") == TOMBSTONE).select(*FACT_KEY, "version")
    )

    data_dir = f"{warehouse.location}/{names.FACTS}/data"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({stored.schema.toDDL()}, write string) USING parquet"
        f" PARTITIONED BY (write, period_year, role) LOCATION {data_dir!r}"
    )
    spark.catalog.recoverPartitions(table)
    active_partitions = [
        (folder.split("/")[-3].removeprefix("write="), year)
        for folder, (year, role) in zip(storage.folders(), storage.partitions())
        if role == FACT
    ]
    in_list = ", ".join(
        ["''", *(f"'{write}{year or ''}'" for write, year in active_partitions)]
    )
    columns = ", ".join(FACT_COLUMNS)
    return _FACTS_SQL.format(
        columns=columns,
        undated_columns=columns.replace("period_end_date", "NULL"),
        files=table,
        calendar=build_calendar_sql(
            {int(year) for _, year in active_partitions if year}
        ),
        is_current=f"role = '{FACT}' AND concat_ws('', write, period_year) IN ({in_list})",
        tombstones=tombstones.folders()[0],
        same_key=" AND ".join(f"fact.{name} <=> tombstone.{name}" for name in FACT_KEY),
    )
