"""The command line: one command for each job. A failed check gives the exit status 1."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from quarterbook.analytics.usage import top_users_by_usage
from quarterbook.catalog import named_queries
from quarterbook.ingest.tickers import watchlist
from quarterbook.models.compaction import compact
from quarterbook.models.names import STAGED_FACTS
from quarterbook.models.staging import stage_facts
from quarterbook.plans.end_to_end import build_from_raw, load_and_build, validate_stored
from quarterbook.plans.ingest import ingest_files
from quarterbook.plans.load import load, load_partitioned
from quarterbook.plans.publication import publish_models, publish_run
from quarterbook.plans.refresh import refresh
from quarterbook.plans.reports import FACT_REPORTS, publish, report
from quarterbook.plans.smoke import smoke, run_trial_reads
from quarterbook.plans.upkeep import drop_redundant_copies, roll_back
from quarterbook.plans.warehouse import RAW_TABLES, Warehouse
from quarterbook.quality.quarantine import passing_rows
from quarterbook.quality.validation import quick_sample, validate_rows
from quarterbook.quality.verdict import CheckReport
from quarterbook.session import build_session
from quarterbook.sources.event_log import read_query_log
from quarterbook.sources.landing import DATASET_FIELDS, FACTS
from quarterbook.streaming.jobs import STREAM_JOBS

Outputs = Sequence[DataFrame | CheckReport | str]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its output, and return the exit status."""
    args = _parser().parse_args(argv)
    status = 0
    for output in args.job(build_session(args.master), args):
        if isinstance(output, CheckReport):
            output.report.show(args.rows, truncate=False)
            for warning in output.warnings:
                print(f"warning: {warning}", file=sys.stderr)
            for failure in output.failures:
                print(f"failed: {failure}", file=sys.stderr)
                status = 1
        elif isinstance(output, DataFrame):
            output.show(args.rows, truncate=False)
        else:
            print(output)
    return status


def _ingest(spark: SparkSession, args: Namespace) -> Outputs:
    """Turn the watched companies' fetched documents into dated landing files."""
    return [
        ingest_files(
            args.documents, watchlist(spark, args.tickers), args.landing, args.day
        )
    ]


def _load(spark: SparkSession, args: Namespace) -> Outputs:
    """Load new landing files into the raw tables."""
    warehouse = Warehouse(spark, args.warehouse)
    field = args.partition_field
    outputs = [load(warehouse, args.landing)]
    for dataset in (
        dataset for dataset, fields in DATASET_FIELDS.items() if field in fields
    ):
        name = f"{RAW_TABLES[dataset].name}_by_{field}"
        load_partitioned(
            spark, args.landing, dataset, field, warehouse.table(name).location
        )
        outputs.append(f"also loaded into {name}")
    return outputs


def _build(spark: SparkSession, args: Namespace) -> Outputs:
    """Build and test all models from the raw tables."""
    return [build_from_raw(Warehouse(spark, args.warehouse), args.screen)]


def _validate(spark: SparkSession, args: Namespace) -> Outputs:
    """Validate the stored fact table."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.sample:
        return [validate_rows(quick_sample(warehouse.facts.read()))]
    return [validate_stored(warehouse)]


def _run(spark: SparkSession, args: Namespace) -> Outputs:
    """Ingest, load, build with screening, and validate."""
    return [
        *_ingest(spark, args),
        *load_and_build(Warehouse(spark, args.warehouse), args.landing),
    ]


def _refresh(spark: SparkSession, args: Namespace) -> Outputs:
    """Load newly landed days and merge them into the built models."""
    steps = refresh(Warehouse(spark, args.warehouse), args.landing, args.screen)
    return [f"{step.stage} {step.file.path}" for step in steps] or [
        "nothing new has landed"
    ]


def _append(spark: SparkSession, args: Namespace) -> Outputs:
    """Append the loaded periods that lie beyond the fact table's high-water mark."""
    warehouse = Warehouse(spark, args.warehouse)
    today = datetime.now(timezone.utc).date()
    staged = _loaded_facts(warehouse, args.screen)
    if args.day:
        staged = staged.filter(staged["run_date"].isin(args.day))
    warehouse.facts.append_new_periods(staged, built_on=today)
    return [f"the latest period is now {warehouse.facts.high_water_mark()}"]


def _backfill(spark: SparkSession, args: Namespace) -> Outputs:
    """Rebuild a range of periods in the fact table from the raw facts."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.facts.backfill(
        _loaded_facts(warehouse, args.screen), args.first, args.last
    )
    return [f"rebuilt {args.first} to {args.last}"]


def _compact(spark: SparkSession, args: Namespace) -> Outputs:
    """Merge small files of the fact table and restore its clustering."""
    return [compact(Warehouse(spark, args.warehouse).facts)]


def _consolidate(spark: SparkSession, args: Namespace) -> Outputs:
    """Rewrite a table that a stream has filled with many small files."""
    Warehouse(spark, args.warehouse).consolidate(args.table)
    return [f"rewrote {args.table}"]


def _list_unused_paths(spark: SparkSession, args: Namespace) -> Outputs:
    """List the paths that no table needs any more."""
    warehouse = Warehouse(spark, args.warehouse)
    tables = map(warehouse.table, warehouse.table_names())
    return [path for table in tables for path in table.unused_paths()]


def _smoke(spark: SparkSession, args: Namespace) -> Outputs:
    """Check that a deployed warehouse is filled, laid out as declared, valid and usable."""
    warehouse = Warehouse(spark, args.warehouse)
    result = smoke(warehouse)
    return (
        [result, *run_trial_reads(warehouse.facts.read())]
        if result.passed
        else [result]
    )


def _rollback(spark: SparkSession, args: Namespace) -> Outputs:
    """Take one faulty run out of the raw tables, and repair the models built from it."""
    roll_back(Warehouse(spark, args.warehouse), args.run, args.screen)
    return [f"withdrew the run of {args.run}"]


def _retain(spark: SparkSession, args: Namespace) -> Outputs:
    """Shrink the raw tables to the first and last copy of each record."""
    return [drop_redundant_copies(Warehouse(spark, args.warehouse))]


def _catalog(spark: SparkSession, args: Namespace) -> Outputs:
    """Publish the fact table and both dimensions by name, after merging in any given runs."""
    warehouse = Warehouse(spark, args.warehouse)
    if not args.day:
        return publish_models(warehouse, args.database)
    return [
        output
        for day in args.day
        for output in publish_run(warehouse, args.database, day)
    ]


def _stream(spark: SparkSession, args: Namespace) -> Outputs:
    """Run a streaming job over what has arrived, or keep it running."""
    STREAM_JOBS[args.stream](Warehouse(spark, args.warehouse), args.inbox, args.every)
    return []


def _sql(spark: SparkSession, args: Namespace) -> Outputs:
    """Run Spark SQL on the warehouse's tables and models."""
    Warehouse(spark, args.warehouse).register_views()
    return _show_or_write(spark.sql(args.statement), args.output)


def _report(spark: SparkSession, args: Namespace) -> Outputs:
    """Run a report on the stored fact table."""
    return _show_or_write(
        report(Warehouse(spark, args.warehouse), args.report), args.output
    )


def _publish(spark: SparkSession, args: Namespace) -> Outputs:
    """Store the facts with both dimensions as one table, for reporting tools to read as a view."""
    publish(Warehouse(spark, args.warehouse), args.view)
    return [f"published as {args.view}"]


def _query(spark: SparkSession, args: Namespace) -> Outputs:
    """Run a named query on a folder of input tables."""
    return _show_or_write(named_queries()[args.query](spark, args.data), args.output)


def _usage(spark: SparkSession, args: Namespace) -> Outputs:
    """List the users who scanned the most in the last seven days, from Spark's event logs."""
    query_log = read_query_log(spark, args.event_logs)
    return [top_users_by_usage(query_log, datetime.now(timezone.utc), top=args.rows)]


def _loaded_facts(warehouse: Warehouse, screen: bool) -> DataFrame:
    staged = stage_facts(warehouse.raw_rows(FACTS))
    return passing_rows(staged, STAGED_FACTS) if screen else staged


def _show_or_write(result: DataFrame, output_path: str | None) -> Outputs:
    if output_path is None:
        return [result]
    result.write.parquet(output_path)
    return [f"written to {output_path}"]


_ARGUMENTS = {
    "--documents": {"required": True, "help": "folder of fetched documents"},
    "--landing": {"required": True, "help": "landing folder"},
    "--warehouse": {"required": True, "help": "warehouse folder"},
    "--inbox": {"required": True, "help": "folder in which the stream's files arrive"},
    "--data": {"required": True, "help": "folder of input tables"},
    "--event-logs": {"required": True, "help": "the cluster's spark.eventLog.dir"},
    "--tickers": {"required": True, "help": "comma-separated tickers"},
    "--day": {
        "type": date.fromisoformat,
        "action": "append",
        "help": "only this run date",
    },
    "--first": {"required": True, "type": date.fromisoformat, "help": "first period"},
    "--last": {"required": True, "type": date.fromisoformat, "help": "last period"},
    "--screen": {
        "action": "store_true",
        "help": "keep out rows that fail a staging test",
    },
    "--sample": {"action": "store_true", "help": "look at a thousand rows only"},
    "--view": {"required": True, "help": "name of the view in the session's catalog"},
    "--database": {
        "required": True,
        "help": "name of the database in the session's catalog",
    },
    "--partition-field": {
        "choices": ["filed", "period_end_date", "report_period"],
        "help": "also keep the raw tables that have this date partitioned by its year",
    },
    "--every": {
        "help": "keep running, with a batch at this interval, such as '5 minutes'"
    },
    "--output": {"help": "write the whole result to this new Parquet folder"},
    "run": {"type": date.fromisoformat, "help": "run date"},
    "table": {"help": "name of a stored table"},
    "statement": {"help": "one SQL statement"},
    "stream": {"choices": list(STREAM_JOBS)},
    "report": {
        "choices": list(FACT_REPORTS),
        "metavar": "report",
        "help": "%(choices)s",
    },
    "query": {
        "choices": list(named_queries()),
        "metavar": "query",
        "help": "%(choices)s",
    },
}

_COMMANDS: dict[str, tuple[Callable[[SparkSession, Namespace], Outputs], str]] = {
    "ingest": (_ingest, "--documents --tickers --landing --day"),
    "load": (_load, "--landing --warehouse --partition-field"),
    "build": (_build, "--warehouse --screen"),
    "validate": (_validate, "--warehouse --sample"),
    "run": (_run, "--documents --tickers --landing --warehouse --day"),
    "refresh": (_refresh, "--landing --warehouse --screen"),
    "append": (_append, "--warehouse --day --screen"),
    "backfill": (_backfill, "--warehouse --first --last --screen"),
    "rollback": (_rollback, "run --warehouse --screen"),
    "retain": (_retain, "--warehouse"),
    "compact": (_compact, "--warehouse"),
    "consolidate": (_consolidate, "table --warehouse"),
    "unused": (_list_unused_paths, "--warehouse"),
    "smoke": (_smoke, "--warehouse"),
    "stream": (_stream, "stream --inbox --warehouse --every"),
    "sql": (_sql, "statement --warehouse --output"),
    "report": (_report, "report --warehouse --output"),
    "publish": (_publish, "--warehouse --view"),
    "catalog": (_catalog, "--warehouse --database --day"),
    "query": (_query, "query --data --output"),
    "usage": (_usage, "--event-logs"),
}


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="quarterbook", description=__doc__)
    parser.add_argument("--master", help="Spark master; default: as spark-submit says")
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of a result to print"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    for name, (job, arguments) in _COMMANDS.items():
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for argument in arguments.split():
            command.add_argument(argument, **_ARGUMENTS[argument])
    return parser
