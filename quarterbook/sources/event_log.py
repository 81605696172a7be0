"""Derive a Spark cluster's query log from its event logs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.operators.joins import lookup
from quarterbook.session import scratch_folder
from quarterbook.sources.files import Folder

_EVENT_SCHEMA = """
    Event string,
    User string,
    executionId bigint,
    rootExecutionId bigint,
    time bigint,
    physicalPlanDescription string,
    Properties struct<`spark.sql.execution.root.id`: string>,
    `Stage Info` struct<`Stage ID`: bigint, `RDD Info`: array<struct<`RDD ID`: bigint>>>,
    `Stage ID` bigint,
    `Task Metrics` struct<`Input Metrics`: struct<`Bytes Read`: bigint>>
"""
_WRITE_NODE_PATTERN = r"\(\d+\) (?:Execute InsertInto|AppendData|Overwrite)"
_COMMAND_NODE_PATTERN = r"\(\d+\) Execute "
_EVENT_FLUSH_TIMEOUT_MS = 60_000


def read_query_log(spark: SparkSession, location: str) -> DataFrame:
    """Read the event logs under ``location`` into one ``query_log`` row per SQL execution.

    The user is the one who ran the application. ``statement_type`` is INSERT for writes, COMMAND
    for other commands and SELECT otherwise. Bytes processed is the total input read by the
    execution's tasks, including retries.
    """
    # Rolling event log files are named events_<number>_<application>.
    application = F.regexp_extract(
        "_metadata.file_name", r"\A(?:events_\d+_)?([^.]+)", 1
    )
    events = spark.read.json(location, _EVENT_SCHEMA, recursiveFileLookup=True)
    events = events.withColumn("application", application)

    def filter_events(event_type: str) -> DataFrame:
        return events.filter(F.col("Event").endswith(f"SparkListener{event_type}"))

    stage_bytes = (
        filter_events("TaskEnd")
        .groupBy("application", "Stage ID")
        .agg(F.sum("Task Metrics.Input Metrics.Bytes Read").alias("bytes"))
    )
    execution_id = F.col("Properties.`spark.sql.execution.root.id`").try_cast("bigint")
    execution_bytes = (
        filter_events("StageSubmitted")
        .select("application", "Stage Info.Stage ID", execution_id.alias("executionId"))
        .distinct()
        .join(stage_bytes, ["application", "Stage ID"])
        .groupBy("application", "executionId")
        .agg(F.sum("bytes").alias("bytes"))
    )
    users = (
        filter_events("ApplicationStart")
        .groupBy("application")
        .agg(F.min("User").alias("owner"))
    )

    plan = F.col("physicalPlanDescription")
    statement_type = (
        F.when(plan.rlike(_WRITE_NODE_PATTERN), "INSERT")
        .when(plan.rlike(_COMMAND_NODE_PATTERN), "COMMAND")
        .otherwise("SELECT")
    )
    executions = (
        filter_events("SQLExecutionStart")
        .filter(F.col("executionId") == F.col("rootExecutionId"))
        .select(
            "application", "executionId", "time", statement_type.alias("statement_type")
        )
        .join(execution_bytes, ["application", "executionId"], "left")
    )
    return lookup(executions, users, ["application"]).select(
        F.xxhash64("application", "executionId").alias("job_id"),
        F.timestamp_millis("time").alias("creation_time"),
        F.col("owner").alias("user_email"),
        "statement_type",
        F.coalesce("bytes", F.lit(0)).alias("total_bytes_processed"),
    )


@contextmanager
def recorded_events(spark: SparkSession) -> Iterator[str]:
    """Record a Spark event log while the context is active, yielding the new log directory."""
    folder = Folder(spark, scratch_folder(spark, "events"))
    folder.create_text("_STARTED", "")
    jvm = spark.sparkContext._jvm
    context = spark.sparkContext._jsc.sc()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "recording",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.qualified_uri("")),
        context.getConf().set("spark.eventLog.compress", "false"),
        context.hadoopConfiguration(),
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        yield folder.location
        context.listenerBus().waitUntilEmpty(_EVENT_FLUSH_TIMEOUT_MS)
    finally:
        context.removeSparkListener(listener)
        listener.stop()


def bytes_read_by_rdd(spark: SparkSession, location: str) -> DataFrame:
    """Sum the input ``bytes`` of the stages that computed each ``rdd`` in a single event log."""
    events = spark.read.json(location, _EVENT_SCHEMA, recursiveFileLookup=True)
    stages = events.select(
        "Stage Info.Stage ID", F.inline("Stage Info.RDD Info").alias("rdd")
    )
    return (
        events.join(stages.distinct(), "Stage ID")
        .groupBy("rdd")
        .agg(F.sum("Task Metrics.Input Metrics.Bytes Read").alias("bytes"))
    )
