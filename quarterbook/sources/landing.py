"""The landing zone: JSON lines stored under ``raw/YYYYMMDD/<dataset>.ndjson``.

A landed file is either a plain file or a Spark-written directory of part files with that name.
Anything else in the landing zone, such as a leftover ``.tmp`` file, is ignored.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.functions.casts import compact_date
from quarterbook.functions.json_text import parse_raw_fields
from quarterbook.operators.execution import evaluate_once
from quarterbook.sources.files import Folder
from quarterbook.sources.inputs import (
    FACT_FIELDS,
    FILE_STREAM_OPTIONS,
    SUBMISSION_FIELDS,
)

FACTS = "companyfacts"
SUBMISSIONS = "submissions"
DATASET_FIELDS = {FACTS: FACT_FIELDS, SUBMISSIONS: SUBMISSION_FIELDS}

LOADED = "loaded"
REJECTED = "rejected"
BLANK = "blank"

DAY_GLOB = "[0-9]" * 8
_PATH_PATTERN = rf"raw/(\d{{8}})/({'|'.join(DATASET_FIELDS)})\.ndjson"


@dataclass(frozen=True, order=True)
class LandedFile:
    """A dataset's file for one day. ``stamp`` is a fingerprint that changes on every rewrite."""

    path: str
    dataset: str
    stamp: str

    @property
    def run_day(self) -> str:
        """The ``YYYYMMDD`` segment of the path."""
        return self.path.split("/")[1]

    @property
    def run_date(self) -> date | None:
        """The date parsed from the path, or None if it is invalid."""
        try:
            return datetime.strptime(self.run_day, "%Y%m%d").date()
        except ValueError:
            return None

    @property
    def progress(self) -> dict[str, str]:
        """The progress entry that marks this file as ingested into a table."""
        return {self.path: self.stamp}

    def is_recorded_in(self, progress: Mapping[str, object]) -> bool:
        """Return whether ``progress`` marks this version of the file as ingested."""
        return progress.get(self.path) == self.stamp


def write_to_landing(
    df: DataFrame, landing_dir: str, dataset: str, days: Sequence[date]
) -> None:
    """Write the rows for ``days`` as JSON lines, replacing any existing files for those days.

    All days are staged in one pass and then moved into place, so readers never see a partial
    file. Replaced files are archived under ``superseded``. Null fields are included. Values are
    written as strings, unless a column such as ``val_json`` provides the raw JSON.
    """
    folder = Folder(df.sparkSession, landing_dir)
    attempt_id = uuid.uuid4().hex
    lines = df.select(_to_json_line(df, DATASET_FIELDS[dataset]), "run_date")
    lines.write.partitionBy("run_date").text(folder.uri(f"drafts/{attempt_id}"))
    for day in days:
        temp_dir = f"drafts/{attempt_id}/run_date={day}"
        path = f"raw/{day:%Y%m%d}/{dataset}.ndjson"
        if folder.find(path) and not folder.find(temp_dir):
            # Write a blank line so that streaming readers detect that the day is now empty.
            folder.create_text(f"{temp_dir}/part-00000-{uuid.uuid4()}.txt", "\n")
        # Writing the marker also creates the directory for a day with no rows.
        folder.create_text(f"{temp_dir}/_SUCCESS", "")
        if folder.find(path):
            folder.move(path, f"superseded/{attempt_id}/{path}")
        folder.move(temp_dir, path)


def list_landed_files(
    spark: SparkSession,
    landing_dir: str,
    datasets: Sequence[str] = (FACTS, SUBMISSIONS),
) -> list[LandedFile]:
    """List the landed files for all run days, oldest first."""
    folder = Folder(spark, landing_dir)
    return sorted(
        LandedFile(path, dataset, folder.stamp(path))
        for dataset in datasets
        for path in folder.find(f"raw/{DAY_GLOB}/{dataset}.ndjson")
    )


def read_lines(
    spark: SparkSession, landing_dir: str, files: Sequence[LandedFile]
) -> DataFrame:
    """Read ``files`` into ``path`` and ``line`` columns."""
    return _with_path(
        spark.read.text([f"{landing_dir}/{file.path}" for file in files], lineSep="\n")
    )


def stream_lines(spark: SparkSession, landing_dir: str, dataset: str) -> DataFrame:
    """Stream a dataset's landed files as ``path``, ``line`` and ``landing`` columns.

    Spark tracks files by name, so it does not detect a rewritten plain file. Part file names,
    however, include a unique write ID. ``landing`` is a struct of modification time and that ID.
    """
    # Superseded part files no longer exist when their batch is replayed after a restart.
    options = FILE_STREAM_OPTIONS | {"ignoreMissingFiles": True, "lineSep": "\n"}
    reader = spark.readStream.schema("value string").options(**options)
    write_id = F.regexp_extract("_metadata.file_name", r"\Apart-\d+-([-0-9a-f]{36})", 1)
    version = F.struct("_metadata.file_modification_time", write_id.alias("id")).alias(
        "landing"
    )
    return _with_path(
        reader.text(f"{landing_dir}/raw/{DAY_GLOB}/{dataset}.ndjson"), version
    )


def parse_lines(lines: DataFrame, dataset: str) -> DataFrame:
    """Parse lines into the declared fields of ``dataset`` without dropping any rows.

    ``status`` is loaded for a single valid JSON object, blank for only spaces and tabs, and
    rejected otherwise. Loaded rows hold their fields as strings, exactly as written in the file;
    rejected rows keep the original ``line``.
    """
    line, record = F.col("line"), F.col("record")
    status = (
        F.when(record.isNotNull(), LOADED)
        .when(line.rlike(r"\A[ \t]*\z"), BLANK)
        .otherwise(REJECTED)
    )
    parsed = parse_raw_fields("line", DATASET_FIELDS[dataset])
    return lines.withColumn("record", evaluate_once(parsed)).select(
        *(name for name in lines.columns if name != "line"),
        compact_date(extract_run_day("path")).alias("run_date"),
        status.alias("status"),
        F.when(record.isNull(), line).alias("line"),
        "record.*",
    )


def loaded_rows(parsed_df: DataFrame, dataset: str) -> DataFrame:
    """Return successfully parsed lines as raw-table rows, with their run date and source path."""
    valid_df = parsed_df.filter(F.col("status") == LOADED)
    return valid_df.select(*DATASET_FIELDS[dataset], "run_date", "path")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines with their source path."""
    return parsed_df.filter(F.col("status") == REJECTED).select("path", "line")


def is_landing_path(path_column: str) -> Column:
    """Check whether ``path_column`` matches the landed file path pattern."""
    return F.col(path_column).rlike(rf"\A{_PATH_PATTERN}\z")


def extract_run_day(path_column: str) -> Column:
    """Extract the ``YYYYMMDD`` run day from the landed file path in ``path_column``."""
    return F.regexp_extract(path_column, _PATH_PATTERN, 1)


def extract_dataset(path_column: str) -> Column:
    """Extract the dataset name from the landed file path in ``path_column``."""
    return F.regexp_extract(path_column, _PATH_PATTERN, 2)


def restore_files(archive_df: DataFrame, landing_dir: str) -> None:
    """Restore archived lines (``path``, ``line``) as landed files, which must not exist yet.

    All files are written in one pass. Each appears atomically, so streams can read concurrently.
    """
    folder = Folder(archive_df.sparkSession, landing_dir)
    temp_dir = f"drafts/{uuid.uuid4().hex}"
    lines = archive_df.filter(is_landing_path("path")).select("path", "line")
    lines.write.partitionBy("path").text(folder.uri(temp_dir))
    for partition_dir in folder.find(f"{temp_dir}/path=*"):
        folder.move(partition_dir, unquote(partition_dir.partition("=")[2]))


def _to_json_line(df: DataFrame, fields: Sequence[str]) -> Column:
    raw_json_fields = [name for name in fields if f"{name}_json" in df.columns]
    strings = F.struct(*(name for name in fields if name not in raw_json_fields))
    parts = [F.lit("{")]
    for name in raw_json_fields:
        single_line_json = F.regexp_replace(f"{name}_json", r"[\r\n]", " ")
        parts += [
            F.lit(f'"{name}":'),
            F.coalesce(single_line_json, F.lit("null")),
            F.lit(","),
        ]
    return F.concat(
        *parts, F.substr(F.to_json(strings, {"ignoreNullFields": "false"}), F.lit(2))
    )


def _with_path(text_df: DataFrame, *extra_columns: Column) -> DataFrame:
    path = F.regexp_extract(
        "_metadata.file_path", rf"/({_PATH_PATTERN})(?:/[^/]++)?\z", 1
    )
    return text_df.select(
        path.alias("path"), F.col("value").alias("line"), *extra_columns
    )
