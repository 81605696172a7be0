"""Versioned Parquet tables with atomic commits.

Spark's overwrite modes delete old files before the new ones are in place, so a job that fails
mid-write loses data. Here every write goes to a new directory, and a small manifest, created
last, lists the directories that make up the current version::

    data/write=<id>/period_year=2023/part-*.parquet
    versions/0000000007.json

Files are never modified or deleted, which also gives running queries snapshot isolation.
Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import lru_cache
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarterbook.operators.execution import estimate_size_bytes
from quarterbook.session import with_max_split_size
from quarterbook.sources.files import Folder

Progress = Mapping[str, str | int]

ALL_PARTITIONS = None
MAX_ROWS_PER_FILE = 20_000_000
# Parquet skips pages using min/max statistics, so small pages speed up lookups on sorted columns.
CLUSTERED_ROWS_PER_PAGE = 1_000

_SMALL_WRITE_THRESHOLD_BYTES = 32 * 2**20
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Mounted file systems refill a 64 KB buffer on every seek; resizing it needs an uncached client.
_NO_READ_AHEAD_OPTIONS = {
    "io.file.buffer.size": 1024,
    "fs.file.impl.disable.cache": True,
}


@dataclass(frozen=True)
class _Version:
    number: int
    schema: dict
    folders: list[str]
    progress: dict[str, str | int]


class Table:
    """A Parquet table, partitioned by ``partition_by`` and sorted by ``cluster_by``.

    Each write may include ``progress`` metadata, such as its source micro-batch or landed file.
    It is committed atomically with the rows, so a restarted job can tell what is already loaded.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.location = location
        self.partition_by = tuple(partition_by)
        self.cluster_by = tuple(cluster_by)
        self._folder = Folder(spark, location)
        # Manifests are immutable, so the latest one is safe to cache.
        self._read_record = lru_cache(1)(self._folder.read_text)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._current() is not None

    def read(self, few_rows: bool = False) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame.

        Set ``few_rows`` to avoid wasted read-ahead when a selective filter will skip most pages.
        """
        version = self._current()
        if version is None:
            raise FileNotFoundError(f"no table at {self.location}")
        options = _NO_READ_AHEAD_OPTIONS if few_rows else {}
        return self._scan(
            StructType.fromJson(version.schema), version.folders, **options
        )

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if it does not exist."""
        return (
            self.read() if self.exists() else self.spark.read.schema(schema).parquet()
        )

    def read_in_small_splits(self) -> DataFrame:
        """Read in small splits, for jobs that sort all their input. Omits ``_metadata``."""
        return with_max_split_size(
            self.spark, lambda session: Table(session, self.location).read()
        )

    def progress(self) -> Progress:
        """Return the latest committed value of each progress entry."""
        version = self._current()
        return version.progress if version else {}

    def next_version(self) -> int:
        """Return the version number of the next commit. Versions increase monotonically."""
        version = self._current()
        return version.number + 1 if version else 1

    def partitions(self) -> list[tuple[str | None, ...]]:
        """List partition values as strings, once for each write with rows in the partition."""
        version = self._current()
        return (
            [_parse_partition_values(folder) for folder in version.folders]
            if version
            else []
        )

    def folders(self) -> list[str]:
        """List the data directories of the current snapshot."""
        version = self._current()
        return (
            [self._folder.uri(folder) for folder in version.folders] if version else []
        )

    def unused_paths(self) -> list[str]:
        """List replaced or uncommitted data and old manifests, to vacuum when no job is running."""
        paths = (
            self._folders_of("data/write=*") + self._folder.find("versions/*.json")[:-1]
        )
        return sorted(set(map(self._folder.uri, paths)) - set(self.folders()))

    def consolidate(self) -> None:
        """Compact the small files left by repeated appends."""
        self.overwrite(
            self.read().hint("rebalance", *self.partition_by), self.progress()
        )

    def overwrite(self, rows: DataFrame, progress: Progress | None = None) -> None:
        """Replace all rows and discard their progress metadata."""
        base = self._current()
        self._publish(base, rows.schema, self._write(rows), dict(progress or {}))

    def append(self, rows: DataFrame, progress: Progress | None = None) -> None:
        """Append rows without rewriting existing data."""
        self.replace(rows, (), progress)

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[object] | None,
        progress: Progress | None = None,
        *,
        keep_tasks: bool = False,
        audit: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Atomically drop the existing ``partitions`` and add ``rows``.

        ``partitions`` are values of the first partition column, or ``ALL_PARTITIONS``. With
        ``keep_tasks``, each task of ``rows`` writes one file per partition. ``audit`` receives
        the written data before the commit and can raise to abort it.
        """
        base = self._current()
        if base:
            rows = _conform_to_schema(rows, StructType.fromJson(base.schema))
        written = self._write(rows, keep_tasks)
        if audit:
            audit(self._scan(rows.schema, written))
        dropped = {(_format_partition_value(value),) for value in partitions or ()}
        existing = base.folders if base and partitions is not ALL_PARTITIONS else []
        retained = [
            path
            for path in existing
            if _parse_partition_values(path)[:1] not in dropped
        ]
        base_progress = base.progress if base else {}
        self._publish(
            base, rows.schema, retained + written, {**base_progress, **(progress or {})}
        )

    def drop(self, column: str, value: object) -> None:
        """Drop the partitions where ``column`` equals ``value``, in a metadata-only commit."""
        if base := self._current():
            level = self.partition_by.index(column)
            text = _format_partition_value(value)
            retained = [
                path
                for path in base.folders
                if _parse_partition_values(path)[level] != text
            ]
            self._publish(
                base, StructType.fromJson(base.schema), retained, base.progress
            )

    def dealt_to_tasks(self, rows: DataFrame, may_overlap: bool = False) -> DataFrame:
        """Repartition rows for a sorted write. Small writes produce one file per partition.

        Large writes are range-partitioned so that files have disjoint key ranges. With
        ``may_overlap`` they are rebalanced instead, which avoids the range sampling pass.
        """
        if (
            self.partition_by
            and estimate_size_bytes(rows) <= _SMALL_WRITE_THRESHOLD_BYTES
        ):
            return rows.repartition(
                self.spark.sparkContext.defaultParallelism, *self.partition_by
            )
        if may_overlap:
            return rows.hint("rebalance", *self.partition_by)
        return rows.repartitionByRange(*self.partition_by, *self.cluster_by)

    def _write(self, rows: DataFrame, keep_tasks: bool = False) -> list[str]:
        options = {} if keep_tasks else {"maxRecordsPerFile": MAX_ROWS_PER_FILE}
        if self.cluster_by:
            sort_columns = (*self.partition_by, *self.cluster_by)
            rows = rows if keep_tasks else self.dealt_to_tasks(rows)
            rows = rows.sortWithinPartitions(*sort_columns)
            options["parquet.page.row.count.limit"] = CLUSTERED_ROWS_PER_PAGE
            # The leading sort column compresses as well without a dictionary for lookups to read.
            options[f"parquet.enable.dictionary#{self.cluster_by[0]}"] = False
        write_dir = f"data/write={uuid.uuid4()}"
        writer = rows.write.options(**options).partitionBy(*self.partition_by)
        writer.parquet(self._folder.uri(write_dir))
        return self._folders_of(write_dir)

    def _folders_of(self, write_dir: str) -> list[str]:
        return self._folder.find(
            "/".join([write_dir, *(f"{col}=*" for col in self.partition_by)])
        )

    def _scan(
        self, schema: StructType, folders: Sequence[str], **options: object
    ) -> DataFrame:
        reader = self.spark.read.schema(schema).options(**options)
        if folders:
            reader = reader.option("basePath", self._folder.uri("data"))
        return reader.parquet(*map(self._folder.uri, folders)).select(*schema.names)

    def _current(self) -> _Version | None:
        manifest_path = self._folder.find_last("versions/*.json")
        return (
            _Version(**json.loads(self._read_record(manifest_path)))
            if manifest_path
            else None
        )

    def _publish(
        self,
        base: _Version | None,
        schema: StructType,
        folders: list[str],
        progress: dict,
    ) -> None:
        version = _Version(
            base.number + 1 if base else 1, schema.jsonValue(), folders, progress
        )
        self._folder.create_text(
            f"versions/{version.number:010}.json", json.dumps(asdict(version))
        )


def _conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    expected = {field.name: field.dataType.simpleString() for field in schema}
    if dict(rows.dtypes) != expected:
        raise ValueError(
            f"the table has columns {expected}, the new rows {dict(rows.dtypes)}"
        )
    return rows.select(*schema.names)


def _parse_partition_values(folder: str) -> tuple[str | None, ...]:
    values = (segment.partition("=")[2] for segment in folder.split("/")[2:])
    return tuple(
        None if value == _NULL_PARTITION else unquote(value) for value in values
    )


def _format_partition_value(value: object) -> str | None:
    if isinstance(value, bool):
        return str(value).lower()
    return None if value is None else str(value)
