"""Spark session configuration and the shared scratch directory for intermediate tables."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

# Settings that Spark reads only at startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Jobs run the same plans for every day or batch, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# The remaining settings apply only if neither the cluster nor the caller has set them.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Coalesce small shuffle partitions of cached results too, or each becomes a task and a file.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
CLUSTER_SETTINGS = {
    # A raw row takes about ten bytes on disk, so a split of this size already holds millions.
    "spark.sql.files.maxPartitionBytes": "32m",
    # A document can be several megabytes, and a whole batch must fit in one buffer.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Streaming state grows with the data, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
# In local mode, tables are small, and opening files and listing directories are cheap.
LOCAL_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "2m",
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}

# A raw row takes about 8 bytes on disk and 250 in a sort, so this is roughly 500 MB per task.
RAW_SPLIT_BYTES = 16 * 2**20
_SPLIT_SIZE_KEY = "spark.sql.files.maxPartitionBytes"

# Per session: the number of active default_settings() contexts and the config keys they set.
_ACTIVE_OVERRIDES: dict[SparkSession, tuple[int, list[str]]] = {}
_OVERRIDES_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("quarterbook")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    _apply_defaults(spark)
    return spark


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with library defaults, a shared catalog, and its own views and settings."""
    session = spark.newSession()
    _apply_defaults(session)
    return session


@contextmanager
def default_settings(spark: SparkSession) -> Iterator[None]:
    """Apply the defaults to an external session until the last thread exits this context."""
    with _OVERRIDES_LOCK:
        ref_count, applied_keys = _ACTIVE_OVERRIDES.get(spark, (0, []))
        _ACTIVE_OVERRIDES[spark] = ref_count + 1, applied_keys + _apply_defaults(spark)
    try:
        yield
    finally:
        with _OVERRIDES_LOCK:
            ref_count, applied_keys = _ACTIVE_OVERRIDES.pop(spark)
            if ref_count > 1:
                _ACTIVE_OVERRIDES[spark] = ref_count - 1, applied_keys
            else:
                for key in applied_keys:
                    spark.conf.unset(key)


def with_max_split_size(
    spark: SparkSession,
    scan: Callable[[SparkSession], DataFrame],
    split_bytes: int = RAW_SPLIT_BYTES,
) -> DataFrame:
    """Build a file ``scan`` with splits of at most ``split_bytes``, regardless of when it runs.

    Spark sizes splits at execution time using the session that opened the files, so a temporary
    override would expire too soon. A copy of ``spark`` opens them, leaving ``spark`` unchanged.
    """
    if _parse_byte_size(spark.conf.get(_SPLIT_SIZE_KEY)) <= split_bytes:
        return scan(spark)
    scan_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(key, value)
    scan_session.conf.set(_SPLIT_SIZE_KEY, split_bytes)
    df = scan(scan_session)
    # A union uses the session of its left side, and the optimizer prunes the empty relation.
    return spark.read.schema(df.schema).parquet().limit(0).union(df)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _local_scratch().name
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def _apply_defaults(spark: SparkSession) -> list[str]:
    if _is_local(spark):
        cores = str(spark.sparkContext.defaultParallelism)
        defaults = (
            DEFAULT_SETTINGS | LOCAL_SETTINGS | {"spark.sql.shuffle.partitions": cores}
        )
    else:
        defaults = DEFAULT_SETTINGS | CLUSTER_SETTINGS
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)(\w?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@cache
def _local_scratch() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="quarterbook-")
