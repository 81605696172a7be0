"""Warehouse storage layout: a root directory with one subdirectory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.models import names
from quarterbook.models.dimensions import CompanyTable
from quarterbook.models.fact_table import FactTable
from quarterbook.models.facts import normalize
from quarterbook.models.snapshot import CompanySnapshot
from quarterbook.models.staging import stage_facts, stage_submissions
from quarterbook.session import scratch_folder
from quarterbook.sources.files import Folder
from quarterbook.sources.inputs import RAW_FACTS, RAW_SUBMISSIONS
from quarterbook.sources.keyed_table import KeyedTable
from quarterbook.sources.landing import FACTS, SUBMISSIONS
from quarterbook.sources.table import Table

RAW_TABLES = {FACTS: RAW_FACTS, SUBMISSIONS: RAW_SUBMISSIONS}
REJECTED_LINES = "rejected_lines"
LOAD_LOG = "load_log"
USAGE_WINDOWS = "usage_windows"
COMPANY_PROFILES = "company_profiles"
TRAILING_REVENUE = "trailing_revenue"
DAY_YEAR_PARTITION_COLUMNS = ("run_day", "partition_year")

# Tables loaded from landing files are partitioned by source path so that a file can be reloaded.
_PARTITION_COLUMNS = {
    RAW_FACTS.name: ("path", "run_date"),
    RAW_SUBMISSIONS.name: ("path", "run_date"),
    REJECTED_LINES: ("path",),
    LOAD_LOG: ("path",),
    USAGE_WINDOWS: ("window_month",),
}


class Warehouse:
    """The tables under ``location``, which may be on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = Folder(spark, location).absolute()
        self._folder = Folder(spark, location)
        self.facts = FactTable(spark, self._folder.uri(names.FACTS))
        self.companies = CompanyTable(spark, self._folder.uri(names.COMPANIES))
        self.snapshot = CompanySnapshot(spark, self._folder.uri(names.SNAPSHOT))
        self.profiles = KeyedTable(spark, self._folder.uri(COMPANY_PROFILES), ["cik"])
        self.trailing_revenue = KeyedTable(
            spark, self._folder.uri(TRAILING_REVENUE), ["cik"]
        )
        self._managed = {
            names.FACTS: self.facts,
            names.COMPANIES: self.companies,
            names.SNAPSHOT: self.snapshot,
            COMPANY_PROFILES: self.profiles,
            TRAILING_REVENUE: self.trailing_revenue,
        }

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """A new, empty warehouse under ``spark.checkpoint.dir``."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        if name in self._managed:
            return self._managed[name].storage
        is_by_field = name.startswith(
            tuple(f"{raw.name}_by_" for raw in RAW_TABLES.values())
        )
        partition_by = (
            DAY_YEAR_PARTITION_COLUMNS
            if is_by_field
            else _PARTITION_COLUMNS.get(name, ())
        )
        return Table(self.spark, self._folder.uri(name), partition_by)

    def read(self, name: str) -> DataFrame:
        """Read a table's logical rows, using its own reader if it has one."""
        return (self._managed.get(name) or self.table(name)).read()

    def consolidate(self, name: str) -> None:
        """Compact a table into appropriately sized files."""
        managed = self._managed.get(name)
        (managed if isinstance(managed, KeyedTable) else self.table(name)).consolidate()

    def table_names(self) -> list[str]:
        """Return the names of all existing tables."""
        candidates = (
            path.partition("/")[0] for path in self._folder.find("*/versions")
        )
        return [name for name in candidates if self.table(name).exists()]

    def raw(self, dataset: str) -> Table:
        """Return the raw table for a landing dataset."""
        return self.table(RAW_TABLES[dataset].name)

    def raw_rows(self, dataset: str) -> DataFrame:
        """Read all loaded rows of a dataset, including each row's source ``path``."""
        table = self.raw(dataset)
        if table.exists():
            return table.read_in_small_splits()
        return table.read_or_empty(f"{RAW_TABLES[dataset].schema}, path string")

    def import_raw(self, dataset: str, df: DataFrame) -> None:
        """Import externally loaded raw rows, replacing any previous import."""
        self.raw(dataset).replace(
            df.withColumn("path", F.lit(None).cast("string")), [None]
        )

    def quarantine(self, model: str) -> Table:
        """Return the quarantine table for rows that failed a staging model's tests."""
        return self.table(f"quarantine_{model}")

    def checkpoint(self, stream: str) -> str:
        """Return a stream's checkpoint location, which is colocated with the tables it tracks."""
        return self._folder.uri(f"checkpoints/{stream}")

    def register_views(self) -> None:
        """Register a temporary view for every stored table and view-only model."""
        staged_facts = stage_facts(self.raw_rows(FACTS))
        views = {
            names.STAGED_FACTS: staged_facts,
            names.STAGED_SUBMISSIONS: stage_submissions(self.raw_rows(SUBMISSIONS)),
            names.NORMALIZED_FACTS: normalize(staged_facts, count_ahead=False),
            **{name: self.read(name) for name in self.table_names()},
        }
        if names.FACTS in views:
            views[names.FACTS] = self.facts.view()
        for name, df in views.items():
            df.createOrReplaceTempView(name)
