"""Read and write operations for the quarterly fact table.

The table is partitioned by period year and sorted by company, concept and period within each
year. Partitioning by year rather than day keeps files large, and each year can still be written
by multiple tasks.

Each year is subpartitioned by ``role``:

- A *fact* is a row exposed to readers.
- A *blocker* is a key's top-ranked observation when it is not quarterly. Readers never scan these,
  but they are stored to take precedence over lower-ranked observations from later runs.
- A *tombstone* marks its key's rows from earlier table versions as deleted, so a merge writes
  only changes. Readers filter out the superseded rows until compaction removes them.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.functions.ranking import smallest
from quarterbook.models.facts import (
    FACT_COLUMNS,
    FACT_KEY,
    is_quarterly,
    normalize_with_load_date,
    preference_rank,
)
from quarterbook.operators.best_row import deduplicate_by_rank
from quarterbook.operators.execution import cached, estimate_size_bytes
from quarterbook.operators.joins import (
    MAX_BROADCAST_BYTES,
    estimate_broadcast_bytes,
    broadcast_prefilter,
    semi_join,
    anti_join,
)
from quarterbook.sources.table import Progress, Table

EMPTY_TABLE_WATERMARK = date(2000, 1, 1)

FACT = "fact"
BLOCKER = "blocker"
TOMBSTONE = "tombstone"

_CALENDAR_SQL = """
    SELECT period_year, period_end_date
    FROM explode(CAST(array({years}) AS array<int>)) AS years(period_year)
    LATERAL VIEW explode(
        sequence(make_date(period_year, 1, 1), make_date(period_year, 12, 31))
    ) AS period_end_date
"""


class FactTable:
    """The fact table at ``location``. All writes are atomic and idempotent.

    Write methods take staged facts. Stored rows also have ``loaded_on``, their source run date.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.storage = Table(spark, location, ("period_year", "role"), FACT_KEY)

    def read(self, first_period: date | None = None) -> DataFrame:
        """Read the facts, optionally from ``first_period`` onward, pruning earlier partitions."""
        stored = self.storage.read()
        stored = (
            stored.filter(_since_period_filter(first_period))
            if first_period
            else stored
        )
        return self.live(stored, FACT).select(*FACT_COLUMNS, "loaded_on")

    def view(self) -> DataFrame:
        """Return a view of the facts in which downstream period filters prune year partitions."""
        stored = self.storage.read()
        years = self._years_with(FACT) - {None}
        calendar = self.storage.spark.sql(build_calendar_sql(years))
        dated = self.live(
            F.broadcast(calendar).join(stored, calendar.columns), FACT, dated=True
        )
        undated = self.live(stored.filter(F.isnull("period_year")), FACT)
        facts = dated.unionByName(undated.withColumn("period_end_date", F.lit(None)))
        return facts.select(*FACT_COLUMNS, "loaded_on")

    def of_companies(self, companies: DataFrame) -> DataFrame:
        """Return facts for ``companies`` by ``cik``. A small set avoids shuffling other facts."""
        prefiltered = self.live(
            broadcast_prefilter(self.storage.read(), companies), FACT
        )
        return semi_join(prefiltered, companies, ["cik"]).select(
            *FACT_COLUMNS, "loaded_on"
        )

    def live(self, stored: DataFrame, *roles: str, dated: bool = False) -> DataFrame:
        """Return the ``stored`` rows in ``roles`` that no tombstone in ``stored`` supersedes.

        Set ``dated`` when no period is null, so period filters also push down to the tombstones.
        """
        rows = stored.filter(F.col("role").isin(*roles))
        if not self._years_with(TOMBSTONE):
            return rows
        tombstones = stored.filter(F.col("role") == TOMBSTONE)
        period = F.col("period_end_date")
        version = F.col("version")
        replaced = tombstones.select(
            *FACT_KEY, period.alias("day"), version.alias("replaced_in")
        )
        # Spark propagates filters across a plain equality, but not across a null-safe one.
        same_period = [period == F.col("day")] if dated else []
        return anti_join(
            rows, replaced, FACT_KEY, version < F.col("replaced_in"), *same_period
        )

    def lookup(self, cik: str, concept: str, first_period: date) -> DataFrame:
        """Return a company's recent values for a concept. Sorting enables Parquet data skipping."""
        predicate = (F.col("cik") == cik) & (F.col("concept") == concept)
        stored = self.storage.read(few_rows=True).filter(
            predicate & _since_period_filter(first_period)
        )
        return self.live(stored, FACT).select(*FACT_KEY, "value")

    def row_counts(self, first_period: date) -> DataFrame:
        """Return one row with the total fact count and the count from ``first_period`` onward."""
        all_rows = self.read().select(F.lit(False).alias("recent"))
        recent_rows = self.read(first_period).select(F.lit(True).alias("recent"))
        return all_rows.union(recent_rows).agg(
            F.count_if(~F.col("recent")).alias("total_rows"),
            F.count_if("recent").alias("recent_rows"),
        )

    def high_water_mark(self) -> date:
        """Return the latest stored period, scanning back only to the latest non-empty year."""
        for year in sorted(filter(None, self._years_with(FACT)), reverse=True):
            if (
                watermark := self.read(date(year, 1, 1))
                .agg(F.max("period_end_date"))
                .first()[0]
            ):
                return watermark
        return EMPTY_TABLE_WATERMARK

    def rebuild(self, staged: DataFrame, progress: Progress | None = None) -> None:
        """Overwrite the table with the facts from ``staged``."""
        self.store(normalize_with_load_date(staged), progress)

    def store(self, normalized: DataFrame, progress: Progress | None = None) -> None:
        """Overwrite the table with rows that are already normalized."""
        self.storage.overwrite(self._stored_form(normalized), progress)

    def append_new_periods(self, staged: DataFrame, built_on: date) -> None:
        """Append facts after the high-water mark, or all facts on the first build.

        ``staged`` may hold all rows or only those since the last build; the result is the same.
        This never rewrites a file, but it misses restatements and new companies' history, and one
        mistyped future period stalls it. :meth:`merge` has none of these limitations.
        """
        staged = staged.withColumn("run_date", F.lit(built_on))
        if not self.storage.exists():
            self.rebuild(staged)
            return
        watermark = self.high_water_mark()
        # The period is part of the key, so older rows can be dropped before the shuffle.
        is_new_period = F.col("period_end_date") > watermark
        recent = self.storage.read().filter(
            (F.col("period_year") >= watermark.year) & is_new_period
        )
        blockers = self.live(recent, BLOCKER).select(
            *FACT_KEY, _rank().alias("stored_rank")
        )
        incoming = normalize_with_load_date(staged.filter(is_new_period))
        inserts = anti_join(
            incoming, blockers, FACT_KEY, F.col("stored_rank") <= _rank()
        )
        self.storage.append(self._stored_form(inserts))

    def merge(self, staged: DataFrame, progress: Progress | None = None) -> None:
        """Upsert staged rows, with the same result as a full rebuild from all ingested rows.

        Only the years present in ``staged`` are read. No stored file is rewritten: each changed
        key adds one row, plus a tombstone if it already existed. The keys of ``staged`` are
        scanned separately before its rows, so cache it if it is expensive to compute.
        """
        if not self.storage.exists():
            self.rebuild(staged, progress)
            return
        incoming = staged.select(*FACT_COLUMNS, F.col("run_date").alias("loaded_on"))
        existing = self._possible_rivals(incoming.select(*FACT_KEY))
        self._settle(
            existing, incoming, lambda new, old: old.isNull() | (new < old), progress
        )

    def recompute_run(self, run_date: date | None, staged: DataFrame) -> None:
        """Recompute each key whose row was loaded on ``run_date``, using all ``staged`` rows.

        This repairs the table after rows are retracted from a run. Other keys are unaffected
        because their top-ranked rows were first loaded by a different run.
        """
        is_from_run = (F.col("role") != TOMBSTONE) & F.col("loaded_on").eqNullSafe(
            run_date
        )

        def should_replace(new: Column, old: Column) -> Column:
            return F.bool_or(is_from_run) & ~new.eqNullSafe(old)

        with cached(self.storage.read().filter(is_from_run).select(*FACT_KEY)) as keys:
            if not keys.isEmpty():
                prefiltered = broadcast_prefilter(staged, keys.select("cik").distinct())
                incoming = prefiltered.select(
                    *FACT_COLUMNS, F.col("run_date").alias("loaded_on")
                )
                self._settle(self._possible_rivals(keys), incoming, should_replace)

    def backfill(
        self, staged: DataFrame, first_period: date, last_period: date
    ) -> None:
        """Overwrite an inclusive range of periods with the facts from ``staged``."""
        if first_period > last_period:
            raise ValueError(
                f"the range starts on {first_period}, after its end {last_period}"
            )
        in_range = F.col("period_end_date").between(first_period, last_period)
        in_boundary_years = year_partition_filter([first_period.year, last_period.year])
        out_of_range = self.storage.read().filter(in_boundary_years & ~in_range)
        rebuilt = self._stored_form(normalize_with_load_date(staged.filter(in_range)))
        years = range(first_period.year, last_period.year + 1)
        self.storage.replace(out_of_range.unionByName(rebuilt), years)

    def _possible_rivals(self, keys: DataFrame) -> DataFrame:
        """Return the stored rows that may match ``keys``, without shuffling the table.

        If the keys are too large to broadcast or larger than the table, filter by company and
        year instead. If the companies are also too large to broadcast, filter by year only.
        """
        by_year = keys.groupBy(F.year("period_end_date")).agg(
            estimate_broadcast_bytes(FACT_KEY)
        )
        # Safe to collect: four-digit years bound the number of rows.
        bytes_by_year = dict(by_year.collect())
        stored = self.storage.read().filter(year_partition_filter(bytes_by_year))
        if sum(bytes_by_year.values()) > min(
            MAX_BROADCAST_BYTES, estimate_size_bytes(stored)
        ):
            return broadcast_prefilter(stored, keys.select("cik").distinct())
        return semi_join(stored, F.broadcast(keys), FACT_KEY)

    def _settle(
        self,
        existing: DataFrame,
        incoming: DataFrame,
        should_replace: Callable[[Column, Column], Column],
        progress: Progress | None = None,
    ) -> None:
        """Upsert each key's best incoming row where ``should_replace(new_rank, old_rank)`` holds.

        If the condition holds for a key with no incoming row, the key is deleted. A single
        aggregation deduplicates ``incoming`` and compares it with ``existing``.
        """
        is_incoming = F.isnull("role")
        is_data_row = F.col("role") != TOMBSTONE
        incoming_rank = F.when(is_incoming, F.col("rank"))
        stored_rank = F.max_by(
            F.when(is_data_row, F.col("rank")), F.struct("version", is_data_row)
        )
        compared = deduplicate_by_rank(
            incoming.unionByName(existing, allowMissingColumns=True).withColumn(
                "rank", _rank()
            ),
            FACT_KEY,
            incoming_rank,
            F.bool_or(is_incoming).alias("is_offered"),
            stored_rank.isNotNull().alias("is_stored"),
            should_replace(F.min(incoming_rank), stored_rank).alias("changes"),
        )
        roles = F.array(
            F.when(F.col("is_offered"), _row_role()),
            F.when(F.col("is_stored"), TOMBSTONE),
        )
        changes = self._stored_form(
            compared.filter("changes"), F.explode(F.array_compact(roles))
        )
        value_cols = [
            name for name in (*FACT_COLUMNS, "loaded_on") if name not in FACT_KEY
        ]
        changes = changes.withColumns(
            {name: F.when(is_data_row, F.col(name)) for name in value_cols}
        )
        repartitioned = self.storage.dealt_to_tasks(changes, may_overlap=True)
        self.storage.replace(repartitioned, (), progress, keep_tasks=True)

    def _stored_form(self, df: DataFrame, role: Column | None = None) -> DataFrame:
        return df.select(
            *FACT_COLUMNS,
            "loaded_on",
            F.lit(self.storage.next_version()).alias("version"),
            F.year("period_end_date").alias("period_year"),
            (_row_role() if role is None else role).alias("role"),
        )

    def _years_with(self, role: str) -> set[int | None]:
        years = (part[0] for part in self.storage.partitions() if part[1:] == (role,))
        return {year and int(year) for year in years}


def year_partition_filter(years: Collection[int | None]) -> Column:
    """Build a partition filter for ``years``, where None selects the rows with a null period."""
    in_years = F.col("period_year").isin([year for year in years if year is not None])
    return in_years | F.isnull("period_year") if None in years else in_years


def build_calendar_sql(years: Collection[int]) -> str:
    """Build SQL for a calendar of ``years``, small enough to broadcast (at most 366 rows a year).

    Joining to it lets Spark turn any period filter into a year partition filter.
    """
    return _CALENDAR_SQL.format(years=", ".join(map(str, sorted(years))))


def _since_period_filter(first_period: date) -> Column:
    return (F.col("period_year") >= first_period.year) & (
        F.col("period_end_date") >= first_period
    )


def _rank() -> Column:
    return preference_rank(smallest("loaded_on"))


def _row_role() -> Column:
    return F.when(is_quarterly(), FACT).otherwise(BLOCKER)
