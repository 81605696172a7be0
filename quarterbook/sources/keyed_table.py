"""A merge-on-read table with one row per key, where upserts write only the changed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.sources.table import Table


class KeyedTable:
    """An append-only changelog, read as the latest row per key. Null is a valid key."""

    def __init__(self, spark: SparkSession, location: str, keys: Sequence[str]) -> None:
        self.storage = Table(spark, location)
        self._keys = tuple(keys)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._latest().select(*self._keys, "row.*")

    def upsert(self, rows: DataFrame, in_place_of: DataFrame | None = None) -> None:
        """Upsert ``rows`` and delete any keys in ``in_place_of`` that are absent from ``rows``."""
        value_columns = [name for name in rows.columns if name not in self._keys]
        changes = rows.select(*self._keys, F.struct(*value_columns).alias("row"))
        if in_place_of is not None:
            changes = changes.unionByName(in_place_of, allowMissingColumns=True)
        self.storage.append(
            changes.withColumn("version", F.lit(self.storage.next_version()))
        )

    def consolidate(self) -> None:
        """Compact the table by rewriting only the current row for each key."""
        self.storage.overwrite(
            self._latest().hint("rebalance"), self.storage.progress()
        )

    def _latest(self) -> DataFrame:
        row = F.max_by("row", F.struct("version", F.isnotnull("row"))).alias("row")
        by_key = self.storage.read().groupBy(*self._keys)
        return by_key.agg(row, F.max("version").alias("version")).filter(
            F.isnotnull("row")
        )
