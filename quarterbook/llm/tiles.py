"""Skew-tolerant comparison of probe rows with the stored rows in the same bucket.

Both sides of a skewed bucket are hash-partitioned into blocks. Each pair of blocks is a *tile*, and
tiles are distributed across tasks. A task compares the rows of its tiles in bounded batches and
emits one row per member rather than per pair. Every pair is compared, but pairs are never shuffled
or materialized.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.llm.arrays import (
    bounded_slices,
    segment_ids,
    segment_sums,
    concat_ranges,
    run_offsets,
)
from quarterbook.operators.components import connected_components
from quarterbook.operators.execution import materialize
from quarterbook.operators.joins import lookup

BLOCK_ROWS = 1024


def tiled(rows: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Replicate each row for every ``tile`` it belongs to.

    Requires ``bucket``, ``is_probe`` and ``id`` columns. A side uses smaller blocks when the other
    side is small and therefore cheap to replicate.
    """
    is_probe = F.col("is_probe")

    def count_blocks(side_filter: Column) -> Column:
        block_size = F.least(
            F.greatest(F.count_if(~side_filter), F.lit(block_rows / 8)),
            F.lit(block_rows),
        )
        return F.ceil(F.count_if(side_filter) / block_size)

    block_counts = rows.groupBy("bucket").agg(
        count_blocks(is_probe).alias("probe_blocks"),
        count_blocks(~is_probe).alias("stored_blocks"),
    )
    skewed_buckets = materialize(
        block_counts.filter(F.greatest("probe_blocks", "stored_blocks") > 1), "crowded"
    )

    grid_rows, grid_cols = (
        F.greatest(side, F.lit(1)) for side in ("probe_blocks", "stored_blocks")
    )
    row, column = (F.pmod(F.xxhash64("id"), side) for side in (grid_rows, grid_cols))
    tiles = F.when(
        is_probe, F.sequence(row * grid_cols, (row + 1) * grid_cols - 1)
    ).otherwise(F.sequence(column, grid_rows * grid_cols - 1, grid_cols))
    return lookup(rows, skewed_buckets, ["bucket"]).select(
        *rows.columns, F.explode(tiles).alias("tile")
    )


def map_tiles(
    rows: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles, each sorted with stored rows before probes."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            last_tile_start = _tile_bounds(batch)[-2]
            pending = [batch[last_tile_start:]]
            if last_tile_start:
                yield func(batch[:last_tile_start])
        yield from map(func, pending)

    partitioned = rows.repartition("bucket", "tile").sortWithinPartitions(
        "bucket", "tile", "is_probe"
    )
    return partitioned.mapInArrow(process_partition, schema)


def tile_pairs(
    batch: pa.RecordBatch, chunk_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all (probe, stored) row index pairs in each tile, about ``chunk_size`` at a time."""
    offsets = _tile_bounds(batch)
    is_probe = batch["is_probe"].to_numpy(zero_copy_only=False)
    probes = np.flatnonzero(is_probe)
    tiles = segment_ids(offsets)[probes]
    n_stored = segment_sums(~is_probe, offsets, np.int64)[tiles]
    for chunk in bounded_slices(n_stored, chunk_size):
        yield np.repeat(probes[chunk], n_stored[chunk]), concat_ranges(
            offsets[tiles[chunk]], n_stored[chunk]
        )


def with_component_min(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``group_first``, the minimum ``first`` in the connected component of each ``id``."""
    members = connected_components(edges).withColumnRenamed("node", "id")
    component_mins = (
        members.join(nodes.select("id", "first"), "id")
        .groupBy("component")
        .agg(F.min("first").alias("group_first"))
    )
    labelled = lookup(
        nodes, lookup(members, component_mins, ["component"]).drop("component"), ["id"]
    )
    return labelled.withColumn("group_first", F.coalesce("group_first", "first"))


def _tile_bounds(batch: pa.RecordBatch) -> np.ndarray:
    return run_offsets(batch["bucket"].to_numpy(), batch["tile"].to_numpy())
