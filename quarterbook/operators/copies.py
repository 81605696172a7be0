"""Map-side deduplication before a shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def without_nearby_copies(rows: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch; duplicates across batches remain.

    In a streaming query, ``dropDuplicates`` shuffles every duplicate of a row to the task that
    holds its state. This adds the missing map-side deduplication, so a heavily duplicated row
    cannot overload that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema)
