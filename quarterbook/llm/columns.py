"""Column helpers to sanitize text, apply Arrow functions in chunks and add result columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.llm.arrays import bounded_slices

# Intermediate arrays use tens of bytes per byte of text, so this bounds per-task memory.
CHUNK_SIZE = 2**20
_ROW_OVERHEAD = 64


def sanitize_text(col_name: str = "text") -> Column:
    """Return a text column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def text_digest(text: Column) -> Column:
    """Return the binary SHA-256 digest of ``text``, for use as a compact equality key."""
    return F.unhex(F.sha2(text, 256))


def chunks(values: pa.Array, chunk_size: int = CHUNK_SIZE) -> Iterator[slice]:
    """Yield slices of about ``chunk_size`` text bytes or list elements, or one oversized value."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return bounded_slices(
        length_func(values).fill_null(0).to_numpy() + _ROW_OVERHEAD, chunk_size
    )


def apply_in_chunks(
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
    chunk_size: int = CHUNK_SIZE,
) -> Column:
    """Apply an Arrow function to a column in chunks of bounded size."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunks(batch, chunk_size):
                yield func(batch[chunk])

    # Mark as nondeterministic so the optimizer does not duplicate the call in downstream filters.
    return F.arrow_udf(apply, return_type).asNondeterministic()(column)


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Map each chunk of ``df``, sized by its ``text`` column, to any number of output rows."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                yield func(batch[chunk])

    return df.mapInArrow(apply, schema)


def sum_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum an array-valued function over all batches, collecting only the total to the driver."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(func, batches), np.zeros(shape)).ravel()
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": total[nonzero_indices]}
        )

    partial_sums = df.mapInArrow(sum_partition, "cell bigint, value double")
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing any columns with the same names."""
    temp_col = unique_column_name(df, "result")
    df = df.withColumn(temp_col, struct)
    fields = {
        name: F.col(temp_col)[name] for name in df.schema[temp_col].dataType.names
    }
    return df.withColumns(fields).drop(temp_col)
