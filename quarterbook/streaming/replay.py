"""Replay archived rows as a file stream to backfill a streaming job's tables."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.session import scratch_folder
from quarterbook.sources.files import Folder
from quarterbook.sources.inputs import LANDED_LINES
from quarterbook.sources.landing import (
    extract_dataset,
    list_landed_files,
    restore_files,
    stream_lines,
)

NUM_REPLAY_BATCHES = 3

# Small row groups let Spark split a replayed file across several tasks.
_ROWS_PER_GROUP = 25_000


def replay(df: DataFrame, order: str = "run_date") -> Iterator[DataFrame]:
    """Replay ``df`` into a new input directory in batches, yielding its stream after each batch.

    Batches are ordered by ``order``, a numeric or date column. Rows with the same value go in the
    same batch, so a batch can be empty.
    """
    spark = df.sparkSession
    folder = Folder(spark, scratch_folder(spark, "replay"))
    writer = _assign_replay_batches(df, order).write.partitionBy("delivery")
    writer.option("parquet.block.row.count.limit", _ROWS_PER_GROUP).parquet(
        folder.uri("waiting")
    )
    for batch_id in range(NUM_REPLAY_BATCHES):
        staging_path = f"waiting/delivery={batch_id}"
        inbox_path = f"inbox/{batch_id}"
        if folder.find(staging_path):
            folder.move(staging_path, inbox_path)
        else:
            df.filter(F.lit(False)).write.parquet(folder.uri(inbox_path))
        yield spark.readStream.schema(df.schema).parquet(folder.uri("inbox/*"))


def replay_landing(
    spark: SparkSession, data_dir: str, dataset: str
) -> Iterator[DataFrame]:
    """Like :func:`replay`, but restore archived lines as landing files, one run date at a time."""
    folder = Folder(spark, scratch_folder(spark, "landing-replay"))
    lines = LANDED_LINES.read(spark, data_dir).filter(
        extract_dataset("path") == dataset
    )
    restore_files(lines, folder.uri("waiting"))
    for file in list_landed_files(spark, folder.uri("waiting")):
        folder.move(f"waiting/{file.path}", f"landing/{file.path}")
        yield stream_lines(spark, folder.uri("landing"), dataset)


def _assign_replay_batches(df: DataFrame, order: str) -> DataFrame:
    quantiles = [i / NUM_REPLAY_BATCHES for i in range(1, NUM_REPLAY_BATCHES)]
    bounds = df.agg(F.percentile_approx(order, quantiles, 100)).first()[0] or []
    bounds_exceeded = (
        F.when(F.col(order) <= bound, 0).otherwise(1) for bound in bounds
    )
    return df.withColumn("delivery", sum(bounds_exceeded, F.lit(0)))
