"""Write a stream to tables with exactly-once semantics for each micro-batch."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from quarterbook.operators.execution import cached
from quarterbook.session import default_settings
from quarterbook.sources.table import Progress, Table


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. If it is interrupted, Spark retries it on restart with the same number."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def progress(self) -> Progress:
        """The progress entry that marks this batch as committed to a table."""
        return {self.stream_id: self.number}

    def is_new_to(self, table: Table) -> bool:
        """Return True if this batch has not yet been committed to ``table``."""
        return table.progress().get(self.stream_id, -1) < self.number

    def append_once(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` to ``table``, unless an earlier attempt already committed this batch."""
        if self.is_new_to(table):
            table.append(df, self.progress)


def run_stream(
    stream: DataFrame,
    checkpoint: str,
    write_batch: Callable[[MicroBatch], None],
    *,
    every: str | None = None,
    state_output: str | None = None,
) -> None:
    """Call ``write_batch`` for each micro-batch, resuming from ``checkpoint``.

    By default, process all available data and return. If ``every`` is a trigger interval such as
    ``"5 minutes"``, keep running. Stateful streams must specify their output mode in
    ``state_output``.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so a new checkpoint starts a new batch sequence.
        stream_id = (
            f"stream {spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        )
        if state_output is None:
            write_batch(MicroBatch(batch_df, stream_id, batch_id))
            return
        # Evaluating the batch updates the state store, so materialize it fully and only once.
        with cached(batch_df):
            batch_df.count()
            write_batch(MicroBatch(batch_df, stream_id, batch_id))

    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(state_output or "append")
        .option("checkpointLocation", checkpoint)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # A streaming query copies the session configuration when it starts.
    with default_settings(spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
