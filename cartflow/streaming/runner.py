"""Helpers for starting checkpointed streaming queries and running them on recorded data."""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartflow.scratch import materialize_with_metric, new_workspace_path
from cartflow.sources import recorded
from cartflow.sources.outputs import (
    CSV_WRITER_OPTIONS,
    write_schema_file,
    read_table,
    replace_table,
)

# A trigger is a processing-time interval such as "5 seconds", None for back-to-back micro-batches,
# or AVAILABLE_NOW to process all available data and stop.
AVAILABLE_NOW = "available-now"

Trigger = str | None

_POLL_SECONDS = 0.05


def _start(
    writer: DataStreamWriter, checkpoint: str, trigger: Trigger
) -> StreamingQuery:
    if trigger == AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    elif trigger is not None:
        writer = writer.trigger(processingTime=trigger)
    return writer.option("checkpointLocation", checkpoint).start()


def append_csv(
    df: DataFrame, path: str, checkpoint: str, trigger: Trigger
) -> StreamingQuery:
    """Append each finalized row exactly once to a directory of CSV files with headers."""
    write_schema_file(df, path)
    writer = df.writeStream.format("csv").options(**CSV_WRITER_OPTIONS, path=path)
    return _start(writer, checkpoint, trigger)


def append_table(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: Trigger,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append each finalized row exactly once to a Parquet table."""
    writer = (
        df.writeStream.format("parquet").option("path", path).partitionBy(*partition_by)
    )
    return _start(writer, checkpoint, trigger)


def for_each_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID.

    The callback must be idempotent, because the last batch can be replayed.
    """
    writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return _start(writer, checkpoint, trigger)


def batch_name(batch_df: DataFrame, batch_id: int) -> str:
    """Return a name for the current batch that is stable on replay and unique across queries."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"{query_id}-{batch_id}"


def staged(
    batch_df: DataFrame,
    metric: Column,
    checkpoint: str,
    predicate: Column | None = None,
) -> tuple[DataFrame, Any]:
    """Materialize a micro-batch in the checkpoint directory.

    Returns the rows matching ``predicate`` and the value of ``metric`` over all rows. Otherwise,
    every action on the batch would decode its messages and commit its state again.
    """

    def save(df: DataFrame) -> DataFrame:
        return replace_table(
            df if predicate is None else df.where(predicate), checkpoint, "batch"
        )

    return materialize_with_metric(batch_df, metric, save)


def has_ended(query: StreamingQuery) -> bool:
    """Return whether a query has terminated, raising its exception if it failed.

    Polling this instead of blocking in the JVM lets an interrupt stop the queries gracefully.
    """
    if query.isActive:
        return False
    query.awaitTermination()
    return True


def wait_for(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    try:
        while sum(map(has_ended, queries)) < len(queries):
            time.sleep(_POLL_SECONDS)
    finally:
        for query in queries:
            query.stop()


def wait_until_caught_up(query: StreamingQuery) -> None:
    """Wait until a running query has written all output for the data sent so far."""
    # The first call can return early if a source poll started before the latest data arrived.
    for _ in range(2):
        query.processAllAvailable()


@dataclass(frozen=True)
class BatchStateStore:
    """State passed from one micro-batch to the next, stored in the checkpoint directory.

    Batches alternate between two slots, so a replayed batch can still read its original state.
    """

    checkpoint: str
    schema: str

    def left_for(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Read the state saved by the previous batch, which is empty for the first batch."""
        slot = (batch_id + 1) % 2
        return read_table(spark, f"{self.checkpoint}/carried/slot-{slot}", self.schema)

    def save(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Save state for the next batch and return the saved table."""
        return replace_table(df, f"{self.checkpoint}/carried", f"slot-{batch_id % 2}")


def run_on_recording(
    start_query: Callable[..., StreamingQuery],
    spark: SparkSession,
    data_dir: str,
    **options: object,
) -> str:
    """Run a streaming query over the entire recorded topic and return its output directory."""
    work_dir = new_workspace_path(spark, "stream")
    topic = recorded.topic(spark, data_dir)
    output = f"{work_dir}/output"
    checkpoint = f"{work_dir}/checkpoint"
    wait_for(
        start_query(spark, topic, output, checkpoint, trigger=AVAILABLE_NOW, **options)
    )
    return output
