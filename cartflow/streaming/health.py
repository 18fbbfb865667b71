"""Scorer health metrics, logged as one row per batch for alerting."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future
from contextlib import contextmanager
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery, listener
from pyspark.sql.types import DoubleType, LongType, TimestampType

from cartflow.functions.times import MICROS
from cartflow.operators.clock import CLOCK_OFFSET_SECONDS
from cartflow.operators.groups import create_small_dataframe
from cartflow.schemas import layout
from cartflow.scratch import new_workspace_path
from cartflow.sources import recorded
from cartflow.sources.outputs import read_table
from cartflow.sources.replay import deliver_daily
from cartflow.sources.topic import FolderTopic, Topic
from cartflow.streaming.runner import wait_until_caught_up
from cartflow.streaming.scorer import EXPORTED_METRIC, start_scorer

HEALTH_SCHEMA = layout(
    batch_id=LongType(),
    finished_at=TimestampType(),
    batch_seconds=DoubleType(),
    input_messages=LongType(),
    arrivals_per_second=DoubleType(),
    processed_per_second=DoubleType(),
    messages_read=LongType(),
    backlog_messages=LongType(),
    watermark=TimestampType(),
    open_windows=LongType(),
    state_bytes=LongType(),
    late_groups_dropped=LongType(),
    exported_carts=LongType(),
    output_age_seconds=DoubleType(),
)


class HealthLog:
    """Appends a running scorer's progress metrics to a table, resuming after a restart.

    ``open_windows`` counts the window, user and session groups in state. ``backlog_messages`` is
    the consumer lag at the end of the batch. ``output_age_seconds`` is the time from the last
    batch that exported a cart to the end of this one, and is null before the first export.
    """

    def __init__(self, spark: SparkSession, topic: Topic, path: str) -> None:
        self._spark = spark
        self._topic = topic
        self._path = path
        finished_epoch = col("finished_at").cast("double")
        last_export = F.max(when(col("exported_carts") > 0, finished_epoch))
        log_summary = (
            self.read()
            .agg(F.max("batch_id"), F.max("messages_read"), last_export)
            .first()
        )
        self._last_batch = -1 if log_summary[0] is None else log_summary[0]
        self._messages_read = log_summary[1] or 0
        self._last_export = log_summary[2]

    def read(self) -> DataFrame:
        """Return all batches logged so far."""
        return read_table(self._spark, self._path, HEALTH_SCHEMA)

    @contextmanager
    def watching(
        self, start_query: Callable[[], StreamingQuery]
    ) -> Iterator[StreamingQuery]:
        """Start a scorer and log each batch. On exit, stop it and wait for logging to finish."""
        progress_listener = _ProgressListener(self._record)
        self._spark.streams.addListener(progress_listener)
        try:
            scorer_query = start_query()
            progress_listener.run_id.set_result(scorer_query.runId)
            try:
                yield scorer_query
            finally:
                scorer_query.stop()
                progress_listener.ended.result()
        finally:
            progress_listener.run_id.cancel()
            self._spark.streams.removeListener(progress_listener)

    def _record(self, progress: listener.StreamingQueryProgress) -> None:
        if "addBatch" in progress.durationMs and progress.batchId > self._last_batch:
            entry = self._entry(progress)
            entry_df = create_small_dataframe(
                self._spark,
                [[entry[name] for name in HEALTH_SCHEMA.names]],
                HEALTH_SCHEMA,
            )
            entry_df.write.mode("append").parquet(self._path)

    def _entry(self, progress: listener.StreamingQueryProgress) -> dict[str, object]:
        duration = timedelta(milliseconds=progress.batchDuration)
        finished_at = datetime.fromisoformat(progress.timestamp) + duration
        exported_count = progress.observedMetrics[EXPORTED_METRIC]["rows"]
        (source,), (state,) = progress.sources, progress.stateOperators
        self._last_batch = progress.batchId
        self._messages_read += progress.numInputRows
        if exported_count:
            self._last_export = finished_at.timestamp()
        watermark_micros = int(
            np.datetime64(progress.eventTime["watermark"].rstrip("Z"), "us").astype(int)
        )
        return {
            "batch_id": progress.batchId,
            "finished_at": finished_at,
            "batch_seconds": duration.total_seconds(),
            "input_messages": progress.numInputRows,
            "arrivals_per_second": progress.inputRowsPerSecond,
            "processed_per_second": progress.processedRowsPerSecond,
            "messages_read": self._messages_read,
            "backlog_messages": self._topic.backlog(
                self._spark, source, self._messages_read
            ),
            "watermark": (
                watermark_micros - CLOCK_OFFSET_SECONDS * MICROS
                if watermark_micros
                else None
            ),
            "open_windows": state.numRowsTotal,
            "state_bytes": state.memoryUsedBytes,
            "late_groups_dropped": state.numRowsDroppedByWatermark,
            "exported_carts": exported_count,
            "output_age_seconds": self._last_export
            and finished_at.timestamp() - self._last_export,
        }


class _ProgressListener(listener.StreamingQueryListener):
    """Forwards the progress of one query run to a callback.

    ``ended`` resolves when the run terminates, or holds the exception if the callback fails.
    """

    def __init__(
        self, on_progress: Callable[[listener.StreamingQueryProgress], None]
    ) -> None:
        self._record = on_progress
        self.run_id: Future[str] = Future()
        self.ended: Future[None] = Future()

    def onQueryStarted(self, event: listener.QueryStartedEvent) -> None:
        """Ignore start events, which have no batch to log."""

    def onQueryProgress(self, event: listener.QueryProgressEvent) -> None:
        """Forward progress. Spark only logs listener errors, so propagate them via ``ended``."""
        if self._is_watched(event.progress.runId):
            try:
                self._record(event.progress)
            except Exception as error:
                self.ended.set_exception(error)

    def onQueryTerminated(self, event: listener.QueryTerminatedEvent) -> None:
        """Resolve ``ended``. Events arrive in order, so all progress has been forwarded by now."""
        if self._is_watched(event.runId):
            self.ended.set_result(None)

    def _is_watched(self, run_id: object) -> bool:
        return str(run_id) == self.run_id.result() and not self.ended.done()


def stream_health_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every batch of a running scorer while replaying the recorded messages day by day.

    Returns one row per batch: rates, backlog, watermark, state size, late drops and output age.
    """
    workspace = new_workspace_path(spark, "health")
    topic = FolderTopic(f"{workspace}/topic")
    daily_replay = deliver_daily(recorded.topic_messages(spark, data_dir), topic.path)
    health_log = HealthLog(spark, topic, f"{workspace}/log")
    scorer_paths = f"{workspace}/export", f"{workspace}/checkpoint"
    with health_log.watching(
        lambda: start_scorer(spark, topic, *scorer_paths, trigger=None)
    ) as scorer_query:
        for _ in daily_replay:
            wait_until_caught_up(scorer_query)
    return health_log.read()
