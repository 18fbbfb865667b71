"""Streaming detection of abandoned carts from topic messages.

Each cart is written once, when the maximum event time seen is ten minutes past its window's end.
Events that arrive for it after that are dropped, and written rows are never retracted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from cartflow import folders
from cartflow.functions.times import plus_seconds
from cartflow.operators.carts import detect_abandoned
from cartflow.operators.events import decode_timed_events
from cartflow.operators.joins import lookup_join
from cartflow.rules import WINDOWING, Windowing
from cartflow.schemas import ABANDONED_EXPORT, DETECTOR_FIELDS, MESSAGE
from cartflow.scratch import new_workspace_path
from cartflow.sources import recorded
from cartflow.sources.outputs import read_csv, read_table, replace_table
from cartflow.sources.replay import deliver_daily
from cartflow.sources.topic import FolderTopic, Topic
from cartflow.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    append_csv,
    append_table,
    run_on_recording,
    wait_for,
)


def start_detector(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    trigger: Trigger = None,
    windowing: Windowing = WINDOWING,
) -> StreamingQuery:
    """Append abandoned carts to a CSV directory, resuming from the checkpoint."""
    events = decode_timed_events(topic.stream(spark), DETECTOR_FIELDS)
    return append_csv(detect_abandoned(events, windowing), output, checkpoint, trigger)


def start_guarded_detector(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    trigger: Trigger = None,
    max_lead_seconds: int = 60,
) -> list[StreamingQuery]:
    """Start the detector with a clock skew guard for devices that run ahead of the broker.

    A single future-dated event would close every open window and make all valid traffic late. Such
    messages are routed to ``<output>/quarantine`` before they can advance the watermark. Abandoned
    carts are written to ``<output>/carts``.
    """
    events = decode_timed_events(topic.stream(spark), DETECTOR_FIELDS)
    is_future_dated = col("event_ts") > plus_seconds("appended_at", max_lead_seconds)
    carts = detect_abandoned(events.where(~is_future_dated))
    quarantined_df = events.where(is_future_dated).select(*MESSAGE.names, "event_ts")
    return [
        append_csv(carts, f"{output}/carts", f"{checkpoint}/carts", trigger),
        append_table(
            quarantined_df, f"{output}/quarantine", f"{checkpoint}/quarantine", trigger
        ),
    ]


def detect_abandoned_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detector over the topic's backlog and return the carts of all closed windows.

    Returns one row per window, user and session with a cart event and no purchase. The backlog is
    processed as a single batch, so no events are late.
    """
    return read_csv(
        spark, run_on_recording(start_detector, spark, data_dir), ABANDONED_EXPORT
    )


def detector_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detector daily from one checkpoint and tag each cart with the run that wrote it.

    Open windows carry over to the next run. Events for windows closed by an earlier run are
    dropped, so a late purchase doesn't retract a written cart.
    """
    workspace = new_workspace_path(spark, "daily-detector")
    topic = FolderTopic(f"{workspace}/topic")
    export_dir = f"{workspace}/export"
    folders.create(spark, export_dir)
    file_col = col("_metadata.file_path").alias("file")

    def read_file_manifest() -> DataFrame:
        return read_table(spark, f"{workspace}/files", "file string, run_day date")

    for day in deliver_daily(recorded.topic_messages(spark, data_dir), topic.path):
        wait_for(
            start_detector(
                spark, topic, export_dir, f"{workspace}/checkpoint", AVAILABLE_NOW
            )
        )
        committed_files = (
            spark.read.format("binaryFile").load(export_dir).select(file_col)
        )
        new_files = committed_files.join(read_file_manifest(), "file", "anti")
        replace_table(new_files, f"{workspace}/files", f"run_day={day}")
    carts = read_csv(spark, export_dir, ABANDONED_EXPORT).select("*", file_col)
    return lookup_join(carts, read_file_manifest(), ["file"]).drop("file")


def stream_clock_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect abandoned carts, quarantining events timestamped over a minute after their arrival.

    Returns the detector's output for the remaining events. Only those advance the watermark.
    """
    workspace = new_workspace_path(spark, "guarded-detector")
    topic = recorded.topic(spark, data_dir)
    wait_for(
        *start_guarded_detector(
            spark, topic, workspace, f"{workspace}/checkpoint", AVAILABLE_NOW
        )
    )
    return read_csv(spark, f"{workspace}/carts", ABANDONED_EXPORT)
