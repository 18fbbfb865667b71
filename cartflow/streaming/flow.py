"""End-to-end pipeline from click files to the report, run once or as concurrent streaming jobs."""

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from cartflow import folders
from cartflow.functions.fields import parse_timestamp
from cartflow.plans.ingest import to_json_payloads, ingest
from cartflow.plans.report import refresh_report, segment_totals
from cartflow.schemas import SCORED_EXPORT
from cartflow.scratch import new_workspace_path
from cartflow.sources import click_files, recorded
from cartflow.sources.click_files import ClickFiles
from cartflow.sources.exports import SNAPSHOT_FILES
from cartflow.sources.lines import stream_file_paths, collect_paths
from cartflow.sources.outputs import append_batch, read_csv, read_table
from cartflow.sources.replay import move_staged_deliveries, restore_click_files
from cartflow.sources.topic import DEFAULT_TOPIC, FolderTopic, Topic
from cartflow.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    batch_name,
    wait_until_caught_up,
    for_each_batch,
    has_ended,
    wait_for,
)
from cartflow.streaming.scorer import start_scorer

REFRESH_TRIGGER = "2 seconds"

REFRESH_LOG_SCHEMA = (
    "batch int, refreshed_at timestamp, abandoned_carts bigint, revenue_at_risk double, "
    "cold_carts bigint, warm_carts bigint, hot_carts bigint, recoverable_revenue double, "
    "vip_carts bigint, vip_value double, latency_seconds double"
)


def run_flow(
    spark: SparkSession, input_path: str, topic: Topic, workspace: str
) -> DataFrame:
    """Ingest click files, score the topic into ``<workspace>/exports`` and total it by segment."""
    ingest(spark, input_path, topic)
    wait_for(
        start_scorer(
            spark,
            topic,
            f"{workspace}/exports",
            f"{workspace}/checkpoint",
            AVAILABLE_NOW,
        )
    )
    return segment_totals(read_csv(spark, f"{workspace}/exports", SCORED_EXPORT))


def start_ingest(
    spark: SparkSession,
    input_dir: str,
    topic: Topic,
    checkpoint: str,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Publish the records of every click file moved into ``input_dir``."""

    def publish_batch(new_files: DataFrame, batch_id: int) -> None:
        if paths := collect_paths(new_files):
            records = ClickFiles.at(spark, paths).records()
            topic.publish(to_json_payloads(records), batch_name(new_files, batch_id))

    return for_each_batch(
        stream_file_paths(spark, input_dir), publish_batch, checkpoint, trigger
    )


def start_report(
    spark: SparkSession,
    export_dir: str,
    output: str,
    checkpoint: str,
    trigger: Trigger = REFRESH_TRIGGER,
    file_count: int | None = SNAPSHOT_FILES,
) -> StreamingQuery:
    """Refresh the report when export files arrive and log headline metrics to ``refresh_log``."""

    def refresh(new_files: DataFrame, batch_id: int) -> None:
        tables = refresh_report(new_files.sparkSession, export_dir, output, file_count)
        headline_df = tables["headline"].withColumn("refreshed_at", current_timestamp())
        append_batch(headline_df, f"{output}/refresh_log", batch_id)

    return for_each_batch(
        stream_file_paths(spark, export_dir), refresh, checkpoint, trigger
    )


@dataclass(frozen=True)
class LiveFlow:
    """Runs ingest, scorer and report as three streaming queries that write under ``folder``."""

    spark: SparkSession
    input_folder: str
    topic: Topic
    folder: str
    file_count: int | None = SNAPSHOT_FILES

    def start(self) -> list[StreamingQuery]:
        """Start the ingest, scorer and report queries, each with its own trigger."""
        spark = self.spark
        self.topic.create(spark)
        return [
            start_ingest(
                spark, self.input_folder, self.topic, self._checkpoint("ingest")
            ),
            start_scorer(spark, self.topic, self._exports, self._checkpoint("scorer")),
            start_report(
                spark,
                self._exports,
                f"{self.folder}/report",
                self._checkpoint("report"),
                file_count=self.file_count,
            ),
        ]

    @staticmethod
    def drain(queries: list[StreamingQuery]) -> None:
        """Block until the report reflects all click files received so far."""
        ingest_query, scorer_query, report_query = queries
        wait_until_caught_up(ingest_query)
        # The scorer doesn't emit the windows closed by a batch until the following batch.
        scorer_query.processAllAvailable()
        wait_until_caught_up(report_query)

    def refreshes(self) -> DataFrame:
        """Return the headline metrics as of each report refresh."""
        log_df = read_table(
            self.spark, f"{self.folder}/report/refresh_log", REFRESH_LOG_SCHEMA
        )
        return log_df.withColumnRenamed("batch", "refresh_no")

    @property
    def _exports(self) -> str:
        return f"{self.folder}/exports"

    def _checkpoint(self, job_name: str) -> str:
        return f"{self.folder}/checkpoints/{job_name}"


def clicks_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the click files through the topic and streaming scorer, then aggregate by segment.

    Returns one row per segment (cold, warm and hot), covering all scorer exports. Windows still
    open at the end of the input are excluded.
    """
    workspace = new_workspace_path(spark, "flow")
    restore_click_files(recorded.click_lines(spark, data_dir), f"{workspace}/clicks")
    return run_flow(
        spark,
        f"{workspace}/clicks",
        FolderTopic(f"{workspace}/{DEFAULT_TOPIC}"),
        workspace,
    )


def live_scoring_with_report(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Run ingest, scorer and report concurrently, replaying click batches in event-time order.

    Returns one row per report refresh; the last covers everything that was exported.
    """
    workspace = new_workspace_path(spark, "live")
    topic = FolderTopic(f"{workspace}/{DEFAULT_TOPIC}")
    flow = LiveFlow(spark, f"{workspace}/clicks", topic, workspace, file_count=None)
    files = ClickFiles.in_table(recorded.click_lines(spark, data_dir))
    lines = click_files.with_fields(files.with_headers())
    restore_click_files(
        lines, f"{workspace}/waves", _event_time_bucket(lines, num_batches)
    )
    folders.create(spark, flow.input_folder)
    queries = ingest_query, scorer_query, _ = flow.start()
    rows_by_batch: dict[int, int] = {}
    try:
        for _ in move_staged_deliveries(spark, f"{workspace}/waves", flow.input_folder):
            wait_until_caught_up(ingest_query)
            _wait_until_read(scorer_query, topic.read(spark).count(), rows_by_batch)
        flow.drain(queries)
    finally:
        for query in queries:
            query.stop()
    return flow.refreshes()


def _event_time_bucket(lines: DataFrame, num_buckets: int) -> Column:
    """Return each line's bucket index, using event-time quantiles for roughly equal row counts."""
    event_micros = unix_micros(parse_timestamp(col("fields")["event_time"]))
    probabilities = [bucket / num_buckets for bucket in range(1, num_buckets)]
    boundaries = lines.select(event_micros.alias("at")).approxQuantile(
        "at", probabilities, 0.01
    )
    return sum(
        (when(event_micros >= boundary, 1).otherwise(0) for boundary in boundaries),
        lit(0),
    )


def _wait_until_read(
    query: StreamingQuery, expected_rows: int, rows_by_batch: dict[int, int]
) -> None:
    """Poll until the query has read ``expected_rows`` rows or terminated.

    Counts accumulate in ``rows_by_batch`` because a query retains only its recent progress.
    """
    while sum(rows_by_batch.values()) < expected_rows and not has_ended(query):
        time.sleep(0.1)
        for progress in query.recentProgress:
            if progress.numInputRows:
                rows_by_batch[progress.batchId] = progress.numInputRows
