"""Crash recovery and late-event reconciliation for the scorer's output."""

import uuid
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_date, unix_micros, when

from cartflow import folders
from cartflow.functions.times import plus_seconds
from cartflow.operators.carts import (
    cart_features,
    is_abandoned,
    with_processed_at,
    with_score,
)
from cartflow.operators.events import decode_timed_events
from cartflow.operators.joins import null_safe_join
from cartflow.rules import WINDOWING
from cartflow.schemas import CART_KEY, CART_MEASURES, SCORED_EXPORT
from cartflow.scratch import materialize_with_metric, stored, new_workspace_path
from cartflow.session import clone_session
from cartflow.sources import recorded
from cartflow.sources.outputs import read_csv
from cartflow.sources.partitioned import PartitionedTable
from cartflow.sources.replay import deliver_daily
from cartflow.sources.topic import FolderTopic
from cartflow.streaming.runner import AVAILABLE_NOW, append_csv, wait_for
from cartflow.streaming.scorer import scorer_output, start_scorer

_INJECTED_FAULT_MESSAGE = "the drill interrupts this batch"
_EXPORT_LOAD_PREFIX = "exports-through-"

# A run closes nearly all the windows it opens. Restoring from a snapshot loads only those still
# open, whereas a changelog would replay the state inserts and evictions of earlier runs.
_STATE_SNAPSHOTS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false"
}


class ScorerRecoveryHarness:
    """Runs a scorer in an isolated workspace to test restarts on recorded traffic."""

    def __init__(self, spark: SparkSession) -> None:
        workspace = new_workspace_path(spark, "scorer-drill")
        self.spark = spark
        self._scoring = clone_session(spark, _STATE_SNAPSHOTS)
        self.topic = FolderTopic(f"{workspace}/topic")
        self.export = f"{workspace}/export"
        self.checkpoint = f"{workspace}/checkpoint"
        self.topic.create(spark)
        folders.create(spark, self.export)

    def run(self) -> None:
        """Resume from the checkpoint, process the topic's backlog and stop."""
        scorer_args = (self.topic, self.export, self.checkpoint)
        wait_for(start_scorer(self._scoring, *scorer_args, AVAILABLE_NOW))

    def run_daily(self, messages: DataFrame) -> None:
        """Run once for each day on which messages arrived."""
        for _ in deliver_daily(messages, self.topic.path):
            self.run()

    def run_until_crash(self) -> bool:
        """Inject a fault that fails each task after it writes carts, and return whether it fired.

        The failed batch is left in the offset log, uncommitted in both the checkpoint and the sink.
        """

        def fail_after_write(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows_written = 0
            for batch in batches:
                yield batch
                rows_written += len(batch)
            if rows_written:
                raise InterruptedError(_INJECTED_FAULT_MESSAGE)

        carts = scorer_output(self._scoring, self.topic)
        failing_df = carts.mapInArrow(fail_after_write, carts.schema)
        try:
            wait_for(
                append_csv(failing_df, self.export, self.checkpoint, AVAILABLE_NOW)
            )
        except StreamingQueryException as error:
            if _INJECTED_FAULT_MESSAGE not in str(error):
                raise
            return True
        return False

    def exported(self) -> DataFrame:
        """Return the rows visible to readers of the export directory."""
        return read_csv(self.spark, self.export, SCORED_EXPORT)


def recompute_closed_windows(messages: DataFrame) -> DataFrame:
    """Recompute the scored carts of all closed windows, including late messages."""
    features = cart_features(
        decode_timed_events(messages), extra=[F.max("event_ts").alias("latest")]
    )
    # Non-abandoned windows aggregate into one null-key row, used only to compute the watermark.
    cart = when(is_abandoned(), struct(*CART_KEY, "window_end", *CART_MEASURES)).alias(
        "cart"
    )
    carts = stored(
        with_score(features).groupBy(cart).agg(F.max("latest").alias("latest"))
    )
    watermark = carts.agg(
        plus_seconds(F.max("latest"), -WINDOWING.lateness_seconds)
    ).scalar()
    return (
        carts.select("cart.*").where(col("window_end") <= watermark).drop("window_end")
    )


def load_new_exports(table: PartitionedTable, exported_df: DataFrame) -> None:
    """Incrementally load the carts of windows the scorer has closed since the last load.

    Windows close in order, so no cart is loaded twice or reinserted after a repair deleted it.
    """
    high_water_marks = [
        int(name[len(_EXPORT_LOAD_PREFIX) :])
        for name in table.applied()
        if name.startswith(_EXPORT_LOAD_PREFIX)
    ]
    start_micros = unix_micros("window_start")
    incremental_df = (
        exported_df.where(start_micros > max(high_water_marks))
        if high_water_marks
        else exported_df
    )
    new_df, max_start = materialize_with_metric(incremental_df, F.max(start_micros))
    table.update(
        f"{_EXPORT_LOAD_PREFIX}{max_start}",
        new_df,
        lambda existing_df: existing_df.unionByName(
            null_safe_join(new_df, existing_df, CART_KEY, "anti")
        ),
    )


def repair_table(
    table: PartitionedTable, messages: DataFrame, since: datetime | None = None
) -> DataFrame:
    """Reconcile a table of streamed carts with a full recomputation and return the changes.

    A cart is inserted if the stream missed it, deleted if a late purchase invalidates it, and
    updated if late events change its measures. If old messages have expired from the topic, set
    ``since`` to the start of the first window it still covers; earlier carts are left unchanged.
    """
    measures = struct(*CART_MEASURES)
    in_repair_range = lit(True) if since is None else col("window_start") >= since
    table.finish_pending()
    streamed_df = (
        table.read().where(in_repair_range).select(*CART_KEY, measures.alias("old"))
    )
    recomputed_df = (
        recompute_closed_windows(messages)
        .where(in_repair_range)
        .select(*CART_KEY, measures.alias("new"))
    )
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    changes = stored(
        null_safe_join(streamed_df, recomputed_df, CART_KEY, "full")
        .where(~old.eqNullSafe(new))
        .select(
            *CART_KEY,
            action.alias("action"),
            "new.*",
            old.propensity_score.alias("old_score"),
        )
    )
    table.apply_changes(
        f"repair-{uuid.uuid4().hex}", with_processed_at(changes), CART_KEY
    )
    return changes


def scorer_crash_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scorer daily, crash its last batch, resume, and return the committed output.

    The first attempt of the last run fails mid-write. Each cart still appears exactly once, as if
    there had been no crash.
    """
    messages = recorded.topic_messages(spark, data_dir)
    (last_day,) = messages.agg(F.max(to_date("appended_at"))).first()
    harness = ScorerRecoveryHarness(spark)
    for day in deliver_daily(messages, harness.topic.path):
        if day == last_day:
            harness.run_until_crash()
        harness.run()
    return harness.exported().drop("processed_at")


def repair_late_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scorer daily, then correct its output for the events it dropped as late.

    Returns one row per inserted, updated or deleted cart, with its corrected measures and its
    original streaming score.
    """
    messages = recorded.topic_messages(spark, data_dir)
    harness = ScorerRecoveryHarness(spark)
    harness.run_daily(messages)
    table = PartitionedTable.by_window_day(
        spark, new_workspace_path(spark, "streamed"), SCORED_EXPORT
    )
    table.load(harness.exported())
    return repair_table(table, messages)
