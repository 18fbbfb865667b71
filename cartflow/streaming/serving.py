"""Serving tables maintained by streaming queries: all-time report totals and users' open carts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, StringType, TimestampType

from cartflow import folders
from cartflow.functions.fields import exact_price, is_type, all_non_empty
from cartflow.functions.measures import money_sum, vip_measures
from cartflow.functions.scoring import segment
from cartflow.operators.events import decode_timed_events
from cartflow.rules import CART, PURCHASE, REMOVAL
from cartflow.schemas import DETECTOR_FIELDS, layout
from cartflow.scratch import new_workspace_path
from cartflow.sources import recorded
from cartflow.sources.change_log import ChangeLogTable
from cartflow.sources.exports import read_listed_exports
from cartflow.sources.outputs import read_table, replace_table
from cartflow.sources.replay import (
    deliver,
    label_early_or_late,
    move_staged_deliveries,
    restore_export_files,
)
from cartflow.sources.topic import FolderTopic, Topic
from cartflow.streaming.arrivals import for_each_arrival
from cartflow.streaming.runner import (
    AVAILABLE_NOW,
    BatchStateStore,
    Trigger,
    for_each_batch,
    wait_for,
)

TOTALS_SCHEMA = (
    "segment string, carts bigint, cart_value double, vip_carts bigint, vip_value double, "
    "last_processed_at timestamp"
)

OPEN_CARTS_SCHEMA = layout(
    user_id=StringType(),
    product_id=StringType(),
    carted_at=TimestampType(),
    price=DoubleType(),
)

_USER_PRODUCT_KEY = ("user_id", "product_id")


def start_live_totals(
    spark: SparkSession,
    export_dir: str,
    output: str,
    checkpoint: str,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Update ``<output>/totals`` per segment as export files arrive, reading each file only once."""
    folders.create(spark, export_dir)
    state_store = BatchStateStore(checkpoint, TOTALS_SCHEMA)

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = (
            read_listed_exports(spark, export_dir, batch_df)
            .groupBy(segment(otherwise="none").alias("segment"))
            .agg(
                count("*").alias("carts"),
                money_sum().alias("cart_value"),
                *vip_measures(),
                F.max("processed_at").alias("last_processed_at"),
            )
        )
        totals = (
            state_store.left_for(spark, batch_id)
            .unionByName(batch_totals)
            .groupBy("segment")
            .agg(
                F.sum("carts").alias("carts"),
                money_sum("cart_value").alias("cart_value"),
                F.sum("vip_carts").alias("vip_carts"),
                money_sum("vip_value").alias("vip_value"),
                F.max("last_processed_at").alias("last_processed_at"),
            )
        )
        replace_table(state_store.save(totals, batch_id), output, "totals")

    return for_each_arrival(spark, export_dir, update_totals, checkpoint, trigger)


def open_cart_table(spark: SparkSession, output: str) -> ChangeLogTable:
    """Return the serving table at ``<output>/open_carts``."""
    return ChangeLogTable(
        spark, f"{output}/open_carts", OPEN_CARTS_SCHEMA, _USER_PRODUCT_KEY
    )


def open_cart_changes(events: DataFrame) -> DataFrame:
    """Return the latest cart per user and product, marked ``upsert`` if open, else ``delete``.

    The cart and close times are both maxima, so event order and duplicates don't matter. Streaming
    state is retained indefinitely, which prevents an old, late-arriving event from reopening a cart.
    """
    price = exact_price().cast("double")
    cart = struct(col("event_ts").alias("carted_at"), price.alias("price"))
    latest_per_key = (
        events.where(
            is_type(CART, REMOVAL, PURCHASE) & all_non_empty(*_USER_PRODUCT_KEY)
        )
        .groupBy(*_USER_PRODUCT_KEY)
        .agg(
            F.max(when(is_type(CART), cart)).alias("cart"),
            F.max(when(~is_type(CART), col("event_ts"))).alias("closed_at"),
        )
    )
    is_open = col("closed_at").isNull() | (col("cart.carted_at") > col("closed_at"))
    action = when(is_open, "upsert").otherwise("delete")
    return latest_per_key.select(*_USER_PRODUCT_KEY, "cart.*", action.alias("action"))


def start_open_carts(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    trigger: Trigger = "5 minutes",
) -> StreamingQuery:
    """Apply each micro-batch to the open carts table as upserts and deletes."""

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        open_cart_table(spark, output).apply_changes(batch_id, batch_df)

    changes = open_cart_changes(
        decode_timed_events(topic.stream(spark), DETECTOR_FIELDS)
    )
    return for_each_batch(
        changes, apply_batch, checkpoint, trigger, output_mode="update"
    )


def stream_live_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the export files by segment over two deliveries, with a restart in between.

    Returns one row per segment that has carts, with ``none`` for scores outside all segments.
    Unlike the report, this covers every file ever exported.
    """
    work_dir = new_workspace_path(spark, "live-totals")
    files = recorded.export_files(spark, data_dir)
    export_dir = f"{work_dir}/exports"
    checkpoint = f"{work_dir}/checkpoint"
    restore_export_files(
        files,
        f"{work_dir}/halves",
        label_early_or_late(files, "modified_at", "file_name"),
    )
    for _ in move_staged_deliveries(spark, f"{work_dir}/halves", export_dir):
        wait_for(
            start_live_totals(spark, export_dir, work_dir, checkpoint, AVAILABLE_NOW)
        )
    return read_table(spark, f"{work_dir}/totals", TOTALS_SCHEMA)


def stream_open_cart_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the open carts table over two deliveries, with a restart in between.

    Returns one row per user and product whose latest cart event is later than all of that pair's
    removals and purchases, by event time and across sessions.
    """
    work_dir = new_workspace_path(spark, "open-carts")
    topic = FolderTopic(f"{work_dir}/topic")
    messages = recorded.topic_messages(spark, data_dir)
    for _ in deliver(
        messages,
        label_early_or_late(messages, "appended_at", "shard", "msg_offset"),
        topic.path,
    ):
        wait_for(
            start_open_carts(
                spark, topic, work_dir, f"{work_dir}/checkpoint", AVAILABLE_NOW
            )
        )
    return open_cart_table(spark, work_dir).read()
