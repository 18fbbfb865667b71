"""Land topic messages as typed events, quarantining those that other jobs silently drop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date, when
from pyspark.sql.streaming import StreamingQuery

from cartflow.functions.fields import float_price
from cartflow.operators.events import decode_messages, with_event_time
from cartflow.sources.outputs import read_table
from cartflow.sources.topic import Topic
from cartflow.streaming.runner import Trigger, append_table, run_on_recording

LANDED_SCHEMA = (
    "shard bigint, msg_offset bigint, status string, event_ts timestamp, event_type string, "
    "product_id string, category_code string, user_id string, user_session string, price float, "
    "payload binary, destination string, event_day date"
)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse messages into typed fields and a ``status``: ``ok``, ``bad_time`` or ``bad_payload``."""
    status = (
        when(~col("is_object"), "bad_payload")
        .when(col("event_ts").isNull(), "bad_time")
        .otherwise("ok")
    )
    string_cols = (
        "event_type",
        "product_id",
        "category_code",
        "user_id",
        "user_session",
    )
    return with_event_time(decode_messages(messages)).select(
        "shard",
        "msg_offset",
        status.alias("status"),
        "event_ts",
        *string_cols,
        float_price().alias("price"),
        "payload",
    )


def start_landing(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Append valid messages to the event table, partitioned by event day, and quarantine the rest.

    Both destinations are partitions of ``output`` with a shared commit log, so each batch commits
    to both atomically, and the topic is read and decoded only once.
    """
    is_valid = col("status") == "ok"
    routed_df = parse_messages(topic.stream(spark)).withColumns(
        {
            "payload": when(~is_valid, col("payload")),
            "destination": when(is_valid, "events").otherwise("quarantine"),
            "event_day": to_date("event_ts"),
        }
    )
    return append_table(
        routed_df, output, checkpoint, trigger, ["destination", "event_day"]
    )


def landed_events(spark: SparkSession, output: str) -> DataFrame:
    """Read the event table, which the batch analyses can consume directly."""
    landed_df = read_table(spark, output, LANDED_SCHEMA)
    return landed_df.where(col("destination") == "events").drop(
        "destination", "payload"
    )


def quarantined_messages(spark: SparkSession, output: str) -> DataFrame:
    """Read the quarantined messages with their raw payloads."""
    landed_df = read_table(spark, output, LANDED_SCHEMA)
    return landed_df.where(col("destination") == "quarantine").drop(
        "destination", "event_day"
    )


def land_topic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic's backlog and return both valid and quarantined messages.

    Returns one row per message, with a typed timestamp and price. ``status`` indicates whether it
    is a valid event, has no parseable timestamp or is not a JSON object.
    """
    landed_df = read_table(
        spark, run_on_recording(start_landing, spark, data_dir), LANDED_SCHEMA
    )
    return landed_df.drop("payload", "destination", "event_day")
