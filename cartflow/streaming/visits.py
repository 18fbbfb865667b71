"""Detect abandonment per visit: a session window of a user's events, ended by an inactivity gap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, session_window
from pyspark.sql.streaming import StreamingQuery

from cartflow.functions.fields import exact_price, all_non_empty
from cartflow.functions.measures import round_amount
from cartflow.functions.times import interval, plus_seconds
from cartflow.operators.carts import feature_aggregates, is_abandoned
from cartflow.operators.clock import clock_to_event_time, with_watermark_clock
from cartflow.operators.events import decode_timed_events
from cartflow.rules import MINUTE
from cartflow.sources.outputs import read_table
from cartflow.sources.topic import Topic
from cartflow.streaming.runner import Trigger, append_table, run_on_recording

INACTIVITY_GAP_SECONDS = 30 * MINUTE

VISITS_SCHEMA = (
    "user_id string, visit_start timestamp, last_event_at timestamp, "
    "cart_count bigint, view_count bigint, cart_value double"
)


def abandoned_visits(
    events: DataFrame, gap_seconds: int = INACTIVITY_GAP_SECONDS
) -> DataFrame:
    """Return visits with a cart event and no purchase. On a stream, only closed visits are emitted.

    A configured SparkSession merges each user's session windows before the shuffle, so a
    continuously active shared account adds only one row per task and one state row.
    """
    visits = (
        with_watermark_clock(events, only=all_non_empty("user_id"))
        .groupBy("user_id", session_window("clock", interval(gap_seconds)))
        .agg(*feature_aggregates(exact_price()))
    )
    return visits.where(is_abandoned()).select(
        "user_id",
        clock_to_event_time("session_window.start").alias("visit_start"),
        plus_seconds(clock_to_event_time("session_window.end"), -gap_seconds).alias(
            "last_event_at"
        ),
        "cart_count",
        "view_count",
        round_amount(col("total_cart_value")).alias("cart_value"),
    )


def start_visit_detector(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Append each abandoned visit once its session window closes, and evict its state."""
    events = decode_timed_events(
        topic.stream(spark), ("event_time", "event_type", "user_id", "price")
    )
    return append_table(abandoned_visits(events), output, checkpoint, trigger)


def stream_visit_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog's visits that ended after 30 minutes of inactivity without a purchase.

    Returns one row per user and visit with a cart event, regardless of ``user_session``, valued at
    exact prices. A visit is emitted ten minutes after its gap expires, to allow for late events.
    """
    return read_table(
        spark, run_on_recording(start_visit_detector, spark, data_dir), VISITS_SCHEMA
    )
