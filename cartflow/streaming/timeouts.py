"""Detect cart events with no matching purchase within a timeout, across windows and sessions.

This is a stream-stream outer join, which emits unmatched carts and evicts state as the watermark
advances. Time is bucketed into periods as long as the timeout, so a cart only joins to purchases
in its own period and the next. Carts for each user-product key are salted across several tasks.
Purchases are pre-aggregated, since only the first and last of a period matter, and replicated to
each salt. Every replica adds a state row, so only hot keys are salted when the key distribution is
known in advance.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from cartflow.functions.fields import exact_price, is_type, all_non_empty
from cartflow.functions.times import floor_time, interval, plus_seconds
from cartflow.operators.clock import clock_to_event_time, with_watermark_clock
from cartflow.operators.events import decode_timed_events
from cartflow.rules import CART, MINUTE, PURCHASE
from cartflow.schemas import DETECTOR_FIELDS
from cartflow.session import clone_session
from cartflow.sources import recorded
from cartflow.sources.outputs import read_table
from cartflow.sources.topic import Topic
from cartflow.streaming.runner import Trigger, append_table, run_on_recording

TIMEOUT_SECONDS = 30 * MINUTE
NUM_SALTS = 8

TIMED_OUT_SCHEMA = (
    "shard bigint, msg_offset bigint, user_id string, product_id string, "
    "cart_at timestamp, price double"
)

_USER_PRODUCT_KEY = ("user_id", "product_id")

# Keys with less than 0.1% of cart events don't need salting.
_HOT_KEY_FRACTION = 0.001

# The cart side sees every event, so the purchase side must not hold back its watermark.
_MAX_WATERMARK_SETTINGS = {"spark.sql.streaming.multipleWatermarkPolicy": "max"}


def compute_salt_counts(backlog: DataFrame) -> Column:
    """Return the salt count per user and product: ``NUM_SALTS`` for the backlog's hot keys, else 1.

    The frequent-items sketch returns at most 1,000 keys and has no false negatives. It only affects
    partitioning, never the join result.
    """
    key_hash = xxhash64(*_USER_PRODUCT_KEY)
    cart_keys = _filter_user_product_events(backlog, CART).select(
        key_hash.alias("pair")
    )
    (hot_keys,) = cart_keys.freqItems(["pair"], _HOT_KEY_FRACTION).first()
    return when(key_hash.isin(hot_keys), NUM_SALTS).otherwise(1)


def timed_out_carts(
    messages: DataFrame, timeout_seconds: int, salts: int | Column
) -> DataFrame:
    """Return cart events with no purchase for the same user and product within the timeout."""
    events = decode_timed_events(messages, DETECTOR_FIELDS)
    carts = with_watermark_clock(
        events, only=is_type(CART) & all_non_empty(*_USER_PRODUCT_KEY)
    ).select(
        "shard",
        "msg_offset",
        *_USER_PRODUCT_KEY,
        "clock",
        exact_price().cast("double").alias("price"),
        floor_time("event_ts", timeout_seconds).alias("period"),
        pmod(F.hash("shard", "msg_offset"), lit(salts)).alias("salt"),
    )
    candidate_periods = array("period", plus_seconds("period", -timeout_seconds))
    purchases = (
        with_watermark_clock(_first_and_last_purchases(messages, timeout_seconds))
        .select(*_USER_PRODUCT_KEY, "clock", explode(candidate_periods).alias("period"))
        .withColumn("salt", explode(sequence(lit(0), lit(salts - 1))))
    )
    key_conditions = [
        col(f"cart.{name}") == col(f"bought.{name}")
        for name in (*_USER_PRODUCT_KEY, "period", "salt")
    ]
    deadline = col("cart.clock") + expr(f"INTERVAL {interval(timeout_seconds)}")
    within_timeout = col("bought.clock").between(col("cart.clock"), deadline)
    joined = carts.alias("cart").join(
        purchases.alias("bought"), [*key_conditions, within_timeout], "left"
    )
    unmatched = joined.where(col("bought.clock").isNull()).select("cart.*")
    cart_at = clock_to_event_time("clock").alias("cart_at")
    return unmatched.select("shard", "msg_offset", *_USER_PRODUCT_KEY, cart_at, "price")


def _filter_user_product_events(messages: DataFrame, event_type: str) -> DataFrame:
    """Return the events of one type that have a non-empty user ID and product ID.

    A matching payload must contain either the literal type or a Unicode escape. Prefiltering on
    that means few messages are decoded a second time.
    """
    payload = col("payload").cast("string")
    candidates = messages.where(payload.contains(event_type) | payload.contains("\\u"))
    return decode_timed_events(candidates, DETECTOR_FIELDS).where(
        is_type(event_type) & all_non_empty(*_USER_PRODUCT_KEY)
    )


def _first_and_last_purchases(messages: DataFrame, period_seconds: int) -> DataFrame:
    """Return the first and last purchase per user, product and period within each Arrow batch.

    Any cart that would match a dropped purchase also matches one of these two.
    """
    group_keys = [*_USER_PRODUCT_KEY, "period"]

    def aggregate_min_max(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(group_keys)
            bounds = grouped.aggregate([("event_ts", "min"), ("event_ts", "max")])
            yield from bounds.select(
                [*group_keys, "event_ts_min", "event_ts_max"]
            ).to_batches()

    events = _filter_user_product_events(messages, PURCHASE)
    period = floor_time("event_ts", period_seconds).alias("period")
    purchases = events.select(*_USER_PRODUCT_KEY, period, "event_ts")
    schema = "user_id string, product_id string, period timestamp, first timestamp, last timestamp"
    event_ts = explode(array_distinct(array("first", "last"))).alias("event_ts")
    return purchases.mapInArrow(aggregate_min_max, schema).select(*group_keys, event_ts)


def start_cart_timeouts(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    trigger: Trigger = "1 minute",
    timeout_seconds: int = TIMEOUT_SECONDS,
    salts: int | Column = NUM_SALTS,
) -> StreamingQuery:
    """Append each unmatched cart event once its timeout and the watermark delay have elapsed.

    Events more than ten minutes late are dropped and counted in the query's progress metrics.
    ``timeout_seconds`` and ``salts`` must not change once the checkpoint is created. ``salts`` may
    be a column expression over ``user_id`` and ``product_id``.
    """
    messages = topic.stream(clone_session(spark, _MAX_WATERMARK_SETTINGS))
    timed_out = timed_out_carts(messages, timeout_seconds, salts)
    return append_table(timed_out, output, checkpoint, trigger)


def stream_cart_timeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog's cart events whose user didn't purchase the product within 30 minutes.

    Emits one row per cart message once the topic's latest event is more than 40 minutes after it.
    A purchase in any session counts, and one purchase can match any number of carts.
    """
    salts = compute_salt_counts(recorded.topic_messages(spark, data_dir))
    output = run_on_recording(start_cart_timeouts, spark, data_dir, salts=salts)
    return read_table(spark, output, TIMED_OUT_SCHEMA)
