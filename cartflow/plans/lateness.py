"""Topic metrics: throughput, arrival lag and late data dropped by streaming watermarks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    octet_length,
    struct,
    to_date,
    try_divide,
    when,
    year,
)

from cartflow.functions.fields import is_type
from cartflow.functions.measures import count_sum
from cartflow.functions.times import (
    floor_time,
    plus_seconds,
    seconds_between,
    window_end,
)
from cartflow.operators.events import decode_messages, with_event_time
from cartflow.operators.joins import lookup_join
from cartflow.operators.ordered import with_preceding_aggregate
from cartflow.rules import CART, MINUTE, PURCHASE, WINDOWING
from cartflow.schemas import MESSAGE
from cartflow.scratch import checkpointed, stored, new_workspace_path
from cartflow.sources import recorded
from cartflow.sources.outputs import replace_table

WATERMARK_DELAYS_MINUTES = (0, 1, 10, 60, 360, 1440)


def _with_time_and_type(messages: DataFrame) -> DataFrame:
    return with_event_time(decode_messages(messages, ("event_time", "event_type")))


def traffic_by_minute(messages: DataFrame) -> DataFrame:
    """Compute message count, bytes, peak per-second rate and event lag for each arrival minute."""
    lag = seconds_between("event_ts", "appended_at")
    per_second_stats = (
        _with_time_and_type(messages)
        .groupBy(floor_time("appended_at", 1).alias("second"))
        .agg(
            count("*").alias("arrivals"),
            F.sum(octet_length("payload")).alias("bytes"),
            F.max(lag).alias("lag"),
            count_if(lag > WINDOWING.lateness_seconds).alias("delayed"),
        )
    )
    return per_second_stats.groupBy(
        floor_time("second", MINUTE).alias("minute_start")
    ).agg(
        F.sum("arrivals").alias("messages"),
        count_sum("bytes").alias("payload_bytes"),
        F.max("arrivals").alias("peak_per_second"),
        F.max("lag").alias("max_lag_seconds"),
        F.sum("delayed").alias("delayed_messages"),
    )


def audit_daily_runs(messages: DataFrame, output_dir: str) -> DataFrame:
    """Count the late messages dropped by each run of a stream that is triggered once a day.

    Dropped messages are written in full to ``<output_dir>/late_messages/fate=dropped``. Messages
    that arrived behind the watermark while their window was still open go to ``fate=kept``.

    A late message's event time almost always precedes its arrival day, so one decoding pass
    captures those candidates. A day is decoded again only if a future-dated event advanced its
    watermark past the start of that day.
    """
    dated_messages = messages.withColumn("run_day", to_date("appended_at"))
    day_start = col("run_day").cast("timestamp")
    message_struct = struct(*MESSAGE.names, "run_day", "event_type", "event_ts")
    candidate_message = when(col("event_ts") < day_start, message_struct).alias(
        "message"
    )
    decoded = stored(
        _with_time_and_type(dated_messages).select(
            "run_day", "event_ts", candidate_message
        )
    )
    daily_stats = checkpointed(
        decoded.groupBy("run_day").agg(
            count("*").alias("messages"),
            count_if(col("event_ts").isNull()).alias("unreadable"),
            F.max("event_ts").alias("latest"),
        )
    )
    runs = with_preceding_aggregate(
        daily_stats, "clock", F.max, "latest", "run_day", year("run_day")
    ).select(
        "run_day",
        "messages",
        "unreadable",
        plus_seconds("clock", -WINDOWING.lateness_seconds).alias("cutoff"),
    )
    late_candidates = decoded.where(col("message").isNotNull()).select("message.*")
    days_to_rescan = runs.where(col("cutoff") > day_start).select("run_day")
    if not days_to_rescan.isEmpty():
        rescanned = _with_time_and_type(
            lookup_join(dated_messages, days_to_rescan, ["run_day"], "semi")
        )
        extra_candidates = rescanned.where(col("event_ts") >= day_start)
        late_candidates = late_candidates.union(
            extra_candidates.select(*late_candidates.columns)
        )
    status = when(window_end("event_ts") <= col("cutoff"), "dropped").otherwise("kept")
    late_messages = (
        lookup_join(
            late_candidates, runs.select("run_day", "cutoff"), ["run_day"], "inner"
        )
        .where(col("event_ts") < col("cutoff"))
        .select(*MESSAGE.names, "run_day", "event_type", status.alias("fate"))
    )
    is_dropped = col("fate") == "dropped"
    late_counts = (
        replace_table(late_messages, output_dir, "late_messages", ["fate"])
        .groupBy("run_day")
        .agg(
            count_if(is_dropped).alias("dropped"),
            count_if(is_dropped & is_type(CART)).alias("dropped_carts"),
            count_if(is_dropped & is_type(PURCHASE)).alias("dropped_purchases"),
            count_if(~is_dropped).alias("late_but_kept"),
        )
    )
    return runs.join(late_counts, "run_day", "left").fillna(0)


def count_drops_by_watermark_delay(
    messages: DataFrame,
    minutes: Sequence[int] = WATERMARK_DELAYS_MINUTES,
    batch_seconds: int = 5,
) -> DataFrame:
    """Count the events each watermark delay would drop with micro-batches of ``batch_seconds``."""
    arrivals = checkpointed(
        _with_time_and_type(messages)
        .where(col("event_ts").isNotNull())
        .groupBy(
            floor_time("appended_at", batch_seconds).alias("slot"),
            window_end("event_ts").alias("window_end"),
        )
        .agg(
            count("*").alias("events"),
            count_if(is_type(CART)).alias("carts"),
            count_if(is_type(PURCHASE)).alias("purchases"),
            F.max("event_ts").alias("latest"),
        )
    )
    batches = arrivals.groupBy("slot").agg(F.max("latest").alias("latest"))
    max_event_times = with_preceding_aggregate(
        batches, "clock", F.max, "latest", "slot", to_date("slot")
    )

    def build_drop_metrics(delay_minutes: int) -> Column:
        is_dropped = plus_seconds("window_end", delay_minutes * MINUTE) <= col("clock")
        return struct(
            lit(delay_minutes).alias("allowance_minutes"),
            count_sum("events").alias("events"),
            count_sum("events", is_dropped).alias("lost_events"),
            count_sum("carts", is_dropped).alias("lost_carts"),
            count_sum("purchases", is_dropped).alias("lost_purchases"),
            try_divide(count_sum("events", is_dropped), count_sum("events")).alias(
                "lost_share"
            ),
        )

    return (
        lookup_join(
            arrivals, max_event_times.select("slot", "clock"), ["slot"], "inner"
        )
        .agg(array(*map(build_drop_metrics, minutes)).alias("outcomes"))
        .select(inline("outcomes"))
    )


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the topic's message rate, volume and arrival lag per minute.

    Returns one row per minute in which the broker received a message, parseable or not. Lag is
    arrival time minus event time. A message is delayed if its lag exceeds the streams' ten-minute
    watermark delay.
    """
    return traffic_by_minute(recorded.topic_messages(spark, data_dir))


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late messages dropped by each daily run, and save them for reprocessing.

    Returns one row per arrival day. ``cutoff`` is the watermark, ten minutes behind the latest event
    time seen on previous days. A message is dropped if its window ends at or before the watermark.
    """
    return audit_daily_runs(
        recorded.topic_messages(spark, data_dir), new_workspace_path(spark, "late")
    )


def watermark_delay_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate data loss on recorded traffic for watermark delays from zero to one day.

    Returns one row per delay. Messages are grouped into five-second micro-batches by arrival time,
    and an event is dropped if earlier batches had already closed its window.
    """
    return count_drops_by_watermark_delay(recorded.topic_messages(spark, data_dir))
