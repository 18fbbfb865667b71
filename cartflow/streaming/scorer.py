"""The streaming scorer, which values and scores abandoned carts from a topic, and its variants."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    pmod,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cartflow.functions.fields import exact_price, float_price, is_type
from cartflow.functions.measures import revenue_measures
from cartflow.functions.scoring import is_vip
from cartflow.functions.times import MICROS
from cartflow.operators.carts import (
    cart_features,
    feature_aggregates,
    is_abandoned,
    score_abandoned,
    with_processed_at,
    with_score,
)
from cartflow.operators.clock import (
    clock_window,
    clock_to_event_time,
    with_watermark_clock,
)
from cartflow.operators.events import decode_timed_events
from cartflow.rules import (
    CART,
    HOUR,
    MINUTE,
    SCORING,
    VIEW,
    WINDOWING,
    ScoringRules,
    Windowing,
)
from cartflow.schemas import (
    CART_KEY,
    CART_MEASURES,
    DETECTOR_FIELDS,
    FEATURES,
    SCORED_EXPORT,
)
from cartflow.scratch import new_workspace_path
from cartflow.sources import recorded
from cartflow.sources.outputs import read_csv, read_table
from cartflow.sources.state import read_state
from cartflow.sources.topic import Topic
from cartflow.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    append_csv,
    append_table,
    run_on_recording,
    wait_for,
)

SCORER_TRIGGER = "5 seconds"

# Name of the observed metric whose ``rows`` field counts the rows exported per micro-batch.
EXPORTED_METRIC = "exported"

ROLLING_REVENUE_SCHEMA = (
    "period_start timestamp, period_end timestamp, abandoned_carts bigint, "
    "revenue_at_risk double, recoverable_revenue double, vip_carts bigint"
)


def scored_windows(
    spark: SparkSession, topic: Topic, rules: ScoringRules = SCORING
) -> DataFrame:
    """Return the stream of scored carts, keeping ``window`` for chained window aggregations."""
    features = cart_features(decode_timed_events(topic.stream(spark)))
    return with_score(features.where(is_abandoned()), rules)


def scorer_output(
    spark: SparkSession,
    topic: Topic,
    rules: ScoringRules = SCORING,
    windowing: Windowing = WINDOWING,
) -> DataFrame:
    """Build the streaming DataFrame that the scorer exports."""
    scored = score_abandoned(decode_timed_events(topic.stream(spark)), rules, windowing)
    return with_processed_at(scored).observe(EXPORTED_METRIC, count("*").alias("rows"))


def start_scorer(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    trigger: Trigger = SCORER_TRIGGER,
    rules: ScoringRules = SCORING,
    windowing: Windowing = WINDOWING,
) -> StreamingQuery:
    """Append scored carts to a CSV directory, resuming from the checkpoint."""
    return append_csv(
        scorer_output(spark, topic, rules, windowing), output, checkpoint, trigger
    )


def pending_carts(
    spark: SparkSession, checkpoint: str, rules: ScoringRules = SCORING
) -> DataFrame:
    """Return the carts that the scorer would export if all its open windows closed now.

    The watermark doesn't advance on an idle topic, so its last carts are not exported. This reads
    them from the state of the last completed batch without modifying the checkpoint.
    """
    state = read_state(spark, checkpoint)
    # The state store preserves the order of the running aggregates, but not their names.
    value_schema = StructType(
        [field for field in FEATURES if field.name not in CART_KEY]
    )
    features = state.withColumn("value", col("value").cast(value_schema)).select(
        clock_to_event_time("key.window.start").alias("window_start"),
        "key.*",
        "value.*",
    )
    return with_score(features.where(is_abandoned()), rules).select(
        *CART_KEY, *CART_MEASURES
    )


def score_distinct_events(
    events: DataFrame, rules: ScoringRules = SCORING
) -> DataFrame:
    """Score abandoned carts after deduplicating events, ignoring formatting differences.

    Uses a windowed aggregation rather than ``dropDuplicates``. This collapses bursts of retries
    before the shuffle and keeps an event in state exactly as long as its window is open.

    Only cart and view events need a deduplication key; for other types, only presence matters.
    """
    deduplicated = (
        with_watermark_clock(events)
        .groupBy(
            clock_window(WINDOWING.seconds),
            "user_id",
            "user_session",
            "event_type",
            when(is_type(CART, VIEW), _encode_dedup_key()).alias("details"),
        )
        .agg(F.min(when(is_type(CART), float_price())).alias("float_price"))
    )
    features = deduplicated.groupBy("window", "user_id", "user_session").agg(
        *feature_aggregates(col("float_price"))
    )
    return with_score(features.where(is_abandoned()), rules).select(
        clock_to_event_time("window.start").alias("window_start"),
        "user_id",
        "user_session",
        *CART_MEASURES,
    )


def _encode_dedup_key() -> Column:
    """Encode the offset into the window, exact price and product ID as one string.

    This is more compact than three columns. Only the product ID can contain a space, and it comes
    last, so the keys of distinct events never collide.
    """
    offset_seconds = (
        pmod(unix_micros("event_ts"), lit(WINDOWING.seconds * MICROS)) / MICROS
    )
    price = coalesce(exact_price().cast("string"), lit(""))
    return concat_ws(" ", offset_seconds.cast("string"), price, "product_id")


def start_deduplicating_scorer(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    trigger: Trigger = SCORER_TRIGGER,
) -> StreamingQuery:
    """Start a scorer that deduplicates producer retries."""
    scored = score_distinct_events(
        decode_timed_events(topic.stream(spark), DETECTOR_FIELDS)
    )
    return append_csv(with_processed_at(scored), output, checkpoint, trigger)


def start_rolling_revenue(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    trigger: Trigger = SCORER_TRIGGER,
    period_seconds: int = HOUR,
    step_seconds: int = 15 * MINUTE,
) -> StreamingQuery:
    """Append the totals of each sliding window once it closes.

    ``period_seconds`` and ``step_seconds`` must be multiples of the cart window duration.
    """
    if period_seconds % WINDOWING.seconds or step_seconds % WINDOWING.seconds:
        raise ValueError(
            "periods and their steps must be whole numbers of cart windows"
        )
    sliding_window = clock_window(period_seconds, step_seconds, of="window")
    totals = (
        scored_windows(spark, topic)
        .groupBy(sliding_window)
        .agg(
            count("*").alias("abandoned_carts"),
            *revenue_measures(),
            count_if(is_vip()).alias("vip_carts"),
        )
    )
    bounds = [
        clock_to_event_time(f"window.{bound}").alias(f"period_{bound}")
        for bound in ("start", "end")
    ]
    return append_table(
        totals.select(*bounds, "*").drop("window"), output, checkpoint, trigger
    )


def score_abandoned_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scorer over the topic's backlog and return the carts of all closed windows.

    Returns one row per abandoned cart, with its event counts, value rounded to cents, score and
    processing time.
    """
    return read_csv(
        spark, run_on_recording(start_scorer, spark, data_dir), SCORED_EXPORT
    )


def carts_in_open_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unpurchased carts still in the scorer's state after it processes the backlog.

    Together with the scorer's export, they cover all abandoned carts in the topic. Their values
    are provisional, because more events may still arrive.
    """
    work_dir = new_workspace_path(spark, "open-windows")
    topic = recorded.topic(spark, data_dir)
    checkpoint = f"{work_dir}/checkpoint"
    wait_for(
        start_scorer(spark, topic, f"{work_dir}/export", checkpoint, AVAILABLE_NOW)
    )
    return pending_carts(spark, checkpoint)


def stream_dedup_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic's backlog after deduplicating retried messages.

    Messages are duplicates if they match on timestamp, type, product, user, session and price to
    the cent. Returns the same carts as the regular scorer; only counts, values and scores can differ.
    """
    export_dir = run_on_recording(start_deduplicating_scorer, spark, data_dir)
    return read_csv(spark, export_dir, SCORED_EXPORT).drop("processed_at")


def stream_rolling_revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue at risk over the backlog in one-hour windows that slide every 15 minutes.

    Returns one row per closed window that contains a cart. Windows overlap, so each cart counts in
    four of them.
    """
    output = run_on_recording(start_rolling_revenue, spark, data_dir)
    return read_table(spark, output, ROLLING_REVENUE_SCHEMA)
