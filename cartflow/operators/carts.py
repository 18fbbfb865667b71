"""Abandoned cart detection and scoring for both batch and streaming DataFrames.

A cart is the events of one user and session in one event-time window. It is abandoned if it has a
cart event and no purchase. This takes a single aggregation with partial and final stages, so even
a heavily skewed session shuffles only one row per window and task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, current_timestamp, when

from cartflow.functions.fields import exact_price, float_price, is_type
from cartflow.functions.scoring import propensity_score
from cartflow.functions.times import floor_time, plus_seconds
from cartflow.operators.clock import (
    clock_window,
    clock_to_event_time,
    with_watermark_clock,
)
from cartflow.rules import (
    CART,
    PURCHASE,
    SCORING,
    VIEW,
    WINDOWING,
    ScoringRules,
    Windowing,
)
from cartflow.schemas import ABANDONED_EXPORT, CART_KEY, CART_MEASURES


def with_window_start(events: DataFrame, windowing: Windowing = WINDOWING) -> DataFrame:
    """Add ``window_start``, which forms the cart key together with user and session."""
    return events.withColumn("window_start", floor_time("event_ts", windowing.seconds))


def cart_value(price: Column) -> Column:
    """Sum the prices of cart events.

    Other events add 0, so the sum is null only if every event is a cart event with no valid price.
    """
    return F.sum(when(is_type(CART), price).otherwise(0))


def feature_aggregates(price: Column) -> list[Column]:
    """Return the aggregate expressions for a cart's event counts and total value."""
    counts = [
        count_if(is_type(event_type)).alias(f"{event_type}_count")
        for event_type in (CART, VIEW, PURCHASE)
    ]
    return [*counts, cart_value(price).alias("total_cart_value")]


def cart_features(
    events: DataFrame,
    windowing: Windowing = WINDOWING,
    exact_money: bool = False,
    extra: Sequence[Column] = (),
    only: Column | None = None,
) -> DataFrame:
    """Compute counts, unrounded value and any ``extra`` aggregates per window, user and session.

    Prices are 32-bit floats, or decimals if ``exact_money`` is set. ``only`` filters the events to
    aggregate. A streaming query emits each row once, after its window closes, and keeps the
    watermark clock's ``window`` column for downstream windowed operations.
    """
    measures = [
        *feature_aggregates(exact_price() if exact_money else float_price()),
        *extra,
    ]
    if events.isStreaming:
        window = clock_window(windowing.seconds)
        grouped = with_watermark_clock(events, windowing, only).groupBy(
            window, "user_id", "user_session"
        )
        features = grouped.agg(*measures).withColumn(
            "window_start", clock_to_event_time("window.start")
        )
    else:
        filtered = events if only is None else events.where(only)
        features = (
            with_window_start(filtered, windowing).groupBy(*CART_KEY).agg(*measures)
        )
    window_end = plus_seconds("window_start", windowing.seconds).alias("window_end")
    other_cols = [name for name in features.columns if name != "window_start"]
    return features.select("window_start", window_end, *other_cols)


def is_abandoned() -> Column:
    """Check whether a feature row has a cart event and no purchase of any product."""
    return (col("cart_count") > 0) & (col("purchase_count") == 0)


def with_score(features: DataFrame, rules: ScoringRules = SCORING) -> DataFrame:
    """Add ``propensity_score``, computed from the unrounded value, and round the value to cents."""
    rounded_value = F.round("total_cart_value", 2).cast("double")
    return features.withColumns(
        {"propensity_score": propensity_score(rules), "total_cart_value": rounded_value}
    )


def detect_abandoned(events: DataFrame, windowing: Windowing = WINDOWING) -> DataFrame:
    """Return the abandoned carts in the detector's export schema."""
    features = cart_features(events, windowing, only=is_type(CART, PURCHASE))
    return features.where(is_abandoned()).select(*ABANDONED_EXPORT.names)


def score_abandoned(
    events: DataFrame,
    rules: ScoringRules = SCORING,
    windowing: Windowing = WINDOWING,
    exact_money: bool = False,
) -> DataFrame:
    """Return the abandoned carts with their counts, value and score."""
    abandoned = cart_features(events, windowing, exact_money).where(is_abandoned())
    return with_score(abandoned, rules).select(*CART_KEY, *CART_MEASURES)


def with_processed_at(scored: DataFrame, timestamp: Column | None = None) -> DataFrame:
    """Add ``processed_at`` for export, defaulting to the current query or batch timestamp."""
    return scored.withColumn(
        "processed_at", current_timestamp() if timestamp is None else timestamp
    )
