"""Analysis across five-minute windows: session outcomes, net cart contents, funnels and spikes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    sqrt,
    struct,
    to_date,
    try_divide,
    when,
)

from cartflow.functions.fields import exact_price, is_type, all_non_empty
from cartflow.functions.measures import count_sum
from cartflow.functions.times import floor_time
from cartflow.operators.carts import cart_features, is_abandoned
from cartflow.operators.joins import lookup_join
from cartflow.operators.ordered import (
    PRECEDING_ROWS,
    SLICE_SECONDS,
    with_trailing_windows,
)
from cartflow.rules import CART, DAY, HOUR, PURCHASE, REMOVAL, VIEW
from cartflow.scratch import checkpointed
from cartflow.sources import recorded

_SESSION_PRODUCT_KEY = ("user_session", "product_id")


def _time_of(event_type: str) -> Column:
    return when(is_type(event_type), col("event_ts"))


def session_outcomes(events: DataFrame) -> DataFrame:
    """Return the outcome and abandoned window count for each session with a cart event."""
    last_event_times = [
        F.max(_time_of(CART)).alias("last_cart"),
        F.max(_time_of(PURCHASE)).alias("last_purchase"),
    ]
    session_events = events.where(
        is_type(CART, PURCHASE) & all_non_empty("user_session")
    )
    outcome = (
        when(F.max("last_purchase") >= F.max("last_cart"), "bought")
        .when(F.max("last_purchase").isNotNull(), "carted_again")
        .otherwise("abandoned")
    )
    return (
        cart_features(session_events, extra=last_event_times)
        .groupBy("user_id", "user_session")
        .agg(
            F.sum("cart_count").alias("cart_count"),
            F.sum("purchase_count").alias("purchase_count"),
            F.max("last_cart").alias("last_cart_at"),
            outcome.alias("outcome"),
            count_if(is_abandoned()).alias("flagged_windows"),
        )
        .where(col("last_cart_at").isNotNull())
    )


def compute_net_quantities(events: DataFrame) -> DataFrame:
    """Compute the remaining quantity per session and product after adds, removals and purchases.

    A running quantity clamped at 0 ends at the maximum suffix sum of its deltas. This is computed
    within time slices and then across them, so no task processes a key's entire history.
    """
    quantity_events = events.where(
        is_type(CART, REMOVAL, PURCHASE) & all_non_empty(*_SESSION_PRODUCT_KEY)
    )
    # Adds apply first within a timestamp, so the maximum suffix never starts partway through one.
    deltas = quantity_events.groupBy(*_SESSION_PRODUCT_KEY, "event_ts").agg(
        F.sum(when(is_type(CART), 1).otherwise(-1)).alias("change"),
        F.max(_time_of(CART)).alias("cart_at"),
        F.max(when(is_type(CART), exact_price())).alias("price"),
    )
    partial_aggs = deltas.select(
        *_SESSION_PRODUCT_KEY,
        floor_time("event_ts", SLICE_SECONDS).alias("slice"),
        "event_ts",
        "change",
        col("change").alias("best_tail"),
        struct("cart_at", "price").alias("last_cart"),
    )
    items = _merge_partial_aggregates(
        _merge_partial_aggregates(
            partial_aggs, [*_SESSION_PRODUCT_KEY, "slice"], "event_ts"
        ),
        list(_SESSION_PRODUCT_KEY),
        "slice",
    )
    return items.where(col("best_tail") > 0).select(
        *_SESSION_PRODUCT_KEY,
        col("best_tail").alias("quantity"),
        col("last_cart.cart_at").alias("last_cart_at"),
        (col("best_tail") * col("last_cart.price")).cast("double").alias("left_value"),
    )


def _merge_partial_aggregates(
    partial_aggs: DataFrame, key_cols: list[str], order_col: str
) -> DataFrame:
    """Merge consecutive partial aggregates into one row per key."""
    lookahead_window = (
        Window.partitionBy(*key_cols)
        .orderBy(desc(order_col))
        .rowsBetween(*PRECEDING_ROWS)
    )
    suffix_sum = col("best_tail") + coalesce(
        F.sum("change").over(lookahead_window), lit(0)
    )
    return (
        partial_aggs.withColumn("best_tail", suffix_sum)
        .groupBy(*key_cols)
        .agg(
            F.sum("change").alias("change"),
            F.max("best_tail").alias("best_tail"),
            F.max("last_cart").alias("last_cart"),
        )
    )


def daily_funnel(events: DataFrame) -> DataFrame:
    """Count viewed, carted and purchased session-product pairs by date of first view.

    A pair counts as purchased if it has a cart event between its first view and last purchase. The
    first and last cart events are nearly always enough to determine this. The other cart events are
    looked up only when those two fall on opposite sides of the interval.
    """
    funnel_events = events.where(
        is_type(VIEW, CART, PURCHASE) & all_non_empty(*_SESSION_PRODUCT_KEY)
    )
    stage_counts = checkpointed(_count_funnel_stages(funnel_events))
    unresolved_pairs = stage_counts.where(col("unsettled").isNotNull()).select(
        "view_day", "unsettled.*"
    )
    cart_events = funnel_events.where(is_type(CART)).select(
        *_SESSION_PRODUCT_KEY, "event_ts"
    )
    confirmed_purchases = (
        lookup_join(
            cart_events, unresolved_pairs, _SESSION_PRODUCT_KEY, "inner", costly=True
        )
        .where(col("event_ts").between(col("first_view"), col("last_purchase")))
        .select(*_SESSION_PRODUCT_KEY, "view_day", lit(1).alias("purchased"))
        .distinct()
    )
    daily_counts = (
        stage_counts.unionByName(confirmed_purchases, allowMissingColumns=True)
        .groupBy("view_day")
        .agg(
            *[
                count_sum(stage).alias(stage)
                for stage in ("viewed", "carted", "purchased")
            ]
        )
    )
    carted = col("carted")
    return daily_counts.withColumns(
        {
            "cart_rate": carted / col("viewed"),
            "abandonment_rate": try_divide(carted - col("purchased"), carted),
        }
    )


def _count_funnel_stages(events: DataFrame) -> DataFrame:
    """Count pairs per day at each funnel stage, with a separate row for each ``unsettled`` pair."""
    stage_times = events.groupBy(*_SESSION_PRODUCT_KEY).agg(
        F.min(_time_of(VIEW)).alias("first_view"),
        F.min(_time_of(CART)).alias("first_cart"),
        F.max(_time_of(CART)).alias("last_cart"),
        F.max(_time_of(PURCHASE)).alias("last_purchase"),
    )
    start = col("first_view")
    end = col("last_purchase")
    is_converted = col("first_cart").between(start, end) | col("last_cart").between(
        start, end
    )
    is_unresolved = (
        (col("first_cart") < start) & (start <= end) & (end < col("last_cart"))
    )
    return (
        stage_times.where(start.isNotNull())
        .groupBy(
            to_date(start).alias("view_day"),
            when(is_unresolved, struct(*_SESSION_PRODUCT_KEY, start, end)).alias(
                "unsettled"
            ),
        )
        .agg(
            count("*").alias("viewed"),
            count_if(col("last_cart") >= start).alias("carted"),
            count_if(is_converted).alias("purchased"),
        )
    )


def hourly_spikes(
    events: DataFrame, baseline_days: int = 7, threshold: float = 3.0
) -> DataFrame:
    """Compute hourly abandonment z-scores against a trailing baseline rate, and flag spikes."""
    lookback_seconds = baseline_days * DAY
    hourly_counts = (
        cart_features(events.where(is_type(CART, PURCHASE)))
        .where(col("cart_count") > 0)
        .groupBy(floor_time("window_start", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("cart_groups"),
            count_if(is_abandoned()).alias("abandoned_carts"),
        )
    )

    def compute_baseline(window_spec: WindowSpec) -> dict[str, Column]:
        lookback_window = window_spec.rangeBetween(-lookback_seconds, -HOUR)
        rate = F.sum("abandoned_carts").over(lookback_window) / F.sum(
            "cart_groups"
        ).over(lookback_window)
        return {"baseline_rate": rate}

    rate = col("baseline_rate")
    expected = col("cart_groups") * rate
    z_score = try_divide(col("abandoned_carts") - expected, sqrt(expected * (1 - rate)))
    return (
        with_trailing_windows(
            hourly_counts, "hour_start", lookback_seconds, compute_baseline
        )
        .withColumn("z_score", z_score)
        .withColumn("is_spike", coalesce(col("z_score") >= threshold, lit(False)))
    )


def session_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify abandonment at the session level, and show how often converted sessions are flagged.

    One row per user and session with a cart event. The outcome is ``bought`` if there is a purchase
    at or after the last cart event, ``carted_again`` if there are only earlier purchases, and
    ``abandoned`` otherwise.
    """
    return session_outcomes(recorded.click_events(spark, data_dir))


def net_cart_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay adds, removals and purchases to compute each session's final cart contents.

    One row per session and product with units left, valued at the price of its latest cart event.
    """
    return compute_net_quantities(recorded.click_events(spark, data_dir))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily funnel from view to cart to purchase, in that order within a session.

    One row per day. Each session-product pair is attributed to the day of its first view, even if
    later stages occur on another day.
    """
    return daily_funnel(recorded.click_events(spark, data_dir))


def abandonment_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours whose abandonment rate spikes above the past week's, e.g. in a checkout outage.

    One row per hour with a cart. A spike is at least three binomial standard deviations above the
    baseline.
    """
    return hourly_spikes(recorded.click_events(spark, data_dir))
