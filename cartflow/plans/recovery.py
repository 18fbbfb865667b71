"""Abandoned cart recovery: conversion to purchase, time to recovery and score calibration."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    floor,
    least,
    lit,
    product,
    try_divide,
    when,
)

from cartflow.functions.fields import is_type, all_non_empty
from cartflow.functions.scoring import segment
from cartflow.functions.times import plus_seconds, seconds_between
from cartflow.operators.carts import cart_features, is_abandoned, with_score
from cartflow.operators.joins import lookup_join
from cartflow.operators.ordered import PRECEDING_ROWS
from cartflow.rules import DAY, HOUR, PURCHASE
from cartflow.schemas import CART_KEY
from cartflow.scratch import stored
from cartflow.sources import recorded

RECOVERY_SECONDS = DAY

# Default observation cutoff: the end of the recorded click history.
HISTORY_END = datetime(2025, 3, 31, tzinfo=UTC)

USER_WINDOW_KEY = ("user_id", "window_start")


def shopping_windows(events: DataFrame) -> DataFrame:
    """Materialize known users' windows that have a cart or purchase, with ``first_purchase_at``."""
    first_purchase = F.min(when(is_type(PURCHASE), col("event_ts"))).alias(
        "first_purchase_at"
    )
    windows = cart_features(
        events.where(all_non_empty("user_id")), extra=[first_purchase]
    )
    return stored(windows.where((col("cart_count") > 0) | (col("purchase_count") > 0)))


def recoveries(windows: DataFrame, within_seconds: int = RECOVERY_SECONDS) -> DataFrame:
    """Return scored abandoned carts with ``next_purchase_at`` and a ``recovered`` flag.

    The next-purchase lookup runs over one row per user and window, which limits skew: even the most
    active user has at most 288 rows per day.
    """
    timeline = windows.groupBy(*USER_WINDOW_KEY).agg(
        F.min("first_purchase_at").alias("bought_at"),
        bool_or(is_abandoned()).alias("abandons"),
    )
    lookahead_window = (
        Window.partitionBy("user_id")
        .orderBy(desc("window_start"))
        .rowsBetween(*PRECEDING_ROWS)
    )
    next_purchases = (
        timeline.withColumn(
            "next_purchase_at", F.min("bought_at").over(lookahead_window)
        )
        .where(col("abandons") & col("next_purchase_at").isNotNull())
        .select(*USER_WINDOW_KEY, "next_purchase_at")
    )
    carts = with_score(windows.where(is_abandoned())).drop("first_purchase_at")
    is_recovered = col("next_purchase_at") < plus_seconds("window_end", within_seconds)
    return lookup_join(carts, next_purchases, USER_WINDOW_KEY).withColumn(
        "recovered", is_recovered.eqNullSafe(True)
    )


def link_to_purchases(events: DataFrame) -> DataFrame:
    """Join each abandoned cart to its user's next purchase, and flag same-session purchases."""
    windows = shopping_windows(events)
    # A next purchase is always the first in its window, so only first purchases can match.
    purchases = windows.where(
        all_non_empty("user_session") & (col("purchase_count") > 0)
    ).select(
        "user_id",
        "user_session",
        col("first_purchase_at").alias("next_purchase_at"),
        lit(True).alias("same_session"),
    )
    join_keys = ("user_id", "user_session", "next_purchase_at")
    joined = lookup_join(recoveries(windows), purchases, join_keys, costly=True)
    output_cols = (
        *CART_KEY,
        "propensity_score",
        "next_purchase_at",
        "recovered",
        "same_session",
    )
    return joined.fillna({"same_session": False}).select(*output_cols)


def calibration(carts: DataFrame) -> DataFrame:
    """Compute recovery rate per score, precision and recall at each threshold, and overall AUC."""
    score_counts = carts.groupBy("propensity_score").agg(
        count("*").alias("carts"), count_if("recovered").alias("recovered_carts")
    )
    # Unpartitioned windows are safe here: there is one row per score, and fewer than 100 scores.
    cumulative_window = Window.orderBy(desc("propensity_score"))
    global_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    positives = col("recovered_carts").cast("double")
    negatives = col("carts") - positives
    true_positives = col("won_so_far")
    total_positives = F.sum(positives).over(global_window)
    concordant_pairs = F.sum(negatives * (true_positives - positives / 2)).over(
        global_window
    )
    return score_counts.withColumn(
        "won_so_far", F.sum(positives).over(cumulative_window)
    ).select(
        *score_counts.columns,
        (positives / col("carts")).alias("recovery_rate"),
        (true_positives / F.sum("carts").over(cumulative_window)).alias(
            "precision_at_score"
        ),
        try_divide(true_positives, total_positives).alias("recall_at_score"),
        try_divide(
            concordant_pairs, total_positives * F.sum(negatives).over(global_window)
        ).alias("auc"),
    )


def survival_curves(carts: DataFrame, observed_until: datetime) -> DataFrame:
    """Compute each segment's Kaplan-Meier share of open carts after each hour with a conversion."""
    cutoff = lit(observed_until)
    duration_seconds = seconds_between("window_end", least("next_purchase_at", cutoff))
    durations = (
        carts.where(col("window_end") < cutoff)
        .groupBy(
            segment().alias("segment"),
            floor(duration_seconds / HOUR).alias("hours_after"),
        )
        .agg(
            count("*").alias("leaving"),
            count_if(col("next_purchase_at") < cutoff).alias("conversions"),
        )
    )
    # Each window partition has one row per elapsed hour, regardless of the number of carts.
    segment_window = Window.partitionBy("segment")
    at_risk = F.sum("leaving").over(segment_window.orderBy(desc("hours_after")))
    survival_factor = 1 - col("conversions") / col("at_risk")
    return (
        durations.select(
            "segment", "hours_after", at_risk.alias("at_risk"), "conversions"
        )
        .where(col("conversions") > 0)
        .withColumn(
            "still_open",
            product(survival_factor).over(segment_window.orderBy("hours_after")),
        )
    )


def cart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each abandoned cart to its user's next purchase, and flag recoveries within a day.

    One row per abandoned cart of a known user. Any purchase at or after the window end counts,
    regardless of product or session.
    """
    return link_to_purchases(recorded.click_events(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well the rule-based score predicts cart recovery.

    One row per score. The ``auc`` is computed across all scores: 0.5 is no better than chance.
    """
    return calibration(
        recoveries(shopping_windows(recorded.click_events(spark, data_dir)))
    )


def recovery_time_curve(
    spark: SparkSession, data_dir: str, observed_until: datetime = HISTORY_END
) -> DataFrame:
    """Estimate time to purchase for each segment's carts, accounting for right-censoring.

    One row per segment and elapsed whole hour with a conversion. A cart with no purchase before
    ``observed_until`` is censored: it counts as open only for the time it was observed.
    """
    carts = recoveries(shopping_windows(recorded.click_events(spark, data_dir)))
    return survival_curves(carts, observed_until)
