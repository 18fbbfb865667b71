"""Batch backfills of the streaming outputs from stored history. No events are dropped as late."""

from pyspark.sql import DataFrame, SparkSession

from cartflow.operators.carts import (
    cart_features,
    detect_abandoned,
    score_abandoned,
    with_processed_at,
)
from cartflow.rules import SCORING, ScoringRules
from cartflow.scratch import new_workspace_path
from cartflow.sources import recorded
from cartflow.sources.outputs import replace_csv


def backfill_abandoned(events: DataFrame, output: str) -> DataFrame:
    """Write the detector's CSV export to ``<output>/abandoned_carts``; a rerun overwrites it."""
    return replace_csv(detect_abandoned(events), output, "abandoned_carts")


def backfill_scored(
    events: DataFrame, output: str, rules: ScoringRules = SCORING
) -> DataFrame:
    """Write the scorer's CSV export to ``<output>/scored_carts``; a rerun overwrites it."""
    return replace_csv(
        with_processed_at(score_abandoned(events, rules)), output, "scored_carts"
    )


def cart_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event counts and cart value per window, user and session, abandoned or not.

    Every group with an event gets a row, even if all its counts are 0. The value is not rounded.
    """
    return cart_features(recorded.click_events(spark, data_dir))


def detect_abandoned_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill abandoned carts from the full click history.

    Uses the streaming detector's rules and schema, but includes every window, even the most recent.
    """
    return backfill_abandoned(
        recorded.click_events(spark, data_dir), new_workspace_path(spark, "backfill")
    )


def score_abandoned_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill abandoned carts, with their value and score, from the full click history.

    Uses the streaming scorer's rules, but includes every window. The rows are read back from the
    CSV export and returned without ``processed_at``.
    """
    export = backfill_scored(
        recorded.click_events(spark, data_dir), new_workspace_path(spark, "backfill")
    )
    return export.drop("processed_at")
