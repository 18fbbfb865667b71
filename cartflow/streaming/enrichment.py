"""Streaming enrichment of scored carts with purchase history and predicted purchase probability."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from cartflow.functions.fields import empty_as_null, exact_price, is_type, all_non_empty
from cartflow.functions.measures import money_sum
from cartflow.models.score_weights import ScoreWeights
from cartflow.operators.joins import lookup_join
from cartflow.plans.recovery import HISTORY_END
from cartflow.rules import PURCHASE
from cartflow.schemas import CART_KEY
from cartflow.scratch import stored, new_workspace_path
from cartflow.sources import recorded
from cartflow.sources.clustered import ClusteredTable
from cartflow.sources.outputs import append_batch, read_table
from cartflow.sources.topic import Topic
from cartflow.streaming.runner import (
    Trigger,
    append_table,
    for_each_batch,
    run_on_recording,
    staged,
)
from cartflow.streaming.scorer import SCORER_TRIGGER, scored_windows

ENRICHED_SCHEMA = (
    "window_start timestamp, user_id string, user_session string, total_cart_value double, "
    "propensity_score int, past_purchases bigint, past_spend double, last_purchase_at timestamp, "
    "shopper_kind string"
)
PREDICTIONS_SCHEMA = (
    "window_start timestamp, user_id string, user_session string, propensity_score int, "
    "probability double"
)


def purchase_history(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Aggregate purchases before ``cutoff``, with one row per user seen before that time."""
    is_purchase = is_type(PURCHASE)
    return (
        events.where(all_non_empty("user_id") & (col("event_ts") < cutoff))
        .groupBy("user_id")
        .agg(
            count_if(is_purchase).alias("past_purchases"),
            money_sum(exact_price(), is_purchase).alias("past_spend"),
            F.max(when(is_purchase, col("event_ts"))).alias("last_purchase_at"),
        )
    )


def with_history(carts: DataFrame, history: ClusteredTable) -> DataFrame:
    """Add each user's history and ``shopper_kind`` to a batch of carts."""
    shopper_kind = (
        when(empty_as_null("user_id").isNull(), "anonymous")
        .when(col("past_purchases") > 0, "buyer")
        .when(col("past_purchases") == 0, "browser")
        .otherwise("new")
    )
    enriched_df = lookup_join(carts, history.rows_for(carts), ["user_id"]).withColumn(
        "shopper_kind", shopper_kind
    )
    return enriched_df.fillna({"past_purchases": 0, "past_spend": 0.0})


def start_history_enrichment(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    history: DataFrame,
    trigger: Trigger = SCORER_TRIGGER,
) -> StreamingQuery:
    """Append each scored cart exactly once, joined by user to a saved :func:`purchase_history`.

    The history is clustered by user at startup, so each batch reads only the data for its users.
    """
    history_table = ClusteredTable.save(history, "user_id")

    def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
        carts, row_count = staged(batch_df, count("*"), checkpoint)
        if row_count:
            append_batch(with_history(carts, history_table), output, batch_id)

    carts = scored_windows(spark, topic).select(
        *CART_KEY, "total_cart_value", "propensity_score"
    )
    return for_each_batch(carts, enrich_batch, checkpoint, trigger)


def start_model_scorer(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    model: str,
    trigger: Trigger = SCORER_TRIGGER,
) -> StreamingQuery:
    """Append each scored cart exactly once, with a probability from the weights at ``model``."""
    probability = ScoreWeights.load(spark, model).probability().alias("probability")
    carts = scored_windows(spark, topic).select(
        *CART_KEY, "propensity_score", probability
    )
    return append_table(carts, output, checkpoint, trigger)


def stream_history_enrichment(
    spark: SparkSession, data_dir: str, history_end: datetime = HISTORY_END
) -> DataFrame:
    """Enrich the backlog's scored carts to distinguish returning buyers from first-time visitors.

    Returns one row per scored cart, with the count, exact total and latest timestamp of the user's
    past purchases. Users are classified as ``buyer``, ``browser``, ``new`` or ``anonymous``.
    """
    history = stored(
        purchase_history(recorded.click_events(spark, data_dir), history_end)
    )
    output = run_on_recording(
        start_history_enrichment, spark, data_dir, history=history
    )
    return read_table(spark, output, ENRICHED_SCHEMA)


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on click history, then predict a purchase probability for each cart in the backlog.

    Returns one row per scored cart. The stream loads the saved feature weights and runs inference
    only; it doesn't train on the messages.
    """
    model_path = f"{new_workspace_path(spark, 'model')}/weights.json"
    ScoreWeights.from_history(recorded.click_events(spark, data_dir)).save(
        spark, model_path
    )
    output = run_on_recording(start_model_scorer, spark, data_dir, model=model_path)
    return read_table(spark, output, PREDICTIONS_SCHEMA)
