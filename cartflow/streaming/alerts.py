"""Streaming alerts for abandoned VIP carts, throttled by a per-user cooldown.

One query selects each user's highest-value cart per closed window, and a second decides which of
those raise an alert. Spark doesn't support arbitrary stateful processing after an aggregation in
the same query.
"""

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, struct, to_json, unix_seconds, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cartflow.functions.fields import all_non_empty
from cartflow.functions.scoring import is_vip
from cartflow.operators.clock import clock_to_event_time
from cartflow.rules import HOUR
from cartflow.scratch import new_workspace_path
from cartflow.sources import recorded
from cartflow.sources.lines import UNLIMITED_FILE_AGE
from cartflow.sources.outputs import read_table
from cartflow.sources.topic import Topic
from cartflow.streaming.runner import AVAILABLE_NOW, Trigger, append_table, wait_for
from cartflow.streaming.scorer import SCORER_TRIGGER, scored_windows

_CANDIDATES_SCHEMA = (
    "user_id string, window_start timestamp, user_session string, total_cart_value double, "
    "propensity_score int"
)
ALERTS_SCHEMA = f"{_CANDIDATES_SCHEMA}, alert_no int"


def best_vip_per_window(scored_df: DataFrame) -> DataFrame:
    """Return each user's highest-value VIP cart per window, the only one eligible for an alert.

    This limits the throttle's input to one candidate per user and window, even for shared accounts.
    """
    # Use a single predicate that depends on the scores: a separate user filter would be pushed down
    # below the watermark, so anonymous events would no longer advance it.
    candidates = scored_df.where(when(is_vip(), all_non_empty("user_id")))
    output_cols = ("user_session", "total_cart_value", "propensity_score")
    top_cart = F.min(
        struct((-col("total_cart_value")).alias("shortfall"), *output_cols)
    )
    return (
        candidates.groupBy("window", "user_id")
        .agg(*[top_cart[name].alias(name) for name in output_cols])
        .select(
            "user_id",
            clock_to_event_time("window.start").alias("window_start"),
            *output_cols,
        )
    )


def throttle_alerts(candidates: DataFrame, pause_seconds: int) -> DataFrame:
    """Emit numbered alerts for candidates at least ``pause_seconds`` after the user's last alert.

    Windows close in order, so a decision never has to be revised. Each user has at most one
    candidate per window closed by the batch, or 288 per day of backlog.
    """

    def throttle_user(
        key: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        last_start, alert_count = state.getOption or (None, 0)
        alert_rows = []
        for start, cart in sorted(
            row for pdf in pdfs for row in zip(pdf.start, pdf.cart)
        ):
            if last_start is None or start - last_start >= pause_seconds:
                last_start, alert_count = start, alert_count + 1
                alert_rows.append((cart, alert_count))
        state.update((last_start, alert_count))
        if alert_rows:
            yield pd.DataFrame(alert_rows, columns=["cart", "alert_no"])

    # Passing a group to Python has per-column overhead, so serialize each cart as one JSON string.
    serialized_df = candidates.select(
        "user_id",
        unix_seconds("window_start").alias("start"),
        to_json(struct("*")).alias("cart"),
    )
    alerts = serialized_df.groupBy("user_id").applyInPandasWithState(
        throttle_user,
        outputStructType="cart string, alert_no int",
        stateStructType="start bigint, alert_no int",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    return alerts.withColumn("cart", from_json("cart", _CANDIDATES_SCHEMA)).select(
        "cart.*", "alert_no"
    )


def start_vip_alerts(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    trigger: Trigger = SCORER_TRIGGER,
    pause_seconds: int = HOUR,
) -> list[StreamingQuery]:
    """Append each alert exactly once to ``<output>/alerts``, staging in ``<output>/candidates``."""
    candidates = best_vip_per_window(scored_windows(spark, topic))
    candidates_query = append_table(
        candidates, f"{output}/candidates", f"{checkpoint}/candidates", trigger
    )
    if trigger == AVAILABLE_NOW:
        wait_for(candidates_query)
    reader = spark.readStream.schema(_CANDIDATES_SCHEMA).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    alerts = throttle_alerts(reader.parquet(f"{output}/candidates"), pause_seconds)
    return [
        candidates_query,
        append_table(alerts, f"{output}/alerts", f"{checkpoint}/alerts", trigger),
    ]


def stream_vip_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise alerts for VIP carts in the backlog, at most one per user per hour.

    Returns one row per alert, numbered per user. The highest-value cart in a window triggers the
    alert, and carts suppressed during a cooldown don't extend it.
    """
    workspace = new_workspace_path(spark, "vip-alerts")
    topic = recorded.topic(spark, data_dir)
    wait_for(
        *start_vip_alerts(
            spark, topic, workspace, f"{workspace}/checkpoint", AVAILABLE_NOW
        )
    )
    return read_table(spark, f"{workspace}/alerts", ALERTS_SCHEMA)
