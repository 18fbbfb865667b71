"""Classify abandoned items as bought, removed or still open, counting each unit once.

Units form a FIFO queue per user and product. A removal or purchase dequeues the oldest unit, or is
a no-op if the queue is empty, so the n-th successful dequeue matches the n-th unit added. Both
indexes are running totals computed in time buckets, so a skewed key isn't confined to one task.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from cartflow.functions.fields import exact_price, is_type, all_non_empty
from cartflow.functions.measures import money_sum
from cartflow.functions.scoring import segment
from cartflow.functions.times import floor_time
from cartflow.operators.carts import score_abandoned, with_window_start
from cartflow.operators.joins import lookup_join
from cartflow.operators.ordered import SLICE_SECONDS, with_preceding_aggregate
from cartflow.rules import CART, PURCHASE, REMOVAL
from cartflow.schemas import CART_KEY
from cartflow.scratch import stored
from cartflow.sources import recorded

_USER_PRODUCT_KEY = ("user_id", "product_id")
_TYPES_IN_ORDER = (CART, REMOVAL, PURCHASE)

# Bin size for the range join between added units and their purchases or removals.
_UNITS_PER_CHUNK = 64


def item_outcomes(events: DataFrame) -> DataFrame:
    """Aggregate abandoned units, their cart value and the amount paid by segment and outcome."""
    grouped_events = events.where(is_type(*_TYPES_IN_ORDER)).groupBy(
        *_USER_PRODUCT_KEY,
        "event_ts",
        "event_type",
        "user_session",
        exact_price().alias("price")
    )
    unit_ranges = stored(
        _with_unit_ranges(stored(grouped_events.agg(count("*").alias("units"))))
    )
    segments = score_abandoned(events).select(*CART_KEY, segment().alias("segment"))
    cart_adds = lookup_join(
        with_window_start(unit_ranges.where(is_type(CART))), segments, CART_KEY, "inner"
    )
    default_outcome = (
        when(all_non_empty(*_USER_PRODUCT_KEY), "open")
        .otherwise("untraceable")
        .alias("outcome")
    )
    deltas = cart_adds.select("segment", "price", default_outcome, "units").unionByName(
        _compute_outcome_deltas(cart_adds, unit_ranges), allowMissingColumns=True
    )
    totals = deltas.groupBy("segment", "outcome").agg(
        F.sum("units").alias("cart_events"),
        money_sum(col("price") * col("units")).alias("cart_value"),
        money_sum(col("paid") * col("units")).alias("paid_value"),
    )
    return totals.where(col("cart_events") > 0)


def _with_preceding_aggregate(
    df: DataFrame, output_col: str, agg_func: Callable[[str], Column], value: Column
) -> DataFrame:
    """Add a running aggregate over the preceding rows for the same user and product."""
    type_order = array_position(lit(list(_TYPES_IN_ORDER)), col("event_type"))
    sort_key = struct("event_ts", type_order, "user_session", "price")
    time_bucket = floor_time("event_ts", SLICE_SECONDS)
    aggregated = with_preceding_aggregate(
        df.withColumn("own", value),
        output_col,
        agg_func,
        "own",
        sort_key,
        time_bucket,
        _USER_PRODUCT_KEY,
    )
    return aggregated.drop("own").fillna(0, [output_col])


def _with_unit_ranges(event_groups: DataFrame) -> DataFrame:
    """Add the ``[start, end)`` range of unit indexes that each event group enqueues or dequeues.

    The number of dequeues on an empty queue is the running maximum of attempts minus units added.
    """
    add_count = when(is_type(CART), col("units")).otherwise(0)
    dequeue_attempts = col("units") - add_count
    running_totals = stored(
        _with_preceding_aggregate(
            _with_preceding_aggregate(event_groups, "added", F.sum, add_count),
            "tried",
            F.sum,
            dequeue_attempts,
        )
    )
    excess_attempts = col("tried") + dequeue_attempts - col("added") - add_count
    dequeued_count = col("tried") - greatest("in_vain", lit(0))
    start = when(is_type(CART), col("added")).otherwise(dequeued_count)
    end = least(start + col("units"), col("added") + add_count)
    with_failed_attempts = _with_preceding_aggregate(
        running_totals, "in_vain", F.max, excess_attempts
    )
    return with_failed_attempts.select(
        *event_groups.columns, start.alias("start"), end.alias("end")
    )


def _compute_outcome_deltas(cart_adds: DataFrame, unit_ranges: DataFrame) -> DataFrame:
    """Emit two deltas per matched unit range: positive for its outcome, negative for ``open``."""
    dequeues = _split_into_chunks(
        unit_ranges.where(~is_type(CART) & all_non_empty(*_USER_PRODUCT_KEY))
    ).select(
        *_USER_PRODUCT_KEY,
        "chunk",
        struct("event_type", "price", "start", "end").alias("taker")
    )
    matched_units = least("end", "taker.end") - greatest("start", "taker.start")
    is_bought = col("taker.event_type") == PURCHASE

    def build_delta(outcome: Column, unit_delta: Column, paid_price: Column) -> Column:
        return struct(
            outcome.alias("outcome"),
            unit_delta.alias("units"),
            paid_price.alias("paid"),
        )

    outcome = when(is_bought, "bought").otherwise("removed")
    deltas = array(
        build_delta(outcome, matched_units, when(is_bought, col("taker.price"))),
        build_delta(lit("open"), -matched_units, lit(None)),
    )
    matches = (
        _split_into_chunks(cart_adds)
        .join(dequeues, [*_USER_PRODUCT_KEY, "chunk"])
        .where(matched_units > 0)
    )
    return matches.select("segment", "price", inline(deltas))


def _split_into_chunks(unit_ranges: DataFrame) -> DataFrame:
    start, end = col("start"), col("end")
    chunk_starts = sequence(
        start - start % _UNITS_PER_CHUNK, end - 1, lit(_UNITS_PER_CHUNK)
    )
    chunk_end = col("chunk") + _UNITS_PER_CHUNK
    clipped_bounds = {"start": greatest(start, "chunk"), "end": least(end, chunk_end)}
    return (
        unit_ranges.where(end > start)
        .withColumn("chunk", explode(chunk_starts))
        .withColumns(clipped_bounds)
    )


def abandoned_value_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each abandoned item to its purchase or removal to measure recovered value.

    Returns one row per segment and outcome: ``bought``, ``removed``, ``open``, or ``untraceable`` if
    the user or product is missing. A purchase matches at most one unit, and may occur in any session
    and at any later time.
    """
    return item_outcomes(recorded.click_events(spark, data_dir))
