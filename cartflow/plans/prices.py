"""Product price history derived from click events, with shopper activity at each price."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    lit,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from cartflow.functions.fields import exact_price, is_type, all_non_empty
from cartflow.operators.carts import with_window_start
from cartflow.operators.events import with_column_computed_once
from cartflow.operators.joins import lookup_join
from cartflow.operators.ordered import with_preceding_aggregate
from cartflow.rules import CART, HOUR, PURCHASE, VIEW
from cartflow.schemas import CART_KEY
from cartflow.scratch import stored
from cartflow.sources import recorded

_COUNT_COLUMNS = ("views", "carts", "purchases", "abandoned_events")
_PRODUCT_KEY = ["product_id"]


def price_periods(events: DataFrame) -> DataFrame:
    """Return one row per product and period during which its minimum price was unchanged.

    Each product's timestamps are sorted in hourly buckets to avoid skew from popular products.
    """
    price_points = stored(_aggregate_by_timestamp(events))
    hour_bucket = floor(unix_seconds("event_ts") / HOUR)
    observations = price_points.withColumn("seen", struct("event_ts", "price"))
    with_prev_price = with_preceding_aggregate(
        observations, "last", F.max, "seen", "event_ts", hour_bucket, _PRODUCT_KEY
    )
    change_ts = when(~col("price").eqNullSafe(col("last.price")), col("event_ts"))
    with_change_ts = stored(
        with_prev_price.select(*price_points.columns, change_ts.alias("change"))
    )
    with_prev_change = with_preceding_aggregate(
        with_change_ts,
        "earlier",
        F.max,
        "change",
        "event_ts",
        hour_bucket,
        _PRODUCT_KEY,
    )
    period_start = coalesce("change", "earlier").alias("event_ts")
    periods = with_prev_change.groupBy("product_id", period_start, "price")
    periods = stored(periods.agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS]))
    time_desc = -unix_micros("event_ts")
    return with_preceding_aggregate(
        periods, "valid_to", F.min, "event_ts", time_desc, -hour_bucket, _PRODUCT_KEY
    ).select(
        "product_id",
        col("event_ts").alias("valid_from"),
        "valid_to",
        col("price").cast("double"),
        *_COUNT_COLUMNS,
    )


def _aggregate_by_timestamp(events: DataFrame) -> DataFrame:
    """Compute the minimum price and event counts for each product and timestamp."""
    windowed_events = with_window_start(events)
    purchases = windowed_events.where(is_type(PURCHASE)).select(
        *CART_KEY, lit(True).alias("bought")
    )
    product_events = windowed_events.where(all_non_empty("product_id"))
    priced_events = with_column_computed_once(
        product_events, "price", exact_price()
    ).where(col("price") > 0)
    priced_events = priced_events.select(
        *CART_KEY, "product_id", "event_ts", "event_type", "price"
    )
    cart_events = lookup_join(
        priced_events.where(is_type(CART)), purchases.distinct(), CART_KEY
    )
    other_events = priced_events.where(~col("event_type").eqNullSafe(CART))
    conditions = [
        *map(is_type, (VIEW, CART, PURCHASE)),
        is_type(CART) & col("bought").isNull(),
    ]
    counts = [
        count_if(condition).alias(name)
        for condition, name in zip(conditions, _COUNT_COLUMNS, strict=True)
    ]
    combined_events = cart_events.unionByName(other_events, allowMissingColumns=True)
    return combined_events.groupBy("product_id", "event_ts").agg(
        F.min("price").alias("price"), *counts
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 price history with view, cart and purchase counts for each period.

    Returns one row per product and period. Each period ends where the next begins, and the latest
    has a null ``valid_to``. Events without a positive price are excluded.
    """
    return price_periods(recorded.click_events(spark, data_dir))
