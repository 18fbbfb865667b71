"""Product analytics: abandoned value by category and product, price drops and product pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    inline,
    lit,
    sequence,
    size,
    split,
    struct,
    to_date,
    when,
)

from cartflow.functions.fields import (
    MONEY,
    empty_as_null,
    exact_price,
    is_type,
    all_non_empty,
    fill_unknown,
)
from cartflow.functions.measures import money_sum
from cartflow.functions.times import floor_time, plus_seconds
from cartflow.operators.carts import with_window_start
from cartflow.operators.events import with_column_computed_once
from cartflow.operators.joins import lookup_join
from cartflow.operators.ordered import PRECEDING_ROWS, top_per_group
from cartflow.operators.overlap import find_overlapping_item_pairs
from cartflow.rules import CART, DAY, PURCHASE, WINDOWING
from cartflow.schemas import CART_KEY
from cartflow.scratch import checkpointed, stored
from cartflow.sources import recorded


def cart_additions(events: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
    """Return every cart event with its cart key, exact ``price`` and ``abandoned`` flag."""
    windowed = with_window_start(events.where(is_type(CART, PURCHASE)))
    price = exact_price().alias("price")
    # Cart and purchase events are a small subset of clicks, so materialize them to avoid a rescan.
    materialized = stored(windowed.select(*CART_KEY, "event_type", *columns, price))
    purchases = materialized.where(is_type(PURCHASE)).select(
        *CART_KEY, lit(False).alias("abandoned")
    )
    cart_events = materialized.where(is_type(CART)).drop("event_type")
    return lookup_join(cart_events, purchases.distinct(), CART_KEY).fillna(
        {"abandoned": True}
    )


def _category() -> Column:
    return fill_unknown("category_code").alias("category_code")


def category_tree(events: DataFrame) -> DataFrame:
    """Aggregate cart events and abandoned value for every prefix of the dotted category codes."""
    abandoned = col("abandoned")
    category_totals = (
        cart_additions(events, [_category()])
        .groupBy("category_code")
        .agg(
            count("*").alias("events"),
            count_if(abandoned).alias("left"),
            F.sum(when(abandoned, col("price"))).alias("value"),
        )
        .withColumn("levels", split("category_code", r"\."))
    )
    path = array_join(F.slice("levels", 1, col("depth")), ".")
    return (
        category_totals.withColumn("depth", explode(sequence(lit(0), size("levels"))))
        .groupBy("depth", path.alias("category_path"))
        .agg(
            F.sum("events").alias("cart_events"),
            F.sum("left").alias("abandoned_events"),
            (F.sum("left") / F.sum("events")).alias("abandonment_rate"),
            money_sum("value").alias("abandoned_value"),
        )
    )


def most_abandoned(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each category's top products by abandoned value, compared in exact cents."""
    products = (
        cart_additions(events, [_category(), "product_id"])
        .where(col("abandoned") & all_non_empty("product_id"))
        .groupBy("category_code", "product_id")
        .agg(
            count("*").alias("abandoned_events"),
            count_distinct(empty_as_null("user_id")).alias("users"),
            coalesce(F.sum("price"), lit(0)).alias("value"),
        )
    )
    order_by = [desc("value"), "product_id"]
    return top_per_group(
        products, ["category_code"], order_by, top_n, "product_rank"
    ).select(
        "category_code",
        "product_id",
        "product_rank",
        "abandoned_events",
        "users",
        col("value").cast("double").alias("abandoned_value"),
    )


def price_drops(
    events: DataFrame, percent_off: int = 10, within_days: int = 3
) -> DataFrame:
    """Find the time and price of each abandoned product's first price drop within ``within_days``.

    Prices come from any user's events. To avoid joining carts to every event for a product, first
    locate the drop's window in daily arrays of per-window minimum prices (at most 288 entries),
    then join only to that window's new lows.
    """
    # The highest price, in whole cents, that still counts as a drop.
    price_threshold = (floor(F.min("price") * (100 - percent_off)) / 100).cast(MONEY)
    abandoned_items = stored(
        cart_additions(events, ["product_id"])
        .where(col("abandoned") & all_non_empty("product_id") & (col("price") > 0))
        .groupBy(*CART_KEY, "product_id")
        .agg(
            F.min("price").cast("double").alias("cart_price"),
            price_threshold.alias("limit"),
        )
    )
    thresholds = abandoned_items.groupBy("product_id").agg(
        F.max("limit").alias("limit")
    )
    prices = with_column_computed_once(
        events.select("product_id", "event_ts", "price"), "price", exact_price()
    )
    candidates = lookup_join(
        prices.where(col("price") > 0), thresholds, ["product_id"], "inner"
    )
    new_lows = stored(_new_lows(candidates.where(_is_drop())))
    drop_windows = checkpointed(
        _find_first_drop_windows(abandoned_items, _daily_lows(new_lows), within_days)
    )
    # New lows decrease over time, so the earliest qualifying drop also has the highest price.
    return (
        lookup_join(drop_windows, new_lows, ["product_id", "seen_in"], "inner")
        .where(_is_drop())
        .groupBy(*CART_KEY, "product_id", "cart_price")
        .agg(
            F.min("event_ts").alias("dropped_at"),
            F.max("price").cast("double").alias("new_price"),
        )
    )


def _is_drop(price_col: str = "price") -> Column:
    return col(price_col) <= col("limit")


def _find_first_drop_windows(
    abandoned_items: DataFrame, daily_lows: DataFrame, within_days: int
) -> DataFrame:
    """Return items with a drop within ``within_days``, with its first window as ``seen_in``."""
    first_window = plus_seconds("window_start", WINDOWING.seconds)
    last_window = plus_seconds("window_start", within_days * DAY)
    item_days = abandoned_items.withColumn(
        "day", explode(sequence(to_date(first_window), to_date(last_window)))
    )
    return (
        lookup_join(item_days, daily_lows, ["product_id", "day"], "inner")
        .where(_is_drop("lowest"))
        .select(*abandoned_items.columns, inline("lows"))
        .where(col("seen_in").between(first_window, last_window) & _is_drop())
        .groupBy(*abandoned_items.columns)
        .agg(F.min("seen_in").alias("seen_in"))
    )


def _new_lows(prices: DataFrame) -> DataFrame:
    """Return the timestamps at which a product's price reaches a new minimum within its window."""
    min_prices = prices.groupBy("product_id", "event_ts").agg(
        F.min("price").alias("price")
    )
    window_spec = Window.partitionBy("product_id", "seen_in").orderBy("event_ts")
    return (
        min_prices.withColumn("seen_in", floor_time("event_ts", WINDOWING.seconds))
        .withColumn(
            "to_beat", F.min("price").over(window_spec.rowsBetween(*PRECEDING_ROWS))
        )
        .where(col("to_beat").isNull() | (col("price") < col("to_beat")))
        .drop("to_beat")
    )


def _daily_lows(new_lows: DataFrame) -> DataFrame:
    """Return each product's daily minimum price (``lowest``) and per-window minimums (``lows``)."""
    window_lows = new_lows.groupBy("product_id", "seen_in").agg(
        F.min("price").alias("price")
    )
    return window_lows.groupBy("product_id", to_date("seen_in").alias("day")).agg(
        F.min("price").alias("lowest"),
        collect_list(struct("seen_in", "price")).alias("lows"),
    )


def product_pairs(clicks: DataFrame) -> DataFrame:
    """Return product pairs carted in two or more sessions, with lift and abandoned basket count."""
    is_cart_add = is_type(CART) & all_non_empty("product_id")
    # A session's purchases are deduplicated into a single row with a null item.
    item = when(is_cart_add, col("product_id"))
    session_items = stored(
        clicks.where(all_non_empty("user_session") & (is_cart_add | is_type(PURCHASE)))
        .select(col("user_session").alias("group"), item.alias("item"))
        .distinct()
    )
    baskets = session_items.groupBy("group").agg(
        count("item").alias("size"), (count("item") == count("*")).alias("marked")
    )
    total_baskets = baskets.agg(count_if(col("size") > 0)).scalar()
    basket_items = lookup_join(
        session_items.where(col("item").isNotNull()), baskets, ["group"], "inner"
    )
    lift_denominator = col("groups_a").cast("double") * col("groups_b")
    return find_overlapping_item_pairs(stored(basket_items)).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        col("shared").alias("baskets"),
        col("shared_marked").alias("abandoned_baskets"),
        (col("shared").cast("double") * total_baskets / lift_denominator).alias("lift"),
    )


def category_revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll abandoned cart value up the category tree.

    One row per tree node, with the empty path as the root. Cart events count toward their own
    category and all its ancestors; those without a category are grouped under ``unknown``.
    """
    return category_tree(recorded.click_events(spark, data_dir))


def top_abandoned_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten products by abandoned value in each category.

    One row per category and rank, with counts of abandoned cart events and distinct users.
    """
    return most_abandoned(recorded.click_events(spark, data_dir))


def price_drop_after_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find abandoned products whose price fell by at least 10% within three days, for reminders.

    One row per abandoned cart and qualifying product. The lower price can come from any event by
    any user.
    """
    return price_drops(recorded.click_events(spark, data_dir))


def co_carted_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that are carted together, and how often such carts end without a purchase.

    One row per pair carted in at least two sessions. A ``lift`` above 1 means that the products
    co-occur more often than expected if they were independent.
    """
    return product_pairs(recorded.click_log(spark, data_dir))
