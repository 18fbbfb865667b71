"""Approximate aggregations and sampling, using bounded-size summaries with known error bounds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    count,
    explode,
    expm1,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
    unix_date,
    when,
    xxhash64,
)

from cartflow.functions.fields import ColumnOrName, is_type, all_non_empty, fill_unknown
from cartflow.functions.scoring import segment
from cartflow.operators.ordered import top_per_group
from cartflow.rules import CART, PURCHASE, VIEW
from cartflow.schemas import CART_KEY, CART_MEASURES
from cartflow.scratch import new_workspace_path
from cartflow.sources import recorded
from cartflow.sources.outputs import read_table, replace_partitions

PERCENTILES = (10, 25, 50, 75, 90, 99)
DAILY_SUMMARY = "cart_day date, carts bigint, users binary"

# A theta sketch with 2**14 entries uses 128 KiB. It is exact up to that many users and has a 0.8%
# standard error above that. Unlike HyperLogLog, its estimate doesn't depend on row order.
_SKETCH_BITS = 14
_SKETCHES_PER_MERGE = 1000

# Number of evenly spaced quantiles used to summarize each merge bucket.
_NUM_QUANTILES = 1000

# A frequent-items sketch has an error below 3.5 / size; this keeps it under 10% of the threshold.
_TRACKED_PER_FREQUENT_ITEM = 40

# Oversampling to twice the sample size plus this margin keeps the risk of a shortfall below 1e-40.
_EXTRA_CANDIDATES = 200


def _with_merge_bucket(df: DataFrame) -> DataFrame:
    """Add a ``part`` bucket for partial merges, limiting the number of sketches merged per task."""
    return df.withColumn("part", floor(spark_partition_id() / _SKETCHES_PER_MERGE))


def _build_partial_sketches(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Compute a row count and user sketch for each key and merge bucket."""
    user_sketch = theta_sketch_agg("user_id", _SKETCH_BITS).alias("users")
    grouped = _with_merge_bucket(df).groupBy(*keys, "part")
    return grouped.agg(count("*").alias("rows"), user_sketch)


def _union_user_sketches() -> Column:
    return theta_union_agg("users", _SKETCH_BITS)


def estimate_shoppers_by_category(clicks: DataFrame) -> DataFrame:
    """Estimate distinct users per category and event type; a null category marks the total."""
    shopping_events = clicks.where(
        all_non_empty("user_id") & is_type(VIEW, CART, PURCHASE)
    )
    approx_users = theta_sketch_estimate(_union_user_sketches())
    return (
        _build_partial_sketches(
            shopping_events,
            fill_unknown("category_code").alias("category"),
            "event_type",
        )
        .withColumn("category_code", explode(array("category", lit(None))))
        .groupBy("category_code", "event_type")
        .agg(F.sum("rows").alias("events"), approx_users.alias("approx_users"))
    )


def store_daily_summaries(scored_carts: DataFrame, path: str) -> DataFrame:
    """Write a cart count and user sketch for each input day, and return all stored days."""
    valid_carts = scored_carts.where(
        col("window_start").isNotNull() & all_non_empty("user_id")
    )
    summaries = (
        _build_partial_sketches(valid_carts, to_date("window_start").alias("cart_day"))
        .groupBy("cart_day")
        .agg(F.sum("rows").alias("carts"), _union_user_sketches().alias("users"))
    )
    replace_partitions(summaries, path, ["cart_day"])
    return read_table(scored_carts.sparkSession, path, DAILY_SUMMARY)


def estimate_rolling_users(summaries: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct users from the daily summaries."""
    # The unpartitioned window is safe: it holds only one bounded-size sketch per day.
    day_window = Window.orderBy(unix_date("cart_day"))
    merged_sketch = _union_user_sketches()
    return summaries.select(
        "cart_day",
        "carts",
        theta_sketch_estimate("users").alias("users_day"),
        theta_sketch_estimate(merged_sketch.over(day_window.rangeBetween(-6, 0))).alias(
            "users_7d"
        ),
        theta_sketch_estimate(merged_sketch.over(day_window)).alias("users_to_date"),
    )


def estimate_value_quantiles(
    scored_carts: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate cart value percentiles per segment and for ``all``, within 0.15% rank error.

    Each merge bucket is summarized by evenly spaced approximate quantiles. The quantiles from all
    buckets are then weighted by row count and sorted into one cumulative distribution.
    """
    probabilities_sql = ",".join(
        f"{(i + 1) / _NUM_QUANTILES}D" for i in range(_NUM_QUANTILES)
    )
    probabilities = expr(f"array({probabilities_sql})")
    partial_quantiles = (
        _with_merge_bucket(scored_carts.where(col("total_cart_value").isNotNull()))
        .withColumn("segment", explode(array(segment(), lit("all"))))
        .where(col("segment").isNotNull())
        .groupBy("segment", "part")
        .agg(
            count("*").alias("rows"),
            percentile_approx("total_cart_value", probabilities, accuracy=2000).alias(
                "values"
            ),
        )
        .select("segment", "rows", explode("values").alias("value"))
    )
    segment_window = Window.partitionBy("segment")
    cumulative_weight = F.sum("rows").over(segment_window.orderBy("value"))
    total_weight = F.sum("rows").over(segment_window)
    return (
        partial_quantiles.withColumns(
            {"reached": cumulative_weight, "weight": total_weight}
        )
        .withColumn("percentile", explode(lit(list(percentiles))))
        .where(col("reached") * 100 >= col("weight") * col("percentile"))
        .groupBy(
            "segment", "percentile", expr(f"weight div {_NUM_QUANTILES}").alias("carts")
        )
        .agg(F.min("value").alias("cart_value"))
    )


def find_frequent_products(clicks: DataFrame, inverse_support: int = 200) -> DataFrame:
    """Return the products that account for at least ``1 / inverse_support`` of all cart events.

    A frequent-items sketch yields at most ``2 * inverse_support`` candidates with no false
    negatives. Only those are then counted, so the long tail of products is never shuffled.
    """
    cart_events = clicks.where(is_type(CART) & all_non_empty("product_id")).select(
        "product_id"
    )
    sketch_size = lit(_TRACKED_PER_FREQUENT_ITEM * inverse_support)
    sketch = call_function(
        "approx_top_k_accumulate", col("product_id"), sketch_size
    ).alias("sketch")
    partial_sketches = _with_merge_bucket(cart_events).groupBy("part").agg(sketch)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), sketch_size)
    top_items = call_function(
        "approx_top_k_estimate", merged_sketch, lit(2 * inverse_support)
    )["item"]
    top_items_row = (
        partial_sketches.groupBy(lit(0).alias("all"))
        .agg(top_items.alias("items"))
        .first()
    )
    candidates = top_items_row.items if top_items_row else []
    candidate_id = when(col("product_id").isin(candidates), col("product_id"))
    counts = cart_events.groupBy(candidate_id.alias("product_id")).agg(
        count("*").alias("approx_carts")
    )
    is_frequent = col("approx_carts") * inverse_support >= col("total_carts")
    return counts.withColumn(
        "total_carts", F.sum("approx_carts").over(Window.partitionBy())
    ).where(col("product_id").isNotNull() & is_frequent)


def sample_by_segment(
    scored_carts: DataFrame, sample_size: int = 1000, seed: int = 0
) -> DataFrame:
    """Draw a uniform sample of ``sample_size`` carts from each segment, with sampling weights.

    Each row gets an exponentially distributed sort key from a hash of its content, and the smallest
    keys are selected, so the sample is independent of row order and partitioning. Duplicate rows
    get ascending keys by summing exponential spacings. Only rows with keys below the oversampling
    threshold are exploded and sorted.
    """
    output_cols = ("segment", *CART_KEY, *CART_MEASURES)
    segmented_carts = scored_carts.withColumn("segment", segment()).where(
        col("segment").isNotNull()
    )
    segment_sizes = segmented_carts.groupBy("segment").agg(count("*").alias("carts"))

    def draw_spacing(copy_index: Column) -> Column:
        hash_bits = shiftrightunsigned(
            xxhash64(lit(seed), *output_cols, copy_index.cast("long")), 12
        )
        return -log((hash_bits + 0.5) / 2**52) / (col("copies") - copy_index)

    def is_candidate(sort_key: Column) -> Column:
        expected_rank = -expm1(-sort_key) * col("carts")
        return expected_rank <= 2 * sample_size + _EXTRA_CANDIDATES

    duplicate_window = Window.partitionBy(*output_cols).orderBy("copy")
    candidates = (
        segmented_carts.groupBy(*output_cols)
        .agg(count("*").alias("copies"))
        .join(broadcast(segment_sizes), "segment")
        .where(is_candidate(draw_spacing(lit(0))))
        .withColumn(
            "copy", explode(sequence(lit(0), least("copies", lit(sample_size)) - 1))
        )
        .withColumn("wait", F.sum(draw_spacing(col("copy"))).over(duplicate_window))
        .where(is_candidate(col("wait")))
    )
    sampled_carts = top_per_group(
        candidates, ["segment"], ["wait", *output_cols[1:]], sample_size, "place"
    )
    weight = greatest(col("carts") / sample_size, lit(1.0))
    return sampled_carts.select(*output_cols, weight.alias("sample_weight"))


def approx_shoppers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct users view, add to cart and purchase in each category.

    Returns one row per category and event type, plus a total row per event type. Event counts are
    exact; user counts have a standard error below 1%.
    """
    return estimate_shoppers_by_category(recorded.click_log(spark, data_dir))


def approx_rolling_abandoners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative cart abandoners from stored daily sketches.

    Returns one row per day that has a cart from a known user. Sketches are mergeable, so adding a
    day never requires rescanning historical carts.
    """
    archive = recorded.scored_archive(spark, data_dir)
    return estimate_rolling_users(
        store_daily_summaries(archive, new_workspace_path(spark, "daily-summaries"))
    )


def approx_cart_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cart value percentiles per segment, to set VIP and scoring thresholds.

    Returns one row per segment and percentile. Each value is an observed value from that segment.
    """
    return estimate_value_quantiles(recorded.scored_archive(spark, data_dir))


def approx_most_carted_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products that account for at least 0.5% of all cart events.

    Returns one row per matching product, with its cart event count and the overall total.
    """
    return find_frequent_products(recorded.click_log(spark, data_dir))


def engagement_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 1000 archived carts from each segment for the scatter chart.

    Smaller segments are kept in full. Weighting by ``sample_weight`` restores the true proportions.
    """
    return sample_by_segment(recorded.scored_archive(spark, data_dir))
