"""What-if analyses for scoring rules, window lengths and price precision."""

from collections.abc import Mapping, Sequence
from dataclasses import fields
from functools import reduce
from itertools import batched
from math import gcd, lcm

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    struct,
    try_divide,
)

from cartflow.functions.fields import exact_price, is_type
from cartflow.functions.measures import count_sum, money_sum
from cartflow.functions.scoring import (
    is_hot,
    is_vip,
    clamp,
    points,
    propensity_score,
    segment,
)
from cartflow.functions.times import floor_time
from cartflow.operators.carts import cart_features, cart_value, is_abandoned
from cartflow.operators.groups import with_every_group
from cartflow.rules import CART, MINUTE, PURCHASE, SCORING, ScoringRules, Windowing
from cartflow.schemas import CART_KEY
from cartflow.scratch import checkpointed
from cartflow.sources import recorded

WINDOW_MINUTES = (1, 5, 15, 30, 60)

_RULE_SETS_PER_PASS = 50


def compare_rule_sets(events: DataFrame, rule_sets: DataFrame) -> DataFrame:
    """Compute business metrics for the same abandoned carts under each row of ``rule_sets``.

    Carts with identical scoring features are pre-aggregated. Each rule set is then evaluated as a
    column expression over those counts, so events are scanned once for any number of rule sets.
    """
    capped_cart_count = least("cart_count", lit(2)).alias("cart_count")
    feature_counts = checkpointed(
        cart_features(events)
        .where(is_abandoned())
        .groupBy("total_cart_value", "view_count", capped_cart_count)
        .agg(count("*").alias("carts"))
    )
    rule_params = rule_sets.select(
        "rule_id", *[field.name for field in fields(ScoringRules)]
    )
    scored_batches = [
        _score_with_rule_sets(
            feature_counts, {row.rule_id: ScoringRules(*row[1:]) for row in rows}
        )
        for rows in batched(rule_params.toLocalIterator(), _RULE_SETS_PER_PASS)
    ]
    # Keep one row per rule set if there are no carts, and the schema if there are no rule sets.
    placeholders = rule_sets.select("rule_id").unionByName(
        _score_with_rule_sets(feature_counts.limit(0), {0: SCORING}),
        allowMissingColumns=True,
    )
    carts = col("carts")
    return (
        reduce(DataFrame.unionByName, scored_batches, placeholders)
        .groupBy("rule_id")
        .agg(
            count_sum(carts).alias("carts"),
            (F.sum(col("propensity_score") * carts) / F.sum(carts)).alias("mean_score"),
            count_sum(carts, col("capped")).alias("capped_carts"),
            count_sum(carts, col("floored")).alias("floored_carts"),
            count_sum(carts, is_hot()).alias("hot_carts"),
            money_sum(col("total_cart_value") * carts, is_hot()).alias(
                "recoverable_revenue"
            ),
            count_sum(carts, is_vip()).alias("vip_carts"),
        )
    )


def _score_with_rule_sets(
    feature_counts: DataFrame, rule_sets: Mapping[int, ScoringRules]
) -> DataFrame:
    score_structs = [
        struct(
            lit(rule_id).cast("long").alias("rule_id"),
            points(rules).alias("points"),
            lit(rules.score_floor).alias("floor"),
            lit(rules.score_cap).alias("cap"),
        )
        for rule_id, rules in rule_sets.items()
    ]
    raw_score = col("points")
    floor = col("floor")
    cap = col("cap")
    return (
        feature_counts.withColumn("cents", F.round("total_cart_value", 2))
        .select("carts", "cents", inline(array(*score_structs)))
        .select(
            "rule_id",
            "carts",
            col("cents").alias("total_cart_value"),
            clamp(raw_score, floor, cap).alias("propensity_score"),
            (raw_score > cap).alias("capped"),
            ((raw_score <= cap) & (raw_score < floor)).alias("floored"),
        )
    )


def compare_window_lengths(
    events: DataFrame, minutes: Sequence[int] = WINDOW_MINUTES
) -> DataFrame:
    """Compute the count and exact value of abandoned carts for each window length.

    Events are pre-aggregated once, using the GCD of all lengths as the window. The results are
    repartitioned by session and LCM-sized time span, so one task can roll them up for every length.
    """
    base_window = Windowing(seconds=gcd(*minutes) * MINUTE)
    features = cart_features(
        events.where(is_type(CART, PURCHASE)), base_window, exact_money=True
    )
    with_span = features.withColumn(
        "span", floor_time("window_start", lcm(*minutes) * MINUTE)
    )

    def build_window_struct(length: int) -> Column:
        start = floor_time("window_start", length * MINUTE)
        return struct(lit(length).alias("window_minutes"), start.alias("start"))

    sum_cols = ("cart_count", "purchase_count", "total_cart_value")
    window_totals = (
        with_span.repartition("span", "user_id", "user_session")
        .select("*", inline(array(*map(build_window_struct, minutes))))
        .groupBy("span", "user_id", "user_session", "window_minutes", "start")
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
    )
    num_carts = count_if(col("cart_count") > 0)
    num_abandoned = count_if(is_abandoned())
    return (
        with_every_group(window_totals, "window_minutes", minutes)
        .groupBy("window_minutes")
        .agg(
            num_carts.alias("cart_groups"),
            num_abandoned.alias("abandoned_carts"),
            try_divide(num_abandoned, num_carts).alias("abandonment_rate"),
            money_sum(where=is_abandoned()).alias("abandoned_value"),
        )
    )


def find_rounding_mismatches(
    events: DataFrame, rules: ScoringRules = SCORING
) -> DataFrame:
    """Return abandoned carts whose score differs between 32-bit float and exact decimal prices."""
    exact_value = cart_value(exact_price()).alias("exact_value")
    carts = cart_features(events, extra=[exact_value]).where(is_abandoned())
    scores = carts.select(
        *CART_KEY,
        col("exact_value").try_cast("decimal(18,2)").alias("exact_value"),
        propensity_score(rules).alias("float_score"),
        propensity_score(rules, value="exact_value").alias("exact_score"),
    )
    mismatches = scores.where(col("float_score") != col("exact_score"))
    same_segment = segment("float_score").eqNullSafe(segment("exact_score"))
    return mismatches.withColumn("segment_changed", ~same_segment)


def rule_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score historical abandoned carts under every candidate rule set and compare the totals.

    Returns one row per rule set, with its mean score, capped and floored cart counts, hot carts,
    recoverable revenue and VIP carts.
    """
    events = recorded.click_events(spark, data_dir)
    return compare_rule_sets(events, recorded.rule_sets(spark, data_dir))


def window_length_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how abandonment depends on the window length, from one minute to an hour.

    Returns one row per length. Longer windows match more carts to a purchase, but report
    abandonment later.
    """
    return compare_window_lengths(recorded.click_events(spark, data_dir))


def exact_money_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """List carts that cross a value threshold because of 32-bit float rounding errors.

    Returns one row per abandoned cart whose score changes with exact prices, flagging whether its
    segment changes too.
    """
    return find_rounding_mismatches(recorded.click_events(spark, data_dir))
