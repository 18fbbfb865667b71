"""Time series analytics for scored carts: period totals, trends, cohorts and output delay."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    explode,
    expr,
    greatest,
    inline,
    lit,
    map_from_entries,
    sequence,
    struct,
    to_date,
    unix_micros,
    when,
    year,
)

from cartflow.functions.fields import empty_as_null, all_non_empty
from cartflow.functions.measures import (
    round_amount,
    money_sum,
    revenue_measures,
    vip_measures,
)
from cartflow.functions.times import MICROS, floor_time, monday, plus_seconds
from cartflow.operators.groups import with_every_group
from cartflow.operators.joins import lookup_join
from cartflow.operators.ordered import (
    log_scale_block,
    with_preceding_aggregate,
    with_trailing_windows,
)
from cartflow.rules import DAY, HOUR, WINDOWING
from cartflow.scratch import checkpointed
from cartflow.sources import recorded

WEEK = 7 * DAY


def totals_by_period(scored_carts: DataFrame) -> DataFrame:
    """Aggregate report metrics by day, by week and overall, with exact distinct user counts."""
    starts = {
        "day": to_date("window_start"),
        "week": monday("window_start"),
        "all": lit(None),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.cast("date").alias("period_start"))
        for grain, start in starts.items()
    ]
    carts_by_period = scored_carts.select(
        inline(array(*periods)),
        lit(True).alias("is_cart"),
        empty_as_null("user_id").alias("user_id"),
        "total_cart_value",
        "propensity_score",
    ).where(col("period_start").isNotNull() | (col("grain") == "all"))
    return (
        with_every_group(carts_by_period, "grain", ["all"])
        .groupBy("grain", "period_start")
        .agg(
            count("is_cart").alias("abandoned_carts"),
            count_distinct("user_id").alias("users"),
            *revenue_measures(),
            *vip_measures(),
        )
    )


def hourly_revenue(scored_carts: DataFrame) -> DataFrame:
    """Aggregate ``carts`` and ``revenue_at_risk`` by ``hour_start``, omitting empty hours."""
    valid_carts = scored_carts.where(col("window_start").isNotNull())
    return valid_carts.groupBy(
        floor_time("window_start", HOUR).alias("hour_start")
    ).agg(count("*").alias("carts"), money_sum().alias("revenue_at_risk"))


def revenue_trend(scored_carts: DataFrame) -> DataFrame:
    """Return hourly revenue at risk with its rolling 24h sum, prior-week value and running total.

    Missing hours are zero-filled on days that have at least one cart.
    """
    revenue_col = "revenue_at_risk"
    hour_entry = struct("hour_start", struct("carts", revenue_col))
    days = (
        hourly_revenue(scored_carts)
        .groupBy(floor_time("hour_start", DAY).alias("day"))
        .agg(map_from_entries(collect_list(hour_entry)).alias("hours"))
    )
    hour_spine = sequence(
        "day", plus_seconds("day", DAY - HOUR), expr("INTERVAL 1 HOUR")
    )
    hours = checkpointed(
        days.withColumn("hour_start", explode(hour_spine))
        .select("hour_start", col("hours")[col("hour_start")].alias("figures"))
        .select("hour_start", "figures.*")
        .fillna(0)
    )
    cumulative = with_preceding_aggregate(
        hours, "before", F.sum, revenue_col, "hour_start", year("hour_start")
    )
    trend = with_trailing_windows(
        cumulative,
        "hour_start",
        WEEK,
        lambda w: {
            "trailing_24h": round_amount(
                F.sum(revenue_col).over(w.rangeBetween(HOUR - DAY, 0))
            ),
            "week_earlier": F.max(revenue_col).over(w.rangeBetween(-WEEK, -WEEK)),
        },
    )
    running_total = round_amount(coalesce("before", lit(0.0)) + col(revenue_col))
    return trend.withColumn("running_total", running_total).drop("before")


def weekly_cohorts(scored_carts: DataFrame) -> DataFrame:
    """Group users into cohorts by first abandonment week and count repeat abandoners per week."""
    user_weeks = (
        scored_carts.where(col("window_start").isNotNull() & all_non_empty("user_id"))
        .groupBy("user_id", monday("window_start").alias("week"))
        .agg(F.sum("total_cart_value").alias("value"))
    )
    # Both windows have one row per week in each partition, regardless of the number of carts.
    user_cohorts = user_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    cohort_metrics = user_cohorts.groupBy("cohort_week", weeks_later).agg(
        count("*").alias("users"), money_sum("value").alias("revenue_at_risk")
    )
    share = col("users") / F.max("users").over(Window.partitionBy("cohort_week"))
    return cohort_metrics.select(
        "cohort_week",
        "weeks_later",
        "users",
        share.alias("cohort_share"),
        "revenue_at_risk",
    )


def delay_percentiles(
    scored_carts: DataFrame, percentiles: Sequence[int] = (50, 95)
) -> DataFrame:
    """Compute exact daily percentiles of the delay between window end and write time.

    Delays are counted per distinct value and ranked in blocks, so no task has to sort a whole day.
    """
    elapsed_micros = unix_micros("processed_at") - unix_micros("window_start")
    delay = greatest(elapsed_micros - WINDOWING.seconds * MICROS, lit(0)).alias("delay")
    delay_counts = checkpointed(
        scored_carts.dropna(subset=["window_start", "processed_at"])
        .groupBy(to_date("window_start").alias("cart_day"), delay)
        .agg(count("*").alias("rows"), F.max("processed_at").alias("processed_at"))
    )
    daily_counts = delay_counts.groupBy("cart_day").agg(F.sum("rows").alias("carts"))
    ranked = with_preceding_aggregate(
        delay_counts,
        "shorter",
        F.sum,
        "rows",
        "delay",
        log_scale_block("delay"),
        key=["cart_day"],
    )
    seconds = col("delay") / MICROS
    preceding_rows = coalesce("shorter", lit(0))
    percentile_aggs = [
        F.max(when(preceding_rows * 100 < col("carts") * pct, seconds)).alias(
            f"p{pct}_seconds"
        )
        for pct in percentiles
    ]
    return (
        lookup_join(ranked, daily_counts, ["cart_day"], "inner")
        .groupBy("cart_day", "carts")
        .agg(
            *percentile_aggs,
            F.max(seconds).alias("max_seconds"),
            F.max("processed_at").alias("last_processed_at"),
        )
    )


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the archive's abandonment, revenue and VIP metrics by day, by week and overall.

    Returns one row per ``grain`` and period. Weeks start on Monday, and carts with a null
    ``window_start`` count only in the overall row.
    """
    return totals_by_period(recorded.scored_archive(spark, data_dir))


def revenue_at_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly revenue at risk with the trailing 24 hours and the same hour a week earlier.

    Returns 24 rows for every day with a cart, so that hours without carts show as 0 rather than
    as gaps. Includes a running total over the whole series.
    """
    return revenue_trend(recorded.scored_archive(spark, data_dir))


def repeat_abandoner_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track repeat abandonment by cohort, based on the week of each user's first abandoned cart.

    Returns one row per cohort week and week offset, with the number of users who abandoned a cart,
    their share of the cohort and the value of their carts.
    """
    return weekly_cohorts(recorded.scored_archive(spark, data_dir))


def output_delay_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily delay between window end and write time for archived carts.

    Returns one row per window start date, with the exact median, 95th percentile and maximum in
    seconds. Negative delays are clamped to 0.
    """
    return delay_percentiles(recorded.scored_archive(spark, data_dir))
