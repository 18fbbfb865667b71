"""One-week forecast of hourly revenue at risk, based on daily and weekly seasonality."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofweek,
    greatest,
    hour,
    lit,
    median,
    try_divide,
    when,
)

from cartflow.functions.measures import money_sum
from cartflow.functions.times import plus_seconds
from cartflow.plans.trends import WEEK, hourly_revenue
from cartflow.rules import HOUR
from cartflow.sources import recorded

FORECAST_FROM = datetime(2025, 2, 17, tzinfo=UTC)


def forecast_week(
    scored: DataFrame, start: datetime, training_weeks: int = 3
) -> DataFrame:
    """Return ``forecast`` and ``actual`` revenue for the 168 hours from an hour-aligned ``start``.

    The forecast is the hour-of-day median times a day-of-week factor. Medians make it robust to
    one-off sales and outages. Each weekday is observed only once a week, so its factor is shrunk
    towards 1 with one pseudo-observation. Hours with no data count as 0.
    """
    start_ts = lit(start)
    hours_per_week = WEEK // HOUR
    in_period = (
        col("window_start") >= plus_seconds(start_ts, -training_weeks * WEEK)
    ) & (col("window_start") < plus_seconds(start_ts, WEEK))
    calendar = scored.sparkSession.range(
        -training_weeks * hours_per_week, hours_per_week, numPartitions=1
    ).select(plus_seconds(start_ts, col("id") * HOUR).alias("hour_start"))
    hourly_actuals = (
        hourly_revenue(scored.where(in_period))
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy("hour_start")
        .agg(money_sum("revenue_at_risk").alias("actual"))
    )
    is_training = col("hour_start") < start_ts
    training_revenue = when(is_training, col("actual"))
    hourly_median = median(training_revenue).over(
        Window.partitionBy(hour("hour_start"))
    )
    weekday_ratio = median(try_divide(training_revenue, col("usual"))).over(
        Window.partitionBy(dayofweek("hour_start"))
    )
    weekday_factor = coalesce(
        (weekday_ratio * training_weeks + 1) / (training_weeks + 1), lit(1.0)
    )
    return (
        hourly_actuals.withColumn("usual", hourly_median)
        .withColumn("forecast", greatest(col("usual") * weekday_factor, lit(0.0)))
        .where(~is_training)
        .select("hour_start", "actual", "forecast")
    )


def revenue_at_risk_forecast(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_FROM
) -> DataFrame:
    """Backtest the forecast on one archived week, training on the previous three.

    Returns one row per hour with forecast and actual revenue. The target week is fully held out.
    """
    return forecast_week(recorded.scored_archive(spark, data_dir), start)
