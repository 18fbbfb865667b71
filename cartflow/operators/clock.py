"""The shifted event-time column that streams use to close windows and drop late events.

Spark's watermark starts at the Unix epoch, so events before 1970 would always be late. Stateful
operators therefore use a ``clock`` column 2000 years ahead of event time, and their results are
shifted back.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    timestamp_micros,
    try_add,
    unix_micros,
    window,
)

from cartflow.functions.fields import ColumnOrName
from cartflow.functions.times import MICROS, interval, plus_seconds
from cartflow.rules import DAY, WINDOWING, Windowing

CLOCK_OFFSET_SECONDS = 730_485 * DAY


def with_watermark_clock(
    events: DataFrame, windowing: Windowing = WINDOWING, only: Column | None = None
) -> DataFrame:
    """Add the ``clock`` column and watermark it with the allowed lateness from ``windowing``.

    If ``only`` is given, non-matching events are filtered out but still advance the watermark.
    """
    shifted_micros = try_add(
        unix_micros("event_ts"), lit(CLOCK_OFFSET_SECONDS * MICROS)
    )
    df = events.withColumn("clock", timestamp_micros(shifted_micros))
    df = df.withWatermark("clock", interval(windowing.lateness_seconds))
    # Reference the clock column so the optimizer can't push the filter below the watermark.
    return df if only is None else df.where(only | col("clock").isNull())


def clock_window(
    duration_seconds: int, slide_seconds: int | None = None, of: str = "clock"
) -> Column:
    """Build time windows over ``clock`` or a shorter window column, aligned to the event-time epoch."""
    slide = slide_seconds or duration_seconds
    return window(
        of,
        interval(duration_seconds),
        interval(slide),
        interval(CLOCK_OFFSET_SECONDS % slide),
    )


def clock_to_event_time(clock: ColumnOrName) -> Column:
    """Convert a shifted ``clock`` timestamp back to event time."""
    return plus_seconds(clock, -CLOCK_OFFSET_SECONDS)
