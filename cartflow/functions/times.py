"""Timestamp arithmetic with microsecond precision."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    pmod,
    timestamp_micros,
    to_date,
    trunc,
    unix_micros,
)

from cartflow.functions.fields import ColumnOrName
from cartflow.rules import WINDOWING, Windowing

MICROS = 1_000_000


def floor_time(timestamp: ColumnOrName, seconds: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned interval of the given length."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(seconds * MICROS)))


def plus_seconds(timestamp: ColumnOrName, seconds: int | Column) -> Column:
    """Add an integer number of seconds to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + lit(seconds).cast("long") * MICROS)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in fractional seconds, negative if ``end`` is earlier."""
    return (unix_micros(end) - unix_micros(start)) / MICROS


def window_end(timestamp: ColumnOrName, windowing: Windowing = WINDOWING) -> Column:
    """Return the end of the cart window containing the timestamp."""
    return plus_seconds(floor_time(timestamp, windowing.seconds), windowing.seconds)


def monday(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start date of its week (Monday)."""
    return trunc(to_date(timestamp), "week")


def interval(seconds: int) -> str:
    """Format seconds as a duration string for Spark windows and watermarks."""
    return f"{seconds} seconds"
