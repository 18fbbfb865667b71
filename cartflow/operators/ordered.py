"""Order-dependent operators that avoid processing an entire group in one task.

A regular window function puts all rows for a key in one task. These operators split the sort order
into blocks, process each block separately, and combine per-block summaries in a small second step.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    first,
    floor,
    lead,
    lit,
    log1p,
    signum,
    struct,
    unix_seconds,
)

from cartflow.functions.fields import ColumnOrName, column
from cartflow.functions.times import floor_time, plus_seconds
from cartflow.rules import MINUTE

# The time slice of one key's history that a task processes at once. There are 52,560 per year.
SLICE_SECONDS = 10 * MINUTE

# Window frame covering all rows before the current row.
PRECEDING_ROWS = (Window.unboundedPreceding, -1)

_BLOCKS_PER_LOG_UNIT = 512


def log_scale_block(value: ColumnOrName) -> Column:
    """Return an order-preserving, log-scale block ID for numbers of unknown range.

    Each block is about 0.2% wide, and 45,000 blocks cover all 64-bit integers.
    """
    return floor(signum(value) * log1p(F.abs(value)) * _BLOCKS_PER_LOG_UNIT)


def with_preceding_aggregate(
    df: DataFrame,
    output_col: str,
    agg_func: Callable[[str], Column],
    value_col: str,
    order_by: ColumnOrName,
    block: Column,
    key: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the aggregate of ``value_col`` over the preceding rows with the same key.

    The result is null for each key's first row. ``agg_func`` is ``F.sum``, ``F.min`` or ``F.max``.
    ``order_by`` must be unique within a key, and ``block`` must be non-decreasing in ``order_by``.
    The input is scanned twice.
    """
    with_blocks = df.withColumns(
        {"_block": block, "_order": column(order_by), "_is_row": lit(True)}
    )
    block_totals = with_blocks.groupBy(*key, "_block").agg(
        agg_func(value_col).alias(value_col)
    )
    key_window = Window.partitionBy(*key).orderBy("_block").rowsBetween(*PRECEDING_ROWS)
    # Seed each block with an extra first row that holds the aggregate of all preceding blocks.
    seed_rows = block_totals.withColumns(
        {value_col: agg_func(value_col).over(key_window), "_is_row": lit(False)}
    )
    block_window = Window.partitionBy(*key, "_block").orderBy("_is_row", "_order")
    return (
        with_blocks.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(
            output_col,
            agg_func(value_col).over(block_window.rowsBetween(*PRECEDING_ROWS)),
        )
        .where("_is_row")
        .select(*df.columns, output_col)
    )


def with_trailing_windows(
    df: DataFrame,
    time_col: str,
    lookback_seconds: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add trailing window columns that look back at most ``lookback_seconds`` in a time series.

    ``build_columns`` receives a window spec ordered by epoch seconds and applies range frames to
    it. Each row is replicated into the next block so that every block has its full lookback.
    """
    block_start = floor_time(time_col, lookback_seconds)
    replicated = df.withColumn(
        "_block",
        explode(array(block_start, plus_seconds(block_start, lookback_seconds))),
    )
    window = Window.partitionBy("_block").orderBy(unix_seconds(time_col))
    return (
        replicated.withColumns(dict(build_columns(window)))
        .where(col("_block") == block_start)
        .drop("_block")
    )


def pair_consecutive_events(
    events: DataFrame, key: str, tie_breakers: Sequence[str]
) -> DataFrame:
    """Pair each distinct event (``this``) with the key's following event (``next``), or null.

    Both are structs of ``event_ts`` and the tie breakers, which also define the sort order. Events
    are paired within time slices; only each slice's first and last events are paired across slices.
    """
    distinct_events = events.select(key, "event_ts", *tie_breakers).distinct()
    sliced = distinct_events.select(
        key,
        floor_time("event_ts", SLICE_SECONDS).alias("slice"),
        struct("event_ts", *tie_breakers).alias("this"),
    )
    slice_window = Window.partitionBy(key, "slice").orderBy("this")
    paired = sliced.withColumns(
        {
            "next": lead("this").over(slice_window),
            "opening": first("this").over(slice_window),
        }
    )
    key_window = Window.partitionBy(key).orderBy("slice")
    is_last = col("next").isNull()
    boundary_pairs = paired.where(is_last).withColumn(
        "next", lead("opening").over(key_window)
    )
    return (
        paired.where(~is_last).unionByName(boundary_pairs).select(key, "this", "next")
    )


def top_per_group(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    For limits up to 1000, Spark applies the group limit in each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= limit)
