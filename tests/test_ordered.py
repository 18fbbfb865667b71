"""Test block-partitioned window operators against sequential reference implementations."""

from datetime import timedelta
from itertools import zip_longest
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from cartflow.operators import ordered
from cartflow.operators.groups import create_small_dataframe
from tests.compare import assert_rows, to_sorted_rows
from tests.shop import FIRST_DAY


@given(
    numbers=st.lists(
        st.floats(allow_nan=False, allow_infinity=False), min_size=20, max_size=50
    )
)
def test_log_scale_block_is_monotonic(spark, numbers):
    df = create_small_dataframe(
        spark, [(number,) for number in numbers], "number double"
    )
    rows = sorted(
        to_sorted_rows(df.select("number", ordered.log_scale_block("number")))
    )
    blocks = [block for _, block in rows]
    assert blocks == sorted(blocks)


@pytest.mark.parametrize(
    ("combine", "plainly"), [(F.sum, sum), (F.max, max), (F.min, min)]
)
def test_preceding_rows_are_aggregated_across_blocks(spark, combine, plainly):
    rng = Random(1)
    rows = [
        (key, position, rng.choice([None, *range(-9, 9)]))
        for key in ("a", "", None)
        for position in rng.sample(range(-200, 200), 60)
    ]

    def aggregate_preceding(key, position):
        preceding = [row[2] for row in rows if row[0] == key and row[1] < position]
        amounts = [amount for amount in preceding if amount is not None]
        return plainly(amounts) if amounts else None

    df = create_small_dataframe(spark, rows, "key string, place int, amount bigint")
    block = floor(col("place") / 17)
    actual = ordered.with_preceding_aggregate(
        df, "before", combine, "amount", "place", block, ["key"]
    )
    assert_rows(actual, [(*row, aggregate_preceding(*row[:2])) for row in rows])


def test_trailing_windows_span_gaps_and_blocks(spark):
    hours = Random(2).sample(range(120), 50)
    rows = [(FIRST_DAY + timedelta(hours=hour), hour) for hour in hours]
    df = create_small_dataframe(spark, rows, "at timestamp, hour int")
    lookback_seconds = 10 * 3600

    def trailing_sum(window):
        return {
            "trailing": F.sum("hour").over(window.rangeBetween(-lookback_seconds, 0))
        }

    expected = [
        (hour, sum(h for h in hours if hour - 10 <= h <= hour)) for hour in hours
    ]
    assert_rows(
        ordered.with_trailing_windows(df, "at", lookback_seconds, trailing_sum).drop(
            "at"
        ),
        expected,
    )


def test_consecutive_events_are_paired_across_time_buckets(spark):
    rng = Random(3)
    times = [FIRST_DAY + timedelta(minutes=5 * i) for i in range(40)]
    rows = [
        (rng.choice("aaab"), rng.choice(times), rng.choice("xyz")) for _ in range(150)
    ]
    distinct_events = sorted(set(rows))
    expected = [
        (
            *event,
            *(
                next_event[1:]
                if next_event and next_event[0] == event[0]
                else (None, None)
            ),
        )
        for event, next_event in zip_longest(distinct_events, distinct_events[1:])
    ]
    df = create_small_dataframe(
        spark, rows, "key string, event_ts timestamp, page string"
    )
    pairs = ordered.pair_consecutive_events(df, "key", ["page"]).select(
        "key", "this.*", "next.*"
    )
    assert_rows(pairs.toDF("key", "at", "page", "next_at", "next_page"), expected)
