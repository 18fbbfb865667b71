"""Test that broadcast and salted joins agree and that skewed keys are spread across tasks."""

import pytest
from pyspark.sql.functions import col, lit, repeat, sequence, spark_partition_id, when

from cartflow.operators.groups import create_small_dataframe
from cartflow.operators.joins import BROADCAST_BYTES_CONF, null_safe_join, lookup_join
from cartflow.session import clone_session
from tests.compare import assert_rows, get_physical_plan

FACT_ROWS = [
    (key, number)
    for number, key in enumerate(["hot"] * 90 + [None] * 40 + ["", "b", "c"])
]
DIMENSION_ROWS = [("hot", 1), (None, 2), ("b", 3), ("b", 4), ("unused", 5)]

MATCHED_ROWS = [
    (*fact, value)
    for fact in FACT_ROWS
    for key, value in DIMENSION_ROWS
    if key == fact[0]
]
UNMATCHED_ROWS = [fact for fact in FACT_ROWS if fact[0] not in dict(DIMENSION_ROWS)]
EXPECTED = {
    "inner": MATCHED_ROWS,
    "left": MATCHED_ROWS + [(*fact, None) for fact in UNMATCHED_ROWS],
    "semi": [fact for fact in FACT_ROWS if fact not in UNMATCHED_ROWS],
    "anti": UNMATCHED_ROWS,
}


def join_inputs(spark):
    fact_df = create_small_dataframe(spark, FACT_ROWS, "key string, number int")
    return fact_df, create_small_dataframe(
        spark, DIMENSION_ROWS, "key string, value int"
    )


@pytest.mark.parametrize("how", EXPECTED)
def test_lookup_join_is_null_safe_and_loses_no_rows(spark, cramped_spark, how):
    for session in (spark, cramped_spark):
        assert_rows(lookup_join(*join_inputs(session), ["key"], how), EXPECTED[how])


def test_lookup_join_broadcasts_only_within_size_threshold(spark):
    session = clone_session(spark, {BROADCAST_BYTES_CONF: "1000"})
    fact_df, dim_df = join_inputs(session)
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(fact_df, dim_df, ["key"])
    )
    for padding in (repeat(lit("x"), 300), sequence(lit(0), lit(99))):
        large_dim_df = dim_df.withColumn("bulk", padding)
        assert "Broadcast" not in get_physical_plan(
            lookup_join(fact_df, large_dim_df, ["key"])
        )


def test_salting_spreads_duplicate_rows_across_partitions(cramped_spark):
    session = clone_session(cramped_spark, {"spark.sql.adaptive.enabled": "false"})
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    fact_df = session.range(30_000, numPartitions=32).select(key)
    joined_df = lookup_join(
        fact_df, session.range(30_000).toDF("key"), ["key"], "inner"
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 6_000


def test_full_join_coalesces_join_key(spark):
    left_df = create_small_dataframe(
        spark, [(None, 1), ("a", 2)], "key string, old int"
    )
    right_df = create_small_dataframe(
        spark, [(None, 3), ("", 4)], "key string, new int"
    )
    joined_df = null_safe_join(left_df, right_df, ["key"], "full")
    assert_rows(joined_df, [(None, 1, 3), ("a", 2, None), ("", None, 4)])


def test_lookup_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError):
        lookup_join(*join_inputs(spark), ["key"], "full")
