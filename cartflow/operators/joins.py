"""Null-safe joins that handle key skew by broadcasting or salting."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from cartflow.scratch import checkpointed, materialize_with_metric, stored
from cartflow.session import shuffle_partitions

BROADCAST_BYTES_CONF = "spark.cartflow.broadcastBytes"
HOT_KEY_ROWS_CONF = "spark.cartflow.hotKeyRows"

_DEFAULTS = {BROADCAST_BYTES_CONF: 32 << 20, HOT_KEY_ROWS_CONF: 100_000}

# Any key outside the 1000 most frequent has under 0.1% of the rows and doesn't need salting.
_MAX_SALTED_KEYS = 1000
# Hot keys are detected by sampling. A key at the threshold has about this many rows in the sample.
_SAMPLED_ROWS_AT_LIMIT = 1000
_SALT_COLUMN = "_salt"


def _get_int_conf(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(_DEFAULTS[name])))


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join with null-safe equality, keeping one copy of each join key column."""
    right_aliases = {name: f"_right_{name}" for name in join_keys}
    conditions = [col(name).eqNullSafe(col(right_aliases[name])) for name in join_keys]
    joined = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {name: coalesce(name, right_aliases[name]) for name in join_keys}
        )
    return joined.drop(*right_aliases.values())


def lookup_join(
    facts: DataFrame,
    lookup_table: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    *,
    costly: bool = False,
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with few rows per key.

    The lookup table is eagerly materialized and its size estimated. If it is small, it is broadcast
    to avoid shuffling the facts. Otherwise hot keys are salted and only their lookup rows are
    replicated. ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. Null keys match each other.

    Detecting hot keys takes an extra scan of the facts. Set ``costly`` to materialize them before
    that scan if they are expensive to recompute.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"a lookup can't be a {how} join")
    lookup_table, size_bytes = materialize_with_metric(
        lookup_table, _size_in_bytes(lookup_table.schema), checkpointed
    )
    if size_bytes <= _get_int_conf(lookup_table, BROADCAST_BYTES_CONF):
        return null_safe_join(facts, broadcast(lookup_table), join_keys, how)
    return salted_join(stored(facts) if costly else facts, lookup_table, join_keys, how)


def salted_join(
    facts: DataFrame, lookup_table: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a :func:`lookup_join` against a table too large to broadcast, salting hot keys.

    Forces a sort-merge join regardless of the optimizer's size estimate.
    """
    salting = SaltingPlan.for_keys(facts, join_keys)
    replicated = salting.copied(lookup_table).hint("merge")
    return null_safe_join(
        salting.spread(facts), replicated, salting.join_key, how
    ).drop(_SALT_COLUMN)


def _size_in_bytes(schema: StructType) -> Column:
    row_size = lit(8 * (len(schema) + 1)).cast("long")
    for field in schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_size += coalesce(octet_length(field.name), lit(0))
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            # An eight-byte element takes at least two characters as JSON.
            row_size += coalesce(4 * octet_length(to_json(field.name)), lit(0))
    return coalesce(F.sum(row_size), lit(0))


@dataclass(frozen=True, eq=False)
class SaltingPlan:
    """A plan for salting the hot keys of a join. It is a no-op if there are none."""

    key: Sequence[str]
    parts: Column | None

    @classmethod
    def for_keys(cls, facts: DataFrame, join_keys: Sequence[str]) -> Self:
        """Build a plan that salts keys with too many fact rows for one task.

        Hot keys are detected by sampling, which affects only partitioning, never the join result.
        """
        threshold = _get_int_conf(facts, HOT_KEY_ROWS_CONF)
        key_hash = xxhash64(*join_keys)
        fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / threshold)
        sample = facts.select(key_hash.alias("digest")).sample(fraction, seed=0)
        counts = sample.groupBy("digest").agg(ceil(count("*") / fraction).alias("rows"))
        hot_keys = (
            counts.where(col("rows") > threshold)
            .orderBy(desc("rows"))
            .take(_MAX_SALTED_KEYS)
        )
        if not hot_keys:
            return cls(join_keys, None)
        num_buckets = min(
            -(-hot_keys[0].rows // threshold),
            4 * shuffle_partitions(facts.sparkSession),
        )
        return cls(
            join_keys,
            when(
                key_hash.isin([row.digest for row in hot_keys]), num_buckets
            ).otherwise(1),
        )

    @property
    def join_key(self) -> list[str]:
        """The join key columns, including the salt column if any key is salted."""
        return list(self.key) if self.parts is None else [*self.key, _SALT_COLUMN]

    def spread(self, facts: DataFrame) -> DataFrame:
        """Assign each fact row to one of its key's salt buckets."""
        if self.parts is None:
            return facts
        # Hashing the partition ID spreads out duplicate rows and is stable across task retries.
        row_hash = xxhash64(spark_partition_id(), *facts.columns)
        return facts.withColumn(_SALT_COLUMN, pmod(row_hash, self.parts).cast("int"))

    def copied(self, lookup_table: DataFrame) -> DataFrame:
        """Replicate each lookup row across all of its key's salt buckets."""
        if self.parts is None:
            return lookup_table
        return lookup_table.withColumn(
            _SALT_COLUMN, explode(sequence(lit(0), self.parts - 1))
        )
