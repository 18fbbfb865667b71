"""A large materialized table optimized for small key lookups from a stream."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from cartflow.operators.joins import lookup_join
from cartflow.scratch import new_workspace_path

ROWS_PER_BUCKET = 250_000

# Maximum number of keys pushed down to the scan, which then skips pages with no matching key.
PUSHED_KEYS = 2000


@dataclass(frozen=True, eq=False)
class ClusteredTable:
    """A table hash-bucketed by a unique string ``key`` and sorted by it within each bucket."""

    rows: DataFrame
    key: str
    buckets: int

    @classmethod
    def save(cls, table: DataFrame, key: str) -> Self:
        """Write a table to the shared workspace, bucketed and sorted by ``key``."""
        spark = table.sparkSession
        buckets = table.count() // ROWS_PER_BUCKET + 1
        path = new_workspace_path(spark, "clustered")
        bucketed_df = table.withColumn("bucket", _bucket(key, buckets)).repartition(
            "bucket"
        )
        bucketed_df.sortWithinPartitions("bucket", key).write.partitionBy(
            "bucket"
        ).parquet(path)
        return cls(spark.read.schema(bucketed_df.schema).parquet(path), key, buckets)

    def rows_for(self, batch: DataFrame) -> DataFrame:
        """Return the rows whose key appears in ``batch``, scanning only the matching buckets."""
        keys_df = batch.select(self.key).dropna().distinct()
        bucket = _bucket(self.key, self.buckets)
        key_rows = keys_df.select(self.key, bucket).take(PUSHED_KEYS + 1)
        if len(key_rows) <= PUSHED_KEYS:
            key_filter = col(self.key).isin([key for key, _ in key_rows])
            return self._in_buckets({bucket_id for _, bucket_id in key_rows}).where(
                key_filter
            )
        bucket_ids = {
            bucket_id for (bucket_id,) in keys_df.select(bucket).distinct().collect()
        }
        return lookup_join(self._in_buckets(bucket_ids), keys_df, [self.key], "semi")

    def _in_buckets(self, numbers: set[int]) -> DataFrame:
        return self.rows.where(col("bucket").isin(numbers)).drop("bucket")


def _bucket(key: str, buckets: int) -> Column:
    return pmod(F.hash(key), lit(buckets))
