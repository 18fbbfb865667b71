"""A merge-on-read table for streaming upserts, with write cost proportional to batch size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import LongType, StringType, StructType

from cartflow import folders
from cartflow.operators.joins import null_safe_join
from cartflow.operators.ordered import top_per_group
from cartflow.schemas import layout
from cartflow.sources.outputs import read_table, replace_table

# Number of batches after which the log is compacted into the base and its partitions are reused.
# This must not change during the life of a table.
LOG_BATCHES = 128


@dataclass(frozen=True, eq=False)
class ChangeLogTable:
    """A base snapshot and a log of upserts and tombstones, merged on read.

    Compaction alternates between two base directories, so a crash leaves the previous one intact.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]

    def read(self) -> DataFrame:
        """Return the current snapshot. Filters on the key are pushed down to the file scan."""
        generation = self._generation()
        base = read_table(self.spark, f"{self.path}/base-{generation % 2}", self.schema)
        log_schema = StructType(
            [*self.schema, *layout(action=StringType(), batch=LongType())]
        )
        log = read_table(self.spark, f"{self.path}/log", log_schema)
        uncompacted = log.where(col("batch") >= generation * LOG_BATCHES)
        latest = top_per_group(uncompacted, self.key, [desc("batch")], 1, "version")
        upserts = latest.where(col("action") != "delete").select(*self.schema.names)
        return null_safe_join(
            base, latest.select(*self.key), self.key, "anti"
        ).unionByName(upserts)

    def apply_changes(self, batch_id: int, changes: DataFrame) -> None:
        """Delete the keys whose ``action`` is ``'delete'`` and upsert all others.

        Batches must arrive in order, from 0. Replaying the last batch overwrites its log partition.
        """
        generation, log_partition = divmod(batch_id, LOG_BATCHES)
        if generation > self._generation():
            compacted = (
                self.read()
                .repartitionByRange(*self.key)
                .sortWithinPartitions(*self.key)
            )
            replace_table(compacted, self.path, f"base-{generation % 2}")
            folders.write_text_atomic(
                self.spark, self._note(generation), str(generation)
            )
        log_entries = changes.withColumn("batch", lit(batch_id).cast("long"))
        replace_table(log_entries, f"{self.path}/log", f"place={log_partition}")

    def _note(self, generation: int) -> str:
        return f"{self.path}/base-{generation % 2}/_generation"

    def _generation(self) -> int:
        """Return the number of completed compactions."""
        markers = [
            path for path in map(self._note, (0, 1)) if folders.exists(self.spark, path)
        ]
        return max(
            (int(folders.read_text_file(self.spark, path)) for path in markers),
            default=0,
        )
