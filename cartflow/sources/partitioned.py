"""Crash-safe, idempotent updates to a partitioned Parquet table."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, to_date
from pyspark.sql.types import StringType, StructField, StructType

from cartflow import folders
from cartflow.operators.joins import null_safe_join
from cartflow.sources.outputs import read_table, replace_partitions, replace_table

_FIRST_LOAD = "first-load"


@dataclass(frozen=True, eq=False)
class PartitionedTable:
    """A plain partitioned Parquet table that supports one writer at a time.

    An update rewrites only the affected partitions. New data is staged before any partition is
    overwritten, so the next update can complete an interrupted one. Each update's name is its
    idempotency key: a name is never applied twice.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_name: str
    partition_value: Column

    @classmethod
    def by_window_day(cls, spark: SparkSession, path: str, schema: StructType) -> Self:
        """Return a cart table partitioned by the date of ``window_start``."""
        return cls(spark, path, schema, "window_day", to_date("window_start"))

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return self._read_partitioned(self.path).drop(self.partition_name)

    def load(self, rows: DataFrame) -> None:
        """Run the initial load. No-op if the table has already been loaded."""
        if not self._is_applied(_FIRST_LOAD):
            replace_partitions(self._laid_out(rows), self.path, [self.partition_name])
            folders.write_text_atomic(self.spark, self._receipt(_FIRST_LOAD))

    def touched_by(self, incoming_df: DataFrame) -> DataFrame:
        """Return the existing rows of the partitions affected by ``incoming_df``."""
        self.finish_pending()
        return self._rows_in(self._partitions_of(incoming_df))

    def update(
        self, name: str, incoming_df: DataFrame, merge: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions affected by ``incoming_df`` by applying ``merge`` to their rows."""
        self.finish_pending()
        if self._is_applied(name):
            return
        partitions = self._partitions_of(incoming_df)
        if not partitions:
            return
        merged_df = self._laid_out(merge(self._rows_in(partitions)))
        replace_table(merged_df, self._journal, "staged", [self.partition_name])
        manifest = json.dumps({"name": name, "partitions": partitions})
        folders.write_text_atomic(self.spark, self._pending_note, manifest)
        self.finish_pending()

    def apply_changes(
        self, name: str, changes_df: DataFrame, key: Sequence[str]
    ) -> None:
        """Delete the keys whose ``action`` is ``'delete'`` and upsert the rest."""
        upserts_df = changes_df.where(col("action") != "delete").select(
            *self.schema.names
        )
        changed_keys_df = changes_df.select(*key)
        self.update(
            name,
            changes_df,
            lambda rows: null_safe_join(rows, changed_keys_df, key, "anti").unionByName(
                upserts_df
            ),
        )

    def applied(self) -> list[str]:
        """Return the names of all applied updates."""
        self.finish_pending()
        return [
            unquote(name)
            for name in folders.list_directory(self.spark, f"{self._journal}/applied")
        ]

    def finish_pending(self) -> None:
        """Commit the staged update, if one exists and has not been fully applied."""
        if not folders.exists(self.spark, self._pending_note):
            return
        manifest = json.loads(folders.read_text_file(self.spark, self._pending_note))
        if self._is_applied(manifest["name"]):
            return
        staged_df = self._read_partitioned(f"{self._journal}/staged")
        replace_partitions(staged_df, self.path, [self.partition_name])
        affected_partitions = {
            f"{self.partition_name}={value}" for value in manifest["partitions"]
        }
        empty_partitions = affected_partitions - set(
            folders.list_directory(self.spark, f"{self._journal}/staged")
        )
        for partition in empty_partitions & set(
            folders.list_directory(self.spark, self.path)
        ):
            replace_table(
                staged_df.drop(self.partition_name).limit(0), self.path, partition
            )
        folders.write_text_atomic(self.spark, self._receipt(manifest["name"]))

    @property
    def _journal(self) -> str:
        return f"{self.path}/_journal"

    @property
    def _pending_note(self) -> str:
        return f"{self._journal}/staged/_update.json"

    def _receipt(self, name: str) -> str:
        return f"{self._journal}/applied/{quote(name, safe='')}"

    def _is_applied(self, name: str) -> bool:
        return folders.exists(self.spark, self._receipt(name))

    def _partitions_of(self, rows: DataFrame) -> list[str]:
        values_df = rows.select(self.partition_value.cast("string")).dropna().distinct()
        return sorted(value for (value,) in values_df.collect())

    def _rows_in(self, partitions: list[str]) -> DataFrame:
        df = self._read_partitioned(self.path)
        return df.where(col(self.partition_name).isin(partitions)).drop(
            self.partition_name
        )

    def _read_partitioned(self, path: str) -> DataFrame:
        schema = StructType(
            [*self.schema, StructField(self.partition_name, StringType())]
        )
        return read_table(self.spark, path, schema)

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        # Rebalance to write few large files per partition while still splitting skewed partitions.
        partition_col = self.partition_value.cast("string").alias(self.partition_name)
        return rows.select(*self.schema.names, partition_col).hint(
            "rebalance", self.partition_name
        )
