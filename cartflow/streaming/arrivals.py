"""Streaming file discovery that scales to large directories.

Spark's file source tracks every seen file on the driver and launches a separate task to look up
each new one. For mounted directories, this module distributes the listing across tasks instead and
tracks seen files in a state table stored with the checkpoint.
"""

import hashlib
import os
import sys
import uuid
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery

from cartflow import folders
from cartflow.folders import COMMIT_LOG
from cartflow.sources.lines import stream_file_paths
from cartflow.sources.mounted import list_partition_files, get_listing_parallelism, walk
from cartflow.streaming.runner import BatchStateStore, Trigger, for_each_batch

# Pickle the data source by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def for_each_arrival(
    spark: SparkSession,
    input_dir: str,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Run :func:`for_each_batch` on the ``path`` of each new file, without opening the files."""
    root = folders.mounted_path(spark, input_dir)
    state_store = BatchStateStore(f"{checkpoint}/files", "path string, batch bigint")
    # The two sources track seen files incompatibly, so a checkpoint keeps its original source.
    has_offsets = folders.exists(spark, f"{checkpoint}/offsets")
    if root and not has_offsets and not folders.is_streaming_output(spark, input_dir):
        folders.create(spark, state_store.checkpoint)
    if not folders.exists(spark, state_store.checkpoint):
        return for_each_batch(
            stream_file_paths(spark, input_dir), batch_handler, checkpoint, trigger
        )

    def process_new_files(listing: DataFrame, batch_id: int) -> None:
        if folders.is_streaming_output(spark, input_dir):
            listing = spark.read.format("binaryFile").load(input_dir)
        current_files = listing.select(
            "path", lit(batch_id).cast("long").alias("batch")
        )
        all_files = state_store.left_for(spark, batch_id).unionByName(current_files)
        first_seen_df = state_store.save(
            all_files.groupBy("path").agg(F.min("batch").alias("batch")), batch_id
        )
        batch_handler(
            first_seen_df.where(col("batch") == batch_id).select("path"), batch_id
        )

    # Use a unique name: registration fails if the active session has a data source of that name.
    source_cls = type(f"listings_{uuid.uuid4().hex}", (_ListingStreamReader,), {})
    spark.dataSource.register(source_cls)
    reader = spark.readStream.format(source_cls.name())
    listings = reader.options(root=root, shares=get_listing_parallelism(spark)).load()
    return for_each_batch(listings, process_new_files, checkpoint, trigger)


class _ListingStreamReader(DataSource):
    """Data source that emits a mounted directory's full file listing whenever it changes."""

    def schema(self) -> str:
        return "path string"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _ListingReader(self.options["root"], int(self.options["shares"]))


class _ListingReader(DataSourceStreamReader):
    def __init__(self, root: str, shares: int) -> None:
        self._root = root
        self._shares = shares

    def initialOffset(self) -> dict:
        return {"names": "0"}

    def latestOffset(self) -> dict:
        """Return an order-independent hash of the file paths without holding them in memory."""
        paths = chain(walk(self._root), walk(f"{self._root}/{COMMIT_LOG}"))
        digests = (hashlib.blake2s(os.fsencode(path)).digest() for path in paths)
        return {"names": f"{sum(map(int.from_bytes, digests)):x}"}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(partition_id) for partition_id in range(self._shares)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return list_partition_files(self._root, partition.value, self._shares)
