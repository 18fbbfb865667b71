"""The event topic, backed by Kafka or, when there is no broker, by a folder of Parquet files.

Both backends accept a binary ``payload`` column and return rows matching ``schemas.MESSAGE``.
"""

import uuid
from ast import literal_eval
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.streaming.listener import SourceProgress

from cartflow import folders
from cartflow.schemas import MESSAGE
from cartflow.sources.lines import UNLIMITED_FILE_AGE

DEFAULT_TOPIC = "clickstream"

# Producer settings for bulk loads: compressed batches of 64 KiB, filled for up to 5 ms.
_PRODUCER_OPTIONS = {
    "kafka.compression.type": "gzip",
    "kafka.batch.size": "65536",
    "kafka.linger.ms": "5",
    "kafka.acks": "all",
}

_DELIVERY_PREFIX = "delivery-"
_OFFSETS_PER_DELIVERY = 1 << 33

# Decoding is expensive per byte, so use small row groups to split message files across many tasks.
MESSAGE_FILE_OPTIONS = {"compression": "zstd", "parquet.block.row.count.limit": "10000"}


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the session's classpath.

    ``options`` are passed to the connector, e.g. ``maxOffsetsPerTrigger`` or ``minPartitions``.
    """

    servers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    def producer_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return self._with_defaults({"topic": self.name, **_PRODUCER_OPTIONS})

    def consumer_options(self) -> dict[str, str]:
        """Return the Kafka source options."""
        return self._with_defaults(
            {"subscribe": self.name, "startingOffsets": "earliest"}
        )

    def create(self, spark: SparkSession) -> None:
        """No-op: Kafka topics are created by the broker or its administrators."""

    def publish(self, payloads_df: DataFrame, label: str | None = None) -> None:
        """Send keyless messages and wait for the broker to acknowledge them all.

        Delivery is at-least-once regardless of ``label``: a retried task resends its messages.
        """
        values_df = payloads_df.select(col("payload").alias("value"))
        values_df.write.format("kafka").options(**self.producer_options()).save()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages retained in the topic."""
        return from_kafka(
            spark.read.format("kafka").options(**self.consumer_options()).load()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the earliest offset."""
        reader = spark.readStream.format("kafka").options(**self.consumer_options())
        return from_kafka(reader.load())

    def backlog(
        self, spark: SparkSession, progress: SourceProgress, read: int
    ) -> int | None:
        """Return the total offset lag after a batch, or None if unknown (a replayed batch)."""
        # A query's recent progress formats its offsets as Python literals rather than JSON.
        latest_offsets = literal_eval(progress.latestOffset)
        end_offsets = literal_eval(progress.endOffset)
        if not (latest_offsets and end_offsets):
            return None
        return sum(
            max(offset - end_offsets[self.name].get(partition, 0), 0)
            for partition, offset in latest_offsets[self.name].items()
        )

    def _with_defaults(self, defaults: Mapping[str, str]) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


def from_kafka(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema."""
    return records_df.select(
        col("partition").cast("long").alias("shard"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("appended_at"),
        col("value").alias("payload"),
    )


@dataclass(frozen=True)
class FolderTopic:
    """A folder-backed topic that supports one publisher at a time."""

    path: str
    _sizes: dict[str, int] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def create(self, spark: SparkSession) -> None:
        """Create the folder so that streams can start before the first delivery."""
        folders.create(spark, self.path)

    def publish(self, payloads_df: DataFrame, label: str | None = None) -> None:
        """Atomically publish the messages as one compressed delivery.

        Labels that were already published are skipped, so replaying a batch is idempotent.
        """
        spark = payloads_df.sparkSession
        label = label or uuid.uuid4().hex
        published_labels = [
            name.split("-", 2)[2]
            for name in folders.list_directory(spark, self.path)
            if name.startswith(_DELIVERY_PREFIX)
        ]
        if label in published_labels:
            return
        relative_offset = monotonically_increasing_id() % _OFFSETS_PER_DELIVERY
        messages_df = payloads_df.select(
            spark_partition_id().cast("long").alias("shard"),
            (relative_offset + len(published_labels) * _OFFSETS_PER_DELIVERY).alias(
                "msg_offset"
            ),
            current_timestamp().alias("appended_at"),
            "payload",
        )
        staging_dir = f"{self.path}/_incoming-{uuid.uuid4().hex}"
        messages_df.write.options(**MESSAGE_FILE_OPTIONS).parquet(staging_dir)
        folders.rename(
            spark,
            staging_dir,
            f"{self.path}/{_DELIVERY_PREFIX}{len(published_labels):08d}-{label}",
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages in the folder."""
        self._require(spark)
        reader = spark.read.schema(MESSAGE)
        return reader.parquet(self.path, recursiveFileLookup=True)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the folder. All existing messages form the first micro-batch."""
        self._require(spark)
        path = self.path
        if folders.is_file(spark, path):
            # A file stream rejects a single file path, but accepts a glob matching only that file.
            folder, slash, name = path.rpartition("/")
            path = f"{folders.escape_glob(folder)}{slash}{{{name}}}"
        reader = spark.readStream.schema(MESSAGE).option(
            "maxFileAge", UNLIMITED_FILE_AGE
        )
        return reader.parquet(path, recursiveFileLookup=True)

    def backlog(self, spark: SparkSession, progress: SourceProgress, read: int) -> int:
        """Return the folder's message count minus ``read``. Delivery counts are cached."""
        names = [
            name
            for name in folders.list_directory(spark, self.path)
            if name[0] not in "._"
        ]
        if folders.is_file(spark, self.path):
            return self.read(spark).count() - read
        if new_names := [name for name in names if name not in self._sizes]:
            paths = [folders.escape_glob(f"{self.path}/{name}") for name in new_names]
            added_count = (
                spark.read.schema(MESSAGE)
                .parquet(*paths, recursiveFileLookup=True)
                .count()
            )
            self._sizes.update(
                dict.fromkeys(new_names, 0) | {new_names[0]: added_count}
            )
        return sum(self._sizes.values()) - read

    def _require(self, spark: SparkSession) -> None:
        if not folders.exists(spark, self.path):
            raise FileNotFoundError(f"there is no topic at {self.path}")


Topic = KafkaTopic | FolderTopic


def open_topic(location: str) -> Topic:
    """Open the topic at ``kafka://host:port[,host:port][/name][?option=value]`` or a folder path."""
    url = urlsplit(location)
    if url.scheme != "kafka":
        return FolderTopic(location.rstrip("/"))
    name = url.path.strip("/") or DEFAULT_TOPIC
    return KafkaTopic(url.netloc, name, dict(parse_qsl(url.query)))
