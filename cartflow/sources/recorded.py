"""Readers for a shop's recorded data, stored in a folder as one ``<name>.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartflow.functions.fields import finite_or_null
from cartflow.operators.events import timed_events
from cartflow.schemas import CLICK, LINE, SCORED_EXPORT, WHOLE_FILE
from cartflow.session import configure
from cartflow.sources.topic import FolderTopic


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def _read(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    return configure(spark).read.schema(schema).parquet(_path(data_dir, name))


def click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read historical clicks with every field as a raw string."""
    return _read(spark, data_dir, "click_log", CLICK)


def click_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read historical clicks that have a valid timestamp, parsed into ``event_ts``."""
    return timed_events(click_log(spark, data_dir))


def topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Return the recorded messages as a topic. A new stream sees all of them as backlog."""
    configure(spark)
    return FolderTopic(_path(data_dir, "topic_messages"))


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded messages: ``shard``, ``msg_offset``, ``appended_at`` and ``payload``."""
    return topic(spark, data_dir).read(spark)


def click_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV click files awaiting ingestion: ``file_name``, ``line_no`` and ``line_text``."""
    return _read(spark, data_dir, "click_lines", LINE)


def scored_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read scored carts archived from earlier exports. Non-finite cart values become null."""
    archive_df = _read(spark, data_dir, "scored_archive", SCORED_EXPORT)
    return archive_df.withColumn("total_cart_value", finite_or_null("total_cart_value"))


def export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scorer's recorded export files: ``file_name``, ``modified_at`` and ``file_text``."""
    return _read(spark, data_dir, "export_files", WHOLE_FILE)


def rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read candidate scoring rules: ``rule_id`` and the fields of ``ScoringRules``."""
    return spark.read.parquet(_path(data_dir, "rule_sets"))
