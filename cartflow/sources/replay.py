"""Replay recorded data as incoming files, the way jobs receive it in production."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    floor,
    format_string,
    lit,
    md5,
    regexp_extract,
    struct,
    substring,
    to_date,
    unix_micros,
    when,
    xxhash64,
)

from cartflow import folders
from cartflow.scratch import new_workspace_path
from cartflow.session import shuffle_partitions
from cartflow.sources import mounted
from cartflow.sources.topic import MESSAGE_FILE_OPTIONS

_LINES_PER_CHUNK = 200_000
_DELIVERY = "delivery"


def safe_file_name(file_name_col: str = "file_name") -> Column:
    """Hash a recorded file's name into one that is safe on every file system."""
    return md5(file_name_col)


def extract_safe_file_name(path_col: str = "file_name") -> Column:
    """Extract the :func:`safe_file_name` from the path of a restored file."""
    return regexp_extract(path_col, r"/file=([0-9a-f]+)(\.csv|/[^/]+)$", 1)


def restore_export_files(
    files_df: DataFrame, folder: str, delivery: Column | None = None
) -> None:
    """Write recorded export files to a new folder, with a subfolder for each ``delivery``.

    Files that were unreadable when recorded are restored as empty.
    """
    contents_df = files_df.select(
        (lit(0) if delivery is None else delivery).alias(_DELIVERY),
        safe_file_name().alias("file"),
        coalesce("file_text", lit("")).alias("text"),
    )
    if root := folders.mounted_path(files_df.sparkSession, folder):
        # Shard by hash prefix so tasks don't contend for a single directory lock.
        path_parts = col(_DELIVERY).cast("string"), substring("file", 1, 2), "file"
        path = format_string(f"{_DELIVERY}=%s/%s/file=%s.csv", *path_parts)
        mounted.write_files(contents_df.withColumn("path", path), root)
        return
    repartitioned_df = contents_df.repartition(
        shuffle_partitions(files_df.sparkSession), "file"
    )
    repartitioned_df.write.partitionBy(_DELIVERY, "file").text(folder)


def restore_click_files(
    lines_df: DataFrame, folder: str, delivery: Column | None = None
) -> None:
    """Write recorded click files to a new folder, with a subfolder for each ``delivery``.

    Large files are split into chunks that each repeat the header, so tasks write them in parallel.
    """
    chunk_id = floor(col("line_no") / _LINES_PER_CHUNK)
    chunked_df = lines_df.select(
        "file_name",
        (lit(0) if delivery is None else delivery).alias(_DELIVERY),
        concat_ws("-", safe_file_name(), chunk_id).alias("file"),
        "line_no",
        "line_text",
    )
    first_lines_df = chunked_df.groupBy("file_name", _DELIVERY, "file").agg(
        F.min(struct("line_no", "line_text")).alias("opening")
    )
    headers_df = (
        first_lines_df.withColumn(
            "header", F.min("opening").over(Window.partitionBy("file_name"))
        )
        .where(col("header.line_no") < col("opening.line_no"))
        .select("file_name", _DELIVERY, "file", "header.*")
    )
    (
        chunked_df.union(headers_df)
        .repartition(shuffle_partitions(lines_df.sparkSession), _DELIVERY, "file")
        .sortWithinPartitions(_DELIVERY, "file", "line_no")
        .select(_DELIVERY, "file", "line_text")
        .write.partitionBy(_DELIVERY, "file")
        .text(folder)
    )


def move_staged_deliveries(
    spark: SparkSession, staging_dir: str, folder: str
) -> Iterator[str]:
    """Move staged deliveries into a folder in order, yielding each label after its move."""
    for name in folders.list_directory(spark, staging_dir):
        column, _, label = name.partition("=")
        if column == _DELIVERY:
            folders.rename(spark, f"{staging_dir}/{name}", f"{folder}/{label}")
            yield label


def deliver(df: DataFrame, delivery: Column, folder: str) -> Iterator[str]:
    """Replay rows into a Parquet folder, one ``delivery`` value at a time."""
    spark = df.sparkSession
    staging_dir = new_workspace_path(spark, "deliveries")
    writer = df.withColumn(_DELIVERY, delivery).write.options(**MESSAGE_FILE_OPTIONS)
    writer.partitionBy(_DELIVERY).parquet(staging_dir)
    folders.create(spark, folder)
    return move_staged_deliveries(spark, staging_dir, folder)


def deliver_daily(messages_df: DataFrame, folder: str) -> Iterator[date]:
    """Replay messages into a topic folder, one UTC day of ``appended_at`` at a time."""
    return map(date.fromisoformat, deliver(messages_df, to_date("appended_at"), folder))


def label_early_or_late(df: DataFrame, time_col: str, *key_cols: str) -> Column:
    """Label rows ``early`` up to the midpoint of the time range and ``late`` after it.

    If all rows have the same timestamp, split them by a hash of the key columns instead.
    """
    split_exprs = unix_micros(time_col), xxhash64(*key_cols)
    bounds = [agg_fn(expr) for expr in split_exprs for agg_fn in (F.min, F.max)]
    min_ts, max_ts, min_hash, max_hash = df.agg(*bounds).first()
    expr, low, high = (
        (split_exprs[0], min_ts, max_ts)
        if min_ts != max_ts
        else (split_exprs[1], min_hash, max_hash)
    )
    return when(expr <= ((low or 0) + (high or 0)) // 2, "early").otherwise("late")
