"""Report freshness over the full history of an export folder."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    struct,
    timestamp_seconds,
    to_date,
    unix_date,
    unix_micros,
)

from cartflow import folders
from cartflow.operators.groups import create_small_dataframe
from cartflow.operators.ordered import (
    top_per_group,
    with_preceding_aggregate,
    with_trailing_windows,
)
from cartflow.plans.report import RECORDING_CLOSED_AT, latency
from cartflow.scratch import checkpointed
from cartflow.sources import recorded
from cartflow.sources.exports import (
    SNAPSHOT_FILES,
    list_files,
    parse_exports,
    read_exports,
)
from cartflow.sources.lines import split_lines


def latency_history(
    file_listing: DataFrame,
    scored_carts: DataFrame,
    file_count: int | None,
    now: datetime,
) -> DataFrame:
    """Compute the snapshot row count and start and end latency for each period between arrivals.

    ``file_listing`` holds each file's ``file_name`` and ``modified_at``, and ``scored_carts`` holds
    their rows. Files are indexed from oldest to newest, so a snapshot is a sliding window of
    ``file_count`` files, or all files to date if ``file_count`` is None.
    """
    file_stats = scored_carts.groupBy("file_name").agg(
        count("*").alias("carts"), F.max("processed_at").alias("newest")
    )
    existing_files = file_listing.select("file_name", "modified_at").where(
        col("modified_at") <= now
    )
    files = existing_files.join(file_stats, "file_name", "left").fillna(0, ["carts"])
    snapshots = (
        _overall_running_totals(files)
        if file_count is None
        else _filter_snapshot_candidates(files, file_count)
    )
    time_desc = -unix_micros("modified_at")
    day_desc = -unix_date(to_date("modified_at"))
    periods = with_preceding_aggregate(
        checkpointed(snapshots), "next", F.min, "modified_at", time_desc, day_desc
    )
    start = col("modified_at")
    end = coalesce("next", lit(now))
    return periods.select(
        start.alias("period_start"),
        end.alias("period_end"),
        "abandoned_carts",
        "last_processed_at",
        latency(start).alias("start_latency_seconds"),
        latency(end).alias("end_latency_seconds"),
    )


def _overall_running_totals(files: DataFrame) -> DataFrame:
    arrivals = files.groupBy("modified_at").agg(
        F.sum("carts").alias("carts"), F.max("newest").alias("newest")
    )
    day = to_date("modified_at")
    running_totals = with_preceding_aggregate(
        checkpointed(arrivals), "earlier", F.sum, "carts", "modified_at", day
    )
    return with_preceding_aggregate(
        running_totals, "older", F.max, "newest", "modified_at", day
    ).select(
        "modified_at",
        (col("carts") + coalesce("earlier", lit(0))).alias("abandoned_carts"),
        greatest("newest", "older").alias("last_processed_at"),
    )


def _filter_snapshot_candidates(files: DataFrame, file_count: int) -> DataFrame:
    """Aggregate the latest ``file_count`` files as of each arrival time.

    Among files with the same timestamp, only the first ``file_count`` by name can be in a snapshot.
    """
    candidates = checkpointed(
        top_per_group(files, ["modified_at"], ["file_name"], file_count, "by_name")
    )
    sort_key = struct("modified_at", -col("by_name"))
    with_increment = candidates.withColumn("one", lit(1))
    indexed_files = with_preceding_aggregate(
        with_increment, "older", F.sum, "one", sort_key, to_date("modified_at")
    )

    def build_snapshot_aggs(index_window: WindowSpec) -> dict[str, Column]:
        frame = index_window.rangeBetween(1 - file_count, 0)
        return {
            "abandoned_carts": F.sum("carts").over(frame),
            "last_processed_at": F.max("newest").over(frame),
        }

    # Use the file index as a timestamp in seconds, so an N-second window covers N files.
    series = indexed_files.withColumn(
        "place", timestamp_seconds(coalesce("older", lit(0)))
    )
    snapshots = with_trailing_windows(
        series, "place", file_count, build_snapshot_aggs
    ).where(col("by_name") == 1)
    return snapshots.select("modified_at", "abandoned_carts", "last_processed_at")


def folder_latency_history(
    spark: SparkSession,
    export_folder: str,
    file_count: int | None = SNAPSHOT_FILES,
    now: datetime | None = None,
) -> DataFrame:
    """Return the :func:`latency_history` of an export folder, or no rows if it doesn't exist."""
    if folders.exists(spark, export_folder):
        file_listing = list_files(spark, export_folder)
    else:
        file_listing = create_small_dataframe(
            spark, [], "file_name string, modified_at timestamp"
        )
    scored_carts = read_exports(spark, export_folder)
    return latency_history(
        file_listing, scored_carts, file_count, now or datetime.now(UTC)
    )


def report_latency_history(
    spark: SparkSession, data_dir: str, now: datetime = RECORDING_CLOSED_AT
) -> DataFrame:
    """Track report latency across file arrivals to detect a stalled scoring job.

    Returns one row per period between consecutive arrivals, plus one from the last arrival to
    ``now``. Each row has the cart count of the latest 100 files and the age of their latest record
    at the start and end of the period.
    """
    files = recorded.export_files(spark, data_dir)
    return latency_history(
        files, parse_exports(split_lines(files)), SNAPSHOT_FILES, now
    )
