"""Data quality checks for issues in clicks, exports and the archive that silently alter results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    broadcast,
    coalesce,
    col,
    count_if,
    inline,
    length,
    lit,
    octet_length,
    struct,
    try_divide,
    when,
)

from cartflow.functions.fields import float_price, parse_timestamp
from cartflow.functions.measures import count_sum
from cartflow.functions.times import floor_time, plus_seconds
from cartflow.operators.groups import with_every_group
from cartflow.operators.joins import lookup_join
from cartflow.rules import EVENT_TYPES, SCORING, WINDOWING
from cartflow.schemas import CART_KEY, EVENT_FIELDS
from cartflow.scratch import new_workspace_path
from cartflow.sources import recorded
from cartflow.sources.exports import SNAPSHOT_FILES, file_health, newest_files
from cartflow.sources.lines import split_lines
from cartflow.sources.outputs import replace_table


def profile_fields(clicks: DataFrame) -> DataFrame:
    """Compute null, empty, invalid and distinct counts and the maximum length per event field.

    Rows are pre-aggregated by value, so each distinct string is parsed only once.
    """
    unpivoted = clicks.unpivot([], list(EVENT_FIELDS), "field_name", "text")
    value_counts = unpivoted.groupBy("field_name", "text").agg(
        F.count("*").alias("rows")
    )
    field, text = col("field_name"), col("text")
    is_invalid = (
        when(field == "event_time", parse_timestamp(text).isNull())
        .when(field == "price", float_price(text).isNull())
        .when(field == "event_type", ~text.isin(*EVENT_TYPES))
    )
    return (
        with_every_group(value_counts, "field_name", EVENT_FIELDS)
        .groupBy("field_name")
        .agg(
            count_sum("rows").alias("total_rows"),
            count_sum("rows", text.isNull()).alias("null_rows"),
            count_sum("rows", text == "").alias("empty_rows"),
            count_sum("rows", (text != "") & is_invalid).alias("invalid_rows"),
            count_if(text != "").alias("distinct_values"),
            F.max(length(text)).alias("max_length"),
        )
    )


def build_file_inventory(
    files: DataFrame, snapshot_files: int = SNAPSHOT_FILES
) -> DataFrame:
    """List each export file's status, row count, size and whether it is in the report snapshot."""
    size = octet_length("file_text").cast("long")
    file_sizes = files.select("file_name", size.alias("size_bytes"))
    latest_files = newest_files(files, snapshot_files).select(
        "file_name", lit(True).alias("taken")
    )
    fallback_status = when(col("size_bytes").isNull(), "unreadable").otherwise("empty")
    return (
        file_sizes.join(file_health(split_lines(files)), "file_name", "left")
        .join(broadcast(latest_files), "file_name", "left")
        .select(
            "file_name",
            coalesce("status", fallback_status).alias("status"),
            when(col("status") == "ok", col("records")).otherwise(0).alias("row_count"),
            "size_bytes",
            col("taken").isNotNull().alias("in_snapshot"),
        )
    )


def _build_validation_checks() -> dict[str, Column]:
    """Return the conditions every scored row must satisfy. A null result counts as a failure."""
    window_start = col("window_start")
    processed_at = col("processed_at")
    return {
        "window": window_start == floor_time(window_start, WINDOWING.seconds),
        "cart_count": col("cart_count") >= 1,
        "view_count": col("view_count") >= 0,
        "score": col("propensity_score").between(
            SCORING.score_floor, SCORING.score_cap
        ),
        "processed_at": processed_at
        >= coalesce(plus_seconds(window_start, WINDOWING.seconds), processed_at),
        "repeated_key": col("copies").isNull(),
    }


def validate_archive(archive: DataFrame, output_dir: str) -> DataFrame:
    """Split scored carts into clean and quarantined rows, and count the failures of each check.

    The ``verdict=clean`` and ``verdict=quarantine`` partitions of ``<output_dir>/checked`` are
    written in one pass. Each row lists the checks that it failed.
    """
    key_counts = archive.groupBy(*CART_KEY).agg(F.count("*").alias("copies"))
    checks = _build_validation_checks()
    failures = [
        when(~condition.eqNullSafe(True), name) for name, condition in checks.items()
    ]
    verdict = when(F.size("failed_checks") > 0, "quarantine").otherwise("clean")
    validated = (
        lookup_join(archive, key_counts.where(col("copies") > 1), CART_KEY)
        .select(
            *archive.columns, array_compact(array(*failures)).alias("failed_checks")
        )
        .withColumn("verdict", verdict)
    )
    checked_table = replace_table(validated, output_dir, "checked", ["verdict"])
    failure_counts = {
        name: count_if(array_contains("failed_checks", name)) for name in checks
    }
    summary_rows = [
        struct(
            lit(name).alias("check_name"),
            count.alias("failed_rows"),
            try_divide(count, F.count("*")).alias("failed_share"),
        )
        for name, count in failure_counts.items()
    ]
    return checked_table.agg(array(*summary_rows).alias("rows")).select(inline("rows"))


def click_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each field of the click history for missing and invalid values.

    One row per event field. Invalid means an unparseable timestamp or price, or an unknown event
    type; the jobs silently ignore all of these.
    """
    return profile_fields(recorded.click_log(spark, data_dir))


def export_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the export files with their status, and flag those that the report reads.

    One row per file. Only files with status ``ok`` contribute rows, but files of any status count
    toward the report's 100-file limit.
    """
    return build_file_inventory(recorded.export_files(spark, data_dir))


def validate_scored_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the archive against the scorer's invariants, and quarantine the rows that fail.

    One row per check: window alignment, valid counts, score range, processing time at or after the
    window end, and key uniqueness.
    """
    archive = recorded.scored_archive(spark, data_dir)
    return validate_archive(archive, new_workspace_path(spark, "validation"))
