"""The business report over scored carts: the KPI summary and the table behind each chart."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    floor,
    greatest,
    inline,
    least,
    lit,
    nullifzero,
    second,
    spark_partition_id,
    struct,
    try_divide,
    try_multiply,
    when,
)

from cartflow.functions.fields import finite_or_null
from cartflow.functions.measures import money_sum, revenue_measures, vip_measures
from cartflow.functions.scoring import is_hot, is_vip, segment
from cartflow.functions.times import seconds_between
from cartflow.operators.groups import with_every_group
from cartflow.operators.joins import lookup_join
from cartflow.operators.ordered import log_scale_block, with_preceding_aggregate
from cartflow.rules import SEGMENTS, VIP, Segments, VipRule
from cartflow.scratch import new_workspace_path
from cartflow.session import run_concurrently
from cartflow.sources import recorded
from cartflow.sources.exports import SNAPSHOT_FILES, newest_files, read_exports
from cartflow.sources.outputs import replace_table
from cartflow.sources.replay import restore_export_files

# Default as-of timestamp for reports on a recorded export folder.
RECORDING_CLOSED_AT = datetime(2025, 3, 3, 3, tzinfo=UTC)

# At or above this value, cents overflow the decimal type and doubles have no cent precision.
_MAX_EXACT_VALUE = 1e28


def totals(
    scored: DataFrame, segments: Segments = SEGMENTS, vip: VipRule = VIP
) -> DataFrame:
    """Aggregate scored carts into one row of totals, with the latest processing time."""
    at_risk, recoverable = revenue_measures(segments)
    segment_col = segment(segments=segments)
    segment_counts = [
        count_if(segment_col == label).alias(f"{label}_carts")
        for label in segments.labels
    ]
    num_carts = count("*").alias("abandoned_carts")
    last_processed_at = F.max("processed_at").alias("last_processed_at")
    return scored.agg(
        num_carts,
        at_risk,
        *segment_counts,
        recoverable,
        *vip_measures(vip),
        last_processed_at,
    )


def latency(as_of: Column) -> Column:
    """Return the seconds from ``last_processed_at`` to ``as_of``, clamped to a minimum of 0."""
    age = seconds_between("last_processed_at", as_of)
    return when(age < 0, 0.0).otherwise(age)


def _with_latency(kpis: DataFrame, now: datetime | None) -> DataFrame:
    age = latency(lit(now) if now else current_timestamp())
    return kpis.withColumn("latency_seconds", age).drop("last_processed_at")


def headline(
    scored: DataFrame,
    now: datetime | None = None,
    segments: Segments = SEGMENTS,
    vip: VipRule = VIP,
) -> DataFrame:
    """Return a one-row KPI summary. Latency is the latest row's age at ``now``, and at least 0."""
    return _with_latency(totals(scored, segments, vip), now)


def read_kpi_summary(
    spark: SparkSession, output_dir: str, now: datetime | None = None
) -> DataFrame:
    """Read a saved KPI summary. Latency is computed at read time to expose a stalled scorer."""
    return _with_latency(spark.read.parquet(f"{output_dir}/headline"), now)


def segment_shares(scored: DataFrame, segments: Segments = SEGMENTS) -> DataFrame:
    """Compute each segment's cart count and share, excluding scores outside all segments."""
    segment_col = segment(segments=segments)
    total = count(segment_col)
    rows = [
        struct(
            lit(label).alias("segment"),
            count_if(segment_col == label).alias("carts"),
            try_divide(count_if(segment_col == label), total).alias("share"),
        )
        for label in segments.labels
    ]
    return scored.agg(array(*rows).alias("rows")).select(inline("rows"))


def segment_totals(scored: DataFrame) -> DataFrame:
    """Aggregate cart count, cart value and VIP metrics for every segment."""
    labelled = scored.withColumn("segment", segment()).where(col("segment").isNotNull())
    num_carts = count("propensity_score").alias("carts")
    return (
        with_every_group(labelled, "segment", SEGMENTS.labels)
        .groupBy("segment")
        .agg(num_carts, money_sum().alias("cart_value"), *vip_measures())
    )


def scatter_points(scored: DataFrame, segments: Segments = SEGMENTS) -> DataFrame:
    """Return one point per cart for the scatter plot of views against value."""
    output_cols = (
        "user_id",
        "view_count",
        "total_cart_value",
        "propensity_score",
        "cart_count",
    )
    return scored.select(*output_cols, segment(segments=segments).alias("segment"))


def scatter_grid(scored: DataFrame, value_step: int = 100) -> DataFrame:
    """Bin carts by view count and value, so the chart can be rendered at any data size."""
    bin_index = floor(col("total_cart_value") / value_step)
    value_from = try_multiply(bin_index, lit(value_step)).alias("value_from")
    valid_carts = scored.dropna(subset=["view_count", "total_cart_value"])
    return valid_carts.groupBy("view_count", value_from).agg(
        count("*").alias("carts"),
        coalesce(F.sum("cart_count"), lit(0)).alias("cart_events"),
        avg("propensity_score").alias("mean_score"),
        (count_if(is_hot()) / count("*")).alias("hot_share"),
    )


def rows_by_second(scored: DataFrame) -> DataFrame:
    """Count rows per second-of-minute of ``processed_at`` to show the batch cadence."""
    timestamped = scored.where(col("processed_at").isNotNull())
    return timestamped.groupBy(second("processed_at").alias("sec")).agg(
        count("*").alias("row_count")
    )


def ranked_vips(scored: DataFrame, rule: VipRule = VIP) -> DataFrame:
    """Rank all VIP carts by descending value. Ties share a rank and leave a gap, as in SQL RANK."""
    output_cols = ("user_id", "total_cart_value", "propensity_score", "cart_count")
    vips = scored.where(is_vip(rule)).select(*output_cols)
    value_counts = vips.groupBy("total_cart_value").agg(count("*").alias("carts"))
    sort_key = -col("total_cart_value")
    cumulative_counts = with_preceding_aggregate(
        value_counts, "greater", F.sum, "carts", sort_key, log_scale_block(sort_key)
    )
    rank = (coalesce("greater", lit(0)) + 1).alias("value_rank")
    ranked = lookup_join(
        vips,
        cumulative_counts.select("total_cart_value", rank),
        ["total_cart_value"],
        "inner",
    )
    # The partition ID acts as a salt, so the sort can spread even identical rows across tasks.
    return ranked.select("value_rank", *output_cols).orderBy(
        "value_rank", *output_cols, spark_partition_id()
    )


def _to_cents(value: Column) -> Column:
    return (value.try_cast("decimal(30,2)") * 100).cast("decimal(30,0)")


def value_histogram(scored: DataFrame, bins: int = 50) -> DataFrame:
    """Count carts in equal-width bins between the minimum and maximum value, omitting empty bins.

    Bins are computed in whole cents, so a value on an edge always goes to the upper bin. Only the
    last bin includes its upper edge. Falls back to floating point if any value is too large for
    exact decimal arithmetic.
    """
    value = col("total_cart_value")
    valid_carts = scored.where(finite_or_null(value).isNotNull())
    extent = valid_carts.agg(
        struct(F.min(value).alias("low"), F.max(value).alias("high"))
    )
    low = col("extent.low")
    high = col("extent.high")
    is_exact = greatest(-low, high) < _MAX_EXACT_VALUE
    range_cents = _to_cents(high) - _to_cents(low)
    bin_width = high / bins - low / bins
    exact_index = call_function(
        "div", (_to_cents(value) - _to_cents(low)) * bins, nullifzero(range_cents)
    )
    approx_index = floor(try_divide(value / bins - low / bins, bin_width) * bins)
    bin_index = coalesce(when(is_exact, exact_index).otherwise(approx_index), lit(0))

    def compute_bin_edge(edge_index: Column) -> Column:
        scaled_edge = (
            _to_cents(low) * bins + edge_index.cast("decimal(6,0)") * range_cents
        ).cast("double")
        approx_edge = low / bins * (bins - edge_index) + high / bins * edge_index
        return when(is_exact, scaled_edge / (100 * bins)).otherwise(approx_edge)

    return (
        valid_carts.groupBy(value)
        .agg(count("*").alias("carts"))
        .withColumn("extent", extent.scalar())
        .groupBy(least(bin_index + 1, lit(bins)).cast("int").alias("bin"), "extent")
        .agg(F.sum("carts").alias("carts"))
        .select(
            "bin",
            compute_bin_edge(col("bin") - 1).alias("lo"),
            compute_bin_edge(col("bin")).alias("hi"),
            "carts",
        )
    )


def refresh_report(
    spark: SparkSession,
    export_dir: str,
    output_dir: str,
    file_count: int | None = SNAPSHOT_FILES,
    now: datetime | None = None,
    segments: Segments = SEGMENTS,
    vip: VipRule = VIP,
) -> dict[str, DataFrame]:
    """Overwrite the report tables in ``output_dir`` from the latest ``file_count`` export files.

    All files are used if ``file_count`` is None. They are read once into ``<output_dir>/snapshot``,
    so the tables stay consistent even while the scorer writes more. Read the saved KPI summary with
    :func:`read_kpi_summary`.
    """
    snapshot = replace_table(
        read_exports(spark, export_dir, file_count), output_dir, "snapshot"
    )
    table_builders = {
        "headline": partial(totals, segments=segments, vip=vip),
        "segment_distribution": partial(segment_shares, segments=segments),
        "engagement_points": partial(scatter_points, segments=segments),
        "throughput": rows_by_second,
        "vip_ranking": partial(ranked_vips, rule=vip),
        "value_histogram": value_histogram,
    }

    def write_table(name: str) -> DataFrame:
        return replace_table(table_builders[name](snapshot), output_dir, name)

    tables = dict(
        zip(table_builders, run_concurrently(spark, write_table, table_builders))
    )
    return tables | {"headline": _with_latency(tables["headline"], now)}


def report_refresh(
    spark: SparkSession, data_dir: str, now: datetime = RECORDING_CLOSED_AT
) -> DataFrame:
    """Rebuild the whole report from the latest 100 export files and return its KPI summary.

    One row: cart count, revenue at risk, segment sizes, recoverable revenue, VIP totals, and the
    age of the latest exported row at ``now``.
    """
    report_dir = new_workspace_path(spark, "report")
    files = recorded.export_files(spark, data_dir)
    # Restored files lose their modification times, so select the latest from the recorded listing.
    latest_files = files.join(
        broadcast(newest_files(files, SNAPSHOT_FILES)), "file_name", "semi"
    )
    restore_export_files(latest_files, f"{report_dir}/exports")
    return refresh_report(spark, f"{report_dir}/exports", report_dir, None, now)[
        "headline"
    ]


def archive_kpi_summary(
    spark: SparkSession, data_dir: str, now: datetime = RECORDING_CLOSED_AT
) -> DataFrame:
    """Compute the report's KPIs, VIP totals and latency over the whole archive.

    One row, with the same schema as the refreshed report's KPI summary.
    """
    return headline(recorded.scored_archive(spark, data_dir), now)


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archived carts in the cold, warm and hot segments.

    Always three rows, whose shares add up to 1 unless there are no carts.
    """
    return segment_shares(recorded.scored_archive(spark, data_dir))


def engagement_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every archived cart with its views, value and segment.

    One row per archived row. The segment is null for a score outside all segments.
    """
    return scatter_points(recorded.scored_archive(spark, data_dir))


def engagement_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the archive into a grid of view counts and cart value bins of width 100.

    One row per non-empty cell, with its cart count, cart event count, mean score and hot share.
    """
    return scatter_grid(recorded.scored_archive(spark, data_dir))


def throughput_by_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archived rows written in each second of the minute.

    One row per observed second from 0 to 59, aggregated across all minutes.
    """
    return rows_by_second(recorded.scored_archive(spark, data_dir))


def vip_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all archived carts worth at least 500 with a score of at least 75.

    One row per qualifying cart, with no row limit. Rank 1 is the most valuable.
    """
    return ranked_vips(recorded.scored_archive(spark, data_dir))


def cart_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of archived cart values with 50 equal-width bins.

    One row per non-empty bin, numbered from 1, with its edges ``lo`` and ``hi``.
    """
    return value_histogram(recorded.scored_archive(spark, data_dir))
