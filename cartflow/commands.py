"""CLI commands for the jobs. Each parameter after ``spark`` maps to an option of the same name."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartflow.catalog import all_queries
from cartflow.models.score_weights import ScoreWeights
from cartflow.operators.events import timed_events
from cartflow.plans import archive as tables
from cartflow.plans import ingest as loading
from cartflow.plans.backfill import backfill_abandoned, backfill_scored
from cartflow.plans.freshness import folder_latency_history
from cartflow.plans.lateness import audit_daily_runs
from cartflow.plans.quality import validate_archive
from cartflow.plans.report import read_kpi_summary, refresh_report
from cartflow.plans.shoppers import write_audience
from cartflow.rules import SCORING, WINDOWING, ScoringRules, Windowing
from cartflow.schemas import SCORED_EXPORT
from cartflow.scratch import stored
from cartflow.sources.click_files import ClickFiles, read_clicks
from cartflow.sources.exports import SNAPSHOT_FILES, read_exports, union_exports
from cartflow.sources.outputs import read_csv, replace_table
from cartflow.sources.partitioned import PartitionedTable
from cartflow.sources.topic import Topic
from cartflow.streaming import (
    alerts,
    detector,
    enrichment,
    flow,
    landing,
    scorer,
    serving,
    timeouts,
    visits,
)
from cartflow.streaming.health import HealthLog
from cartflow.streaming.repair import repair_table, load_new_exports
from cartflow.streaming.runner import Trigger, wait_for

# A command may return a summary for the CLI to print.
Command = Callable[..., DataFrame | str | None]

COMMANDS: dict[str, Command] = {}

# Additional streaming jobs. Each takes a topic, an output directory, a checkpoint and a trigger.
STREAMS = {
    "land": landing.start_landing,
    "guarded-detector": detector.start_guarded_detector,
    "deduplicating-scorer": scorer.start_deduplicating_scorer,
    "rolling-revenue": scorer.start_rolling_revenue,
    "vip-alerts": alerts.start_vip_alerts,
    "visits": visits.start_visit_detector,
    "cart-timeouts": timeouts.start_cart_timeouts,
    "open-carts": serving.start_open_carts,
}


def _command(function: Command) -> Command:
    COMMANDS[function.__name__] = function
    return function


def _read_events(spark: SparkSession, clicks: str) -> DataFrame:
    return timed_events(read_clicks(spark, clicks))


def _read_scored_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(SCORED_EXPORT).parquet(table).select(*SCORED_EXPORT.names)


@_command
def audit(spark: SparkSession, clicks: str, output: str) -> DataFrame:
    """Check click files for missing fields and rows with the wrong column count."""
    audit_df = loading.audit_files(ClickFiles.at(spark, clicks))
    return replace_table(audit_df, output, "click_file_audit")


@_command
def ingest(
    spark: SparkSession,
    clicks: str,
    topic: Topic,
    row_cap: int = 0,
    journal: str | None = None,
) -> str:
    """Publish click files to the topic as JSON messages."""
    return str(loading.ingest(spark, clicks, topic, row_cap, journal))


@_command
def detect(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    trigger: Trigger = None,
    window_seconds: int = WINDOWING.seconds,
    lateness_seconds: int = WINDOWING.lateness_seconds,
) -> None:
    """Detect abandoned carts from the topic and stream them to a CSV directory."""
    windowing = Windowing(window_seconds, lateness_seconds)
    wait_for(
        detector.start_detector(spark, topic, output, checkpoint, trigger, windowing)
    )


@_command
def score(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    trigger: Trigger = scorer.SCORER_TRIGGER,
    rules: ScoringRules = SCORING,
    window_seconds: int = WINDOWING.seconds,
    lateness_seconds: int = WINDOWING.lateness_seconds,
    health_log: str | None = None,
) -> None:
    """Stream abandoned carts from the topic to a CSV directory with their values and scores."""
    windowing = Windowing(window_seconds, lateness_seconds)
    start_query = partial(
        scorer.start_scorer, spark, topic, output, checkpoint, trigger, rules, windowing
    )
    if health_log:
        with HealthLog(spark, topic, health_log).watching(
            start_query
        ) as streaming_query:
            wait_for(streaming_query)
    else:
        wait_for(start_query())


@_command
def report(
    spark: SparkSession,
    exports: str,
    output: str,
    files: int = SNAPSHOT_FILES,
    now: datetime | None = None,
) -> DataFrame:
    """Rebuild the report tables from the latest export files."""
    return refresh_report(spark, exports, output, files or None, now)["headline"]


@_command
def headline(
    spark: SparkSession, report: str, now: datetime | None = None
) -> DataFrame:
    """Show a saved report's KPI summary and current latency."""
    return read_kpi_summary(spark, report, now)


@_command
def latency(
    spark: SparkSession,
    exports: str,
    output: str,
    files: int = SNAPSHOT_FILES,
    now: datetime | None = None,
) -> DataFrame:
    """Save the full report latency history for an export directory."""
    history_df = folder_latency_history(spark, exports, files or None, now)
    return replace_table(history_df, output, "latency_history")


@_command
def run(spark: SparkSession, clicks: str, topic: Topic, output: str) -> DataFrame:
    """Run click ingestion, scoring and segment aggregation sequentially."""
    return flow.run_flow(spark, clicks, topic, output)


@_command
def live(
    spark: SparkSession,
    clicks: str,
    topic: Topic,
    output: str,
    files: int = SNAPSHOT_FILES,
) -> None:
    """Run ingestion, scoring and reporting concurrently as click files arrive in a directory."""
    wait_for(*flow.LiveFlow(spark, clicks, topic, output, files or None).start())


@_command
def backfill(
    spark: SparkSession, clicks: str, output: str, rules: ScoringRules = SCORING
) -> None:
    """Backfill the abandoned and scored cart exports in batch, without dropping late events."""
    events_df = _read_events(spark, clicks)
    backfill_abandoned(events_df, output)
    backfill_scored(events_df, output, rules)


@_command
def pending(
    spark: SparkSession, checkpoint: str, output: str, rules: ScoringRules = SCORING
) -> DataFrame:
    """Save the carts whose windows are still open in a scorer's checkpoint."""
    return replace_table(
        scorer.pending_carts(spark, checkpoint, rules), output, "pending_carts"
    )


@_command
def late(spark: SparkSession, topic: Topic, output: str) -> DataFrame:
    """Count and save the late messages dropped by daily runs of the streaming jobs."""
    return audit_daily_runs(topic.read(spark), output)


@_command
def repair(
    spark: SparkSession, exports: str, topic: Topic, since: datetime, output: str
) -> DataFrame:
    """Maintain a table of exported carts, corrected for late-arriving events."""
    table = PartitionedTable.by_window_day(
        spark, f"{output}/repaired_carts", SCORED_EXPORT
    )
    load_new_exports(table, read_csv(spark, exports, SCORED_EXPORT))
    return repair_table(table, topic.read(spark), since).groupBy("action").count()


@_command
def archive(
    spark: SparkSession, export_folders: Sequence[str], output: str
) -> DataFrame:
    """Upsert rows from export directories into the scored cart archive."""
    exports_df = union_exports(
        *[read_exports(spark, folder) for folder in export_folders]
    )
    return tables.CartArchive(spark, output).merge(exports_df).groupBy("action").count()


@_command
def validate(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Split a table of scored carts into valid and quarantined rows."""
    return validate_archive(_read_scored_table(spark, table), output)


@_command
def rescore(
    spark: SparkSession, table: str, output: str, rules: ScoringRules = SCORING
) -> DataFrame:
    """Rescore a table of carts and write a copy with both the old and new scores."""
    return tables.rescore(_read_scored_table(spark, table), output, rules)


@_command
def features(spark: SparkSession, clicks: str, delivery: str, output: str) -> None:
    """Load a delivery of click files into the feature table."""
    tables.FeatureTable(spark, f"{output}/features").add(
        delivery, _read_events(spark, clicks)
    )


@_command
def audience(spark: SparkSession, clicks: str, output: str) -> DataFrame:
    """Write the retargeting audience of users with a high-propensity cart."""
    return write_audience(_read_events(spark, clicks), output)


@_command
def train(spark: SparkSession, clicks: str, model: str) -> DataFrame:
    """Fit and save the scoring weights using purchases in historical click files."""
    weights = ScoreWeights.from_history(_read_events(spark, clicks))
    weights.save(spark, model)
    return weights.as_table(spark)


@_command
def predict(
    spark: SparkSession,
    topic: Topic,
    model: str,
    output: str,
    checkpoint: str,
    trigger: Trigger = scorer.SCORER_TRIGGER,
) -> None:
    """Stream abandoned carts with purchase probabilities predicted by a saved model."""
    wait_for(
        enrichment.start_model_scorer(spark, topic, output, checkpoint, model, trigger)
    )


@_command
def enrich(
    spark: SparkSession,
    topic: Topic,
    clicks: str,
    before: datetime,
    output: str,
    checkpoint: str,
    trigger: Trigger = scorer.SCORER_TRIGGER,
) -> None:
    """Stream scored carts enriched with each user's purchase history from click files."""
    history_df = stored(
        enrichment.purchase_history(_read_events(spark, clicks), before)
    )
    wait_for(
        enrichment.start_history_enrichment(
            spark, topic, output, checkpoint, history_df, trigger
        )
    )


@_command
def totals(
    spark: SparkSession,
    exports: str,
    output: str,
    checkpoint: str,
    trigger: Trigger = None,
) -> None:
    """Maintain cumulative totals per segment as export files arrive."""
    wait_for(serving.start_live_totals(spark, exports, output, checkpoint, trigger))


@_command
def stream(
    spark: SparkSession,
    job: str,
    topic: Topic,
    output: str,
    checkpoint: str,
    trigger: Trigger = None,
) -> None:
    """Run an additional streaming job on the topic, using its default trigger unless overridden."""
    options = {"trigger": trigger} if trigger else {}
    queries = STREAMS[job](spark, topic, output, checkpoint, **options)
    wait_for(*(queries if isinstance(queries, list) else [queries]))


@_command
def query(
    spark: SparkSession, name: str, data: str, output: str | None = None
) -> DataFrame:
    """Run a built-in query on a directory of recorded tables and optionally save the result."""
    result_df = all_queries()[name](spark, data)
    return replace_table(result_df, output, name) if output else result_df
