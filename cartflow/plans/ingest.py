"""Validate raw click files and ingest them into the event topic."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    col,
    count,
    count_if,
    from_json,
    inline,
    lit,
    size,
    struct,
    to_json,
    when,
)

from cartflow import folders
from cartflow.functions.csv_cells import cell_count
from cartflow.functions.fields import is_type
from cartflow.functions.measures import count_sum
from cartflow.operators.events import decode_messages, encode_events
from cartflow.operators.groups import create_small_dataframe
from cartflow.operators.joins import lookup_join
from cartflow.rules import CART
from cartflow.schemas import CLICK_FIELDS, EVENT_FIELDS
from cartflow.scratch import new_workspace_path
from cartflow.sources import click_files, recorded
from cartflow.sources.click_files import (
    ClickFiles,
    is_within_cutoff,
    is_record,
    is_unsent,
)
from cartflow.sources.outputs import read_table, replace_table
from cartflow.sources.replay import restore_click_files
from cartflow.sources.topic import DEFAULT_TOPIC, FolderTopic, Topic

# Row caps for a trial run, a load test and a full load (0 means unlimited).
DEFAULT_ROW_CAPS = (1000, 1_000_000, 0)

_RUNS_SCHEMA = (
    "run_no int, file_name string, published bigint, already_sent bigint, left_out bigint, "
    "sent_through bigint"
)

# Line numbers depend on file split boundaries, so journaled runs use a fixed split size.
_JOURNAL_SPLIT_BYTES = 128 << 20


@dataclass(frozen=True)
class IngestResult:
    """Counts of the records an ingest run published and those its row cap excluded."""

    published: int
    left_out: int

    def __str__(self) -> str:
        cap_suffix = (
            f"; stopped by the row cap with {self.left_out} left out"
            if self.left_out
            else ""
        )
        return f"published {self.published} records{cap_suffix}"


def to_json_payloads(records: DataFrame) -> DataFrame:
    """Serialize each record to a JSON ``payload`` with every column in its file's header."""
    return click_files.with_fields(records).select(
        to_json("fields").cast("binary").alias("payload")
    )


def ingest(
    spark: SparkSession,
    input_path: str,
    topic: Topic,
    row_cap: int | None = None,
    journal: str | None = None,
) -> IngestResult:
    """Publish all click file records, or only the first ``row_cap`` by file name and line number.

    With a ``journal`` folder, resumes where the previous run stopped. Blocks until every message
    is delivered, and raises ``FileNotFoundError`` if there is no input.
    """
    if journal:
        files = ClickFiles.at(spark, input_path, _JOURNAL_SPLIT_BYTES)
        return IngestJournal(spark, journal).run(files, topic, row_cap)
    files = ClickFiles.at(spark, input_path)
    cutoff = files.stops([row_cap])[row_cap]
    if cutoff:
        files = files.only(col("file_name") <= cutoff.file_name)
    observation = Observation()
    payloads = to_json_payloads(files.records().where(is_within_cutoff(cutoff)))
    topic.publish(payloads.observe(observation, count("*").alias("records")))
    return IngestResult(observation.get["records"], cutoff.left_out if cutoff else 0)


@dataclass(frozen=True)
class IngestJournal:
    """A folder-backed journal of per-file publish offsets. Concurrent runs are not supported.

    Each run's plan is saved before anything is published. If a run is interrupted, the next one
    first replays its records with the same idempotency key, which a folder topic deduplicates on.
    """

    spark: SparkSession
    folder: str

    def run(
        self, files: ClickFiles, topic: Topic, row_cap: int | None = None
    ) -> IngestResult:
        """Publish the records not sent by previous runs, up to ``row_cap`` if set."""
        planned_runs = folders.list_directory(self.spark, f"{self.folder}/planned")
        last_run_no = max(map(int, filter(str.isdigit, planned_runs)), default=0)
        if last_run_no and not folders.exists(
            self.spark, f"{self.folder}/sent/{last_run_no}"
        ):
            self._send(last_run_no, files, topic)
        self._plan(last_run_no + 1, files, row_cap)
        return self._send(last_run_no + 1, files, topic)

    def runs(self) -> DataFrame:
        """Return the published, already-sent and excluded record counts for each run and file."""
        return read_table(self.spark, f"{self.folder}/runs", _RUNS_SCHEMA)

    def _resumed(self, files: ClickFiles, run_no: int) -> ClickFiles:
        previous_runs = self.runs().where(col("run_no") < run_no).groupBy("file_name")
        return files.after(
            previous_runs.agg(F.max("sent_through").alias("sent_through"))
        )

    def _plan(self, run_no: int, files: ClickFiles, row_cap: int | None) -> None:
        remaining = self._resumed(files, run_no)
        should_publish = is_unsent() & is_within_cutoff(
            remaining.stops([row_cap])[row_cap]
        )
        plan = (
            remaining.with_headers()
            .groupBy("file_name")
            .agg(
                count_if(should_publish).alias("published"),
                count_if(is_record() & ~is_unsent()).alias("already_sent"),
                count_if(is_unsent() & ~should_publish).alias("left_out"),
                F.max(when(should_publish, col("line_no"))).alias("sent_through"),
            )
        )
        replace_table(plan, f"{self.folder}/runs", f"run_no={run_no}")
        folders.write_text_atomic(
            self.spark, f"{self.folder}/planned/{run_no}", uuid.uuid4().hex
        )

    def _send(self, run_no: int, files: ClickFiles, topic: Topic) -> IngestResult:
        plan = self.runs().where(col("run_no") == run_no)
        result = IngestResult(
            *plan.agg(count_sum("published"), count_sum("left_out")).first()
        )
        if result.published:
            end_offsets = plan.select(
                "file_name", col("sent_through").alias("last_due")
            )
            records = lookup_join(
                self._resumed(files, run_no).records(),
                end_offsets,
                ["file_name"],
                "inner",
            )
            idempotency_key = folders.read_text_file(
                self.spark, f"{self.folder}/planned/{run_no}"
            )
            topic.publish(
                to_json_payloads(records.where(col("line_no") <= col("last_due"))),
                idempotency_key,
            )
        folders.write_text_atomic(self.spark, f"{self.folder}/sent/{run_no}")
        return result


def audit_files(files: ClickFiles) -> DataFrame:
    """Compare each file's header to the event schema, and count its blank and malformed lines."""
    is_data_row = is_record()
    cell_count_diff = cell_count("line_text") - size("header_cells")
    is_after_header = col("line_no") > col("header_no")
    conditions = {
        "blank_lines": is_after_header & (col("line_text") == ""),
        "records": is_data_row,
        "short_records": is_data_row & (cell_count_diff < 0),
        "long_records": is_data_row & (cell_count_diff > 0),
        "repeated_headers": is_data_row & (col("line_text") == col("header_text")),
    }
    file_stats = (
        files.with_headers()
        .groupBy("file_name", "header_cells")
        .agg(
            *[count_if(condition).alias(name) for name, condition in conditions.items()]
        )
    )
    missing_fields = array_except(lit(list(EVENT_FIELDS)), "header_cells")
    extra_fields = F.filter("header_cells", lambda name: ~name.isin(*EVENT_FIELDS))
    return file_stats.select(
        "file_name",
        size("header_cells").alias("header_columns"),
        array_join(missing_fields, ",").alias("missing_fields"),
        array_join(extra_fields, ",").alias("extra_fields"),
        *conditions,
    )


def evaluate_row_caps(files: ClickFiles, row_caps: Sequence[int]) -> DataFrame:
    """Return the record count and last line that would be ingested for each row cap and file."""
    cap_filters = {
        cap: is_within_cutoff(cutoff) for cap, cutoff in files.stops(row_caps).items()
    }
    cap_metrics = [
        struct(
            lit(cap).cast("long").alias("row_cap"),
            count_if(is_included).alias("admitted"),
            F.max(when(is_included, col("line_no"))).alias("last_line_no"),
            count_if(~is_included).alias("left_out"),
        )
        for cap, is_included in cap_filters.items()
    ]
    file_stats = (
        files.records().groupBy("file_name").agg(array(*cap_metrics).alias("outcomes"))
    )
    return (
        file_stats.select("file_name", inline("outcomes"))
        .where(col("admitted") > 0)
        .select("row_cap", "file_name", "admitted", "last_line_no", "left_out")
    )


def ingest_clicks_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all recorded click files and read the messages back from the topic.

    Returns one row per message, with the source fields as raw strings and the number of payload
    keys. Fields missing from the source file or line are null.
    """
    folder = new_workspace_path(spark, "ingest")
    topic = FolderTopic(f"{folder}/{DEFAULT_TOPIC}")
    restore_click_files(recorded.click_lines(spark, data_dir), f"{folder}/clicks")
    ingest(spark, f"{folder}/clicks", topic)
    payload_map = from_json(col("payload").cast("string"), "map<string, string>")
    messages = topic.read(spark).select(payload_map.alias("fields"))
    return messages.select(
        *click_files.field_columns(), size("fields").alias("key_count")
    )


def republish_click_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored clicks to a new topic, e.g. to backfill a consumer, and read them back.

    The result matches the click history exactly, including nulls and duplicates.
    """
    topic = FolderTopic(new_workspace_path(spark, DEFAULT_TOPIC))
    topic.publish(encode_events(recorded.click_log(spark, data_dir)))
    return decode_messages(topic.read(spark), CLICK_FIELDS).select(*CLICK_FIELDS)


def click_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the click files into one table with the click history schema, bypassing the topic.

    Returns one row of strings per record. Blank cells are empty strings; missing cells and columns
    are null.
    """
    folder = new_workspace_path(spark, "clicks")
    restore_click_files(recorded.click_lines(spark, data_dir), folder)
    return click_files.read_clicks(spark, folder)


def click_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the click files for missing fields and malformed or blank lines before ingestion.

    Returns one row per file. A file with a missing field would be ingested without error, and its
    carts would then be silently missed or undervalued.
    """
    return audit_files(ClickFiles.in_table(recorded.click_lines(spark, data_dir)))


def ingest_row_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview ingestion with a cap of 1,000 records, a cap of 1,000,000 and no cap.

    Returns one row per cap and contributing file. Records are ordered by file name and line number,
    so ``last_line_no`` is the offset after which a later load should resume.
    """
    files = ClickFiles.in_table(recorded.click_lines(spark, data_dir))
    return evaluate_row_caps(files, DEFAULT_ROW_CAPS)


def ingest_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the click files in three runs, the first capped at half, and summarize each run.

    Returns one row per run and file, with the topic's message and cart event counts after the run.
    The second run publishes the remaining records, and the third publishes nothing.
    """
    folder = new_workspace_path(spark, "receipts")
    topic = FolderTopic(f"{folder}/{DEFAULT_TOPIC}")
    journal = IngestJournal(spark, folder)
    topic.create(spark)
    files = ClickFiles.in_table(recorded.click_lines(spark, data_dir))
    run_stats = []
    for run_no, row_cap in enumerate(
        [(files.records().count() + 1) // 2, None, None], 1
    ):
        result = journal.run(files, topic, row_cap)
        messages = decode_messages(topic.read(spark), ["event_type"])
        topic_counts = messages.agg(count("*"), count_if(is_type(CART))).first()
        run_stats.append((run_no, result.left_out > 0, *topic_counts))
    schema = "run_no int, stopped_by_cap boolean, messages_in_topic bigint, carts_in_topic bigint"
    return (
        journal.runs()
        .drop("sent_through")
        .join(create_small_dataframe(spark, run_stats, schema), "run_no")
    )
