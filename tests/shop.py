"""Test data builders for clicks, messages and scored carts. All users and ids are synthetic."""

import json
from collections.abc import Callable, Iterable
from dataclasses import fields
from datetime import datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructType

from cartflow import ScoringRules, timed_events
from cartflow.schemas import CLICK, LINE, MESSAGE, SCORED_EXPORT, WHOLE_FILE, layout
from cartflow.sources.topic import FolderTopic
from cartflow.streaming.runner import AVAILABLE_NOW, wait_for

FIRST_DAY = datetime(2025, 3, 3)
EXPORT_HEADER = ",".join(SCORED_EXPORT.names)

_NUMERIC_TYPES = {int: IntegerType(), float: DoubleType()}
TABLE_SCHEMAS = {
    "click_log": CLICK,
    "topic_messages": MESSAGE,
    "click_lines": LINE,
    "scored_archive": SCORED_EXPORT,
    "export_files": WHOLE_FILE,
    "rule_sets": layout(
        rule_id=LongType(),
        **{field.name: _NUMERIC_TYPES[field.type] for field in fields(ScoringRules)},
    ),
}


def at(time_of_day: str, day: int = 0) -> datetime:
    """Return the naive UTC datetime for ``time_of_day``, ``day`` days after ``FIRST_DAY``."""
    return datetime.combine(FIRST_DAY + timedelta(day), time.fromisoformat(time_of_day))


def click(
    kind: str | None,
    when: str | datetime = "00:01",
    user: str | None = "ann",
    session: str | None = "s1",
    product: str | None = "1",
    price: str | None = "100.00",
    **others: str | None,
) -> dict:
    """Build a raw click event in the format the shop sends."""
    base_fields = {
        "event_time": f"{at(when) if isinstance(when, str) else when} UTC",
        "event_type": kind,
        "product_id": product,
        "price": price,
        "user_id": user,
        "user_session": session,
    }
    return dict.fromkeys(CLICK.names) | base_fields | others


def scored_cart(
    value: float | None = 100.0, score: int | None = 40, **others: object
) -> dict:
    """Build a row matching the scorer's export schema."""
    base_values = (at("00:00"), "ann", "s1", 1, 0, value, score, at("00:15"))
    return dict(zip(SCORED_EXPORT.names, base_values)) | others


def export_line(user: str = "ann", value: object = 100.0, score: object = 40) -> str:
    """Build one CSV record for an export file."""
    return f"2025-03-03T00:00:00Z,{user},s1,1,0,{value},{score},2025-03-03T00:15:00Z"


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def clicks(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, CLICK), CLICK)


def events(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return timed_events(clicks(spark, rows))


def scored_carts(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, SCORED_EXPORT), SCORED_EXPORT)


def write_lines(path: Path, *lines: str, end: str = "\n") -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + end for line in lines).encode())
    return path


def write_input_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = _to_arrow_table(tables.get(name, []), schema)
        pq.write_table(table, data_dir / f"{name}.parquet", row_group_size=500)
    return str(data_dir)


class StreamHarness:
    """A topic, output directory and checkpoint for running a streaming query step by step."""

    def __init__(self, spark: SparkSession, base_dir: Path) -> None:
        self.spark = spark
        self.topic = FolderTopic(f"{base_dir}/topic")
        self.output = f"{base_dir}/output"
        self.checkpoint = f"{base_dir}/checkpoint"
        self._sent = 0
        self.topic.create(spark)

    def send(
        self, *payloads: dict | bytes | None, appended_at: datetime = FIRST_DAY
    ) -> None:
        """Publish one batch of clicks or raw payloads to the topic. Offsets count up from 0."""
        messages = [
            {
                "shard": 0,
                "msg_offset": offset,
                "appended_at": appended_at,
                "payload": (
                    json.dumps(payload).encode()
                    if isinstance(payload, dict)
                    else payload
                ),
            }
            for offset, payload in enumerate(payloads, self._sent)
        ]
        pq.write_table(
            _to_arrow_table(messages, MESSAGE),
            f"{self.topic.path}/{self._sent}.parquet",
        )
        self._sent += len(messages)

    def run(
        self, start_stream: Callable, *payloads: dict | bytes | None, **options
    ) -> StreamingQuery:
        """Publish the payloads, restart from the checkpoint and process all available data."""
        if payloads:
            self.send(*payloads)
        locations = (self.topic, self.output, self.checkpoint)
        started = start_stream(self.spark, *locations, trigger=AVAILABLE_NOW, **options)
        queries = started if isinstance(started, list) else [started]
        wait_for(*queries)
        return queries[0]


def count_state_rows(query: StreamingQuery) -> int:
    """Return the number of rows in the query's state store after its last micro-batch."""
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)
