"""Test ingestion of click files into the topic. The malformed lines are synthetic."""

import gzip
import json

import pytest
from pyspark.sql.streaming.listener import SourceProgress

from cartflow.operators.groups import create_small_dataframe
from cartflow.plans.ingest import IngestResult, audit_files, ingest
from cartflow.schemas import MESSAGE
from cartflow.session import clone_session
from cartflow.sources.click_files import ClickFiles, read_clicks
from cartflow.sources.topic import FolderTopic, KafkaTopic, from_kafka, open_topic
from tests.compare import assert_rows, get_physical_plan, to_records, to_sorted_rows
from tests.shop import at, write_lines


def published(spark, topic) -> list[dict]:
    return [
        json.loads(payload)
        for (payload,) in to_sorted_rows(topic.read(spark).select("payload"))
    ]


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, rig):
    lines = ["user_id,brand", '1," a,""b""\\"', "", "2", "3,,surplus", "user_id,brand"]
    write_lines(tmp_path / "in/a.csv", *lines)
    write_lines(tmp_path / "in/later/b.csv", "referrer,user_id", "mail,007", end="\r\n")
    (tmp_path / "in/c.csv.gz").write_bytes(
        gzip.compress(b"user_id,price,user_id\n4,5,6")
    )
    ingest(spark, f"{tmp_path}/in", rig.topic)
    assert published(spark, rig.topic) == [
        {"referrer": "mail", "user_id": "007"},
        {"user_id": "1", "brand": ' a,"b"\\'},
        {"user_id": "2", "brand": None},
        {"user_id": "3", "brand": ""},
        {"user_id": "6", "price": "5"},
        {"user_id": "user_id", "brand": "brand"},
    ]


def test_read_clicks_selects_columns_from_matching_files(spark, tmp_path):
    write_lines(tmp_path / "a.csv", "price,user_id", ",1")
    write_lines(tmp_path / "b.csv", "user_id", "2")
    write_lines(tmp_path / "notes.txt", "user_id", "3")
    clicks_df = read_clicks(spark, f"{tmp_path}/*.csv", ["user_id", "price"])
    assert_rows(clicks_df, [("1", ""), ("2", None)])


def test_missing_input_raises_file_not_found(spark, tmp_path, rig):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        ingest(spark, f"{tmp_path}/nowhere", rig.topic)


@pytest.mark.parametrize(
    ("cap", "admitted"), [(1, 1), (3000, 3000), (4321, 4321), (0, 6000)]
)
def test_record_limit_follows_file_order_across_input_splits(
    spark, tmp_path, cap, admitted
):
    write_lines(tmp_path / "in/b.csv", "n", *map(str, range(3000, 6000)))
    write_lines(tmp_path / "in/a.csv", "n", "", *map(str, range(3000)))
    small_split_spark = clone_session(
        spark, {"spark.sql.files.maxPartitionBytes": "4096"}
    )
    topic = FolderTopic(f"{tmp_path}/topic")
    assert ingest(small_split_spark, f"{tmp_path}/in", topic, cap) == IngestResult(
        admitted, 6000 - admitted
    )
    assert sorted(int(message["n"]) for message in published(spark, topic)) == list(
        range(admitted)
    )


def get_total_bytes_read(spark) -> int:
    fs_stats = getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem").getAllStatistics()
    return sum(stats.getBytesRead() for stats in fs_stats)


def test_default_ingest_publishes_all_records_in_one_scan(spark, tmp_path, rig):
    file = write_lines(tmp_path / "in/a.csv", "n", *["x" * 60] * 1_000_500)
    bytes_before = get_total_bytes_read(spark)
    assert ingest(spark, f"{tmp_path}/in", rig.topic) == IngestResult(1_000_500, 0)
    assert 1 <= (get_total_bytes_read(spark) - bytes_before) / file.stat().st_size < 1.2
    assert rig.topic.read(spark).count() == 1_000_500
    files = ClickFiles.at(spark, f"{tmp_path}/in")
    assert "Sort" not in get_physical_plan(files.records()) + get_physical_plan(
        files.headers
    )


def test_ingest_resumes_from_journal_after_limit_or_failure(
    spark, tmp_path, rig, monkeypatch
):
    def run_ingest(limit: int | None = None) -> IngestResult:
        return ingest(spark, f"{tmp_path}/in", rig.topic, limit, f"{tmp_path}/journal")

    def fail_after_publish(topic, payloads, label, publish=FolderTopic.publish):
        publish(topic, payloads, label)
        raise InterruptedError

    write_lines(tmp_path / "in/b.csv", "n", *"01234")
    assert run_ingest(2) == IngestResult(2, 3)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(FolderTopic, "publish", fail_after_publish)
        run_ingest(1)
    write_lines(tmp_path / "in/a.csv", "n", "5")
    assert [run_ingest(), run_ingest()] == [IngestResult(3, 0), IngestResult(0, 0)]
    assert [message["n"] for message in published(spark, rig.topic)] == list("012345")


def test_audit_reports_header_issues_and_malformed_rows(spark, tmp_path):
    header = "user_id,event_time,Price,event_type,product_id"
    write_lines(
        tmp_path / "a.csv", header, "", '1,2,3,"4,5",', "1,2", "1,2,3,4,5,", header
    )
    audit = audit_files(ClickFiles.at(spark, str(tmp_path))).drop("file_name")
    assert_rows(
        audit, [(5, "category_code,user_session,price", "Price", 1, 4, 1, 1, 1)]
    )


def test_folder_topic_publish_is_idempotent_per_label_with_unique_offsets(spark, rig):
    payloads = create_small_dataframe(
        spark, [(b"a",), (b"a",), (None,)], "payload binary"
    )
    for label in ("first", "second", "first"):
        rig.topic.publish(payloads, label)
    messages = to_records(rig.topic.read(spark))
    assert (
        len(messages)
        == len({(row["shard"], row["msg_offset"]) for row in messages})
        == 6
    )


def test_kafka_defaults_to_compressed_batches_and_earliest_offsets():
    topic = open_topic("kafka://one.example:9092,two.example:9092")
    servers = {"kafka.bootstrap.servers": "one.example:9092,two.example:9092"}
    assert topic.producer_options() == servers | {
        "topic": "clickstream",
        "kafka.compression.type": "gzip",
        "kafka.batch.size": "65536",
        "kafka.linger.ms": "5",
        "kafka.acks": "all",
    }
    assert topic.consumer_options() == servers | {
        "subscribe": "clickstream",
        "startingOffsets": "earliest",
    }


def test_open_topic_parses_location_and_consumer_options():
    topic = open_topic(
        "kafka://one.example:9092/shop?maxOffsetsPerTrigger=500&minPartitions=64"
    )
    options = topic.consumer_options()
    actual = [
        options[name] for name in ("subscribe", "maxOffsetsPerTrigger", "minPartitions")
    ]
    assert actual == ["shop", "500", "64"]
    assert open_topic("/data/topic/") == FolderTopic("/data/topic")


def test_from_kafka_maps_records_to_message_schema(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    messages = from_kafka(
        create_small_dataframe(spark, [(None, b"{}", 2, 70, at("00:01"))], schema)
    )
    assert messages.schema == MESSAGE
    assert_rows(messages, [(2, 70, at("00:01"), b"{}")])


@pytest.mark.parametrize(
    ("latest", "backlog"),
    [({"clickstream": {"0": 10, "1": 7, "2": 3}}, 9), (None, None)],
)
def test_kafka_backlog_sums_lag_across_partitions(spark, latest, backlog):
    progress = SourceProgress.fromJson(
        {
            "description": "KafkaV2[Subscribe[clickstream]]",
            "startOffset": None,
            "endOffset": {"clickstream": {"0": 4, "1": 7}},
            "latestOffset": latest,
            "numInputRows": 11,
            "inputRowsPerSecond": 0.0,
            "processedRowsPerSecond": 5.5,
        }
    )
    assert KafkaTopic("one.example:9092").backlog(spark, progress, 11) == backlog
