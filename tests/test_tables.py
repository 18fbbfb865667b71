"""Tests for persisted tables: job output, idempotent reruns and crash recovery."""

from datetime import UTC
from pathlib import Path

import pytest

from cartflow import folders
from cartflow.plans import backfill
from cartflow.plans.archive import CartArchive, FeatureTable, rescore
from cartflow.plans.lateness import audit_daily_runs
from cartflow.plans.quality import validate_archive
from cartflow.plans.shoppers import write_audience
from cartflow.schemas import ABANDONED_EXPORT, SCORED_EXPORT
from cartflow.scratch import RollingCheckpoint
from cartflow.sources import partitioned
from cartflow.sources.partitioned import PartitionedTable
from cartflow.streaming.repair import repair_table
from tests.compare import assert_rows
from tests.shop import at, click, events, scored_cart, scored_carts


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


@pytest.mark.parametrize(
    ("job", "layout"),
    [
        (backfill.backfill_abandoned, ABANDONED_EXPORT),
        (backfill.backfill_scored, SCORED_EXPORT),
    ],
)
def test_backfill_writes_csv_with_headers_and_overwrites_on_rerun(
    spark, tmp_path, job, layout
):
    job(events(spark, [click("cart", user="ann")]), str(tmp_path))
    job(events(spark, [click("cart", user="bo")]), str(tmp_path))
    lines_per_file = [file.read_text().splitlines() for file in tmp_path.rglob("*.csv")]
    assert {lines[0] for lines in lines_per_file} == {",".join(layout.names)}
    (record,) = [line for lines in lines_per_file for line in lines[1:]]
    assert ",bo,s1,1" in record


def test_audience_is_overwritten_on_rerun(spark, tmp_path):
    high_value_carts = [
        click("cart", product=product, price="600") for product in ("9", "10", "")
    ]
    audience_df = write_audience(events(spark, high_value_carts), str(tmp_path))
    assert_rows(audience_df, [("ann", at("00:00"), "s1", 1800.0, 90, "10,9")])
    purchase = click("purchase", "00:05", session="s2")
    assert write_audience(
        events(spark, [*high_value_carts, purchase]), str(tmp_path)
    ).isEmpty()


@pytest.fixture
def archive(spark, tmp_path) -> CartArchive:
    cart_archive = CartArchive(spark, str(tmp_path))
    rows = [
        scored_cart(1.0),
        scored_cart(2.0, user_id=""),
        scored_cart(window_start=None),
    ]
    cart_archive.load(
        scored_carts(spark, [*rows, scored_cart(3.0, window_start=at("00:00", day=1))])
    )
    return cart_archive


EXPORTED_CARTS = [
    scored_cart(10.0, processed_at=at("00:14")),
    scored_cart(20.0, user_id=None, processed_at=at("00:16")),
    scored_cart(30.0, user_id="bo"),
    scored_cart(window_start=None),
]
EXPECTED_MERGED_ROWS = [("ann", 1.0), (None, 20.0), ("bo", 30.0), ("ann", 3.0)]


def test_merge_rewrites_only_changed_partitions(spark, tmp_path, archive):
    unchanged_partition_files = list_data_files(
        tmp_path / "carts/window_day=2025-03-04"
    )
    changes_df = archive.merge(scored_carts(spark, EXPORTED_CARTS))
    assert_rows(
        changes_df.select("user_id", "action"), [(None, "updated"), ("bo", "inserted")]
    )
    assert_rows(
        archive.table.read().select("user_id", "total_cart_value"), EXPECTED_MERGED_ROWS
    )
    assert len(unchanged_partition_files) == 1
    assert (
        list_data_files(tmp_path / "carts/window_day=2025-03-04")
        == unchanged_partition_files
    )

    all_files = list_data_files(tmp_path / "carts")
    assert archive.merge(scored_carts(spark, EXPORTED_CARTS)).isEmpty()
    assert list_data_files(tmp_path / "carts") == all_files
    assert archive.quarantined().count() == 1


def test_merge_recovers_from_partial_partition_write_without_data_loss(
    spark, archive, monkeypatch
):
    original_replace_partitions = partitioned.replace_partitions

    def fail_after_partial_write(df, *args):
        original_replace_partitions(df.limit(1), *args)
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(partitioned, "replace_partitions", fail_after_partial_write)
        archive.merge(scored_carts(spark, EXPORTED_CARTS))
    archive.merge(scored_carts(spark, EXPORTED_CARTS))
    assert_rows(
        archive.table.read().select("user_id", "total_cart_value"), EXPECTED_MERGED_ROWS
    )


def test_adding_late_feature_batch_is_idempotent(spark, tmp_path):
    feature_table = FeatureTable(spark, str(tmp_path))
    feature_table.load(
        events(spark, [click("cart"), click("cart", at("00:01", day=1), price=None)])
    )
    unchanged_partition_files = list_data_files(tmp_path / "window_day=2025-03-04")
    for _ in range(2):
        feature_table.add(
            "monday", events(spark, [click("purchase"), click("cart", user=None)])
        )
    assert_rows(
        feature_table.read().drop("window_start", "user_session", "view_count"),
        [
            ("ann", 1, 1, 100.0, False),
            (None, 1, 0, 100.0, True),
            ("ann", 1, 0, None, True),
        ],
    )
    assert (
        list_data_files(tmp_path / "window_day=2025-03-04") == unchanged_partition_files
    )


def test_repair_reconciles_table_with_topic_and_is_idempotent(spark, tmp_path, rig):
    table = PartitionedTable.by_window_day(spark, f"{tmp_path}/table", SCORED_EXPORT)
    next_day = at("00:00", day=1)
    streamed_rows = [
        scored_cart(),
        scored_cart(user_id=None),
        scored_cart(window_start=next_day),
    ]
    table.load(scored_carts(spark, streamed_rows))
    rig.send(*[click("cart", user=user) for user in ("ann", None, None, "")])
    rig.send(
        click("cart", next_day),
        click("purchase", next_day),
        click("cart", at("01:00", 1)),
    )
    changes_df = repair_table(table, rig.topic.read(spark))
    assert_rows(
        changes_df.select("user_id", "action", "propensity_score", "old_score"),
        [
            (None, "update", 55, 40),
            ("", "insert", 40, None),
            ("ann", "delete", None, 40),
        ],
    )
    assert_rows(
        table.read().select("user_id", "cart_count"), [("ann", 1), (None, 2), ("", 1)]
    )
    assert repair_table(table, rig.topic.read(spark)).isEmpty()


def test_repair_preserves_rows_outside_topic_retention(spark, tmp_path, rig):
    table = PartitionedTable.by_window_day(spark, f"{tmp_path}/table", SCORED_EXPORT)
    table.load(scored_carts(spark, [scored_cart()]))
    rig.send(
        click("cart", "00:04", "bo"),
        click("cart", "00:05", "cy"),
        click("view", "01:00"),
    )
    repair_table(table, rig.topic.read(spark), since=at("00:05").replace(tzinfo=UTC))
    assert_rows(table.read().select("user_id"), [("ann",), ("cy",)])


def test_validation_splits_clean_and_quarantined_rows(spark, tmp_path):
    rows = [scored_cart(), scored_cart(score=100, user_id="bo", view_count=None)]
    rows += [scored_cart(user_id=None)] * 2 + [scored_cart(user_id="")]
    validate_archive(scored_carts(spark, rows), str(tmp_path))
    clean_df = spark.read.parquet(f"{tmp_path}/checked/verdict=clean")
    assert_rows(clean_df.select("user_id"), [("ann",), ("",)])
    quarantined_df = spark.read.parquet(f"{tmp_path}/checked/verdict=quarantine")
    expected = [("bo", ["view_count", "score"]), *[(None, ["repeated_key"])] * 2]
    assert_rows(quarantined_df.select("user_id", "failed_checks"), expected)


def test_rescore_writes_both_old_and_new_scores(spark, tmp_path):
    rescore(
        scored_carts(spark, [scored_cart(1000.0, 7), scored_cart(None, None)]),
        str(tmp_path),
    )
    rescored_df = spark.read.parquet(f"{tmp_path}/rescored")
    assert_rows(
        rescored_df.select("propensity_score", "new_score"), [(7, 75), (None, 40)]
    )


def test_dropped_messages_are_retained_for_repair(spark, tmp_path, rig):
    rig.send(click("view", "00:17"))
    late_payloads = [
        click("cart", "00:04:59"),
        click("cart", "00:05"),
        click("cart", "00:07"),
        None,
    ]
    rig.send(*late_payloads, appended_at=at("00:00", day=1))
    runs_df = audit_daily_runs(rig.topic.read(spark), str(tmp_path)).drop("run_day")
    assert_rows(runs_df, [(1, 0, None, 0, 0, 0, 0), (4, 1, at("00:07"), 1, 1, 0, 1)])
    dropped_df = spark.read.parquet(f"{tmp_path}/late_messages/fate=dropped")
    assert_rows(dropped_df.select("shard", "msg_offset"), [(0, 1)])


def test_late_messages_are_retained_unmodified_regardless_of_event_date(
    spark, rig, tmp_path
):
    rig.send(click("view", at("12:00", day=1)))
    carts = [
        click("cart", event_time)
        for event_time in (at("23:59"), at("00:00", 1), at("11:50", 1))
    ]
    rig.send(*carts, appended_at=at("13:00", 1))
    rig.send(*carts, appended_at=at("13:00", 2))
    messages_df = rig.topic.read(spark)
    assert_rows(
        audit_daily_runs(messages_df, str(tmp_path)).select("dropped"),
        [(0,), (2,), (2,)],
    )
    dropped_df = spark.read.parquet(f"{tmp_path}/late_messages/fate=dropped").select(
        *messages_df.columns
    )
    assert_rows(
        dropped_df.intersectAll(messages_df).select("msg_offset"),
        [(1,), (2,), (4,), (5,)],
    )


def test_rolling_checkpoint_keeps_only_latest_version_on_disk(spark):
    checkpoint = RollingCheckpoint()
    first_df = checkpoint.save(spark.range(3))
    old_files = first_df.inputFiles()
    second_df = checkpoint.save(first_df.selectExpr("id + 1 AS id"))
    assert_rows(second_df, [(1,), (2,), (3,)])
    assert old_files and not any(folders.exists(spark, file) for file in old_files)
