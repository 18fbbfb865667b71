"""Streaming tests, run one input batch at a time. Each run restarts from the checkpoint."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cartflow import Windowing
from cartflow.models.score_weights import ScoreWeights
from cartflow.schemas import ABANDONED_EXPORT, SCORED_EXPORT
from cartflow.sources import change_log, clustered
from cartflow.sources.exports import read_exports
from cartflow.sources.lines import stream_file_paths
from cartflow.sources.outputs import read_csv, read_table
from cartflow.sources.replay import label_early_or_late
from cartflow.streaming import (
    alerts,
    detector,
    enrichment,
    landing,
    scorer,
    serving,
    timeouts,
    visits,
)
from cartflow.streaming.health import HealthLog, stream_health_log
from cartflow.streaming.repair import ScorerRecoveryHarness
from cartflow.streaming.runner import AVAILABLE_NOW, for_each_batch, wait_for
from tests.compare import (
    assert_rows,
    assert_results_equal,
    get_physical_plan,
    to_records,
    run_sql,
    get_stage_task_counts,
    run_statement,
)
from tests.shop import (
    EXPORT_HEADER,
    at,
    click,
    events,
    export_line,
    count_state_rows,
    write_lines,
)


def make_heartbeat_event(event_time: str) -> dict:
    """Build an anonymous event that only advances the watermark."""
    return click("wishlist", event_time, user=None, session=None)


def delete_last_commit(checkpoint: str, log_dir: str = "commits") -> None:
    """Simulate a crash just before the last commit, so the next run replays that batch."""
    commits = [
        file for file in Path(checkpoint, log_dir).iterdir() if file.name.isdigit()
    ]
    max(commits, key=lambda file: int(file.name)).unlink()


def test_window_accepts_late_events_only_until_it_closes(spark, rig):
    def run_and_get_users(*payloads) -> list[str]:
        rig.run(detector.start_detector, *payloads)
        return [
            row["user_id"]
            for row in to_records(read_csv(spark, rig.output, ABANDONED_EXPORT))
        ]

    # The malformed payloads are synthetic test data.
    assert (
        run_and_get_users(
            click("cart", "00:01", "ann"), b"{", None, make_heartbeat_event("00:14:59")
        )
        == []
    )
    assert run_and_get_users(
        click("cart", "00:02", "bo"), make_heartbeat_event("00:15")
    ) == ["ann", "bo"]
    late_events = [click("cart", "00:03", "cy"), click("purchase", "00:03", "ann")]
    assert run_and_get_users(*late_events, make_heartbeat_event("01:00")) == [
        "ann",
        "bo",
    ]
    assert run_and_get_users() == ["ann", "bo"]
    headers = {
        file.read_text().splitlines()[0] for file in Path(rig.output).glob("*.csv")
    }
    assert headers == {",".join(ABANDONED_EXPORT.names)}


@pytest.mark.parametrize("start", [detector.start_detector, scorer.start_scorer])
def test_closed_windows_are_evicted_from_state(rig, start):
    carts = [click("cart", user=str(user)) for user in range(50)]
    assert count_state_rows(rig.run(start, *carts, click("cart", "00:15"))) == 1


def test_views_advance_detector_watermark_without_adding_state(spark, rig):
    assert (
        count_state_rows(
            rig.run(detector.start_detector, click("cart"), click("view", "00:15"))
        )
        == 0
    )
    assert read_csv(spark, rig.output, ABANDONED_EXPORT).count() == 1


def test_query_failure_stops_other_queries(spark, rig):
    def fail_batch(batch_df, batch_id):
        raise OSError("disk full")

    rig.send(click("cart"))
    healthy_query = detector.start_detector(
        spark, rig.topic, rig.output, f"{rig.checkpoint}/one"
    )
    failing_query = for_each_batch(
        rig.topic.stream(spark), fail_batch, f"{rig.checkpoint}/two", None
    )
    with pytest.raises(StreamingQueryException, match="disk full"):
        wait_for(healthy_query, failing_query)
    assert not healthy_query.isActive


def test_streaming_scorer_matches_reference_sql(spark, odd_dir):
    exported_df = scorer.score_abandoned_stream(spark, odd_dir)
    assert_results_equal(
        exported_df.drop("processed_at"), run_statement(odd_dir, "scored_backlog")
    )
    assert exported_df.where("processed_at IS NULL").isEmpty()


@pytest.mark.parametrize("export_committed", [False, True])
def test_cart_is_exported_exactly_once_after_crash(spark, rig, export_committed):
    rig.send(click("cart"), make_heartbeat_event("00:15"))
    harness = ScorerRecoveryHarness(spark)
    harness.run_daily(rig.topic.read(spark))
    delete_last_commit(harness.checkpoint)
    if not export_committed:
        delete_last_commit(harness.export, "_spark_metadata")
    assert harness.exported().count() == export_committed
    harness.run()
    cart_files = [
        file for file in Path(harness.export).glob("*.csv") if "ann" in file.read_text()
    ]
    assert len(cart_files) == (1 if export_committed else 2)
    assert harness.exported().count() == 1
    for limit in (None, 100):
        assert read_exports(spark, harness.export, limit).count() == 1


def test_injected_crash_leaves_batch_uncommitted_until_next_run(spark, rig):
    rig.send(click("cart"), make_heartbeat_event("00:15"))
    harness = ScorerRecoveryHarness(spark)
    harness.topic.publish(rig.topic.read(spark))
    assert harness.run_until_crash()
    assert Path(harness.checkpoint, "offsets/1").exists()
    assert not Path(harness.checkpoint, "commits/1").exists()
    assert harness.exported().isEmpty()
    harness.run()
    assert harness.exported().count() == 1


def test_recovery_harness_restores_open_windows_from_snapshot(spark, rig):
    carts = [click("cart", "00:14", user, None) for user in ("ann", "ann", "", None)]
    # The malformed payloads are synthetic test data.
    rig.send(*carts, b"{", b"", None, make_heartbeat_event("00:15"))
    rig.send(*carts, make_heartbeat_event("00:25"), appended_at=at("00:00", day=1))
    original_conf = spark.conf.getAll
    harness = ScorerRecoveryHarness(spark)
    harness.run_daily(rig.topic.read(spark))
    exported_df = harness.exported().select("user_id", "user_session", "cart_count")
    assert_rows(exported_df, [("ann", None, 4), ("", None, 2), (None, None, 2)])
    state_suffixes = {
        file.suffix for file in Path(harness.checkpoint, "state").rglob("*")
    }
    assert ".zip" in state_suffixes and ".changelog" not in state_suffixes
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("seconds", [300, 660])
def test_pre_epoch_backlog_is_not_dropped_as_late(spark, rig, seconds):
    epoch = datetime(1970, 1, 1)
    carts = [click("cart", epoch - timedelta(seconds=1)), click("cart", epoch)]
    rig.run(
        detector.start_detector,
        *carts,
        make_heartbeat_event("00:00"),
        windowing=Windowing(seconds),
    )
    window_starts_df = read_csv(spark, rig.output, ABANDONED_EXPORT).select(
        "window_start"
    )
    assert_rows(window_starts_df, [(epoch - timedelta(seconds=seconds),), (epoch,)])


def test_pending_carts_reads_checkpoint_path_with_special_characters(spark, rig):
    rig.checkpoint += " of 100% carts"
    rig.run(scorer.start_scorer, *[click("cart")] * 2, *[click("view")] * 3)
    pending_df = scorer.pending_carts(spark, rig.checkpoint)
    assert_rows(
        pending_df.select("cart_count", "view_count", "total_cart_value"),
        [(2, 3, 200.0)],
    )


def test_future_timestamps_are_quarantined_without_closing_windows(spark, rig):
    future_event = click("view", event_time="2999-01-01 00:00:00 UTC")
    rig.run(
        detector.start_guarded_detector,
        click("cart", "00:01"),
        future_event,
        make_heartbeat_event("00:01:01"),
    )
    rig.send(
        click("cart", "00:02"), make_heartbeat_event("00:15"), appended_at=at("00:15")
    )
    rig.run(detector.start_guarded_detector)
    carts_df = read_csv(spark, f"{rig.output}/carts", ABANDONED_EXPORT)
    assert_rows(carts_df.select("user_id", "cart_count"), [("ann", 2)])
    quarantined_df = spark.read.parquet(f"{rig.output}/quarantine")
    assert_rows(quarantined_df.select("shard", "msg_offset"), [(0, 1), (0, 2)])


def test_retries_are_deduplicated_across_restart_then_evicted_from_state(spark, rig):
    rig.run(scorer.start_deduplicating_scorer, click("cart"), click("cart"))
    reformatted_retry = click(
        "cart", price="1e2", event_time="2025-03-03T02:01:00+02:00", brand="new"
    )
    other_events = [click("cart", product="2"), make_heartbeat_event("00:15")]
    query = rig.run(scorer.start_deduplicating_scorer, reformatted_retry, *other_events)
    exported_df = read_csv(spark, rig.output, SCORED_EXPORT)
    assert_rows(exported_df.select("cart_count", "total_cart_value"), [(2, 200.0)])
    assert count_state_rows(query) == 1


def test_uncounted_events_use_one_state_row_per_event_type(spark, rig):
    event_types = ("cart", "view", "purchase", "remove_from_cart", None)
    payloads = [
        click(event_type, product=str(product))
        for event_type in event_types
        for product in range(20)
    ]
    assert (
        count_state_rows(rig.run(scorer.start_deduplicating_scorer, *payloads))
        == 20 + 20 + 3
    )
    rig.run(scorer.start_deduplicating_scorer, make_heartbeat_event("00:15"))
    assert read_csv(spark, rig.output, SCORED_EXPORT).isEmpty()


def test_deduplicates_edge_case_events_and_keeps_near_duplicates(spark, rig):
    event_times = ("00:00", "00:04:59.999998", "00:04:59.999999", "00:05")
    payloads = [
        *[click("view", event_time, None, None) for event_time in event_times],
        *[
            click("view", "00:00", None, None, price=price)
            for price in ("1e2", "7", "", None)
        ],
        *[
            click("cart", user=None, session=None, product=product)
            for product in ("", None)
        ],
        *[click("cart", user="", price=price) for price in ("499.999", "500.001")],
        *[
            click("cart", user=user, price=price)
            for user in ("ann", "bo")
            for price in ("", None)
        ],
        click(None, user="bo"),
    ]
    # The malformed payloads are synthetic test data.
    rig.run(scorer.start_deduplicating_scorer, *payloads, *payloads, b"{", b"", None)
    rig.run(scorer.start_deduplicating_scorer, *payloads, make_heartbeat_event("00:15"))
    assert_rows(
        read_csv(spark, rig.output, SCORED_EXPORT).drop("window_start", "processed_at"),
        [
            (None, None, 2, 5, 200.0, 65),
            ("", "s1", 1, 0, 500.0, 40),
            ("ann", "s1", 1, 0, None, 40),
            ("bo", "s1", 1, 0, 0.0, 40),
        ],
    )


def test_rolling_revenue_emits_each_period_once_after_it_closes(spark, rig):
    rig.run(
        scorer.start_rolling_revenue,
        click("cart", "01:14", price="1000"),
        make_heartbeat_event("01:25"),
    )
    rig.run(
        scorer.start_rolling_revenue,
        click("cart", "01:16"),
        make_heartbeat_event("01:54:59"),
    )
    periods_df = read_table(spark, rig.output, scorer.ROLLING_REVENUE_SCHEMA).drop(
        "period_start"
    )
    assert_rows(
        periods_df, [(at("01:15"), 1, 1000.0, 0.0, 1), (at("01:30"), 2, 1100.0, 0.0, 1)]
    )


def test_each_message_is_landed_or_quarantined_once_after_replay(spark, rig):
    # The malformed payloads are synthetic test data.
    rig.run(landing.start_landing, click("cart"), b"[1]", b'{"user_id": "bo"}')
    delete_last_commit(rig.checkpoint)
    rig.run(landing.start_landing, click("view", at("00:01", day=-30)))
    landed_df = landing.landed_events(spark, rig.output).selectExpr(
        "msg_offset", "string(event_day)"
    )
    assert_rows(landed_df, [(0, "2025-03-03"), (3, "2025-02-01")])
    quarantined_df = landing.quarantined_messages(spark, rig.output).select(
        "status", "payload"
    )
    assert_rows(
        quarantined_df, [("bad_payload", b"[1]"), ("bad_time", b'{"user_id": "bo"}')]
    )


def test_visit_ends_when_inactivity_gap_exceeds_30_minutes(spark, rig):
    rig.run(
        visits.start_visit_detector,
        click("cart", "00:00"),
        click("cart", "00:00", "bo"),
    )
    later_events = [
        click("view", "00:30", session="s2"),
        click("purchase", "00:30:01", "bo"),
    ]
    rig.run(
        visits.start_visit_detector, *later_events, make_heartbeat_event("01:09:59")
    )
    expected = [("bo", at("00:00"), at("00:00"), 1, 0, 100.0)]
    assert_rows(read_table(spark, rig.output, visits.VISITS_SCHEMA), expected)
    query = rig.run(visits.start_visit_detector, make_heartbeat_event("01:10"))
    expected.append(("ann", at("00:00"), at("00:30"), 1, 1, 100.0))
    assert_rows(read_table(spark, rig.output, visits.VISITS_SCHEMA), expected)
    assert count_state_rows(query) == 1


def test_cart_times_out_unless_purchased_within_30_minutes(spark, rig):
    def run_and_get_timed_out_products(*payloads) -> list[str]:
        rig.run(timeouts.start_cart_timeouts, *payloads)
        rows = to_records(read_table(spark, rig.output, timeouts.TIMED_OUT_SCHEMA))
        return sorted(row["product_id"] for row in rows)

    purchase_times = {
        "before": "00:00:59",
        "at once": "00:01",
        "in time": "00:31",
        "after": "00:31:01",
    }
    carts = [
        click("cart", "00:01", product=product)
        for product in (*purchase_times, "never", "never")
    ]
    purchases = [
        click("purchase", event_time, product=product)
        for product, event_time in purchase_times.items()
    ]
    early_purchase = click("purchase", "00:10", session="s2", product="sent first")
    assert run_and_get_timed_out_products(*carts, purchases[0], early_purchase) == []
    assert (
        run_and_get_timed_out_products(
            *purchases[1:],
            click("cart", product="sent first"),
            make_heartbeat_event("00:41"),
        )
        == []
    )
    expected = ["after", "before", "never", "never"]
    assert (
        run_and_get_timed_out_products(make_heartbeat_event("00:41:00.001")) == expected
    )
    delete_last_commit(rig.checkpoint)
    assert run_and_get_timed_out_products(make_heartbeat_event("03:00")) == expected
    query = rig.run(timeouts.start_cart_timeouts, click("cart", product="too late"))
    (join_metrics,) = query.lastProgress.stateOperators
    assert (join_metrics.numRowsTotal, join_metrics.numRowsDroppedByWatermark) == (0, 1)


def test_hot_key_carts_are_salted_and_purchases_pruned(spark, rig):
    event_times = [at("00:00") + timedelta(seconds=step / 4) for step in range(4000)]
    payloads = [
        click("cart", event_time + timedelta(seconds=100)) for event_time in event_times
    ]
    payloads += [click("purchase", event_time) for event_time in event_times]
    # Only the last purchase remains in state, replicated to two periods per salt.
    assert (
        count_state_rows(rig.run(timeouts.start_cart_timeouts, *payloads))
        == 4000 + 2 * timeouts.NUM_SALTS
    )
    assert (
        count_state_rows(
            rig.run(timeouts.start_cart_timeouts, make_heartbeat_event("02:00"))
        )
        == 0
    )
    rows_per_task_df = (
        spark.read.parquet(rig.output).groupBy("_metadata.file_name").count()
    )
    counts = [row["count"] for row in rows_per_task_df.collect()]
    assert sum(counts) == 400 and max(counts) < 200


def test_only_hot_keys_in_backlog_are_salted(spark, rig):
    users = [*map(str, range(5000)), *["busy"] * 400]
    rig.send(*[click("cart", "00:02", user) for user in users])
    rig.send(*[click("purchase", "00:01", user) for user in users])
    salt_counts = timeouts.compute_salt_counts(rig.topic.read(spark))
    purchase_state_rows = count_state_rows(
        rig.run(timeouts.start_cart_timeouts, salts=salt_counts)
    ) - len(users)
    assert purchase_state_rows <= 2 * (4001 + 1000 * timeouts.NUM_SALTS)
    assert (
        count_state_rows(
            rig.run(
                timeouts.start_cart_timeouts,
                make_heartbeat_event("02:00"),
                salts=salt_counts,
            )
        )
        == 0
    )
    timed_out_df = spark.read.parquet(rig.output)
    rows_per_task_df = (
        timed_out_df.where("user_id = 'busy'").groupBy("_metadata.file_name").count()
    )
    assert timed_out_df.count() == len(users)
    assert max(row["count"] for row in rows_per_task_df.collect()) < 200


@pytest.mark.parametrize("salted", [False, True])
def test_salting_does_not_change_timeouts_for_edge_case_and_duplicate_carts(
    spark, rig, salted
):
    invalid_carts = [
        click("cart", user=None),
        click("cart", product=""),
        click("cart", event_time=None),
    ]
    carts = [click("cart", price="n/a"), click("cart", "00:29", "bo")] * 2
    purchases = [click("purchase", user=None), click("purchase", "00:59", "bo", None)]
    # The malformed payloads are synthetic test data.
    rig.send(
        *invalid_carts,
        *carts,
        *purchases,
        b'{"event_type": "cart"',
        b"",
        None,
        make_heartbeat_event("02:00"),
    )
    backlog_df = rig.topic.read(spark)
    salt_counts = timeouts.compute_salt_counts(
        backlog_df if salted else backlog_df.limit(0)
    )
    rig.run(timeouts.start_cart_timeouts, salts=salt_counts)
    expected = [(0, offset, "ann", "1", at("00:01"), None) for offset in (3, 5)]
    assert_rows(read_table(spark, rig.output, timeouts.TIMED_OUT_SCHEMA), expected)


def test_alert_cooldown_persists_across_restart(spark, rig):
    def make_vip_cart(event_time: str, price: str = "1000", **overrides) -> dict:
        return click("cart", event_time, price=price, **overrides)

    first_batch = [
        make_vip_cart("00:00"),
        make_vip_cart("00:01", "2000", session="s2"),
        make_vip_cart("00:01", user=""),
    ]
    rig.run(alerts.start_vip_alerts, *first_batch, make_heartbeat_event("00:20"))
    second_batch = [
        make_vip_cart("00:59"),
        make_vip_cart("01:00"),
        make_vip_cart("01:00", session=None),
        make_vip_cart("01:30"),
        make_vip_cart("02:00"),
    ]
    rig.run(
        alerts.start_vip_alerts,
        *second_batch,
        make_vip_cart("00:30", user="bo"),
        make_heartbeat_event("02:15"),
    )
    assert_rows(
        read_table(spark, f"{rig.output}/alerts", alerts.ALERTS_SCHEMA),
        [
            ("ann", at("00:00"), "s2", 2000.0, 75, 1),
            ("ann", at("01:00"), None, 1000.0, 75, 2),
            ("ann", at("02:00"), "s1", 1000.0, 75, 3),
            ("bo", at("00:30"), "s1", 1000.0, 75, 1),
        ],
    )


def test_open_carts_follow_event_time_regardless_of_arrival_order(spark, rig):
    def run_and_get_open_carts(*payloads):
        rig.run(serving.start_open_carts, *payloads)
        return serving.open_cart_table(spark, rig.output).read()

    carts = [
        click("cart", "00:05"),
        click("cart", "00:05", price="120"),
        click("cart", user="bo"),
    ]
    bo_row = ("bo", "1", at("00:01"), 100.0)
    assert_rows(
        run_and_get_open_carts(*carts), [("ann", "1", at("00:05"), 120.0), bo_row]
    )
    assert_rows(run_and_get_open_carts(click("remove_from_cart", "00:05")), [bo_row])
    delete_last_commit(rig.checkpoint)
    late_and_new_carts = [
        click("cart", "00:04"),
        click("cart", "00:09", "bo", price=""),
    ]
    assert_rows(
        run_and_get_open_carts(*late_and_new_carts), [("bo", "1", at("00:09"), None)]
    )


def test_small_batch_avoids_rewrite_and_compaction_preserves_open_carts(
    spark, rig, monkeypatch
):
    monkeypatch.setattr(change_log, "LOG_BATCHES", 2)
    users = set(map(str, range(500)))
    rig.run(serving.start_open_carts, *[click("cart", user=user) for user in users])
    initial_files = set(Path(rig.output).rglob("*.parquet"))
    for user in "1234":
        rig.run(serving.start_open_carts, click("purchase", user=user))
        assert all(file.exists() for file in initial_files) == (user == "1")
        delete_last_commit(rig.checkpoint)
        users.remove(user)
        table = serving.open_cart_table(spark, rig.output)
        assert {row.user_id for row in table.read().collect()} == users


def test_rows_with_equal_timestamps_are_split_into_early_and_late(spark, rig):
    rig.send(click("cart"), click("cart"))
    messages_df = rig.topic.read(spark)
    labels_df = messages_df.select(
        label_early_or_late(messages_df, "appended_at", "msg_offset")
    )
    assert_rows(labels_df, [("early",), ("late",)])


@pytest.mark.parametrize("pushed_keys", [1, 10])
def test_batch_key_lookup_prunes_unrelated_buckets(spark, monkeypatch, pushed_keys):
    monkeypatch.setattr(clustered, "ROWS_PER_BUCKET", 100)
    monkeypatch.setattr(clustered, "PUSHED_KEYS", pushed_keys)
    users_df = spark.range(2000).selectExpr("string(id) AS user_id", "id")
    table = clustered.ClusteredTable.save(users_df, "user_id")
    required_buckets = {
        f"bucket={row.bucket}" for row in table.rows.where("id < 2").collect()
    }
    for file in (Path(uri.removeprefix("file:")) for uri in table.rows.inputFiles()):
        if file.parent.name not in required_buckets:
            file.write_text("unreadable")
    matched_df = table.rows_for(users_df.where("id < 2"))
    assert_rows(matched_df, [("0", 0), ("1", 1)])
    assert ("In(user_id" in get_physical_plan(matched_df)) == (pushed_keys == 10)


def test_live_totals_read_each_file_once(spark, tmp_path, rig):
    def run_and_get_totals():
        paths = (f"{tmp_path}/exports", rig.output, rig.checkpoint)
        wait_for(serving.start_live_totals(spark, *paths, AVAILABLE_NOW))
        return read_table(spark, f"{rig.output}/totals", serving.TOTALS_SCHEMA).drop(
            "last_processed_at"
        )

    first_file = write_lines(tmp_path / "exports/a.csv", EXPORT_HEADER, export_line())
    # This corrupt file is synthetic test data.
    write_lines(tmp_path / "exports/b.csv", EXPORT_HEADER, export_line(), '"cut')
    assert_rows(run_and_get_totals(), [("cold", 1, 100.0, 0, 0.0)])
    first_file.unlink()
    records = [export_line(), export_line(value=600, score=101)]
    write_lines(tmp_path / "exports/c.csv", EXPORT_HEADER, *records)
    expected = [("cold", 2, 200.0, 0, 0.0), ("none", 1, 600.0, 1, 600.0)]
    assert_rows(run_and_get_totals(), expected)
    delete_last_commit(rig.checkpoint)
    assert_rows(run_and_get_totals(), expected)


def count_live_carts(spark, exports_dir, rig) -> int:
    paths = (str(exports_dir), f"{rig.output}-live", f"{rig.checkpoint}-live")
    wait_for(serving.start_live_totals(spark, *paths, AVAILABLE_NOW))
    totals_df = read_table(spark, f"{rig.output}-live/totals", serving.TOTALS_SCHEMA)
    return sum(row.carts for row in totals_df.collect())


def test_live_totals_use_fewer_tasks_than_input_files(spark, tmp_path, rig):
    exports_dir = tmp_path / "exports"
    cart_counts = []
    for i in range(300):
        write_lines(exports_dir / f"{i}.csv", EXPORT_HEADER, export_line())
    assert (
        max(
            get_stage_task_counts(
                spark,
                lambda: cart_counts.append(count_live_carts(spark, exports_dir, rig)),
            )
        )
        < 300
    )
    assert cart_counts == [300]


def test_live_totals_catch_up_after_replay_without_reprocessing_files(
    cramped_spark, tmp_path, rig
):
    exports_dir = tmp_path / "exports"
    write_lines(exports_dir / "a.csv", EXPORT_HEADER, export_line())
    assert count_live_carts(cramped_spark, exports_dir, rig) == 1
    delete_last_commit(f"{rig.checkpoint}-live")
    write_lines(exports_dir / "b.csv", EXPORT_HEADER, export_line())
    assert count_live_carts(cramped_spark, exports_dir, rig) == 2
    for name in ("a.csv", "c.csv"):
        write_lines(exports_dir / name, EXPORT_HEADER, *[export_line()] * 10)
    assert count_live_carts(cramped_spark, exports_dir, rig) == 12


def test_live_totals_started_before_scorer_read_only_committed_files(spark, rig):
    assert count_live_carts(spark, rig.output, rig) == 0
    rig.run(
        scorer.start_scorer,
        click("cart", user="two\nlines"),
        make_heartbeat_event("00:15"),
    )
    write_lines(Path(rig.output, "uncommitted.csv"), EXPORT_HEADER, export_line())
    assert count_live_carts(spark, rig.output, rig) == 1


def test_live_totals_skip_files_recorded_in_spark_file_source_checkpoint(
    spark, tmp_path, rig
):
    exports_dir = tmp_path / "exports"
    write_lines(exports_dir / "a.csv", EXPORT_HEADER, export_line())
    file_paths_df = stream_file_paths(spark, str(exports_dir))
    wait_for(
        for_each_batch(
            file_paths_df, lambda *_: None, f"{rig.checkpoint}-live", AVAILABLE_NOW
        )
    )
    write_lines(exports_dir / "b 100%.csv", EXPORT_HEADER, *[export_line()] * 2)
    assert count_live_carts(spark, exports_dir, rig) == 2


def test_each_cart_is_enriched_with_user_history_exactly_once(spark, rig):
    past_events = [
        click("purchase"),
        click("view", user="bo"),
        click("purchase", "00:02", "cy"),
    ]
    past_events.append(click("purchase", user=""))
    history = enrichment.purchase_history(
        events(spark, past_events), at("00:02").replace(tzinfo=UTC)
    )
    carts = [click("cart", "01:00", user) for user in ("ann", "bo", "cy", "", None)]
    rig.run(
        enrichment.start_history_enrichment,
        *carts,
        make_heartbeat_event("01:15"),
        history=history,
    )
    delete_last_commit(rig.checkpoint)
    rig.run(enrichment.start_history_enrichment, history=history)
    enriched_df = read_table(spark, rig.output, enrichment.ENRICHED_SCHEMA)
    shopper_kinds = {"bo": "browser", "cy": "new", "": "anonymous", None: "anonymous"}
    assert_rows(
        enriched_df.select("user_id", "shopper_kind", "past_purchases", "past_spend"),
        [
            ("ann", "buyer", 1, 100.0),
            *[(user, kind, 0, 0.0) for user, kind in shopper_kinds.items()],
        ],
    )


def test_model_scorer_predicts_probability_from_saved_model(spark, tmp_path, rig):
    terms = (
        "base",
        "mid_value",
        "high_value",
        "multi_cart",
        "engaged_views",
        "excess_views",
    )
    weights = dict.fromkeys(terms, 0.0) | {"mid_value": 1.0}
    ScoreWeights(weights, dict.fromkeys(terms, 0)).save(spark, f"{tmp_path}/model.json")
    carts_rounding_to_500 = [
        click("cart", user="bo", price=price) for price in ("299.99", "200.01")
    ]
    payloads = [
        click("cart", user=None),
        *carts_rounding_to_500,
        make_heartbeat_event("00:15"),
    ]
    rig.run(enrichment.start_model_scorer, *payloads, model=f"{tmp_path}/model.json")
    predictions_df = read_table(spark, rig.output, enrichment.PREDICTIONS_SCHEMA)
    assert_rows(
        predictions_df.select("user_id", "probability"),
        [(None, 0.5), ("bo", 0.7310585786)],
    )


def test_health_log_resumes_after_restart(spark, tmp_path, rig):
    def start_query():
        return scorer.start_scorer(
            spark, rig.topic, rig.output, rig.checkpoint, AVAILABLE_NOW
        )

    second_batch = [click("cart", user="too late"), click("cart", "00:14"), None]
    for payloads in ([click("cart"), make_heartbeat_event("00:15")], second_batch):
        rig.send(*payloads)
        log = HealthLog(spark, rig.topic, f"{tmp_path}/log")
        with log.watching(start_query) as query:
            wait_for(query)
    metric_cols = (
        "input_messages",
        "backlog_messages",
        "open_windows",
        "late_groups_dropped",
    )
    assert_rows(
        log.read().select("batch_id", *metric_cols, "exported_carts"),
        [(0, 2, 0, 2, 0, 0), (1, 0, 0, 1, 0, 1), (2, 3, 0, 2, 1, 0)],
    )
    age_before_export, age_at_export, age_after_export = [
        row["output_age_seconds"] for row in to_records(log.read())
    ]
    assert age_before_export is None and age_at_export == 0 and age_after_export > 0


def test_folder_topic_backlog_counts_unread_messages(spark, rig):
    rig.send(None, None)
    assert rig.topic.backlog(spark, None, read=0) == 2
    rig.send(None, None, None)
    assert rig.topic.backlog(spark, None, read=2) == 3


def test_health_log_totals_match_message_and_cart_counts(spark, odd_dir):
    batches = sorted(
        to_records(stream_health_log(spark, odd_dir)), key=lambda row: row["batch_id"]
    )
    message_count = run_sql(odd_dir, "SELECT shard FROM topic_messages").num_rows
    assert sum(row["input_messages"] for row in batches) == message_count
    assert sum(row["exported_carts"] for row in batches) == len(
        run_statement(odd_dir, "scored_backlog")
    )
    assert batches[-1]["backlog_messages"] == 0
