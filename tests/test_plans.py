"""Test that physical plans are structured to scale with data volume."""

import re

import pytest

from cartflow import detect_abandoned, folders, score_abandoned, scratch
from cartflow.operators.events import decode_timed_events
from cartflow.plans import products, report, trends
from cartflow.session import CHECKPOINT_DIR_SETTING, configure, clone_session
from cartflow.sources import recorded
from tests.compare import get_physical_plan


@pytest.mark.parametrize("job", [detect_abandoned, score_abandoned])
def test_messages_are_parsed_once_and_pre_aggregated_before_single_shuffle(
    spark, sample_dir, job
):
    plan = get_physical_plan(
        job(decode_timed_events(recorded.topic_messages(spark, sample_dir)))
    )
    assert plan.count("from_json(") == 1
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_count")
    assert "Python" not in plan


def test_decoding_validates_utf8_once_and_short_circuits_number_regex(
    spark, sample_dir
):
    plan = get_physical_plan(
        decode_timed_events(recorded.topic_messages(spark, sample_dir))
    )
    assert plan.count("tryValidateUTF8String") == 1
    assert re.search(r"NOT forall\(split\(.* AND RLIKE\(", plan)


def test_detector_uses_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = get_physical_plan(
        detect_abandoned(recorded.click_events(spark, sample_dir)), "formatted"
    )
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "event_time",
        "event_type",
        "user_id",
        "user_session",
    ]
    assert "PushedFilters: [In(event_type, [cart,purchase])]" in plan


def test_top_products_apply_group_limit_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(products.top_abandoned_products(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plan)


@pytest.mark.parametrize("query", [report.vip_ranking, trends.output_delay_by_day])
def test_exact_ranking_avoids_single_partition(spark, sample_dir, query):
    assert "SinglePartition" not in get_physical_plan(query(spark, sample_dir))


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING)
    assert all(
        checkpoint_dir in file for file in scratch.stored(spark.range(3)).inputFiles()
    )
    assert scratch.checkpointed(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    session = clone_session(spark, {})
    monkeypatch.setattr(session.conf, "get", lambda name, default=None: default)
    monkeypatch.setattr(session.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(session.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        scratch.new_workspace_path(session, "anything")


def test_cluster_requires_checkpoint_dir_mounted_on_all_executors(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    assert scratch.new_workspace_path(clone_session(spark, {}), "anything")
    monkeypatch.setattr(
        scratch.folders, "mounted_path", lambda *_: "/on/one/machine/only"
    )
    monkeypatch.setattr(scratch.os, "makedirs", lambda *_, **__: None)
    with pytest.raises(RuntimeError, match="not all executors"):
        scratch.new_workspace_path(clone_session(spark, {}), "anything")


def test_scratch_space_deletes_intermediates_and_keeps_result(spark):
    input_df = spark.range(3).cache()
    with scratch.ScratchSpace(spark) as workspace:
        intermediate_df = workspace.save(workspace.take(input_df))
        result_df = workspace.keep(intermediate_df.where("id > 0"))
    assert not any(folders.exists(spark, file) for file in intermediate_df.inputFiles())
    assert result_df.sparkSession is spark and result_df.count() == 2
    assert input_df.storageLevel.useMemory
    input_df.unpersist()


def test_configure_preserves_user_settings_but_forces_utc(spark):
    user_conf = {
        "spark.sql.shuffle.partitions": "77",
        "spark.sql.session.timeZone": "Asia/Tokyo",
    }
    session = configure(clone_session(spark, user_conf))
    assert [session.conf.get(name) for name in user_conf] == ["77", "UTC"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
