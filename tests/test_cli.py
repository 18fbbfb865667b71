"""End-to-end tests for the CLI jobs, from click files to the report."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pytest

from cartflow.catalog import all_queries, get_query_summary
from cartflow.cli import main
from cartflow.commands import COMMANDS
from cartflow.plans.report import read_kpi_summary
from cartflow.schemas import ABANDONED_EXPORT, SCORED_EXPORT
from cartflow.sources.outputs import read_csv
from cartflow.streaming.flow import live_scoring_with_report
from cartflow.streaming.scorer import start_scorer
from tests.compare import assert_rows, assert_results_equal, to_records, run_statement
from tests.shop import at, click, write_lines

CLICKS = (
    "event_time,event_type,price,user_id,user_session",
    "2025-03-03 00:01:00 UTC,cart,1200,ann,s1",
    "2025-03-03 00:02:00 UTC,cart,50,bo,s2",
    "2025-03-03 00:03:00 UTC,purchase,50,bo,s2",
    "2025-03-03 00:15:00 UTC,cart,70,cy,s3",
)


@pytest.fixture
def run(spark, tmp_path):
    """Write sample clicks and return a CLI runner that expands ``@name`` to ``tmp_path/name``."""
    write_lines(tmp_path / "clicks/a.csv", *CLICKS)
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_pipeline_runs_end_to_end_from_click_files_to_report(spark, tmp_path, run):
    (tmp_path / "rules.json").write_text(json.dumps({"high_points": 45}))
    stream_args = "--topic @topic --trigger available-now"
    for command in (
        "ingest --clicks @clicks --topic @topic",
        f"detect {stream_args} --output @abandoned --checkpoint @detector",
        f"score {stream_args} --output @exports --checkpoint @scorer --rules @rules.json",
        "report --exports @exports --output @report --now 2000-01-01",
        "headline --report @report",
        "latency --exports @exports --output @report",
        "archive --export-folders @exports --output @archive",
    ):
        assert run(command) == 0
    abandoned_df = read_csv(spark, f"{tmp_path}/abandoned", ABANDONED_EXPORT)
    assert_rows(abandoned_df.select("user_id"), [("ann",)])
    summary_df = read_kpi_summary(
        spark, f"{tmp_path}/report", datetime(2000, 1, 1, tzinfo=UTC)
    )
    assert_rows(summary_df, [(1, 1200.0, 0, 0, 1, 1200.0, 1, 1200.0, 0.0)])
    archived_df = spark.read.parquet(f"{tmp_path}/archive/carts")
    assert_rows(archived_df.select("user_id", "propensity_score"), [("ann", 85)])


def test_pending_repair_validate_and_rescore_process_scorer_output(
    spark, tmp_path, run
):
    write_lines(
        tmp_path / "late.csv", CLICKS[0], "2025-03-03 00:02:00 UTC,cart,1,ann,s1"
    )
    for command in (
        "run --clicks @clicks --topic @topic --output @flow",
        "pending --checkpoint @flow/checkpoint --output @out",
        "ingest --clicks @late.csv --topic @topic",
        "repair --exports @flow/exports --topic @topic --since 2025-03-03 --output @out",
        "validate --table @out/repaired_carts --output @out",
        "rescore --table @out/repaired_carts --output @out",
    ):
        assert run(command) == 0

    def read_output(name: str, *columns: str):
        return spark.read.parquet(f"{tmp_path}/out/{name}").select("user_id", *columns)

    assert_rows(read_output("pending_carts", "total_cart_value"), [("cy", 70.0)])
    assert_rows(read_output("checked", "cart_count", "verdict"), [("ann", 2, "clean")])
    assert_rows(read_output("rescored", "new_score"), [("ann", 90)])


def test_ingest_reports_records_skipped_by_row_cap(run, capsys):
    assert run("ingest --clicks @clicks --topic @topic --row-cap 3") == 0
    assert (
        "published 3 records; stopped by the row cap with 1 left out"
        in capsys.readouterr().out
    )


def test_incremental_repair_includes_new_exports_and_reports_only_actual_changes(
    spark, tmp_path, rig
):
    def score(*payloads: dict) -> None:
        rig.run(start_scorer, *payloads)

    def repair(day: int):
        since = at("00:00", day).replace(tzinfo=UTC)
        return COMMANDS["repair"](spark, rig.output, rig.topic, since, str(tmp_path))

    score(click("cart"), click("cart", user="bought late"), click("view", "01:00"))
    score(click("purchase", user="bought late"))
    assert_rows(repair(0), [("delete", 1)])
    score(
        *[click("cart", at("00:01", day)) for day in (1, 2)],
        click("view", at("01:00", 2)),
    )
    assert repair(2).isEmpty()
    repaired_df = spark.read.parquet(f"{tmp_path}/repaired_carts").select(
        "window_start", "user_id"
    )
    assert_rows(repaired_df, [(at("00:00", day), "ann") for day in range(3)])


def test_streams_use_model_and_history_from_click_files(spark, tmp_path, run):
    stream_args = "--topic @topic --trigger available-now"
    for command in (
        "ingest --clicks @clicks --topic @topic",
        "train --clicks @clicks --model @model.json",
        f"predict {stream_args} --model @model.json --output @predicted --checkpoint @one",
        f"enrich {stream_args} --clicks @clicks --before 2025-04-01 --output @known --checkpoint @two",
        f"stream --job land {stream_args} --output @landed --checkpoint @three",
    ):
        assert run(command) == 0
    (prediction,) = to_records(spark.read.parquet(f"{tmp_path}/predicted"))
    assert 0 < prediction["probability"] < 0.5
    assert_rows(
        spark.read.parquet(f"{tmp_path}/known").select("shopper_kind"), [("browser",)]
    )
    assert spark.read.parquet(f"{tmp_path}/landed").count() == len(CLICKS) - 1


def test_backfill_includes_windows_left_open_by_streaming(spark, tmp_path, run):
    assert run("backfill --clicks @clicks --output @past") == 0
    scored_df = read_csv(spark, f"{tmp_path}/past/scored_carts", SCORED_EXPORT)
    assert_rows(
        scored_df.select("user_id", "propensity_score"), [("ann", 75), ("cy", 40)]
    )


def test_missing_input_prints_error_and_exits_nonzero(run, capsys):
    assert run("ingest --clicks @nowhere --topic @topic") == 1
    assert "no click files" in capsys.readouterr().err
    assert run("detect --topic @nowhere --output @out --checkpoint @state") == 1
    assert "no topic" in capsys.readouterr().err


def test_queries_can_be_listed_run_and_saved(spark, tmp_path, run, odd_dir, capsys):
    assert run("queries") == 0
    assert "kpi_rollup" in capsys.readouterr().out
    assert run("queries --name kpi_rollup") == 0
    assert "Weeks start on Monday" in capsys.readouterr().out
    assert run(f"query --name kpi_rollup --data {odd_dir} --output @results") == 0
    assert_results_equal(
        spark.read.parquet(f"{tmp_path}/results/kpi_rollup"),
        run_statement(odd_dir, "kpi_rollup"),
    )


def document(relative_path: str) -> str:
    return (Path(__file__).parent.parent / relative_path).read_text(encoding="utf-8")


def test_readme_example_runs(spark, tmp_path, capsys):
    write_lines(tmp_path / "a.csv", *CLICKS)
    example = document("README.md").split("```python")[1].split("```")[0]
    exec(example.replace("clicks/", str(tmp_path)), {})
    assert "1200.0" in capsys.readouterr().out


def test_every_query_and_command_is_documented():
    query_docs = document("docs/queries.md")
    readme = document("README.md")
    for name, query in all_queries().items():
        assert f"`{name}`" in query_docs and get_query_summary(query) in query_docs
    for name in COMMANDS:
        assert f"`{name}`" in readme


def test_live_report_converges_to_single_run_totals(spark, odd_dir):
    refreshes = to_records(live_scoring_with_report(spark, odd_dir))
    refreshes.sort(key=lambda row: row["refresh_no"])
    counts = [row["abandoned_carts"] for row in refreshes]
    assert counts == sorted(counts) and len(set(counts)) > 1
    for segment in to_records(run_statement(odd_dir, "clicks_to_report")):
        assert refreshes[-1][f"{segment['segment']}_carts"] == segment["carts"]
