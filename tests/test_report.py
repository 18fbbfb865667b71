"""Test export folders and the report built from them. The corrupt files are synthetic."""

import gzip
import os
from datetime import UTC

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cartflow import Segments, VipRule
from cartflow.plans import report
from cartflow.plans.freshness import folder_latency_history
from cartflow.schemas import SCORED_EXPORT
from cartflow.sources.exports import read_export_files, read_exports, union_exports
from cartflow.sources.outputs import replace_csv
from cartflow.sources.replay import restore_export_files
from cartflow.streaming.scorer import start_scorer
from tests.compare import (
    assert_rows,
    assert_results_equal,
    to_records,
    to_sorted_rows,
    get_stage_task_counts,
)
from tests.shop import (
    EXPORT_HEADER,
    at,
    click,
    export_line,
    scored_cart,
    scored_carts,
    write_lines,
)


def collect_user_ids(df) -> list[str]:
    return [user for (user,) in to_sorted_rows(df.select("user_id"))]


def write_export(path, *users, modified: int = 0):
    write_lines(path, EXPORT_HEADER, *map(export_line, users))
    os.utime(path, (modified + 1_000_000,) * 2)


def test_read_exports_skips_corrupt_and_empty_files(spark, tmp_path):
    write_export(tmp_path / "good.csv", "ann", "ann")
    write_export(tmp_path / "bare.csv")
    write_lines(tmp_path / "empty.csv")
    write_lines(
        tmp_path / "wide.csv",
        EXPORT_HEADER,
        export_line("bo"),
        export_line("bo") + ",1",
    )
    write_lines(tmp_path / "cut.csv", EXPORT_HEADER, export_line("cy"), '2025-03-03,"c')
    (tmp_path / "rotten.csv.gz").write_bytes(b"not compressed at all")
    assert collect_user_ids(read_exports(spark, str(tmp_path))) == ["ann", "ann"]


def test_small_files_are_read_with_fewer_tasks_than_files(spark, tmp_path):
    users = [str(i) for i in range(300)]
    for user in users:
        write_export(tmp_path / user / "a.csv", user)
    actual = []
    task_counts = get_stage_task_counts(
        spark,
        lambda: actual.extend(collect_user_ids(read_exports(spark, str(tmp_path)))),
    )
    assert actual == sorted(users)
    assert max(task_counts) < len(users)


def test_restore_writes_one_file_per_export_with_bounded_folder_count(spark, tmp_path):
    files = spark.range(300).selectExpr(
        "string(id) AS file_name", "string(id) AS file_text"
    )
    restore_export_files(files, f"{tmp_path}/exports")
    restored = [path for path in tmp_path.rglob("[!._]*") if path.is_file()]
    assert sorted(int(path.read_text()) for path in restored) == list(range(300))
    assert len({path.parent for path in restored}) <= 256


def test_read_exports_matches_native_spark_reader(spark, tmp_path):
    for name in (
        "a/b/c/deep.csv",
        "x [1] 100%+#.csv",
        "_day=1/bare",
        "a.dat",
        "_no/a.csv",
        ".no",
    ):
        write_export(tmp_path / name, name)
    content = f"{EXPORT_HEADER}\r\n{export_line('ann')}".encode()
    (tmp_path / "marked.csv").write_bytes(b"\xef\xbb\xbf" + content)
    (tmp_path / "latin.csv").write_bytes(content.replace(b"ann", b"\xe4nn"))
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(content))
    (tmp_path / "half.csv._COPYING_").write_bytes(content)
    write_lines(
        tmp_path / "large.csv",
        "user_id,note",
        *[f"{n},{'x' * 10**6}" for n in range(5)],
    )
    columns = ("file_name", "window_start", "hex(user_id) AS user", "processed_at")
    actual = read_exports(spark, str(tmp_path)).selectExpr(*columns)
    assert_results_equal(
        actual,
        read_export_files(spark, str(tmp_path), [str(tmp_path)]).selectExpr(*columns),
    )
    assert actual.count() == 12


def test_columns_resolve_by_name_and_invalid_values_become_null(spark, tmp_path):
    header = "propensity_score,note,user_id,total_cart_value,processed_at"
    records = ['80,x," 07",12.5,2025-03-03T02:00:00+02:00', "n/a,x,,NaN,later", "5"]
    write_lines(tmp_path / "a.csv", "", header, "", *records, end="\r\n")
    columns = (
        "propensity_score",
        "user_id",
        "total_cart_value",
        "processed_at",
        "cart_count",
    )
    assert_rows(
        read_exports(spark, str(tmp_path)).select(*columns),
        [
            (80, " 07", 12.5, at("00:00"), None),
            (None,) * 5,
            (5, None, None, None, None),
        ],
    )


@pytest.mark.parametrize("newest", [None, 100])
@pytest.mark.parametrize("name", ["missing", ""])
def test_missing_or_empty_folder_returns_empty_dataframe(spark, tmp_path, name, newest):
    exports_df = read_exports(spark, str(tmp_path / name), newest)
    assert exports_df.columns == ["file_name", *SCORED_EXPORT.names]
    assert exports_df.isEmpty()


def test_snapshot_selects_latest_files_regardless_of_content(spark, tmp_path):
    write_export(tmp_path / "a.csv", "oldest", modified=1)
    write_export(tmp_path / "c.csv", "loses the tie", modified=5)
    write_export(tmp_path / "b [1] 100%.csv", "wins the tie", modified=5)
    write_export(tmp_path / "d.csv", modified=6)
    write_lines(tmp_path / "e.csv")
    write_export(tmp_path / "f.csv", "newest", modified=9)
    assert collect_user_ids(read_exports(spark, str(tmp_path), newest=4)) == [
        "newest",
        "wins the tie",
    ]


def test_exports_with_different_schemas_are_unioned_by_name(spark):
    full_df = scored_carts(spark, [scored_cart()])
    union_df = union_exports(
        full_df, full_df, full_df.select("propensity_score", "user_id")
    )
    assert_rows(
        union_df.select("user_id", "cart_count"),
        [("ann", 1), ("ann", 1), ("ann", None)],
    )


def test_csv_export_round_trips(spark, tmp_path):
    users = [None, "", " padded ", 'a,"b"', "back\\", "two\nlines", "#木", '"']
    rows = [
        scored_cart(user_id=user, processed_at=at("00:15:01.234567")) for user in users
    ]
    carts = scored_carts(spark, rows)
    assert_results_equal(replace_csv(carts, str(tmp_path), "export"), carts)


def test_refresh_writes_all_tables_and_overwrites_on_rerun(spark, tmp_path):
    exports_dir = tmp_path / "exports"
    output_dir = f"{tmp_path}/report"
    unrelated_file = write_lines(tmp_path / "report/notes.txt", "kept")
    now = at("00:15:30.5").replace(tzinfo=UTC)
    empty_report = report.refresh_report(spark, str(exports_dir), output_dir, now=now)
    assert_rows(empty_report["headline"], [(0, 0.0, 0, 0, 0, 0.0, 0, 0.0, None)])

    carts = [
        ("ann", 100.0, 50),
        ("bo", 1000.0, 75),
        ("cy", 499.99, 76),
        ("di", "", 101),
    ]
    write_lines(
        exports_dir / "a.csv", EXPORT_HEADER, *[export_line(*cart) for cart in carts]
    )
    tables = report.refresh_report(spark, str(exports_dir), output_dir, now=now)
    assert_rows(tables["headline"], [(4, 1599.99, 1, 1, 1, 499.99, 1, 1000.0, 30.5)])
    assert_rows(
        tables["segment_distribution"], [(s, 1, 1 / 3) for s in ("cold", "warm", "hot")]
    )
    assert collect_user_ids(tables["engagement_points"]) == ["ann", "bo", "cy", "di"]
    assert_rows(tables["throughput"], [(0, 4)])
    assert_rows(tables["vip_ranking"], [(1, "bo", 1000.0, 75, 1)])
    bins = [(1, 100.0, 118.0, 1), (23, 496.0, 514.0, 1), (50, 982.0, 1000.0, 1)]
    assert_rows(tables["value_histogram"], bins)
    assert unrelated_file.exists()


def test_report_supports_custom_segments_and_vip_rule(spark, tmp_path):
    write_lines(
        tmp_path / "exports/a.csv",
        EXPORT_HEADER,
        export_line(),
        export_line("bo", 7, 30),
    )
    custom_segments = Segments(edges=(0, 35, 100), labels=("unlikely", "likely"))
    tables = report.refresh_report(
        spark,
        f"{tmp_path}/exports",
        str(tmp_path),
        segments=custom_segments,
        vip=VipRule(50, 0),
    )
    totals = tables["headline"].select(
        "likely_carts", "recoverable_revenue", "vip_carts"
    )
    assert_rows(totals, [(1, 100.0, 1)])
    assert_rows(
        tables["segment_distribution"], [("unlikely", 1, 0.5), ("likely", 1, 0.5)]
    )
    assert collect_user_ids(tables["vip_ranking"]) == ["ann"]


def test_file_modified_during_read_does_not_affect_other_files(spark, tmp_path):
    for i in range(40):
        write_export(tmp_path / f"{i}.csv", *[str(i)] * 5)
    exports_df = read_exports(spark, str(tmp_path))
    write_lines(tmp_path / "10.csv")
    assert exports_df.where("user_id <> '10'").count() == 195


@pytest.mark.parametrize("newest", [None, 100])
def test_newline_in_user_id_drops_no_carts_between_scorer_and_report(
    spark, tmp_path, rig, newest
):
    users = ["two\nlines", *map(str, range(50))]
    rig.run(
        start_scorer,
        *[click("cart", user=user) for user in users],
        click("view", "00:15"),
    )
    tables = report.refresh_report(spark, rig.output, f"{tmp_path}/report", newest)
    assert collect_user_ids(tables["engagement_points"]) == sorted(users)


def test_saved_report_latency_increases_without_new_files(spark, tmp_path):
    write_export(tmp_path / "exports/a.csv", "ann")
    report.refresh_report(spark, f"{tmp_path}/exports", str(tmp_path))
    for read_time, expected_latency in (("00:16", 60.0), ("01:15", 3600.0)):
        kpis = report.read_kpi_summary(
            spark, str(tmp_path), at(read_time).replace(tzinfo=UTC)
        )
        assert_rows(kpis.select("latency_seconds"), [(expected_latency,)])


@pytest.mark.parametrize(("newest", "carts"), [(2, [1, 3, 2]), (None, [1, 3, 3])])
def test_folder_latency_history_includes_empty_files(spark, tmp_path, newest, carts):
    write_export(tmp_path / "a b.csv", "ann", modified=1)
    write_export(tmp_path / "c.csv", "bo", "cy", modified=2)
    os.utime(write_lines(tmp_path / "d.csv"), (1_000_003,) * 2)
    history = folder_latency_history(spark, str(tmp_path), newest).orderBy(
        "period_start"
    )
    assert [period.abandoned_carts for period in history.collect()] == carts
    assert folder_latency_history(spark, f"{tmp_path}/missing", newest).isEmpty()


def test_histogram_bins_values_that_overflow_as_cents(spark):
    carts = scored_carts(
        spark, [scored_cart(value) for value in (-1.5e308, 7e306, 1e28, 1e308)]
    )
    bins = report.value_histogram(carts, bins=2)
    assert_rows(bins, [(1, -1.5e308, -0.25e308, 1), (2, -0.25e308, 1e308, 3)])


def test_latency_is_never_negative(spark):
    before_processing = at("00:00").replace(tzinfo=UTC)
    (totals,) = to_records(
        report.headline(scored_carts(spark, [scored_cart()]), before_processing)
    )
    assert totals["latency_seconds"] == 0


def test_vips_are_sorted_by_value_descending_and_ties_share_rank(spark):
    carts = [
        scored_cart(value, 75) for value in (500.0, 900.0, 900.0, 1e12, 499.99, None)
    ]
    ranking = report.ranked_vips(scored_carts(spark, [*carts, scored_cart(1e13, 74)]))
    actual = [(row.value_rank, row.total_cart_value) for row in ranking.collect()]
    assert actual == [(1, 1e12), (2, 900.0), (2, 900.0), (4, 500.0)]


def test_equal_values_share_the_first_bin(spark):
    carts = scored_carts(spark, [scored_cart(7.5), scored_cart(7.5), scored_cart(None)])
    assert_rows(report.value_histogram(carts), [(1, 7.5, 7.5, 2)])


@given(cents=st.lists(st.integers(-150, 150), min_size=2, max_size=60, unique=True))
def test_bins_are_exact_in_cents(spark, cents):
    low, span = min(cents), max(cents) - min(cents)
    bins = [min(1 + 50 * (value - low) // span, 50) for value in cents]
    histogram = report.value_histogram(
        scored_carts(spark, [scored_cart(c / 100) for c in cents])
    )
    assert_rows(
        histogram.select("bin", "carts"), [(bin, bins.count(bin)) for bin in set(bins)]
    )
