"""End-to-end query tests on small datasets with hand-calculated expected results."""

import json
import random
from collections import Counter, defaultdict, deque
from dataclasses import asdict
from datetime import UTC, date, timedelta

import pytest

from cartflow import ScoringRules
from cartflow.catalog import all_queries
from cartflow.plans.outcomes import abandoned_value_outcome, item_outcomes
from tests.compare import assert_rows, to_records, run_statement
from tests.shop import (
    EXPORT_HEADER,
    at,
    click,
    events,
    export_line,
    scored_cart,
    write_input_tables,
)


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that writes the given input tables and runs a named query on them."""

    def run_query(query_name: str, *args, **tables):
        return all_queries()[query_name](
            spark, write_input_tables(tmp_path, **tables), *args
        )

    return run_query


def messages(*arrivals: tuple) -> list[dict]:
    return [
        {
            "shard": offset % 2,
            "msg_offset": offset,
            "appended_at": appended_at,
            "payload": (
                json.dumps(payload).encode() if isinstance(payload, dict) else payload
            ),
        }
        for offset, (appended_at, payload) in enumerate(arrivals)
    ]


def make_click_lines(name: str, *lines: str) -> list[dict]:
    return [
        {"file_name": name, "line_no": n, "line_text": line}
        for n, line in enumerate(lines, 1)
    ]


def make_export_file(name: str, modified_at, text: str | None) -> dict:
    return {"file_name": name, "modified_at": modified_at, "file_text": text}


def test_kpi_rollup_ends_weeks_on_sunday_and_counts_undated_carts_only_in_total(ask):
    carts = [
        scored_cart(500.0, 75, window_start=at("23:55", day=6)),
        scored_cart(499.99, 76, window_start=at("00:00", day=7)),
        scored_cart(-20.0, 100, user_id=""),
        scored_cart(None, 90, window_start=None, user_id="bo"),
        scored_cart(600.0, 101),
    ]
    assert_rows(
        ask("kpi_rollup", scored_archive=carts),
        [
            ("day", date(2025, 3, 3), 2, 1, 580.0, -20.0, 1, 600.0),
            ("day", date(2025, 3, 9), 1, 1, 500.0, 0.0, 1, 500.0),
            ("day", date(2025, 3, 10), 1, 1, 499.99, 499.99, 0, 0.0),
            ("week", date(2025, 3, 3), 3, 1, 1080.0, -20.0, 2, 1100.0),
            ("week", date(2025, 3, 10), 1, 1, 499.99, 499.99, 0, 0.0),
            ("all", None, 5, 2, 1579.99, 479.99, 2, 1100.0),
        ],
    )


def test_engagement_density_buckets_include_lower_bound(ask):
    carts = [scored_cart(500.0, 75), scored_cart(599.99, 76), scored_cart(550.0, None)]
    carts += [scored_cart(-12.5, None, cart_count=None), scored_cart(499.99, 101)]
    carts += [scored_cart(None), scored_cart(view_count=None)]
    assert_rows(
        ask("engagement_density", scored_archive=carts),
        [
            (0, 500, 3, 3, 75.5, 1 / 3),
            (0, -100, 1, 0, None, 0.0),
            (0, 400, 1, 1, 101.0, 0.0),
        ],
    )


def test_revenue_trend_uses_23_preceding_hours_and_one_week_lag(ask):
    values = {
        at("05:55"): 10.0,
        at("04:00", day=1): 1.0,
        at("05:00", day=7): 100.0,
        None: 5.0,
    }
    carts = [scored_cart(value, window_start=start) for start, value in values.items()]
    rows = to_records(ask("revenue_at_risk_trend", scored_archive=carts))
    metrics_by_hour = {row.pop("hour_start"): tuple(row.values()) for row in rows}
    assert set(metrics_by_hour) == {
        at(f"{hour:02}:00", day) for day in (0, 1, 7) for hour in range(24)
    }
    assert metrics_by_hour[at("04:00")] == (0, 0.0, 0.0, None, 0.0)
    assert metrics_by_hour[at("04:00", day=1)] == (1, 1.0, 11.0, None, 11.0)
    assert metrics_by_hour[at("05:00", day=1)] == (0, 0.0, 1.0, None, 11.0)
    assert metrics_by_hour[at("04:00", day=7)] == (0, 0.0, 0.0, 0.0, 11.0)
    assert metrics_by_hour[at("05:00", day=7)] == (1, 100.0, 100.0, 10.0, 111.0)


def test_cohorts_group_users_by_week_of_first_cart(ask):
    user_days = [
        ("ann", 0),
        ("ann", 14),
        ("ann", 14),
        ("bo", 6),
        ("bo", 7),
        ("cy", 7),
        ("", 0),
    ]
    carts = [
        scored_cart(user_id=user, window_start=at("00:00", day))
        for user, day in user_days
    ]
    assert_rows(
        ask(
            "repeat_abandoner_cohorts",
            scored_archive=[*carts, scored_cart(window_start=None)],
        ),
        [
            (date(2025, 3, 3), 0, 2, 1.0, 200.0),
            (date(2025, 3, 3), 1, 1, 0.5, 100.0),
            (date(2025, 3, 3), 2, 1, 0.5, 200.0),
            (date(2025, 3, 10), 0, 1, 1.0, 100.0),
        ],
    )


def test_quality_profile_counts_null_empty_and_invalid_values_separately(ask):
    rows = [
        click("cart", user="Zoë"),
        click("CART", user="zoë", price="12,50", event_time="soon"),
    ]
    rows += [click("", user="", session=None, price="", event_time=None)] * 2
    assert_rows(
        ask("click_quality_profile", click_log=rows),
        [
            ("event_time", 4, 2, 0, 1, 2, 23),
            ("event_type", 4, 0, 2, 1, 2, 4),
            ("product_id", 4, 0, 0, 0, 1, 1),
            ("category_code", 4, 4, 0, 0, 0, None),
            ("user_id", 4, 0, 2, 0, 2, 3),
            ("user_session", 4, 2, 0, 0, 1, 2),
            ("price", 4, 0, 2, 1, 2, 6),
        ],
    )


def test_export_inventory_assigns_first_matching_status(ask):
    # The corrupt files are synthetic test data.
    contents = {"a": None, "b": "\r\n", "c": "\nx,y\n"}
    contents |= {"d": "x\n1,2", "e": 'x,y\n"1', "f": "x,é\n1\n1"}
    files = [
        make_export_file(name, at("00:00"), text) for name, text in contents.items()
    ]
    files += [make_export_file(f"new {i}", at("00:01"), "") for i in range(98)]
    assert_rows(
        ask("export_file_inventory", export_files=files).where("length(file_name) = 1"),
        [
            ("a", "unreadable", 0, None, True),
            ("b", "empty", 0, 2, True),
            ("c", "header_only", 0, 5, False),
            ("d", "malformed", 0, 5, False),
            ("e", "malformed", 0, 6, False),
            ("f", "ok", 2, 8, False),
        ],
    )


def test_message_counts_as_delayed_only_when_lag_exceeds_ten_minutes(ask):
    payload = b'{"event_time":"2025-03-03 00:00:00"}'
    # The malformed payload is synthetic test data.
    arrivals = [
        (at("00:10"), payload),
        (at("00:10:00.5"), payload),
        (at("00:10:59.9"), None),
    ]
    arrivals += [(at("00:11"), b"{"), (at("23:59:58", day=-1), payload)]
    assert_rows(
        ask("topic_throughput", topic_messages=messages(*arrivals)),
        [
            (at("00:10"), 3, 72, 2, 600.5, 1),
            (at("00:11"), 1, 1, 1, None, 0),
            (at("23:59", day=-1), 1, 36, 1, -2.0, 0),
        ],
    )


def test_score_equal_to_cap_or_floor_is_not_counted_as_clamped(ask):
    rows = [click("cart", price="500")] * 2 + [click("view")] * 5
    rows += [
        click("cart", user="bo", price="1000"),
        click("cart", user="cy", price="n/a"),
    ]
    candidates = [ScoringRules(), ScoringRules(score_floor=75, score_cap=100)]
    rule_sets = [
        {"rule_id": rule_id, **asdict(rules)}
        for rule_id, rules in enumerate(candidates)
    ]
    assert_rows(
        ask("rule_set_comparison", click_log=rows, rule_sets=rule_sets),
        [
            (0, 3, (99 + 75 + 40) / 3, 1, 0, 1, 1000.0, 2),
            (1, 3, 250 / 3, 0, 1, 1, 1000.0, 2),
        ],
    )


def test_exact_money_scoring_returns_only_float_decimal_mismatches(ask):
    prices = {
        "ann": ["299.99", "200.01"],
        "bo": ["250", "250"],
        "cy": ["499.995"],
        "di": ["1e17"],
    }
    rows = [
        click("cart", user=user, price=price)
        for user in prices
        for price in prices[user]
    ]
    result_df = ask("exact_money_scoring", click_log=rows)
    assert_rows(
        result_df.selectExpr("user_id", "string(exact_value)", *result_df.columns[-3:]),
        [("ann", "500.00", 55, 70, False), ("cy", "500.00", 40, 55, True)],
    )


def test_heavy_user_impact_returns_top_20_with_ties_broken_by_lowest_user_id(ask):
    rows = [
        click("cart"),
        click("cart", "00:04:59", session=""),
        click("view", "00:05"),
    ]
    rows += [click("view", user=f"u{i:02}") for i in range(21)]
    rows += [click("view", user=None), click("view", event_time="never")]
    tied_users = [(f"u{i:02}", i + 2, 1, 1 / 25, 1, 1, 0, 0.0) for i in range(19)]
    expected = [("ann", 1, 3, 3 / 25, 1, 2, 2, 200.0), *tied_users]
    assert_rows(ask("heavy_user_impact", click_log=rows), expected)


def test_purchase_at_last_cart_timestamp_marks_session_as_bought(ask):
    rows = [
        click("cart", ts, user)
        for ts in ("00:01", "00:06")
        for user in ("ann", "", None)
    ]
    rows += [click("purchase", "00:06"), click("purchase", "00:05:59", "")]
    rows += [click("cart", session="")]
    assert_rows(
        ask("session_abandonment", click_log=rows),
        [
            ("ann", "s1", 2, 1, at("00:06"), "bought", 1),
            ("", "s1", 2, 1, at("00:06"), "carted_again", 1),
            (None, "s1", 2, 0, at("00:06"), "abandoned", 2),
        ],
    )


def test_user_profile_uses_max_score_of_latest_abandoned_window(ask):
    rows = [click("cart", price="1000"), click("cart", "00:05", price="500")]
    rows += [
        click("cart", "00:06", session=""),
        click("cart", "00:10"),
        click("like", user="bo"),
    ]
    rows += [click("purchase", "00:11", price=price) for price in ("0.105", "n/a")]
    assert_rows(
        ask("user_propensity_profile", click_log=rows),
        [
            ("ann", 0, 4, 2, 1, at("00:11"), 0.11, 3, 1600.0, 55),
            ("bo", 0, 0, 0, 1, at("00:01"), 0.0, 0, 0.0, None),
        ],
    )


def test_spike_threshold_is_three_standard_deviations_above_168_hour_baseline(ask):
    rows = [click("cart"), click("cart", user="bo"), click("purchase", user="bo")]
    rows += [click("cart", at("00:59", day=7), str(user)) for user in range(9)]
    rows += [click("cart", at("01:00", day=7))]
    assert_rows(
        ask("abandonment_spikes", click_log=rows),
        [
            (at("00:00"), 2, 1, None, None, False),
            (at("00:00", day=7), 9, 9, 0.5, 3.0, True),
            (at("01:00", day=7), 1, 1, 1.0, None, False),
        ],
    )


def test_top_products_rank_by_exact_value_and_break_ties_lexicographically(ask):
    rows = [
        click("cart", product=str(product), price="0.3") for product in range(1, 11)
    ]
    rows += [
        click("cart", product="91", price=price, category_code="")
        for price in ("0.1", "0.2")
    ]
    rows += [click("cart", user="", price="n/a", category_code="toys")]
    rows += [
        click(event_type, user="bo", product="7") for event_type in ("cart", "purchase")
    ]
    ranked_products = enumerate(["1", "10", *"23456789"], 1)
    assert_rows(
        ask("top_abandoned_products", click_log=rows),
        [("toys", "1", 1, 1, 0, 0.0)]
        + [
            ("unknown", product_id, rank, 1, 1, 0.3)
            for rank, product_id in ranked_products
        ],
    )


def test_ingest_row_cap_does_not_count_headers_or_empty_lines(ask):
    lines = make_click_lines("b", "n", "", "n", "2", "3") + make_click_lines(
        "a", "n", *["1"] * 999
    )
    uncapped_stats = [("a", 999, 1000, 0), ("b", 3, 5, 0), ("c", 1, 2, 0)]
    expected = [
        (cap, *file_stats) for cap in (0, 1_000_000) for file_stats in uncapped_stats
    ]
    assert_rows(
        ask(
            "ingest_row_cap",
            click_lines=lines
            + make_click_lines("c", "n", "4")
            + make_click_lines("d", "n"),
        ),
        [(1000, *uncapped_stats[0]), (1000, "b", 1, 3, 2), *expected],
    )


def test_detector_emits_closed_windows_and_drops_late_events_across_restarts(ask):
    first_batch = [click("cart"), click("cart", "00:05", "bo"), click("view", "00:15")]
    second_batch = [
        click("purchase"),
        click("cart", user="cy"),
        click("cart", "00:09:59", "bo"),
    ]
    batches = [first_batch, second_batch, [click("view", "00:20")]]
    rows = messages(
        *[
            (at("12:00", day), event)
            for day, batch in enumerate(batches)
            for event in batch
        ]
    )
    assert_rows(
        ask("detector_restart", topic_messages=rows),
        [
            (at("00:00"), at("00:05"), "ann", "s1", 1, date(2025, 3, 3)),
            (at("00:05"), at("00:10"), "bo", "s1", 2, date(2025, 3, 5)),
        ],
    )


def test_report_refresh_reads_latest_100_files(ask):
    def make_file(file_id: int, minute: int) -> dict:
        text = f"{EXPORT_HEADER}\n{export_line(value=file_id)}"
        return make_export_file(
            f"{file_id:03}.csv", at("00:00") + timedelta(minutes=minute), text
        )

    files = [make_file(i, i) for i in range(1, 101)] + [
        make_file(500, 1),
        make_file(900, 0),
    ]
    totals_df = ask("report_refresh", export_files=files).select(
        "abandoned_carts", "revenue_at_risk"
    )
    assert_rows(totals_df, [(100, 5050.0)])


def test_latency_grows_until_a_file_with_a_newer_row_arrives(ask):
    text = f"{EXPORT_HEADER}\n{export_line()}"
    arrivals = {"00:10": None, "00:14": text, "00:20": "", "00:31": text}
    files = [make_export_file(ts, at(ts), content) for ts, content in arrivals.items()]
    assert_rows(
        ask(
            "report_latency_history",
            at("00:30").replace(tzinfo=UTC),
            export_files=files,
        ),
        [
            (at("00:10"), at("00:14"), 0, None, None, None),
            (at("00:14"), at("00:20"), 1, at("00:15"), 0.0, 300.0),
            (at("00:20"), at("00:30"), 1, at("00:15"), 300.0, 900.0),
        ],
    )


def test_reverting_to_previous_price_starts_new_period(ask):
    rows = [click("cart"), click("view", "00:02"), click("view", "02:00", price="90")]
    rows += [click("cart", "02:00"), click("purchase", "02:01", product="2", price="0")]
    rows += [click("like", "02:02", price="100.004")]
    assert_rows(
        ask("product_price_history", click_log=rows),
        [
            ("1", at("00:01"), at("02:00"), 100.0, 1, 1, 0, 1),
            ("1", at("02:00"), at("02:02"), 90.0, 1, 1, 0, 0),
            ("1", at("02:02"), None, 100.0, 0, 0, 0, 0),
        ],
    )


def test_removals_and_purchases_match_open_items_in_fifo_order(ask):
    rows = [click("purchase", "00:00"), click("cart", "00:05", product=None, price="4")]
    rows += [click("cart", f"00:0{minute}", price=str(minute)) for minute in (6, 7, 8)]
    rows += [
        click("remove_from_cart", "00:06"),
        click("purchase", "09:00", "ann", "s2", price="5"),
    ]
    assert_rows(
        ask("abandoned_value_outcome", click_log=rows).drop("segment"),
        [
            ("untraceable", 1, 4.0, 0.0),
            ("removed", 1, 6.0, 0.0),
            ("bought", 1, 7.0, 5.0),
            ("open", 1, 8.0, 0.0),
        ],
    )


def compute_expected_outcomes(data_dir: str) -> list[tuple]:
    def get_cart_key(row: dict) -> tuple:
        return row["window_start"], row["user_id"], row["user_session"]

    def get_sort_key(row: dict) -> tuple:
        price_key = row["exact_price"] is not None, row["exact_price"] or 0
        session_key = (
            row["user_session"] is not None,
            (row["user_session"] or "").encode(),
        )
        return (
            row["event_ts"],
            event_types.index(row["event_type"]),
            session_key,
            price_key,
        )

    event_types = ["cart", "remove_from_cart", "purchase"]
    carts = to_records(run_statement(data_dir, "history_carts"))
    scores = {get_cart_key(cart): cart["propensity_score"] for cart in carts}
    event_rows = [
        r
        for r in to_records(run_statement(data_dir, "history_events"))
        if r["event_type"] in event_types
    ]
    queues, items = defaultdict(deque), []
    for row in sorted(event_rows, key=get_sort_key):
        user_product = row["user_id"], row["product_id"]
        if row["event_type"] == "cart":
            items.append(
                row
                | {"outcome": "open" if all(user_product) else "untraceable", "paid": 0}
            )
            queues[user_product].append(items[-1])
        elif (
            all(user_product)
            and queues[user_product]
            and row["event_type"] == "purchase"
        ):
            queues[user_product].popleft().update(
                outcome="bought", paid=row["exact_price"] or 0
            )
        elif all(user_product) and queues[user_product]:
            queues[user_product].popleft().update(outcome="removed")
    totals = defaultdict(Counter)
    for item in items:
        if score := scores.get(get_cart_key(item)):
            group_key = (
                "cold" if score <= 50 else "warm" if score <= 75 else "hot"
            ), item["outcome"]
            totals[group_key].update(
                units=1, value=item["exact_price"] or 0, paid=item["paid"]
            )
    return [
        (*key, t["units"], float(t["value"]), float(t["paid"]))
        for key, t in totals.items()
    ]


@pytest.mark.parametrize("recording", ["sample_dir", "odd_dir", "empty_dir"])
def test_outcomes_match_fifo_reference_implementation(spark, request, recording):
    data_dir = request.getfixturevalue(recording)
    assert_rows(
        abandoned_value_outcome(spark, data_dir), compute_expected_outcomes(data_dir)
    )


def test_outcomes_match_reference_for_hot_key_with_duplicate_events(
    cramped_spark, tmp_path
):
    rng, rows = random.Random(0), []
    for _ in range(150):
        event_ts = at("00:00") + timedelta(minutes=rng.randrange(600))
        event_type = rng.choice(["cart", "cart", "remove_from_cart", "purchase"])
        rows += [click(event_type, event_ts, price=str(rng.randrange(9)))] * rng.choice(
            [1, 2, 200]
        )
    expected = compute_expected_outcomes(write_input_tables(tmp_path, click_log=rows))
    assert_rows(item_outcomes(events(cramped_spark, rows)), expected)
