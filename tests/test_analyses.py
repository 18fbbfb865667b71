"""Tests for the analyses, using hand-computed examples with events exactly on each boundary."""

from datetime import UTC, date, timedelta

from cartflow.plans import (
    lateness,
    products,
    recovery,
    sessions,
    shoppers,
    trends,
    tuning,
)
from tests.compare import assert_rows
from tests.shop import at, click, clicks, events, scored_cart, scored_carts


def test_recovery_period_includes_window_end_and_excludes_24_hours_later(spark):
    purchases = {
        "too early": (at("00:04:59"), "s2"),
        "at once": (at("00:05"), "s1"),
        "just in time": (at("00:04:59", day=1), "s2"),
        "too late": (at("00:05", day=1), "s1"),
    }
    rows = [click("cart", user=user) for user in (*purchases, "")]
    rows += [
        click("purchase", ts, user, session)
        for user, (ts, session) in purchases.items()
    ]
    linked_df = recovery.link_to_purchases(events(spark, rows + rows[-2:]))
    assert_rows(
        linked_df.select("user_id", "next_purchase_at", "recovered", "same_session"),
        [
            ("too early", None, False, False),
            ("at once", at("00:05"), True, True),
            ("just in time", at("00:04:59", day=1), True, False),
            ("too late", at("00:05", day=1), False, True),
        ],
    )


def test_tied_scores_count_half_towards_auc(spark):
    outcomes = [(80, "bought"), (40, "bought"), (40, "lost"), (30, "lost")]
    carts_df = scored_carts(
        spark,
        [scored_cart(score=score, user_id=outcome) for score, outcome in outcomes],
    )
    assert_rows(
        recovery.calibration(
            carts_df.selectExpr("*", "user_id = 'bought' AS recovered")
        ),
        [
            (80, 1, 1, 1.0, 1.0, 0.5, 0.875),
            (40, 2, 1, 0.5, 2 / 3, 1.0, 0.875),
            (30, 1, 0, 0.0, 0.5, 1.0, 0.875),
        ],
    )


def test_censored_cart_is_at_risk_only_while_observed(spark):
    rows = [click("cart", user=user) for user in ("quick", "slow", "unseen")]
    rows += [click("cart", "08:01", "recent"), click("cart", "09:59", "still open")]
    purchase_times = {"quick": "01:04:59", "slow": "05:05", "unseen": "10:00"}
    rows += [click("purchase", ts, user) for user, ts in purchase_times.items()]
    carts_df = recovery.recoveries(recovery.shopping_windows(events(spark, rows)))
    curve_df = recovery.survival_curves(carts_df, at("10:00").replace(tzinfo=UTC))
    assert_rows(curve_df, [("cold", 0, 4, 1, 0.75), ("cold", 5, 2, 1, 0.375)])


def test_reminder_depends_only_on_latest_cart_and_later_purchases(spark):
    users = ("bought meanwhile", "bought since", "cooled off")
    rows = [click("cart", user=user, price="600") for user in users] * 2
    rows += [
        click("purchase", "00:04:59", "bought meanwhile", "s2"),
        click("purchase", "00:05", "bought since", "s2"),
        click("cart", "00:05", "cooled off"),
    ]
    reminders_df = shoppers.reminder_list(events(spark, rows))
    assert_rows(
        reminders_df.select("user_id", "product_ids"), [("bought meanwhile", "1")]
    )


def test_price_drop_requires_at_least_ten_percent_within_three_days(spark):
    price_history = {
        "a tenth": [(at("00:05"), "90.00")],
        "less": [(at("00:05"), "90.01"), (at("00:06"), "0")],
        "same window": [(at("00:04:59"), "1")],
        "last moment": [(at("00:04:59", day=3), "1")],
        "too late": [(at("00:05", day=3), "1")],
        "falling": [("01:00", "95"), ("01:01", "80"), ("01:01", "70"), ("01:02", "5")],
    }
    rows = [click("cart", product=product) for product in price_history]
    for product, observations in price_history.items():
        rows += [
            click("view", ts, "bo", product=product, price=price)
            for ts, price in observations
        ]
    assert_rows(
        products.price_drops(events(spark, rows)).select(
            "product_id", "dropped_at", "new_price"
        ),
        [
            ("a tenth", at("00:05"), 90.0),
            ("last moment", at("00:04:59", day=3), 1.0),
            ("falling", at("01:01"), 70.0),
        ],
    )


def test_value_rolls_up_the_category_tree(spark):
    rows = [click("cart", category_code=code) for code in ("home.bed", "home", "")]
    rows += [
        click(event_type, user="bo", category_code="home.bed")
        for event_type in ("cart", "purchase")
    ]
    assert_rows(
        products.category_tree(events(spark, rows)),
        [
            (0, "", 4, 3, 0.75, 300.0),
            (1, "home", 3, 2, 2 / 3, 200.0),
            (1, "unknown", 1, 1, 1.0, 100.0),
            (2, "home.bed", 2, 1, 0.5, 100.0),
        ],
    )


def test_net_quantity_is_never_negative(spark):
    steps = {
        "removed first": [
            ("remove_from_cart", "00:00"),
            ("purchase", "01:00"),
            ("cart", "02:00"),
        ],
        "same instant": [("remove_from_cart", "00:00"), ("cart", "00:00")],
        "one of three": [
            *[("cart", "00:00")] * 2,
            ("cart", "00:30"),
            ("purchase", "05:00"),
        ],
    }
    rows = [
        click(*step, product=product) for product in steps for step in steps[product]
    ]
    assert_rows(
        sessions.compute_net_quantities(events(spark, rows)).drop("user_session"),
        [
            ("removed first", 1, at("02:00"), 100.0),
            ("one of three", 2, at("00:30"), 200.0),
        ],
    )


def test_funnel_requires_steps_in_order(spark):
    journeys = [
        ["view", "cart", "purchase"],
        ["cart", "view", "cart", "purchase", "cart"],
        ["cart", "view", "purchase", "cart"],
        ["cart", "view", "purchase"],
        ["cart", "purchase"],
    ]
    rows = [
        click(event_type, f"00:0{minute}", product=str(product))
        for product, event_types in enumerate(journeys)
        for minute, event_type in enumerate(event_types)
    ]
    funnel_df = sessions.daily_funnel(events(spark, rows))
    assert_rows(funnel_df, [(date(2025, 3, 3), 4, 3, 2, 0.75, 1 / 3)])


def test_window_length_determines_whether_purchase_prevents_abandonment(spark):
    events_df = events(spark, [click("cart", "00:14"), click("purchase", "00:16")])
    comparison_df = tuning.compare_window_lengths(events_df, minutes=(10, 15))
    assert_rows(comparison_df, [(10, 1, 0, 0.0, 0.0), (15, 1, 1, 1.0, 100.0)])


def test_accounts_are_linked_transitively_by_non_empty_sessions_only(spark):
    logins = [
        ("9", "x"),
        ("10", "x"),
        ("10", "y"),
        ("8", "y"),
        ("8", ""),
        ("7", ""),
        ("", "x"),
    ]
    rows = [
        click("view", user=user, session=session, event_time="")
        for user, session in logins
    ]
    groups_df = shoppers.identity_groups(
        clicks(spark, [*rows, click("cart", user="8", session=None)])
    )
    assert_rows(
        groups_df,
        [("7", "7", 1, 0), *[(user, "10", 3, 1) for user in ("8", "9", "10")]],
    )


def test_delay_percentiles_are_not_interpolated(spark):
    processed_times = [
        at("00:05") + timedelta(seconds=delay) for delay in (-60, *range(1, 20))
    ]
    carts_df = scored_carts(
        spark, [scored_cart(processed_at=ts) for ts in processed_times]
    )
    delays_df = trends.delay_percentiles(carts_df).drop("cart_day")
    assert_rows(delays_df, [(20, 9.0, 18.0, 19.0, at("00:05:19"))])


def test_window_ending_exactly_at_watermark_is_closed(spark, tmp_path, rig):
    rig.send(click("view", "00:15"))
    rig.send(
        click("cart", "00:04:59"),
        click("cart", "00:05"),
        appended_at=at("00:00", day=1),
    )
    messages_df = rig.topic.read(spark)
    runs_df = lateness.audit_daily_runs(messages_df, str(tmp_path))
    assert_rows(runs_df.select("dropped", "late_but_kept"), [(0, 0), (1, 0)])
    drops_df = lateness.count_drops_by_watermark_delay(messages_df, minutes=(5, 10, 11))
    assert_rows(
        drops_df.select("allowance_minutes", "lost_carts"), [(5, 2), (10, 1), (11, 0)]
    )
