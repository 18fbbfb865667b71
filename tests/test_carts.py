"""Tests for abandoned cart detection and scoring."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cartflow import (
    ScoringRules,
    Segments,
    Windowing,
    cart_features,
    detect_abandoned,
    score_abandoned,
)
from cartflow.functions.scoring import propensity_score, segment
from cartflow.operators.groups import create_small_dataframe
from tests.compare import assert_rows, assert_results_equal, to_sorted_rows
from tests.shop import at, click, events


def carts(*prices: str) -> list[dict]:
    return [click("cart", price=price) for price in prices]


def views(count: int) -> list[dict]:
    return [click("view")] * count


# Each case pairs one user's clicks with the expected (cart count, view count, value, score).
CASES = {
    "a lone cart": (carts("100"), (1, 0, 100.0, 40)),
    "a purchase vetoes": ([click("cart"), click("purchase", "00:02")], None),
    "so does an earlier one": ([click("purchase"), click("cart", "00:02")], None),
    "so does one of another product": (
        [click("cart"), click("purchase", product="2")],
        None,
    ),
    "not one in the next window": (
        [click("cart", "00:04:59.999999"), click("purchase", "00:05")],
        (1, 0, 100.0, 40),
    ),
    "not one in another session": (
        [click("cart"), click("purchase", session="s2")],
        (1, 0, 100.0, 40),
    ),
    "views alone are no cart": (views(3), None),
    "a removal changes nothing": (
        [click("cart"), click("remove_from_cart")],
        (1, 0, 100.0, 40),
    ),
    "just below two thresholds": (carts("499.99") + views(4), (1, 4, 499.99, 40)),
    "thresholds are inclusive": (carts("500") + views(20), (1, 20, 500.0, 65)),
    "too many views": (carts("100") + views(21), (1, 21, 100.0, 30)),
    "repeats count": (carts("300", "300") + views(5), (2, 5, 600.0, 80)),
    "the cap": (carts("600", "600") + views(5), (2, 5, 1200.0, 99)),
    "negative prices count": (carts("600", "-200"), (2, 0, 400.0, 55)),
    "no usable price": (carts("", "12,50"), (2, 0, None, 55)),
    "another event adds zero": (carts("n/a") + views(1), (1, 1, 0.0, 40)),
    "the score sees the unrounded value": (
        carts("299.99", "200.01"),
        (2, 0, 500.0, 55),
    ),
    "types compare exactly": ([click("CART"), click("cart "), click(None)], None),
    "an unreadable time": ([click("cart", event_time="soon")], None),
    "a time in another zone": (
        [click("cart", event_time="2025-03-03T02:01:00+02:00"), click("cart")],
        (2, 0, 200.0, 55),
    ),
}


@pytest.fixture(scope="module")
def case_events(spark):
    return events(
        spark, [row | {"user_id": name} for name in CASES for row in CASES[name][0]]
    )


@pytest.fixture(scope="module")
def case_results(case_events):
    return to_sorted_rows(score_abandoned(case_events))


@pytest.mark.parametrize("name", CASES)
def test_abandonment_and_score(case_results, name):
    metrics = CASES[name][1]
    expected = [(at("00:00"), name, "s1", *metrics)] if metrics else []
    assert [row for row in case_results if row[1] == name] == expected


def test_detector_and_scorer_find_same_carts(case_events, case_results):
    expected = [
        (window_start, at("00:05"), *rest[:3]) for window_start, *rest in case_results
    ]
    assert_rows(detect_abandoned(case_events), expected)


def test_null_and_empty_ids_are_distinct_grouping_keys(spark):
    rows = [click("cart", user=user, session=user) for user in (None, None, "", " ")]
    abandoned_df = detect_abandoned(
        events(spark, [*rows, click("purchase", user=" ", session=" ")])
    )
    assert_rows(abandoned_df.select("user_id", "cart_count"), [(None, 2), ("", 1)])


def test_exact_money_avoids_float_error_at_threshold(spark):
    scored_df = score_abandoned(
        events(spark, carts("299.99", "200.01")), exact_money=True
    )
    assert_rows(scored_df.select("total_cart_value", "propensity_score"), [(500.0, 70)])


def test_windows_use_configured_length_and_handle_pre_epoch_times(spark):
    rows = [click("cart", "00:59"), click("view", event_time="1969-12-31 23:59:59 UTC")]
    features_df = cart_features(events(spark, rows), Windowing(seconds=3600))
    bounds_df = features_df.selectExpr(
        "hour(window_start)", "hour(window_end)", "year(window_start)"
    )
    assert_rows(bounds_df, [(0, 1, 2025), (23, 0, 1969)])


def test_propensity_score_for_all_feature_combinations(spark):
    scores_by_cart = {
        (None, 1): (40, 50, 30),
        (499.0, 2): (55, 65, 45),
        (500.0, 1): (55, 65, 45),
        (999.0, 2): (70, 80, 60),
        (1000.0, 1): (75, 85, 65),
        (1e9, 7): (90, 99, 80),
    }
    expected = [
        (*cart, view_count, score)
        for cart, scores in scores_by_cart.items()
        for view_count, score in zip((4, 5, 21), scores)
    ]
    schema = "total_cart_value double, cart_count bigint, view_count bigint"
    features_df = create_small_dataframe(spark, [row[:3] for row in expected], schema)
    assert_rows(features_df.withColumn("score", propensity_score()), expected)


def test_score_is_clamped_to_floor_with_custom_rules(spark):
    scored_df = score_abandoned(
        events(spark, carts("1") + views(21)), ScoringRules(base_points=0)
    )
    assert_rows(scored_df.select("propensity_score"), [(5,)])


def test_segments_exclude_lower_bound_and_include_upper_bound(spark):
    labels = {
        None: None,
        0: None,
        1: "cold",
        50: "cold",
        51: "warm",
        75: "warm",
        76: "hot",
    }
    labels |= {100: "hot", 101: None}
    scores_df = create_small_dataframe(
        spark, [(score,) for score in labels], "propensity_score int"
    )
    assert_rows(scores_df.withColumn("segment", segment()), list(labels.items()))


def test_rejects_invalid_settings():
    with pytest.raises(ValueError):
        Windowing(seconds=0)
    with pytest.raises(ValueError):
        Segments(edges=(0, 75, 50, 100))


CLICKS = st.builds(
    click,
    st.sampled_from(["view", "cart", "cart", "purchase", None]),
    st.sampled_from(["00:00", "00:04:59", "00:05"]),
    st.sampled_from(["ann", "", None]),
    price=st.sampled_from(["250", "0.5", "x", None]),
)


@given(rows=st.lists(CLICKS, min_size=10, max_size=40))
def test_scores_are_independent_of_row_order_and_partitioning(spark, rows):
    reordered_df = events(spark, rows[::-1]).repartition(3, "price")
    assert_results_equal(
        score_abandoned(reordered_df), score_abandoned(events(spark, rows))
    )
