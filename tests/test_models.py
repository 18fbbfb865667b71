"""Test the trained models for holdout accuracy, temporal leakage and edge-case handling."""

import math
from datetime import UTC, datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from cartflow.models import automation, clusters, forecast, propensity
from cartflow.models.score_weights import ScoreWeights, fit_score_weights
from cartflow.schemas import CART_KEY
from cartflow.sources import recorded
from cartflow.streaming.enrichment import stream_model_scoring
from tests.compare import (
    assert_rows,
    assert_results_equal,
    to_records,
    to_sorted_rows,
    run_statement,
)
from tests.shop import FIRST_DAY, click, events, scored_cart, scored_carts


def query_to_pandas(data_dir: str, name: str) -> pd.DataFrame:
    return run_statement(data_dir, name).to_pandas()


def compute_roc_auc(scores: pd.Series, recovered: pd.Series) -> float:
    n_pos, n_neg = recovered.sum(), (~recovered).sum()
    return (scores.rank()[recovered].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_propensity_model_outperforms_rule_score_on_holdout(spark, large_sample_dir):
    carts = (
        propensity.learned_recovery_propensity(spark, large_sample_dir)
        .toArrow()
        .to_pandas()
    )
    model_auc = compute_roc_auc(carts.probability, carts.recovered)
    assert model_auc > max(
        0.6, compute_roc_auc(carts.propensity_score, carts.recovered)
    )
    assert abs(carts.probability.mean() - carts.recovered.mean()) < 0.08


def test_every_holdout_cart_has_valid_probability(spark, odd_dir):
    predictions = propensity.learned_recovery_propensity(spark, odd_dir).toArrow()
    assert all(
        0 <= probability <= 1 for probability in predictions["probability"].to_pylist()
    )
    actual = predictions.drop_columns("probability")
    carts = to_sorted_rows(
        run_statement(odd_dir, "cart_recovery").select(actual.schema.names)
    )
    assert_rows(
        actual,
        [c for c in carts if datetime(2025, 3, 24) <= c[0] < datetime(2025, 3, 30)],
    )


def test_features_do_not_leak_events_after_cart_window(spark, odd_dir):
    history = recorded.click_events(spark, odd_dir)
    with_future = propensity.build_recovery_examples(history).where(
        "window_start < '2025-03-26'"
    )
    without_future = propensity.build_recovery_examples(
        history.where("event_ts < '2025-03-26'")
    )
    assert_results_equal(
        with_future.drop("recovered"), without_future.drop("recovered")
    )


def build_feature_matrix(carts: pd.DataFrame) -> pd.DataFrame:
    value = carts.total_cart_value
    views = carts.view_count
    indicators = {
        "base": True,
        "mid_value": (value >= 500) & (value < 1000),
        "high_value": value >= 1000,
        "multi_cart": carts.cart_count > 1,
        "engaged_views": views.between(5, 20),
        "excess_views": views > 20,
    }
    return pd.DataFrame(indicators).astype(float)


def test_fitted_weights_minimise_loss_and_match_stream_scores(spark, odd_dir):
    fitted = fit_score_weights(spark, odd_dir).toArrow().to_pandas().set_index("term")
    weights = np.log(fitted.odds_ratio)

    def predict_proba(carts: pd.DataFrame) -> pd.Series:
        return 1 / (1 + np.exp(-build_feature_matrix(carts) @ weights))

    examples = query_to_pandas(odd_dir, "cart_recovery").merge(
        query_to_pandas(odd_dir, "history_carts"), on=CART_KEY
    )
    gradient = (
        build_feature_matrix(examples).T
        @ (predict_proba(examples) - examples.recovered)
        + weights
    )
    assert gradient.abs().max() < 1e-9
    assert fitted.carts.to_dict() == build_feature_matrix(examples).sum().to_dict()

    backlog = run_statement(odd_dir, "scored_backlog")
    expected = backlog.select([*CART_KEY, "propensity_score"])
    expected = expected.append_column(
        "probability", [predict_proba(backlog.to_pandas())]
    )
    assert_results_equal(stream_model_scoring(spark, odd_dir), expected)


def test_fit_raises_when_weights_do_not_converge(spark, monkeypatch):
    monkeypatch.setattr("cartflow.models.score_weights._MAX_NEWTON_STEPS", 1)
    with pytest.raises(ArithmeticError, match="did not converge"):
        ScoreWeights.fit(
            scored_carts(spark, [scored_cart()]).selectExpr("*", "true AS recovered")
        )


def test_weights_stay_finite_if_every_cart_is_recovered(spark):
    carts = scored_carts(spark, [scored_cart()] * 5000).selectExpr(
        "*", "true AS recovered"
    )
    weights = ScoreWeights.fit(carts).weights
    intercept = weights.pop("base")
    assert intercept == pytest.approx(5000 / (1 + math.exp(intercept)))
    assert set(weights.values()) == {0.0}


def check_clusters_and_get_variance_ratio(carts: pd.DataFrame) -> float:
    """Check nearest-centroid assignments and return the fraction of unexplained variance."""
    points = np.log1p(carts[list(clusters.CLUSTER_FEATURES)])
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(carts.cluster).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == carts.cluster).mean() >= 0.98
    return distances[carts.index, carts.cluster].sum() / (points**2).to_numpy().sum()


def test_clusters_explain_at_least_half_the_variance(spark, large_sample_dir):
    carts = (
        clusters.cart_behavior_clusters(spark, large_sample_dir).toArrow().to_pandas()
    )
    assert check_clusters_and_get_variance_ratio(carts) <= 0.5


def test_clustering_drops_only_rows_with_null_or_negative_features(spark, odd_dir):
    carts = clusters.cart_behavior_clusters(spark, odd_dir).toArrow()
    check_clusters_and_get_variance_ratio(carts.to_pandas())
    archived = to_sorted_rows(
        run_statement(odd_dir, "archived_carts").select(
            [*CART_KEY, *clusters.CLUSTER_FEATURES]
        )
    )
    valid_rows = [row for row in archived if None not in row[3:] and min(row[3:]) >= 0]
    assert_rows(carts.drop_columns("cluster"), valid_rows)


@pytest.mark.parametrize("values", [[5.0] * 3, [5.0, 5.0, 900.0]])
def test_fewer_points_than_clusters(spark, tmp_path, values):
    carts = scored_carts(spark, map(scored_cart, values))
    model = clusters.CartClusterModel.fit(carts)
    model.save(spark, f"{tmp_path}/model.json")
    assert clusters.CartClusterModel.load(spark, f"{tmp_path}/model.json") == model
    assert carts.select(model.cluster()).distinct().count() == len(set(values))


def test_forecast_outperforms_mean_baseline(spark, large_sample_dir):
    week = forecast.revenue_at_risk_forecast(spark, large_sample_dir).toArrow()
    hourly_trend = run_statement(large_sample_dir, "revenue_at_risk_trend")
    revenue = dict(
        to_sorted_rows(hourly_trend.select(["hour_start", "revenue_at_risk"]))
    )
    calendar = [
        datetime(2025, 1, 27) + timedelta(hours=hour) for hour in range(4 * 168)
    ]
    assert_rows(
        week.drop_columns("forecast"),
        [(h, revenue.get(h, 0.0)) for h in calendar[504:]],
    )
    baseline = np.mean([revenue.get(hour, 0.0) for hour in calendar[:504]])
    actual = week["actual"].to_numpy()
    predicted = week["forecast"].to_numpy()
    assert np.abs(actual - predicted).mean() <= 0.7 * np.abs(actual - baseline).mean()


def test_forecast_ignores_target_week_data_and_is_non_negative(spark, odd_dir):
    archive = recorded.scored_archive(spark, odd_dir)
    start = datetime(2025, 2, 17, tzinfo=UTC)
    week = forecast.forecast_week(archive, start).drop("actual").toArrow()
    training_df = archive.where(archive.window_start < start)
    assert_results_equal(
        forecast.forecast_week(training_df, start).drop("actual"), week
    )
    assert week.num_rows == 168 and min(week["forecast"].to_pylist()) >= 0


def test_detects_crawlers_without_labels(spark, tmp_path):
    rng = Random(5)

    def make_session(
        name: str,
        count: int,
        gap_seconds: int,
        event_types: list[str],
        num_categories: int,
    ) -> list[dict]:
        times = [FIRST_DAY + timedelta(seconds=gap_seconds * i) for i in range(count)]
        return [
            click(
                rng.choice(event_types),
                time,
                session=name,
                category_code=str(i % num_categories),
            )
            for i, time in enumerate(times)
        ]

    human_event_types = ["view"] * 6 + ["cart", "purchase"]
    rows = make_session("", 500, 1, ["view"], 30) + make_session(
        "steady buyer", 25, 50, human_event_types, 3
    )
    for number in range(300):
        size, gap_seconds = rng.randint(1, 14), rng.randint(15, 120)
        rows += make_session(
            f"person {number}", size, gap_seconds, human_event_types, rng.randint(1, 3)
        )
    crawlers = {f"crawler {number}" for number in range(20)}
    for name in sorted(crawlers):
        rows += make_session(
            name, rng.randint(150, 400), rng.randint(1, 4), ["view"], 30
        )
    model_path = f"{tmp_path}/model.json"
    sessions = to_records(
        automation.fit_and_classify_sessions(events(spark, rows), model_path)
    )
    assert len(sessions) == 321
    assert {row["user_session"] for row in sessions if row["is_automated"]} == crawlers


def test_human_and_automated_carts_sum_to_totals(spark, odd_dir):
    totals = (
        automation.segments_without_automation(spark, odd_dir).toArrow().to_pandas()
    )
    carts = query_to_pandas(odd_dir, "history_carts")
    assert (totals.carts + totals.automated_carts).sum() == len(carts)
    total_value = (totals.cart_value + totals.automated_value).sum()
    assert total_value == pytest.approx(carts.total_cart_value.sum())
