"""Unsupervised detection of automated sessions, such as crawlers and scripts.

Baseline sessions are modelled as a multivariate Gaussian over a few log-scaled features. The fit
is initialized from medians and repeated with outliers excluded, so crawlers can't mask themselves
by inflating the covariance. A session is automated if it is an outlier with above-average volume.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    log1p,
    percentile_approx,
    sqrt,
)

from cartflow.functions.fields import empty_as_null, is_type, all_non_empty
from cartflow.functions.measures import count_sum, money_sum
from cartflow.functions.scoring import segment
from cartflow.functions.times import floor_time
from cartflow.models.saved import SavedModel
from cartflow.operators.carts import score_abandoned
from cartflow.operators.groups import with_every_group
from cartflow.operators.joins import lookup_join
from cartflow.rules import CART, MINUTE, PURCHASE, SEGMENTS
from cartflow.scratch import stored, new_workspace_path
from cartflow.sources import recorded

AUTOMATION_DISTANCE_THRESHOLD = 7.0

# With four features, about 0.1% of baseline sessions exceed this Mahalanobis distance.
_INLIER_DISTANCE_THRESHOLD = 4.3
_NUM_REFITS = 3
# Counts are discrete, so keep each feature's standard deviation at 0.1 or more.
_MIN_VARIANCE = 0.01
_MIN_INITIAL_SPREAD = 0.5
_SIGMAS_PER_QUARTILE = 0.6745


def compute_session_features(events: DataFrame) -> DataFrame:
    """Count events, active minutes, distinct categories and cart or purchase events per session."""
    session_events = events.where(all_non_empty("user_session")).withColumns(
        {
            "minute": floor_time("event_ts", MINUTE),
            "category": empty_as_null("category_code"),
        }
    )
    grouping_sets = [["user_session", "minute"], ["user_session", "category"]]
    counts = session_events.groupingSets(
        grouping_sets, "user_session", "minute", "category"
    ).agg(
        F.count("*").alias("events"),
        count_if(is_type(CART, PURCHASE)).alias("shopping"),
    )
    is_minute_row = col("minute").isNotNull()
    return counts.groupBy("user_session").agg(
        count_sum("events", is_minute_row).alias("events"),
        F.count("minute").alias("active_minutes"),
        F.count("category").alias("categories"),
        count_sum("shopping", is_minute_row).alias("shopping_events"),
    )


def _feature_columns() -> list[Column]:
    """Return log-scaled event volume, event rate, category count and events per shopping event."""
    volume = log1p("events")
    event_rate = log1p(col("events") / col("active_minutes"))
    return [volume, event_rate, log1p("categories"), volume - log1p("shopping_events")]


@dataclass(frozen=True)
class SessionBaselineModel(SavedModel):
    """The feature mean and covariance of baseline (inlier) sessions."""

    mean: list[float]
    covariance: list[list[float]]

    @classmethod
    def fit(cls, sessions: DataFrame) -> Self:
        """Fit to the materialized output of :func:`compute_session_features`.

        Each iteration is a single aggregation that collects only a few statistics.
        """
        features = _feature_columns()
        quartiles = sessions.agg(
            *[percentile_approx(feature, [0.25, 0.5]) for feature in features]
        )
        q1, median = np.array([pair or [0.0, 0.0] for pair in quartiles.first()]).T
        stddev = np.maximum((median - q1) / _SIGMAS_PER_QUARTILE, _MIN_INITIAL_SPREAD)
        model = cls(median.tolist(), np.diag(stddev**2).tolist())
        means = array(*map(avg, features))
        products = array(*[array(*[avg(x * y) for y in features]) for x in features])
        for _ in range(_NUM_REFITS):
            inliers = sessions.where(model.distance() <= _INLIER_DISTANCE_THRESHOLD)
            count, mean, moments = inliers.agg(F.count("*"), means, products).first()
            if not count:
                break
            covariance = (
                moments - np.outer(mean, mean) + _MIN_VARIANCE * np.eye(len(features))
            )
            model = cls(mean, covariance.tolist())
        return model

    def distance(self) -> Column:
        """Return a session's Mahalanobis distance from the baseline mean."""
        whitening = np.linalg.inv(np.linalg.cholesky(self.covariance)).tolist()
        centred = [
            feature - mean for feature, mean in zip(_feature_columns(), self.mean)
        ]
        whitened = [
            sum(value * factor for value, factor in zip(centred, row))
            for row in whitening
        ]
        return sqrt(sum(F.pow(component, 2) for component in whitened))

    def classify(
        self, sessions: DataFrame, threshold: float = AUTOMATION_DISTANCE_THRESHOLD
    ) -> DataFrame:
        """Add the ``oddness`` anomaly score (Mahalanobis distance) and ``is_automated`` flag."""
        is_automated = (col("oddness") > threshold) & (
            _feature_columns()[0] > self.mean[0]
        )
        return sessions.withColumn("oddness", self.distance()).withColumn(
            "is_automated", is_automated
        )


def fit_and_classify_sessions(events: DataFrame, model_path: str) -> DataFrame:
    """Fit and save the baseline model, then use it to classify every session."""
    sessions = stored(compute_session_features(events))
    model = SessionBaselineModel.fit(sessions)
    model.save(events.sparkSession, model_path)
    return model.classify(sessions)


def with_automation_flag(df: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add ``is_automated`` to events or carts so that reports can filter out bot traffic."""
    automated = sessions.where("is_automated").select("user_session", "is_automated")
    return lookup_join(df, automated, ["user_session"]).fillna({"is_automated": False})


def automated_session_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline model and return each session with its features and anomaly score.

    Filter on ``is_automated`` to exclude crawlers from scores and reports, or apply a custom
    threshold to ``oddness``.
    """
    model_path = f"{new_workspace_path(spark, 'model')}/sessions.json"
    return fit_and_classify_sessions(recorded.click_events(spark, data_dir), model_path)


def segments_without_automation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate abandoned carts by segment, separately for human and automated sessions.

    Returns one row per segment. The human and automated totals add up to the batch scorer's.
    """
    carts = score_abandoned(recorded.click_events(spark, data_dir)).withColumn(
        "segment", segment()
    )
    flagged = with_automation_flag(carts, automated_session_detection(spark, data_dir))
    is_automated = col("is_automated")
    return (
        with_every_group(flagged, "segment", SEGMENTS.labels)
        .groupBy("segment")
        .agg(
            count_if(~is_automated).alias("carts"),
            money_sum(where=~is_automated).alias("cart_value"),
            count_if(is_automated).alias("automated_carts"),
            money_sum(where=is_automated).alias("automated_value"),
        )
    )
