"""Propensity scoring and segmentation for abandoned carts."""

from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from cartflow.functions.fields import ColumnOrName, column
from cartflow.rules import SCORING, SEGMENTS, VIP, ScoringRules, Segments, VipRule


def score_terms(
    rules: ScoringRules = SCORING, value: ColumnOrName = "total_cart_value"
) -> dict[str, Column]:
    """Return the scoring conditions keyed by name. A null condition is treated as false."""
    cart_value = column(value)
    view_count = col("view_count")
    return {
        "base": lit(True),
        "mid_value": (cart_value >= rules.mid_value) & (cart_value < rules.high_value),
        "high_value": cart_value >= rules.high_value,
        "multi_cart": col("cart_count") > 1,
        "engaged_views": view_count.between(rules.views_low, rules.views_high),
        "excess_views": view_count > rules.views_high,
    }


def weighted_sum(terms: dict[str, Column], weights: dict[str, float]) -> Column:
    """Sum the weights of the terms that evaluate to true."""
    return sum(
        when(condition, weights[name]).otherwise(0) for name, condition in terms.items()
    )


def points(
    rules: ScoringRules = SCORING, value: ColumnOrName = "total_cart_value"
) -> Column:
    """Compute a cart's raw score before clamping."""
    weights = {
        "base": rules.base_points,
        "mid_value": rules.mid_points,
        "high_value": rules.high_points,
        "multi_cart": rules.multi_cart_points,
        "engaged_views": rules.engaged_points,
        "excess_views": rules.excess_points,
    }
    return weighted_sum(score_terms(rules, value), weights)


def clamp(score: Column, min_score: int | Column, max_score: int | Column) -> Column:
    """Clamp a score to the range ``[min_score, max_score]``."""
    return when(score > max_score, max_score).otherwise(greatest(score, lit(min_score)))


def propensity_score(
    rules: ScoringRules = SCORING, value: ColumnOrName = "total_cart_value"
) -> Column:
    """Compute a non-null score from ``cart_count``, ``view_count`` and the cart value."""
    return clamp(points(rules, value), rules.score_floor, rules.score_cap)


def segment(
    score: ColumnOrName = "propensity_score",
    segments: Segments = SEGMENTS,
    otherwise: str | None = None,
) -> Column:
    """Return the score's segment label, or ``otherwise`` if no segment matches."""
    label_exprs = [
        when((column(score) > low) & (column(score) <= high), label)
        for label, (low, high) in zip(segments.labels, pairwise(segments.edges))
    ]
    return coalesce(*label_exprs, lit(otherwise))


def is_hot(
    score: ColumnOrName = "propensity_score", segments: Segments = SEGMENTS
) -> Column:
    """Check whether the score is in the top segment, whose revenue is considered recoverable."""
    return (column(score) > segments.edges[-2]) & (column(score) <= segments.edges[-1])


def is_vip(rule: VipRule = VIP) -> Column:
    """Check whether a scored cart meets the VIP thresholds for both value and score."""
    meets_min_value = col("total_cart_value") >= rule.min_value
    return meets_min_value & (col("propensity_score") >= rule.min_score)
