"""Logistic regression on the score's terms, giving fitted weights instead of hand-tuned points."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, exp

from cartflow.functions.scoring import score_terms, weighted_sum
from cartflow.models.saved import SavedModel
from cartflow.operators.groups import create_small_dataframe
from cartflow.plans.recovery import recoveries, shopping_windows
from cartflow.sources import recorded

_MAX_NEWTON_STEPS = 200

# Newton's method converges quadratically, so only rounding error remains after a step this small.
_CONVERGENCE_TOLERANCE = 1e-7


@dataclass(frozen=True)
class ScoreWeights(SavedModel):
    """Each score term's log-odds coefficient and number of matching training carts."""

    weights: dict[str, float]
    carts: dict[str, int]

    @classmethod
    def from_history(cls, events: DataFrame) -> Self:
        """Fit on past events, labelling each abandoned cart by whether a purchase followed."""
        return cls.fit(recoveries(shopping_windows(events)))

    @classmethod
    def fit(cls, examples: DataFrame) -> Self:
        """Minimise the log loss of ``recovered`` plus an L2 penalty of ``0.5 * sum(weights**2)``.

        The terms have only 18 possible combinations. One aggregation counts carts and recoveries
        per combination, and these counts are sufficient statistics for an exact fit.
        """
        terms = score_terms()
        flags = [
            condition.eqNullSafe(True).alias(name) for name, condition in terms.items()
        ]
        rows = examples.groupBy(*flags).agg(count("*"), count_if("recovered")).collect()
        counts = np.array(sorted(rows), dtype=float).reshape(-1, len(terms) + 2)
        design = counts[:, :-2]
        carts = counts[:, -2]
        recovered = counts[:, -1]
        weights = _fit_ridge_logistic(design, carts, recovered)
        return cls(
            dict(zip(terms, weights.tolist())),
            dict(zip(terms, map(int, carts @ design))),
        )

    def probability(self) -> Column:
        """Return the probability that a scored cart is recovered; never null."""
        return 1 / (1 + exp(-weighted_sum(score_terms(), self.weights)))

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``term``, with its ``carts`` count and ``odds_ratio``."""
        rows = [
            (term, self.carts[term], math.exp(weight))
            for term, weight in self.weights.items()
        ]
        return create_small_dataframe(
            spark, rows, "term string, carts bigint, odds_ratio double"
        )


def _fit_ridge_logistic(
    design: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Fit L2-regularized logistic regression, using damped Newton steps to avoid overshooting."""
    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (trials * probs - successes) + weights
        hessian = (design.T * (trials * probs * (1 - probs))) @ design + np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / (1 + np.abs(design @ step).max(initial=0.0))
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return weights
    raise ArithmeticError(f"the weights did not converge in {_MAX_NEWTON_STEPS} steps")


def fit_score_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each score term's effect on the odds of a purchase.

    Returns one row per term, with the number of matching carts. An ``odds_ratio`` near 1 means
    the term has too little effect to justify its points.
    """
    return ScoreWeights.from_history(recorded.click_events(spark, data_dir)).as_table(
        spark
    )
