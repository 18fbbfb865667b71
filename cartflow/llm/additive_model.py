"""A generalized additive model with pairwise interactions, fitted by cyclic boosting.

Based on Lou et al., "Accurate Intelligible Models with Pairwise Interactions" (2013).
The log odds are a sum of lookup tables: one main effect per binned feature, plus a few pairwise
interactions. Terms are updated round-robin by fitting a shallow tree to the residuals using only
that term's features, so each term can be interpreted independently.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from cartflow.llm.arrays import logistic

# Number of main-effect bins merged into one bin along each axis of an interaction table.
_BINS_PER_PAIR_BIN = 4

# L2 regularization added to each leaf's Hessian to shrink updates for leaves with few samples.
_RIDGE = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters: bin count, interaction count, cycle counts and learning rate."""

    bins: int = 64
    pairs: int = 8
    feature_cycles: int = 40
    pair_cycles: int = 20
    rate: float = 0.05


@dataclass(frozen=True)
class Term:
    """A lookup ``table`` of log odds, indexed by the bins of one or two ``features``."""

    features: tuple[int, ...]
    table: np.ndarray

    def cells(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        feature_bins = bins[list(self.features)]
        table_bins = (
            feature_bins
            if len(self.features) == 1
            else feature_bins // _BINS_PER_PAIR_BIN
        )
        return np.ravel_multi_index(tuple(table_bins), self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A model defined by per-feature bin ``edges``, an ``intercept`` and additive ``terms``."""

    edges: list[np.ndarray]
    intercept: float
    terms: list[Term]

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Convert a feature matrix to bin indices of shape ``(num_features, num_rows)``."""
        return np.array(
            [np.searchsorted(*pair) for pair in zip(self.edges, features.T)]
        )

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict the log odds of label 1 for each row of the feature matrix."""
        bins = self.bins(features)
        baseline = np.full(len(features), self.intercept)
        return sum((term.table.take(term.cells(bins)) for term in self.terms), baseline)


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals."""
    edges = [_compute_bin_edges(values, config.bins) for values in features.T]
    prior = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    main_effects = [
        Term((index,), np.zeros(config.bins)) for index in range(len(edges))
    ]
    model = AdditiveModel(edges, float(prior), main_effects)
    bins = model.bins(features)
    logits = model.log_odds(features)

    def boost(
        terms: list[Term], fit_tree: Callable[[np.ndarray], np.ndarray], cycles: int
    ) -> None:
        for term, cell_indices in [(term, term.cells(bins)) for term in terms] * cycles:
            update = config.rate * fit_tree(
                _build_histogram(
                    term, cell_indices, _compute_gradients_and_hessians(logits, labels)
                )
            )
            term.table[:] += update
            logits[:] += update.take(cell_indices)

    boost(main_effects, _fit_main_effect_tree, config.feature_cycles)
    num_pair_bins = -(-config.bins // _BINS_PER_PAIR_BIN)
    grad_hess = _compute_gradients_and_hessians(logits, labels)
    pairs = [
        Term(pair, np.zeros((num_pair_bins, num_pair_bins)))
        for pair in combinations(range(len(edges)), 2)
    ]
    pairs.sort(
        key=lambda pair: -_interaction_gain(
            _build_histogram(pair, pair.cells(bins), grad_hess)
        )
    )
    boost(pairs[: config.pairs], _fit_interaction_tree, config.pair_cycles)
    return AdditiveModel(edges, model.intercept, main_effects + pairs[: config.pairs])


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute approximately equal-frequency bin edges at midpoints between observed values."""
    unique_values, counts = np.unique(values, return_counts=True)
    edge_indices = np.searchsorted(
        np.cumsum(counts), np.arange(1, num_bins) * len(values) / num_bins
    )
    edge_indices = np.unique(edge_indices[edge_indices < len(unique_values) - 1])
    return (unique_values[edge_indices] + unique_values[edge_indices + 1]) / 2


def _compute_gradients_and_hessians(
    logits: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the gradient and negative Hessian of the log likelihood for each row."""
    probabilities = logistic(logits)
    return np.array([labels - probabilities, probabilities * (1 - probabilities)])


def _build_histogram(
    term: Term, cell_indices: np.ndarray, grad_hess: np.ndarray
) -> np.ndarray:
    sums = [np.bincount(cell_indices, values, term.table.size) for values in grad_hess]
    return np.reshape(sums, (2, *term.table.shape))


def _leaf_value(leaf_sums: np.ndarray) -> np.ndarray:
    return leaf_sums[0] / (leaf_sums[1] + _RIDGE)


def _leaf_gain(leaf_sums: np.ndarray) -> np.ndarray:
    return leaf_sums[0] * _leaf_value(leaf_sums)


def _fit_main_effect_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit the best tree with two splits on one feature and return its value for each bin."""
    sums = np.cumsum(histogram, axis=1)
    low, high = np.triu_indices(sums.shape[1])
    leaf_sums = np.stack(
        [sums[:, low], sums[:, high] - sums[:, low], sums[:, -1:] - sums[:, high]], 1
    )
    best_split = _leaf_gain(leaf_sums).sum(axis=0).argmax()
    leaf_indices = np.searchsorted(
        [low[best_split], high[best_split]], np.arange(sums.shape[1])
    )
    return _leaf_value(leaf_sums[:, :, best_split])[leaf_indices]


def _quadrant_sums(histogram: np.ndarray) -> np.ndarray:
    """Compute the four quadrant sums for every pair of split points on two features."""
    top_left = histogram.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    return np.stack(
        [top_left, top - top_left, left - top_left, total - top - left + top_left], 1
    )


def _interaction_gain(histogram: np.ndarray) -> float:
    """Return the additional gain from splitting on both features instead of just one."""
    gains = _leaf_gain(_quadrant_sums(histogram)).sum(axis=0)
    return gains.max() - max(gains[-1].max(), gains[:, -1].max())


def _fit_interaction_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split per feature and return its value for each pair of bins."""
    quadrants = _quadrant_sums(histogram)
    gains = _leaf_gain(quadrants).sum(axis=0)
    split_row, split_col = np.unravel_index(gains.argmax(), gains.shape)
    rows, cols = np.indices(gains.shape)
    return _leaf_value(quadrants[:, :, split_row, split_col])[
        2 * (rows > split_row) + (cols > split_col)
    ]
