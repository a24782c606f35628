"""A generalised additive model with pairwise interactions (Lou et al., KDD 2012 and 2013).

Features are binned, and the log odds of a row are a sum of table lookups: one table per feature
and one per selected feature pair. Cyclic boosting updates each table in turn with a shallow tree
that is fitted to the current residuals using only that table's features.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

_FEATURE_BINS, _PAIR_BINS = 64, 12
_TREE_DEPTH = 2
# L2 regularisation added to each leaf's Hessian, so leaves with few rows do not take large steps.
_SMOOTHING = 2.0


@dataclass(frozen=True)
class Term:
    """Per-bin log-odds contributions of a single feature or a feature pair."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened lookup table."""
        bins = [
            np.searchsorted(e, samples[:, f]) for f, e in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept plus lookup tables that can be inspected or plotted independently."""

    intercept: float
    terms: Sequence[Term]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of a feature matrix."""
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(samples))
        return _sigmoid(log_odds)


def fit_additive_model(
    samples: np.ndarray,
    labels: np.ndarray,
    n_pairs: int = 8,
    n_rounds: int = 60,
    learning_rate: float = 0.04,
) -> AdditiveModel:
    """Boost the main effects, then the ``n_pairs`` interactions that best explain the residuals.

    With no samples, the model always predicts 0.5. With a single class, predictions are close to
    that class's label.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, [])
    log_odds = np.full(len(labels), intercept)
    features = range(samples.shape[1])

    fine_edges = [_compute_bin_edges(column, _FEATURE_BINS) for column in samples.T]
    main_effects = [_init_term((feature,), fine_edges) for feature in features]
    _boost(main_effects, samples, labels, log_odds, n_rounds, learning_rate)

    coarse_edges = [_compute_bin_edges(column, _PAIR_BINS) for column in samples.T]
    pairs = [_init_term(pair, coarse_edges) for pair in combinations(features, 2)]
    pairs = [pair for pair in pairs if min(pair.table.shape) > 1]
    pairs.sort(
        key=lambda p: -_find_best_pair_split(
            _build_histogram(p, p.cells(samples), labels, log_odds)
        )[0]
    )
    _boost(pairs[:n_pairs], samples, labels, log_odds, n_rounds, learning_rate)
    return AdditiveModel(intercept, main_effects + pairs[:n_pairs])


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Place bin edges near the quantiles and in the widest gaps, midway between observed values."""
    values = np.unique(column)
    quantiles = np.quantile(
        column, np.linspace(0, 1, n_bins * 3 // 4)[1:-1], method="lower"
    )
    widest_gaps = np.argsort(-np.diff(values), kind="stable")[: n_bins // 4]
    lower_indices = np.union1d(np.searchsorted(values, quantiles), widest_gaps)
    lower_indices = lower_indices[lower_indices < len(values) - 1]
    return (values[lower_indices] + values[lower_indices + 1]) / 2


def _init_term(features: tuple[int, ...], edges: Sequence[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(
        features, term_edges, np.zeros([len(bin_edges) + 1 for bin_edges in term_edges])
    )


def _boost(
    terms: Sequence[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    n_rounds: int,
    learning_rate: float,
) -> None:
    """Run cyclic boosting with shallow trees, updating term tables and ``log_odds`` in place."""
    cells_by_term = [term.cells(samples) for term in terms]
    for _ in range(n_rounds):
        for term, cells in zip(terms, cells_by_term):
            sums = _build_histogram(term, cells, labels, log_odds)
            tree = (
                _intervals(sums, _TREE_DEPTH)
                if term.table.ndim == 1
                else _find_best_pair_split(sums)[1]
            )
            term.table[...] += learning_rate * tree
            log_odds += (learning_rate * tree).take(cells)


def _build_histogram(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Sum the log-loss residuals and Hessians per cell, stacked along the first axis."""
    probs = _sigmoid(log_odds)
    weights = (labels - probs, probs * (1 - probs))
    sums = [np.bincount(cells, weight, term.table.size) for weight in weights]
    return np.reshape(sums, (2, *term.table.shape))


def _intervals(sums: np.ndarray, depth: int) -> np.ndarray:
    """Fit a tree to one feature's histogram and return the leaf value for each bin."""
    total = sums.sum(axis=1, keepdims=True)
    if depth == 0 or sums.shape[1] == 1:
        return np.full(sums.shape[1], _leaf_value(total))
    left = sums.cumsum(axis=1)[:, :-1]
    split = np.argmax(_gain(left) + _gain(total - left)) + 1
    return np.concatenate(
        [_intervals(child, depth - 1) for child in np.split(sums, [split], axis=1)]
    )


def _find_best_pair_split(sums: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and per-cell leaf values of the best tree with one split on each feature."""
    cumsums = sums.cumsum(axis=1).cumsum(axis=2)
    top_left = cumsums[:, :-1, :-1]
    top = cumsums[:, :-1, -1:]
    left = cumsums[:, -1:, :-1]
    leaves = (
        top_left,
        top - top_left,
        left - top_left,
        cumsums[:, -1:, -1:] - top - left + top_left,
    )
    gains = sum(map(_gain, leaves))
    row, column = np.unravel_index(np.argmax(gains), gains.shape)
    values = np.reshape([_leaf_value(leaf[:, row, column]) for leaf in leaves], (2, 2))
    rows, columns = np.indices(sums.shape[1:])
    return (
        gains[row, column],
        values[(rows > row).astype(int), (columns > column).astype(int)],
    )


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + _SMOOTHING)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _leaf_value(sums)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
