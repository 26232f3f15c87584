"""A generalised additive classifier with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

Features are discretized into quantile bins. Boosting cycles through the features, fits a tree of at most four
leaves to each feature's bins, and adds the leaf values to its lookup table. The feature pairs that best explain
the residuals are then fitted the same way with 2D tables. A score is the sum of the matching table entries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

_TREE_DEPTH = 2


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters. ``smoothing`` is the L2 penalty on leaf values."""

    bins: int = 64
    pair_bins: int = 16
    pairs: int = 6
    cycles: int = 60
    learning_rate: float = 0.05
    smoothing: float = 1.0


@dataclass(frozen=True)
class AdditiveTerm:
    """A lookup table of log-odds over the bins of one feature or a feature pair."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, X: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened lookup table."""
        bin_indices = [
            np.searchsorted(edges, X[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model consisting of an intercept and additive terms."""

    intercept: float
    terms: tuple[AdditiveTerm, ...]

    def probabilities(self, X: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of the feature matrix ``X``."""
        log_odds = np.full(len(X), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(X))
        return sigmoid(log_odds)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_additive_model(
    X: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit a model to 0/1 labels. If a class is missing, it predicts the smoothed base rate (0.5 for no rows)."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(np.unique(labels)) < 2:
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(X), intercept)

    main_effects = _init_terms(X, config.bins, 1)
    _boost(main_effects, X, labels, log_odds, config)

    def interaction_gain(term: AdditiveTerm) -> float:
        return _fit_shallow_tree(
            _build_gradient_histogram(term, term.cells(X), labels, log_odds),
            config.smoothing,
        )[1]

    interactions = sorted(
        _init_terms(X, config.pair_bins, 2), key=interaction_gain, reverse=True
    )[: config.pairs]
    _boost(interactions, X, labels, log_odds, config)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _init_terms(X: np.ndarray, num_bins: int, order: int) -> list[AdditiveTerm]:
    edges = [_compute_bin_edges(column, num_bins) for column in X.T]
    return [
        AdditiveTerm(
            features,
            tuple(edges[i] for i in features),
            np.zeros([len(edges[i]) + 1 for i in features]),
        )
        for features in combinations(range(len(edges)), order)
    ]


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges midway between quantiles, so a gap between two clusters is split at its midpoint."""
    quantiles = np.unique(
        np.quantile(values, np.linspace(0, 1, num_bins), method="nearest")
    )
    return (quantiles[:-1] + quantiles[1:]) / 2


def _boost(
    terms: Sequence[AdditiveTerm],
    X: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    config: BoostingConfig,
) -> None:
    """Run cyclic boosting, updating the term tables and ``log_odds`` in place."""
    indexed_terms = [(term, term.cells(X)) for term in terms]
    for term, cell_indices in indexed_terms * config.cycles:
        leaf_values, _ = _fit_shallow_tree(
            _build_gradient_histogram(term, cell_indices, labels, log_odds),
            config.smoothing,
        )
        term.table[...] += config.learning_rate * leaf_values
        log_odds += config.learning_rate * leaf_values.take(cell_indices)


def _build_gradient_histogram(
    term: AdditiveTerm,
    cell_indices: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
) -> np.ndarray:
    """Sum the log loss's negative gradients and Hessians for each table cell."""
    probs = sigmoid(log_odds)
    sums = [
        np.bincount(cell_indices, weights, term.table.size)
        for weights in (labels - probs, probs * (1 - probs))
    ]
    return np.stack(sums, axis=-1).reshape(*term.table.shape, 2)


def _fit_shallow_tree(
    histogram: np.ndarray, smoothing: float, depth: int = _TREE_DEPTH
) -> tuple[np.ndarray, float]:
    """Fit a tree with greedy axis-aligned splits, and return each cell's Newton step and the total gain."""

    def leaf_gain(leaf_sums: np.ndarray) -> np.ndarray:
        return leaf_sums[..., 0] ** 2 / (leaf_sums[..., 1] + smoothing)

    axes = range(histogram.ndim - 1)
    total = histogram.sum(axis=tuple(axes))
    candidate_splits = []
    for axis in axes if depth else ():
        left_sums = np.cumsum(
            histogram.sum(axis=tuple(other for other in axes if other != axis)), axis=0
        )[:-1]
        gains = leaf_gain(left_sums) + leaf_gain(total - left_sums)
        if len(gains) and gains.max() > leaf_gain(total):
            candidate_splits.append((gains.max(), axis, gains.argmax() + 1))
    if not candidate_splits:
        return np.full(histogram.shape[:-1], total[0] / (total[1] + smoothing)), float(
            leaf_gain(total)
        )
    _, axis, split_index = max(candidate_splits)
    steps, gains = zip(
        *(
            _fit_shallow_tree(child, smoothing, depth - 1)
            for child in np.split(histogram, [split_index], axis)
        )
    )
    return np.concatenate(steps, axis), sum(gains)
