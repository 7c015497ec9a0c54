"""A generalised additive model with pairwise interactions for binary classification.

The log odds are a sum of lookup tables, one per feature and one per selected feature pair. Shallow
trees are boosted on the tables in round-robin order, so that correlated features
share their contribution (Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise
Interactions", KDD 2013).
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_SHRINKAGE = 0.1
_RIDGE = 1.0


@dataclass(frozen=True)
class Term:
    """A lookup table with one axis per feature. ``edges`` holds the bin edges for each axis."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        bins = [
            np.searchsorted(edges, samples[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model consisting of an intercept and additive lookup-table terms."""

    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each sample."""
        contributions = (term.table.take(term.cells(samples)) for term in self.terms)
        return _logistic(sum(contributions, np.full(len(samples), self.intercept)))


def fit_additive_model(
    samples: np.ndarray,
    labels: np.ndarray,
    pairs: int = 6,
    rounds: int = 40,
    bins: int = 64,
    pair_bins: int = 16,
) -> AdditiveModel:
    """Fit a main effect per feature, then the ``pairs`` interactions that best explain the residuals.

    If either class is missing, return an intercept-only model that predicts the smoothed
    positive rate, which is 0.5 for empty input.
    """
    num_positive = labels.sum()
    intercept = float(np.log((num_positive + 1) / (len(labels) - num_positive + 1)))
    if num_positive in (0, len(labels)):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(labels), intercept)

    main_edges = [_compute_bin_edges(column, bins) for column in samples.T]
    main_effects = [
        _init_term((feature,), main_edges)
        for feature, edges in enumerate(main_edges)
        if len(edges)
    ]
    _boost(main_effects, samples, labels, log_odds, rounds)

    pair_edges = [_compute_bin_edges(column, pair_bins) for column in samples.T]
    splittable_features = [
        feature for feature, edges in enumerate(pair_edges) if len(edges)
    ]
    candidates = [
        _init_term(pair, pair_edges)
        for pair in itertools.combinations(splittable_features, 2)
    ]
    grad_hess = _gradients_and_hessians(labels, log_odds)
    candidates.sort(
        key=lambda term: -_fit_quadrant_tree(
            _histogram(term, term.cells(samples), grad_hess)
        )[0]
    )
    _boost(candidates[:pairs], samples, labels, log_odds, rounds)
    return AdditiveModel(intercept, (*main_effects, *candidates[:pairs]))


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return bin edges midway between adjacent distinct values, at the quantiles and in the widest gaps."""
    distinct, counts = np.unique(values, return_counts=True)
    quantile_indices = np.searchsorted(
        np.cumsum(counts), np.arange(1, bins) * len(values) / bins
    )
    split_indices = np.union1d(
        quantile_indices, np.argsort(np.diff(distinct), kind="stable")[-(bins // 4) :]
    )
    split_indices = split_indices[split_indices < len(distinct) - 1]
    return (distinct[split_indices] + distinct[split_indices + 1]) / 2


def _init_term(features: tuple[int, ...], edges: Sequence[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(
        features,
        term_edges,
        np.zeros([len(axis_edges) + 1 for axis_edges in term_edges]),
    )


def _boost(
    terms: Sequence[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    rounds: int,
) -> None:
    """Add one shallow tree to each term per round, updating the tables and ``log_odds`` in place."""
    cells_by_term = [term.cells(samples) for term in terms]
    for _, (term, cells) in itertools.product(range(rounds), zip(terms, cells_by_term)):
        histogram = _histogram(term, cells, _gradients_and_hessians(labels, log_odds))
        tree = (
            _fit_interval_tree(histogram, depth=2)
            if term.table.ndim == 1
            else _fit_quadrant_tree(histogram)[1]
        )
        term.table[...] += _SHRINKAGE * tree
        log_odds += _SHRINKAGE * tree.take(cells)


def _gradients_and_hessians(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and negative Hessian of each sample's log-likelihood."""
    predicted = _logistic(log_odds)
    return labels - predicted, predicted * (1 - predicted)


def _histogram(
    term: Term, cells: np.ndarray, grad_hess: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    return np.stack(
        [
            np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
            for weights in grad_hess
        ]
    )


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + _RIDGE)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _leaf_value(sums)


def _fit_interval_tree(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Fit a single-feature tree up to ``depth`` levels deep and return the leaf value for each bin."""
    total = histogram.sum(axis=1, keepdims=True)
    left_sums = histogram.cumsum(axis=1)[:, :-1]
    gains = _gain(left_sums) + _gain(total - left_sums) - _gain(total)
    if depth == 0 or gains.max(initial=0) <= 0:
        return np.full(histogram.shape[1], _leaf_value(total))
    return np.concatenate(
        [
            _fit_interval_tree(child, depth - 1)
            for child in np.hsplit(histogram, [gains.argmax() + 1])
        ]
    )


def _fit_quadrant_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Find the best pair of splits, one per feature, and return its gain and the leaf value for each cell."""
    sums = histogram.cumsum(axis=1).cumsum(axis=2)
    top_left = sums[:, :-1, :-1]
    top = sums[:, :-1, -1:]
    left = sums[:, -1:, :-1]
    total = sums[:, -1:, -1:]
    quadrants = np.stack(
        [top_left, top - top_left, left - top_left, total - top - left + top_left],
        axis=1,
    )
    gains = _gain(quadrants).sum(axis=0)
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    rows, columns = np.indices(histogram.shape[1:])
    return (
        gains[row, column],
        _leaf_value(quadrants[:, :, row, column])[
            2 * (rows > row) + (columns > column)
        ],
    )
