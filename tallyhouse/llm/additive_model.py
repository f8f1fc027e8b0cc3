"""A generalised additive model with pairwise interactions (Lou et al., KDD 2013).

The log odds are a sum of table lookups: one table per feature and one per selected feature pair.
Cyclic boosting adds a shallow tree, scaled by a small learning rate, to each table in turn, so no
single feature dominates and every table can be interpreted as a shape function.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from tallyhouse.llm.examples import prior_log_odds, sigmoid

BINS = 256
PAIR_BINS = 32

_LEAF_PENALTY = 1.0

Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveModel:
    """Bin ``edges`` per feature, and a table of log odds per feature or pair of features."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of a feature matrix."""
        bins = _bin_features(features, self.edges)
        effects = (
            table.ravel()[_cell_indices(bins, term)]
            for term, table in self.tables.items()
        )
        return sigmoid(sum(effects, self.intercept))


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    n_rounds: int = 60,
    learning_rate: float = 0.05,
    n_pairs: int = 6,
) -> AdditiveModel:
    """Boost the main effects, then the pairwise interactions that best explain the residuals."""
    edges = [_compute_bin_edges(column) for column in features.T]
    bins = _bin_features(features, edges)
    intercept = prior_log_odds(labels, weights)
    logits = np.full(len(labels), intercept)
    tables = {}

    def build_histograms(term: Term) -> np.ndarray:
        """Sum the weighted residuals and Hessians in each cell of a term's table."""
        probs = sigmoid(logits)
        cells = _cell_indices(bins, term)
        shape = (BINS,) if len(term) == 1 else (PAIR_BINS, PAIR_BINS)
        gradient_stats = (weights * (labels - probs), weights * probs * (1 - probs))
        sums = [np.bincount(cells, stat, np.prod(shape)) for stat in gradient_stats]
        return np.reshape(sums, (2, *shape))

    def boost(terms: list[Term], fit_tree: Callable[[np.ndarray], np.ndarray]) -> None:
        for term in terms * n_rounds:
            step = learning_rate * fit_tree(build_histograms(term))
            tables[term] = tables.get(term, 0) + step
            logits[:] += step.ravel()[_cell_indices(bins, term)]

    def score_interaction(pair: Term) -> float:
        sums = build_histograms(pair)
        return float((_fit_quadrant_tree(sums) * sums[0]).sum())

    boost([(feature,) for feature in range(len(edges))], _fit_interval_tree)
    pairs = sorted(
        combinations(range(len(edges)), 2), key=score_interaction, reverse=True
    )
    boost(pairs[:n_pairs], _fit_quadrant_tree)
    return AdditiveModel(edges, intercept, tables)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return approximate quantile bin edges, each midway between two observed values."""
    uniques, counts = np.unique(values, return_counts=True)
    ranks = np.cumsum(counts)[:-1] * BINS // max(len(values), 1)
    return ((uniques[:-1] + uniques[1:]) / 2)[np.diff(ranks, prepend=0) > 0]


def _bin_features(features: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [
        np.searchsorted(bin_edges, column)
        for bin_edges, column in zip(edges, features.T)
    ]


def _cell_indices(bins: list[np.ndarray], term: Term) -> np.ndarray:
    if len(term) == 1:
        return bins[term[0]]
    row, column = (bins[feature] // (BINS // PAIR_BINS) for feature in term)
    return row * PAIR_BINS + column


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + _LEAF_PENALTY)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _leaf_value(sums)


def _fit_interval_tree(sums: np.ndarray, depth: int = 2) -> np.ndarray:
    """Fit a greedy tree on one feature and return the leaf value for each bin."""
    total = sums.sum(axis=1, keepdims=True)
    left = sums.cumsum(axis=1)[:, :-1]
    gains = _gain(left) + _gain(total - left) - _gain(total)
    if not depth or gains.max(initial=0) <= 1e-9:
        return np.full(sums.shape[1], _leaf_value(total))
    children = np.split(sums, [gains.argmax() + 1], axis=1)
    return np.concatenate([_fit_interval_tree(child, depth - 1) for child in children])


def _fit_quadrant_tree(sums: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split on each of two features and return each cell's value."""
    top_left = sums.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    quadrants = (
        top_left,
        top - top_left,
        left - top_left,
        total - top - left + top_left,
    )
    split_row, split_column = np.unravel_index(
        sum(map(_gain, quadrants)).argmax(), sums.shape[1:]
    )
    leaf_values = np.array(
        [_leaf_value(quadrant[:, split_row, split_column]) for quadrant in quadrants]
    )
    rows, columns = np.indices(sums.shape[1:])
    return leaf_values[2 * (rows > split_row) + (columns > split_column)]
