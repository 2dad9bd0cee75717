"""A generalised additive model with pairwise interactions, for labels between 0 and 1.

The log-odds are the sum of an intercept and one lookup table entry per feature and per selected
feature pair. Cyclic boosting adds a shallow tree, scaled by the learning rate, to each table in
turn (Lou, Caruana, Gehrke and Hooker, 2013). Inference needs no trees: it bins the features and
sums the matching table entries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters.

    ``min_gain`` is the minimum deviance reduction required for a split, to avoid fitting noise.
    """

    bins: int = 128
    pair_bins: int = 24
    pairs: int = 6
    leaves: int = 3
    rounds: int = 100
    learning_rate: float = 0.1
    ridge: float = 1.0
    min_gain: float = 1.0


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds over the bins of one or two features."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(
        cls, features: tuple[int, ...], bin_edges: Sequence[np.ndarray]
    ) -> "Term":
        term_edges = tuple(bin_edges[feature] for feature in features)
        return cls(
            features, term_edges, np.zeros([len(edges) + 1 for edges in term_edges])
        )

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened lookup table."""
        bins = [
            edges.searchsorted(values[:, i])
            for i, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(values))
        return _logistic(log_odds)


def fit_additive_model(
    values: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    ``values`` has one column per feature. A model fitted on empty input always predicts 0.5.
    """
    intercept = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
    log_odds = np.full(len(labels), intercept)
    features = range(values.shape[1])

    edges = [_compute_bin_edges(column, settings.bins) for column in values.T]
    main_effects = [Term.blank((feature,), edges) for feature in features]
    _boost(main_effects, values, labels, log_odds, settings)

    def estimate_gain(term: Term) -> float:
        return _fit_pair_tree(
            _build_histogram(term, term.cells(values), labels, log_odds), settings
        )[0]

    edges = [_compute_bin_edges(column, settings.pair_bins) for column in values.T]
    candidates = (Term.blank(pair, edges) for pair in combinations(features, 2))
    interactions = sorted(candidates, key=estimate_gain, reverse=True)[: settings.pairs]
    _boost(interactions, values, labels, log_odds, settings)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _boost(
    terms: Sequence[Term],
    values: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    settings: BoostingSettings,
) -> None:
    """Run cyclic boosting, updating the term tables and ``log_odds`` in place.

    Stops early once no tree has a positive gain.
    """
    cells_by_term = [term.cells(values) for term in terms]
    for _ in range(settings.rounds):
        round_gain = 0.0
        for term, cells in zip(terms, cells_by_term):
            histogram = _build_histogram(term, cells, labels, log_odds)
            if len(term.features) == 1:
                gain, update = _fit_single_feature_tree(
                    histogram, settings.leaves, settings
                )
            else:
                gain, update = _fit_pair_tree(histogram, settings)
            if gain > 0:
                term.table[...] += settings.learning_rate * update
                log_odds += settings.learning_rate * update.take(cells)
                round_gain += gain
        if not round_gain:
            return


def _build_histogram(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Sum the residuals and log-loss Hessians per table cell, stacked along the first axis."""
    predicted = _logistic(log_odds)
    row_stats = (labels - predicted, predicted * (1 - predicted))
    sums = [np.bincount(cells, weights, term.table.size) for weights in row_stats]
    return np.reshape(sums, (2, *term.table.shape))


def _fit_single_feature_tree(
    histogram: np.ndarray, max_leaves: int, settings: BoostingSettings
) -> tuple[float, np.ndarray]:
    """Fit a greedy tree on one feature. Return its gain after split penalties and per-bin values."""
    prefix_sums = np.pad(histogram.cumsum(axis=1), ((0, 0), (1, 0)))
    bin_indices = np.arange(histogram.shape[1])
    bounds = np.array([0, len(bin_indices)])
    total_gain = 0.0
    for _ in range(max_leaves - 1):
        leaf = bounds.searchsorted(bin_indices, "right")
        low = prefix_sums[:, bounds[leaf - 1]]
        high = prefix_sums[:, bounds[leaf]]
        gains = _compute_split_gain(
            prefix_sums[:, bin_indices] - low, high - low, settings
        )
        if gains.max() <= 0:
            break
        bounds = np.sort(np.append(bounds, gains.argmax()))
        total_gain = total_gain + gains.max()
    residual, hessian = np.diff(prefix_sums[:, bounds])
    return total_gain, np.repeat(residual / (hessian + settings.ridge), np.diff(bounds))


def _fit_pair_tree(
    histogram: np.ndarray, settings: BoostingSettings
) -> tuple[float, np.ndarray]:
    """Fit the best tree that splits on one feature, then optionally on the other in each child."""
    gain, update = _split_rows_then_columns(histogram, settings)
    swapped_gain, swapped_update = _split_rows_then_columns(
        histogram.swapaxes(1, 2), settings
    )
    return (gain, update) if gain >= swapped_gain else (swapped_gain, swapped_update.T)


def _split_rows_then_columns(
    histogram: np.ndarray, settings: BoostingSettings
) -> tuple[float, np.ndarray]:
    left_sums = histogram.cumsum(axis=1).cumsum(axis=2)
    right_sums = left_sums[:, -1:] - left_sums
    gains = _compute_split_gain(left_sums[:, :, -1], left_sums[:, -1:, -1], settings)
    for child in (left_sums, right_sums):
        gains += (
            _compute_split_gain(child, child[:, :, -1:], settings)
            .max(axis=1)
            .clip(min=0)
        )
    update = np.empty(histogram.shape[1:])
    for start, stop in pairwise((0, gains.argmax() + 1, len(update))):
        update[start:stop] = _fit_single_feature_tree(
            histogram[:, start:stop].sum(axis=1), 2, settings
        )[1]
    return gains.max(), update


def _compute_split_gain(
    left: np.ndarray, parent: np.ndarray, settings: BoostingSettings
) -> np.ndarray:
    def score_node(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + settings.ridge)

    return (
        score_node(left)
        + score_node(parent - left)
        - score_node(parent)
        - settings.min_gain
    )


def _compute_bin_edges(column: np.ndarray, max_bins: int) -> np.ndarray:
    """Place bin edges midway between adjacent values: most by quantile, the rest by widest gap."""
    distinct, counts = np.unique(column, return_counts=True)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    gap_indices = np.argsort(-np.diff(distinct), kind="stable")[: max_bins // 4]
    quantiles = np.linspace(0, len(column), max_bins - len(gap_indices) + 1)[1:-1]
    quantile_indices = (
        counts.cumsum().searchsorted(quantiles).clip(max=len(midpoints) - 1)
    )
    return midpoints[np.union1d(gap_indices, quantile_indices)]


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
