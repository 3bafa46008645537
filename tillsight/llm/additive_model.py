"""A generalised additive model with pairwise interactions, fitted by cyclic boosting.

The log-odds of a row are an intercept plus one lookup per term, where a term is a feature or a pair
of features and its table has a cell for each bin. See Lou, Caruana, Gehrke and Hooker, "Accurate
intelligible models with pairwise interactions" (2013).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

Term = tuple[int, ...]

_VALIDATION_STRIDE = 5


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for cyclic boosting.

    Each cycle adds one shallow tree per term, scaled by ``learning_rate``. Boosting runs for up to
    ``cycles`` cycles and stops early after ``patience`` consecutive cycles without a lower
    validation loss. Every fifth row is held out for validation. ``ridge`` is the L2 penalty, which
    shrinks leaves with few samples.
    """

    bins: int = 32
    pairs: int = 8
    cycles: int = 100
    patience: int = 5
    learning_rate: float = 0.1
    ridge: float = 2.0


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model with bin edges per feature and a log-odds lookup table per term."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, settings: BoostingSettings
    ) -> AdditiveModel:
        """Fit the main effects, then the interactions that best explain the residuals."""
        edges = [_bin_edges(values, settings.bins) for values in features.T]
        bins = _bin_features(features, edges)
        intercept = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
        main_effects = [(feature,) for feature in range(len(edges))]
        tables = _boost(
            main_effects, bins, labels, np.full(len(labels), intercept), settings
        )
        log_odds = cls(edges, intercept, tables).log_odds(features)
        interactions = _select_interactions(bins, labels, log_odds, settings)
        return cls(
            edges,
            intercept,
            tables | _boost(interactions, bins, labels, log_odds, settings),
        )

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's log-odds by summing the intercept and all term contributions."""
        bins = _bin_features(features, self.edges)
        total = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            total += table[tuple(bins[feature] for feature in term)]
        return total

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        return _sigmoid(self.log_odds(features))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute bin edges: half from quantiles, and half equal-width to capture gaps in the data."""
    if not len(values):
        return np.empty(0)
    quantile_edges = np.quantile(values, np.linspace(0, 1, n_bins // 2 + 1)[1:-1])
    return np.union1d(
        quantile_edges, np.linspace(*np.quantile(values, [0.005, 0.995]), n_bins // 2)
    )


def _bin_features(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.array(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, features.T)
        ]
    )


def _histogram(
    cells: np.ndarray, labels: np.ndarray, probs: np.ndarray, shape: Term
) -> np.ndarray:
    """Sum the logistic loss residuals and Hessians per cell, stacked along the first axis."""
    weights = (labels - probs, probs * (1 - probs))
    return np.array(
        [np.bincount(cells, w, np.prod(shape)).reshape(shape) for w in weights], float
    )


def _gain(sums: np.ndarray, ridge: float) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + ridge)


def _split_gains(hist: np.ndarray, ridge: float) -> np.ndarray:
    """Return the combined gain of both leaves for a split after each bin of the last axis."""
    left = hist.cumsum(-1)
    return _gain(left, ridge) + _gain(left[..., -1:] - left, ridge)


def _fit_tree_1d(hist: np.ndarray, ridge: float, depth: int) -> np.ndarray:
    """Fit a greedy tree on one feature and return its Newton step for each bin."""
    if depth == 0 or hist.shape[1] < 2:
        return np.full(hist.shape[1], hist[0].sum() / (hist[1].sum() + ridge))
    gains = _split_gains(hist, ridge)
    best_splits = np.flatnonzero(gains == gains.max())
    children = np.split(hist, [best_splits[len(best_splits) // 2] + 1], axis=1)
    return np.concatenate([_fit_tree_1d(child, ridge, depth - 1) for child in children])


def _fit_tree_2d(hist: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """Return the best tree's gain and step: split on one feature, then each child on the other."""
    trees = []
    for axes in ((0, 1), (1, 0)):
        left = np.moveaxis(hist, 1 + axes[0], 1).cumsum(1)
        right = left[:, -1:] - left
        gains = _split_gains(left, ridge).max(1) + _split_gains(right, ridge).max(1)
        split = gains.argmax()
        left_step, right_step = (
            _fit_tree_1d(child[:, split], ridge, 1) for child in (left, right)
        )
        step = np.where(np.arange(len(gains))[:, None] <= split, left_step, right_step)
        trees.append((gains[split], step.transpose(axes)))
    return max(trees, key=lambda tree: tree[0])


def _select_interactions(
    bins: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    settings: BoostingSettings,
) -> list[Term]:
    shape = (settings.bins, settings.bins)
    probs = _sigmoid(log_odds)

    def score_pair(pair: Term) -> float:
        cells = np.ravel_multi_index(bins[list(pair)], shape)
        return _fit_tree_2d(_histogram(cells, labels, probs, shape), settings.ridge)[0]

    return sorted(combinations(range(len(bins)), 2), key=score_pair, reverse=True)[
        : settings.pairs
    ]


def _boost(
    terms: list[Term],
    bins: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    settings: BoostingSettings,
) -> dict[Term, np.ndarray]:
    """Boost the terms from ``log_odds`` and return the tables with the lowest validation loss."""
    val_mask = np.arange(len(labels)) % _VALIDATION_STRIDE == 0
    train_idx = np.flatnonzero(~val_mask)
    tables = {term: np.zeros((settings.bins,) * len(term)) for term in terms}
    cells = {
        term: np.ravel_multi_index(bins[list(term)], tables[term].shape)
        for term in terms
    }

    def validation_loss() -> float:
        return np.logaddexp(0, (1 - 2 * labels[val_mask]) * log_odds[val_mask]).sum()

    best_loss = validation_loss()
    best_cycle = 0
    best_tables = dict(tables)
    for cycle in range(1, settings.cycles + 1):
        for term in terms:
            probs = _sigmoid(log_odds[train_idx])
            hist = _histogram(
                cells[term][train_idx], labels[train_idx], probs, tables[term].shape
            )
            is_main_effect = len(term) == 1
            step = (
                _fit_tree_1d(hist, settings.ridge, 2)
                if is_main_effect
                else _fit_tree_2d(hist, settings.ridge)[1]
            )
            tables[term] = tables[term] + settings.learning_rate * step
            log_odds = log_odds + settings.learning_rate * step.ravel()[cells[term]]
        if validation_loss() < best_loss:
            best_loss = validation_loss()
            best_cycle = cycle
            best_tables = dict(tables)
        elif cycle - best_cycle >= settings.patience:
            break
    return best_tables
