"""A semi-Markov conditional random field over candidate segments of tokens.

A labelling is a set of disjoint, typed segments. Its score is the sum of their span-level feature
weights, with tokens outside any segment scoring 0, and its probability is proportional to
``exp(score)``. See Sarawagi and Cohen, "Semi-Markov conditional random fields for information
extraction" (2004).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from tillsight.llm.blocks import sizes_to_offsets

FEATURE_BITS = 15


class Lattice:
    """A segmentation lattice over candidate spans, each given by its start token and length.

    Candidates are grouped into regions that no span crosses. Regions are independent, so dynamic
    programming is vectorised across them, advancing one token boundary (a node) at a time.
    """

    def __init__(self, start: np.ndarray, length: np.ndarray):
        self.length = length
        self._spans = np.arange(1, length.max() + 1)
        size = (start + length).max() + 2
        n_opened, n_closed = (
            np.bincount(start + step, minlength=size) for step in (1, length)
        )
        boundaries = np.flatnonzero(np.cumsum(n_opened - n_closed) == 0)
        prev_boundary = np.searchsorted(boundaries, start, "right") - 1
        boundary_idx, self._region = np.unique(prev_boundary, return_inverse=True)
        self._tokens = boundaries[boundary_idx + 1] - boundaries[boundary_idx]
        # Pad both ends so every node can look back and ahead by the maximum span length.
        node_offsets = sizes_to_offsets(self._tokens + 1) + len(self._spans)
        self._origin, self._n_nodes = node_offsets[:-1], node_offsets[-1] + len(
            self._spans
        )
        self._start = start + (self._origin - boundaries[boundary_idx])[self._region]
        self._end = self._start + length

    def marginals(self, scores: np.ndarray) -> np.ndarray:
        """Compute the marginal probability of each candidate and type by forward-backward."""
        log_potentials = _log_sum_exp(scores)
        alpha, _ = self._sweep(log_potentials, _log_sum_exp, 1)
        beta, _ = self._sweep(log_potentials, _log_sum_exp, -1)
        outside_scores = (
            alpha[self._start] + beta[self._end] - beta[self._origin[self._region]]
        )
        return np.exp(scores + outside_scores[:, None])

    def best(self, scores: np.ndarray) -> np.ndarray:
        """Return the candidates on the Viterbi path, given each one's score for its best type."""
        totals, table = self._sweep(scores, lambda path_scores: path_scores.max(1), 1)
        candidate_ids = np.full(table.shape, -1)
        positive_ids = np.flatnonzero(scores > 0)
        candidate_ids[self._end[positive_ids], self.length[positive_ids] - 1] = (
            positive_ids
        )
        backtrace = []
        origin = self._origin
        nodes = self._origin + self._tokens
        while len(nodes):
            length_idx = (totals[nodes[:, None] - self._spans] + table[nodes]).argmax(1)
            backtrace.append(candidate_ids[nodes, length_idx])
            nodes = nodes - length_idx - 1
            origin, nodes = origin[nodes > origin], nodes[nodes > origin]
        path_ids = np.concatenate(backtrace)
        return path_ids[path_ids >= 0]

    def _sweep(
        self,
        scores: np.ndarray,
        combine: Callable[[np.ndarray], np.ndarray],
        direction: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a forward or backward pass and return each node's total and segment scores."""
        table = np.full((self._n_nodes, len(self._spans)), -np.inf)
        table[self._end if direction > 0 else self._start, self.length - 1] = scores
        table[:, 0] = combine(np.stack((table[:, 0], np.zeros(self._n_nodes)), 1))
        totals = np.zeros(self._n_nodes)
        remaining = self._tokens
        nodes = self._origin if direction > 0 else self._origin + self._tokens
        while len(nodes):
            nodes = nodes + direction
            remaining = remaining - 1
            totals[nodes] = combine(
                totals[nodes[:, None] - direction * self._spans] + table[nodes]
            )
            nodes = nodes[remaining > 0]
            remaining = remaining[remaining > 0]
        return totals, table


class Batch(NamedTuple):
    """A batch of training candidates: their lattice, feature indices, and true type or -1."""

    lattice: Lattice
    features: np.ndarray
    truth: np.ndarray


def span_scores(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Compute the score of each candidate for each type."""
    return sum(weights.take(feature_ids, axis=0) for feature_ids in features.T)


def train(
    batches: Sequence[Batch], n_types: int, epochs: int, learning_rate: float
) -> np.ndarray:
    """Fit weights per feature index and type with AdaGrad on the conditional log-likelihood."""
    weights, grad_sq_sum = np.zeros((2, 2**FEATURE_BITS, n_types))
    unique_features = [
        np.unique(batch.features, return_inverse=True) for batch in batches
    ]
    for _ in range(epochs):
        for (lattice, features, labels), (feature_ids, local_ids) in zip(
            batches, unique_features
        ):
            marginals = lattice.marginals(span_scores(weights, features))
            errors = ((labels[:, None] == np.arange(n_types)) - marginals).T.copy()
            gradient = np.transpose(
                [
                    sum(
                        np.bincount(column, error, len(feature_ids))
                        for column in local_ids.T
                    )
                    for error in errors
                ]
            )
            grad_sq_sum[feature_ids] += gradient**2
            weights[feature_ids] += (
                learning_rate * gradient / np.sqrt(grad_sq_sum[feature_ids] + 1)
            )
    return weights.astype(np.float32)


def _log_sum_exp(values: np.ndarray) -> np.ndarray:
    row_max = values.max(1)
    return row_max + np.log(np.exp(values - row_max[:, None]).sum(1))
