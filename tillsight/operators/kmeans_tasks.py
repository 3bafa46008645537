"""NumPy routines for k-means that process one bounded block of points at a time.

Spark serialises this module with the tasks, so executors need only numpy and pyarrow.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]

# Maps each group key to its (model index, centres) pairs.
Models = Mapping[str | None, Sequence[tuple[int, np.ndarray]]]

BLOCK_SCHEMA = "group_key string, fingerprints binary, weights binary, points binary"

# Column indices into the result of ``cluster_totals``.
WEIGHT, COST, SUMS = 0, 1, slice(2, None)

# Number of scores computed per chunk, sized to fit in the CPU cache.
_SCORES_AT_ONCE = 2**14


class SearchSettings(NamedTuple):
    """Restart and convergence settings for ``fit_best_centres``."""

    restarts: int
    max_iterations: int
    tolerance: float


def find_nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centre index (lowest on ties) and squared distance to it."""
    first_index_by_centre = {}
    for index, centre in enumerate(centres):
        first_index_by_centre.setdefault(centre.tobytes(), index)
    indices = np.fromiter(first_index_by_centre.values(), np.intp)
    unique_centres = centres[indices]
    half_norms = np.einsum("ij,ij->i", unique_centres, unique_centres) / 2
    chunk_size = max(1, _SCORES_AT_ONCE // len(unique_centres))
    chunks = (
        points[start : start + chunk_size]
        for start in range(0, len(points), chunk_size)
    )
    labels = indices[
        np.concatenate(
            [(chunk @ unique_centres.T - half_norms).argmax(1) for chunk in chunks]
        )
    ]
    offsets = points - centres.take(labels, axis=0)
    return labels, np.einsum("ij,ij->i", offsets, offsets)


def cluster_totals(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return one row per centre with the weight, cost and coordinate sums of its points."""
    labels, distances = find_nearest_centres(points, centres)
    columns = [weights, *(weights * values for values in (distances, *points.T))]
    return np.column_stack(
        [np.bincount(labels, column, len(centres)) for column in columns]
    )


def lloyd_step(
    centres: np.ndarray,
    totals: np.ndarray,
    tolerance: float,
    fallback_points: np.ndarray | None,
) -> tuple[np.ndarray, bool]:
    """Return the centres updated to their cluster means, and whether the fit has converged.

    Without ``fallback_points`` this is the standard Lloyd step, and empty clusters keep their
    centres. With them, each empty cluster is reinitialised at the farthest fallback point, and the
    tolerance is scaled down by the within-cluster variance to avoid stopping early on tight
    clusters.
    """
    weights = totals[:, [WEIGHT]]
    new_centres = np.divide(
        totals[:, SUMS], weights, out=centres.copy(), where=weights > 0
    )
    if fallback_points is not None:
        for empty_index in np.flatnonzero(weights == 0):
            new_centres[empty_index] = fallback_points[
                find_nearest_centres(fallback_points, new_centres)[1].argmax()
            ]
        variance = np.clip(totals[:, COST].sum() / weights.sum(), 1e-12, 1.0)
        tolerance *= variance if weights.all() else 0.0
    return new_centres, bool(np.square(new_centres - centres).sum() <= tolerance)


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng
) -> np.ndarray:
    """Run greedy k-means++, choosing each centre as the best of a few distance-weighted samples."""
    centre_indices, distances = [], None
    for _ in range(k):
        sampling_weights = (
            weights * distances if centre_indices and distances.any() else weights
        )
        candidate_indices = rng.choice(
            len(points),
            2 + int(np.log(k)) if centre_indices else 1,
            p=sampling_weights / sampling_weights.sum(),
        )
        candidate_distances = np.square(points - points[candidate_indices, None]).sum(2)
        if centre_indices:
            candidate_distances = np.minimum(candidate_distances, distances)
        best = (candidate_distances @ weights).argmin()
        centre_indices.append(candidate_indices[best])
        distances = candidate_distances[best]
    return points[centre_indices]


def fit_best_centres(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int, settings: SearchSettings
) -> np.ndarray:
    """Run k-means with restarts on a small set of distinct points; return the lowest-cost centres.

    The number of centres is capped at the number of points.
    """
    rng = np.random.default_rng([seed % 2**64, k])
    fits = []
    for _ in range(settings.restarts):
        centres = _init_kmeans_plus_plus(points, weights, min(k, len(points)), rng)
        for _ in range(settings.max_iterations):
            totals = cluster_totals(points, weights, centres)
            centres, converged = lloyd_step(centres, totals, settings.tolerance, points)
            if converged:
                break
        fits.append((totals[:, COST].sum(), centres))
    return min(fits, key=lambda fit: fit[0])[1]


def pack_blocks(batches: Batches) -> Batches:
    """Pack rows of (group_key, fingerprint, coordinates..., weight) into one row per block."""
    for batch in batches:
        fingerprints, *coordinates, weights = (
            column.to_numpy() for column in batch.columns[1:]
        )
        points = np.column_stack(coordinates)
        groups = batch.column(0).dictionary_encode(null_encoding="encode")
        codes = groups.indices.to_numpy()
        group_masks = [codes == code for code in range(len(groups.dictionary))]
        arrays = {"fingerprints": fingerprints, "weights": weights, "points": points}
        packed = {
            name: pa.array(
                [values[mask].tobytes() for mask in group_masks], pa.binary()
            )
            for name, values in arrays.items()
        }
        yield pa.record_batch({"group_key": groups.dictionary, **packed})


def _unpack_blocks(batches: Batches, models: Models) -> Iterator[tuple]:
    """Yield each block's arrays once for every model in its group."""
    for batch in batches:
        for group, fingerprints, weights, points in zip(*batch.columns):
            weights = np.frombuffer(weights.as_py())
            fingerprints = np.frombuffer(fingerprints.as_py(), np.uint64)
            points = np.frombuffer(points.as_py()).reshape(len(weights), -1)
            for model_index, centres in models.get(group.as_py(), ()):
                yield model_index, centres, fingerprints, weights, points


def _exponential_draws(fingerprints: np.ndarray, seed: int) -> np.ndarray:
    """Return a deterministic exponential variate per point, using seeded multiply-shift hashing."""
    multiplier, offset = np.random.default_rng(seed % 2**64).integers(
        2**64, size=2, dtype=np.uint64
    )
    bits = (fingerprints * (multiplier | np.uint64(1)) + offset) >> np.uint64(12)
    return -np.log((bits + 0.5) / 2**52)


def draw_candidates(
    models: Models, seeds: Sequence[int], count: int, batches: Batches
) -> Batches:
    """Sample up to ``count`` points per block, weighted by squared distance to existing candidates.

    The smallest sampling keys (``ticket``) across all blocks form a weighted sample without
    replacement.
    """
    for model_index, candidates, fingerprints, weights, points in _unpack_blocks(
        batches, models
    ):
        sampling_weights = (
            weights * find_nearest_centres(points, candidates)[1]
            if len(candidates)
            else weights
        )
        eligible = np.flatnonzero(sampling_weights > 0)
        sampling_keys = (
            _exponential_draws(fingerprints[eligible], seeds[model_index])
            / sampling_weights[eligible]
        )
        selected = np.argsort(sampling_keys)[:count]
        yield pa.record_batch(
            {
                "model": np.full(len(selected), model_index, np.int64),
                "ticket": sampling_keys[selected],
                "point": pa.array(
                    map(np.ndarray.tobytes, points[eligible[selected]]), pa.binary()
                ),
            }
        )


def tally_blocks(models: Models, batches: Batches) -> Batches:
    """Sum ``cluster_totals`` over a task's blocks, producing one row per model and centre."""
    totals = {}
    for model_index, centres, _, weights, points in _unpack_blocks(batches, models):
        totals[model_index] = totals.get(model_index, 0) + cluster_totals(
            points, weights, centres
        )
    if totals:
        sizes = [len(model_totals) for model_totals in totals.values()]
        columns = np.vstack(list(totals.values())).T
        yield pa.record_batch(
            {
                "model": np.repeat(np.fromiter(totals, np.int64), sizes),
                "place": np.concatenate(
                    [np.arange(size, dtype=np.int64) for size in sizes]
                ),
                **{f"total_{n}": column for n, column in enumerate(columns)},
            }
        )
