"""Single-machine reference implementations of logic that cannot be expressed in SQL."""

from __future__ import annotations

import numpy as np

from tillsight.sources.schemas import FEATURES


def standardize(df, features=FEATURES) -> np.ndarray:
    values = df[list(features)].to_numpy(float)
    has_variance = values.min(0) < values.max(0)
    return np.divide(
        values - values.mean(0),
        values.std(0),
        np.zeros_like(values),
        where=has_variance,
    )


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.square(points[:, None] - centroids).sum(2)


def reference_kmeans(
    points: np.ndarray, centroids: np.ndarray, max_iter: int = 300
) -> tuple[np.ndarray, int]:
    """Run Lloyd's algorithm and return the final centroids and the iteration count."""
    for iteration in range(1, max_iter + 1):
        labels, prev_centroids = distances(points, centroids).argmin(1), centroids
        centroids = np.array(
            [
                points[labels == n].mean(0) if n in labels else centroid
                for n, centroid in enumerate(prev_centroids)
            ]
        )
        if np.square(centroids - prev_centroids).sum() <= 1e-4:
            break
    return centroids, iteration


def best_kmeans_cost(points: np.ndarray, k: int) -> float:
    """Return the lowest cost across ten k-means++ fits."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            min_sq_dists = distances(points, centroids).min(1)
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(len(points), p=min_sq_dists / min_sq_dists.sum())
                    ],
                ]
            )
        costs.append(
            distances(points, reference_kmeans(points, centroids)[0]).min(1).sum()
        )
    return min(costs)


def assert_good_clustering(points: np.ndarray, labels, k: int) -> None:
    """Assert k non-empty, converged clusters with a cost at most 15% above the best of ten fits."""
    labels = np.asarray(labels)
    assert sorted(set(labels)) == list(range(k))
    sq_dists = distances(
        points, np.array([points[labels == n].mean(0) for n in range(k)])
    )
    assert (sq_dists.argmin(1) == labels).mean() >= 0.99
    assert (
        sq_dists[np.arange(len(points)), labels].sum()
        <= 1.15 * best_kmeans_cost(points, k) + 1e-9
    )


def adjusted_rand_index(a, b) -> float:
    """Compute the adjusted Rand index of two clusterings by comparing every pair of rows."""
    pairs = np.triu_indices(len(a), 1)
    same_a = np.equal.outer(a, a)[pairs]
    same_b = np.equal.outer(b, b)[pairs]
    expected_index = same_a.mean() * same_b.mean()
    return ((same_a & same_b).mean() - expected_index) / (
        (same_a.mean() + same_b.mean()) / 2 - expected_index
    )
