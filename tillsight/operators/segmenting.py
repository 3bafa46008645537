"""Fit segment models to rows with no missing features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tillsight.operators.features import Scaler
from tillsight.operators.kmeans import FitKey, cached_points
from tillsight.operators.segment_model import (
    Centres,
    SegmentModel,
    filter_finite_centres,
)
from tillsight.settings import SegmentSettings


class FitResult(NamedTuple):
    """A fitted model and its inertia: the sum of squared distances to each row's nearest centre."""

    model: SegmentModel
    inertia: float


def _number_centres_by_spend(centres: np.ndarray, features: Sequence[str]) -> Centres:
    """Number centres by descending spend, so equivalent fits get the same labels for any seed."""
    sort_index = features.index("ttl_spend") if "ttl_spend" in features else 0
    return dict(
        enumerate(
            sorted(centres.tolist(), key=lambda point: (-point[sort_index], point))
        )
    )


def fit_models(
    df: DataFrame,
    settings: SegmentSettings,
    k_values: Sequence[int],
    seeds: Sequence[int],
    min_rows: int | None = None,
) -> dict[tuple[int, int], FitResult]:
    """Standardise ``df`` and fit a model for each (k, seed), sharing passes over the data.

    Raises ``ValueError`` if there are fewer than ``min_rows`` rows (default: the largest k).
    """
    scaler = Scaler.fit(df, settings.features)
    required_rows = min_rows or max(k_values)
    if scaler.row_count < required_rows:
        raise ValueError(
            f"{required_rows} segments need as many rows, but there are {scaler.row_count}"
        )
    with cached_points(
        scaler.standardize(df), scaler.features, scaler.row_count
    ) as points:
        fits = points.fit(settings, k_values, seeds)
    return {
        (key.k, key.seed): FitResult(
            SegmentModel(
                scaler, _number_centres_by_spend(fit.centres, scaler.features)
            ),
            fit.inertia,
        )
        for key, fit in fits.items()
    }


def validate_segment_count(model: SegmentModel, k: int) -> SegmentModel:
    """Return the model, or raise if there were too few distinct rows to produce ``k`` centres."""
    num_centres = len(model.centres)
    if num_centres < k:
        raise ValueError(
            f"{k} segments need as many distinct feature rows, but there are {num_centres}"
        )
    return model


def fit_segments(df: DataFrame, settings: SegmentSettings) -> SegmentModel:
    """Fit a model with the configured k and seed. Segment 0 has the highest spend."""
    [result] = fit_models(df, settings, [settings.k], [settings.seed]).values()
    return validate_segment_count(result.model, settings.k)


def sweep_k(
    df: DataFrame,
    settings: SegmentSettings,
    k_values: Sequence[int],
    min_rows: int | None = None,
) -> dict[int, FitResult]:
    """Fit a model for each k. Each matches the model ``fit_segments`` returns for that k."""
    fits = fit_models(df, settings, k_values, [settings.seed], min_rows)
    return {k: fits[k, settings.seed] for k in k_values}


def find_elbow(inertia_by_k: Mapping[int, float]) -> int:
    """Return the smallest interior k with inertia farthest below the line joining the endpoints."""
    if len(inertia_by_k) < 3:
        raise ValueError("an elbow needs a curve of at least three points")
    min_k, *interior_ks, max_k = sorted(inertia_by_k)
    slope = (inertia_by_k[max_k] - inertia_by_k[min_k]) / (max_k - min_k)
    return max(
        interior_ks,
        key=lambda k: inertia_by_k[min_k] + slope * (k - min_k) - inertia_by_k[k],
    )


def refit_model(
    df: DataFrame, initial_model: SegmentModel, settings: SegmentSettings
) -> tuple[SegmentModel, int]:
    """Warm-start from a model whose scaler was fitted on ``df``; return (model, iteration count).

    The refit is deterministic and preserves cluster ids.
    """
    scaler = initial_model.scaler
    centres = filter_finite_centres(initial_model.centres)
    if not centres:
        raise ValueError("a refit needs at least one centre with finite coordinates")
    ids = sorted(centres)
    initial_centres = {
        FitKey(): np.array([centres[cluster_id] for cluster_id in ids], float)
    }
    with cached_points(
        scaler.standardize(df), scaler.features, scaler.row_count
    ) as points:
        [fit] = points.iterate(initial_centres, settings).values()
    return SegmentModel(scaler, dict(zip(ids, fit.means.tolist()))), fit.iterations
