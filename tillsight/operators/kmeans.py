"""Distributed k-means that fits multiple models in the same passes over the data.

Initialisation follows k-means|| (Bahmani et al., 2012): executors sample a fixed number of
candidates and weight them over all points, then k-means++ on those gives the initial centres. Lloyd
iterations over all points follow. Only candidates and per-centre sums are collected to the driver.

MLlib's KMeans is not used because it cannot start from given centres or fit k = 1, needs separate
passes for every k, seed and group, and produces results that depend on the partitioning.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsight.functions.geometry import scaled_column_names
from tillsight.operators import kmeans_tasks as tasks
from tillsight.relational import cached, get_top_n_per_group
from tillsight.settings import SegmentSettings

cloudpickle.register_pickle_by_value(tasks)

DRAWS = 2
CANDIDATES_PER_DRAW = 384
MIN_TASK_ROWS = 20_000
MAX_TASK_ROWS = 1_000_000

# Maximum number of partial sums to collect directly. Above this, aggregate them in a shuffle first.
MAX_FETCHED_SUMS = 2_000


class FitKey(NamedTuple):
    """Identifies one of the models fitted together. ``group`` is None for ungrouped points."""

    group: str | None = None
    seed: int = 0
    k: int = 0


class FitResult(NamedTuple):
    """The final iteration's input ``centres``, their exact inertia and the updated ``means``."""

    centres: np.ndarray
    inertia: float
    means: np.ndarray
    iterations: int


class WeightedPoints:
    """Deduplicated standardised points, weighted by row count and cached in numpy-ready blocks."""

    def __init__(self, blocks: DataFrame, num_partitions: int, num_features: int):
        self._blocks = blocks
        self._partitions = num_partitions
        self._dimensions = num_features
        total_columns = [f"total_{n}" for n in range(num_features + 2)]
        self._tally_schema = StructType.fromDDL(
            ", ".join(
                [
                    "model bigint",
                    "place bigint",
                    *(f"{name} double" for name in total_columns),
                ]
            )
        )
        self._sums = [F.sum(name) for name in total_columns]

    def fit(
        self,
        settings: SegmentSettings,
        k_values: Sequence[int],
        seeds: Sequence[int],
        groups: Sequence[str | None] = (None,),
    ) -> dict[FitKey, FitResult]:
        """Fit every combination of group, seed and k.

        A group with fewer than k distinct points gets one centre per distinct point.
        """
        sample_keys = [FitKey(group, seed) for group in groups for seed in seeds]
        candidates = self._draw(
            sample_keys, max(CANDIDATES_PER_DRAW, 2 * max(k_values))
        )
        search_settings = tasks.SearchSettings(
            settings.restarts, settings.max_iterations, settings.tolerance
        )
        initial_centres, fallback_points = {}, {}
        for sample_key, totals in self._tally(candidates).items():
            nonempty_totals = totals[totals[:, tasks.WEIGHT] > 0]
            weights = nonempty_totals[:, tasks.WEIGHT]
            means = nonempty_totals[:, tasks.SUMS] / weights[:, None]
            for k in k_values:
                key = sample_key._replace(k=k)
                fallback_points[key] = candidates[sample_key]
                initial_centres[key] = tasks.fit_best_centres(
                    means, weights, k, sample_key.seed, search_settings
                )
        return self.iterate(initial_centres, settings, fallback_points)

    def iterate(
        self,
        initial_centres: Mapping[FitKey, np.ndarray],
        settings: SegmentSettings,
        fallback_points: Mapping[FitKey, np.ndarray] | None = None,
    ) -> dict[FitKey, FitResult]:
        """Run Lloyd iterations from the given centres. Unconverged models share each Spark job."""
        active_models, fits = dict(initial_centres), {}
        for iteration in range(1, settings.max_iterations + 1):
            for key, totals in self._tally(active_models).items():
                centres = active_models.pop(key)
                fallback = fallback_points[key] if fallback_points else None
                means, converged = tasks.lloyd_step(
                    centres, totals, settings.tolerance, fallback
                )
                fits[key] = FitResult(
                    centres, float(totals[:, tasks.COST].sum()), means, iteration
                )
                if not converged:
                    active_models[key] = means
            if not active_models:
                break
        return fits

    def _draw(
        self, keys: Sequence[FitKey], sample_size: int
    ) -> dict[FitKey, np.ndarray]:
        """Sample candidate centres by weight, favouring points far from earlier candidates."""
        candidates = {key: np.empty((0, self._dimensions)) for key in keys}
        seeds = [key.seed for key in keys]
        for _ in range(DRAWS):
            block_samples = self._blocks.mapInArrow(
                partial(
                    tasks.draw_candidates, _group_models(candidates), seeds, sample_size
                ),
                "model bigint, ticket double, point binary",
            )
            sampled_rows = get_top_n_per_group(
                block_samples, ["model"], ["ticket"], sample_size, "place"
            ).collect()
            sampled_points = defaultdict(list)
            for row in sorted(sampled_rows, key=lambda row: row.place):
                sampled_points[keys[row.model]].append(np.frombuffer(row.point))
            candidates = {
                key: np.vstack([candidates[key], *sampled_points[key]]) for key in keys
            }
        return candidates

    def _tally(self, models: Mapping[FitKey, np.ndarray]) -> dict[FitKey, np.ndarray]:
        """Aggregate per-centre weight, cost and coordinate sums for each model over its group."""
        partial_sums = self._blocks.mapInArrow(
            partial(tasks.tally_blocks, _group_models(models)), self._tally_schema
        )
        totals = [
            np.zeros((len(centres), self._dimensions + 2))
            for centres in models.values()
        ]
        if self._partitions * sum(map(len, totals)) > MAX_FETCHED_SUMS:
            partial_sums = partial_sums.groupBy("model", "place").agg(*self._sums)
        for model_index, centre_index, *values in partial_sums.collect():
            totals[model_index][centre_index] += values
        return dict(zip(models, totals))


def _group_models(models: Mapping[FitKey, np.ndarray]) -> tasks.Models:
    models_by_group = defaultdict(list)
    for model_index, (key, centres) in enumerate(models.items()):
        models_by_group[key.group].append((model_index, centres))
    return dict(models_by_group)


@contextmanager
def cached_points(
    scaled: DataFrame, features: Sequence[str], row_count: int, group: str | None = None
) -> Iterator[WeightedPoints]:
    """Yield cached points from ``row_count`` rows containing each feature and its ``z_`` column.

    Duplicate rows become one weighted point. Points are hash-partitioned by their feature values,
    regardless of group, and the same hash drives sampling, so neither group skew nor input
    partitioning has any effect.
    """
    cores = scaled.sparkSession.sparkContext.defaultParallelism
    target_parallelism = min(cores, row_count // MIN_TASK_ROWS)
    num_partitions = max(1, target_parallelism, math.ceil(row_count / MAX_TASK_ROWS))
    key_columns = {
        "group_key": (F.col(group) if group else F.lit(None)).cast("string"),
        "fingerprint": F.xxhash64(
            *(F.col(feature).cast("double") for feature in features)
        ),
    }
    blocks = (
        scaled.withColumns(key_columns)
        .groupBy(*key_columns, *scaled_column_names(features))
        .agg(F.count("*").cast("double").alias("weight"))
        .repartition(num_partitions, "fingerprint")
        .sortWithinPartitions(*key_columns)
        .mapInArrow(tasks.pack_blocks, tasks.BLOCK_SCHEMA)
    )
    with cached(blocks):
        yield WeightedPoints(blocks, num_partitions, len(features))
