"""Feature moments, and distances between standardised rows and segment centroids."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def scaled_column_names(features: Sequence[str]) -> list[str]:
    """Return the standardised column name for each feature."""
    return [f"z_{feature}" for feature in features]


def feature_moments(features: Sequence[str]) -> list[Column]:
    """Build aggregates for ``row_count`` and the ``means`` and ``stds`` (population) arrays.

    A constant feature gets its exact value as the mean and a standard deviation of exactly 0,
    avoiding floating-point error.
    """
    means, stds = [], []
    for feature in features:
        min_value = F.min(feature)
        is_constant = min_value == F.max(feature)
        means.append(F.when(is_constant, min_value).otherwise(F.avg(feature)))
        stds.append(F.when(is_constant, 0.0).otherwise(F.stddev_pop(feature)))
    return [
        F.count("*").alias("row_count"),
        F.array(*means).alias("means"),
        F.array(*stds).alias("stds"),
    ]


def centres_literal(centres: Iterable[Sequence[float]]) -> Column:
    """Return the centroids as a literal array of coordinate arrays."""
    return F.lit([list(centre) for centre in centres]).cast("array<array<double>>")


def squared_distances(features: Sequence[str], centres: Column) -> Column:
    """Return the squared Euclidean distance from the row's ``z_`` columns to each centroid.

    This deliberately loops over the array. Unrolling it per centroid makes the generated method
    too large for the JVM to compile, and it runs ten times slower.
    """

    def squared_distance(centre: Column) -> Column:
        diffs = (
            F.col(name) - F.get(centre, index)
            for index, name in enumerate(scaled_column_names(features))
        )
        return reduce(operator.add, (F.pow(diff, 2) for diff in diffs))

    return F.transform(centres, squared_distance)


def array_argmin(values: str) -> Column:
    """Return the zero-based index of an array's first minimum, or null if all elements are null."""
    return (F.array_position(values, F.array_min(values)) - 1).cast("int")
