"""Customer filtering and feature scaling for segmentation."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, product
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.cells import is_missing
from tillsight.functions.columns import alias_columns
from tillsight.functions.geometry import feature_moments
from tillsight.operators.ranking import compute_exact_percentiles
from tillsight.sources.tables import create_small_dataframe


def has_id() -> Column:
    """Return a condition that ``clt_id`` is not null, blank or a missing-value placeholder."""
    return ~is_missing(F.col("clt_id"))


def is_complete(features: Sequence[str]) -> Column:
    """Return a condition that no feature is null. Single-visit customers have a null visit gap."""
    return reduce(operator.and_, map(F.isnotnull, features))


def filter_usable_records(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Keep the records that can be segmented: those with an ID and no null features."""
    return df.filter(has_id() & is_complete(features))


def count_filter_funnel(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row of counts before and after each filter in ``filter_usable_records``."""
    has_customer_id = has_id()
    counts = df.agg(
        F.count("*").alias("loaded_rows"),
        F.count_if(has_customer_id).alias("rows_with_id"),
        F.count_if(has_customer_id & is_complete(features)).alias("usable_rows"),
    )
    return counts.withColumn(
        "removed_for_features", F.col("rows_with_id") - F.col("usable_rows")
    )


def clip(
    df: DataFrame, features: Sequence[str], lower_percentile: int, upper_percentile: int
) -> DataFrame:
    """Clip each feature to exact percentile bounds. Expects complete rows and scans them twice."""
    bounds = compute_exact_percentiles(
        df, features, [lower_percentile, upper_percentile]
    )
    return df.withColumns(
        {
            feature: F.least(F.greatest(feature, F.lit(low)), F.lit(high)).cast(
                "double"
            )
            for feature, (low, high) in bounds.items()
        }
    )


def correlations(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Compute the Pearson correlation of each ordered feature pair, or null if either is constant.

    Uses the mean product of the standardised features, so ``scaler`` must be fitted on ``df``.
    """
    features = scaler.features
    z_scores = {feature: F.col(f"z_{feature}") for feature in features}
    pairs = list(combinations(features, 2))
    products = F.posexplode(
        F.array(*(z_scores[a] * z_scores[b] for a, b in pairs)).cast("array<double>")
    )
    mean_rows = (
        scaler.standardize(df).select(products).groupBy("pos").avg("col").collect()
    )
    means = {frozenset(pairs[pair_index]): mean for pair_index, mean in mean_rows}

    def get_correlation(a: str, b: str) -> float | None:
        if not (scaler.stds[a] and scaler.stds[b]):
            return None
        return 1.0 if a == b else max(-1.0, min(1.0, means[frozenset((a, b))]))

    return create_small_dataframe(
        df.sparkSession,
        [(a, b, get_correlation(a, b)) for a, b in product(features, repeat=2)],
        "feature_a string, feature_b string, correlation double",
    )


class Axis(NamedTuple):
    """A unit vector in standardised feature space and its explained variance ratio, if defined."""

    weights: list[float]
    share: float | None


def principal_axes(df: DataFrame, scaler: Scaler) -> list[Axis]:
    """Return the eigenvectors of the correlation matrix in descending order of variance.

    Each is oriented so that its largest-magnitude weight is positive.
    """
    coefficients = [
        row.correlation or 0.0 for row in correlations(df, scaler).collect()
    ]
    covariances = np.reshape(coefficients, (len(scaler.features), -1))
    variances, eigenvectors = np.linalg.eigh(covariances)
    components = eigenvectors * np.sign(
        np.take_along_axis(eigenvectors, abs(eigenvectors).argmax(0)[None], 0)
    )
    total_variance = covariances.trace()
    variance_ratios = (
        (variances / total_variance).tolist()
        if total_variance
        else [None] * len(variances)
    )
    return list(map(Axis, components.T.tolist(), variance_ratios))[::-1]


def scaled_variances(scaled: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each ``z_`` column's population variance (1, or 0 if constant), largest first."""
    variances = scaled.agg(
        *alias_columns({feature: F.var_pop(f"z_{feature}") for feature in features})
    )
    unpivoted = variances.unpivot([], list(features), "feature", "variance")
    return unpivoted.orderBy(F.desc("variance"), "feature")


@dataclass(frozen=True)
class Scaler:
    """Per-feature mean and population standard deviation. Both are None if fitted on no rows."""

    row_count: int
    means: dict[str, float | None]
    stds: dict[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Scaler:
        """Fit the scaler on complete rows in a single pass."""
        [(row_count, means, stds)] = df.agg(*feature_moments(features)).collect()
        return cls(row_count, dict(zip(features, means)), dict(zip(features, stds)))

    @classmethod
    def from_table(cls, table: DataFrame, features: Sequence[str]) -> Scaler:
        """Load the scaler for ``features`` from a table produced by ``to_table``."""
        stats = {row.feature: row for row in table.collect()}
        return cls(
            stats[features[0]].row_count,
            {feature: stats[feature].mean for feature in features},
            {feature: stats[feature].std for feature in features},
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the scaler's statistics as a DataFrame with one row per feature."""
        return create_small_dataframe(
            spark,
            [
                (f, self.row_count, self.means[f], self.stds[f], self.scale(f))
                for f in self.means
            ],
            "feature string, row_count bigint, mean double, std double, scale double",
        )

    @property
    def features(self) -> tuple[str, ...]:
        """The feature names, in the same order as a cluster centre's coordinates."""
        return tuple(self.means)

    def scale(self, feature: str) -> float | None:
        """Return the scaling divisor: the standard deviation, or 1 for a constant feature."""
        return 1.0 if self.stds[feature] == 0 else self.stds[feature]

    def in_original_units(self, feature: str, z_score: float) -> float:
        """Convert a z-score back to the feature's original units."""
        return z_score * self.stds[feature] + self.means[feature]

    def standardize(self, df: DataFrame) -> DataFrame:
        """Add a z-score column ``z_<feature>`` for each feature."""
        return df.withColumns(
            {
                f"z_{f}": (F.col(f) - self.means[f]) / self.scale(f)
                for f in self.features
            }
        )
