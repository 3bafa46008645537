"""The segmentation model: a feature scaler and the cluster centres used to label customers."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.geometry import (
    centres_literal,
    array_argmin,
    squared_distances,
)
from tillsight.operators.features import Scaler
from tillsight.sources.outputs import Outputs
from tillsight.sources.tables import create_small_dataframe

SCALER_TABLE = "feature_scaler"
CENTRES_TABLE = "segment_centres"

# Standardised coordinates by cluster id.
Centres = Mapping[int, Sequence[float]]


def read_centres(df: DataFrame, features: Sequence[str]) -> Centres:
    """Collect centres from a table with one column per feature, ordered by ``cluster_id``."""
    rows = df.select("cluster_id", *features).orderBy("cluster_id").collect()
    return {cluster_id: point for cluster_id, *point in rows}


def filter_finite_centres(centres: Centres) -> Centres:
    """Return the centres usable for assignment: those with finite, non-null coordinates."""
    return {
        cluster_id: point
        for cluster_id, point in centres.items()
        if all(value is not None and math.isfinite(value) for value in point)
    }


@dataclass(frozen=True)
class SegmentModel:
    """Labels batch or streaming rows using native expressions, with no join, shuffle or UDF."""

    scaler: Scaler
    centres: Centres

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> SegmentModel:
        """Load a model from the ``tables`` saved in ``model_dir``."""
        outputs = Outputs(spark, model_dir)
        centres = outputs.read(CENTRES_TABLE)
        features = [column for column in centres.columns if column != "cluster_id"]
        scaler = Scaler.from_table(outputs.read(SCALER_TABLE), features)
        return cls(scaler, read_centres(centres, features))

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Return the scaler and centre tables to save. Centres use the ``start_centres`` schema."""
        schema = ", ".join(
            ["cluster_id bigint", *(f"{name} double" for name in self.features)]
        )
        rows = [(cluster_id, *point) for cluster_id, point in self.centres.items()]
        return {
            SCALER_TABLE: self.scaler.to_table(spark),
            CENTRES_TABLE: create_small_dataframe(spark, rows, schema),
        }

    @property
    def features(self) -> tuple[str, ...]:
        """The feature columns required to label a row."""
        return self.scaler.features

    def label(self, df: DataFrame, id_type: str = "bigint") -> DataFrame:
        """Add standardised ``z_`` columns, then assign ``cluster_id`` and ``squared_distance``."""
        return self.assign(self.scaler.standardize(df), id_type)

    def assign(self, scaled_df: DataFrame, id_type: str = "bigint") -> DataFrame:
        """Assign complete standardised rows to their nearest centre; ties go to the lowest id."""
        centres = dict(sorted(filter_finite_centres(self.centres).items()))
        cluster_ids = F.lit(list(centres)).cast(f"array<{id_type}>")
        assignment = {
            "cluster_id": F.get(cluster_ids, array_argmin("distances")),
            "squared_distance": F.array_min("distances"),
        }
        distances = squared_distances(self.features, centres_literal(centres.values()))
        return (
            scaled_df.withColumn("distances", distances)
            .withColumns(assignment)
            .drop("distances")
        )

    def rescaled(self, scaler: Scaler) -> SegmentModel:
        """Return a model that uses ``scaler``, with its centres unchanged in original units."""

        def rescale(feature: str, z: float) -> float:
            value = self.scaler.in_original_units(feature, z)
            return (value - scaler.means[feature]) / scaler.scale(feature)

        centres = {
            cluster_id: list(map(rescale, self.features, point))
            for cluster_id, point in self.centres.items()
        }
        return SegmentModel(scaler, centres)

    def centroids(self, spark: SparkSession) -> DataFrame:
        """Return one coordinate row per cluster and feature, in standardised and original units."""
        rows = [
            (cluster_id, feature, z, self.scaler.in_original_units(feature, z))
            for cluster_id, point in self.centres.items()
            for feature, z in zip(self.features, point)
        ]
        return create_small_dataframe(
            spark,
            rows,
            "cluster_id int, feature string, centre_z double, centre double",
        )
