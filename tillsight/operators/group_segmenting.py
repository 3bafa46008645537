"""Fit a separate scaler and k-means model per customer group, for example per store."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.geometry import (
    feature_moments,
    array_argmin,
    squared_distances,
)
from tillsight.operators.kmeans import cached_points
from tillsight.relational import join_null_safe, union_all
from tillsight.settings import SegmentSettings
from tillsight.sources.folders import materialize
from tillsight.sources.tables import create_small_dataframe

# Number of groups fitted together in the same passes over the data.
GROUPS_PER_BATCH = 128

_CENTRES_SCHEMA = "group_key string, centres array<array<double>>"


def label_per_group(
    df: DataFrame, group_col: str, settings: SegmentSettings
) -> DataFrame:
    """Add ``cluster_id`` using a model fitted on each row's group. Null keys form their own group.

    Every group, regardless of size, is distributed across executors and fitted like an ungrouped
    table. A group with fewer than k distinct rows gets one segment per distinct row. ``df`` is
    scanned several times.
    """
    features = settings.features
    keyed_df = df.withColumn("group_key", F.col(group_col).cast("string"))
    scalers = materialize(keyed_df.groupBy("group_key").agg(*feature_moments(features)))
    empty_centres = create_small_dataframe(df.sparkSession, [], _CENTRES_SCHEMA)
    centres = union_all([empty_centres, *_fit_in_batches(keyed_df, scalers, settings)])
    models = materialize(join_null_safe(scalers, centres, ["group_key"], "inner"))
    return (
        _standardize(keyed_df, models, features)
        .withColumn("distances", squared_distances(features, F.col("centres")))
        .select(*df.columns, array_argmin("distances").alias("cluster_id"))
    )


def _standardize(
    keyed_df: DataFrame, scalers: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Inner join the rows to ``scalers`` on the group key and add the ``z_`` columns."""
    scaled_columns = {
        f"z_{feature}": F.coalesce(
            F.try_divide(F.col(feature) - F.get("means", i), F.get("stds", i)),
            F.lit(0.0),
        )
        for i, feature in enumerate(features)
    }
    return join_null_safe(keyed_df, scalers, ["group_key"], "inner").withColumns(
        scaled_columns
    )


def _fit_in_batches(
    keyed_df: DataFrame, scalers: DataFrame, settings: SegmentSettings
) -> Iterator[DataFrame]:
    spark = keyed_df.sparkSession
    features = settings.features
    scaler_rows = scalers.toLocalIterator()
    while batch := list(islice(scaler_rows, GROUPS_PER_BATCH)):
        scaled = _standardize(
            keyed_df,
            create_small_dataframe(spark, batch, scalers.schema.toDDL()),
            features,
        )
        row_count = sum(group.row_count for group in batch)
        with cached_points(scaled, features, row_count, "group_key") as points:
            group_keys = [group.group_key for group in batch]
            fits = points.fit(settings, [settings.k], [settings.seed], group_keys)
        centres = [(key.group, fit.centres.tolist()) for key, fit in fits.items()]
        yield create_small_dataframe(spark, centres, _CENTRES_SCHEMA)
