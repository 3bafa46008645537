"""Feature preparation and analysis jobs for customer segmentation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.columns import explode_records, alias_columns
from tillsight.functions.geometry import scaled_column_names
from tillsight.operators.features import (
    Scaler,
    correlations,
    count_filter_funnel,
    principal_axes,
    scaled_variances,
)
from tillsight.operators.ranking import compute_cumulative_distribution
from tillsight.operators.segment_model import SCALER_TABLE
from tillsight.plans.inputs import load_exported_customers, load_sales_customers
from tillsight.settings import KpiSettings, SegmentSettings
from tillsight.sources.folders import materialize
from tillsight.sources.kpi_export import export_records
from tillsight.sources.outputs import Outputs
from tillsight.sources.tables import SourcesOrFolder, create_small_dataframe

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def clustering_input(
    spark: SparkSession,
    sources: SourcesOrFolder,
    segments: SegmentSettings = SegmentSettings(),
) -> DataFrame:
    """Return the exported customers eligible for segmentation (non-null ID and features)."""
    return load_exported_customers(spark, sources, segments.features)


def clustering_funnel(
    spark: SparkSession,
    sources: SourcesOrFolder,
    segments: SegmentSettings = SegmentSettings(),
) -> DataFrame:
    """Count the exported records that pass the ID filter and the missing-feature filter."""
    records_df = export_records(spark, sources, ["clt_id", *segments.features])
    return count_filter_funnel(records_df, segments.features)


def feature_correlation(
    spark: SparkSession,
    sources: SourcesOrFolder,
    segments: SegmentSettings = SegmentSettings(),
) -> DataFrame:
    """Compute the correlation matrix, one row per ordered pair, to identify redundant features."""
    customers_df = materialize(
        load_exported_customers(spark, sources, segments.features)
    )
    return correlations(customers_df, Scaler.fit(customers_df, segments.features))


def feature_scaler_params(
    spark: SparkSession,
    sources: SourcesOrFolder,
    segments: SegmentSettings = SegmentSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Fit the scaler and write each feature's mean and population standard deviation."""
    scaler = Scaler.fit(
        load_exported_customers(spark, sources, segments.features), segments.features
    )
    return Outputs(spark, output_dir).store(SCALER_TABLE, scaler.to_table(spark))


def _load_standardized_features(
    spark: SparkSession, sources: SourcesOrFolder, features: Sequence[str]
) -> DataFrame:
    customers_df = materialize(load_exported_customers(spark, sources, features))
    return Scaler.fit(customers_df, features).standardize(customers_df)


def standardized_features(
    spark: SparkSession,
    sources: SourcesOrFolder,
    segments: SegmentSettings = SegmentSettings(),
) -> DataFrame:
    """Return the feature z-scores for each usable customer record."""
    scaled_df = _load_standardized_features(spark, sources, segments.features)
    return scaled_df.select(
        "line_id", "clt_id", *scaled_column_names(segments.features)
    )


def feature_variance(
    spark: SparkSession,
    sources: SourcesOrFolder,
    segments: SegmentSettings = SegmentSettings(),
) -> DataFrame:
    """Return each feature's variance after scaling (0 if constant), in descending order."""
    return scaled_variances(
        _load_standardized_features(spark, sources, segments.features),
        segments.features,
    )


def principal_component_map(
    spark: SparkSession,
    sources: SourcesOrFolder,
    segments: SegmentSettings = SegmentSettings(),
    output_dir: str | None = None,
    components: int = 2,
) -> DataFrame:
    """Project each customer's standardized features onto the top principal components (PCA).

    Each component's feature weights and explained variance ratio are written to ``principal_axes``.
    """
    features = segments.features
    customers_df = materialize(load_exported_customers(spark, sources, features))
    scaler = Scaler.fit(customers_df, features)
    axes = dict(enumerate(principal_axes(customers_df, scaler)[:components], start=1))
    weight_rows = [
        (axis_number, feature, weight, axis.share)
        for axis_number, axis in axes.items()
        for feature, weight in zip(features, axis.weights)
    ]
    schema = "axis int, feature string, weight double, variance_share double"
    Outputs(spark, output_dir).write(
        "principal_axes", create_small_dataframe(spark, weight_rows, schema)
    )
    projections = {
        f"pc{axis_number}": sum(
            F.col(z) * weight
            for z, weight in zip(scaled_column_names(features), axis.weights)
        )
        for axis_number, axis in axes.items()
    }
    explained_ratio = sum(F.lit(axis.share).cast("double") for axis in axes.values())
    scaled_df = scaler.standardize(customers_df)
    return scaled_df.select(
        "line_id",
        "clt_id",
        *alias_columns(projections),
        explained_ratio.alias("explained_share"),
    )


def feature_outliers(
    spark: SparkSession,
    sources: SourcesOrFolder,
    segments: SegmentSettings = SegmentSettings(),
    max_z_score: float = 3.0,
) -> DataFrame:
    """Return z-score outliers, which distort the scaling and shift the cluster centroids."""
    unpivoted_features = explode_records(
        {"feature": F.lit(feature), "feature_value": feature, "z_score": f"z_{feature}"}
        for feature in segments.features
    )
    return (
        _load_standardized_features(spark, sources, segments.features)
        .select("line_id", "clt_id", unpivoted_features)
        .filter(F.abs("z_score") > max_z_score)
        .select("line_id", "feature", "clt_id", "feature_value", "z_score")
    )


def approx_feature_quantiles(
    spark: SparkSession,
    sources: SourcesOrFolder,
    segments: SegmentSettings = SegmentSettings(),
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Compute approximate feature percentiles per customer type and overall, to assess skewness."""
    features = list(segments.features)
    probabilities = F.lit([percentile / 100 for percentile in percentiles])
    quantiles = {
        name: F.percentile_approx(name, probabilities, QUANTILE_ACCURACY)
        for name in features
    }
    return (
        load_exported_customers(spark, sources, features, also=["clt_type"])
        .rollup("clt_type")
        .agg(
            F.grouping_id().alias("overall"),
            F.count("*").alias("row_count"),
            *alias_columns(quantiles),
        )
        .filter(F.isnotnull("clt_type") | (F.col("overall") == 1))
        .unpivot(["clt_type", "row_count"], features, "feature", "values")
        .select("*", F.posexplode("values").alias("place", "feature_value"))
        .withColumn("percentile", F.get(F.lit(list(percentiles)), "place"))
        .select("clt_type", "feature", "percentile", "row_count", "feature_value")
    )


def _compute_ks_distances(
    a_df: DataFrame, b_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov distance for each feature."""
    in_a = F.col("in_a")
    combined_df = a_df.select(*features, F.lit(1).alias("in_a")).union(
        b_df.select(*features, F.lit(0))
    )
    cdf_diff = F.abs(
        F.try_divide("a_through", "a_total") - F.try_divide("b_through", "b_total")
    )
    cumulative_df = compute_cumulative_distribution(
        combined_df, features, {"a": in_a, "b": 1 - in_a}
    )
    return cumulative_df.groupBy(F.col("measure").alias("feature")).agg(
        F.max(cdf_diff).alias("max_gap")
    )


def feature_drift(
    spark: SparkSession,
    sources: SourcesOrFolder,
    kpi: KpiSettings = KpiSettings(),
    segments: SegmentSettings = SegmentSettings(),
) -> DataFrame:
    """Measure feature drift between the export and current sales to check if one scaler fits both.

    ``mean_shift`` is in units of the export's standard deviation. ``max_gap`` is the largest
    difference between the two cumulative distributions (the Kolmogorov-Smirnov distance).
    """
    features = segments.features
    export_df = materialize(
        load_exported_customers(spark, sources, features).select(*features)
    )
    sales_df = materialize(
        load_sales_customers(spark, sources, kpi, features).select(*features)
    )
    export_scaler = Scaler.fit(export_df, features)
    sales_scaler = Scaler.fit(sales_df, features)

    def compute_mean_shift(feature: str) -> float | None:
        if not (export_scaler.stds[feature] and sales_scaler.row_count):
            return None
        return (
            sales_scaler.means[feature] - export_scaler.means[feature]
        ) / export_scaler.stds[feature]

    means_df = create_small_dataframe(
        spark,
        [
            (
                name,
                export_scaler.means[name],
                sales_scaler.means[name],
                compute_mean_shift(name),
            )
            for name in features
        ],
        "feature string, export_mean double, sales_mean double, mean_shift double",
    )
    return means_df.join(
        _compute_ks_distances(export_df, sales_df, features), "feature", "left"
    )
