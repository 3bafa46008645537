"""Segmentation job: fit k-means customer segments and build the related reports."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.columns import explode_records
from tillsight.operators import segment_stats as stats
from tillsight.operators.features import (
    Scaler,
    clip,
    correlations,
    count_filter_funnel,
    scaled_variances,
    filter_usable_records,
)
from tillsight.operators.group_segmenting import label_per_group
from tillsight.operators.net_sales import NetSales
from tillsight.operators.segment_model import SegmentModel
from tillsight.operators.segmenting import (
    FitResult,
    find_elbow,
    fit_models,
    fit_segments,
    refit_model,
    validate_segment_count,
    sweep_k,
)
from tillsight.operators.summary import sort_by_spend_desc, build_kpi_summary
from tillsight.plans.inputs import (
    load_exported_customers,
    load_labelled_export,
    load_sales_customers,
)
from tillsight.relational import union_all
from tillsight.settings import KpiSettings, SegmentSettings
from tillsight.sources.csv_files import read_summary_csv, overwrite_csv
from tillsight.sources.folders import (
    exists,
    is_finished,
    mark,
    mark_finished,
    materialize,
)
from tillsight.sources.kpi_export import export_records
from tillsight.sources.outputs import Outputs, digest
from tillsight.sources.tables import Sources, SourcesOrFolder, create_small_dataframe

log = logging.getLogger(__name__)

SEGMENTS_RUN = "customer_segments"
LABELLED_CSV = "labelled_customers_csv"

# Marker file written to the intermediate CSV directory once its segmentation run completes.
_SEGMENTED = "_SEGMENTED"


def _build_elbow_curve(
    spark: SparkSession, fits: Mapping[int, FitResult], segments: SegmentSettings
) -> DataFrame:
    points = [(k, fits[k].inertia) for k in segments.elbow_ks]
    return create_small_dataframe(spark, points, "k int, inertia double")


def _fit_export_segments(
    spark: SparkSession, sources: SourcesOrFolder, segments: SegmentSettings
) -> tuple[DataFrame, SegmentModel]:
    customers = materialize(
        load_exported_customers(spark, sources, segments.features, also=["ttl_spend"])
    )
    return customers, fit_segments(customers, segments)


def _segment_with_reports(
    records: DataFrame,
    segments: SegmentSettings,
    run_outputs: Outputs,
    min_rows: int | None = None,
) -> DataFrame:
    """Label the usable records and write them as CSV alongside the model and all its reports.

    The scoring model is fitted as part of the elbow curve sweep, so it needs no extra pass.
    """
    spark = run_outputs.spark
    features = segments.features
    usable_records = filter_usable_records(records, features)
    fits = sweep_k(
        usable_records, segments, sorted({*segments.elbow_ks, segments.k}), min_rows
    )
    model = validate_segment_count(fits[segments.k].model, segments.k)
    labelled = model.label(usable_records, "int")
    centroids = model.centroids(spark)
    run_outputs.write_all(
        {
            "clustering_funnel": count_filter_funnel(records, features),
            "feature_correlation": correlations(usable_records, model.scaler),
            "feature_variance": scaled_variances(labelled, features),
            "elbow_curve": _build_elbow_curve(spark, fits, segments),
            "cluster_profile": stats.profile_clusters(labelled, features),
            "segment_scatter": stats.compute_scatter_points(labelled, features),
            "cluster_centroids": centroids,
            "feature_range_across_clusters": stats.compute_feature_ranges(centroids),
            **model.tables(spark),
        }
    )
    customers = labelled.select(*records.columns, "cluster_id")
    overwrite_csv(run_outputs, LABELLED_CSV, customers)
    return customers


def segment_customers(
    spark: SparkSession,
    sources: SourcesOrFolder,
    segments: SegmentSettings = SegmentSettings(),
    output_dir: str | None = None,
    stamp: datetime | None = None,
) -> DataFrame:
    """Segment the exported customers and write the model, its reports and a labelled CSV.

    All three go to a new directory timestamped with ``stamp`` (default: the current time). This
    preserves earlier runs and keeps the labels with the model that produced them.
    """
    run_outputs = Outputs(spark, output_dir).new_run(
        SEGMENTS_RUN, stamp or datetime.now()
    )
    records = materialize(export_records(spark, sources))
    return _segment_with_reports(records, segments, run_outputs, min_rows=segments.k)


def _export_summary_csv(outputs: Outputs, sources: Sources, kpi: KpiSettings) -> str:
    """Write the summary CSV, or reuse a complete one from an interrupted run with the same settings."""
    spark = outputs.spark
    name = "handoff_" + digest(
        sources.locate("sales_detail"), sources.locate("item_detail"), kpi
    )
    path = outputs.path(name)
    if is_finished(spark, path) and not exists(spark, f"{path}/{_SEGMENTED}"):
        log.info("resuming from %s", path)
    else:
        summary = sort_by_spend_desc(
            build_kpi_summary(NetSales.read(spark, sources, kpi))
        )
        mark_finished(spark, overwrite_csv(outputs, name, summary))
    return path


def sales_to_segments(
    spark: SparkSession,
    sources: SourcesOrFolder,
    kpi: KpiSettings = KpiSettings(),
    segments: SegmentSettings = SegmentSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Run the KPI and segmentation jobs, from the sales tables to a labelled CSV.

    An interrupted run resumes from the intermediate summary CSV, rebuilding it if incomplete. After
    a completed run, sales are read again. Labels and model go to a new directory named by run time.
    """
    outputs = Outputs(spark, output_dir)
    features = segments.features
    summary_path = _export_summary_csv(outputs, Sources.of(sources), kpi)
    summary = materialize(read_summary_csv(spark, summary_path))
    usable_records = filter_usable_records(summary, features)
    model = fit_segments(usable_records, segments)
    missing_id_count = F.col("loaded_rows") - F.col("rows_with_id")
    funnel = count_filter_funnel(summary, features).withColumn(
        "removed_for_id", missing_id_count
    )
    run_outputs = outputs.new_run(SEGMENTS_RUN, kpi.run_time)
    run_outputs.write_all({"clustering_funnel": funnel, **model.tables(spark)})
    customers = model.label(usable_records, "int").select(
        *summary.columns, "cluster_id"
    )
    overwrite_csv(run_outputs, LABELLED_CSV, customers)
    mark(spark, f"{summary_path}/{_SEGMENTED}")
    return customers


def sales_segment_report(
    spark: SparkSession,
    sources: SourcesOrFolder,
    kpi: KpiSettings = KpiSettings(),
    segments: SegmentSettings = SegmentSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Segment customers from the sales tables and return the report metrics in one long-format table.

    The labels match those of ``sales_to_segments``. They go to a new directory named by run time,
    alongside the model and the individual reports, including the scatter points.
    """
    run_outputs = Outputs(spark, output_dir).new_run(
        "sales_segment_report", kpi.run_time
    )
    summary = materialize(build_kpi_summary(NetSales.read(spark, sources, kpi)))
    _segment_with_reports(summary, segments, run_outputs)
    profile = run_outputs.read("cluster_profile")
    means = explode_records(
        {"feature": F.lit(name), "mean": f"mean_{name}"} for name in segments.features
    )
    column_renames = {"feature_a": "feature", "feature_b": "other_feature"}
    reports = {
        "correlation": (
            run_outputs.read("feature_correlation").withColumnsRenamed(column_renames),
            "correlation",
        ),
        "variance": (run_outputs.read("feature_variance"), "variance"),
        "inertia": (run_outputs.read("elbow_curve"), "inertia"),
        "customers": (profile, "customers"),
        "total_spend": (profile, "sum_ttl_spend"),
        "mean": (profile.select("cluster_id", means), "mean"),
        "range": (run_outputs.read("feature_range_across_clusters"), "feature_range"),
    }
    metrics = union_all(
        table.withColumns(
            {"report": F.lit(report), "figure": F.col(column).cast("double")}
        )
        for report, (table, column) in reports.items()
    )
    return metrics.select(
        "report", "k", "cluster_id", "feature", "other_feature", "figure"
    )


def elbow_curve(
    spark: SparkSession,
    sources: SourcesOrFolder,
    segments: SegmentSettings = SegmentSettings(),
) -> DataFrame:
    """Return the inertia for each k up to ``max_k``, to help choose the number of segments."""
    customers = materialize(load_exported_customers(spark, sources, segments.features))
    return _build_elbow_curve(
        spark, sweep_k(customers, segments, segments.elbow_ks), segments
    )


def cluster_profile(
    spark: SparkSession,
    sources: SourcesOrFolder,
    segments: SegmentSettings = SegmentSettings(),
) -> DataFrame:
    """Return each fitted segment's size, feature means and total spend."""
    customers, model = _fit_export_segments(spark, sources, segments)
    return stats.profile_clusters(model.label(customers, "int"), segments.features)


def cluster_centroids(
    spark: SparkSession,
    sources: SourcesOrFolder,
    segments: SegmentSettings = SegmentSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Write the fitted centroids in standardised and original units, and save the model for scoring."""
    _, model = _fit_export_segments(spark, sources, segments)
    centroids = model.centroids(spark)
    Outputs(spark, output_dir).write_all(
        {"cluster_centroids": centroids, **model.tables(spark)}
    )
    return centroids


def feature_range_across_clusters(
    spark: SparkSession,
    sources: SourcesOrFolder,
    segments: SegmentSettings = SegmentSettings(),
) -> DataFrame:
    """Return each feature's range across the fitted centroids, in original units."""
    _, model = _fit_export_segments(spark, sources, segments)
    return stats.compute_feature_ranges(model.centroids(spark))


def segment_scatter(
    spark: SparkSession,
    sources: SourcesOrFolder,
    segments: SegmentSettings = SegmentSettings(),
) -> DataFrame:
    """Return the distinct recency-versus-tenure scatter points of the fitted segments, with counts."""
    customers, model = _fit_export_segments(spark, sources, segments)
    return stats.compute_scatter_points(
        model.label(customers, "int"), segments.features
    )


def warm_start_segments(
    spark: SparkSession,
    sources: SourcesOrFolder,
    segments: SegmentSettings = SegmentSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Refit from existing centroids so that results are reproducible and cluster IDs stay stable.

    The new model is saved; pass its directory as ``model_dir`` to warm-start the next refit.
    """
    customers, initial_model = load_labelled_export(spark, sources, segments)
    if (
        segments.model_dir
        and (scaler := Scaler.fit(customers, initial_model.features)).row_count
    ):
        initial_model = initial_model.rescaled(scaler)
    model, iterations = refit_model(customers, initial_model, segments)
    Outputs(spark, output_dir).write_all(model.tables(spark))
    labels = model.label(customers).select(
        "line_id", "clt_id", "cluster_id", "squared_distance"
    )
    return labels.withColumn("rounds", F.lit(iterations))


def auto_k_segments(
    spark: SparkSession,
    sources: SourcesOrFolder,
    segments: SegmentSettings = SegmentSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Select k with the elbow method, save the curve and model, and label the customers."""
    customers = materialize(load_exported_customers(spark, sources, segments.features))
    fits = sweep_k(customers, segments, segments.elbow_ks)
    validate_segment_count(fits[segments.max_k].model, segments.max_k)
    best_k = find_elbow({k: fit.inertia for k, fit in fits.items()})
    model = fits[best_k].model
    tables = {
        "elbow_curve": _build_elbow_curve(spark, fits, segments),
        **model.tables(spark),
    }
    Outputs(spark, output_dir).write_all(tables)
    labelled = model.label(customers, "int").withColumn("k", F.lit(best_k))
    return labelled.select("line_id", "clt_id", "k", "cluster_id")


def per_store_segments(
    spark: SparkSession,
    sources: SourcesOrFolder,
    segments: SegmentSettings = SegmentSettings(),
) -> DataFrame:
    """Segment customers by fitting a separate scaler and model for each main store."""
    customers = materialize(
        load_exported_customers(spark, sources, segments.features, also=["main_store"])
    )
    labelled = label_per_group(customers, "main_store", segments)
    return labelled.select("line_id", "clt_id", "main_store", "cluster_id")


def clipped_feature_segments(
    spark: SparkSession,
    sources: SourcesOrFolder,
    kpi: KpiSettings = KpiSettings(),
    segments: SegmentSettings = SegmentSettings(),
    tail_percent: int = 1,
) -> DataFrame:
    """Segment sales customers on winsorised features so outliers do not form their own segment."""
    customers = materialize(
        load_sales_customers(spark, sources, kpi, segments.features)
    )
    clipped = clip(customers, segments.features, tail_percent, 100 - tail_percent)
    return (
        fit_segments(clipped, segments)
        .label(clipped, "int")
        .select(*clipped.columns, "cluster_id")
    )


def segment_stability(
    spark: SparkSession,
    sources: SourcesOrFolder,
    segments: SegmentSettings = SegmentSettings(),
    refits: int = 5,
) -> DataFrame:
    """Fit the segments with several seeds and measure pairwise agreement between the assignments.

    Returns one row per seed pair, with both fits' inertia. An ``adjusted_rand_index`` near 1 means
    the segments reflect real structure; a low value at similar inertia means they depend on the seed.
    """
    if refits < 2:
        raise ValueError("agreement needs at least two fits")
    customers = materialize(load_exported_customers(spark, sources, segments.features))
    seeds = range(segments.seed, segments.seed + refits)
    fits = {
        seed: fit
        for (_, seed), fit in fit_models(
            customers, segments, [segments.k], seeds
        ).items()
    }
    labelled = fits[segments.seed].model.scaler.standardize(customers)
    label_cols = {seed: f"label_{index}" for index, seed in enumerate(seeds)}
    for seed, name in label_cols.items():
        labelled = (
            fits[seed].model.assign(labelled).withColumnRenamed("cluster_id", name)
        )
    pair_scores = stats.agreement(labelled, label_cols)
    inertias = F.lit([fits[seed].inertia for seed in seeds])
    inertia_cols = {
        f"inertia_{side}": F.get(inertias, F.col(side) - segments.seed) for side in "ab"
    }
    return pair_scores.withColumns(inertia_cols).withColumnsRenamed(
        {"a": "seed_a", "b": "seed_b"}
    )
