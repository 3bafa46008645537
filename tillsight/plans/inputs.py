"""Customer and model loaders shared by the feature, segmentation and scoring jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators.features import Scaler, is_complete, filter_usable_records
from tillsight.operators.net_sales import NetSales
from tillsight.operators.segment_model import SegmentModel, read_centres
from tillsight.operators.summary import compute_customer_kpis
from tillsight.settings import KpiSettings, SegmentSettings
from tillsight.sources.folders import is_finished, mark_finished, materialize
from tillsight.sources.kpi_export import export_records, parse_records
from tillsight.sources.outputs import Outputs
from tillsight.sources.tables import SourcesOrFolder, read_table


def parse_usable_records(
    lines_df: DataFrame, features: Sequence[str], also: Sequence[str] = ()
) -> DataFrame:
    """Parse ``line_id``, ``clt_id``, features and ``also`` from lines eligible for segmentation."""
    return filter_usable_records(
        parse_records(lines_df, ["clt_id", *features, *also]), features
    )


def load_exported_customers(
    spark: SparkSession,
    sources: SourcesOrFolder,
    features: Sequence[str],
    also: Sequence[str] = (),
) -> DataFrame:
    """Load the usable export records. Callers that reuse the result should materialize it first."""
    return filter_usable_records(
        export_records(spark, sources, ["clt_id", *features, *also]), features
    )


def load_sales_customers(
    spark: SparkSession,
    sources: SourcesOrFolder,
    kpi: KpiSettings,
    features: Sequence[str],
) -> DataFrame:
    """Compute features per ``clt_id`` from the sales tables, dropping incomplete records."""
    customers_df = compute_customer_kpis(NetSales.read(spark, sources, kpi))
    return customers_df.filter(is_complete(features)).select("clt_id", *features)


def hand_set_model(
    sources: SourcesOrFolder, customers_df: DataFrame, features: Sequence[str]
) -> SegmentModel:
    """Build a model from the ``start_centres`` centroids and a scaler fitted on ``customers_df``."""
    centroids = read_centres(
        read_table(customers_df.sparkSession, sources, "start_centres"), features
    )
    return SegmentModel(Scaler.fit(customers_df, features), centroids)


def load_segment_model(
    spark: SparkSession, sources: SourcesOrFolder, segments: SegmentSettings
) -> SegmentModel:
    """Load the model from ``segments.model_dir``, or use ``hand_set_model`` on the export if unset."""
    if segments.model_dir:
        return SegmentModel.load(spark, segments.model_dir)
    customers_df = load_exported_customers(spark, sources, segments.features)
    return hand_set_model(sources, customers_df, segments.features)


def load_pinned_model(
    outputs: Outputs, name: str, sources: SourcesOrFolder, segments: SegmentSettings
) -> SegmentModel:
    """Load the segment model, pinned when records first arrive so later data cannot change it."""
    spark = outputs.spark
    model_dir = outputs.path(name)
    if is_finished(spark, model_dir):
        return SegmentModel.load(spark, model_dir)
    model = load_segment_model(spark, sources, segments)
    if model.scaler.row_count:
        Outputs(spark, model_dir).write_all(model.tables(spark))
        mark_finished(spark, model_dir)
    return model


def label_sales_customers(
    net_sales: NetSales, sources: SourcesOrFolder, segments: SegmentSettings
) -> DataFrame:
    """Return ``clt_id`` and ``cluster_id`` for the sales customers the segment model can label."""
    customers_df = compute_customer_kpis(net_sales)
    labelled_df = load_segment_model(
        customers_df.sparkSession, sources, segments
    ).label(customers_df)
    return materialize(labelled_df.select("clt_id", "cluster_id")).dropna(
        subset="cluster_id"
    )


def load_labelled_export(
    spark: SparkSession,
    sources: SourcesOrFolder,
    segments: SegmentSettings,
    also: Sequence[str] = (),
) -> tuple[DataFrame, SegmentModel]:
    """Parse the usable export records once, label them and return them with the segment model."""
    saved_model = (
        SegmentModel.load(spark, segments.model_dir) if segments.model_dir else None
    )
    features = saved_model.features if saved_model else segments.features
    customers_df = materialize(load_exported_customers(spark, sources, features, also))
    model = saved_model or hand_set_model(sources, customers_df, features)
    return model.label(customers_df), model
