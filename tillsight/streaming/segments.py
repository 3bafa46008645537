"""Assign customers to segments and update cluster centres as export files arrive."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.columns import alias_columns, sum_columns
from tillsight.functions.geometry import scaled_column_names
from tillsight.operators.ranking import compute_exact_percentiles
from tillsight.operators.segment_model import CENTRES_TABLE, SegmentModel, read_centres
from tillsight.plans.inputs import load_pinned_model, parse_usable_records
from tillsight.relational import cached
from tillsight.settings import SegmentSettings
from tillsight.sources.commits import (
    CUSTOMER_BUCKETS,
    AppendTable,
    KeyedTable,
    customer_bucket,
)
from tillsight.sources.kpi_export import stream_export_lines
from tillsight.sources.outputs import Outputs
from tillsight.sources.tables import SourcesOrFolder
from tillsight.streaming.batches import process_available_batches


def stream_segment_scoring(
    spark: SparkSession,
    sources: SourcesOrFolder,
    segments: SegmentSettings = SegmentSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Score export lines as they arrive, keeping the label of each customer's highest line ID.

    Streaming state holds the latest line per customer, so batches need not look up stored labels.
    """
    outputs = Outputs(spark, output_dir)
    model = load_pinned_model(outputs, "streamed_labels_model", sources, segments)
    labels_table = KeyedTable(
        outputs, "streamed_labels", ["clt_id"], customer_bucket(CUSTOMER_BUCKETS)
    )
    records_df = parse_usable_records(
        stream_export_lines(spark, sources), model.features
    )
    output_columns = ("line_id", "cluster_id", "squared_distance")
    latest_aggs = {name: F.max_by(name, "line_id") for name in output_columns}
    updates_df = (
        model.label(records_df).groupBy("clt_id").agg(*alias_columns(latest_aggs))
    )
    process_available_batches(
        updates_df,
        labels_table,
        lambda batch_df, label: labels_table.upsert(label, batch_df),
    )
    return labels_table.read()


def _split_by_file(lines_df: DataFrame, num_splits: int) -> list[DataFrame]:
    """Split lines into ``num_splits`` file name ranges, or one per file if there are fewer files."""
    percentiles = [100 * i // num_splits for i in range(1, num_splits + 1)]
    boundaries = compute_exact_percentiles(
        lines_df.select("file_name").distinct(), ["file_name"], percentiles
    )
    file_name, splits = F.col("file_name"), []
    for upper_bound in dict.fromkeys(boundaries["file_name"]):
        splits.append(lines_df.filter(file_name <= upper_bound))
        lines_df = lines_df.filter(file_name > upper_bound)
    return splits or [lines_df]


def _update_centres(
    centres_df: DataFrame, model: SegmentModel, lines_df: DataFrame
) -> DataFrame:
    """Update each centre to the running mean of its assigned rows, including the new lines."""
    scaled_columns = scaled_column_names(model.features)
    rows_seen = F.col("rows_seen")
    current_model = replace(model, centres=read_centres(centres_df, scaled_columns))
    assigned_df = current_model.label(
        parse_usable_records(lines_df, model.features)
    ).withColumn("rows_seen", F.lit(1))
    weighted_means = {
        name: F.coalesce(
            F.try_divide(F.sum(rows_seen * F.col(name)), F.sum(rows_seen)), F.max(name)
        )
        for name in scaled_columns
    }
    return (
        centres_df.unionByName(
            assigned_df.filter(F.isnotnull("cluster_id")).select(*centres_df.columns)
        )
        .groupBy("cluster_id")
        .agg(*sum_columns(["rows_seen"]), *alias_columns(weighted_means))
    )


def stream_centre_update(
    spark: SparkSession,
    sources: SourcesOrFolder,
    segments: SegmentSettings = SegmentSettings(),
    output_dir: str | None = None,
    steps: int = 3,
) -> DataFrame:
    """Update the given centres with mini-batch k-means, using each new export record once.

    Centres change only between mini-batches, so each micro-batch is split into up to ``steps``
    mini-batches of whole files, and the centres are saved after each. The stream's checkpoint
    tracks which files are new, so a later export may reuse an earlier export's name.
    """
    if not 1 <= steps <= 100:
        raise ValueError("steps must be between 1 and 100")
    outputs = Outputs(spark, output_dir).pinned_to("learned_centres", steps)
    model = load_pinned_model(outputs, "learned_centres_start", sources, segments)
    centres_table = AppendTable(outputs, "learned_centres")
    initial_centres_df = model.tables(spark)[CENTRES_TABLE].toDF(
        "cluster_id", *scaled_column_names(model.features)
    )

    def get_latest_centres() -> DataFrame:
        if centres_table.labels:
            return centres_table.written_by(centres_table.labels[-1])
        return initial_centres_df.withColumn("rows_seen", F.lit(0))

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            mini_batches = _split_by_file(batch_df, steps)
            step_labels = [
                *(f"{label}-{step}" for step in range(1, len(mini_batches))),
                label,
            ]
            for step_label, lines_df in zip(step_labels, mini_batches):
                centres_table.append(
                    step_label, _update_centres(get_latest_centres(), model, lines_df)
                )

    process_available_batches(
        stream_export_lines(spark, sources), centres_table, process_batch
    )
    return get_latest_centres()
