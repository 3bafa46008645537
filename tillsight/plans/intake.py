"""Ingestion of tables and files whose column names or order differ from the expected schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.columns import alias_columns
from tillsight.functions.money import sum_or_zero
from tillsight.operators.features import is_complete
from tillsight.relational import union_all
from tillsight.settings import SegmentSettings
from tillsight.sources.folders import materialize
from tillsight.sources.kpi_export import (
    read_export_lines,
    infer_file_layouts,
    parse_by_layout,
)
from tillsight.sources.outputs import Outputs
from tillsight.sources.schemas import KPI_COLUMNS, SUMMARY_FIELDS
from tillsight.sources.tables import (
    SourcesOrFolder,
    open_kpi_tables,
    create_small_dataframe,
)


def source_table_intake(spark: SparkSession, sources: SourcesOrFolder) -> DataFrame:
    """Map the KPI job's required columns to their warehouse source columns and profile them.

    All jobs use the same column mapping, so sources that pass this validation work for every job.
    Missing and ambiguous columns are reported together. Strings are profiled with trailing spaces
    trimmed, and each table is scanned once.
    """
    column_mappings, cell_dfs = [], []
    for table, (source_df, binding) in open_kpi_tables(spark, sources).items():
        required_columns = KPI_COLUMNS[table]
        string_values = F.array(
            *(F.col(name).cast("string") for name in required_columns)
        )
        exploded_df = binding.apply(source_df).select(
            F.posexplode(string_values).alias("place", "cell")
        )
        cell_dfs.append(
            exploded_df.withColumn("place", F.col("place") + len(column_mappings))
        )
        column_mappings += [
            (table, name, binding.candidates[name][0].name) for name in required_columns
        ]
    value = F.col("value")
    metrics = {
        "row_count": F.sum("rows"),
        "null_rows": sum_or_zero("rows", value.isNull()),
        "trimmed_rows": F.sum("trimmed"),
        "empty_rows": sum_or_zero("rows", value == ""),
        "distinct_values": F.count(value),
    }
    profile_df = (
        union_all(cell_dfs)
        .groupBy("place", F.rtrim("cell").alias("value"))
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("cell").endswith(" ")).alias("trimmed"),
        )
        .groupBy("place")
        .agg(*alias_columns(metrics))
    )
    mappings_df = create_small_dataframe(
        spark,
        [(position, *mapping) for position, mapping in enumerate(column_mappings)],
        "place int, table_name string, column_name string, source_column string",
    )
    return mappings_df.join(profile_df, "place", "left").fillna(0).drop("place")


def kpi_export_file_intake(
    spark: SparkSession,
    sources: SourcesOrFolder,
    segments: SegmentSettings = SegmentSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest export files by header, in any column order, and return per-file metrics.

    A file is accepted if its header includes the ID and all features. Records from accepted files
    are written to ``kpi_intake_records``, which segmentation reads as ``Sources.export_records``.
    Their malformed lines and the headers of rejected files go to ``kpi_intake_quarantine``.
    """
    outputs = Outputs(spark, output_dir)
    required_columns = ["clt_id", *segments.features]
    lines_df = read_export_lines(spark, sources, any_order=True)
    missing_columns = (
        F.when(F.get("places", SUMMARY_FIELDS.index(name)).isNull(), name)
        for name in required_columns
    )
    files_df = infer_file_layouts(lines_df).withColumn(
        "lacking", F.array_compact(F.array(*missing_columns))
    )
    files_df = materialize(files_df.withColumn("accepted", F.size("lacking") == 0))
    parsed_df = materialize(parse_by_layout(lines_df, files_df.filter("accepted")))
    is_valid = F.isnull("reason")
    malformed_df = parsed_df.filter(~is_valid).select(
        "line_id", "file_name", "line_text", "reason"
    )
    rejection_columns = {
        "line_text": "header",
        "reason": F.lit("missing_columns"),
        "lacking": "lacking",
    }
    rejected_files_df = files_df.filter(~F.col("accepted")).select(
        "file_name", *alias_columns(rejection_columns)
    )
    outputs.write_all(
        {
            "kpi_intake_records": parsed_df.filter(is_valid).select(
                "line_id", *SUMMARY_FIELDS
            ),
            "kpi_intake_quarantine": union_all([malformed_df, rejected_files_df]),
        }
    )
    is_usable = is_valid & is_complete(required_columns)
    metrics = {
        "records": F.count_if(is_valid),
        "rejected_lines": F.count("reason"),
        "usable_rows": F.count_if(is_usable),
        "usable_spend": sum_or_zero("ttl_spend", is_usable),
    }
    accepted_metrics = {
        name: F.when(F.col("accepted"), F.coalesce(name, F.lit(0))) for name in metrics
    }
    layout_columns = ["accepted", "missing_fields", "moved_fields", "extra_columns"]
    metrics_df = parsed_df.groupBy("file_name").agg(*alias_columns(metrics))
    return files_df.join(metrics_df, "file_name", "left").select(
        "file_name", *layout_columns, *alias_columns(accepted_metrics)
    )
