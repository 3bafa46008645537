"""Parse manually exported KPI files into typed records and rejected lines."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.cells import as_date, as_number, as_text, split_cells
from tillsight.functions.columns import first_match, alias_columns
from tillsight.sources.binding import NAME_NORMALIZATION, normalize_column_name
from tillsight.sources.folders import materialize
from tillsight.sources.schemas import (
    DATE_FIELDS,
    NUMBER_FIELDS,
    SUMMARY_FIELDS,
    TEXT_FIELDS,
)
from tillsight.sources.tables import Sources, SourcesOrFolder, read_table, stream_table

_HEADER_PREFIX = "clt_id,"

_FIELDS_BY_TYPE = {"texts": TEXT_FIELDS, "dates": DATE_FIELDS, "numbers": NUMBER_FIELDS}
_PARSERS_BY_TYPE = {"texts": as_text, "dates": as_date, "numbers": as_number}


def _read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw CSV lines, materialized for stable IDs. Each file's first line has its lowest ID."""
    lines = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.col("value").alias("line_text"),
    )
    # Spark reads a large file's blocks in any order, so offset the IDs of all but the first block.
    id_offset = F.when(F.col("file_block_start") > 0, 2**62).otherwise(0)
    line_id = (F.col("line_id") + id_offset).alias("line_id")
    return materialize(
        lines.select(line_id, F.col("file_path").alias("file_name"), "line_text")
    )


def _validate_and_drop_headers(lines: DataFrame) -> DataFrame:
    """Drop header lines, raising ValueError if any field is not in its declared position."""
    layouts = infer_file_layouts(lines).filter(
        F.col("missing_fields") < len(SUMMARY_FIELDS)
    )
    layouts = materialize(layouts.select("file_name", "header", "moved_fields"))
    if reordered := layouts.filter(F.col("moved_fields") > 0).first():
        raise ValueError(
            f"{reordered.file_name} has moved columns; use kpi_export_file_intake"
        )
    headers = layouts.select(F.col("header").alias("line_text")).distinct()
    return lines.join(headers, "line_text", "left_anti").select(*lines.columns)


def _repartition_if_small(lines: DataFrame, table: DataFrame) -> DataFrame:
    """Repartition input with too few splits to use all cores; parsing costs more than a shuffle."""
    parallelism = table.sparkSession.sparkContext.defaultParallelism
    has_few_splits = 1 < table.rdd.getNumPartitions() <= parallelism
    return lines.repartition(parallelism, "line_id") if has_few_splits else lines


def read_export_lines(
    spark: SparkSession, sources: SourcesOrFolder, any_order: bool = False
) -> DataFrame:
    """Read ``line_id``, ``file_name`` and ``line_text`` from the kpi_export table or raw CSV files.

    Raw files whose columns are not in the declared order raise an error unless ``any_order`` is set.
    """
    if export_path := Sources.of(sources).export_files:
        lines = _read_raw_lines(spark, export_path)
        lines = lines if any_order else _validate_and_drop_headers(lines)
    else:
        lines = read_table(spark, sources, "kpi_export")
    return _repartition_if_small(lines, lines)


def export_records(
    spark: SparkSession,
    sources: SourcesOrFolder,
    fields: Sequence[str] = SUMMARY_FIELDS,
) -> DataFrame:
    """Read ``line_id`` and the typed ``fields`` from stored records, or parse the export lines."""
    if records_path := Sources.of(sources).export_records:
        return spark.read.parquet(records_path).select(
            "line_id", *dict.fromkeys(fields)
        )
    return parse_records(read_export_lines(spark, sources), fields)


def stream_export_lines(spark: SparkSession, sources: SourcesOrFolder) -> DataFrame:
    """Stream the kpi_export table. Raw files are unsupported, as they lack stable line IDs."""
    sources = Sources.of(sources)
    if sources.export_files or sources.export_records:
        raise ValueError(
            "only the kpi_export table can be streamed, not raw files or records"
        )
    lines = stream_table(spark, sources, "kpi_export")
    return _repartition_if_small(lines, read_table(spark, sources, "kpi_export"))


def _is_blank() -> Column:
    return F.trim("line_text") == ""


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(~_is_blank() & ~F.col("line_text").startswith(_HEADER_PREFIX))


def _evaluate_cell_exprs(
    lines: DataFrame,
    build_exprs: Callable[[Column], dict[str, Column]],
    field_count: Column | int = len(SUMMARY_FIELDS),
) -> DataFrame:
    """Add the columns from ``build_exprs(cells)``, and a rejection ``reason`` for malformed lines.

    The expressions are wrapped in a single-row generator to block predicate pushdown. Catalyst
    would otherwise split the line again for every column used in a downstream filter.
    """

    def build_record(cells: Column) -> Column:
        error_conditions = {
            "broken_quotes": cells.isNull(),
            "wrong_field_count": F.size(cells) != field_count,
        }
        return F.struct(
            *alias_columns(
                {"reason": first_match(error_conditions), **build_exprs(cells)}
            )
        )

    cells = split_cells(F.col("line_text"))
    return lines.select("*", F.inline(F.transform(F.array(cells), build_record)))


def _parse_typed_fields(
    lines: DataFrame,
    fields: Sequence[str],
    get_position: Callable[[str], Column | int] = SUMMARY_FIELDS.index,
    field_count: Column | int = len(SUMMARY_FIELDS),
) -> DataFrame:
    """Parse the typed ``fields`` and add ``reason``. Only malformed lines keep ``line_text``."""
    field_exprs = dict.fromkeys(fields)
    positions_by_type = {}
    for field_type, field_names in _FIELDS_BY_TYPE.items():
        for index, name in enumerate(
            name for name in field_names if name in field_exprs
        ):
            positions_by_type.setdefault(field_type, []).append(get_position(name))
            field_exprs[name] = F.get(field_type, index).alias(name)

    def build_typed_arrays(cells: Column) -> dict[str, Column]:
        return {
            field_type: F.transform(
                F.array(*(F.get(cells, i) for i in positions)),
                _PARSERS_BY_TYPE[field_type],
            )
            for field_type, positions in positions_by_type.items()
        }

    rejected_text = F.when(F.isnotnull("reason"), F.col("line_text")).alias("line_text")
    evaluated = _evaluate_cell_exprs(lines, build_typed_arrays, field_count)
    return evaluated.select(
        "line_id", "file_name", rejected_text, "reason", *field_exprs.values()
    )


def parse_records(
    lines: DataFrame, fields: Sequence[str] = SUMMARY_FIELDS
) -> DataFrame:
    """Parse well-formed lines into ``line_id`` and typed ``fields``. Supports streaming input.

    Missing and unparseable cells become null. All numeric fields are doubles.
    """
    records = _parse_typed_fields(_filter_data_lines(lines), fields).filter(
        F.isnull("reason")
    )
    return records.drop("file_name", "line_text", "reason")


def explode_record_cells(lines: DataFrame) -> DataFrame:
    """Explode well-formed lines into one row per raw ``cell``, with its zero-based ``position``."""
    records = _evaluate_cell_exprs(
        _filter_data_lines(lines), lambda cells: {"cells": cells}
    ).filter(F.isnull("reason"))
    return records.select(F.posexplode("cells").alias("position", "cell"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return malformed lines and unexpected headers, each with its rejection ``reason``.

    Lines without quotes are validated by counting commas, so few lines need to be split.
    """
    text = F.col("line_text")
    comma_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(",")))
    needs_validation = (
        text.startswith(_HEADER_PREFIX)
        | text.contains('"')
        | (comma_count != len(SUMMARY_FIELDS) - 1)
    )
    candidates = lines.filter(
        needs_validation & ~_is_blank() & (text != ",".join(SUMMARY_FIELDS))
    )
    reason = F.when(text.startswith(_HEADER_PREFIX), "unexpected_header").otherwise(
        F.col("reason")
    )
    validated = _evaluate_cell_exprs(candidates, lambda cells: {}).withColumn(
        "reason", reason
    )
    return validated.filter(F.isnotnull("reason"))


def infer_file_layouts(lines: DataFrame) -> DataFrame:
    """Infer each file's column layout from its ``header``, the first non-blank line.

    ``places`` holds each declared field's position among the ``width`` cells, or null if missing.
    Duplicate names resolve to the leftmost. A missing header or one with broken quotes has no cells.
    """
    uppercase, lowercase, ignored_chars = NAME_NORMALIZATION
    cells = F.coalesce(split_cells(F.col("header")), F.array())
    normalized_names = F.transform(
        cells, lambda cell: F.translate(cell, uppercase + ignored_chars, lowercase)
    )
    positions = F.transform(
        F.lit([normalize_column_name(field) for field in SUMMARY_FIELDS]),
        lambda name: F.nullif(
            F.array_position("names", name).cast("int") - 1, F.lit(-1)
        ),
    )
    matched_count = F.size(F.array_compact("places"))
    metrics = {
        "width": F.size("names"),
        "missing_fields": len(SUMMARY_FIELDS) - matched_count,
        "moved_fields": F.size(
            F.filter("places", lambda position, expected: position != expected)
        ),
        "extra_columns": F.size("names") - matched_count,
    }
    return (
        lines.groupBy("file_name")
        .agg(
            F.min_by("line_text", F.when(~_is_blank(), F.col("line_id"))).alias(
                "header"
            )
        )
        .withColumn("names", normalized_names)
        .withColumn("places", positions)
        .select("file_name", "header", "places", *alias_columns(metrics))
    )


def parse_by_layout(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse the files in ``layouts`` by column name, skipping blank lines and headers."""
    lines_with_layout = lines.filter(~_is_blank()).join(layouts, "file_name")
    return _parse_typed_fields(
        lines_with_layout.filter(F.col("line_text") != F.col("header")),
        SUMMARY_FIELDS,
        lambda name: F.get("places", SUMMARY_FIELDS.index(name)),
        F.col("width"),
    )
