"""Load and validate manually exported KPI files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.cells import as_date, as_number, is_missing
from tillsight.functions.columns import alias_columns
from tillsight.functions.money import growth_rate
from tillsight.sources.folders import materialize
from tillsight.sources.kpi_export import (
    read_export_lines,
    parse_records,
    explode_record_cells,
    rejected_lines,
)
from tillsight.sources.outputs import Outputs
from tillsight.sources.schemas import DATE_FIELDS, SUMMARY_FIELDS, TEXT_FIELDS
from tillsight.sources.tables import SourcesOrFolder, create_small_dataframe

# Rounding tolerance for comparisons, since exported values have at least two decimal places.
HALF_A_CENT = 0.005

_RULE_FIELDS = (
    "clt_id",
    "ttl_spend",
    "ttl_visit",
    "first_visit",
    "last_visit",
    "customer_tenure_days",
    "avg_spend_per_visit",
    "last3_months_spend",
    "prior3_months_spend",
    "last6_months_spend",
    "prior6_months_spend",
    "last3_months_growth_ratio",
    "last6_months_growth_ratio",
)


def kpi_export_load(
    spark: SparkSession, sources: SourcesOrFolder, output_dir: str | None = None
) -> DataFrame:
    """Load the exported files into a typed table and quarantine malformed lines."""
    outputs = Outputs(spark, output_dir)
    lines = read_export_lines(spark, sources)
    outputs.write_all(
        {
            "kpi_export_records": parse_records(lines),
            "kpi_export_quarantine": rejected_lines(lines),
        }
    )
    return outputs.read("kpi_export_records")


def kpi_export_field_audit(spark: SparkSession, sources: SourcesOrFolder) -> DataFrame:
    """Profile each exported field: missing, unparseable and valid cell counts, and numeric range."""
    cell, position = F.col("cell"), F.col("position")
    is_text = position.isin([SUMMARY_FIELDS.index(name) for name in TEXT_FIELDS])
    is_date = position.isin([SUMMARY_FIELDS.index(name) for name in DATE_FIELDS])
    is_parseable = F.when(is_text, ~is_missing(cell)).when(
        is_date, F.isnotnull(as_date(cell))
    )
    valid, missing = F.col("good"), F.col("missing")
    count_aggs = {
        "missing_cells": F.count_if(missing),
        "unreadable_cells": F.count_if(~valid & ~missing),
        "good_cells": F.count_if(valid),
    }
    range_aggs = {"min_value": F.min("number"), "max_value": F.max("number")}
    field_stats = (
        explode_record_cells(read_export_lines(spark, sources))
        .withColumn("number", F.when(~is_text & ~is_date, as_number(cell)))
        .withColumn("good", is_parseable.otherwise(F.isnotnull("number")))
        .withColumn("missing", ~valid & is_missing(cell))
        .groupBy("position")
        .agg(*alias_columns(count_aggs | range_aggs))
    )
    fields = create_small_dataframe(
        spark, enumerate(SUMMARY_FIELDS), "position int, field string"
    )
    return (
        fields.join(field_stats, "position", "left")
        .drop("position")
        .fillna(0, list(count_aggs))
    )


def _build_violation_conditions() -> dict[str, Column]:
    """Map each rule to a condition that is true when a record's fields are inconsistent."""
    last3_spend = F.col("last3_months_spend")
    prior3_spend = F.col("prior3_months_spend")
    visits = F.col("ttl_visit")
    rules = {
        "half_year_sum": ("last6_months_spend", last3_spend + prior3_spend),
        "tenure": ("customer_tenure_days", F.datediff("last_visit", "first_visit")),
        "spend_per_visit": (
            "avg_spend_per_visit",
            F.when(visits > 0, F.try_divide("ttl_spend", visits)),
        ),
        "growth_3m": (
            "last3_months_growth_ratio",
            growth_rate(last3_spend, prior3_spend),
        ),
        "growth_6m": (
            "last6_months_growth_ratio",
            growth_rate("last6_months_spend", "prior6_months_spend"),
        ),
    }
    return {
        rule: F.abs(F.col(field) - expected) > HALF_A_CENT
        for rule, (field, expected) in rules.items()
    }


def kpi_export_rule_violations(
    spark: SparkSession, sources: SourcesOrFolder
) -> DataFrame:
    """List exported records that violate the KPI definitions or have a duplicate customer ID."""
    rule_names = F.array(
        *(
            F.when(is_violated, rule)
            for rule, is_violated in _build_violation_conditions().items()
        )
    )
    records = parse_records(read_export_lines(spark, sources), _RULE_FIELDS)
    violated_rules = F.array_compact(rule_names).alias("rules")
    rule_results = materialize(records.select("line_id", "clt_id", violated_rules))
    violations = rule_results.select(
        "line_id", F.explode("rules").alias("rule_name"), "clt_id"
    )

    # Materialize the IDs so that Spark knows their size and can split skewed join partitions.
    duplicate_ids = materialize(
        rule_results.groupBy("clt_id").count().filter(F.col("count") > 1)
    )
    duplicates = rule_results.join(duplicate_ids, "clt_id", "left_semi").select(
        "line_id", "clt_id"
    )
    return violations.unionByName(
        duplicates.withColumn("rule_name", F.lit("repeated_id"))
    )
