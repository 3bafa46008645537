"""Exact ranks and order statistics without a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.columns import sum_columns
from tillsight.sources.folders import materialize


def compute_cumulative_distribution(
    df: DataFrame, measures: Sequence[str], weights: Mapping[str, Column]
) -> DataFrame:
    """Return cumulative distributions, with one row per ``measure`` (column name) and ``value``.

    ``weights`` maps names to expressions to sum, such as 1 per customer. ``<name>`` is the sum at
    the value, ``<name>_through`` the inclusive running sum and ``<name>_total`` the grand total.

    Equal values are aggregated first, so ties cause no skew. The result is range-partitioned; each
    partition computes its own running sum, offset by the totals of the preceding partitions.
    """
    unpivoted = df.withColumns(weights).unpivot(
        list(weights), list(measures), "measure", "value"
    )
    value_totals = unpivoted.groupBy("measure", "value").agg(*sum_columns(weights))
    # Range bounds are sampled, so materialise to give both consumers below the same partitions.
    value_totals = materialize(
        value_totals.repartitionByRange("measure", "value").withColumn(
            "part", F.spark_partition_id()
        )
    )
    measure_window = Window.partitionBy("measure")
    partition_window = Window.partitionBy("measure", "part").orderBy("value")
    offsets, running_sums = {}, {}
    for name in weights:
        offsets[f"{name}_before"] = F.sum(name).over(
            measure_window.orderBy("part")
        ) - F.col(name)
        offsets[f"{name}_total"] = F.sum(name).over(measure_window)
        running_sums[f"{name}_through"] = F.col(f"{name}_before") + F.sum(name).over(
            partition_window
        )
    offsets_df = (
        value_totals.groupBy("measure", "part")
        .agg(*sum_columns(weights))
        .withColumns(offsets)
        .drop(*weights)
    )
    cumulative_df = value_totals.join(offsets_df, ["measure", "part"]).withColumns(
        running_sums
    )
    return cumulative_df.drop("part", *(f"{name}_before" for name in weights))


def compute_exact_percentiles(
    df: DataFrame, measures: Sequence[str], percents: Sequence[int]
) -> dict[str, list]:
    """Return each column's values at the 1-based ascending ranks ceil(n * percent / 100).

    The columns must not contain nulls. If the input is empty, every value is None.
    """
    scaled_rank = F.col("n_through") * 100
    row_count = F.col("n_total")
    value = F.col("value")
    percentiles_df = (
        compute_cumulative_distribution(df, measures, {"n": F.lit(1)})
        .groupBy("measure")
        .agg(
            *(
                F.min(F.when(scaled_rank >= row_count * percent, value))
                for percent in percents
            )
        )
    )
    by_measure = {
        measure: percentiles for measure, *percentiles in percentiles_df.collect()
    }
    return {
        measure: by_measure.get(measure, [None] * len(percents)) for measure in measures
    }
