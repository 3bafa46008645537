"""Assign customers to existing centroids without fitting, and profile the resulting segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.functions.columns import alias_columns, sum_columns
from tillsight.functions.kpis import SPEND_BUCKETS
from tillsight.functions.money import percent, sum_or_zero
from tillsight.operators import segment_stats as stats
from tillsight.plans.export import HALF_A_CENT
from tillsight.plans.inputs import load_labelled_export
from tillsight.relational import get_top_n_per_group
from tillsight.settings import SegmentSettings
from tillsight.sources.tables import SourcesOrFolder, create_small_dataframe


def assign_to_centroids(
    spark: SparkSession,
    sources: SourcesOrFolder,
    segments: SegmentSettings = SegmentSettings(),
) -> DataFrame:
    """Assign each usable exported customer to the nearest existing centroid."""
    labelled, _ = load_labelled_export(spark, sources, segments)
    return labelled.select("line_id", "clt_id", "cluster_id", "squared_distance")


def lloyd_step_profile(
    spark: SparkSession,
    sources: SourcesOrFolder,
    segments: SegmentSettings = SegmentSettings(),
) -> DataFrame:
    """Run one k-means iteration and return each cluster's size, inertia and updated feature means."""
    labelled, model = load_labelled_export(spark, sources, segments, also=["ttl_spend"])
    profile = stats.profile_clusters(
        labelled, model.features, F.sum("squared_distance").alias("inertia")
    )
    cluster_ids = create_small_dataframe(spark, zip(model.centres), "cluster_id bigint")
    all_clusters = cluster_ids.join(profile, "cluster_id", "left")
    return all_clusters.fillna(0, ["customers", "inertia", "sum_ttl_spend"])


def segment_store_mix(
    spark: SparkSession,
    sources: SourcesOrFolder,
    segments: SegmentSettings = SegmentSettings(),
) -> DataFrame:
    """Return segment shares per main store. ``lift`` above 1 means a higher share than chain-wide."""
    labelled, _ = load_labelled_export(
        spark, sources, segments, also=["main_store", "ttl_spend"]
    )
    cluster_sizes = dict(labelled.groupBy("cluster_id").count().collect())
    chain_shares = create_small_dataframe(
        spark,
        [
            (cluster_id, 100 * size / sum(cluster_sizes.values()))
            for cluster_id, size in cluster_sizes.items()
        ],
        "cluster_id bigint, chain_share_pct double",
    )
    store_share = percent(
        "customers", F.sum("customers").over(Window.partitionBy("main_store"))
    )
    return (
        labelled.groupBy("main_store", "cluster_id")
        .agg(F.count("*").alias("customers"), *sum_columns(["ttl_spend"]))
        .withColumn("store_share_pct", store_share)
        .join(chain_shares, "cluster_id")
        .withColumn("lift", F.try_divide("store_share_pct", "chain_share_pct"))
        .select(
            "main_store",
            "cluster_id",
            "customers",
            "ttl_spend",
            "store_share_pct",
            "lift",
        )
    )


def segment_price_mix(
    spark: SparkSession,
    sources: SourcesOrFolder,
    segments: SegmentSettings = SegmentSettings(),
) -> DataFrame:
    """Return each price and discount bucket's share of total spend by segment and customer type."""
    bucket_cols = [f"{bucket}_spend" for bucket in SPEND_BUCKETS]
    labelled, _ = load_labelled_export(
        spark, sources, segments, ["clt_type", "ttl_spend", *bucket_cols]
    )
    total_spend = F.sum("ttl_spend")
    divisor = F.when(F.abs(total_spend) > HALF_A_CENT, total_spend)
    return labelled.groupBy("cluster_id", "clt_type").agg(
        F.count("*").alias("customers"),
        total_spend.alias("ttl_spend"),
        *alias_columns(
            {
                f"{bucket}_pct": percent(sum_or_zero(bucket), divisor)
                for bucket in bucket_cols
            }
        ),
    )


def segment_exemplars(
    spark: SparkSession,
    sources: SourcesOrFolder,
    segments: SegmentSettings = SegmentSettings(),
    top: int = 10,
) -> DataFrame:
    """Return the customers nearest each centroid, to help name and interpret the segments."""
    labelled, model = load_labelled_export(spark, sources, segments)
    order_by = ["squared_distance", "line_id"]
    return get_top_n_per_group(
        labelled, ["cluster_id"], order_by, top, "exemplar_rank"
    ).select(
        "cluster_id",
        "exemplar_rank",
        "line_id",
        "clt_id",
        "squared_distance",
        *model.features,
    )


def segment_silhouette(
    spark: SparkSession,
    sources: SourcesOrFolder,
    segments: SegmentSettings = SegmentSettings(),
) -> DataFrame:
    """Compute each segment's exact silhouette score over all customers."""
    labelled, model = load_labelled_export(spark, sources, segments)
    return stats.compute_silhouette_scores(labelled, model.features)


def feature_separation(
    spark: SparkSession,
    sources: SourcesOrFolder,
    segments: SegmentSettings = SegmentSettings(),
) -> DataFrame:
    """Rank features by the ratio of between-segment variance to total variance."""
    labelled, model = load_labelled_export(spark, sources, segments)
    return stats.compute_feature_separation(labelled, model.features)


def segment_scatter_sample(
    spark: SparkSession,
    sources: SourcesOrFolder,
    segments: SegmentSettings = SegmentSettings(),
    per_segment: int = 500,
) -> DataFrame:
    """Sample up to ``per_segment`` customers per segment so small segments stay visible in a plot.

    ``weight`` is the number of customers each point represents. The stratified sample orders rows
    by a seeded hash of ``line_id``, so it is deterministic regardless of partitioning.
    """
    labelled, model = load_labelled_export(spark, sources, segments)
    sample_order = [F.xxhash64("line_id", F.lit(segments.seed)), "line_id"]
    weight = F.col("count") / F.least("count", F.lit(per_segment))
    return (
        get_top_n_per_group(
            labelled, ["cluster_id"], sample_order, per_segment, "place"
        )
        .join(labelled.groupBy("cluster_id").count(), "cluster_id")
        .select(
            "line_id",
            "clt_id",
            "cluster_id",
            *model.features[:2],
            weight.alias("weight"),
        )
    )
