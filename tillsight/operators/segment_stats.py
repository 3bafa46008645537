"""Segment profiles and cluster evaluation metrics, computed from labelled rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.columns import explode_records, alias_columns
from tillsight.functions.geometry import (
    centres_literal,
    feature_moments,
    squared_distances,
    scaled_column_names,
)


def profile_clusters(
    labelled_df: DataFrame, features: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return each cluster's size, any ``extra_aggs``, feature means and total spend."""
    return labelled_df.groupBy("cluster_id").agg(
        F.count("*").alias("customers"),
        *extra_aggs,
        *alias_columns({f"mean_{feature}": F.avg(feature) for feature in features}),
        F.sum("ttl_spend").alias("sum_ttl_spend"),
    )


def compute_scatter_points(
    labelled_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Count customers by the first two features and cluster, for a scatter plot."""
    return labelled_df.groupBy(*features[:2], "cluster_id").agg(
        F.count("*").alias("customers")
    )


def compute_feature_ranges(centroids: DataFrame) -> DataFrame:
    """Return the minimum, maximum and range of ``centre`` for each ``feature``."""
    low, high = F.min("centre"), F.max("centre")
    measures = {"min_centre": low, "max_centre": high, "feature_range": high - low}
    return centroids.groupBy("feature").agg(*alias_columns(measures))


def compute_feature_separation(
    labelled_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return the range of cluster means and between-cluster variance per standardised feature."""
    means = {feature: F.avg(f"z_{feature}") for feature in features}
    clusters = labelled_df.groupBy("cluster_id").agg(
        F.count("*").alias("size"), *alias_columns(means)
    )
    size = F.col("size")
    separation_df = clusters.agg(
        *alias_columns({f"range_{f}": F.max(f) - F.min(f) for f in features}),
        *alias_columns(
            {f"share_{f}": F.sum(F.pow(f, 2) * size) / F.sum(size) for f in features}
        ),
    )
    feature_records = explode_records(
        {
            "feature": F.lit(f),
            "range_in_std": f"range_{f}",
            "explained_share": f"share_{f}",
        }
        for f in features
    )
    return separation_df.select(feature_records).orderBy(
        F.desc("explained_share"), "feature"
    )


def compute_silhouette_scores(
    labelled_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return each cluster's mean silhouette (squared Euclidean) and count of negative scores.

    A row's mean squared distance to a cluster is its squared distance to the cluster's mean plus
    the cluster's variance. This gives an exact result in two passes, without pairwise distances.
    """
    clusters = (
        labelled_df.groupBy("cluster_id")
        .agg(*feature_moments(scaled_column_names(features)))
        .collect()
    )
    centre_distances = squared_distances(
        features, centres_literal(cluster.means for cluster in clusters)
    )
    null_distance = F.lit(None).cast("double")
    intra_distances = [null_distance]
    inter_distances = [null_distance]
    for index, (cluster_id, size, _, stds) in enumerate(clusters):
        in_cluster = F.col("cluster_id").eqNullSafe(cluster_id)
        mean_distance = F.get("to_means", index) + sum(std * std for std in stds)
        inter_distances.append(F.when(~in_cluster, mean_distance))
        if size > 1:
            intra_distances.append(
                F.when(in_cluster, mean_distance * (size / (size - 1)))
            )
    a, b = F.col("a"), F.col("b")
    return (
        labelled_df.withColumn("to_means", centre_distances)
        .withColumns(
            {
                "a": F.coalesce(*intra_distances),
                "b": F.array_min(F.array(*inter_distances)),
            }
        )
        .withColumn(
            "silhouette", F.coalesce(F.try_divide(b - a, F.greatest(a, b)), F.lit(0.0))
        )
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("customers"),
            F.avg("silhouette").alias("mean_silhouette"),
            F.count_if(F.col("silhouette") < 0).alias("misfit_rows"),
        )
    )


def agreement(df: DataFrame, label_columns: Mapping[int, str]) -> DataFrame:
    """Measure agreement for each pair of label columns ``a`` and ``b``, ignoring label numbering.

    ``adjusted_rand_index`` is 1 for identical clusterings and about 0 for independent ones.
    ``kept_together_share`` is the share of rows with their ``a`` cluster's most common ``b`` label.
    Both come from contingency counts computed in one pass, without pairwise row comparisons.
    """
    label_counts = df.groupBy(F.array(*label_columns.values()).alias("labels")).count()
    label_pairs = explode_records(
        {
            "a": F.lit(a),
            "b": F.lit(b),
            "in_a": F.get("labels", i),
            "in_b": F.get("labels", j),
        }
        for (i, a), (j, b) in combinations(enumerate(label_columns), 2)
    )
    n = F.col("n")
    window_a = Window.partitionBy("a", "b", "in_a")
    window_b = Window.partitionBy("a", "b", "in_b")
    contingency_df = (
        label_counts.select("count", label_pairs)
        .groupBy("a", "b", "in_a", "in_b")
        .agg(F.sum("count").alias("n"))
        .withColumns(
            {"size_a": F.sum(n).over(window_a), "size_b": F.sum(n).over(window_b)}
        )
        .withColumn("majority", F.row_number().over(window_a.orderBy(n.desc())) == 1)
    )
    num_customers = F.sum(n)
    pairs_both, pairs_a, pairs_b = (
        F.sum(n * (F.col(size) - 1.0)) for size in ("n", "size_a", "size_b")
    )
    expected_pairs = F.try_divide(
        pairs_a * pairs_b, num_customers * (num_customers - 1.0)
    )
    ari = F.try_divide(
        pairs_both - expected_pairs, (pairs_a + pairs_b) / 2 - expected_pairs
    )
    return contingency_df.groupBy("a", "b").agg(
        num_customers.alias("customers"),
        F.coalesce(ari, F.lit(1.0)).alias("adjusted_rand_index"),
        (F.sum(F.when(F.col("majority"), n)) / num_customers).alias(
            "kept_together_share"
        ),
    )
