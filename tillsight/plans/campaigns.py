"""Campaign targeting lists: customer lapse (churn) risk and item recommendations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.functions.geometry import scaled_column_names
from tillsight.functions.money import percent
from tillsight.functions.periods import month_ends_through
from tillsight.operators.features import Scaler, is_complete
from tillsight.operators.month_ends import build_customer_ledger, compute_features_as_of
from tillsight.operators.net_sales import NetSales
from tillsight.plans.inputs import label_sales_customers
from tillsight.settings import KpiSettings, SegmentSettings
from tillsight.sources.folders import materialize
from tillsight.sources.outputs import Outputs
from tillsight.sources.schemas import FEATURES
from tillsight.sources.tables import SourcesOrFolder, create_small_dataframe


def customer_lapse_risk(
    spark: SparkSession,
    sources: SourcesOrFolder,
    kpi: KpiSettings = KpiSettings(),
    output_dir: str | None = None,
    months: int = 3,
) -> DataFrame:
    """Write each customer's probability of making no visits in the next ``months`` months.

    Trains a logistic regression on the feature snapshot from ``months`` months ago, labeled by
    whether the customer then lapsed. The scaler and weights are written to ``lapse_scaler`` and
    ``lapse_weights``. Customers with missing features are not scored.
    """
    train_date, *_, score_date = month_ends_through(kpi.end_date, months + 1)
    snapshots = compute_features_as_of(
        build_customer_ledger(NetSales.read(spark, sources, kpi)),
        [train_date, score_date],
    )
    snapshots = materialize(snapshots)
    run_date = F.col("run_date")
    lapsed = (F.col("days_since_last_visit") >= (score_date - train_date).days).cast(
        "double"
    )
    labels = snapshots.filter(run_date == score_date).select(
        "clt_id", lapsed.alias("label")
    )
    complete_snapshots = snapshots.filter(is_complete(FEATURES))
    train_df = complete_snapshots.filter(run_date == train_date).join(labels, "clt_id")
    scaler = Scaler.fit(train_df, FEATURES)
    intercept, weights = _fit_logistic(
        scaler.standardize(train_df), scaled_column_names(FEATURES)
    )

    outputs = Outputs(spark, output_dir)
    terms = [("intercept", intercept), *zip(FEATURES, weights)]
    outputs.write_all(
        {
            "lapse_scaler": scaler.to_table(spark),
            "lapse_weights": create_small_dataframe(
                spark, terms, "term string, weight double"
            ),
        }
    )
    log_odds = sum(
        (
            F.col(name) * weight
            for name, weight in zip(scaled_column_names(FEATURES), weights)
        ),
        intercept,
    )
    scores = scaler.standardize(
        complete_snapshots.filter(run_date == score_date)
    ).select(
        "clt_id",
        "main_store",
        "clt_type",
        (1 / (1 + F.exp(-log_odds))).alias("lapse_probability"),
    )
    return outputs.store("customer_lapse_risk", scores)


def _fit_logistic(
    df: DataFrame, feature_cols: Sequence[str]
) -> tuple[float, list[float]]:
    """Fit an L2-regularized logistic regression and return its intercept and weights.

    Minimizes the summed log loss plus half the sum of squared weights.
    """
    label_counts = dict(df.groupBy("label").count().collect())
    if len(label_counts) < 2:
        raise ValueError(
            "learning needs both customers who lapsed and customers who came back"
        )
    train_df = df.select(
        "label", array_to_vector(F.array(*feature_cols)).alias("features")
    )
    # MLlib averages the loss, so the penalty is divided by the number of rows too.
    estimator = LogisticRegression(
        regParam=1 / sum(label_counts.values()), standardization=False, tol=1e-9
    )
    model = estimator.fit(train_df)
    return model.intercept, model.coefficients.toArray().tolist()


def customer_item_offers(
    spark: SparkSession,
    sources: SourcesOrFolder,
    kpi: KpiSettings = KpiSettings(),
    segments: SegmentSettings = SegmentSettings(),
    output_dir: str | None = None,
    offers: int = 5,
) -> DataFrame:
    """Write each customer's top unpurchased items, ranked by buyer count within their segment.

    To avoid joining every customer to every candidate item, items are ranked once per segment. A
    customer's offers are the top ranks that remain after removing those of their purchased items.
    """
    net_sales = NetSales.read(spark, sources, kpi)
    labels = label_sales_customers(net_sales, sources, segments)
    item_keys = ["cluster_id", "item_detail_id"]
    purchases = net_sales.weighted_lines(labels).filter(F.col("ttl_dollars") > 0)
    customer_items = materialize(purchases.select("clt_id", *item_keys).distinct())
    # Each window partition and each customer's rank list is bounded by the size of the item master.
    popularity_window = Window.partitionBy("cluster_id").orderBy(
        F.desc("segment_buyers"), "item_detail_id"
    )
    ranked_items = materialize(
        customer_items.groupBy(*item_keys)
        .agg(F.count("*").alias("segment_buyers"))
        .withColumn("rank", F.row_number().over(popularity_window))
        .join(labels.groupBy("cluster_id").count(), "cluster_id")
        .withColumn("buyer_pct", percent("segment_buyers", "count"))
    )
    purchased_ranks = (
        customer_items.join(ranked_items, item_keys)
        .groupBy("clt_id")
        .agg(F.collect_list("rank").alias("ranks"))
    )
    excluded_ranks = F.coalesce("ranks", F.array())
    candidate_ranks = F.sequence(F.lit(1), F.size(excluded_ranks) + offers)
    recommended_ranks = F.slice(
        F.array_except(candidate_ranks, excluded_ranks), 1, offers
    )
    recommendations = (
        labels.join(purchased_ranks, "clt_id", "left")
        .select(
            "clt_id",
            "cluster_id",
            F.posexplode(recommended_ranks).alias("place", "rank"),
        )
        .join(ranked_items, ["cluster_id", "rank"])
        .withColumn("offer_rank", F.col("place") + 1)
        .select("clt_id", "offer_rank", *item_keys, "segment_buyers", "buyer_pct")
    )
    return Outputs(spark, output_dir).store("customer_item_offers", recommendations)
