"""Score customers from the sales tables with an existing model and track their segments over time."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.functions.kpis import is_identified
from tillsight.functions.money import percent, safe_divide, to_dollars, sum_or_zero
from tillsight.functions.periods import month_ends_through
from tillsight.operators.history import SegmentHistory
from tillsight.operators.month_ends import build_customer_ledger, compute_features_as_of
from tillsight.operators.net_sales import NetSales
from tillsight.operators.segment_model import SegmentModel
from tillsight.operators.summary import compute_customer_kpis
from tillsight.plans.inputs import (
    load_pinned_model,
    load_segment_model,
    label_sales_customers,
)
from tillsight.relational import get_top_n_per_group
from tillsight.settings import KpiSettings, SegmentSettings
from tillsight.sources.folders import materialize
from tillsight.sources.outputs import Outputs
from tillsight.sources.tables import SourcesOrFolder


def score_sales_customers(
    spark: SparkSession,
    sources: SourcesOrFolder,
    kpi: KpiSettings = KpiSettings(),
    segments: SegmentSettings = SegmentSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Write a segment label for each customer in the sales tables, or null if a feature is missing.

    The scaler and centroids are loaded from their tables. If ``model_dir`` is unset, the predefined
    model is first saved alongside the labels so that they can always be traced back to it.
    """
    outputs = Outputs(spark, output_dir)
    model_dir = segments.model_dir or outputs.path("hand_set_model")
    if not segments.model_dir:
        Outputs(spark, model_dir).write_all(
            load_segment_model(spark, sources, segments).tables(spark)
        )
    model = SegmentModel.load(spark, model_dir)
    labelled = model.label(compute_customer_kpis(NetSales.read(spark, sources, kpi)))
    labels = labelled.select(
        "clt_id", "main_store", "clt_type", "cluster_id", "squared_distance"
    )
    return outputs.store("customer_segment_labels", labels)


def segment_migration(
    spark: SparkSession,
    sources: SourcesOrFolder,
    kpi: KpiSettings = KpiSettings(),
    segments: SegmentSettings = SegmentSettings(),
    months: int = 3,
) -> DataFrame:
    """Count customer transitions between segments over ``months`` months up to the latest month end."""
    from_date, *_, to_date = month_ends_through(kpi.end_date, months + 1)
    snapshots = compute_features_as_of(
        build_customer_ledger(NetSales.read(spark, sources, kpi)), [from_date, to_date]
    )
    cluster_id = F.col("cluster_id")
    run_date = F.col("run_date")
    from_cluster_size = F.sum("customers").over(Window.partitionBy("from_cluster"))
    return (
        load_segment_model(spark, sources, segments)
        .label(snapshots)
        .groupBy("clt_id")
        .agg(
            F.max(F.when(run_date == from_date, cluster_id)).alias("from_cluster"),
            F.max(F.when(run_date == to_date, cluster_id)).alias("to_cluster"),
        )
        .groupBy("from_cluster", "to_cluster")
        .agg(F.count("*").alias("customers"))
        .withColumn("share_pct", percent("customers", from_cluster_size))
    )


def segment_backtest(
    spark: SparkSession,
    sources: SourcesOrFolder,
    kpi: KpiSettings = KpiSettings(),
    segments: SegmentSettings = SegmentSettings(),
    months: int = 3,
) -> DataFrame:
    """Label customers as of a past month end and report each segment's subsequent activity.

    Actionable segments should differ in retention and spend during the holdout period. Labels use
    no sales after the cutoff date. Customers with a missing feature have a null ``cluster_id``.
    """
    cutoff_date, *_, holdout_end = month_ends_through(kpi.end_date, months + 1)
    net_sales = NetSales.read(spark, sources, replace(kpi, end_date=cutoff_date))
    holdout_spend = (
        NetSales.of(
            net_sales.tables,
            replace(kpi, start_date=cutoff_date + timedelta(1), end_date=holdout_end),
        )
        .receipts()
        .filter(is_identified())
        .groupBy("clt_id")
        .agg(sum_or_zero("ttl_cents").alias("later_cents"))
    )
    customer_count = F.count("*")
    retained_count = F.count("later_cents")
    return (
        load_segment_model(spark, sources, segments)
        .label(compute_features_as_of(build_customer_ledger(net_sales), [cutoff_date]))
        .join(holdout_spend, "clt_id", "left")
        .groupBy("cluster_id")
        .agg(
            customer_count.alias("customers"),
            percent(retained_count, customer_count).alias("returned_pct"),
            to_dollars(sum_or_zero("later_cents")).alias("later_spend"),
            safe_divide(sum_or_zero("later_cents"), 100 * customer_count).alias(
                "later_spend_per_customer"
            ),
        )
    )


def segment_history_merge(
    spark: SparkSession,
    sources: SourcesOrFolder,
    kpi: KpiSettings = KpiSettings(),
    segments: SegmentSettings = SegmentSettings(),
    output_dir: str | None = None,
    months: int = 12,
) -> DataFrame:
    """Incrementally merge the latest month-end snapshots into the customer segment history.

    Months already in the history are skipped, so a monthly run computes one month. The model is
    saved with the first month and reused for all later months.
    """
    outputs = Outputs(spark, output_dir).pinned_to("segment_history", kpi.rules)
    history = SegmentHistory(outputs)
    if pending_months := history.pending(month_ends_through(kpi.end_date, months)):
        model = load_pinned_model(outputs, "segment_history_model", sources, segments)
        snapshots = compute_features_as_of(
            build_customer_ledger(NetSales.read(spark, sources, kpi)), pending_months
        )
        history.merge(model.label(snapshots), pending_months)
    return history.read()


def segment_top_items(
    spark: SparkSession,
    sources: SourcesOrFolder,
    kpi: KpiSettings = KpiSettings(),
    segments: SegmentSettings = SegmentSettings(),
    top: int = 20,
) -> DataFrame:
    """Return each segment's top items by spend. ``lift`` is segment share divided by overall share.

    Counting distinct buyers shuffles one row per customer and item, so it is limited to the top items.
    """
    net_sales = NetSales.read(spark, sources, kpi)
    lines = net_sales.weighted_lines(
        label_sales_customers(net_sales, sources, segments)
    )
    item_keys = ["cluster_id", "item_detail_id"]
    item_totals = materialize(
        lines.groupBy(*item_keys).agg(sum_or_zero("ttl_cents").alias("cents"))
    )
    total_cents = F.sum("cents")
    overall_share = safe_divide(
        total_cents.over(Window.partitionBy("item_detail_id")),
        item_totals.select(total_cents).scalar(),
    )
    item_shares = item_totals.withColumn("overall_share", overall_share)
    order_by = [F.desc("cents"), "item_detail_id"]
    top_items = materialize(
        get_top_n_per_group(item_shares, ["cluster_id"], order_by, top, "item_rank")
    )
    buyer_counts = (
        # The item-only semi join is pushed down to the scan, before the shuffle for the segment join.
        lines.join(top_items, "item_detail_id", "left_semi")
        .join(top_items, item_keys, "left_semi")
        .groupBy(*item_keys)
        .agg(F.count_distinct("clt_id").alias("buyers"))
    )
    cluster_totals = item_totals.groupBy("cluster_id").agg(
        total_cents.alias("cluster_cents")
    )
    report = top_items.join(buyer_counts, item_keys).join(cluster_totals, "cluster_id")
    return report.select(
        "cluster_id",
        "item_rank",
        "item_detail_id",
        to_dollars("cents").alias("item_spend"),
        "buyers",
        safe_divide(safe_divide("cents", "cluster_cents"), "overall_share").alias(
            "lift"
        ),
    )
