"""The 32-column KPI summary: one row per customer, and one per store for anonymous shoppers."""

from __future__ import annotations

from datetime import date, datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.columns import sum_columns
from tillsight.functions.kpis import (
    SPEND_BUCKETS,
    behaviour_kpis,
    is_anonymous,
    is_identified,
    spend,
    store_standing,
)
from tillsight.functions.money import percent
from tillsight.operators.net_sales import NetSales
from tillsight.operators.rollup import (
    AMOUNTS,
    COUNTS,
    sum_cents,
    rollup,
    build_visit_date_aggregates,
)
from tillsight.sources.schemas import SUMMARY_FIELDS

# Stable key of a summary row. It excludes a customer's main store, which can change.
SUMMARY_KEY = ["clt_id", "anonymous_store"]


def with_summary_key(df: DataFrame) -> DataFrame:
    """Add ``anonymous_store`` (null for identified customers) and drop rows with a null card id."""
    anonymous_store = F.when(is_anonymous(), F.col("store_name"))
    return df.filter(F.isnotnull("clt_id")).withColumn(
        "anonymous_store", anonymous_store
    )


def summarize_rollup(rollup_df: DataFrame, run_time: datetime) -> DataFrame:
    """Aggregate a rollup into the summary fields, keeping ``SUMMARY_KEY`` and the sums in cents.

    One aggregation computes the main store and totals for both customers and anonymous shoppers.
    Visits and items are sums of the rollup's distinct counts, so an item that a customer bought at
    two stores counts twice.
    """
    totals = (
        with_summary_key(rollup_df)
        .groupBy(*SUMMARY_KEY)
        .agg(
            F.min(store_standing()).alias("main"),
            *build_visit_date_aggregates(),
            *sum_cents(AMOUNTS),
            *sum_columns(COUNTS),
        )
    )
    return totals.withColumns(_build_kpi_columns(run_time.date()))


@cache
def _build_kpi_columns(run_date: date) -> dict[str, Column]:
    return {
        **{f"{amount}_spend": spend(amount) for amount in AMOUNTS},
        **{
            f"{name}_spend_pct": percent(f"{name}_cents", "ttl_cents")
            for name in SPEND_BUCKETS
        },
        **behaviour_kpis(F.lit(run_date)),
    }


def build_kpi_summary(net: NetSales) -> DataFrame:
    """Build the 32-column KPI summary."""
    return summarize_rollup(rollup(net), net.settings.run_time).select(*SUMMARY_FIELDS)


def compute_customer_kpis(net: NetSales) -> DataFrame:
    """Return KPIs for identified customers. Catalyst pushes the filter down to the header scan."""
    return build_kpi_summary(net).filter(is_identified())


def compute_receipt_kpis(net: NetSales) -> DataFrame:
    """Return ``summarize_rollup`` output without basket diversity, which is costly to compute."""
    summary = summarize_rollup(rollup(net, with_items=False), net.settings.run_time)
    return summary.drop("basket_diversity", "distinct_items")


def sort_by_spend_desc(summary: DataFrame) -> DataFrame:
    """Sort a summary into output order: descending spend, with nulls last."""
    return summary.orderBy(F.desc_nulls_last("ttl_spend"), "clt_id", "main_store")
