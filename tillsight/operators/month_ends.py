"""Point-in-time snapshots of customer segmentation features."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.columns import explode_records, sum_columns
from tillsight.functions.kpis import behaviour_kpis, is_identified, store_standing
from tillsight.functions.periods import period_boundaries
from tillsight.operators.ledger import build_daily_ledger, build_rollup_aggregates
from tillsight.operators.net_sales import NetSales
from tillsight.operators.rollup import (
    COUNTS,
    GROUP,
    PERIOD_AMOUNTS,
    find_skewed_groups,
    sum_cents,
    build_salted_receipts,
    build_visit_date_aggregates,
)
from tillsight.sources.folders import materialize
from tillsight.sources.schemas import FEATURES, SUMMARY_TYPES

SNAPSHOT_FIELDS = ["clt_id", "main_store", "clt_type", *FEATURES]
SNAPSHOT_SCHEMA = ", ".join(f"{name} {SUMMARY_TYPES[name]}" for name in SNAPSHOT_FIELDS)

_NOON = time(12)
# No feature depends on the price buckets.
_AMOUNTS = ["ttl_cents"]


def build_customer_ledger(net_sales: NetSales) -> DataFrame:
    """Build the daily ledger for identified customers, partitioned by customer.

    The row count per customer is bounded by the number of days and stores.
    """
    # Size statistics let Spark broadcast the skewed groups instead of shuffling the receipts.
    skewed_groups = materialize(find_skewed_groups([net_sales]).filter(is_identified()))
    ledger = build_daily_ledger(
        build_salted_receipts([net_sales], skewed_groups).filter(is_identified()),
        net_sales.tasks,
        _AMOUNTS,
    )
    return ledger.repartition(net_sales.tasks, "clt_id")


def compute_features_as_of(ledger: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Compute each customer's main store, type and nine features as of noon on each run date.

    Rows are replicated per run date and then aggregated. A ledger from ``build_customer_ledger`` is
    already partitioned by customer, so this needs no shuffle.
    """
    run_boundaries = [
        {
            "run_date": F.lit(run_date),
            **period_boundaries(datetime.combine(run_date, _NOON)),
        }
        for run_date in sorted(set(run_dates))
    ]
    group_rollups = (
        ledger.select("*", explode_records(run_boundaries))
        .filter(F.col("calendar_date") <= F.col("run_date"))
        .groupBy("run_date", *GROUP)
        .agg(
            *build_rollup_aggregates(
                {name: F.col(name) for name in run_boundaries[0]}, _AMOUNTS
            )
        )
    )
    customer_rollups = group_rollups.groupBy("run_date", "clt_id").agg(
        F.min(store_standing()).alias("main"),
        *build_visit_date_aggregates(),
        *sum_cents(["ttl", *PERIOD_AMOUNTS]),
        *sum_columns(COUNTS),
    )
    kpis = customer_rollups.withColumns(behaviour_kpis(F.col("run_date")))
    return kpis.select("run_date", *SNAPSHOT_FIELDS)
