"""Jobs that aggregate the sales tables into 32 KPIs per customer."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.kpis import is_anonymous
from tillsight.functions.periods import month_ends_through
from tillsight.operators.month_ends import (
    SNAPSHOT_SCHEMA,
    build_customer_ledger,
    compute_features_as_of,
)
from tillsight.operators.net_sales import NET_LINE_COLUMNS, NetSales
from tillsight.operators.rollup import (
    aggregate_group_spend,
    convert_rollup_to_dollars,
    select_main_stores,
    rollup,
)
from tillsight.operators.summary import (
    sort_by_spend_desc,
    compute_customer_kpis,
    build_kpi_summary,
)
from tillsight.relational import kept_on_disk
from tillsight.settings import KpiSettings
from tillsight.sources.csv_files import read_summary_csv, overwrite_csv
from tillsight.sources.outputs import Outputs
from tillsight.sources.snapshots import SnapshotTable
from tillsight.sources.tables import SourcesOrFolder

# The summary has one partition for identified and one for anonymous shoppers.
SUMMARY_TABLE = "customer_kpi_summary"


def net_sales_lines(
    spark: SparkSession, sources: SourcesOrFolder, kpi: KpiSettings = KpiSettings()
) -> DataFrame:
    """Return net merchandise sales lines in the date range, joined with header and item data."""
    return NetSales.read(spark, sources, kpi).lines().select(*NET_LINE_COLUMNS)


def customer_store_rollup(
    spark: SparkSession,
    sources: SourcesOrFolder,
    kpi: KpiSettings = KpiSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Write the sales rollup by customer ID, discount level and store.

    It includes visits, spend, period totals, item counts and spend per price bucket.
    """
    rollup_df = convert_rollup_to_dollars(rollup(NetSales.read(spark, sources, kpi)))
    return Outputs(spark, output_dir).store("customer_store_rollup", rollup_df)


def customer_main_store(
    spark: SparkSession,
    sources: SourcesOrFolder,
    kpi: KpiSettings = KpiSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Write each customer's top store by spend and the type implied by their discount level there."""
    customers_df = select_main_stores(
        aggregate_group_spend(NetSales.read(spark, sources, kpi))
    )
    main_stores_df = customers_df.select(
        "clt_id", "main_store", "disc_level", "clt_type"
    )
    return Outputs(spark, output_dir).store("customer_main_store", main_stores_df)


def customer_kpi_summary(
    spark: SparkSession,
    sources: SourcesOrFolder,
    kpi: KpiSettings = KpiSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Write 32 KPIs per customer (per store for anonymous shoppers) and return them sorted by spend.

    Overwrites any output from a previous or interrupted run.
    """
    shopper_type = F.when(is_anonymous(), "anonymous").otherwise("identified")
    summary_df = build_kpi_summary(NetSales.read(spark, sources, kpi)).withColumn(
        "shoppers", shopper_type
    )
    stored_df = Outputs(spark, output_dir).store(
        SUMMARY_TABLE, summary_df, partition_by=["shoppers"]
    )
    return sort_by_spend_desc(stored_df.drop("shoppers"))


def customer_kpi_summary_ignoring_case(
    spark: SparkSession, sources: SourcesOrFolder, kpi: KpiSettings = KpiSettings()
) -> DataFrame:
    """Compute the KPI summary as a case-insensitive database would, lowercasing IDs and stores."""
    return build_kpi_summary(
        NetSales.read(spark, sources, replace(kpi, ignore_case=True))
    )


def identified_customer_kpis(
    spark: SparkSession,
    sources: SourcesOrFolder,
    kpi: KpiSettings = KpiSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh only the identified (cardholder) partition of the summary table."""
    customers_df = compute_customer_kpis(NetSales.read(spark, sources, kpi))
    return Outputs(spark, output_dir).store(
        f"{SUMMARY_TABLE}/shoppers=identified", customers_df
    )


def anonymous_store_kpis(
    spark: SparkSession,
    sources: SourcesOrFolder,
    kpi: KpiSettings = KpiSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Write one summary row per store for anonymous shoppers (those without a card).

    Only their partition is overwritten, so reruns are idempotent and customer rows are unaffected.
    """
    anonymous_df = build_kpi_summary(NetSales.read(spark, sources, kpi)).filter(
        is_anonymous()
    )
    return Outputs(spark, output_dir).store(
        f"{SUMMARY_TABLE}/shoppers=anonymous", anonymous_df
    )


def customer_kpi_csv_handoff(
    spark: SparkSession,
    sources: SourcesOrFolder,
    kpi: KpiSettings = KpiSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Export the KPI summary as CSV, sorted by descending spend, and read it back losslessly."""
    summary_df = sort_by_spend_desc(
        build_kpi_summary(NetSales.read(spark, sources, kpi))
    )
    path = overwrite_csv(Outputs(spark, output_dir), "customer_kpi_csv", summary_df)
    return read_summary_csv(spark, path)


def month_end_kpi_backfill(
    spark: SparkSession,
    sources: SourcesOrFolder,
    kpi: KpiSettings = KpiSettings(),
    output_dir: str | None = None,
    months: int = 12,
    redo: Sequence[date] = (),
    months_per_pass: int = 3,
) -> DataFrame:
    """Backfill point-in-time customer feature snapshots for the latest ``months`` month ends.

    The snapshot table is partitioned by ``run_date``. Completed partitions are skipped unless
    listed in ``redo``. Sales are scanned once to build a daily per-customer ledger. Each pass over
    it writes up to ``months_per_pass`` pending partitions, so an interruption loses at most one batch.
    """
    outputs = Outputs(spark, output_dir).pinned_to("month_end_kpis", kpi.rules)
    table = SnapshotTable(outputs, "month_end_kpis", SNAPSHOT_SCHEMA)
    run_dates = month_ends_through(kpi.end_date, months)
    if invalid_dates := sorted(set(redo) - set(run_dates)):
        raise ValueError(
            f"{invalid_dates[0]} is not among the latest {months} month ends"
        )
    if pending_dates := [
        run_date
        for run_date in run_dates
        if run_date in redo or not table.has(run_date)
    ]:
        with kept_on_disk(
            build_customer_ledger(NetSales.read(spark, sources, kpi))
        ) as ledger_df:
            for batch_dates in batched(pending_dates, months_per_pass):
                table.replace(
                    batch_dates, compute_features_as_of(ledger_df, batch_dates)
                )
    return table.read(run_dates)
