"""Incremental load jobs that keep output tables up to date.

Each table tracks its committed loads. Rerunning a job with the same ``output_dir`` resumes from
the first uncommitted load, and an interrupted load leaves the previous table version readable.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.periods import period_boundaries
from tillsight.operators.headers import to_header_versions, latest_headers
from tillsight.operators.ledger import IncrementalLedger, build_rollup_aggregates
from tillsight.operators.net_sales import NET_LINE_COLUMNS, NET_LINE_SCHEMA, NetSales
from tillsight.operators.rollup import GROUP, build_partial_rollups
from tillsight.operators.running import RunningRollup
from tillsight.operators.summary import SUMMARY_KEY, summarize_rollup, with_summary_key
from tillsight.relational import join_null_safe, union_all
from tillsight.settings import KpiSettings
from tillsight.sources.commits import (
    CUSTOMER_BUCKETS,
    AppendTable,
    KeyedTable,
    customer_bucket,
)
from tillsight.sources.loads import LoadWindow, build_load_windows, get_pending_loads
from tillsight.sources.outputs import Outputs
from tillsight.sources.schemas import RECEIPT_KEY, SUMMARY_FIELDS, SUMMARY_SCHEMA
from tillsight.sources.tables import SalesTables, SourcesOrFolder, read_table

# Default load windows. The last window in each list is open-ended.
QUARTERLY_LOADS = build_load_windows(datetime(2025, 1, 1), datetime(2025, 4, 1))
CATCH_UP_LOADS = build_load_windows(datetime(2025, 3, 15))

RUN_TIMES = (
    datetime(2025, 3, 31, 12),
    datetime(2025, 4, 1, 12),
    datetime(2025, 5, 31, 12),
)

# Number of sales days per partition of the latest_headers table.
PARTITION_DAYS = 32


def latest_header_upsert(
    spark: SparkSession,
    sources: SourcesOrFolder,
    output_dir: str | None = None,
    loads: Sequence[LoadWindow] = QUARTERLY_LOADS,
) -> DataFrame:
    """Upsert the latest header per receipt, to avoid double counting when a header is resent.

    Loads may overlap or arrive out of order. Each load reads only the affected date partitions.
    """
    partition_expr = F.pmod(F.floor(F.col("trx_date_id") / PARTITION_DAYS), F.lit(4096))
    table = KeyedTable(
        Outputs(spark, output_dir), "latest_headers", RECEIPT_KEY, partition_expr
    )
    versions_df = to_header_versions(read_table(spark, sources, "sales_header"))
    for load in loads:
        table.merge(load.label, latest_headers(load.rows(versions_df)), latest_headers)
    return table.read()


def net_sales_incremental_load(
    spark: SparkSession,
    sources: SourcesOrFolder,
    kpi: KpiSettings = KpiSettings(),
    output_dir: str | None = None,
    loads: Sequence[LoadWindow] = QUARTERLY_LOADS,
) -> DataFrame:
    """Incrementally load net sales lines into an append-only table partitioned by sales month.

    Late-arriving lines and headers are supported: a line is appended in the later of its own load
    and its header's load, which is recorded as ``load_no``.
    """
    outputs = Outputs(spark, output_dir).pinned_to("net_sales_lines", kpi.selection)
    table = AppendTable(outputs, "net_sales_lines", f"{NET_LINE_SCHEMA}, load_no int")
    net_sales = NetSales.read(spark, sources, kpi)
    for load in get_pending_loads(loads, table.labels):
        lines_df = union_all(
            increment.lines().select(*NET_LINE_COLUMNS)
            for increment in net_sales.added_by(load)
        )
        metadata_columns = {
            "load_no": F.lit(load.number),
            "sales_month": F.trunc("calendar_date", "month"),
        }
        table.append(
            load.label,
            lines_df.withColumns(metadata_columns),
            partition_by=["sales_month"],
        )
    return table.read().drop("sales_month")


def customer_kpi_incremental_merge(
    spark: SparkSession,
    sources: SourcesOrFolder,
    kpi: KpiSettings = KpiSettings(),
    output_dir: str | None = None,
    loads: Sequence[LoadWindow] = CATCH_UP_LOADS,
    buckets: int = CUSTOMER_BUCKETS,
) -> DataFrame:
    """Incrementally update the KPI summary, upserting only the rows affected by new sales.

    New sales are merged into a running rollup, from which the affected rows are recomputed. Its
    period totals are valid for a single run time; use ``customer_kpi_roll_forward`` to advance it.
    Customers are split into ``buckets`` partitions, and each load reads only the affected ones.
    ``merge_action`` records the latest load's effect on each row: 'inserted', 'updated' or 'kept'.
    """
    outputs = Outputs(spark, output_dir).pinned_to("merged_kpi_summary", kpi, buckets)
    summary_table = KeyedTable(
        outputs, "merged_kpi_summary", SUMMARY_KEY, customer_bucket(buckets)
    )
    running_rollup = RunningRollup(outputs, "merged_kpi_rollup", buckets)
    net_sales = NetSales.read(spark, sources, kpi)
    for load in get_pending_loads(loads, summary_table.labels):
        changes_df = with_summary_key(
            running_rollup.add(
                load.label, build_partial_rollups(*net_sales.added_by(load))
            )
        )
        partitions = summary_table.parts_of(changes_df)
        totals_df = with_summary_key(running_rollup.totals.read(partitions))
        affected_df = join_null_safe(totals_df, changes_df, SUMMARY_KEY, "left_semi")
        updates_df = summarize_rollup(affected_df, kpi.run_time).select(
            *SUMMARY_FIELDS, "anonymous_store"
        )
        existing_df = summary_table.read(partitions) if summary_table.labels else None
        summary_table.upsert(
            load.label, _with_load_numbers(updates_df, existing_df, load)
        )

    latest_load_number = len(summary_table.labels)
    merge_action = (
        F.when(F.col("first_load") == latest_load_number, "inserted")
        .when(F.col("last_load") == latest_load_number, "updated")
        .otherwise("kept")
    )
    return summary_table.read().select(
        *SUMMARY_FIELDS, merge_action.alias("merge_action")
    )


def _with_load_numbers(
    updates_df: DataFrame, existing_df: DataFrame | None, load: LoadWindow
) -> DataFrame:
    """Add ``first_load`` and ``last_load``, preserving ``first_load`` for existing rows."""
    first_load = last_load = F.lit(load.number)
    if existing_df is not None:
        updates_df = join_null_safe(
            updates_df,
            existing_df.select(*SUMMARY_KEY, "first_load"),
            SUMMARY_KEY,
            "left",
        )
        first_load = F.coalesce("first_load", last_load)
    return updates_df.withColumns({"first_load": first_load, "last_load": last_load})


def customer_kpi_roll_forward(
    spark: SparkSession,
    sources: SourcesOrFolder,
    kpi: KpiSettings = KpiSettings(),
    output_dir: str | None = None,
    run_times: Sequence[datetime] = RUN_TIMES,
    buckets: int = CUSTOMER_BUCKETS,
) -> DataFrame:
    """Run the recurring KPI job for each of ``run_times`` and return the summaries by ``run_date``.

    A scheduler calls this with one new run time. Each run adds the rows loaded since the previous
    run to a daily per-customer ledger, which is valid for any run time, and writes its summary.
    Completed runs are read back without recomputation. A new run cannot precede the latest one.
    """
    settings = kpi.selection, buckets, IncrementalLedger.LAYOUT
    outputs = Outputs(spark, output_dir).pinned_to("kpi_runs", *settings)
    ledger = IncrementalLedger(outputs, "kpi_ledger", buckets)
    runs_table = AppendTable(outputs, "kpi_runs", f"{SUMMARY_SCHEMA}, run_date date")
    net_sales = NetSales.read(spark, sources, kpi)
    labels_by_time = {run_time: run_time.isoformat() for run_time in sorted(run_times)}
    staged_sales = None
    for run_time, label in labels_by_time.items():
        if label not in runs_table.labels:
            staged_sales = _catch_up_ledger(
                ledger,
                net_sales,
                run_time,
                staged_sales,
                is_last=run_time == max(labels_by_time),
            )
            aggregates = build_rollup_aggregates(period_boundaries(run_time))
            rollup_df = ledger.read().groupBy(*GROUP).agg(*aggregates)
            summary_df = summarize_rollup(rollup_df, run_time).withColumn(
                "run_date", F.lit(run_time.date())
            )
            runs_table.append(
                label, summary_df.select(*SUMMARY_FIELDS, "run_date"), ["run_date"]
            )
    return runs_table.written_by(*labels_by_time.values()).select(
        "run_date", *SUMMARY_FIELDS
    )


def _catch_up_ledger(
    ledger: IncrementalLedger,
    net_sales: NetSales,
    run_time: datetime,
    staged_sales: SalesTables | None,
    is_last: bool,
) -> SalesTables | None:
    """Update the ledger with the rows loaded between its high-water mark and ``run_time``.

    Pending rows are staged in a single scan of the sales tables and returned for reuse by the next
    run, regardless of its run time. The initial load reads the full history without staging it.
    """
    high_water_mark = (
        datetime.fromisoformat(ledger.labels[-1]) if ledger.labels else None
    )
    if high_water_mark and run_time < high_water_mark:
        raise ValueError(
            f"the totals already hold the rows loaded until {high_water_mark}"
        )
    if run_time != high_water_mark:
        load = LoadWindow(len(ledger.labels) + 1, high_water_mark, run_time)
        if high_water_mark and staged_sales is None:
            staged_sales = net_sales.staged(
                load if is_last else replace(load, end=None)
            )
        ledger.add(run_time.isoformat(), net_sales.added_by(load, staged_sales))
    return staged_sales
