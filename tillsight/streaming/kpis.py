"""Incrementally update KPI tables as sales lines arrive. Headers and master tables are static."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.columns import alias_columns
from tillsight.functions.kpis import is_identified
from tillsight.functions.money import to_cents, to_dollars, sum_or_zero
from tillsight.functions.periods import month_index
from tillsight.operators.net_sales import NET_LINE_COLUMNS, NetSales
from tillsight.operators.rollup import (
    GROUP,
    add_up_spend,
    aggregate_group_spend,
    convert_rollup_to_dollars,
    select_main_stores,
    build_partial_rollups,
)
from tillsight.operators.running import RunningRollup, RunningTotals
from tillsight.relational import cached, union_all
from tillsight.settings import KpiSettings
from tillsight.sources.commits import (
    CUSTOMER_BUCKETS,
    AppendTable,
    KeyedTable,
    customer_bucket,
)
from tillsight.sources.outputs import Outputs
from tillsight.sources.tables import SourcesOrFolder, stream_table
from tillsight.streaming.batches import process_available_batches

_STORE_DAY_KEY = ["store_name", "calendar_date"]
_DAILY_COUNT_COLUMNS = ["visits", "customers"]


def stream_customer_store_rollup(
    spark: SparkSession,
    sources: SourcesOrFolder,
    kpi: KpiSettings = KpiSettings(),
    output_dir: str | None = None,
    num_buckets: int = CUSTOMER_BUCKETS,
) -> DataFrame:
    """Incrementally update the customer-store rollup, deduplicating visits and items across batches.

    Customers are partitioned into ``num_buckets`` buckets. Each batch reads only those it affects.
    """
    outputs = Outputs(spark, output_dir).pinned_to("streamed_rollup", kpi, num_buckets)
    rollup = RunningRollup(outputs, "streamed_rollup", num_buckets)
    net_sales = NetSales.read(spark, sources, kpi)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        rollup.add(label, build_partial_rollups(net_sales.of_lines(batch_df)))

    process_available_batches(
        stream_table(spark, sources, "sales_detail").drop("loaded_at"),
        rollup.totals,
        process_batch,
    )
    return convert_rollup_to_dollars(rollup.totals.read())


def stream_customer_main_store(
    spark: SparkSession,
    sources: SourcesOrFolder,
    kpi: KpiSettings = KpiSettings(),
    output_dir: str | None = None,
    num_buckets: int = CUSTOMER_BUCKETS,
) -> DataFrame:
    """Incrementally update each customer's main store, type, spend and last visit.

    Spend is retained per store and discount level because a return can change the main store.
    Customers are partitioned into ``num_buckets`` buckets. Each batch reads only those it affects.
    """
    outputs = Outputs(spark, output_dir).pinned_to(
        "streamed_main_store", kpi.selection, num_buckets
    )
    spend_table = KeyedTable(
        outputs, "streamed_main_store_groups", GROUP, customer_bucket(num_buckets)
    )
    main_store_table = KeyedTable(
        outputs, "streamed_main_store", ["clt_id"], customer_bucket(num_buckets)
    )
    net_sales = NetSales.read(spark, sources, kpi)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        spend_table.merge(
            label, aggregate_group_spend(net_sales.of_lines(batch_df)), add_up_spend
        )
        affected_df = spend_table.matching(spend_table.written_by(label), ["clt_id"])
        main_store_table.upsert(
            label, select_main_stores(affected_df).drop("disc_level")
        )

    process_available_batches(
        stream_table(spark, sources, "sales_detail").drop("loaded_at"),
        main_store_table,
        process_batch,
    )
    return main_store_table.read()


def _aggregate_store_days(partial_rows: DataFrame) -> DataFrame:
    measures = partial_rows.drop(*_STORE_DAY_KEY).columns
    return partial_rows.groupBy(*_STORE_DAY_KEY).agg(
        *alias_columns({name: sum_or_zero(name) for name in measures})
    )


def _build_daily_entries(receipts_df: DataFrame, late_lines_df: DataFrame) -> DataFrame:
    """Build one row per on-time receipt, with its visit and customer IDs, and one per late line."""
    on_time_columns = {
        "ttl_cents": "ttl_cents",
        "visits": F.array(F.col("trx_key").cast("string")),
        "customers": F.when(is_identified(), F.array("clt_id")),
    }
    late_columns = {"late_lines": F.lit(1), "late_cents": to_cents("ttl_dollars")}
    projections = [(receipts_df, on_time_columns), (late_lines_df, late_columns)]
    return union_all(
        df.select(*_STORE_DAY_KEY, *alias_columns(columns))
        for df, columns in projections
    )


def stream_store_daily_sales(
    spark: SparkSession,
    sources: SourcesOrFolder,
    kpi: KpiSettings = KpiSettings(),
    output_dir: str | None = None,
    allowed_lateness_days: int = 7,
) -> DataFrame:
    """Incrementally update each store's daily spend, visit count and customer count.

    Lines loaded more than ``allowed_lateness_days`` after the sale go to a side table and are
    counted separately. Lateness is based on each line's load time, so results don't depend on when
    the job runs. Totals are partitioned by month, and a batch looks up visits and customers only in
    the months of its on-time lines.
    """
    outputs = Outputs(spark, output_dir).pinned_to(
        "store_daily_sales", kpi.selection, allowed_lateness_days
    )
    month = month_index("calendar_date")
    daily_sales = RunningTotals(
        outputs,
        "store_daily_sales",
        _STORE_DAY_KEY,
        month,
        _DAILY_COUNT_COLUMNS,
        _aggregate_store_days,
    )
    late_lines_table = AppendTable(outputs, "late_sales_lines")
    net_sales = NetSales.read(spark, sources, kpi)
    is_late = F.col("calendar_date") < F.date_sub(
        F.col("loaded_at").cast("date"), allowed_lateness_days
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df.join(net_sales.days, "trx_date_id")) as dated_df:
            late_sales, on_time_sales = (
                net_sales.of_lines(dated_df.filter(condition).select(*batch_df.columns))
                for condition in (is_late, ~is_late)
            )
            late_lines_table.append(
                label, late_sales.lines().select(*NET_LINE_COLUMNS, "loaded_at")
            )
            daily_sales.add(
                label,
                _build_daily_entries(
                    on_time_sales.receipts(), late_lines_table.written_by(label)
                ),
            )

    process_available_batches(
        stream_table(spark, sources, "sales_detail"), daily_sales.totals, process_batch
    )
    return daily_sales.totals.read().select(
        *_STORE_DAY_KEY,
        to_dollars("ttl_cents").alias("ttl_spend"),
        "visits",
        "customers",
        "late_lines",
        to_dollars("late_cents").alias("late_spend"),
    )
