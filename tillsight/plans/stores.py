"""Reports on stores and departments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.functions.columns import first_match, alias_columns, sum_columns
from tillsight.functions.kpis import (
    SPEND_BUCKETS,
    bucket_cents,
    growth_ratios,
    is_identified,
    spend,
)
from tillsight.functions.money import (
    growth_rate,
    percent,
    safe_divide,
    to_dollars,
    sum_or_zero,
)
from tillsight.functions.periods import VISIT_PERIODS, period_conditions_at
from tillsight.operators.net_sales import NetSales
from tillsight.operators.rollup import (
    PERIOD_AMOUNTS,
    PERIOD_VISITS,
    sum_cents,
    build_decimal_spend_columns,
    sum_cents_by_period,
)
from tillsight.operators.summary import compute_receipt_kpis
from tillsight.settings import KpiSettings
from tillsight.sources.outputs import Outputs
from tillsight.sources.tables import SourcesOrFolder

# A HyperLogLog sketch of 2**14 registers has a standard error of 0.8% and takes at most 16 KB.
SKETCH_BITS = 14
DAILY_REACH_TABLE = "department_daily_reach"


def _build_cent_totals(amounts: list[str]) -> list[Column]:
    return alias_columns(
        {f"{amount}_cents": sum_or_zero(f"{amount}_cents") for amount in amounts}
    )


def store_customer_type_kpis(
    spark: SparkSession, sources: SourcesOrFolder, kpi: KpiSettings = KpiSettings()
) -> DataFrame:
    """Aggregate the KPI summary by main store and customer type, with subtotals."""
    amounts = ["ttl", "last3_months", "prior3_months"]
    spend_cols = build_decimal_spend_columns(amounts)
    # Spark's exact median keeps one count per distinct value, here one per day of the date range.
    aggregated = (
        compute_receipt_kpis(NetSales.read(spark, sources, kpi))
        .cube("main_store", "clt_type")
        .agg(
            F.count("*").alias("summary_rows"),
            F.median("days_since_last_visit").alias("median_days_since_last_visit"),
            *sum_columns(["ttl_visit"]),
            *_build_cent_totals(amounts),
        )
    )
    return aggregated.withColumns(spend_cols).select(
        "main_store",
        "clt_type",
        "summary_rows",
        "ttl_spend",
        "ttl_visit",
        "last3_months_spend",
        "prior3_months_spend",
        F.try_divide(spend("ttl"), "ttl_visit").alias("avg_spend_per_visit"),
        "median_days_since_last_visit",
        growth_rate("last3_months_cents", "prior3_months_cents").alias(
            "last3_months_growth_ratio"
        ),
    )


def store_card_share_by_period(
    spark: SparkSession, sources: SourcesOrFolder, kpi: KpiSettings = KpiSettings()
) -> DataFrame:
    """Compare identified and anonymous sales per store and fiscal period to measure KPI coverage."""
    group_keys = ["store_name", "fiscal_year", "fiscal_period"]
    has_card = F.col("card")
    return (
        NetSales.read(spark, sources, kpi)
        .receipts()
        .filter(F.isnotnull("clt_id"))
        .groupBy(*group_keys, is_identified().alias("card"))
        .agg(
            F.count_distinct("clt_id").alias("ids"),
            F.count_distinct("trx_key").alias("visits"),
            *sum_cents(["ttl"]),
        )
        .groupBy(*group_keys)
        .agg(
            sum_or_zero("ids", has_card).alias("customers"),
            sum_or_zero("visits", has_card).alias("identified_visits"),
            sum_or_zero("visits", ~has_card).alias("anonymous_visits"),
            to_dollars(sum_or_zero("ttl_cents", has_card)).alias("identified_spend"),
            to_dollars(sum_or_zero("ttl_cents", ~has_card)).alias("anonymous_spend"),
            percent(sum_or_zero("ttl_cents", has_card), sum_or_zero("ttl_cents")).alias(
                "identified_spend_pct"
            ),
        )
    )


def department_price_mix(
    spark: SparkSession, sources: SourcesOrFolder, kpi: KpiSettings = KpiSettings()
) -> DataFrame:
    """Roll up spend in the five price and discount buckets by item hierarchy, with subtotals."""
    hierarchy = ["department_id", "subdepartment_id"]
    measures = {"ttl_spend": to_dollars(sum_or_zero("ttl_cents"))}
    for bucket in SPEND_BUCKETS:
        measures[f"{bucket}_spend"] = to_dollars(sum_or_zero(f"{bucket}_cents"))
        measures[f"{bucket}_spend_pct"] = percent(
            sum_or_zero(f"{bucket}_cents"), sum_or_zero("ttl_cents")
        )
    # Rollup duplicates its input once per grouping level, so pre-aggregate the lines first.
    return (
        NetSales.read(spark, sources, kpi)
        .weighted_lines()
        .groupBy(*hierarchy)
        .agg(*alias_columns(bucket_cents()))
        .rollup(*hierarchy)
        .agg(*alias_columns(measures))
    )


def store_department_growth(
    spark: SparkSession, sources: SourcesOrFolder, kpi: KpiSettings = KpiSettings()
) -> DataFrame:
    """Compute period spend, visits and the three growth ratios per store and department."""
    group_keys = ["store_name", "department_id"]
    periods = period_conditions_at(kpi.run_time)
    visit_flags = {
        f"{p}_months_visits": F.max(periods[p].cast("int")) for p in VISIT_PERIODS
    }
    spend_cols = build_decimal_spend_columns(PERIOD_AMOUNTS)
    ratio_cols = growth_ratios()
    net_sales = NetSales.read(spark, sources, kpi)
    return (
        net_sales.weighted_lines(summed_by=["department_id"])
        # These rows compress so well that partitions sized by shuffle bytes would hold millions of rows.
        .repartition(net_sales.tasks, "store_name", "trx_key")
        .groupBy(*group_keys, "trx_key")
        .agg(*sum_cents_by_period(periods), *alias_columns(visit_flags))
        .groupBy(*group_keys)
        .agg(*_build_cent_totals(PERIOD_AMOUNTS), *sum_columns(PERIOD_VISITS))
        .withColumns(spend_cols | ratio_cols)
        .select(*group_keys, *spend_cols, *PERIOD_VISITS, *ratio_cols)
    )


def store_growth_bridge(
    spark: SparkSession, sources: SourcesOrFolder, kpi: KpiSettings = KpiSettings()
) -> DataFrame:
    """Break down each store's three-month spend growth by customer movement (new, lost, etc.).

    Movement depends on whether a customer had a transaction, regardless of amount. A store's
    contributions sum to its growth rate.
    """
    periods = period_conditions_at(kpi.run_time)
    amounts = ["prior3_months", "last3_months"]
    in_last3 = periods["last3"]
    in_prior3 = periods["prior3"]
    store_activity = {
        "last": F.max(in_last3),
        "prior": F.max(in_prior3),
        "before": F.max(~(in_last3 | in_prior3)),
    }
    # This window runs after aggregating to one row per customer and store.
    chain_activity = {
        name: F.max(name).over(Window.partitionBy("clt_id")) for name in store_activity
    }
    movement = first_match(
        {
            "anonymous": ~is_identified(),
            "stayed": F.col("last") & F.col("prior"),
            "lost": ~chain_activity["last"],
            "switched_out": ~F.col("last"),
            "switched_in": chain_activity["prior"],
            "won_back": chain_activity["before"],
        }
    ).otherwise("new")
    change_cents = F.col("last3_months_cents") - F.col("prior3_months_cents")
    store_prior_cents = F.sum("prior3_months_cents").over(
        Window.partitionBy("store_name")
    )
    measures = build_decimal_spend_columns(amounts) | {
        "growth_contribution": safe_divide(change_cents, store_prior_cents)
    }
    return (
        NetSales.read(spark, sources, kpi)
        .receipts()
        .filter(F.isnotnull("clt_id"))
        .groupBy("clt_id", "store_name")
        .agg(*alias_columns(store_activity), *sum_cents_by_period(periods))
        .withColumn("movement", movement)
        .filter(F.col("last") | F.col("prior"))
        .groupBy("store_name", "movement")
        .agg(
            F.count_if(is_identified()).alias("customers"), *_build_cent_totals(amounts)
        )
        .select("store_name", "movement", "customers", *alias_columns(measures))
    )


def approx_store_monthly_reach(
    spark: SparkSession, sources: SourcesOrFolder, kpi: KpiSettings = KpiSettings()
) -> DataFrame:
    """Estimate distinct customers, visits and items per store and month, with subtotals.

    HyperLogLog sketches are built from the lines once; subtotals are unions of those sketches.
    """
    id_cols = {
        "customers": F.when(is_identified(), F.col("clt_id")),
        "visits": "trx_key",
        "distinct_items": "item_detail_id",
    }
    sketches = {
        name: F.hll_sketch_agg(id_col, SKETCH_BITS) for name, id_col in id_cols.items()
    }
    estimates = {name: F.hll_sketch_estimate(F.hll_union_agg(name)) for name in id_cols}
    return (
        NetSales.read(spark, sources, kpi)
        .weighted_lines()
        .groupBy("store_name", F.trunc("calendar_date", "month").alias("sales_month"))
        .agg(*alias_columns(sketches), *sum_cents(["ttl"]))
        .cube("store_name", "sales_month")
        .agg(
            *alias_columns(estimates),
            to_dollars(sum_or_zero("ttl_cents")).alias("ttl_spend"),
        )
    )


def estimate_period_reach(daily_sketches: DataFrame, run_time: datetime) -> DataFrame:
    """Estimate distinct customers per department and KPI period at ``run_time`` from stored sketches."""
    period_names = F.array(
        *(
            F.when(in_period, name)
            for name, in_period in period_conditions_at(run_time).items()
        )
    )
    return (
        daily_sketches.withColumn(
            "period_name", F.explode(F.array_compact(period_names))
        )
        .groupBy("department_id", "period_name")
        .agg(
            F.count("*").alias("active_days"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"),
        )
    )


def approx_period_reach(
    spark: SparkSession,
    sources: SourcesOrFolder,
    kpi: KpiSettings = KpiSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate each department's distinct customers in the four KPI periods.

    Writes one sketch per department and day. ``estimate_period_reach`` can reuse that table for
    other run times without reading any sales.
    """
    sketches = (
        NetSales.read(spark, sources, kpi)
        .weighted_lines()
        .filter(is_identified())
        .groupBy("calendar_date", "department_id")
        .agg(F.hll_sketch_agg("clt_id", SKETCH_BITS).alias("customers"))
    )
    return estimate_period_reach(
        Outputs(spark, output_dir).store(DAILY_REACH_TABLE, sketches), kpi.run_time
    )
