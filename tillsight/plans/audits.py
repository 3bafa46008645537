"""Data quality audits for sales that the KPI job drops, double-counts or cannot attribute."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.columns import explode_records, first_match, alias_columns
from tillsight.functions.kpis import SPEND_BUCKETS, is_anonymous, is_identified, is_net
from tillsight.functions.money import percent, to_cents, to_dollars, sum_or_zero
from tillsight.operators.net_sales import NetSales, in_date_range, is_excluded_item
from tillsight.relational import union_all
from tillsight.settings import KpiSettings
from tillsight.sources.folders import materialize
from tillsight.sources.outputs import Outputs
from tillsight.sources.schemas import RECEIPT_KEY
from tillsight.sources.tables import SalesTables, SourcesOrFolder


def _with_exclusion_reason(tables: SalesTables, kpi: KpiSettings) -> DataFrame:
    """Return each sales line with its first matching exclusion ``reason``, or null if included.

    Headers and items are aggregated to one row of flags per join key to prevent join fan-out.
    """
    matched = F.lit(True)
    receipt_flags = (
        tables.header.join(
            tables.store.withColumn("known_store", matched), "store_id", "left"
        )
        .join(tables.calendar, "trx_date_id", "left")
        .withColumn("net", is_net("is_net_sales_h", kpi.ignore_case))
        .withColumn("in_range", in_date_range(kpi))
        # Grouping by in_range gives the join a separate shuffle, so Spark can split skewed partitions.
        .groupBy(*RECEIPT_KEY, "in_range")
        .agg(
            F.bool_or("net").alias("header_net"),
            F.bool_or(F.col("net") & F.isnotnull("known_store")).alias("store_known"),
        )
    )
    linked_subdepartments = tables.subdepartment.join(
        tables.department, "department_id", "left_semi"
    )
    linked_items = tables.item.join(
        linked_subdepartments, "subdepartment_id", "left_semi"
    )
    item_flags = (
        tables.item.withColumn("linked", ~matched)
        .unionByName(linked_items.withColumn("linked", matched))
        .groupBy("item_detail_id")
        .agg(F.bool_or("linked").alias("linked"))
    )
    reason = first_match(
        {
            "line_not_net": ~is_net("is_net_sales_r", kpi.ignore_case),
            "no_header": F.isnull("header_net"),
            "header_not_net": ~F.col("header_net"),
            "unknown_store": ~F.col("store_known"),
            "unknown_date": F.isnull("in_range"),
            "outside_dates": ~F.col("in_range"),
            "excluded_item": is_excluded_item(kpi),
            "unknown_item": F.isnull("linked"),
            "broken_hierarchy": ~F.col("linked"),
        }
    )
    lines = tables.detail.join(item_flags, "item_detail_id", "left").join(
        receipt_flags, RECEIPT_KEY, "left"
    )
    return lines.select(*tables.detail.columns, reason.alias("reason"))


def sales_line_exclusion_audit(
    spark: SparkSession,
    sources: SourcesOrFolder,
    kpi: KpiSettings = KpiSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Quarantine every line that the KPI job drops, and total the lines and dollars by reason."""
    tables = SalesTables.read(spark, sources)
    excluded_lines = _with_exclusion_reason(tables, kpi).filter(F.isnotnull("reason"))
    quarantine = Outputs(spark, output_dir).store(
        "excluded_sales_lines", excluded_lines
    )

    def to_signed_rows(lines: DataFrame, reason: Column, sign: int) -> DataFrame:
        cents = to_cents("ttl_dollars") * sign
        return lines.select(
            *alias_columns({"reason": reason, "rows": F.lit(sign), "cents": cents})
        )

    # Compute the "kept" totals as all lines minus quarantined lines to avoid a second join.
    kept_dfs = [
        to_signed_rows(tables.detail, F.lit("kept"), 1),
        to_signed_rows(quarantine, F.lit("kept"), -1),
    ]
    return (
        union_all([to_signed_rows(quarantine, F.col("reason"), 1), *kept_dfs])
        .groupBy("reason")
        .agg(
            F.sum("rows").alias("detail_rows"),
            to_dollars(sum_or_zero("cents")).alias("dollars"),
        )
        .filter(F.col("detail_rows") > 0)
    )


def _count_rows_per_key(
    df: DataFrame, keys: Sequence[str], count_col: str = "rows"
) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias(count_col))


def _summarize_violations(
    key_counts: DataFrame, checks: Mapping[str, Column]
) -> DataFrame:
    """Return one row per check with its counts of failing keys and rows.

    Each expression in ``checks`` evaluates to the key's row count if the key fails, otherwise null.
    """
    totals = key_counts.agg(
        *alias_columns(
            {f"{check}_keys": F.count(row_count) for check, row_count in checks.items()}
        ),
        *alias_columns(
            {
                f"{check}_rows": sum_or_zero(row_count)
                for check, row_count in checks.items()
            }
        ),
    )
    return totals.select(
        explode_records(
            {
                "check_name": F.lit(check),
                "bad_keys": f"{check}_keys",
                "bad_rows": f"{check}_rows",
            }
            for check in checks
        )
    )


def _check_duplicate_keys(check_name: str, df: DataFrame, key: str) -> DataFrame:
    row_count = F.col("rows")
    return _summarize_violations(
        _count_rows_per_key(df, [key]), {check_name: F.when(row_count > 1, row_count)}
    )


def _check_orphan_keys(
    check_name: str, child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    orphans = child_df.join(parent_df, key, "left_anti")
    return _summarize_violations(
        _count_rows_per_key(orphans, [key]), {check_name: F.col("rows")}
    )


def _check_receipt_keys(tables: SalesTables) -> list[DataFrame]:
    num_lines = F.col("lines")
    num_headers = F.col("headers")
    header_counts = _count_rows_per_key(tables.header, RECEIPT_KEY, "headers")
    line_counts = _count_rows_per_key(tables.detail, RECEIPT_KEY, "lines")
    receipt_checks = {
        "header_repeated": F.when(num_headers > 1, num_headers),
        "detail_without_header": F.when(num_headers.isNull(), num_lines),
        "header_without_detail": F.when(num_lines.isNull(), num_headers),
    }
    receipts = materialize(line_counts.join(header_counts, RECEIPT_KEY, "full"))
    reused_key_rows = F.when(F.count(num_headers) > 1, F.sum(num_headers)).alias("rows")
    daily_counts = receipts.groupBy("trx_date_id").agg(F.sum(num_lines).alias("rows"))
    orphan_dates = daily_counts.join(tables.calendar, "trx_date_id", "left_anti")
    return [
        _summarize_violations(receipts, receipt_checks),
        _summarize_violations(
            receipts.groupBy("trx_key").agg(reused_key_rows),
            {"trx_key_reused": F.col("rows")},
        ),
        _summarize_violations(orphan_dates, {"detail_without_date": F.col("rows")}),
    ]


def source_key_audit(spark: SparkSession, sources: SourcesOrFolder) -> DataFrame:
    """Check the source tables for duplicate keys, which inflate spend, and orphan foreign keys."""
    tables = SalesTables.read(spark, sources)
    item = tables.item
    subdepartment = tables.subdepartment
    department = tables.department
    return union_all(
        [
            *_check_receipt_keys(tables),
            _check_duplicate_keys("item_repeated", item, "item_detail_id"),
            _check_duplicate_keys(
                "subdepartment_repeated", subdepartment, "subdepartment_id"
            ),
            _check_duplicate_keys("department_repeated", department, "department_id"),
            _check_orphan_keys(
                "detail_without_item", tables.detail, item, "item_detail_id"
            ),
            _check_orphan_keys(
                "header_without_store", tables.header, tables.store, "store_id"
            ),
            _check_orphan_keys(
                "item_without_subdepartment", item, subdepartment, "subdepartment_id"
            ),
            _check_orphan_keys(
                "subdepartment_without_department",
                subdepartment,
                department,
                "department_id",
            ),
        ]
    )


def spend_reconciliation(
    spark: SparkSession, sources: SourcesOrFolder, kpi: KpiSettings = KpiSettings()
) -> DataFrame:
    """Reconcile net sales per store with the summary, reporting null-ID and unbucketed spend."""
    net_cents = sum_or_zero("ttl_cents")
    bucketed_cents = sum(sum_or_zero(f"{bucket}_cents") for bucket in SPEND_BUCKETS)
    metrics = {
        "net_spend": net_cents,
        "identified_spend": sum_or_zero("ttl_cents", is_identified()),
        "anonymous_spend": sum_or_zero("ttl_cents", is_anonymous()),
        "lost_spend": sum_or_zero("ttl_cents", F.isnull("clt_id")),
        "bucketed_spend": bucketed_cents,
        "unbucketed_spend": net_cents - bucketed_cents,
    }
    by_store = NetSales.read(spark, sources, kpi).receipts().groupBy("store_name")
    return by_store.agg(
        *alias_columns({name: to_dollars(cents) for name, cents in metrics.items()})
    )


def repeat_inflation_audit(
    spark: SparkSession, sources: SourcesOrFolder, kpi: KpiSettings = KpiSettings()
) -> DataFrame:
    """Report how much duplicate header and hierarchy rows overstate net sales in each month.

    ``counted_spend`` is the KPI job's total. It equals ``scanned_spend``, which counts each included
    line once, plus the excess from hierarchy fan-out and the further excess from header fan-out.
    """
    net_sales = NetSales.read(spark, sources, kpi)
    tables = net_sales.tables
    subdepartments = tables.subdepartment.join(tables.department, "department_id")
    hierarchy = tables.item.join(subdepartments, "subdepartment_id")
    path_counts = materialize(
        _count_rows_per_key(hierarchy, ["item_detail_id"], "paths")
    )
    cents = F.col("ttl_cents")
    receipts = (
        net_sales.scanned_goods.join(path_counts, "item_detail_id")
        .groupBy(*RECEIPT_KEY)
        .agg(
            F.sum(cents).alias("once"), F.sum(cents * F.col("paths")).alias("per_path")
        )
    )
    headers = net_sales.headers.join(tables.store, "store_id", "left_semi")
    counted_cents = sum_or_zero(F.col("per_path") * F.col("headers"))
    metrics = {
        "scanned_spend": sum_or_zero("once"),
        "hierarchy_excess": sum_or_zero("per_path") - sum_or_zero("once"),
        "header_excess": counted_cents - sum_or_zero("per_path"),
        "counted_spend": counted_cents,
    }
    return (
        receipts.join(_count_rows_per_key(headers, RECEIPT_KEY, "headers"), RECEIPT_KEY)
        .join(net_sales.days, "trx_date_id")
        .groupBy(F.trunc("calendar_date", "month").alias("sales_month"))
        .agg(
            *alias_columns(
                {name: to_dollars(amount) for name, amount in metrics.items()}
            ),
            percent(counted_cents - sum_or_zero("once"), sum_or_zero("once")).alias(
                "inflation_pct"
            ),
        )
    )


def shared_card_audit(
    spark: SparkSession,
    sources: SourcesOrFolder,
    kpi: KpiSettings = KpiSettings(),
    max_daily_visits: int = 2,
    min_crowded_days: int = 5,
) -> DataFrame:
    """Find cards with too many daily visits for one household, such as a till's spare card.

    A shared card appears as a single outlier customer and can form its own segment. Households have
    occasional busy days too, so a card is flagged only if it exceeds ``max_daily_visits`` on at
    least ``min_crowded_days`` days.
    """
    visits = F.col("visits")
    return (
        NetSales.read(spark, sources, kpi)
        .receipts()
        .filter(is_identified())
        .groupBy("clt_id", "calendar_date")
        .agg(
            F.count_distinct("trx_key").alias("visits"),
            sum_or_zero("ttl_cents").alias("cents"),
        )
        .groupBy("clt_id")
        .agg(
            F.count("*").alias("shopping_days"),
            F.count_if(visits > max_daily_visits).alias("crowded_days"),
            F.max(visits).alias("most_daily_visits"),
            to_dollars(F.sum("cents")).alias("ttl_spend"),
        )
        .filter(F.col("crowded_days") >= min_crowded_days)
    )
