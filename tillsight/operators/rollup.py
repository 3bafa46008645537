"""Roll up visits, spend, periods, items and price buckets by customer, discount level and store.

A single aggregation with four distinct counts would make Spark expand and shuffle every line five
times. Instead, lines are read once and only receipts are shuffled, each with its item set. Small
groups are aggregated directly. Skewed groups, such as a store's anonymous shoppers or a shared till
card, are salted into buckets of bounded size, and their distinct items are counted across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.columns import alias_columns, sum_columns
from tillsight.functions.kpis import (
    SPEND_BUCKETS,
    sum_cents_where,
    customer_type,
    is_identified,
    store_standing,
)
from tillsight.functions.money import to_dollars, sum_or_zero
from tillsight.functions.periods import (
    PERIOD_MONTHS,
    VISIT_PERIODS,
    period_conditions_at,
)
from tillsight.operators.net_sales import MAX_PART_RECEIPTS, NetSales
from tillsight.relational import find_skewed_keys, union_all, with_salt

GROUP = ["clt_id", "disc_level", "store_name"]

PERIOD_AMOUNTS = [f"{period}_months" for period in PERIOD_MONTHS]
PERIOD_VISITS = [f"{period}_months_visits" for period in VISIT_PERIODS]
AMOUNTS = ["ttl", *PERIOD_AMOUNTS, *SPEND_BUCKETS]
VISIT_COUNTS = ["ttl_visits", *PERIOD_VISITS]
COUNTS = [*VISIT_COUNTS, "distinct_items"]

ROLLUP_COLUMNS = [
    *GROUP,
    "first_visit",
    "last_visit",
    "ttl_visits",
    "ttl_spend",
    *(f"{amount}_spend" for amount in PERIOD_AMOUNTS),
    *PERIOD_VISITS,
    "distinct_items",
    "full_price_spend",
    "fare_point_spend",
    "senior_day_spend",
    "other_discount_spend",
    "sale_price_spend",
]


def sum_cents(amounts: Sequence[str]) -> list[Column]:
    """Return a sum aggregate for each ``<amount>_cents`` column."""
    return sum_columns(f"{amount}_cents" for amount in amounts)


def build_decimal_spend_columns(amounts: Sequence[str]) -> dict[str, Column]:
    """Convert each ``<amount>_cents`` column to decimal dollars, keyed by ``<amount>_spend``."""
    return {f"{amount}_spend": to_dollars(f"{amount}_cents") for amount in amounts}


def build_visit_date_aggregates(
    first: str = "first_visit", last: str = "last_visit"
) -> list[Column]:
    """Return min and max date aggregates, aliased as ``first_visit`` and ``last_visit``."""
    return [F.min(first).alias("first_visit"), F.max(last).alias("last_visit")]


def sum_cents_by_period(periods: Mapping[str, Column]) -> list[Column]:
    """Sum ``ttl_cents`` for each period; rows outside the period contribute 0."""
    return alias_columns(
        {
            f"{name}_months_cents": sum_cents_where(in_period)
            for name, in_period in periods.items()
        }
    )


def find_skewed_groups(sales: Sequence[NetSales]) -> DataFrame:
    """Return groups that need salting and their bucket count (``parts``), using headers only."""
    return find_skewed_keys(
        union_all(net.receipt_headers() for net in sales), GROUP, MAX_PART_RECEIPTS
    )


def build_salted_receipts(
    sales: Sequence[NetSales], skewed_groups: DataFrame | None = None
) -> DataFrame:
    """Return receipts with a ``salt`` column, which is null unless their group is skewed.

    The salt is derived from ``trx_key``, so a visit never spans two salt buckets.
    """
    skewed_groups = (
        find_skewed_groups(sales) if skewed_groups is None else skewed_groups
    )
    return with_salt(
        union_all(net.receipts() for net in sales), skewed_groups, "trx_key"
    )


def build_partial_rollups(*sales: NetSales) -> DataFrame:
    """Aggregate by group and salt, leaving each ``COUNTS`` column an array of distinct values."""
    # A salt bucket's receipts are spread across tasks, so map-side aggregation would only make
    # the shuffled rows larger.
    grouped = (
        build_salted_receipts(sales).repartition(*GROUP, "salt").groupBy(*GROUP, "salt")
    )
    return grouped.agg(*_build_partial_aggregates(sales[0].settings.run_time))


@cache
def _build_partial_aggregates(run_time: datetime) -> tuple[Column, ...]:
    periods = period_conditions_at(run_time)
    visit_key = F.col("trx_key")
    distinct_sets = {
        "ttl_visits": F.collect_set(visit_key),
        **{
            f"{p}_months_visits": F.collect_set(F.when(periods[p], visit_key))
            for p in VISIT_PERIODS
        },
        "distinct_items": F.array_distinct(F.flatten(F.collect_list("items"))),
    }
    return (
        *build_visit_date_aggregates("calendar_date", "calendar_date"),
        *sum_cents(["ttl", *SPEND_BUCKETS]),
        *sum_cents_by_period(periods),
        *alias_columns(distinct_sets),
    )


def _count_visits(partial_rollups: DataFrame) -> DataFrame:
    return partial_rollups.withColumns({name: F.size(name) for name in VISIT_COUNTS})


def merge_partial_rollups(partial_rollups: DataFrame) -> DataFrame:
    """Merge partial rollups into one row per group, deduplicating items across salt buckets.

    Salted rows are exploded by item; only the first keeps the other metrics, to avoid overcounting.
    """
    is_salted = F.isnotnull("salt")
    items = F.col("distinct_items")
    # Keep metrics as separate columns so that unused ones are pruned all the way to the scan.
    metric_columns = partial_rollups.drop(*GROUP, "salt", "distinct_items").columns
    exploded = _count_visits(partial_rollups).select(
        *GROUP,
        *metric_columns,
        F.when(~is_salted, F.size(items)).alias("own_items"),
        F.posexplode_outer(F.when(is_salted, items)).alias("place", "shared_item"),
    )
    is_first = F.coalesce("place", F.lit(0)) == 0
    item_count = (sum_or_zero("own_items") + F.count_distinct("shared_item")).alias(
        "distinct_items"
    )
    return (
        exploded.withColumns(
            {name: F.when(is_first, F.col(name)) for name in metric_columns}
        )
        .groupBy(*GROUP)
        .agg(
            *build_visit_date_aggregates(),
            *sum_cents(AMOUNTS),
            *sum_columns(VISIT_COUNTS),
            item_count,
        )
    )


def rollup(net: NetSales, with_items: bool = True) -> DataFrame:
    """Aggregate by card id, discount level and store name, in cents. Includes empty and null ids.

    Collecting items is expensive. ``with_items=False`` skips it and leaves ``distinct_items`` null.
    """
    partial_rollups = build_partial_rollups(net)
    if with_items:
        return merge_partial_rollups(partial_rollups)
    return add_up(
        _count_visits(partial_rollups).withColumn(
            "distinct_items", F.lit(None).cast("int")
        )
    )


def add_up(partial_rows: DataFrame) -> DataFrame:
    """Aggregate rollup rows with disjoint visits and items into one row per group."""
    return partial_rows.groupBy(*GROUP).agg(
        *build_visit_date_aggregates(), *sum_cents(AMOUNTS), *sum_columns(COUNTS)
    )


def convert_rollup_to_dollars(rollup_df: DataFrame) -> DataFrame:
    """Convert cents to dollars and select the rollup's output columns."""
    return rollup_df.withColumns(build_decimal_spend_columns(AMOUNTS)).select(
        *ROLLUP_COLUMNS
    )


def aggregate_group_spend(net: NetSales) -> DataFrame:
    """Return ``ttl_cents`` and ``last_visit`` per identified group, without distinct counts."""
    receipts = net.receipts().filter(is_identified())
    return add_up_spend(receipts.withColumnRenamed("calendar_date", "last_visit"))


def add_up_spend(partial_rows: DataFrame) -> DataFrame:
    """Merge partial ``aggregate_group_spend`` rows into one row per group."""
    last_visit = F.max("last_visit").alias("last_visit")
    return partial_rows.groupBy(*GROUP).agg(*sum_cents(["ttl"]), last_visit)


def select_main_stores(group_spend: DataFrame) -> DataFrame:
    """Derive each customer's main store, level, type, spend and last visit from group spend."""
    customers = group_spend.groupBy("clt_id").agg(
        F.min(store_standing()).alias("main"),
        to_dollars(F.sum("ttl_cents")).alias("ttl_spend"),
        F.max("last_visit").alias("last_visit"),
    )
    return customers.select(
        "clt_id",
        F.col("main.store_name").alias("main_store"),
        "main.disc_level",
        customer_type("main.disc_level").alias("clt_type"),
        "ttl_spend",
        "last_visit",
    )
