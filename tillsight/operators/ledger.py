"""A ledger of additive facts per group and day that can be summed into the rollup for any run time.

Distinct counts are made additive. An item is counted once, in ``new_items``. Each visit records the
``previous_date`` on which its ``trx_key`` was seen, and counts towards a period only if that date
falls outside the period.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.columns import alias_columns, sum_columns
from tillsight.functions.kpis import SPEND_BUCKETS
from tillsight.functions.money import sum_or_zero
from tillsight.functions.periods import VISIT_PERIODS, period_conditions
from tillsight.operators.net_sales import NetSales, estimate_num_tasks
from tillsight.operators.rollup import (
    GROUP,
    find_skewed_groups,
    sum_cents_by_period,
    build_salted_receipts,
    build_visit_date_aggregates,
)
from tillsight.relational import cached, join_null_safe, measured, union_all
from tillsight.sources.commits import PartitionedTable, customer_bucket
from tillsight.sources.folders import materialize
from tillsight.sources.outputs import Outputs

_AMOUNT_COLUMNS = [f"{amount}_cents" for amount in ("ttl", *SPEND_BUCKETS)]
_SALTED_KEYS = [*GROUP, "salt"]
_VISIT_KEYS = [*GROUP, "trx_key"]
_RECEIPT_COLUMNS = [
    *_SALTED_KEYS,
    "trx_key",
    "calendar_date",
    "items",
    *_AMOUNT_COLUMNS,
]
_LEDGER_PARTITION = -1
# Number of arrays that a skewed group's items are split across.
_ITEM_SALT_BUCKETS = 64


def build_daily_ledger(
    receipts: DataFrame,
    num_partitions: int,
    amount_columns: Sequence[str] = _AMOUNT_COLUMNS,
) -> DataFrame:
    """Build the ledger in one pass over the output of ``build_salted_receipts``.

    Receipts are split into ``num_partitions``. Each group's daily totals, including
    ``amount_columns``, are aggregated and materialised within its partition. Only skewed groups,
    whose salt buckets may share items and days, are shuffled again.
    """
    facts = _build_item_and_visit_facts(
        _with_previous_date(receipts.repartition(num_partitions, *_SALTED_KEYS)),
        amount_columns,
    )
    is_salted = F.isnotnull("salt")
    item = F.col("item")
    partial_totals = materialize(
        facts.groupBy(
            *_SALTED_KEYS,
            F.when(is_salted, item).alias("shared_item"),
            "calendar_date",
            "previous_date",
        ).agg(
            F.count(F.when(~is_salted, item)).alias("new_items"),
            *sum_columns(["visits", *amount_columns]),
        )
    )
    is_shared_item = F.isnotnull("shared_item")
    merge_keys = [*GROUP, "shared_item", "day", "previous_date"]
    merged = (
        partial_totals.filter(is_salted)
        .withColumn("day", F.when(~is_shared_item, F.col("calendar_date")))
        .repartition(num_partitions, *merge_keys)
        .groupBy(*merge_keys)
        .agg(
            _min_calendar_date(), *sum_columns(["visits", "new_items", *amount_columns])
        )
    )
    skewed_totals = _aggregate_by_day(
        merged.withColumn("new_items", F.col("new_items") + is_shared_item.cast("int")),
        amount_columns,
    )
    return (
        partial_totals.filter(~is_salted)
        .select(*skewed_totals.columns)
        .unionByName(skewed_totals)
    )


def build_rollup_aggregates(
    boundaries: Mapping[str, Column], amount_columns: Sequence[str] = _AMOUNT_COLUMNS
) -> list[Column]:
    """Build the aggregate expressions that roll up a group's ledger rows for one run time."""
    in_period = period_conditions(boundaries)
    previous_in_period = period_conditions(boundaries, "previous_date")
    is_first_occurrence = F.isnull("previous_date")
    counts = {
        "ttl_visits": sum_or_zero("visits", is_first_occurrence),
        "distinct_items": F.sum("new_items"),
    } | {
        f"{p}_months_visits": sum_or_zero(
            "visits", in_period[p] & (is_first_occurrence | ~previous_in_period[p])
        )
        for p in VISIT_PERIODS
    }
    date_aggregates = build_visit_date_aggregates("calendar_date", "calendar_date")
    return [
        *date_aggregates,
        *sum_columns(amount_columns),
        *sum_cents_by_period(in_period),
        *alias_columns(counts),
    ]


class IncrementalLedger:
    """An append-only ledger, updated incrementally with each load.

    A late-arriving receipt that falls between two dates of a ``trx_key`` adds a correcting entry.
    Previously seen visits and items are stored in customer buckets of the same table, so each load
    needs only one commit. There are nearly as many items as sales lines, so items are shuffled and
    stored as arrays rather than individual rows.
    """

    # Schema version. Increment when the stored columns change so incompatible folders are rejected.
    LAYOUT = 2

    def __init__(self, outputs: Outputs, name: str, buckets: int):
        partition_expr = F.when(
            F.isnull("calendar_date"), customer_bucket(buckets)
        ).otherwise(_LEDGER_PARTITION)
        self._table = PartitionedTable(outputs, name, partition_expr)

    @property
    def labels(self) -> list[str]:
        """The labels of the committed loads, oldest first."""
        return self._table.labels

    def read(self) -> DataFrame:
        """Read the ledger rows from all loads."""
        return self._table.read([_LEDGER_PARTITION])

    def add(self, label: str, sales: Sequence[NetSales]) -> None:
        """Append the ledger entries, new visits and new items from one load of sales."""
        num_partitions = max(net_sales.tasks for net_sales in sales)
        # Size statistics let Spark broadcast the skewed groups instead of shuffling the receipts.
        with (
            measured(
                find_skewed_groups(sales).repartition(num_partitions)
            ) as skewed_groups,
            cached(
                self._receipts(sales, skewed_groups).repartition(
                    num_partitions, *_SALTED_KEYS
                )
            ) as receipts,
        ):
            num_write_tasks = estimate_num_tasks(receipts.count())
            state_df = self._members(receipts)
            # Materialise because the items are both counted and stored, and Spark does not reuse a
            # shuffle that reads from a cache.
            new_items = materialize(_get_new_items(receipts, state_df))
            with measured(
                _get_existing_visits(state_df).repartition(
                    num_partitions, *_SALTED_KEYS
                )
            ) as existing_visits:
                visits = _select_visits(receipts).distinct()
                new_visits = join_null_safe(
                    visits, existing_visits, [*_VISIT_KEYS, "visit_date"], "left_anti"
                )
                entries = [
                    receipts.select(*GROUP, "calendar_date", *_AMOUNT_COLUMNS),
                    _build_item_entries(new_items),
                    _build_visit_entries(
                        existing_visits.unionByName(new_visits).repartition(
                            num_partitions, *_VISIT_KEYS
                        ),
                        1,
                    ),
                    _build_visit_entries(existing_visits, -1),
                ]
                output_df = union_all(
                    [
                        _aggregate_by_day(union_all(entries)),
                        new_visits.drop("salt"),
                        new_items,
                    ]
                )
                # Co-locate a group's days in one file so summaries can aggregate them map-side.
                range_keys = ["part", *_VISIT_KEYS, "calendar_date"]
                self._table.add(
                    label,
                    output_df,
                    spread=lambda df: df.repartitionByRange(
                        num_write_tasks, *range_keys
                    ),
                )

    def _receipts(
        self, sales: Sequence[NetSales], skewed_groups: DataFrame
    ) -> DataFrame:
        """Build the salted receipts for a load.

        After the first load, receipts come from many joins. They are materialised to truncate the
        lineage, as every downstream query plan would otherwise repeat those joins.
        """
        receipts = build_salted_receipts(sales, skewed_groups).select(*_RECEIPT_COLUMNS)
        return materialize(receipts) if self.labels else receipts

    def _members(self, receipts: DataFrame) -> DataFrame:
        """Read the stored state matching the receipts: ``items`` by group, visits by ``trx_key``.

        One scan of the affected customer buckets finds both, as item rows have a null ``trx_key``.
        """
        visits = receipts.withColumnRenamed("calendar_date", "visit_date")
        if not self.labels:
            return visits.limit(0)
        partitions = self._table.parts_of(
            visits.withColumn("calendar_date", F.lit(None))
        )
        state_df = self._table.read(partitions).select(
            *_VISIT_KEYS, "visit_date", "items"
        )
        lookup_keys = union_all(
            receipts.select(*key).distinct() for key in ([*_VISIT_KEYS, "salt"], GROUP)
        )
        return materialize(join_null_safe(state_df, lookup_keys, _VISIT_KEYS, "inner"))


def _select_visits(receipts: DataFrame) -> DataFrame:
    return receipts.select(
        *_VISIT_KEYS, "salt", F.col("calendar_date").alias("visit_date")
    )


def _get_existing_visits(state_df: DataFrame) -> DataFrame:
    """Return stored visits whose ``trx_key`` recurs in this load, with this load's ``salt``."""
    return state_df.filter(F.isnotnull("trx_key")).select(
        *_VISIT_KEYS, "salt", "visit_date"
    )


def _get_new_items(receipts: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return arrays of ``items`` new to their group, each array dated by its earliest purchase."""
    item = F.explode("items").alias("item")
    purchased_items = receipts.select(*_SALTED_KEYS, "calendar_date", item)
    # Force a sort-merge join: Spark underestimates exploded arrays and would broadcast too much.
    existing_items = state_df.select(*GROUP, item).hint("merge")
    new_items = join_null_safe(
        purchased_items, existing_items, [*GROUP, "item"], "left_anti"
    )
    item_salt = F.when(
        F.isnotnull("salt"), F.pmod(F.xxhash64("item"), _ITEM_SALT_BUCKETS)
    ).alias("lane")
    aggregates = {"items": F.collect_set("item"), "visit_date": F.min("calendar_date")}
    return (
        new_items.groupBy(*GROUP, item_salt)
        .agg(*alias_columns(aggregates))
        .drop("lane")
    )


def _build_item_entries(items: DataFrame) -> DataFrame:
    entry_columns = {"calendar_date": F.col("visit_date"), "new_items": F.size("items")}
    return items.select(*GROUP, *alias_columns(entry_columns))


def _with_previous_date(visits: DataFrame) -> DataFrame:
    # Headers are already deduplicated, so a visit has at most one row per day and store.
    visit_window = Window.partitionBy(*_SALTED_KEYS, "trx_key").orderBy("calendar_date")
    return visits.withColumn("previous_date", F.lag("calendar_date").over(visit_window))


def _min_calendar_date() -> Column:
    return F.min("calendar_date").alias("calendar_date")


def _build_item_and_visit_facts(
    receipts: DataFrame, amount_columns: Sequence[str]
) -> DataFrame:
    """Aggregate each salted group to one row per ``item`` and one per visit date pair.

    Item rows hold the first purchase date. Visit rows are keyed by ``visit_date`` and
    ``previous_date``, and hold the amounts and the ``visits`` count.
    """
    exploded = receipts.withColumn("item", F.explode(F.array_prepend("items", None)))
    visit_columns = {name: F.col(name) for name in ("previous_date", *amount_columns)}
    visit_columns |= {"visit_date": F.col("calendar_date"), "visits": F.lit(1)}
    return (
        exploded.withColumns(
            {
                name: F.when(F.isnull("item"), column)
                for name, column in visit_columns.items()
            }
        )
        .groupBy(*_SALTED_KEYS, "item", "previous_date", "visit_date")
        .agg(_min_calendar_date(), *sum_columns(["visits", *amount_columns]))
    )


def _build_visit_entries(visits: DataFrame, sign: int) -> DataFrame:
    entries = visits.withColumnRenamed("visit_date", "calendar_date")
    return _with_previous_date(entries).withColumn("visits", F.lit(sign))


def _aggregate_by_day(
    entries: DataFrame, amount_columns: Sequence[str] = _AMOUNT_COLUMNS
) -> DataFrame:
    grouped_by_day = entries.groupBy(*GROUP, "calendar_date", "previous_date")
    return grouped_by_day.agg(*sum_columns(["visits", "new_items", *amount_columns]))
