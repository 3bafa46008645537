"""Net sales: net merchandise lines joined to header, calendar, store and item hierarchy tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.columns import alias_columns
from tillsight.functions.kpis import (
    bucket_cents,
    clean_text,
    is_identified,
    is_net,
    price_bucket,
)
from tillsight.functions.money import split_cents, combine_cents, to_cents
from tillsight.relational import join_salted
from tillsight.settings import KpiSettings
from tillsight.sources.folders import materialize
from tillsight.sources.loads import LoadWindow
from tillsight.sources.schemas import RECEIPT_KEY
from tillsight.sources.tables import SalesTables, SourcesOrFolder

NET_LINE_TYPES = {
    "trx_key": "bigint",
    "calendar_date": "date",
    "clt_id": "string",
    "disc_level": "int",
    "store_id": "bigint",
    "store_name": "string",
    "item_detail_id": "bigint",
    "subdepartment_id": "bigint",
    "department_id": "bigint",
    "ttl_dollars": "decimal(18,2)",
    "discount_type": "string",
    "price_type": "string",
}
NET_LINE_COLUMNS = list(NET_LINE_TYPES)
NET_LINE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in NET_LINE_TYPES.items())

# Above this many distinct days, use a range filter instead of an IN list.
MAX_LISTED_DAYS = 1000

# A card or group with more headers than this is salted into buckets of roughly this size.
MAX_PART_RECEIPTS = 50_000

# Target receipts per task, for tasks that hold state for each receipt's items or departments.
TASK_RECEIPTS = 50_000


def estimate_num_tasks(num_receipts: int) -> int:
    """Return a task count that scales with the number of receipts, keeping task size bounded."""
    return num_receipts // TASK_RECEIPTS + 1


def in_date_range(settings: KpiSettings) -> Column:
    """Return a predicate that checks whether ``calendar_date`` is in the configured date range."""
    return F.col("calendar_date").between(settings.start_date, settings.end_date)


def is_excluded_item(settings: KpiSettings) -> Column:
    """Return a predicate that matches excluded (non-merchandise) items."""
    return F.col("item_detail_id").isin(list(settings.excluded_items))


def on_days_in(rows: DataFrame) -> Column:
    """Build a pushdown filter on ``trx_date_id`` that covers at least the days in ``rows``."""
    date_id = F.col("trx_date_id")
    ids = sorted(
        row.trx_date_id
        for row in rows.select(date_id).distinct().take(MAX_LISTED_DAYS + 1)
    )
    if len(ids) > MAX_LISTED_DAYS:
        return date_id.between(*rows.agg(F.min(date_id), F.max(date_id)).first())
    if ids and ids[-1] - ids[0] < 2 * len(ids):
        return date_id.between(ids[0], ids[-1])
    return date_id.isin(ids)


@cache
def _build_receipt_amount_exprs() -> tuple[dict[str, Column], dict[str, Column]]:
    """Return the line-level ``split_cents`` columns and the receipt aggregates built from them."""
    split_columns = split_cents("ttl_cents")
    high, low = map(bucket_cents, split_columns)
    return split_columns, {name: combine_cents(high[name], low[name]) for name in high}


@cache
def _multiply_by_header_count(amount: str) -> Column:
    """Scale by ``copies``, skipping the costly wide-decimal multiply in the usual one-copy case."""
    cents = F.col(amount)
    header_count = F.col("copies")
    return F.when(header_count == 1, cents).otherwise(cents * header_count)


@dataclass(frozen=True, eq=False)
class NetSales:
    """Net sales derived from the sales tables, at line or receipt grain.

    All joins are inner joins, so unmatched lines are dropped and duplicate header or hierarchy
    rows cause fan-out. Dimension tables are joined one at a time, directly from their scans, so
    Spark can use each table's size to choose between a broadcast join and a shuffle join.

    ``on_days`` expresses the date range as a predicate on date ids. It is pushed down to the scans
    of both sales tables for partition pruning and row group skipping.
    """

    tables: SalesTables
    settings: KpiSettings
    on_days: Column

    @classmethod
    def of(cls, tables: SalesTables, settings: KpiSettings) -> NetSales:
        """Build net sales from the given tables. Only the calendar is read eagerly."""
        return cls(
            tables,
            settings,
            on_days_in(tables.calendar.filter(in_date_range(settings))),
        )

    @classmethod
    def read(
        cls, spark: SparkSession, sources: SourcesOrFolder, settings: KpiSettings
    ) -> NetSales:
        """Read the source tables and build net sales from them."""
        return cls.of(SalesTables.read(spark, sources), settings)

    def using(self, **tables: DataFrame) -> NetSales:
        """Return a copy with the given tables, such as ``detail`` or ``header``, replaced."""
        return replace(self, tables=replace(self.tables, **tables))

    def on_days_of(self, rows: DataFrame) -> NetSales:
        """Narrow the date filter to the days in ``rows``, so a small load avoids a full scan."""
        return replace(self, on_days=on_days_in(rows.filter(self.on_days)))

    def of_lines(self, lines: DataFrame) -> NetSales:
        """Return the net sales for a batch of lines."""
        return self.using(detail=lines).on_days_of(lines)

    def completed_by(
        self,
        lines: DataFrame,
        headers: DataFrame,
        old_lines: DataFrame,
        old_headers: DataFrame,
    ) -> list[NetSales]:
        """Return the join deltas: new lines with all headers, and old lines with new headers."""
        return [
            self.using(
                detail=lines, header=headers.unionByName(old_headers)
            ).on_days_of(lines),
            self.using(detail=old_lines, header=headers).on_days_of(headers),
        ]

    def staged(self, load: LoadWindow) -> SalesTables:
        """Return the tables with lines and headers filtered to the load and date range, and staged.

        Parquet scans cannot prune on ``loaded_at``, so each unstaged read would scan all history.
        """
        detail, header = (
            materialize(load.rows(table).filter(self.on_days))
            for table in (self.tables.detail, self.tables.header)
        )
        return replace(self.tables, detail=detail, header=header)

    def added_by(
        self, load: LoadWindow, staged: SalesTables | None = None
    ) -> list[NetSales]:
        """Return the incremental net sales that a load adds to earlier loads.

        If ``staged`` is given, the load's rows are read from it, so it must contain all of them.
        """
        detail = self.tables.detail
        header = self.tables.header
        load_tables = staged or self.tables
        lines = load.rows(load_tables.detail)
        headers = load.rows(load_tables.header)
        if load.start is None:
            return [self.using(detail=lines, header=headers)]
        old_lines = load.earlier_rows(detail)
        old_headers = load.earlier_rows(header)
        return self.completed_by(lines, headers, old_lines, old_headers)

    @cached_property
    def days(self) -> DataFrame:
        """Calendar rows within the date range."""
        return self.tables.calendar.filter(in_date_range(self.settings))

    @cached_property
    def scanned_goods(self) -> DataFrame:
        """Net merchandise lines with ``ttl_cents`` and price ``bucket``, before any joins."""
        ignore_case = self.settings.ignore_case
        line_filter = is_net("is_net_sales_r", ignore_case) & ~is_excluded_item(
            self.settings
        )
        return (
            self.tables.detail.filter(self.on_days & line_filter)
            .withColumns(self._cleaned("discount_type", "price_type"))
            .withColumn("ttl_cents", to_cents("ttl_dollars"))
            .withColumn("bucket", price_bucket(ignore_case))
        )

    @cached_property
    def goods(self) -> DataFrame:
        """Net merchandise lines joined to the item hierarchy, before the header join."""
        return (
            self.scanned_goods.join(self.tables.item, "item_detail_id")
            .join(self.tables.subdepartment, "subdepartment_id")
            .join(self.tables.department, "department_id")
        )

    @cached_property
    def headers(self) -> DataFrame:
        """Net headers, before the calendar and store joins."""
        header_filter = self.on_days & is_net(
            "is_net_sales_h", self.settings.ignore_case
        )
        headers = self.tables.header.filter(header_filter).withColumns(
            self._cleaned("clt_id")
        )
        return headers.withColumnRenamed("loaded_at", "header_loaded_at")

    @cached_property
    def distinct_headers(self) -> DataFrame:
        """Net headers deduplicated to avoid join fan-out, with their row count in ``copies``."""
        grouped = self.headers.groupBy(*RECEIPT_KEY, "clt_id", "disc_level", "store_id")
        # The filter stops the count from being pruned where unused, so all plans share one shuffle.
        return grouped.agg(F.count("*").alias("copies")).filter(F.col("copies") > 0)

    @cached_property
    def tasks(self) -> int:
        """Task count from ``estimate_num_tasks``, at least one per core. Runs a header count."""
        num_cores = self.headers.sparkSession.sparkContext.defaultParallelism
        return max(estimate_num_tasks(self.headers.count()), num_cores)

    def lines(self) -> DataFrame:
        """Return one row per net line. AQE handles join skew from oversized receipts."""
        return self._with_day_and_store(self.goods.join(self.headers, RECEIPT_KEY))

    def weighted_lines(
        self, customers: DataFrame | None = None, summed_by: Sequence[str] = ()
    ) -> DataFrame:
        """Return net lines for aggregation. Duplicate headers scale ``ttl_cents`` without fan-out.

        ``customers`` restricts the result to those customers and adds its columns. It is joined to
        the headers, which are far fewer than the lines, with salting for shared cards. The join is
        materialised so that later passes over the lines don't recompute it.

        ``summed_by`` pre-aggregates each receipt's lines by those columns and drops the others.
        This removes skew from oversized receipts, and the join runs on ``tasks`` partitions.
        """
        lines, headers = self.goods, self.distinct_headers
        if customers is not None:
            card_headers = headers.filter(is_identified())
            raw_card_headers = self.headers.filter(is_identified())
            headers = materialize(
                join_salted(
                    card_headers,
                    customers,
                    ["clt_id"],
                    "trx_key",
                    MAX_PART_RECEIPTS,
                    raw_card_headers,
                )
            )
        if summed_by:
            split_columns, amounts = _build_receipt_amount_exprs()
            grouped = lines.withColumns(split_columns).groupBy(*RECEIPT_KEY, *summed_by)
            join_inputs = grouped.agg(amounts["ttl_cents"].alias("ttl_cents")), headers
            lines, headers = (
                df.repartition(self.tasks, *RECEIPT_KEY) for df in join_inputs
            )
        joined = lines.join(headers, RECEIPT_KEY)
        if not summed_by:
            # Derive cents after the shuffle: dollars are a third as wide as the decimal cents.
            joined = joined.withColumn("ttl_cents", to_cents("ttl_dollars"))
        return self._weighted(joined, ["ttl_cents"])

    def receipts(self) -> DataFrame:
        """Return cents by price bucket and ``items`` for each distinct net header with net lines.

        Lines are aggregated map-side, so only receipts are shuffled. A receipt's item set is
        bounded by the size of the item dimension, regardless of its line count.
        """
        split_columns, amounts = _build_receipt_amount_exprs()
        items = F.collect_set("item_detail_id").alias("items")
        totals = (
            self.goods.withColumns(split_columns)
            .groupBy(*RECEIPT_KEY)
            .agg(*alias_columns(amounts), items)
        )
        return self._weighted(
            totals.join(self.distinct_headers, RECEIPT_KEY), list(amounts)
        )

    def receipt_headers(self) -> DataFrame:
        """Return net headers with day and store, at least one per receipt. Reads no lines."""
        return self._with_day_and_store(self.headers)

    def _weighted(self, df: DataFrame, amounts: Sequence[str]) -> DataFrame:
        weighted = df.withColumns(
            {amount: _multiply_by_header_count(amount) for amount in amounts}
        )
        return self._with_day_and_store(weighted)

    def _with_day_and_store(self, df: DataFrame) -> DataFrame:
        """Add calendar columns and ``store_name`` after the main shuffle, to keep it narrow."""
        stores = self.tables.store.withColumns(self._cleaned("store_name"))
        return df.join(self.days, "trx_date_id").join(stores, "store_id")

    def _cleaned(self, *columns: str) -> dict[str, Column]:
        return {name: clean_text(name, self.settings.ignore_case) for name in columns}
