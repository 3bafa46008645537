"""Join sales lines and headers as they arrive, in either order.

Neither job buffers rows as join state. Matches are looked up directly in the source sales tables,
whose files are listed once per call and read only for the dates present in each batch.
"""

from __future__ import annotations

from datetime import timedelta
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators.net_sales import NET_LINE_COLUMNS, NetSales, on_days_in
from tillsight.relational import measured, union_all
from tillsight.settings import KpiSettings
from tillsight.sources.commits import AppendTable, KeyedTable
from tillsight.sources.outputs import Outputs
from tillsight.sources.schemas import RECEIPT_KEY, SALES_TABLES
from tillsight.sources.tables import SourcesOrFolder, read_table, stream_table
from tillsight.streaming.batches import process_available_batches

MAX_WAIT = timedelta(hours=72)

_FLAGGED_COLUMNS = [*RECEIPT_KEY, "item_detail_id", "ttl_dollars", "loaded_at"]
_QUARANTINE_SCHEMA = (
    "trx_key bigint, trx_date_id bigint, item_detail_id bigint, ttl_dollars decimal(18,2), "
    "loaded_at timestamp_ntz, status string"
)


def _source_file_path() -> Column:
    return F.col("_metadata.file_path")


def _union_sales_streams(spark: SparkSession, sources: SourcesOrFolder) -> DataFrame:
    """Union both sales streams, tagged with ``is_line``, so they share batches and a checkpoint."""
    return union_all(
        stream_table(spark, sources, table).withColumns(
            {"file": _source_file_path(), "is_line": F.lit(is_line)}
        )
        for table, is_line in zip(SALES_TABLES, (True, False))
    )


def _is_within_max_wait(max_wait: timedelta) -> Column:
    return F.abs(F.col("loaded_at") - F.col("header_loaded_at")) <= _to_interval(
        max_wait
    )


def _to_interval(duration: timedelta) -> Column:
    return F.make_dt_interval(days=F.lit(duration.days), secs=F.lit(duration.seconds))


def _find_files_within_max_wait(
    file_stats_df: DataFrame, label: str, max_wait: timedelta
) -> list[str]:
    """Return earlier batches' files whose load time range is within ``max_wait`` of this batch's."""
    batch_files_df = file_stats_df.filter(F.col("batch") == label)
    wait_interval = _to_interval(max_wait)
    overlaps_window = (
        F.col("last_load")
        >= batch_files_df.select(F.min("first_load") - wait_interval).scalar()
    ) & (
        F.col("first_load")
        <= batch_files_df.select(F.max("last_load") + wait_interval).scalar()
    )
    return [
        row.file
        for row in file_stats_df.filter(
            overlaps_window & (F.col("batch") != label)
        ).collect()
    ]


def _match_lines_and_headers(
    batch_df: DataFrame, net_sales: NetSales, prior_files: list[str]
) -> list[NetSales]:
    """Join new lines to new and prior headers, and prior lines to new headers."""
    detail_df = net_sales.tables.detail
    header_df = net_sales.tables.header
    new_lines_df = batch_df.filter(F.col("is_line")).select(*detail_df.columns)
    new_headers_df = batch_df.filter(~F.col("is_line")).select(*header_df.columns)
    if not prior_files:
        return [net_sales.using(detail=new_lines_df, header=new_headers_df)]
    prior_lines_df, prior_headers_df = (
        df.filter(_source_file_path().isin(prior_files))
        for df in (detail_df, header_df)
    )
    return net_sales.completed_by(
        new_lines_df, new_headers_df, prior_lines_df, prior_headers_df
    )


def stream_net_sales_lines(
    spark: SparkSession,
    sources: SourcesOrFolder,
    kpi: KpiSettings = KpiSettings(),
    output_dir: str | None = None,
    max_wait: timedelta = MAX_WAIT,
) -> DataFrame:
    """Append each net sales line once both the line and its header have arrived (``ready_at``).

    Pairs loaded more than ``max_wait`` apart are excluded. Each pair is emitted by the batch that
    contains its later-arriving row. Min and max load times are tracked per file, so a batch reads
    only the earlier files that could contain a match.
    """
    outputs = Outputs(spark, output_dir).pinned_to(
        "streamed_net_lines", kpi.selection, max_wait
    )
    file_stats_table = KeyedTable(outputs, "streamed_net_lines_files", ["file"])
    matched_table = AppendTable(outputs, "streamed_net_lines")
    # Defer file listing until the stream has determined its backlog, so no backlog file is missed.
    get_net_sales = cache(lambda: NetSales.read(spark, sources, kpi))

    def process_batch(batch_df: DataFrame, label: str) -> None:
        load_time_aggs = [
            F.min("loaded_at").alias("first_load"),
            F.max("loaded_at").alias("last_load"),
        ]
        file_stats_table.upsert(
            label,
            batch_df.groupBy("file").agg(*load_time_aggs, F.lit(label).alias("batch")),
        )
        prior_files = (
            _find_files_within_max_wait(file_stats_table.read(), label, max_wait)
            if matched_table.labels
            else []
        )
        matched_sales = _match_lines_and_headers(batch_df, get_net_sales(), prior_files)
        lines_df = union_all(sales.lines() for sales in matched_sales).filter(
            _is_within_max_wait(max_wait)
        )
        ready_at = F.greatest("loaded_at", "header_loaded_at").alias("ready_at")
        matched_table.append(label, lines_df.select(*NET_LINE_COLUMNS, ready_at))

    process_available_batches(
        _union_sales_streams(spark, sources), matched_table, process_batch
    )
    return matched_table.read()


class Quarantine(AppendTable):
    """Table of sales lines with no matching header.

    Each commit appends newly 'overdue' lines. Its other two partitions supersede those of the
    previous commit: 'waiting' holds pending lines, and 'horizon' holds the watermark (the latest
    header load time).
    """

    def __init__(self, outputs: Outputs, name: str = "unmatched_lines"):
        super().__init__(outputs, name, _QUARANTINE_SCHEMA)

    def read(self) -> DataFrame:
        """Return all overdue lines and the lines that are currently waiting."""
        overdue_df = super().read().filter(F.col("status") == "overdue").drop("status")
        return overdue_df.union(self.latest("waiting"))

    def latest(self, status: str) -> DataFrame:
        """Return the given status partition of the latest commit."""
        return (
            self.written_by(self.labels[-1])
            .filter(F.col("status") == status)
            .drop("status")
        )


def stream_unmatched_lines(
    spark: SparkSession,
    sources: SourcesOrFolder,
    output_dir: str | None = None,
    max_wait: timedelta = MAX_WAIT,
) -> DataFrame:
    """Quarantine sales lines with no header loaded within ``max_wait`` before or after them.

    A line becomes permanently overdue once the header watermark passes its load time plus
    ``max_wait``. Until then it is quarantined as waiting, and is released if its header arrives in
    a later batch. Returns the stored quarantine table.
    """
    quarantine = Quarantine(
        Outputs(spark, output_dir).pinned_to("unmatched_lines", max_wait)
    )
    # Defer file listing until the stream has determined its backlog, so no backlog file is missed.
    get_headers = cache(lambda: read_table(spark, sources, "sales_header"))

    def process_batch(batch_df: DataFrame, label: str) -> None:
        lines_df = batch_df.filter("is_line").drop("is_line")
        header_times_df = batch_df.filter(~F.col("is_line")).select("loaded_at")
        if quarantine.labels:
            lines_df = lines_df.union(quarantine.latest("waiting"))
            header_times_df = header_times_df.union(
                quarantine.latest("horizon").select("loaded_at")
            )
        with measured(
            header_times_df.agg(F.max("loaded_at").alias("loaded_at"))
        ) as watermark_df:
            is_overdue = (
                F.col("loaded_at") + _to_interval(max_wait) < watermark_df.scalar()
            )
            status = F.when(is_overdue, "overdue").otherwise("waiting")
            unmatched_df = _find_unmatched_lines(
                lines_df, get_headers(), max_wait
            ).withColumn("status", status)
            output_df = union_all(
                [unmatched_df, watermark_df.withColumn("status", F.lit("horizon"))]
            )
            quarantine.append(label, output_df, partition_by=["status"])

    process_available_batches(
        _union_sales_streams(spark, sources).select(*_FLAGGED_COLUMNS, "is_line"),
        quarantine,
        process_batch,
    )
    return quarantine.read()


def _find_unmatched_lines(
    lines_df: DataFrame, headers_df: DataFrame, max_wait: timedelta
) -> DataFrame:
    aliases = {name: f"header_{name}" for name in (*RECEIPT_KEY, "loaded_at")}
    candidates_df = (
        headers_df.filter(on_days_in(lines_df))
        .select(*aliases)
        .distinct()
        .toDF(*aliases.values())
    )
    key_conditions = [F.col(key) == F.col(aliases[key]) for key in RECEIPT_KEY]
    return lines_df.join(
        candidates_df, [*key_conditions, _is_within_max_wait(max_wait)], "left_anti"
    )
