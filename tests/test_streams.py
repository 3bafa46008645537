"""Test that streaming results are independent of micro-batch boundaries and restarts."""

import os
import random
from collections.abc import Container
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.compare import assert_same_rows, run_sql
from tests.shop import ShopDataset, make_messy_shop, write_rows
from tests.stops import crash_after_commit, crash_after_write, unreadable
from tillsight import Sources, streaming
from tillsight.plans.features_sql import CLUSTERING_INPUT
from tillsight.sources.commits import AppendTable
from tillsight.sources.outputs import Outputs
from tillsight.sources.schemas import SALES_TABLES
from tillsight.streaming import kpis_sql, matching_sql, segments_sql
from tillsight.streaming.matching import Quarantine


class StreamFeed:
    """File source for the messy shop dataset that splits each streamed table into three files."""

    def __init__(self, folder: Path, tables: Container[str], in_order: bool):
        self.folder, self._streamed = folder, {}
        # Force the minimum micro-batch size: one file per stream.
        self.sources = Sources(str(folder), max_batch_bytes=1)
        for table, rows in make_messy_shop().rows.items():
            if table in tables:
                random.Random(2).shuffle(rows)
                self._streamed[table] = (
                    sorted(rows, key=lambda row: row[-1]) if in_order else rows
                )
                (folder / f"{table}.parquet").mkdir()
            else:
                write_rows(table, rows, folder / f"{table}.parquet")

    def deliver(self, *parts: int, backdated: bool = False) -> None:
        for table, rows in self._streamed.items():
            for part in parts:
                chunk = rows[len(rows) * part // 3 : len(rows) * (part + 1) // 3]
                file = self.folder / f"{table}.parquet" / f"{part}.parquet"
                write_rows(table, chunk, file)
                if backdated:
                    os.utime(file, (1e9, 1e9))


@pytest.mark.parametrize(
    "name, table",
    [
        ("stream_customer_store_rollup", "streamed_rollup"),
        ("stream_customer_main_store", "streamed_main_store"),
        ("stream_store_daily_sales", "store_daily_sales"),
    ],
)
def test_aggregation_recovers_from_crash_with_out_of_order_lines(
    spark, tmp_path, out, name, table
):
    feed = StreamFeed(tmp_path, ["sales_detail"], in_order=False)
    job = getattr(streaming, name)
    feed.deliver(0, 1)
    with crash_after_write(f"{table}/commit=2"):
        job(spark, feed.sources, output_dir=out)
    feed.deliver(2, backdated=True)
    result_df = job(spark, feed.sources, output_dir=out)
    assert_same_rows(result_df, run_sql(getattr(kpis_sql, name.upper()), tmp_path))
    assert AppendTable(Outputs(spark, out), table).labels == [
        "batch-0",
        "batch-1",
        "batch-2",
    ]


@pytest.mark.parametrize(
    "name, table",
    [
        ("stream_net_sales_lines", "streamed_net_lines"),
        ("stream_unmatched_lines", "unmatched_lines"),
    ],
)
def test_join_recovers_from_crash_with_out_of_order_backlog(
    spark, tmp_path, out, name, table
):
    feed = StreamFeed(tmp_path, SALES_TABLES, in_order=False)
    job = getattr(streaming, name)
    feed.deliver(0, 1, 2)
    with crash_after_write(f"{table}/commit=2"):
        job(spark, feed.sources, output_dir=out)
    result_df = job(spark, feed.sources, output_dir=out)
    assert_same_rows(result_df, run_sql(getattr(matching_sql, name.upper()), tmp_path))


@pytest.mark.parametrize("name", ["stream_net_sales_lines", "stream_unmatched_lines"])
def test_join_matches_reference_sql_after_each_batch(spark, tmp_path, out, name):
    feed = StreamFeed(tmp_path, SALES_TABLES, in_order=True)
    job = getattr(streaming, name)
    assert job(spark, feed.sources, output_dir=out).isEmpty()
    for part in range(3):
        feed.deliver(part)
        result_df = job(spark, feed.sources, output_dir=out)
        assert_same_rows(
            result_df, run_sql(getattr(matching_sql, name.upper()), tmp_path)
        )


def write_sales_batch(shop, folder, batch_id):
    for table in SALES_TABLES:
        write_rows(
            table, shop.rows[table], folder / f"{table}.parquet" / f"{batch_id}.parquet"
        )


def test_saved_quarantine_matches_result_and_evicts_pending_lines(spark, tmp_path, out):
    def process_batch(batch_id, shop):
        write_sales_batch(shop, tmp_path, batch_id)
        unmatched_df = streaming.stream_unmatched_lines(spark, str(tmp_path), out)
        quarantine = Quarantine(Outputs(spark, out))
        assert_same_rows(quarantine.read(), unmatched_df)
        dfs = (unmatched_df, quarantine.latest("waiting"))
        return [sorted(row.trx_key for row in df.collect()) for df in dfs]

    first, second = ShopDataset(), ShopDataset()
    for key, day in [(1, "2025-03-01"), (2, "2025-03-10"), (3, "2025-03-10")]:
        first.line(key, day, 5)
    first.sale("A", 5, "2025-03-10")
    assert process_batch(0, first) == [[1, 2, 3], [2, 3]]
    second.header(2, "2025-03-10", "A", loaded_at=pd.Timestamp("2025-03-13 12:00:00"))
    second.header(3, "2025-03-10", "A", loaded_at=pd.Timestamp("2025-03-13 12:00:01"))
    assert process_batch(1, second) == [[1, 3], []]


def test_late_row_does_not_trigger_rescan_of_old_files(spark, tmp_path, out):
    sources = StreamFeed(tmp_path, SALES_TABLES, in_order=True).sources
    early = ShopDataset()
    late = ShopDataset()
    early.sale("A", 1, "2025-03-01", key=1)
    late.line(1, "2025-03-01", 2, loaded_at=pd.Timestamp("2025-03-20"))
    late.header(1, "2025-03-01", "B", loaded_at=pd.Timestamp("2025-03-21"))
    write_sales_batch(early, tmp_path, 0)
    streaming.stream_net_sales_lines(spark, sources, output_dir=out)
    with unreadable(tmp_path.glob("sales_*/0.parquet")):
        write_sales_batch(late, tmp_path, 1)
        lines_df = streaming.stream_net_sales_lines(spark, sources, output_dir=out)
    assert sorted(lines_df.select("clt_id", "ttl_dollars").collect()) == [
        ("A", 1),
        ("B", 2),
    ]


@pytest.mark.parametrize(
    "name", ["stream_customer_store_rollup", "stream_customer_main_store"]
)
def test_batch_does_not_read_unaffected_customer_buckets(spark, tmp_path, out, name):
    shop = ShopDataset()
    job = getattr(streaming, name)
    for clt_id in ("A", "B", "B"):
        shop.sale(clt_id, 1)
    lines = shop.rows.pop("sales_detail")
    sources = Sources(shop.write(tmp_path), max_batch_bytes=1)
    write_rows(
        "sales_detail", lines[:1], tmp_path / "sales_detail.parquet" / "0.parquet"
    )
    job(spark, sources, output_dir=out, buckets=1000)
    with unreadable(Path(out).rglob("part-*")):
        for n in (1, 2):
            write_rows(
                "sales_detail",
                [lines[n]],
                tmp_path / "sales_detail.parquet" / f"{n}.parquet",
            )
        result_df = job(spark, sources, output_dir=out, buckets=1000)
    assert_same_rows(result_df, run_sql(getattr(kpis_sql, name.upper()), tmp_path))


def test_late_lines_are_routed_to_side_output(spark, tmp_path, out):
    shop = ShopDataset()
    shop.sale("A", 1, "2025-03-01", loaded_at=pd.Timestamp("2025-03-08 23:59:59"))
    shop.sale("B", 2, "2025-03-01", loaded_at=pd.Timestamp("2025-03-09"))
    folder = shop.write(tmp_path)
    [row] = streaming.stream_store_daily_sales(spark, folder, output_dir=out).collect()
    assert (row.ttl_spend, row.customers, row.late_lines, row.late_spend) == (
        1,
        1,
        1,
        2,
    )
    late_df = AppendTable(Outputs(spark, out), "late_sales_lines").read()
    assert late_df.select("clt_id", "ttl_dollars").collect() == [("B", 2)]


def test_scoring_keeps_highest_line_id_regardless_of_arrival_order(
    spark, tmp_path, out
):
    feed = StreamFeed(tmp_path, ["kpi_export"], in_order=False)
    feed.deliver(0, 1, 2)
    with crash_after_write("streamed_labels/commit=2"):
        streaming.stream_segment_scoring(spark, feed.sources, output_dir=out)
    result_df = streaming.stream_segment_scoring(spark, feed.sources, output_dir=out)
    assert_same_rows(result_df, run_sql(segments_sql.STREAM_SEGMENT_SCORING, tmp_path))


@pytest.mark.parametrize(
    "name, source, table, sql",
    [
        ("stream_segment_scoring", "kpi_export", "streamed_labels", segments_sql),
        ("stream_customer_main_store", "sales_detail", "streamed_main_store", kpis_sql),
    ],
    ids=["with state", "without state"],
)
def test_batch_replay_is_idempotent(spark, tmp_path, out, name, source, table, sql):
    feed = StreamFeed(tmp_path, [source], in_order=False)
    job = getattr(streaming, name)
    feed.deliver(0, 1, 2)
    with crash_after_commit(table, "batch-1"):
        job(spark, feed.sources, output_dir=out)
    result_df = job(spark, feed.sources, output_dir=out)
    assert_same_rows(result_df, run_sql(getattr(sql, name.upper()), tmp_path))


def test_centroid_update_processes_each_delivery_exactly_once(spark, tmp_path, out):
    shop = make_messy_shop()
    export_rows = shop.rows.pop("kpi_export")
    folder = shop.write(tmp_path)
    write_rows(
        "kpi_export", export_rows, tmp_path / "kpi_export.parquet" / "first.parquet"
    )
    with crash_after_write("learned_centres/commit=2"):
        streaming.stream_centre_update(spark, folder, output_dir=out)
    result = streaming.stream_centre_update(spark, folder, output_dir=out).toPandas()
    result = result.set_index("cluster_id").sort_index()

    rows = run_sql(
        f"FROM ({CLUSTERING_INPUT}) JOIN kpi_export USING (line_id)", folder
    ).to_pandas()
    points = brute_force.standardize(rows)
    centroids = (
        pd.read_parquet(f"{folder}/start_centres.parquet")
        .set_index("cluster_id")
        .to_numpy()
    )
    labels = np.full(len(points), -1)
    for files in (["kpis_0.csv", "kpis_1.csv"], ["kpis_2.csv"], ["kpis_3.csv"]):
        in_batch = rows.file_name.isin(files)
        labels[in_batch] = np.nanargmin(
            brute_force.distances(points[in_batch], centroids), axis=1
        )
        for cluster_idx in set(labels[in_batch]):
            centroids[cluster_idx] = points[labels == cluster_idx].mean(0)
    assert list(result.rows_seen) == list(np.bincount(labels, minlength=len(centroids)))
    np.testing.assert_allclose(result.drop(columns="rows_seen"), centroids, atol=1e-9)

    redelivered_rows = [
        (line_id + len(export_rows), *rest) for line_id, *rest in export_rows
    ]
    write_rows(
        "kpi_export",
        redelivered_rows,
        tmp_path / "kpi_export.parquet" / "second.parquet",
    )
    with crash_after_commit("learned_centres", "batch-1-1"):
        streaming.stream_centre_update(spark, folder, output_dir=out)
    updated_df = streaming.stream_centre_update(spark, folder, output_dir=out)
    assert sum(row.rows_seen for row in updated_df.collect()) == 2 * len(points)
