"""Scalability tests covering query plans, data skew and shuffle sizes."""

import io
import re
from contextlib import redirect_stdout
from decimal import Decimal
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, run_sql
from tests.shop import ShopDataset, make_messy_shop
from tillsight import KpiSettings, plans
from tillsight.operators import net_sales, rollup
from tillsight.operators.month_ends import build_customer_ledger
from tillsight.operators.net_sales import NetSales
from tillsight.operators.ranking import (
    compute_cumulative_distribution,
    compute_exact_percentiles,
)
from tillsight.operators.summary import build_kpi_summary
from tillsight.plans.kpis_sql import CUSTOMER_KPI_SUMMARY, MONTH_END_KPI_BACKFILL
from tillsight.plans.sales_scoring_sql import SEGMENT_TOP_ITEMS
from tillsight.plans.stores_sql import STORE_DEPARTMENT_GROWTH
from tillsight.relational import (
    find_skewed_keys,
    join_salted,
    get_top_n_per_group,
    with_salt,
)
from tillsight.sources.folders import materialize, get_shared_folder
from tillsight.sources.tables import create_small_dataframe


@pytest.fixture
def cluster(spark):
    """Return a session that simulates large tables: no auto-broadcast or partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 7)
    return session


def plan_of(frame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        frame.explain("formatted")
    return buffer.getvalue()


def run_and_capture_plans(job, *args):
    """Run a job and return its result along with the query plan of each Parquet write."""
    write_plans = []
    original_write = DataFrameWriter.parquet

    def write_and_capture_plan(writer, *args, **kwargs):
        original_write(writer, *args, **kwargs)
        write_plans.append(plan_of(writer._df))

    with patch.object(DataFrameWriter, "parquet", write_and_capture_plan):
        return job(*args), write_plans


def test_summary_plan_has_no_forced_broadcast_or_row_expansion(cluster, messy):
    summary_df = build_kpi_summary(NetSales.read(cluster, messy, KpiSettings()))
    forbidden_pattern = "Broadcast|Cartesian|Expand|Window|Python|SinglePartition"
    assert not re.search(forbidden_pattern, plan_of(summary_df))
    assert_same_rows(summary_df, run_sql(CUSTOMER_KPI_SUMMARY, messy))


def test_sales_scans_push_down_date_filters_and_prune_columns(spark, messy):
    plan_nodes = plan_of(plans.customer_visit_gaps(spark, messy)).split("\n\n")
    for flag_column in ("is_net_sales_r", "is_net_sales_h"):
        [scan] = [
            node
            for node in plan_nodes
            if "Scan parquet" in node and flag_column in node
        ]
        assert (
            "GreaterThanOrEqual(trx_date_id,31), LessThanOrEqual(trx_date_id,486)"
            in scan
        )
        assert not re.search("loaded_at|ttl_dollars|discount_type", scan)


def test_duplicate_lines_and_headers_do_not_cause_join_explosion(spark, tmp_path):
    shop = ShopDataset()
    shop.sale("A", 0.01)
    shop.rows["sales_detail"] *= 300_000
    shop.rows["sales_header"] *= 300_000
    [row] = plans.customer_kpi_summary(spark, shop.write(tmp_path)).collect()
    assert (row.ttl_spend, row.ttl_visit, row.basket_diversity) == (900_000_000, 1, 1)


@pytest.mark.parametrize("ansi", [True, False])
def test_max_decimal_amounts_sum_exactly(cluster, tmp_path, ansi):
    shop = ShopDataset()
    max_amount = Decimal("9999999999999999.99")
    for n in range(10):
        shop.line(1, "2025-03-01", max_amount)
        shop.sale("ten receipts", -max_amount, key=2 + n)
    for _ in range(3):
        shop.header(1, "2025-03-01", "one receipt sent thrice")
    cluster.conf.set("spark.sql.ansi.enabled", ansi)
    rollup_df = plans.customer_store_rollup(cluster, shop.write(tmp_path)).orderBy(
        "clt_id"
    )
    sums = rollup_df.select(
        "ttl_spend", "full_price_spend", "last3_months_spend"
    ).collect()
    assert sums == [(30 * max_amount,) * 3, (-10 * max_amount,) * 3]


@pytest.mark.parametrize(
    "job, scans",
    [
        (plans.customer_kpi_summary_ignoring_case, 1),
        (plans.month_end_kpi_backfill, 1),
        (plans.segment_migration, 1),
        (plans.customer_true_distincts, 1),
        (plans.store_growth_bridge, 1),
        (plans.segment_backtest, 2),
        (plans.source_key_audit, 2),
    ],
)
def test_sales_detail_scan_count(spark, empty, job, scans):
    captured_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        captured_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_and_write):
        captured_dfs.append(job(spark, empty))
    plan_nodes = "".join(map(plan_of, captured_dfs)).split("\n\n")
    assert (
        sum(
            "Scan parquet" in node and "sales_detail.parquet" in node
            for node in plan_nodes
        )
        == scans
    )


@pytest.mark.parametrize("clt_id", ["TILL", ""])
def test_salting_spreads_skewed_key_across_partitions_without_broadcast(
    cluster, clt_id
):
    cluster.conf.set("spark.sql.adaptive.enabled", False)
    clt_id_col = F.when(F.col("id") > 0, clt_id).otherwise("quiet")
    df = cluster.range(7000).withColumn("clt_id", clt_id_col)
    labels_df = create_small_dataframe(
        cluster, [(clt_id, 1), ("quiet", 2)], "clt_id string, cluster_id int"
    )
    salted_df = with_salt(df, find_skewed_keys(df, ["clt_id"], 100), "id")
    for result_df in (salted_df, join_salted(df, labels_df, ["clt_id"], "id", 100)):
        partition_sizes = dict(
            result_df.groupBy(F.spark_partition_id()).count().collect()
        )
        assert (
            sum(partition_sizes.values()) == 7000
            and max(partition_sizes.values()) < 2000
        )


@pytest.mark.parametrize("clt_id", ["TILL", "", None])
def test_skewed_group_splits_into_small_partial_rollups_with_exact_totals(
    spark, tmp_path, clt_id
):
    shop = ShopDataset()
    for n in range(600):
        shop.sale(clt_id, 1, level=None, item=1 + n % 9)
    sales = NetSales.read(spark, shop.write(tmp_path), KpiSettings())
    with patch.object(rollup, "MAX_PART_RECEIPTS", 100):
        partials_df = rollup.build_partial_rollups(sales)
    sizes = [len(row.ttl_visits) for row in partials_df.collect()]
    assert len(sizes) == 6 and max(sizes) < 150
    [merged] = rollup.merge_partial_rollups(partials_df).collect()
    assert (merged.ttl_visits, merged.ttl_cents, merged.distinct_items) == (
        600,
        60_000,
        9,
    )


@pytest.mark.parametrize("receipts", [100, 300])
def test_partition_count_scales_with_receipt_count(spark, tmp_path, receipts):
    shop = ShopDataset()
    for n in range(receipts):
        key = n // 4
        day = ["2024-06-01", "2024-12-01", "2025-02-01", "2025-03-01"][n % 4]
        shop.header(key, day, "", store=1 + n % 3)
        for item in range(1 + n % 9, 12):
            shop.line(key, day, n % 7 or None, item)
    folder = shop.write(tmp_path)
    with patch.object(net_sales, "TASK_RECEIPTS", 10):
        growth_df = plans.store_department_growth(spark, folder)
    partition_counts = re.findall(
        r"hashpartitioning\(.*trx_key.*, (\d+)\), REPARTITION_BY", plan_of(growth_df)
    )
    assert partition_counts and all(
        receipts / int(count) <= 10 for count in partition_counts
    )
    assert_same_rows(growth_df, run_sql(STORE_DEPARTMENT_GROWTH, folder))


def test_daily_ledger_shuffles_item_level_rows_only_for_skewed_keys(spark, tmp_path):
    shop = ShopDataset()
    shop.rows["item_detail"] += [(item, 0) for item in range(100, 700)]
    for key, day, items in [
        (1, "2025-02-01", range(100, 500)),
        (2, "2025-03-01", range(300, 700)),
    ]:
        shop.header(key, day, "A")
        for item in items:
            shop.line(key, day, 1, item)
    for n in range(18):
        shop.sale("TILL", 1, "2025-02-01" if n < 4 else "2025-03-01", item=1 + n % 9)
    ledger_df = build_customer_ledger(
        NetSales.read(spark, shop.write(tmp_path), KpiSettings())
    )
    rows = ledger_df.collect()
    daily_counts = sorted(
        (row.clt_id, row.calendar_date.month, row.visits, row.new_items) for row in rows
    )
    assert daily_counts == [
        ("A", 2, 1, 400),
        ("A", 3, 1, 200),
        ("TILL", 2, 4, 4),
        ("TILL", 3, 14, 5),
    ]
    # The largest shuffle should be the skewed key's lookup rows, replicated per salt bucket.
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan_of(ledger_df)
    )
    assert max(map(float, shuffle_row_counts)) < 300


def test_backfill_prunes_price_columns_and_avoids_per_pass_shuffles(cluster, messy):
    df, (_, ledger_plan, *pass_plans) = run_and_capture_plans(
        plans.month_end_kpi_backfill, cluster, messy
    )
    assert_same_rows(df, run_sql(MONTH_END_KPI_BACKFILL, messy))
    assert not re.search("discount_type|price_type", ledger_plan)
    assert "Exchange" not in ledger_plan.partition("Window")[0]
    assert len(pass_plans) == 4
    for plan in pass_plans:
        assert "Exchange" not in plan.partition("InMemoryRelation")[0]
        assert "StorageLevel(disk, 1 replicas)" in plan


def test_top_items_counts_buyers_only_for_top_ranked_items(spark, tmp_path):
    shop = make_messy_shop()
    shop.rows["item_detail"] += [(item, 0) for item in range(100, 1100)]
    for key in range(2000, 2040):
        day = ["2024-11-01", "2025-03-01"][key % 2]
        shop.header(key, day, f"B{key // 2}")
        for item in range(100, 1100):
            shop.line(key, day, item % 7 or None, item)
    folder = shop.write(tmp_path)
    top_items_df, write_plans = run_and_capture_plans(
        plans.segment_top_items, spark, folder
    )
    assert_same_rows(top_items_df, run_sql(SEGMENT_TOP_ITEMS, folder))
    forbidden_pattern = (
        r"discount_type|price_type|hashpartitioning\(.*item_detail_id.*clt_id"
    )
    assert not re.search(forbidden_pattern, "".join(write_plans))
    top_items_df.collect()
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan_of(top_items_df)
    )
    assert max(map(float, shuffle_row_counts)) < len(shop.rows["sales_detail"]) / 10


def test_ranks_are_exact_across_range_partitions_with_skewed_values(cluster):
    values = sorted(0 if n % 3 == 0 else n * n % 1009 - 500 for n in range(3000))
    df = cluster.createDataFrame(list(zip(values)), "x bigint")
    distribution_df = compute_cumulative_distribution(df, ["x"], {"n": F.lit(1)})
    assert "SinglePartition" not in plan_of(distribution_df)
    cumulative_counts = {
        value: position for position, value in enumerate(values, start=1)
    }
    assert (
        dict(distribution_df.select("value", "n_through").collect())
        == cumulative_counts
    )
    percentiles = compute_exact_percentiles(df, ["x"], [1, 50, 100])
    assert percentiles == {"x": [values[29], values[1499], values[-1]]}


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_n_per_group_with_small_and_large_limits(cluster, limit):
    df = cluster.range(4000).withColumn("group", F.lit("all"))
    top_df = get_top_n_per_group(df, ["group"], [F.desc("id")], limit, "place")
    assert sorted(top_df.select("place", "id").collect()) == [
        (n + 1, 3999 - n) for n in range(limit)
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
