"""Tests for settings validation, source table locations and the CLI."""

from datetime import date, datetime

import pytest

from tests.compare import assert_same_rows, run_sql
from tests.shop import make_messy_shop, write_rows
from tillsight import KpiSettings, SegmentSettings, Sources, cli, plans, streaming
from tillsight.plans.kpis_sql import NET_SALES_LINES
from tillsight.sources.loads import build_load_windows, get_pending_loads
from tillsight.sources.schemas import SALES_TABLES, TABLES
from tillsight.streaming.matching_sql import STREAM_NET_SALES_LINES


@pytest.mark.parametrize(
    "build",
    [
        lambda: KpiSettings(start_date=date(2025, 4, 1)),
        lambda: SegmentSettings(features=("clt_id",)),
        lambda: SegmentSettings(features=("ttl_spend", "ttl_spend")),
        lambda: SegmentSettings(k=0),
        lambda: build_load_windows(datetime(2025, 2, 1), datetime(2025, 1, 1)),
        lambda: get_pending_loads(
            build_load_windows(datetime(2025, 1, 1))[1:], finished=[]
        ),
        lambda: get_pending_loads([], finished=[]),
    ],
)
def test_invalid_settings_are_rejected(build):
    with pytest.raises(ValueError):
        build()


def test_reads_sales_and_master_tables_from_separate_folders(spark, messy, tmp_path):
    for table, rows in make_messy_shop().rows.items():
        subfolder = "sales" if table in SALES_TABLES else "master"
        write_rows(table, rows, tmp_path / subfolder / f"{table}.parquet")
    lines_df = plans.net_sales_lines(
        spark, Sources(f"{tmp_path}/sales", f"{tmp_path}/master")
    )
    assert_same_rows(lines_df, run_sql(NET_SALES_LINES, messy))


def test_reads_partitioned_tables_from_two_catalog_databases(spark, messy):
    partition_columns = {"sales_detail": "item_detail_id", "sales_header": "store_id"}
    for table in TABLES:
        database = "tills" if table in SALES_TABLES else "master"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        df = spark.read.parquet(f"{messy}/{table}.parquet")
        df.write.saveAsTable(
            f"{database}.{table}", partitionBy=partition_columns.get(table)
        )
    sources = Sources("tills", "master", in_catalog=True)
    assert_same_rows(
        plans.net_sales_lines(spark, sources), run_sql(NET_SALES_LINES, messy)
    )
    streamed_df = streaming.stream_net_sales_lines(spark, sources)
    assert_same_rows(streamed_df, run_sql(STREAM_NET_SALES_LINES, messy))


def test_cli_passes_settings_and_saves_result(spark, messy, out):
    options = "--start-date 2024-06-01 --run-time 2025-03-01T08:00 --excluded-items 1 2 --top 2"
    cli.main(["top_customers_per_store", messy, *options.split(), "--save", out])
    settings = KpiSettings(
        start_date=date(2024, 6, 1),
        run_time=datetime(2025, 3, 1, 8),
        excluded_items=(1, 2),
    )
    expected_df = plans.top_customers_per_store(spark, messy, settings, top=2)
    assert_same_rows(spark.read.parquet(out), expected_df)


def test_cli_prints_rounded_values(spark, messy, capsys):
    cli.main(["feature_variance", messy, "--features", "ttl_spend", "ttl_visit"])
    assert "|ttl_spend|     1.0|\n|ttl_visit|     0.0|" in capsys.readouterr().out


def test_cli_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.JOBS)
