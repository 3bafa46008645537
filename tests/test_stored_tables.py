"""Test batch job output tables, idempotent reruns and crash recovery."""

from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, run_sql
from tests.shop import ShopDataset, make_export_line, make_messy_shop
from tests.stops import crash_after_write, stopped_before_finishing, unreadable
from tillsight import KpiSettings, plans
from tillsight.functions.columns import sum_columns
from tillsight.operators import net_sales
from tillsight.operators.history import SegmentHistory
from tillsight.operators.running import RunningTotals
from tillsight.plans import incremental_sql
from tillsight.plans.incremental import QUARTERLY_LOADS, RUN_TIMES
from tillsight.sources.commits import KeyedTable
from tillsight.sources.loads import LoadWindow, build_load_windows
from tillsight.sources.outputs import Outputs
from tillsight.sources.schemas import FEATURES, SUMMARY_FIELDS
from tillsight.sources.tables import create_small_dataframe


def list_data_files(folder) -> set[Path]:
    return set(Path(folder).rglob("part-*"))


def test_summary_partitions_are_overwritten_independently(spark, messy, out):
    table_path = f"{out}/customer_kpi_summary"
    orphan_file = Path(
        table_path, "shoppers=identified", "part-of-a-stopped-run.parquet"
    )
    orphan_file.parent.mkdir(parents=True)
    orphan_file.touch()
    summary = plans.customer_kpi_summary(spark, messy, output_dir=out).toArrow()
    identified_files = list_data_files(orphan_file.parent)
    assert orphan_file not in identified_files

    plans.anonymous_store_kpis(spark, messy, output_dir=out)
    assert list_data_files(orphan_file.parent) == identified_files
    plans.identified_customer_kpis(spark, messy, output_dir=out)
    assert_same_rows(spark.read.parquet(table_path).drop("shoppers"), summary)


def test_csv_handoff_round_trips_edge_case_ids(spark, messy, tmp_path, out):
    # Card IDs that exercise edge cases in CSV writing and parsing.
    ids = ["", "NULL", "NA", "007", "  lead", "#x", "é中", "clt_id", "x" * 100_000]
    ids += ["a,b", '"', '""', 'say "hi"', "back\\", '\\"']
    ids += [
        "two\nlines",
        "cr\rlf\r\nend",
        "\n",
        "\r",
        "tab\t",
        "\0",
        "\N{BYTE ORDER MARK}x",
    ]
    shop = ShopDataset()
    for n, clt_id in enumerate(ids):
        shop.sale(clt_id, n / 100 or None, store=4)
    folder = shop.write(tmp_path)
    plans.customer_kpi_csv_handoff(spark, messy, output_dir=out)
    result = plans.customer_kpi_csv_handoff(spark, folder, output_dir=out).toArrow()
    assert result["clt_id"].to_pylist() == ids[::-1]
    assert (
        result.to_pylist()
        == plans.customer_kpi_summary(spark, folder).toArrow().to_pylist()
    )
    for file in list_data_files(out):
        assert file.read_text("utf-8").startswith(",".join(SUMMARY_FIELDS) + "\n")


def test_backfill_rewrites_only_incomplete_and_requested_months(spark, tmp_path, out):
    before, after = ShopDataset(), ShopDataset()
    before.sale("A", 1, "2025-01-05")
    after.sale("A", 2, "2025-02-05")
    folder = before.write(tmp_path / "before")
    plans.month_end_kpi_backfill(
        spark, folder, output_dir=out, months=3, months_per_pass=2
    )
    Path(out, "month_end_kpis/run_date=2025-03-31/_FINISHED").unlink()
    df = plans.month_end_kpi_backfill(
        spark,
        after.write(tmp_path / "after"),
        output_dir=out,
        months=3,
        redo=[date(2025, 1, 31)],
    )
    monthly_spend = sorted(df.select("run_date", "ttl_spend").collect())
    assert monthly_spend == [(date(2025, 2, 28), 1), (date(2025, 3, 31), 2)]


def test_interrupted_backfill_keeps_only_completed_months(spark, tmp_path, out):
    shop = ShopDataset()
    shop.sale("A", 1, "2024-01-05")
    with stopped_before_finishing("month_end_kpis/run_date=2024-07-31"):
        plans.month_end_kpi_backfill(
            spark, shop.write(tmp_path / "before"), output_dir=out
        )
    df = plans.month_end_kpi_backfill(
        spark, ShopDataset().write(tmp_path / "after"), output_dir=out
    )
    assert sorted(row.run_date.month for row in df.collect()) == [4, 5, 6]


def test_keyed_table_keeps_latest_rows_after_crash_and_compaction(spark, out):
    def open_table():
        return KeyedTable(Outputs(spark, out), "table", ["key"], max_pieces=2)

    def upsert(label, *rows):
        open_table().upsert(
            label, create_small_dataframe(spark, rows, "key string, value int")
        )

    upsert("first: a/b", (None, 1), ("a", 1), ("b", 1))
    upsert("second", (None, 2))
    upsert("second", (None, 99))
    with crash_after_write("table/commit=3"):
        upsert("third", ("a", 99))
    assert dict(open_table().read().collect()) == {None: 2, "a": 1, "b": 1}
    upsert("third", ("a", 3))
    upsert("fourth", ("c", 4), ("a", 4))
    assert sorted(open_table().read().collect(), key=str) == [
        ("a", 4),
        ("b", 1),
        ("c", 4),
        (None, 2),
    ]
    assert open_table().labels == ["first: a/b", "second", "third", "fourth"]


def test_repeated_loads_do_not_read_or_rewrite_unaffected_partitions(spark, out):
    def open_totals():
        def aggregate(df):
            return df.groupBy("key").agg(*sum_columns(["amount", "seen"]))

        return RunningTotals(
            Outputs(spark, out), "totals", ["key"], F.col("key"), ["seen"], aggregate
        )

    def add_load(table, load_no, *rows):
        table.add(
            str(load_no),
            create_small_dataframe(
                spark, rows, "key int, amount long, seen array<long>"
            ),
        )

    add_load(open_totals(), 0, (1, 5, [7, 8]), (2, 1, [0]))
    with unreadable(Path(out).glob("*/commit=1/*/part=1/part-*")):
        table = open_totals()
        for load_no in range(1, 21):
            add_load(table, load_no, (2, 1, [load_no % 4, 9]))
    assert sorted(open_totals().totals.read().collect()) == [(1, 5, 2), (2, 21, 5)]
    assert [path.name for path in Path(out).glob("totals/*/whole=true/*")] == ["part=2"]
    assert (
        spark.read.parquet(f"{out}/totals_journal").filter("seen IS NOT NULL").count()
        == 7
    )


def test_header_upsert_does_not_read_unaffected_sales_days(spark, tmp_path, out):
    shop = ShopDataset()
    for day in ("2024-02-01", "2025-02-01"):
        shop.header(1, day, "first", loaded_at=datetime(2024, 12, 1))
    shop.header(1, "2025-02-01", "resent")
    folder = shop.write(tmp_path)
    plans.latest_header_upsert(spark, folder, out, QUARTERLY_LOADS[:1])
    with unreadable(Path(out).glob("*/commit=1/*/part=1/part-*")):
        headers_df = plans.latest_header_upsert(spark, folder, out)
    assert sorted(row.clt_id for row in headers_df.collect()) == ["first", "resent"]


def test_header_upsert_is_independent_of_load_boundaries_order_and_overlap(
    spark, messy, out
):
    loads = [
        *reversed(build_load_windows(datetime(2024, 10, 5))),
        LoadWindow(3, datetime(2024, 6, 1), None),
    ]
    headers_df = plans.latest_header_upsert(spark, messy, out, loads)
    assert_same_rows(headers_df, run_sql(incremental_sql.LATEST_HEADER_UPSERT, messy))


def test_net_sales_load_resumes_from_first_uncommitted_load(spark, messy, out):
    def run_job(**options):
        return plans.net_sales_incremental_load(spark, messy, output_dir=out, **options)

    expected_sql = incremental_sql.NET_SALES_INCREMENTAL_LOAD
    with crash_after_write("net_sales_lines/commit=2"):
        run_job()
    first_load = run_sql(f"{expected_sql} WHERE load_no = 1", messy)
    assert_same_rows(run_job(loads=QUARTERLY_LOADS[:1]), first_load)
    assert_same_rows(run_job(), run_sql(expected_sql, messy))

    files = list_data_files(out)
    assert all(file.parent.name.startswith("sales_month=") for file in files)
    run_job()
    assert list_data_files(out) == files
    with pytest.raises(ValueError, match="other loads"):
        run_job(loads=build_load_windows(datetime(2024, 6, 1)))
    with pytest.raises(ValueError, match="other settings"):
        run_job(kpi=KpiSettings(excluded_items=()))


@pytest.mark.parametrize(
    "stop", ["merged_kpi_rollup/commit=2", "merged_kpi_summary/commit=3"]
)
def test_interrupted_kpi_merge_resumes_without_double_counting(spark, messy, out, stop):
    def run_job():
        loads = build_load_windows(datetime(2024, 10, 5), datetime(2025, 3, 15))
        return plans.customer_kpi_incremental_merge(
            spark, messy, output_dir=out, loads=loads
        )

    with crash_after_write(stop):
        run_job()
    run_job()
    files = list_data_files(out)
    assert_same_rows(
        run_job(), run_sql(incremental_sql.CUSTOMER_KPI_INCREMENTAL_MERGE, messy)
    )
    assert list_data_files(out) == files


def test_kpi_roll_forward_handles_crashed_skipped_and_repeated_runs(spark, messy, out):
    def run_job(run_time):
        return plans.customer_kpi_roll_forward(
            spark, messy, output_dir=out, run_times=[run_time]
        )

    def get_expected(run_time):
        sql = f"FROM ({incremental_sql.CUSTOMER_KPI_ROLL_FORWARD}) WHERE run_date = '{run_time:%F}'"
        return run_sql(sql, messy)

    first_time, failed_time, last_time = RUN_TIMES
    run_job(datetime(2024, 10, 5))
    run_job(first_time)
    with crash_after_write("kpi_runs/commit=3"):
        run_job(failed_time)
    assert_same_rows(run_job(last_time), get_expected(last_time))
    files = list_data_files(out)
    assert_same_rows(run_job(first_time), get_expected(first_time))
    run_job(last_time)
    assert list_data_files(out) == files
    with pytest.raises(ValueError, match="already hold"):
        run_job(last_time - timedelta(1))


def test_kpi_roll_forward_avoids_per_item_rows_and_counts_late_items_once(
    spark, tmp_path, out
):
    shop = ShopDataset()
    late_load_time = datetime(2025, 4, 20)
    shop.rows["item_detail"] += [(item, 0) for item in range(100, 700)]
    for key, clt_id in enumerate(["A", "B", *["TILL"] * 12]):
        for day, items, loaded_at in [
            ("2025-03-01", range(100, 500), None),
            ("2024-12-15", range(300, 700), late_load_time),
        ]:
            shop.header(key, day, clt_id, loaded_at=loaded_at)
            for item in items:
                shop.line(key, day, 1, item, loaded_at=loaded_at)
    folder = shop.write(tmp_path)
    runs_df = plans.customer_kpi_roll_forward(spark, folder, output_dir=out)
    assert_same_rows(
        runs_df, run_sql(incremental_sql.CUSTOMER_KPI_ROLL_FORWARD, folder)
    )
    ledger_df = spark.read.parquet(*map(str, list_data_files(f"{out}/kpi_ledger")))
    assert ledger_df.count() < 200


def test_kpi_roll_forward_scans_sales_once_and_stored_members_once_per_run(
    spark, tmp_path, out
):
    shop = ShopDataset()
    load_times = [None, *RUN_TIMES]
    for key, clt_id in enumerate(["A", "", None]):
        for n, day in enumerate(
            ["2025-03-01", "2024-11-01", "2025-01-15", "2025-02-01"]
        ):
            shop.header(key, day, clt_id, level=None, loaded_at=load_times[n])
            shop.header(key, "2025-03-01", clt_id, level=None, loaded_at=load_times[n])
            shop.line(key, day, n or None, item=1 + n, loaded_at=load_times[n])
            shop.line(key, day, 5, item=10, loaded_at=load_times[n - 1])
    folder = shop.write(tmp_path)
    write = DataFrameWriter.parquet
    with (
        patch.object(net_sales, "on_days_in", wraps=net_sales.on_days_in) as scan_spy,
        patch.object(
            DataFrameWriter, "parquet", autospec=True, side_effect=write
        ) as write_spy,
    ):
        runs_df = plans.customer_kpi_roll_forward(
            spark, folder, output_dir=out, buckets=1
        )
    assert_same_rows(
        runs_df, run_sql(incremental_sql.CUSTOMER_KPI_ROLL_FORWARD, folder)
    )
    dfs = [call.args[0] for call in scan_spy.call_args_list]
    dfs += [call.args[0]._df for call in write_spy.call_args_list]
    input_files = [df.select("*").inputFiles() for df in dfs]
    for table in ("sales_detail", "sales_header"):
        assert sum(len(files) == 1 and table in files[0] for files in input_files) == 1
    members_path = "kpi_ledger/commit=1/whole=false/part=0"
    assert (
        sum(members_path in "".join(files) for files in input_files)
        == len(RUN_TIMES) - 1
    )


def test_segment_history_reuses_scaler_when_export_grows(spark, messy, tmp_path, out):
    extended = make_messy_shop()
    extended.export(*[make_export_line(**dict.fromkeys(FEATURES, 500))] * 200)
    plans.segment_history_merge(
        spark, messy, KpiSettings(end_date=date(2025, 2, 28)), output_dir=out, months=1
    )
    df = plans.segment_history_merge(
        spark, extended.write(tmp_path), output_dir=out, months=2
    )
    assert_same_rows(df, plans.segment_history_merge(spark, messy, months=2))


def test_segment_history_merges_months_incrementally(spark, out):
    months = [
        date(2025, 1, 31),
        date(2025, 2, 28),
        date(2025, 3, 31),
        date(2025, 4, 30),
    ]
    jan, feb, mar, apr = months
    clusters = {
        "loyal": [1, 1, 1, 1],
        "restless": [1, 2, 2, 1],
        "away": [3, None, 3, None],
    }
    rows = [
        (month, clt_id, n)
        for clt_id, ids in clusters.items()
        for month, n in zip(months, ids)
    ]
    labels_df = create_small_dataframe(
        spark, rows, "run_date date, clt_id string, cluster_id bigint"
    )
    for batch_months in ([jan], [jan, feb], [feb], [mar, apr]):
        history = SegmentHistory(Outputs(spark, out))
        history.merge(labels_df, batch_months)
    assert sorted(history.read().collect()) == [
        ("away", jan, feb, 3, 1),
        ("away", mar, apr, 3, 1),
        ("loyal", jan, None, 1, 4),
        ("restless", jan, feb, 1, 1),
        ("restless", feb, apr, 2, 2),
        ("restless", apr, None, 1, 1),
    ]
    with pytest.raises(ValueError, match="does not follow"):
        history.merge(labels_df, [date(2025, 6, 30)])
