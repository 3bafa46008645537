"""Ingestion of synthetic tables and files with nonstandard column names, types or locations."""

from pathlib import Path

import pandas as pd
import pytest

from tests.compare import assert_same_rows, run_sql
from tests.shop import ShopDataset, make_export_line, make_messy_shop
from tillsight import Sources, plans, streaming
from tillsight.plans.kpis_sql import NET_SALES_LINES
from tillsight.sources.schemas import FEATURES, SUMMARY_FIELDS
from tillsight.streaming.matching_sql import STREAM_UNMATCHED_LINES


def rewrite_table(folder, table, transform, output_path=None):
    path = Path(folder, f"{table}.parquet")
    transform(pd.read_parquet(path, dtype_backend="pyarrow")).to_parquet(
        output_path or path
    )


def test_supports_custom_column_names_types_and_table_paths(spark, messy, tmp_path):
    folder = make_messy_shop().write(tmp_path)
    calendar_path = str(tmp_path / "days")
    rewrite_table(
        folder,
        "store_master",
        lambda df: df.set_axis(["Store ID", "Store.Name"], axis=1),
    )
    rewrite_table(
        folder,
        "fiscal_calendar",
        lambda df: df.iloc[:, :2].set_axis(["N", "D"], axis=1),
        calendar_path,
    )
    rewrite_table(
        folder,
        "sales_header",
        lambda df: df.astype({"trx_key": str}).rename(columns=str.upper),
    )
    column_mapping = {
        "fiscal_calendar.fiscal_calendar_id": "N",
        "fiscal_calendar.calendar_date": "D",
        "store_master.store_name": "Store.Name",
    }
    sources = Sources(
        folder, tables={"fiscal_calendar": calendar_path}, column_names=column_mapping
    )
    profile_df, baseline_df = (
        plans.source_table_intake(spark, source) for source in (sources, messy)
    )
    assert_same_rows(
        profile_df.drop("source_column"), baseline_df.drop("source_column")
    )
    assert {"Store ID", "D", "TRX_KEY"} < {
        row.source_column for row in profile_df.collect()
    }
    assert_same_rows(
        plans.net_sales_lines(spark, sources), run_sql(NET_SALES_LINES, messy)
    )
    unmatched_df = streaming.stream_unmatched_lines(spark, sources)
    assert_same_rows(unmatched_df, run_sql(STREAM_UNMATCHED_LINES, messy))
    with pytest.raises(Exception, match="fiscal_calendar.fiscal_year is missing"):
        plans.store_card_share_by_period(spark, sources).collect()


def test_missing_and_ambiguous_columns_are_reported_together(spark, tmp_path, out):
    folder = ShopDataset().write(tmp_path)
    rewrite_table(folder, "sales_detail", lambda df: df.drop(columns="price_type"))
    rewrite_table(folder, "store_master", lambda df: df.assign(StoreID=1))
    with pytest.raises(
        ValueError, match="price_type is missing; store_master.store_id could be"
    ):
        plans.customer_kpi_summary(spark, folder, output_dir=out)
    assert not Path(out).exists()


@pytest.mark.parametrize("value", ["one", "1.5", 1.5])
def test_invalid_or_lossy_cast_raises(spark, tmp_path, value):
    folder = ShopDataset().write(tmp_path)
    rewrite_table(folder, "department", lambda df: df.assign(department_id=value))
    with pytest.raises(
        Exception, match="department.department_id has a value that is no bigint"
    ):
        plans.source_table_intake(spark, folder).collect()


def test_export_files_are_parsed_with_per_file_headers(spark, tmp_path, out):
    shop = ShopDataset()
    header = ",".join(SUMMARY_FIELDS)
    valid_line = make_export_line(ttl_spend=7)
    shop.export(
        " ",
        header,
        valid_line,
        valid_line,
        header,
        valid_line + ",1",
        make_export_line(clt_id="NA"),
        file_name="a",
    )
    shop.export(
        *(",".join(line.split(",")[::-1]) for line in (header, valid_line)),
        file_name="b",
    )
    shop.export(
        ",".join(["CltID", "Ttl Spend", "note", *FEATURES]),
        "C9,2,x" + ",1" * 9,
        file_name="c",
    )
    shop.export(",".join(FEATURES[1:]), "1", file_name="d")
    shop.export('"clt_id', valid_line, file_name="e")
    shop.export("", file_name="f")
    folder = shop.write(tmp_path)
    plans.kpi_export_file_intake(spark, folder, output_dir=out)
    assert sorted(
        plans.kpi_export_file_intake(spark, folder, output_dir=out).collect()
    ) == [
        ("a", True, 0, 0, 0, 3, 1, 2, 14),
        ("b", True, 0, 32, 0, 1, 0, 1, 7),
        ("c", True, 22, 9, 2, 1, 0, 1, 2),
        ("d", False, 24, 8, 0, None, None, None, None),
        ("e", False, 32, 0, 0, None, None, None, None),
        ("f", False, 32, 0, 0, None, None, None, None),
    ]
    quarantine_df = pd.read_parquet(f"{out}/kpi_intake_quarantine").set_index(
        "file_name"
    )
    assert quarantine_df.reason["a"] == "wrong_field_count"
    assert list(quarantine_df.lacking["d"]) == ["clt_id", FEATURES[0]]
    ingested_sources = Sources(folder, export_records=f"{out}/kpi_intake_records")
    assert plans.clustering_funnel(spark, ingested_sources).collect() == [(5, 4, 4, 0)]


def test_raw_file_with_reordered_columns_is_accepted_only_by_intake(spark, tmp_path):
    lines = [",".join(SUMMARY_FIELDS), make_export_line(ttl_spend=7)]
    Path(tmp_path, "kpis.csv").write_text(
        "\n".join(",".join(x.split(",")[::-1]) for x in lines)
    )
    sources = Sources(str(tmp_path), export_files=f"{tmp_path}/*.csv")
    with pytest.raises(ValueError, match="kpis.csv has moved columns"):
        plans.clustering_funnel(spark, sources)
    assert plans.kpi_export_file_intake(spark, sources).first().usable_spend == 7
