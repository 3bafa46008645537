"""Tests for parsing manual CSV exports. All lines, including malformed ones, are synthetic."""

import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.shop import ShopDataset, make_export_line
from tillsight import Sources, plans
from tillsight.functions.cells import (
    NULL_MARKERS,
    as_date,
    as_number,
    as_text,
    split_cells,
)
from tillsight.sources.schemas import SUMMARY_FIELDS
from tillsight.sources.tables import create_small_dataframe


def apply(spark, parser, cells) -> dict:
    df = create_small_dataframe(spark, zip(cells), "cell string")
    return dict(df.select("cell", parser(F.col("cell"))).collect())


def reference_split_csv(line: str) -> list[str] | None:
    cells, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            cells.append("")
            state = "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif state == "closed" and char != '"':
            return None
        else:
            cells[-1] += char
            state = {"start": "plain", "closed": "quoted"}.get(state, state)
    return None if state == "quoted" else cells


def test_split_cells_matches_reference_parser(spark):
    rng = random.Random(5)
    lines = {
        "".join(rng.choices('"",,aé \n', k=rng.randrange(10))) for _ in range(4000)
    }
    assert apply(spark, split_cells, lines) == {
        line: reference_split_csv(line) for line in lines
    }


def test_split_cells_does_not_truncate_long_cells(spark):
    text = 'x",' * 200_000
    line = '"' + text.replace('"', '""') + '",1'
    assert apply(spark, split_cells, [line, line[:-3]]) == {
        line: [text, "1"],
        line[:-3]: None,
    }


def test_as_number_parses_valid_values_and_nulls_invalid_ones(spark):
    valid = {
        ".5": 0.5,
        "12.": 12.0,
        " -3 ": -3.0,
        "+1.2E+03": 1200.0,
        "007": 7.0,
        "1e-400": 0.0,
    }
    invalid = ["", ".", "1e", "1d", "0x1p3", "$8", "1 2", "\t1", "1\n"]
    invalid += ["inf", "Infinity", "NaN", "1e999", "9" * 400]
    assert apply(spark, as_number, [*valid, *invalid]) == valid | dict.fromkeys(invalid)


def test_as_date_parses_valid_values_and_nulls_invalid_ones(spark):
    valid = {" 2024-02-29 ": date(2024, 2, 29), "1000-01-01": date(1000, 1, 1)}
    invalid = [
        "2025-02-29",
        "2025-2-3",
        "3/14/2025",
        "2025-03-14 10:00",
        "2025",
        "0000-01-01",
        "NA",
    ]
    assert apply(spark, as_date, [*valid, *invalid]) == valid | dict.fromkeys(invalid)


def test_as_text_preserves_values_except_null_markers(spark):
    valid = [" 007 ", "Null", "none", "\tNA"]
    missing = [f" {marker} " for marker in NULL_MARKERS]
    assert apply(spark, as_text, valid + missing) == dict(
        zip(valid, valid)
    ) | dict.fromkeys(missing)


def test_quarantines_malformed_lines(spark, tmp_path, out):
    shop = ShopDataset()
    valid_line = make_export_line(clt_id='a,"b"')
    shop.export(
        ",".join(SUMMARY_FIELDS),
        valid_line,
        "  ",
        valid_line + ",1",
        '"open' + ",1" * 31,
        valid_line,
    )
    shop.export("clt_id," + ",".join(SUMMARY_FIELDS[:0:-1]), file_name="reordered.csv")
    loaded_df = plans.kpi_export_load(spark, shop.write(tmp_path), out)
    assert sorted(loaded_df.select("line_id", "clt_id").collect()) == [
        (2, 'a,"b"'),
        (6, 'a,"b"'),
    ]
    quarantined_df = spark.read.parquet(f"{out}/kpi_export_quarantine").drop(
        "line_text"
    )
    assert sorted(quarantined_df.collect()) == [
        (4, "kpis.csv", "wrong_field_count"),
        (5, "kpis.csv", "broken_quotes"),
        (7, "reordered.csv", "unexpected_header"),
    ]


@pytest.mark.parametrize("first_name", ["clt_id", "CltID"])
def test_reads_raw_files_with_bom_and_crlf_line_endings(spark, tmp_path, first_name):
    header = ",".join([first_name, *SUMMARY_FIELDS[1:]])
    lines = [header, make_export_line(clt_id="É"), make_export_line(clt_id="")]
    Path(tmp_path, "my kpis.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    sources = Sources(str(tmp_path), export_files=f"{tmp_path}/*.csv")
    assert plans.clustering_funnel(spark, sources).collect() == [(2, 1, 1, 0)]
