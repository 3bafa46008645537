"""Builders for small test input tables. All card IDs, stores and export lines are synthetic."""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillsight.sources.schemas import FEATURES, NUMBER_FIELDS, SUMMARY_FIELDS, TABLES

FIRST_DAY = date(2023, 12, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_rows(table: str, rows: list[tuple], path: Path) -> None:
    """Write rows as one Parquet file with the table's declared schema."""
    columns = (column.split(" ") for column in TABLES[table].split(", "))
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def make_export_line(**cells) -> str:
    """Return a well-formed CSV export line. Numeric fields default to 1."""
    defaults = dict.fromkeys(NUMBER_FIELDS, 1) | {
        "clt_id": "C1",
        "main_store": "North",
        "clt_type": "Staff",
        "first_visit": "2025-01-01",
        "last_visit": "2025-01-02",
    }
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        (defaults | cells)[name] for name in SUMMARY_FIELDS
    )
    return buffer.getvalue()


class ShopDataset:
    """In-memory rows for all input tables, initialized with master data only.

    Stores 1 and 3 share a name. Items 1 to 9 are regular items, item 10 is duplicated, and item 11
    has no matching department.
    """

    def __init__(self):
        days = [FIRST_DAY + timedelta(n) for n in range(520)]
        self.rows = {table: [] for table in TABLES} | {
            "fiscal_calendar": [
                (n, d, d.year, n // 28 % 13 or None) for n, d in enumerate(days)
            ],
            "store_master": [
                *enumerate(["North", "South", "North  ", 'É, "Ouest"', "north"], 1)
            ],
            "item_detail": [
                *((n, n % 3) for n in (*range(1, 11), 10, 29084, 6417)),
                (11, 3),
            ],
            "subdepartment": [(0, 1, None), (1, 1, None), (2, 2, None), (3, 99, None)],
            "department": [(1, "Food"), (2, None)],
            "start_centres": [
                (n, *[(n - 2) / 2 * (-1) ** d for d in range(9)]) for n in range(5)
            ],
        }
        self._keys = count(1000)

    def header(self, key, day, clt_id, level=0, store=1, net="Yes", loaded_at=None):
        day = date.fromisoformat(str(day))
        loaded_at = loaded_at or datetime.combine(day, time(12))
        row = (key, (day - FIRST_DAY).days, clt_id, level, store, net, loaded_at)
        self.rows["sales_header"].append(row)

    def line(
        self,
        key,
        day,
        amount,
        item=1,
        discount="No Discount",
        price="REG",
        net="Yes",
        loaded_at=None,
    ):
        day = date.fromisoformat(str(day))
        loaded_at = loaded_at or datetime.combine(day, time(12))
        decimal_amount = None if amount is None else Decimal(str(amount))
        row = (
            key,
            (day - FIRST_DAY).days,
            item,
            decimal_amount,
            discount,
            price,
            net,
            loaded_at,
        )
        self.rows["sales_detail"].append(row)

    def sale(
        self,
        clt_id,
        amount,
        day="2025-03-01",
        level=0,
        store=1,
        key=None,
        **line_kwargs,
    ):
        """Add a sales header with a single detail row."""
        key = key or next(self._keys)
        self.header(key, day, clt_id, level, store)
        self.line(key, day, amount, **line_kwargs)

    def export(self, *lines: str, file_name: str = "kpis.csv"):
        rows = self.rows["kpi_export"]
        rows.extend(
            [
                (line_id, file_name, text)
                for line_id, text in enumerate(lines, len(rows) + 1)
            ]
        )

    def write(self, folder: Path) -> str:
        """Write each table as a single Parquet file and return the directory path."""
        for table, rows in self.rows.items():
            write_rows(table, rows, folder / f"{table}.parquet")
        return str(folder)


def _add_messy_sales(shop: ShopDataset, rng: random.Random) -> None:
    card_ids = [
        None,
        "",
        "  ",
        "A",
        "A ",
        "a",
        " A",
        "NULL",
        "NA",
        "007",
        'x,"y"',
        "É",
        "é",
    ]
    card_ids += [f"C{n}" for n in range(60)] + ["TILL"] * 30
    boundary_dates = [
        "2023-12-31",
        "2024-01-01",
        "2024-02-29",
        "2024-04-01",
        "2024-04-02",
        "2024-05-31",
    ]
    boundary_dates += [
        "2024-08-30",
        "2024-08-31",
        "2024-10-01",
        "2024-10-02",
        "2024-11-02",
        "2024-11-30",
    ]
    boundary_dates += [
        "2025-01-01",
        "2025-01-02",
        "2025-03-08",
        "2025-03-15",
        "2025-03-31",
        "2025-04-01",
    ]
    days = [date.fromisoformat(iso_date) for iso_date in boundary_dates]
    days += [FIRST_DAY + timedelta(n) for n in range(-20, 540, 23)]
    load_delays = [timedelta(0)] * 6 + [
        timedelta(hours=hours) for hours in (72, 72.001, 191, 192, 2400)
    ]
    net_flags = ["Yes"] * 12 + ["Yes ", "YES", "No"]
    discounts = ["No Discount"] * 4
    discounts += ["No Discount ", "Fare Point", "FARE POINT", "Seniors Discount"]
    for _ in range(700):
        key = rng.randrange(150)
        day = rng.choice(days)
        clt_id = rng.choice(card_ids)
        midnight = datetime.combine(day, time.min)
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2])):
            level_and_store = (
                rng.choice([0, 0, 0, 1, None]),
                rng.choice([1, 1, 1, 2, 3, 4, 5, 6]),
            )
            for _ in range(rng.choice([1, 1, 1, 3])):
                net = rng.choice(net_flags)
                loaded_at = midnight + rng.choice(load_delays)
                shop.header(key, day, clt_id, *level_and_store, net, loaded_at)
        for _ in range(rng.choice([0, 1, 1, 2, 5])):
            shop.line(
                key,
                day,
                amount=rng.choice([None, 0, 5, 5, -5, 10, 0.1, 19.99, 120.35]),
                item=rng.choice([*range(1, 13), 1, 1, 1, 29084, 6417]),
                discount=rng.choice([*discounts, "Coupon", "", None]),
                price=rng.choice(["REG", "REG", "REG ", "reg", "SALE", None]),
                net=rng.choice(net_flags),
                loaded_at=midnight + rng.choice(load_delays),
            )
    shop.sale("only unknown amounts", None)
    shop.sale("new", 7, "2025-03-20")


def _add_messy_export(shop: ShopDataset, rng: random.Random) -> None:
    # Synthetic cells and lines, deliberately malformed.
    bad_cells = ["", "NULL", " n/a ", "#DIV/0!", "inf", "$3", "2025-02-30"]
    bad_lines = ["", "  ", "(3 rows affected)"]
    bad_lines += [
        make_export_line()[:-9],
        make_export_line() + ",1",
        '"C1"x' + ",1" * 31,
    ]
    for file_index in range(4):
        lines = [",".join(SUMMARY_FIELDS), *bad_lines]
        for _ in range(70):
            cluster_id = rng.randrange(4)
            means = {name: 9 * (n % 4 == cluster_id) for n, name in enumerate(FEATURES)}
            cells = {name: round(rng.gauss(mean, 2), 3) for name, mean in means.items()}
            cells["last6_months_growth_ratio"] = 0.1
            cells["ttl_spend"] = round(rng.paretovariate(1.2), 2)
            cells["clt_id"] = rng.choice(
                [f"C{rng.randrange(200)}", f" C,{rng.randrange(9)}"]
            )
            cells["main_store"] = rng.choice(
                ["North"] * 30 + ["South"] * 9 + ["", "north", '"Q"']
            )
            cells["clt_type"] = rng.choice(["FarePoint", "Staff", "NA"])
            if rng.random() < 0.4:
                cells[rng.choice(SUMMARY_FIELDS)] = rng.choice(bad_cells)
            lines += [make_export_line(**cells)] * rng.choice([1, 1, 1, 2])
        shop.export(*lines, file_name=f"kpis_{file_index}.csv")


def make_messy_shop(seed: int = 1) -> ShopDataset:
    """Build a dirty dataset with a hot card ID (a third of all receipts) and a constant feature."""
    shop, rng = ShopDataset(), random.Random(seed)
    _add_messy_sales(shop, rng)
    _add_messy_export(shop, rng)
    shop.rows["department"].append((2, "Listed twice"))
    shop.rows["start_centres"] += [
        (7, *[50.0] * 9),
        (8, *[float("nan")] * 9),
        (9, *[0.0] * 9),
    ]
    return shop
