"""Check KPI definitions against hand-calculated values. Each test customer covers one rule."""

from datetime import date, datetime

import pytest

from tests.shop import ShopDataset
from tillsight import KpiSettings, plans


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    shop = ShopDataset()
    days = [
        "2024-04-01",
        "2024-04-02",
        "2024-10-01",
        "2024-10-02",
        "2025-01-01",
        "2025-01-02",
    ]
    for n, day in enumerate(days):
        shop.sale("boundaries", 10**n, day)
    for amount, day in [(1, "2024-02-28"), (10, "2024-02-29"), (100, "2024-03-01")]:
        shop.sale("leap", amount, day)
    boundary_sales = {
        1: "2023-12-31",
        10: "2024-01-01",
        100: "2025-03-31",
        1000: "2025-04-01",
    }
    for amount, day in boundary_sales.items():
        shop.sale("range", amount, day)
    for day in ["2024-11-01", "2024-11-02", "2025-02-02"]:
        shop.sale("slowing", 10, day)
    shop.sale("once", 8)
    shop.sale("lapsed", 8, "2024-01-10")
    shop.sale("refunded", -10, "2024-11-01")
    shop.sale("refunded", 10)
    shop.sale("unknown", None)

    discount_price_types = [
        ("No Discount ", "REG "),
        ("No Discount", "reg"),
        ("Fare Point", None),
        ("Seniors Discount", "REG"),
        ("", "REG"),
        (None, "REG"),
        ("No Discount", None),
    ]
    for n, (discount_type, price_type) in enumerate(discount_price_types):
        shop.sale("buckets", 2**n, discount=discount_type, price=price_type)

    for amount, store, level in [(6, 1, 0), (6, 1, 1), (7, 2, None)]:
        shop.sale("split levels", amount, store=store, level=level)
    for amount, store in [(6, 1), (6, 3), (7, 2)]:
        shop.sale("twin stores", amount, store=store)
    for store, level in [(2, None), (1, 1), (1, 0)]:
        shop.sale("tied", 5, store=store, level=level)
    shop.sale("only returns", None, store=1)
    shop.sale("only returns", -5, store=2)

    shop.sale("resent", 3, key=1, item=10)
    shop.header(1, "2025-03-01", "resent ")
    shop.sale("reused key", 1, "2024-11-01", key=2)
    shop.sale("reused key", 1, "2025-03-01", key=2)
    for n, item in enumerate([2, 29084, 6417, 11, 12]):
        shop.sale("odd items", 10**n, item=item)

    for clt_id, level in [("", 0), ("   ", 1), (None, 0)]:
        shop.sale(clt_id, 5, level=level)
    shop.sale("ÉΣ", 1, store=1, net="YES")
    shop.sale("éς", 2, store=5, discount="FARE POINT")
    return shop.write(tmp_path_factory.mktemp("rules"))


def collect_by_customer_id(summary_df):
    return {row.clt_id: row for row in summary_df.collect()}


@pytest.fixture(scope="module")
def kpis(spark, folder):
    return collect_by_customer_id(plans.customer_kpi_summary(spark, folder))


def period_spends(row):
    return [
        row[f"{period}_months_spend"]
        for period in ("last3", "prior3", "last6", "prior6")
    ]


def test_boundary_date_belongs_to_earlier_period(kpis):
    assert period_spends(kpis["boundaries"]) == [100_000, 11_000, 111_000, 110]


def test_midnight_run_includes_boundary_date(spark, folder):
    settings = KpiSettings(run_time=datetime(2025, 4, 1))
    kpis = collect_by_customer_id(plans.customer_kpi_summary(spark, folder, settings))
    assert period_spends(kpis["boundaries"]) == [110_000, 1_100, 111_100, 11]


def test_date_range_excluded_items_and_run_time_are_independent_settings(spark, folder):
    settings = KpiSettings(
        date(2023, 12, 31), date(2025, 3, 30), datetime(2024, 5, 31, 9), (2,)
    )
    kpis = collect_by_customer_id(plans.customer_kpi_summary(spark, folder, settings))
    assert period_spends(kpis["leap"]) == [100, 11, 111, 0]
    assert kpis["range"].ttl_spend == 11
    assert kpis["odd items"].ttl_spend == 110
    assert (kpis["once"].last3_months_spend, kpis["once"].days_since_last_visit) == (
        8,
        -274,
    )


def test_date_range_is_inclusive(kpis):
    row = kpis["range"]
    assert row.ttl_spend == 110
    assert (row.first_visit, row.last_visit) == (date(2024, 1, 1), date(2025, 3, 31))
    assert (row.days_since_first_purchase, row.days_since_last_visit) == (456, 1)
    assert row.customer_tenure_days == 455


def test_count_ratios_use_integer_division(kpis):
    row = kpis["slowing"]
    assert (row.customer_tenure_days, row.avg_days_between_visits) == (93, 46)
    assert (row.last3_months_growth_ratio, row.last3_months_visits_growth_ratio) == (
        -0.5,
        -1,
    )


def test_avg_days_between_visits_is_null_for_single_visit(kpis):
    assert kpis["once"].avg_days_between_visits is None


@pytest.mark.parametrize(
    "clt_id, ratio", [("once", 1), ("lapsed", 0), ("refunded", -2), ("unknown", None)]
)
def test_growth_ratio_with_zero_negative_or_null_spend(kpis, clt_id, ratio):
    assert kpis[clt_id].last3_months_growth_ratio == ratio


def test_shares_of_zero_or_null_spend_are_null(kpis):
    assert (kpis["refunded"].ttl_spend, kpis["refunded"].full_price_spend_pct) == (
        0,
        None,
    )
    row = kpis["unknown"]
    assert (row.ttl_spend, row.full_price_spend, row.sale_price_spend) == (
        None,
        None,
        0,
    )


def test_line_has_no_bucket_when_required_discount_or_price_type_is_null(kpis):
    buckets = [
        "full_price",
        "sale_price",
        "fare_point",
        "senior_day",
        "other_discount",
        "ttl",
    ]
    assert [kpis["buckets"][f"{bucket}_spend"] for bucket in buckets] == [
        1,
        2,
        4,
        8,
        16,
        127,
    ]
    assert kpis["buckets"].other_discount_spend_pct == pytest.approx(1600 / 127)


@pytest.mark.parametrize(
    "clt_id, store, kind",
    [
        ("split levels", "South", "Staff"),
        ("twin stores", "North", "FarePoint"),
        ("tied", "North", "FarePoint"),
        ("only returns", "South", "FarePoint"),
    ],
)
def test_main_store_and_customer_type(kpis, clt_id, store, kind):
    assert (kpis[clt_id].main_store, kpis[clt_id].clt_type) == (store, kind)


def test_basket_diversity_counts_item_once_per_store_and_level(kpis):
    assert (
        kpis["split levels"].basket_diversity,
        kpis["twin stores"].basket_diversity,
    ) == (3, 2)


def test_duplicate_headers_and_items_inflate_spend_but_not_counts(kpis):
    row = kpis["resent"]
    assert (row.ttl_spend, row.ttl_visit, row.basket_diversity) == (12, 1, 1)


def test_reused_transaction_key_counts_as_one_visit_overall_and_per_period(kpis):
    row = kpis["reused key"]
    assert (row.ttl_visit, row.last3_months_visits, row.prior3_months_visits) == (
        1,
        1,
        1,
    )


def test_excludes_non_merchandise_and_items_outside_hierarchy(kpis):
    assert kpis["odd items"].ttl_spend == 1


def test_blank_ids_are_anonymous_and_null_ids_are_dropped(kpis):
    assert (kpis[""].clt_type, kpis[""].ttl_spend, kpis[""].basket_diversity) == (
        "NA",
        10,
        2,
    )
    assert None not in kpis


def test_rows_are_sorted_by_spend_descending_nulls_last(kpis):
    *spends, last_spend = (row.ttl_spend for row in kpis.values())
    assert last_spend is None and spends == sorted(spends, reverse=True)


def test_case_insensitive_summary_is_unicode_aware(spark, folder, kpis):
    assert "ÉΣ" not in kpis and kpis["éς"].other_discount_spend == 2
    row = collect_by_customer_id(
        plans.customer_kpi_summary_ignoring_case(spark, folder)
    )["éς"]
    assert (row.main_store, row.ttl_spend, row.fare_point_spend) == ("north", 3, 2)
