"""Check sales audits and reports against hand-calculated values."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.compare import run_sql, table
from tests.shop import ShopDataset, make_export_line
from tillsight import plans
from tillsight.plans.kpis_sql import MONTH_END_KPI_BACKFILL, NET_SALES_LINES
from tillsight.sources.schemas import FEATURES

# Last day of the prior three-month period and first day of the latest three-month period.
PRIOR, LAST = "2025-01-01", "2025-01-02"


@pytest.fixture(scope="module")
def chain(tmp_path_factory):
    """Write a dataset where A switches from North to South, spending the same at each store.

    B and C tie on spend; D has only null amounts. Segments use spend only: 0 up to 25, 1 above.
    """
    shop = ShopDataset()
    shop.sale("A", 10, "2024-10-01", key=1)
    shop.sale("A", 10, PRIOR, key=1, item=2, discount="Fare Point")
    shop.sale("A", 20, LAST, level=None, store=2)
    shop.sale("B", 5, "2024-10-02")
    shop.sale("B", 5, "2024-10-05", item=2, price=None)
    shop.sale("C", 10, LAST, level=3)
    shop.sale("D", None, "2024-05-01")
    shop.sale("D", None, LAST, store=2)
    shop.sale("", 40, LAST)
    shop.sale(None, 7, LAST)
    shop.export(make_export_line(ttl_spend=20), make_export_line(ttl_spend=30))
    shop.rows["start_centres"] = [
        (cluster_id, *(z_score if name == "ttl_spend" else 0.0 for name in FEATURES))
        for cluster_id, z_score in enumerate([-1.0, 1.0])
    ]
    return shop.write(tmp_path_factory.mktemp("chain"))


def test_excluded_line_is_quarantined_once_with_first_matching_reason(
    spark, tmp_path, out
):
    shop = ShopDataset()
    shop.sale("A", 1, key=1, item=10)
    shop.header(1, "2025-03-01", "A", net="No")
    shop.line(2, LAST, 2, net="No")
    shop.line(3, LAST, None, item=6417)
    shop.sale("A", 4, store=99, item=99)
    shop.sale("A", 5, "2025-04-01")
    shop.sale("A", 6, item=11)
    audit_df = plans.sales_line_exclusion_audit(
        spark, shop.write(tmp_path), output_dir=out
    )
    assert table(audit_df) == [
        ("broken_hierarchy", 1, 6),
        ("kept", 1, 1),
        ("line_not_net", 1, 2),
        ("no_header", 1, 0),
        ("outside_dates", 1, 5),
        ("unknown_store", 1, 4),
    ]
    assert spark.read.parquet(f"{out}/excluded_sales_lines").count() == 5


def test_audits_report_duplicate_keys_and_spend_inflation(spark, tmp_path):
    shop = ShopDataset()
    shop.sale("A", 1, key=1, item=10)
    shop.rows["sales_header"] *= 3
    shop.header(1, LAST, "A", store=99)
    for _ in range(2):
        shop.line(2, "2030-01-01", 5, item=99)
    folder = shop.write(tmp_path)
    assert table(plans.source_key_audit(spark, folder).where("bad_keys > 0")) == [
        ("detail_without_date", 1, 2),
        ("detail_without_header", 1, 2),
        ("detail_without_item", 1, 2),
        ("header_repeated", 1, 3),
        ("header_without_detail", 1, 1),
        ("header_without_store", 1, 1),
        ("item_repeated", 1, 2),
        ("subdepartment_without_department", 1, 1),
        ("trx_key_reused", 1, 4),
    ]
    assert table(plans.repeat_inflation_audit(spark, folder)) == [
        (date(2025, 3, 1), 1, 1, 4, 6, 500)
    ]


def test_shared_card_audit_ignores_single_day_spike(spark, tmp_path):
    shop = ShopDataset()
    for clt_id, daily_visits in {
        "till": [3] * 5,
        "household": [9, 2, 2, 2, 2, 2],
    }.items():
        for day, visits in enumerate(daily_visits, start=1):
            for _ in range(visits):
                shop.sale(clt_id, 1, date(2025, 3, day))
    assert table(plans.shared_card_audit(spark, shop.write(tmp_path))) == [
        ("till", 5, 5, 3, 15)
    ]


def test_regular_customer_is_overdue_after_three_missed_visits(spark, tmp_path):
    shop = ShopDataset()
    for clt_id, days in {
        "due": (2, 7, 12, 17),
        "not yet": (3, 8, 13, 18),
        "new": (1, 2, 3),
    }.items():
        for day in days:
            shop.sale(clt_id, 10, date(2025, 3, day))
    overdue_df = plans.overdue_customers(spark, shop.write(tmp_path))
    assert table(overdue_df) == [("due", "North", 4, 15, 5, 3, 30)]


def test_reconciliation_reports_null_ids_and_null_types(spark, chain):
    assert table(plans.spend_reconciliation(spark, chain)) == [
        ("North", 87, 40, 40, 7, 82, 5),
        ("South", 20, 20, 0, 0, 20, 0),
    ]


def test_rollup_counts_reused_key_once_and_preserves_null_spend(spark, chain, out):
    plans.customer_store_rollup(spark, chain, output_dir=out)
    rollup_df = spark.read.parquet(f"{out}/customer_store_rollup").where(
        "clt_id IN ('A', 'D')"
    )
    assert table(
        rollup_df,
        "clt_id",
        "store_name",
        "ttl_visits",
        "ttl_spend",
        "last3_months_spend",
    ) == [
        ("A", "North", 1, 20, 0),
        ("A", "South", 1, 20, 20),
        ("D", "North", 1, None, 0),
        ("D", "South", 1, None, None),
    ]


def test_ties_are_broken_by_ascending_store_department_and_customer_id(spark, chain):
    assert table(plans.customer_main_store(spark, chain))[::2] == [
        ("A", "North", 0, "FarePoint"),
        ("C", "North", 3, "Staff"),
    ]
    departments = table(plans.customer_main_department(spark, chain))
    assert departments[1::2] == [("B", 1, 5, 10, 50, 2), ("D", 1, 0, 0, None, 1)]
    top_customers_df = plans.top_customers_per_store(spark, chain, top=2)
    assert table(top_customers_df, "store_rank", "clt_id") == [(1, "A"), (2, "B")]


def test_true_distinct_counts_can_be_above_or_below_summed_counts(spark, chain):
    assert table(plans.customer_true_distincts(spark, chain))[0] == (
        "A",
        2,
        3,
        3,
        2,
        2,
        "North",
    )


def test_tied_customers_share_rank_and_score(spark, chain):
    assert table(plans.customer_spend_ranking(spark, chain)) == [
        ("A", 40, 1, 1, 40, 66.67),
        ("B", 10, 2, 3, 60, 100),
        ("C", 10, 2, 3, 60, 100),
        ("D", 0, 4, 8, 60, 100),
    ]
    scores = [row[-3:] for row in table(plans.customer_rfm_scores(spark, chain))]
    assert scores == [(2, 2, 4), (1, 2, 1), (2, 1, 1)]


def test_sale_exactly_three_months_earlier_belongs_to_prior_quarter(spark, chain):
    growth = [
        row[2:] for row in table(plans.customer_trailing_growth(spark, chain))[:3]
    ]
    assert growth == [(10, 10, 0, 1), (10, 10, 10, 0), (20, 30, 10, 2)]


def test_cohort_retention_omits_months_without_visits(spark, chain):
    cohort_df = plans.first_visit_cohort_retention(spark, chain).where(
        "month(cohort_month) = 10"
    )
    assert [row[1:] for row in table(cohort_df)] == [
        (0, 2, 2, 100, 20),
        (3, 2, 1, 50, 30),
    ]


def test_store_switches_cross_store_spend_and_growth_bridge(spark, chain):
    assert table(plans.main_store_switches(spark, chain)) == [
        (None, "North", 2, 0, 20),
        ("North", "South", 2, 10, 30),
    ]
    assert table(plans.cross_store_spend(spark, chain)) == [
        ("North", "North", 4, 5, 40, 66.67),
        ("North", "South", 2, 2, 20, 33.33),
    ]
    assert table(plans.store_growth_bridge(spark, chain)) == [
        ("North", "anonymous", 0, 0, 40, 2),
        ("North", "lost", 1, 10, 0, -0.5),
        ("North", "new", 1, 0, 10, 0.5),
        ("North", "switched_out", 1, 10, 0, -0.5),
        ("South", "switched_in", 1, 0, 20, None),
        ("South", "won_back", 1, 0, 0, None),
    ]


def test_store_reports_exclude_null_ids_and_department_reports_include_them(
    spark, chain
):
    types_df = plans.store_customer_type_kpis(spark, chain).where("main_store IS NULL")
    assert table(
        types_df, "clt_type", "summary_rows", "ttl_spend", "last3_months_growth_ratio"
    ) == [
        (None, 5, 100, 2.5),
        ("FarePoint", 3, 50, 0),
        ("NA", 1, 40, 1),
        ("Staff", 1, 10, 1),
    ]
    shares_df = plans.store_card_share_by_period(spark, chain).where(
        "anonymous_visits > 0"
    )
    assert table(shares_df) == [("North", 2025, 1, 2, 2, 1, 20, 40, 33.33)]
    mix_df = plans.department_price_mix(spark, chain).where("subdepartment_id IS NULL")
    assert table(
        mix_df, "department_id", "ttl_spend", "full_price_spend", "fare_point_spend_pct"
    ) == [
        (None, 107, 92, 9.35),
        (1, 92, 92, 0),
        (2, 15, 0, 66.67),
    ]
    growth_df = plans.store_department_growth(spark, chain)
    assert [(*row[:2], *row[-3:]) for row in table(growth_df)] == [
        ("North", 1, 10.4, 5.2, 2),
        ("North", 2, -1, 1, -1),
        ("South", 1, 1, 1, 1),
    ]


def test_customers_with_null_features_have_no_current_or_historical_segment(
    spark, chain, out
):
    plans.score_sales_customers(spark, chain, output_dir=out)
    labels_df = spark.read.parquet(f"{out}/customer_segment_labels")
    assert table(labels_df, "clt_id", "cluster_id") == [
        ("A", 1),
        ("B", 0),
        ("C", None),
        ("D", None),
    ]
    migrations = table(plans.segment_migration(spark, chain))
    assert migrations == [(None, None, 2, 66.67), (None, 1, 1, 33.33), (0, 0, 1, 100)]
    assert table(plans.segment_backtest(spark, chain)) == [
        (None, 2, 100, 30, 15),
        (0, 1, 0, 0, 0),
    ]
    assert table(plans.segment_history_merge(spark, chain, months=4)) == [
        ("A", date(2025, 1, 31), None, 1, 3),
        ("B", date(2024, 12, 31), None, 0, 4),
    ]


def test_items_with_equal_spend_rank_by_id(spark, chain):
    assert table(plans.segment_top_items(spark, chain)) == [
        (0, 1, 1, 5, 1, 0.71),
        (0, 2, 2, 5, 1, 1.67),
        (1, 1, 1, 30, 1, 1.07),
        (1, 2, 2, 10, 1, 0.83),
    ]


def test_offers_skip_all_purchased_items_and_ignore_returns(spark, tmp_path):
    shop = ShopDataset()
    baskets = {"most": [1, 2, 3, 4], "few": [1, 2], "odd": [3, 9]}
    for clt_id, items in baskets.items():
        for item in items:
            shop.sale(clt_id, 1, item=item)
    for amount in (-1, 0):
        shop.sale("returner", amount, item=1)
    shop.export(make_export_line())
    shop.rows["start_centres"] = shop.rows["start_centres"][:1]
    offers_df = plans.customer_item_offers(spark, shop.write(tmp_path), offers=2)
    assert table(offers_df, "clt_id", "offer_rank", "item_detail_id", "buyer_pct") == [
        ("few", 1, 3, 50),
        ("few", 2, 4, 25),
        ("most", 1, 9, 25),
        ("odd", 1, 1, 50),
        ("odd", 2, 2, 50),
        ("returner", 1, 1, 50),
        ("returner", 2, 2, 50),
    ]


def test_lapse_risk_matches_newtons_method_reference(spark, sample, out):
    snapshots_df = (
        run_sql(MONTH_END_KPI_BACKFILL, sample)
        .to_pandas()
        .set_index(["run_date", "clt_id"])
    )
    train_df, scoring_df = (
        snapshots_df.loc[date(*day)][list(FEATURES)].dropna()
        for day in [(2024, 12, 31), (2025, 3, 31)]
    )
    active_customers = run_sql(
        f"SELECT clt_id FROM ({NET_SALES_LINES}) WHERE year(calendar_date) = 2025",
        sample,
    )
    lapsed = ~train_df.index.isin(active_customers["clt_id"].to_pylist())
    x_train, x_scoring = (
        ((df - train_df.mean()) / train_df.std(ddof=0)).assign(intercept=1.0)
        for df in (train_df, scoring_df)
    )
    weights = np.zeros(10)
    l2_penalty = np.diag([1.0] * 9 + [0.0])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-x_train @ weights))
        hessian = (x_train.T * probs * (1 - probs)) @ x_train + l2_penalty
        weights += np.linalg.solve(
            hessian, x_train.T @ (lapsed - probs) - l2_penalty @ weights
        )
    actual_df = (
        plans.customer_lapse_risk(spark, sample, output_dir=out)
        .toPandas()
        .set_index("clt_id")
    )
    assert sorted(actual_df.index) == sorted(scoring_df.index)
    expected = 1 / (1 + np.exp(-x_scoring @ weights))
    np.testing.assert_allclose(
        actual_df.lapse_probability[scoring_df.index], expected, atol=1e-3
    )
    saved_weights = pd.read_parquet(f"{out}/lapse_weights").set_index("term").weight
    np.testing.assert_allclose(saved_weights[x_train.columns], weights, atol=1e-2)


def test_lapse_risk_rejects_single_class_training_data(spark, chain):
    with pytest.raises(ValueError, match="needs both"):
        plans.customer_lapse_risk(spark, chain)
