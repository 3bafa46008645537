"""Tests that check customer export audits and reports against hand-computed values."""

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import standardize
from tests.compare import run_sql, table
from tests.shop import ShopDataset, make_export_line
from tillsight import plans
from tillsight.plans.features_sql import CLUSTERING_INPUT
from tillsight.sources.schemas import FEATURES


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    """Write a dataset where spend (mean 10, stddev 5) is the only non-constant feature.

    The third centroid is far from every point, so its cluster is empty.
    """
    shop = ShopDataset()
    for spend, store in [(3, "North"), (9, "North"), (11, "North"), (17, "NULL")]:
        shop.export(
            make_export_line(ttl_spend=spend, main_store=store, fare_point_spend="n/a")
        )
    shop.rows["start_centres"] = [
        (n, *(z if name == "ttl_spend" else 0.0 for name in FEATURES))
        for n, z in enumerate([-1.0, 1.0, 9.0])
    ]
    for _ in range(2):
        shop.sale("A", 7.5)
    return shop.write(tmp_path_factory.mktemp("export"))


def test_field_audit_distinguishes_missing_from_unparseable_cells(spark, tmp_path):
    shop = ShopDataset()
    # Cells deliberately corrupted for the test.
    shop.export(
        *(
            make_export_line(ttl_spend=cell)
            for cell in [" NA ", "", "$8", "inf", "-.5", "2E1"]
        )
    )
    audit = plans.kpi_export_field_audit(spark, shop.write(tmp_path))
    assert table(audit.where("field = 'ttl_spend'")) == [
        ("ttl_spend", 2, 2, 2, -0.5, 20)
    ]


def test_rules_allow_half_cent_tolerance_and_skip_nulls(spark, tmp_path):
    valid_cells = {"last6_months_spend": 2, "last3_months_growth_ratio": 0}
    overrides = [
        {"ttl_spend": 1.004},
        {"ttl_spend": 1.006},
        {"ttl_visit": 0},
        {"last_visit": ""},
    ]
    shop = ShopDataset()
    shop.export(
        *(
            make_export_line(**valid_cells, **cells, clt_id=clt_id)
            for cells, clt_id in zip(overrides, ["", "", "A", "A"])
        )
    )
    assert table(plans.kpi_export_rule_violations(spark, shop.write(tmp_path))) == [
        (2, "spend_per_visit", None),
        (3, "repeated_id", "A"),
        (4, "repeated_id", "A"),
    ]


def test_scaler_uses_population_stddev_and_unit_scale_for_constants(spark, export, out):
    plans.feature_scaler_params(spark, export, output_dir=out)
    scaler_params = table(spark.read.parquet(f"{out}/feature_scaler"))
    assert [scaler_params[0][1:], scaler_params[-1]] == [
        (4, 1, 0, 1),
        ("ttl_spend", 4, 10, 5, 5),
    ]
    scaled = table(
        plans.standardized_features(spark, export), "z_ttl_spend", "z_basket_diversity"
    )
    assert scaled == [(-1.4, 0), (-0.2, 0), (0.2, 0), (1.4, 0)]


@pytest.mark.parametrize("limit, scores", [(1.0, []), (0.999, [(-1,), (1,)])])
def test_outliers_strictly_exceed_z_score_threshold(spark, tmp_path, limit, scores):
    shop = ShopDataset()
    shop.export(make_export_line(ttl_spend=2), make_export_line(ttl_spend=6))
    outliers = plans.feature_outliers(spark, shop.write(tmp_path), max_z_score=limit)
    assert table(outliers, "z_score") == scores


def test_drift_shift_is_null_for_constant_feature(spark, export):
    drift = table(plans.feature_drift(spark, export))
    assert drift[-1] == ("ttl_spend", 10, 15, 1, 0.75)
    assert ("basket_diversity", 1, 1, None, 0) in drift


def test_lloyd_step_profile_includes_empty_clusters(spark, export):
    profile = plans.lloyd_step_profile(spark, export)
    assert table(profile, "cluster_id", "customers", "inertia", "mean_ttl_spend") == [
        (0, 2, 0.8, 6),
        (1, 2, 0.8, 14),
        (2, 0, 0, None),
    ]


def test_segment_store_mix_price_mix_and_exemplars(spark, export):
    assert table(plans.segment_store_mix(spark, export)) == [
        (None, 1, 1, 17, 100, 2),
        ("North", 0, 2, 12, 66.67, 1.33),
        ("North", 1, 1, 11, 33.33, 0.67),
    ]
    price_mix = plans.segment_price_mix(spark, export)
    shares = table(
        price_mix, "cluster_id", "full_price_spend_pct", "fare_point_spend_pct"
    )
    assert shares == [(0, 16.67, 0), (1, 7.14, 0)]
    assert table(plans.segment_exemplars(spark, export, top=1), "line_id") == [
        (1,),
        (4,),
    ]


def test_segment_silhouette_and_feature_separation(spark, export):
    # The silhouette score is 1 - 36 / 130 for spend 3, and 34 / 36 - 1 for spend 9.
    assert table(plans.segment_silhouette(spark, export)) == [
        (0, 2, 0.33, 1),
        (1, 2, 0.33, 1),
    ]
    separation = plans.feature_separation(spark, export).where("explained_share > 0")
    assert table(separation) == [("ttl_spend", 1.6, 0.64)]


def test_principal_components_match_numpy_svd(spark, messy, out):
    points = standardize(
        run_sql(f"{CLUSTERING_INPUT} ORDER BY line_id", messy).to_pandas()
    )
    _, singular_values, axes = np.linalg.svd(points, full_matrices=False)
    axes = np.array([axis * np.sign(max(axis, key=abs)) for axis in axes[:2]])
    actual = (
        plans.principal_component_map(spark, messy, output_dir=out)
        .sort("line_id")
        .toPandas()
    )
    np.testing.assert_allclose(actual[["pc1", "pc2"]], points @ axes.T, atol=1e-9)
    np.testing.assert_allclose(
        actual.explained_share, sum(singular_values[:2] ** 2) / sum(singular_values**2)
    )
    saved_axes = pd.read_parquet(f"{out}/principal_axes").pivot(
        index="axis", columns="feature"
    )
    np.testing.assert_allclose(saved_axes.weight[list(FEATURES)], axes, atol=1e-9)


def test_explained_variance_is_null_for_constant_features(spark, tmp_path):
    shop = ShopDataset()
    shop.export(make_export_line())
    assert table(plans.principal_component_map(spark, shop.write(tmp_path))) == [
        (1, "C1", 0, 0, None)
    ]
