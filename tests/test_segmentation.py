"""Test segmentation jobs against a single-machine reference k-means implementation."""

from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.brute_force import assert_good_clustering, standardize
from tests.compare import assert_same_rows, run_sql
from tests.shop import ShopDataset, make_export_line, make_messy_shop
from tests.stops import crash_after_write
from tillsight import SegmentSettings, plans
from tillsight.operators import kmeans
from tillsight.operators.features import Scaler
from tillsight.operators.segment_model import SegmentModel
from tillsight.operators.segment_stats import agreement
from tillsight.operators.segmenting import find_elbow, fit_segments
from tillsight.plans.features_sql import (
    CLUSTERING_INPUT,
    FEATURES_NOT_NULL,
    USABLE_RECORDS,
)
from tillsight.plans.kpis_sql import CUSTOMER_KPI_SUMMARY, IDENTIFIED_CUSTOMER_KPIS
from tillsight.sources.csv_files import CSV_OPTIONS
from tillsight.sources.outputs import Outputs
from tillsight.sources.schemas import FEATURES

RUN_TIME = datetime(2025, 4, 2, 8, 5, 9)
RUN_NAME = "customer_segments_20250401_120000"
SALES_CUSTOMERS_SQL = (
    f"SELECT * FROM ({IDENTIFIED_CUSTOMER_KPIS}) WHERE {FEATURES_NOT_NULL}"
)


@pytest.fixture(scope="module", params=["messy", "sample"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def reports(tmp_path_factory, folder):
    output_dir = tmp_path_factory.mktemp(f"reports-of-{Path(folder).name}")
    return output_dir / "customer_segments_20250402_080509"


@pytest.fixture(scope="module")
def segmented(spark, folder, reports):
    return plans.segment_customers(
        spark, folder, output_dir=str(reports.parent), stamp=RUN_TIME
    )


@pytest.fixture(scope="module")
def customers(segmented):
    return segmented.toPandas()


def test_valid_records_are_preserved_and_well_clustered(folder, segmented, customers):
    assert_same_rows(segmented.drop("cluster_id"), run_sql(USABLE_RECORDS, folder))
    assert_good_clustering(standardize(customers), customers.cluster_id, 5)
    assert customers.groupby("cluster_id").ttl_spend.mean().is_monotonic_decreasing


def test_labelled_csv_round_trips_from_timestamped_directory(spark, segmented, reports):
    reader = spark.read.options(**CSV_OPTIONS, enforceSchema=False).schema(
        segmented.schema
    )
    assert_same_rows(reader.csv(f"{reports}/labelled_customers_csv"), segmented)


@pytest.mark.parametrize(
    "name",
    [
        "clustering_funnel",
        "feature_correlation",
        "feature_variance",
        "elbow_curve",
        "cluster_profile",
        "cluster_centroids",
        "segment_scatter",
        "feature_range_across_clusters",
    ],
)
def test_saved_report_matches_standalone_job(spark, folder, segmented, reports, name):
    assert_same_rows(
        spark.read.parquet(f"{reports}/{name}"), getattr(plans, name)(spark, folder)
    )


def test_elbow_curve_is_close_to_best_of_ten_reference_fits(customers, reports):
    curve = pd.read_parquet(reports / "elbow_curve").set_index("k").inertia.sort_index()
    assert list(curve.index) == list(range(1, 11))
    num_varying_features = (customers[list(FEATURES)].nunique() > 1).sum()
    assert curve[1] == pytest.approx(num_varying_features * len(customers))
    expected = [
        brute_force.best_kmeans_cost(standardize(customers), k) for k in curve.index
    ]
    np.testing.assert_allclose(curve, expected, rtol=0.1)


def test_profile_and_scatter_match_labelled_rows(customers, reports):
    clusters = customers.groupby("cluster_id")
    profile = (
        pd.read_parquet(reports / "cluster_profile")
        .set_index("cluster_id")
        .sort_index()
    )
    expected = [
        clusters.size(),
        clusters[list(FEATURES)].mean(),
        clusters.ttl_spend.sum(),
    ]
    np.testing.assert_allclose(profile, pd.concat(expected, axis=1))
    group_cols = [*FEATURES[:2], "cluster_id"]
    scatter = (
        pd.read_parquet(reports / "segment_scatter").set_index(group_cols).customers
    )
    assert scatter.to_dict() == customers.groupby(group_cols).size().to_dict()


def test_centroids_reproduce_labels_and_convert_to_original_units(customers, reports):
    saved = pd.read_parquet(reports / "cluster_centroids")
    pivoted = saved.pivot(index="cluster_id", columns="feature")
    centroids = pivoted.centre_z[list(FEATURES)]
    unscaled = pivoted.centre[list(FEATURES)]
    nearest = brute_force.distances(
        standardize(customers), centroids.to_numpy()
    ).argmin(1)
    assert list(nearest) == list(customers.cluster_id)
    values = customers[list(FEATURES)]
    np.testing.assert_allclose(
        unscaled, centroids * values.std(ddof=0) + values.mean(), atol=1e-9
    )
    ranges = pd.read_parquet(reports / "feature_range_across_clusters").set_index(
        "feature"
    )
    expected_ranges = unscaled.max() - unscaled.min()
    np.testing.assert_allclose(ranges.feature_range[list(FEATURES)], expected_ranges)


def test_saved_model_reproduces_labels(spark, folder, customers, reports):
    scored_df = plans.assign_to_centroids(
        spark, folder, SegmentSettings(model_dir=str(reports))
    )
    labels = dict(scored_df.select("line_id", "cluster_id").collect())
    assert labels == dict(zip(customers.line_id, customers.cluster_id))


def test_fit_is_independent_of_partitioning(spark, messy):
    df = plans.clustering_input(spark, messy)
    single_task_model = fit_segments(df, SegmentSettings())
    with patch.object(kmeans, "MAX_TASK_ROWS", 50):
        distributed_model = fit_segments(df.repartition(7), SegmentSettings())
    centroids = [
        list(model.centres.values()) for model in (single_task_model, distributed_model)
    ]
    np.testing.assert_allclose(*centroids, atol=1e-9)


def test_custom_features_and_k_apply_and_rerun_preserves_previous_output(
    spark, messy, out
):
    features = ("basket_diversity", "ttl_visit", "avg_spend_per_visit")
    settings = SegmentSettings(features, k=3, max_k=2)
    result = plans.segment_customers(spark, messy, settings, out, RUN_TIME).toPandas()
    assert_good_clustering(standardize(result, settings.features), result.cluster_id, 3)
    files = set(Path(out).rglob("part-*"))
    plans.segment_customers(spark, messy, settings, out, RUN_TIME)
    assert files < set(Path(out).rglob("part-*"))


def test_model_supports_many_centroids(spark, out):
    scaler = Scaler(9, {"ttl_spend": 0.0}, {"ttl_spend": 1.0})
    model = SegmentModel(scaler, {n: [float(n)] for n in range(1200)})
    Outputs(spark, out).write_all(model.tables(spark))
    df = spark.range(1150, 1151).toDF("ttl_spend")
    assert SegmentModel.load(spark, out).label(df).first().cluster_id == 1150


@pytest.mark.parametrize(
    "job, distinct_rows, copies",
    [
        (plans.cluster_profile, 4, 5),
        (plans.elbow_curve, 9, 1),
        (plans.auto_k_segments, 9, 2),
    ],
)
def test_raises_on_too_few_distinct_rows(spark, tmp_path, job, distinct_rows, copies):
    shop = ShopDataset()
    shop.export(*[make_export_line(ttl_spend=n) for n in range(distinct_rows)] * copies)
    with pytest.raises(ValueError, match="segments need as many"):
        job(spark, shop.write(tmp_path))


def test_outliers_among_many_duplicates_form_singleton_clusters(spark, tmp_path):
    shop = ShopDataset()
    shop.export(
        *[make_export_line()] * 3000,
        *(make_export_line(ttl_spend=10**n) for n in range(1, 5)),
    )
    profile_df = plans.cluster_profile(spark, shop.write(tmp_path)).orderBy(
        "cluster_id"
    )
    assert [row.customers for row in profile_df.collect()] == [1, 1, 1, 1, 3000]


def test_warm_start_matches_lloyds_algorithm(spark, folder, out):
    points = standardize(
        run_sql(f"{CLUSTERING_INPUT} ORDER BY line_id", folder).to_pandas()
    )
    initial = (
        pd.read_parquet(f"{folder}/start_centres.parquet")
        .set_index("cluster_id")
        .dropna()
    )
    centroids, iterations = brute_force.reference_kmeans(points, initial.to_numpy())
    expected = brute_force.distances(points, centroids)

    result = (
        plans.warm_start_segments(spark, folder, output_dir=out)
        .orderBy("line_id")
        .toPandas()
    )
    assert set(result["rounds"]) == {iterations}
    assert list(result.cluster_id) == list(initial.index[expected.argmin(1)])
    np.testing.assert_allclose(result.squared_distance, expected.min(1), atol=1e-9)

    refit_df = plans.warm_start_segments(
        spark, folder, SegmentSettings(model_dir=out), out
    )
    assert (
        refit_df.first()["rounds"] == brute_force.reference_kmeans(points, centroids)[1]
    )


def test_rescaling_preserves_centroids_in_original_units():
    model = SegmentModel(
        Scaler(9, {"ttl_spend": 100.0}, {"ttl_spend": 20.0}), {7: [1.5]}
    )
    rescaled = model.rescaled(Scaler(9, {"ttl_spend": 150.0}, {"ttl_spend": 10.0}))
    assert rescaled.centres == {7: [-2.0]}


def test_find_elbow_returns_point_farthest_below_chord():
    assert find_elbow({1: 100, 2: 60, 3: 20, 4: 15, 5: 12}) == 3
    assert find_elbow({1: 40, 2: 20, 3: 10, 4: 10}) == 2


def test_auto_k_uses_elbow_of_saved_curve(spark, folder, customers, out):
    result = (
        plans.auto_k_segments(spark, folder, output_dir=out)
        .toPandas()
        .set_index("line_id")
    )
    k = find_elbow(dict(spark.read.parquet(f"{out}/elbow_curve").collect()))
    assert set(result.k) == {k}
    assert_good_clustering(
        standardize(customers), result.cluster_id[customers.line_id], k
    )


def assert_good_store_segments(labels, folder):
    records = run_sql(USABLE_RECORDS, folder).to_pandas()
    labels = labels.select("line_id", "cluster_id").toPandas()
    assert sorted(labels.line_id) == sorted(records.line_id)
    for _, group in records.merge(labels).groupby("main_store", dropna=False):
        points = standardize(group)
        assert_good_clustering(
            points, group.cluster_id, min(5, len(np.unique(points, axis=0)))
        )


def test_segments_are_fitted_per_store(spark, messy):
    assert_good_store_segments(plans.per_store_segments(spark, messy), messy)


def test_per_store_segments_handles_skewed_store_sizes(spark, tmp_path):
    shop = ShopDataset()
    rng = np.random.default_rng(0)
    for store in ["Big"] * 4000 + ["One", "Two", "Two", *["Six"] * 6]:
        shop.export(
            make_export_line(
                main_store=store, **dict(zip(FEATURES, rng.lognormal(size=4)))
            )
        )
    folder = shop.write(tmp_path)
    assert_good_store_segments(plans.per_store_segments(spark, folder), folder)


def test_clipping_uses_exact_percentiles(spark, folder):
    result = (
        plans.clipped_feature_segments(spark, folder).toPandas().sort_values("clt_id")
    )
    kpis = (
        run_sql(SALES_CUSTOMERS_SQL, folder)
        .to_pandas()
        .set_index("clt_id")
        .sort_index()
    )
    values = kpis[list(FEATURES)].to_numpy(float)
    low, high = (
        np.sort(values, 0)[-(-len(values) * percent // 100) - 1] for percent in (1, 99)
    )
    np.testing.assert_allclose(result[list(FEATURES)], values.clip(low, high))
    assert_good_clustering(standardize(result), result.cluster_id, 5)


def test_agreement_matches_brute_force_pair_counting(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(4, size=200)
    noisy = np.where(rng.random(200) < 0.3, rng.integers(5, size=200), base)
    df = spark.createDataFrame(
        pd.DataFrame({"x": base, "renamed": 3 - base, "noisy": noisy})
    )
    pairs = (
        agreement(df, {0: "x", 1: "renamed", 2: "noisy"}).orderBy("a", "b").collect()
    )
    assert pairs[0] == (0, 1, 200, 1, 1)
    assert pairs[1].adjusted_rand_index == pytest.approx(
        brute_force.adjusted_rand_index(base, noisy)
    )
    assert (
        pairs[1].kept_together_share == pd.crosstab(base, noisy).max(axis=1).sum() / 200
    )


def test_well_separated_clusters_are_stable_across_seeds(spark, tmp_path):
    shop = ShopDataset()
    shop.export(*(make_export_line(ttl_spend=1000 * (n % 5) + n) for n in range(60)))
    pairs = plans.segment_stability(spark, shop.write(tmp_path), refits=3).toPandas()
    assert sorted(zip(pairs.seed_a, pairs.seed_b)) == [(42, 43), (42, 44), (43, 44)]
    np.testing.assert_allclose(pairs.adjusted_rand_index, 1)
    np.testing.assert_allclose(pairs.inertia_a, pairs.inertia_b)


def test_end_to_end_segmentation_and_report_use_same_labels(spark, messy, out):
    result = plans.sales_to_segments(spark, messy, output_dir=out).toArrow()
    expected = run_sql(f"{SALES_CUSTOMERS_SQL} AND clt_id NOT IN ('NULL', 'NA')", messy)
    assert_same_rows(result.drop_columns("cluster_id"), expected)
    assert_good_clustering(standardize(result.to_pandas()), result["cluster_id"], 5)
    funnel = spark.read.parquet(f"{out}/{RUN_NAME}/clustering_funnel").first()
    without_id = run_sql(
        f"{CUSTOMER_KPI_SUMMARY} WHERE clt_id IN ('', 'NULL', 'NA')", messy
    )
    assert (funnel.removed_for_id, funnel.usable_rows) == (
        without_id.num_rows,
        result.num_rows,
    )

    report = plans.sales_segment_report(spark, messy, output_dir=out).toPandas()
    metrics = dict(
        list(report.sort_values(list(report.columns[:-1])).groupby("report").figure)
    )
    values = result.to_pandas()[sorted(FEATURES)]
    clusters = values.groupby(result["cluster_id"].to_numpy())
    np.testing.assert_allclose(metrics["correlation"], values.corr().to_numpy().ravel())
    np.testing.assert_allclose(metrics["variance"], [1] * 9)
    np.testing.assert_allclose(metrics["customers"], clusters.size())
    np.testing.assert_allclose(metrics["total_spend"], clusters.ttl_spend.sum())
    np.testing.assert_allclose(
        metrics["mean"], clusters.mean().to_numpy().ravel(), atol=1e-9
    )
    np.testing.assert_allclose(metrics["range"], np.ptp(clusters.mean(), axis=0))
    assert len(metrics["inertia"]) == 10 and metrics["inertia"].max() == pytest.approx(
        values.size
    )
    assert Path(out, "sales_segment_report_20250401_120000", "segment_scatter").is_dir()


def test_resumes_only_interrupted_runs_with_completed_handoff(spark, tmp_path, out):
    shop = make_messy_shop()
    settings = SegmentSettings(restarts=1)

    def double_sales_and_get_total_spend():
        shop.rows["sales_detail"] *= 2
        df = plans.sales_to_segments(
            spark, shop.write(tmp_path), segments=settings, output_dir=out
        )
        return df.groupBy().sum("ttl_spend").first()[0]

    baseline_spend = double_sales_and_get_total_spend()
    with crash_after_write("clustering_funnel"):
        double_sales_and_get_total_spend()
    assert double_sales_and_get_total_spend() == pytest.approx(2 * baseline_spend)

    [handoff_dir] = Path(out).glob("handoff_*")
    for marker in ("_FINISHED", "_SEGMENTED"):
        (handoff_dir / marker).unlink()
    (handoff_dir / "half-written.csv").write_text("clt_id,main_st")
    assert double_sales_and_get_total_spend() == pytest.approx(8 * baseline_spend)
    assert len(list(Path(out).glob(f"{RUN_NAME}*/labelled_customers_csv"))) == 3
