"""Tests that compare approximate and sampled reports with exact results."""

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same_rows, run_sql
from tests.shop import ShopDataset, make_export_line
from tillsight import SegmentSettings, plans
from tillsight.plans.features_sql import USABLE_RECORDS
from tillsight.plans.scoring_sql import ASSIGN_TO_CENTROIDS
from tillsight.plans.stores_sql import EXACT_PERIOD_REACH, EXACT_STORE_MONTHLY_REACH
from tillsight.sources.schemas import FEATURES


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Write a dataset with more distinct customers and values than the sketches can track exactly."""
    shop = ShopDataset()
    for n in range(60_000):
        shop.sale(f"C{n % 40_000}", 1, f"2025-0{1 + n % 3}-1{n % 7}")
        shop.export(make_export_line(ttl_spend=n * n % 99_991))
    return shop.write(tmp_path_factory.mktemp("crowded"))


@pytest.mark.parametrize("tables", ["messy", "crowded"])
@pytest.mark.parametrize(
    "job, sql, estimates",
    [
        (
            plans.approx_store_monthly_reach,
            EXACT_STORE_MONTHLY_REACH,
            ["customers", "visits", "distinct_items"],
        ),
        (plans.approx_period_reach, EXACT_PERIOD_REACH, ["customers"]),
    ],
    ids=["by store and month", "by department and period"],
)
def test_approx_reach_is_within_five_percent(
    spark, request, tables, job, sql, estimates
):
    input_dir = request.getfixturevalue(tables)
    approx = job(spark, input_dir).toArrow()
    exact = run_sql(sql, input_dir)
    assert_same_rows(approx.drop_columns(estimates), exact.drop_columns(estimates))
    sort_keys = [(key, "ascending") for key in approx.column_names[:2]]
    for column in estimates:
        approx_counts, exact_counts = (
            table.sort_by(sort_keys)[column] for table in (approx, exact)
        )
        np.testing.assert_allclose(approx_counts, exact_counts, rtol=0.05)


@pytest.mark.parametrize("tables", ["messy", "crowded"])
def test_approx_quantiles_are_input_values_within_rank_tolerance(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    records = run_sql(USABLE_RECORDS, input_dir).to_pandas()
    quantiles = plans.approx_feature_quantiles(spark, input_dir).collect()
    assert len(quantiles) == (records.clt_type.nunique() + 1) * 9 * 7
    for clt_type, feature, percentile, row_count, value in quantiles:
        values = (
            records[feature]
            if clt_type is None
            else records[feature][records.clt_type == clt_type]
        )
        assert row_count == len(values) and (values == value).any()
        assert (values <= value).sum() >= (percentile / 100 - 0.002) * row_count
        assert (values < value).sum() <= (percentile / 100 + 0.002) * row_count + 1


@pytest.mark.parametrize("tables, size", [("messy", 90), ("sample", 200)])
def test_scatter_sample_is_representative_weighted_and_deterministic(
    spark, request, tables, size
):
    input_dir = request.getfixturevalue(tables)
    assignments = run_sql(ASSIGN_TO_CENTROIDS, input_dir).to_pandas()
    population = pd.merge(assignments, run_sql(USABLE_RECORDS, input_dir).to_pandas())
    sampled = plans.segment_scatter_sample(
        spark, input_dir, per_segment=size
    ).toPandas()
    assert sampled.line_id.is_unique and len(sampled.merge(population)) == len(
        sampled
    ) < len(population)
    for cluster_id, members in population.groupby("cluster_id"):
        cluster_sample = sampled[sampled.cluster_id == cluster_id]
        assert len(cluster_sample) == min(size, len(members))
        assert cluster_sample.weight.sum() == pytest.approx(len(members))
        for feature in FEATURES[:2]:
            assert (
                abs(cluster_sample[feature].mean() - members[feature].mean())
                <= 0.25 * members[feature].std()
            )

    def sample_line_ids(seed):
        resampled_df = plans.segment_scatter_sample(
            spark, input_dir, SegmentSettings(seed=seed), size
        )
        return {row.line_id for row in resampled_df.collect()}

    assert sample_line_ids(42) == set(sampled.line_id) != sample_line_ids(7)
