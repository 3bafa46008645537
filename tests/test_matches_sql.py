"""Check that every job with a reference SQL query returns the same rows as that query."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.compare import assert_same_rows, run_sql
from tillsight.cli import JOBS


def _get_reference_sql(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), job.__name__.upper(), None
    )


REFERENCE_SQL = {
    name: sql for name, job in JOBS.items() if (sql := _get_reference_sql(job))
}

# One job per category, run on tables large enough to span several tasks.
SAMPLE_DATA_JOBS = [
    "customer_kpi_summary",
    "month_end_kpi_backfill",
    "kpi_export_load",
    "feature_drift",
    "sales_line_exclusion_audit",
    "customer_spend_ranking",
    "segment_top_items",
    "stream_net_sales_lines",
]

# Jobs whose fixed rows, subtotals, fitted scaler or partitioned tables make empty input an edge case.
EMPTY_INPUT_JOBS = [
    "clustering_funnel",
    "customer_kpi_csv_handoff",
    "customer_kpi_roll_forward",
    "customer_kpi_summary",
    "customer_rfm_scores",
    "department_price_mix",
    "feature_correlation",
    "feature_drift",
    "feature_scaler_params",
    "feature_separation",
    "feature_variance",
    "kpi_export_field_audit",
    "lloyd_step_profile",
    "month_end_kpi_backfill",
    "net_sales_incremental_load",
    "segment_silhouette",
    "source_key_audit",
    "source_table_intake",
    "store_customer_type_kpis",
    "stream_store_daily_sales",
]


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_messy_tables(spark, messy, name):
    assert_same_rows(JOBS[name](spark, messy), run_sql(REFERENCE_SQL[name], messy))


@pytest.mark.parametrize("name", SAMPLE_DATA_JOBS)
def test_matches_sql_on_sample_data(spark, sample, name):
    assert_same_rows(JOBS[name](spark, sample), run_sql(REFERENCE_SQL[name], sample))


@pytest.mark.parametrize("name", EMPTY_INPUT_JOBS)
def test_matches_sql_on_empty_tables(spark, empty, name):
    assert_same_rows(JOBS[name](spark, empty), run_sql(REFERENCE_SQL[name], empty))
