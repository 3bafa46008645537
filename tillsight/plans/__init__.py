"""Batch jobs and reports.

Each takes a Spark session and its ``sources`` and returns a DataFrame. Jobs that persist tables
write them under ``output_dir``, or under a new path in ``spark.checkpoint.dir`` if none is given.

Each ``_sql`` module is a DuckDB SQL reference implementation of the corresponding PySpark module;
the tests compare their results.
"""

from tillsight.plans.audits import (
    repeat_inflation_audit,
    sales_line_exclusion_audit,
    shared_card_audit,
    source_key_audit,
    spend_reconciliation,
)
from tillsight.plans.campaigns import customer_item_offers, customer_lapse_risk
from tillsight.plans.customers import (
    cross_store_spend,
    customer_main_department,
    customer_rfm_scores,
    customer_spend_ranking,
    customer_trailing_growth,
    customer_true_distincts,
    customer_visit_gaps,
    first_visit_cohort_retention,
    main_store_switches,
    overdue_customers,
    top_customers_per_store,
)
from tillsight.plans.export import (
    kpi_export_field_audit,
    kpi_export_load,
    kpi_export_rule_violations,
)
from tillsight.plans.features import (
    approx_feature_quantiles,
    clustering_funnel,
    clustering_input,
    feature_correlation,
    feature_drift,
    feature_outliers,
    feature_scaler_params,
    feature_variance,
    principal_component_map,
    standardized_features,
)
from tillsight.plans.incremental import (
    customer_kpi_incremental_merge,
    customer_kpi_roll_forward,
    latest_header_upsert,
    net_sales_incremental_load,
)
from tillsight.plans.intake import kpi_export_file_intake, source_table_intake
from tillsight.plans.kpis import (
    anonymous_store_kpis,
    customer_kpi_csv_handoff,
    customer_kpi_summary,
    customer_kpi_summary_ignoring_case,
    customer_main_store,
    customer_store_rollup,
    identified_customer_kpis,
    month_end_kpi_backfill,
    net_sales_lines,
)
from tillsight.plans.sales_scoring import (
    score_sales_customers,
    segment_backtest,
    segment_history_merge,
    segment_migration,
    segment_top_items,
)
from tillsight.plans.scoring import (
    assign_to_centroids,
    feature_separation,
    lloyd_step_profile,
    segment_exemplars,
    segment_price_mix,
    segment_scatter_sample,
    segment_silhouette,
    segment_store_mix,
)
from tillsight.plans.segments import (
    auto_k_segments,
    clipped_feature_segments,
    cluster_centroids,
    cluster_profile,
    elbow_curve,
    feature_range_across_clusters,
    per_store_segments,
    sales_segment_report,
    sales_to_segments,
    segment_customers,
    segment_scatter,
    segment_stability,
    warm_start_segments,
)
from tillsight.plans.stores import (
    approx_period_reach,
    approx_store_monthly_reach,
    department_price_mix,
    store_card_share_by_period,
    store_customer_type_kpis,
    store_department_growth,
    store_growth_bridge,
)

__all__ = [
    "anonymous_store_kpis",
    "approx_feature_quantiles",
    "approx_period_reach",
    "approx_store_monthly_reach",
    "assign_to_centroids",
    "auto_k_segments",
    "clipped_feature_segments",
    "cluster_centroids",
    "cluster_profile",
    "clustering_funnel",
    "clustering_input",
    "cross_store_spend",
    "customer_item_offers",
    "customer_kpi_csv_handoff",
    "customer_kpi_incremental_merge",
    "customer_kpi_roll_forward",
    "customer_kpi_summary",
    "customer_kpi_summary_ignoring_case",
    "customer_lapse_risk",
    "customer_main_department",
    "customer_main_store",
    "customer_rfm_scores",
    "customer_spend_ranking",
    "customer_store_rollup",
    "customer_trailing_growth",
    "customer_true_distincts",
    "customer_visit_gaps",
    "department_price_mix",
    "elbow_curve",
    "feature_correlation",
    "feature_drift",
    "feature_outliers",
    "feature_range_across_clusters",
    "feature_scaler_params",
    "feature_separation",
    "feature_variance",
    "first_visit_cohort_retention",
    "identified_customer_kpis",
    "kpi_export_field_audit",
    "kpi_export_file_intake",
    "kpi_export_load",
    "kpi_export_rule_violations",
    "latest_header_upsert",
    "lloyd_step_profile",
    "main_store_switches",
    "month_end_kpi_backfill",
    "net_sales_incremental_load",
    "net_sales_lines",
    "overdue_customers",
    "per_store_segments",
    "principal_component_map",
    "repeat_inflation_audit",
    "sales_line_exclusion_audit",
    "sales_segment_report",
    "sales_to_segments",
    "score_sales_customers",
    "segment_backtest",
    "segment_customers",
    "segment_exemplars",
    "segment_history_merge",
    "segment_migration",
    "segment_price_mix",
    "segment_scatter",
    "segment_scatter_sample",
    "segment_silhouette",
    "segment_stability",
    "segment_store_mix",
    "segment_top_items",
    "shared_card_audit",
    "source_key_audit",
    "source_table_intake",
    "spend_reconciliation",
    "standardized_features",
    "store_card_share_by_period",
    "store_customer_type_kpis",
    "store_department_growth",
    "store_growth_bridge",
    "top_customers_per_store",
    "warm_start_segments",
]
