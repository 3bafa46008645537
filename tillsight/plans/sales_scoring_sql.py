"""DuckDB SQL equivalents of the sales customer scoring plans, using the default settings."""

from tillsight.plans.kpis_sql import (
    IDENTIFIED_CUSTOMER_KPIS,
    MONTH_END_KPI_BACKFILL,
    NET_SALES_LINES,
    build_sum_sql,
    percent,
)
from tillsight.plans.scoring_sql import build_cluster_assignment_sql

SCORE_SALES_CUSTOMERS = f"""
SELECT clt_id, main_store, clt_type, cluster_id, squared_distance
FROM ({build_cluster_assignment_sql(IDENTIFIED_CUSTOMER_KPIS, "clt_id")})
"""

_MONTHLY_LABELS = build_cluster_assignment_sql(
    MONTH_END_KPI_BACKFILL, "run_date, clt_id"
)

SEGMENT_MIGRATION = f"""
WITH monthly AS MATERIALIZED ({_MONTHLY_LABELS})
SELECT *, 100 * customers / sum(customers) OVER (PARTITION BY from_cluster) AS share_pct
FROM (
    SELECT earlier.cluster_id AS from_cluster, later.cluster_id AS to_cluster, count(*) AS customers
    FROM (FROM monthly WHERE run_date = DATE '2025-03-31') later
    LEFT JOIN (FROM monthly WHERE run_date = DATE '2024-12-31') earlier USING (clt_id)
    GROUP BY earlier.cluster_id, later.cluster_id
)
"""

SEGMENT_BACKTEST = f"""
SELECT cluster_id, count(DISTINCT clt_id) AS customers,
       100 * count(DISTINCT clt_id) FILTER (trx_key IS NOT NULL) / customers AS returned_pct,
       {build_sum_sql()} AS later_spend, later_spend::DOUBLE / customers AS later_spend_per_customer
FROM (FROM ({_MONTHLY_LABELS}) WHERE run_date = DATE '2024-12-31')
LEFT JOIN (FROM ({NET_SALES_LINES}) WHERE calendar_date > DATE '2024-12-31') USING (clt_id)
GROUP BY cluster_id
"""

SEGMENT_HISTORY_MERGE = f"""
WITH changes AS (
    SELECT clt_id, run_date, cluster_id,
           cluster_id IS DISTINCT FROM lag(cluster_id) OVER (PARTITION BY clt_id ORDER BY run_date)
               AS changed
    FROM ({_MONTHLY_LABELS})
)
SELECT clt_id, min(run_date) AS valid_from,
       nullif(last_day(max(run_date) + 1), DATE '2025-04-30') AS valid_to,
       cluster_id, count(*)::INT AS month_ends
FROM (SELECT *, sum(changed::INT) OVER (PARTITION BY clt_id ORDER BY run_date) AS stay FROM changes)
WHERE cluster_id IS NOT NULL
GROUP BY clt_id, cluster_id, stay
"""

SEGMENT_TOP_ITEMS = f"""
SELECT cluster_id,
       row_number() OVER (PARTITION BY cluster_id ORDER BY item_spend DESC, item_detail_id)::INT
           AS item_rank,
       item_detail_id, item_spend, buyers,
       {percent("item_spend", "sum(item_spend) OVER (PARTITION BY cluster_id)")} / nullif(
           100 * sum(item_spend) OVER (PARTITION BY item_detail_id)::DOUBLE
               / nullif(sum(item_spend) OVER (), 0),
           0
       ) AS lift
FROM (
    SELECT cluster_id, item_detail_id, {build_sum_sql()} AS item_spend, count(DISTINCT clt_id) AS buyers
    FROM ({NET_SALES_LINES}) JOIN ({SCORE_SALES_CUSTOMERS}) USING (clt_id)
    WHERE cluster_id IS NOT NULL
    GROUP BY cluster_id, item_detail_id
)
QUALIFY item_rank <= 20
"""
