"""DuckDB SQL equivalents of the KPI streams' final results with default settings."""

from tillsight.plans.kpis_sql import (
    CUSTOMER_MAIN_STORE,
    CUSTOMER_STORE_ROLLUP,
    NET_LINES_WITH_LOAD_TIMES,
    NET_SALES_LINES,
    build_sum_sql,
)

STREAM_CUSTOMER_STORE_ROLLUP = CUSTOMER_STORE_ROLLUP

STREAM_CUSTOMER_MAIN_STORE = f"""
SELECT clt_id, main_store, clt_type, sum(ttl_dollars)::DECIMAL(28, 2) AS ttl_spend,
       max(calendar_date) AS last_visit
FROM ({NET_SALES_LINES}) JOIN ({CUSTOMER_MAIN_STORE}) USING (clt_id)
GROUP BY clt_id, main_store, clt_type
"""

STREAM_STORE_DAILY_SALES = f"""
SELECT store_name, calendar_date, {build_sum_sql(where="NOT late")} AS ttl_spend,
       count(DISTINCT trx_key) FILTER (NOT late) AS visits,
       count(DISTINCT nullif(clt_id, '')) FILTER (NOT late) AS customers,
       count(*) FILTER (late) AS late_lines, {build_sum_sql(where="late")} AS late_spend
FROM (SELECT *, line_at::DATE - calendar_date > 7 AS late FROM ({NET_LINES_WITH_LOAD_TIMES}))
GROUP BY store_name, calendar_date
"""
