"""DuckDB SQL for the incremental jobs' final tables, using the default settings and loads."""

from tillsight.plans.kpis_sql import (
    CUSTOMER_KPI_SUMMARY,
    NET_LINES_WITH_LOAD_TIMES,
    build_as_of_summaries_sql,
)

LATEST_HEADER_UPSERT = """
SELECT *, min(loaded_at) OVER (PARTITION BY trx_key, trx_date_id) AS first_loaded_at
FROM (
    SELECT * REPLACE (rtrim(clt_id, ' ') AS clt_id, rtrim(is_net_sales_h, ' ') AS is_net_sales_h)
    FROM sales_header
)
QUALIFY row_number() OVER (
    PARTITION BY trx_key, trx_date_id
    ORDER BY loaded_at DESC, store_id, disc_level NULLS FIRST, clt_id NULLS FIRST, is_net_sales_h
) = 1
"""

NET_SALES_INCREMENTAL_LOAD = f"""
SELECT * EXCLUDE (line_at, header_at),
       CASE WHEN greatest(line_at, header_at) < TIMESTAMP '2025-01-01' THEN 1
            WHEN greatest(line_at, header_at) < TIMESTAMP '2025-04-01' THEN 2
            ELSE 3 END AS load_no
FROM ({NET_LINES_WITH_LOAD_TIMES})
"""

CUSTOMER_KPI_INCREMENTAL_MERGE = f"""
SELECT s.*,
       CASE WHEN all_new THEN 'inserted' WHEN any_new THEN 'updated' ELSE 'kept' END AS merge_action
FROM ({CUSTOMER_KPI_SUMMARY}) s
JOIN (
    SELECT clt_id, if(clt_id = '', store_name, '') AS store,
           bool_and(greatest(line_at, header_at) >= TIMESTAMP '2025-03-15') AS all_new,
           bool_or(greatest(line_at, header_at) >= TIMESTAMP '2025-03-15') AS any_new
    FROM ({NET_LINES_WITH_LOAD_TIMES})
    GROUP BY clt_id, store
) ages ON ages.clt_id = s.clt_id AND ages.store = if(s.clt_id = '', s.main_store, '')
"""

CUSTOMER_KPI_ROLL_FORWARD = build_as_of_summaries_sql(
    "2025-03-31", "2025-04-01", "2025-05-31"
)
