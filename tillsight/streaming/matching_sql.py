"""DuckDB SQL equivalents of the matching streams' final results with default settings."""

from tillsight.plans.kpis_sql import NET_LINES_WITH_LOAD_TIMES

STREAM_NET_SALES_LINES = f"""
SELECT * EXCLUDE (line_at, header_at), greatest(line_at, header_at) AS ready_at
FROM ({NET_LINES_WITH_LOAD_TIMES})
WHERE header_at BETWEEN line_at - INTERVAL 72 HOUR AND line_at + INTERVAL 72 HOUR
"""

STREAM_UNMATCHED_LINES = """
SELECT trx_key, trx_date_id, item_detail_id, ttl_dollars, loaded_at
FROM sales_detail d
WHERE NOT EXISTS (
    FROM sales_header h
    WHERE h.trx_key = d.trx_key AND h.trx_date_id = d.trx_date_id
      AND h.loaded_at BETWEEN d.loaded_at - INTERVAL 72 HOUR AND d.loaded_at + INTERVAL 72 HOUR
)
"""
