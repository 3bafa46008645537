"""DuckDB SQL equivalents of the audits, using the default settings."""

from tillsight.plans.kpis_sql import NET_SALES_LINES, build_sum_sql, percent

_HEADER_MATCH_CLAUSE = (
    "FROM sales_header h WHERE h.trx_key = d.trx_key AND h.trx_date_id = d.trx_date_id"
)
_NET_HEADER_MATCH_CLAUSE = (
    f"{_HEADER_MATCH_CLAUSE} AND rtrim(is_net_sales_h, ' ') = 'Yes'"
)

SALES_LINE_EXCLUSION_AUDIT = f"""
SELECT reason, count(*) AS detail_rows, {build_sum_sql()} AS dollars
FROM (
    SELECT ttl_dollars, CASE
        WHEN rtrim(is_net_sales_r, ' ') <> 'Yes' THEN 'line_not_net'
        WHEN NOT EXISTS ({_HEADER_MATCH_CLAUSE}) THEN 'no_header'
        WHEN NOT EXISTS ({_NET_HEADER_MATCH_CLAUSE}) THEN 'header_not_net'
        WHEN NOT EXISTS ({_NET_HEADER_MATCH_CLAUSE} AND store_id IN (SELECT store_id FROM store_master))
            THEN 'unknown_store'
        WHEN calendar_date IS NULL THEN 'unknown_date'
        WHEN calendar_date NOT BETWEEN DATE '2024-01-01' AND DATE '2025-03-31' THEN 'outside_dates'
        WHEN item_detail_id IN (29084, 6417) THEN 'excluded_item'
        WHEN item_detail_id NOT IN (SELECT item_detail_id FROM item_detail) THEN 'unknown_item'
        WHEN item_detail_id NOT IN (
            SELECT item_detail_id FROM item_detail
            JOIN subdepartment USING (subdepartment_id) JOIN department USING (department_id)
        ) THEN 'broken_hierarchy'
        ELSE 'kept'
    END AS reason
    FROM sales_detail d LEFT JOIN fiscal_calendar ON fiscal_calendar_id = trx_date_id
)
GROUP BY reason
"""

_RECEIPT_KEY = "trx_key, trx_date_id"
_CALENDAR_DATE_IDS = "(SELECT fiscal_calendar_id AS trx_date_id FROM fiscal_calendar)"


def _build_check_sql(
    check_name: str, table: str, key: str, having: str = "true"
) -> str:
    return f"""
SELECT '{check_name}' AS check_name, count(*) AS bad_keys, coalesce(sum(n), 0)::BIGINT AS bad_rows
FROM (SELECT count(*) AS n FROM {table} GROUP BY {key} HAVING {having})
"""


def _build_orphan_check_sql(
    check_name: str, child_table: str, parent_table: str, key: str
) -> str:
    return _build_check_sql(
        check_name, f"{child_table} ANTI JOIN {parent_table} USING ({key})", key
    )


SOURCE_KEY_AUDIT = "UNION ALL".join(
    [
        _build_check_sql("header_repeated", "sales_header", _RECEIPT_KEY, "n > 1"),
        _build_check_sql("item_repeated", "item_detail", "item_detail_id", "n > 1"),
        _build_check_sql(
            "subdepartment_repeated", "subdepartment", "subdepartment_id", "n > 1"
        ),
        _build_check_sql("department_repeated", "department", "department_id", "n > 1"),
        _build_check_sql(
            "trx_key_reused",
            "sales_header",
            "trx_key",
            "count(DISTINCT trx_date_id) > 1",
        ),
        _build_orphan_check_sql(
            "detail_without_header", "sales_detail", "sales_header", _RECEIPT_KEY
        ),
        _build_orphan_check_sql(
            "header_without_detail", "sales_header", "sales_detail", _RECEIPT_KEY
        ),
        _build_orphan_check_sql(
            "detail_without_date", "sales_detail", _CALENDAR_DATE_IDS, "trx_date_id"
        ),
        _build_orphan_check_sql(
            "detail_without_item", "sales_detail", "item_detail", "item_detail_id"
        ),
        _build_orphan_check_sql(
            "header_without_store", "sales_header", "store_master", "store_id"
        ),
        _build_orphan_check_sql(
            "item_without_subdepartment",
            "item_detail",
            "subdepartment",
            "subdepartment_id",
        ),
        _build_orphan_check_sql(
            "subdepartment_without_department",
            "subdepartment",
            "department",
            "department_id",
        ),
    ]
)

SPEND_RECONCILIATION = f"""
SELECT store_name, {build_sum_sql()} AS net_spend,
       {build_sum_sql(where="clt_id <> ''")} AS identified_spend,
       {build_sum_sql(where="clt_id = ''")} AS anonymous_spend,
       {build_sum_sql(where="clt_id IS NULL")} AS lost_spend,
       {build_sum_sql(where="NOT untyped")} AS bucketed_spend,
       {build_sum_sql(where="untyped")} AS unbucketed_spend
FROM (
    SELECT *,
           discount_type IS NULL OR discount_type = 'No Discount' AND price_type IS NULL AS untyped
    FROM ({NET_SALES_LINES})
)
GROUP BY store_name
"""

REPEAT_INFLATION_AUDIT = f"""
WITH lines AS MATERIALIZED (
    SELECT *, date_trunc('month', calendar_date)::DATE AS sales_month FROM ({NET_SALES_LINES})
),
scans AS (
    SELECT sales_month, ttl_dollars, (
        SELECT count(*) FROM item_detail i
        JOIN subdepartment USING (subdepartment_id) JOIN department USING (department_id)
        WHERE i.item_detail_id = d.item_detail_id
    ) AS paths
    FROM sales_detail d
    JOIN fiscal_calendar ON fiscal_calendar_id = trx_date_id
    JOIN (SELECT DISTINCT trx_key, calendar_date, item_detail_id, sales_month FROM lines)
    USING (trx_key, calendar_date, item_detail_id)
    WHERE rtrim(is_net_sales_r, ' ') = 'Yes'
)
SELECT sales_month, {build_sum_sql()} AS scanned_spend,
       {build_sum_sql("ttl_dollars * (paths - 1)")} AS hierarchy_excess,
       (counted_spend - scanned_spend - hierarchy_excess)::DECIMAL(28, 2) AS header_excess,
       counted_spend, {percent("counted_spend - scanned_spend", "scanned_spend")} AS inflation_pct
FROM scans
JOIN (SELECT sales_month, {build_sum_sql()} AS counted_spend FROM lines GROUP BY 1) USING (sales_month)
GROUP BY sales_month, counted_spend
"""

SHARED_CARD_AUDIT = f"""
SELECT clt_id, count(*) AS shopping_days, count(*) FILTER (visits > 2) AS crowded_days,
       max(visits) AS most_daily_visits, {build_sum_sql("spend")} AS ttl_spend
FROM (
    SELECT clt_id, count(DISTINCT trx_key) AS visits, sum(ttl_dollars) AS spend
    FROM ({NET_SALES_LINES})
    WHERE clt_id <> ''
    GROUP BY clt_id, calendar_date
)
GROUP BY clt_id
HAVING crowded_days >= 5
"""
