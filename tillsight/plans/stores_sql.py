"""DuckDB SQL equivalents of the store and department reports, using the default settings."""

from tillsight.functions.kpis import SPEND_BUCKETS
from tillsight.plans.kpis_sql import (
    CUSTOMER_KPI_SUMMARY,
    NET_SALES_LINES,
    build_price_bucket_sql,
    build_growth_sql,
    build_sum_sql,
    percent,
)

_PERIOD_FILTERS = {
    "last3": "calendar_date >= DATE '2025-01-02'",
    "prior3": "calendar_date BETWEEN DATE '2024-10-02' AND DATE '2025-01-01'",
    "last6": "calendar_date >= DATE '2024-10-02'",
    "prior6": "calendar_date BETWEEN DATE '2024-04-02' AND DATE '2024-10-01'",
}
_GROWTH_3M = build_growth_sql(
    "last3_months_spend::DOUBLE", "prior3_months_spend::DOUBLE"
)
_GROWTH_6M = build_growth_sql(
    "last6_months_spend::DOUBLE", "prior6_months_spend::DOUBLE"
)

STORE_CUSTOMER_TYPE_KPIS = f"""
SELECT * EXCLUDE (middle), ttl_spend::DOUBLE / ttl_visit AS avg_spend_per_visit,
       middle AS median_days_since_last_visit, {_GROWTH_3M} AS last3_months_growth_ratio
FROM (
    SELECT main_store, clt_type, count(*) AS summary_rows,
           {build_sum_sql("ttl_spend::DECIMAL(28, 2)")} AS ttl_spend, sum(ttl_visit)::BIGINT AS ttl_visit,
           {build_sum_sql("last3_months_spend::DECIMAL(28, 2)")} AS last3_months_spend,
           {build_sum_sql("prior3_months_spend::DECIMAL(28, 2)")} AS prior3_months_spend,
           median(days_since_last_visit) AS middle
    FROM ({CUSTOMER_KPI_SUMMARY})
    GROUP BY CUBE (main_store, clt_type)
    HAVING count(*) > 0
)
"""

STORE_CARD_SHARE_BY_PERIOD = f"""
SELECT store_name, fiscal_year, fiscal_period, count(DISTINCT nullif(clt_id, '')) AS customers,
       count(DISTINCT trx_key) FILTER (clt_id <> '') AS identified_visits,
       count(DISTINCT trx_key) FILTER (clt_id = '') AS anonymous_visits,
       {build_sum_sql(where="clt_id <> ''")} AS identified_spend,
       {build_sum_sql(where="clt_id = ''")} AS anonymous_spend,
       {percent("identified_spend", "identified_spend + anonymous_spend")} AS identified_spend_pct
FROM ({NET_SALES_LINES}) JOIN fiscal_calendar USING (calendar_date)
WHERE clt_id IS NOT NULL
GROUP BY store_name, fiscal_year, fiscal_period
"""


def _build_bucket_share_sql(bucket: str) -> str:
    spend_sql = build_sum_sql(where=f"bucket = '{bucket}'")
    return f"{spend_sql} AS {bucket}_spend, {percent(spend_sql, build_sum_sql())} AS {bucket}_spend_pct"


DEPARTMENT_PRICE_MIX = f"""
SELECT department_id, subdepartment_id, {build_sum_sql()} AS ttl_spend,
       {", ".join(map(_build_bucket_share_sql, SPEND_BUCKETS))}
FROM (SELECT *, {build_price_bucket_sql()} AS bucket FROM ({NET_SALES_LINES}))
GROUP BY ROLLUP (department_id, subdepartment_id)
HAVING count(*) > 0
"""

STORE_DEPARTMENT_GROWTH = f"""
SELECT store_name, department_id,
       {", ".join(f"{build_sum_sql(where=date_filter)} AS {p}_months_spend" for p, date_filter in _PERIOD_FILTERS.items())},
       count(DISTINCT trx_key) FILTER ({_PERIOD_FILTERS["last3"]}) AS last3_months_visits,
       count(DISTINCT trx_key) FILTER ({_PERIOD_FILTERS["prior3"]}) AS prior3_months_visits,
       {_GROWTH_3M} AS last3_months_growth_ratio, {_GROWTH_6M} AS last6_months_growth_ratio,
       {build_growth_sql("last3_months_visits", "prior3_months_visits", "//")}
           AS last3_months_visits_growth_ratio
FROM ({NET_SALES_LINES})
GROUP BY store_name, department_id
"""

# Exact distinct counts that the two approximate reach reports estimate.
EXACT_STORE_MONTHLY_REACH = f"""
SELECT store_name, sales_month, count(DISTINCT nullif(clt_id, '')) AS customers,
       count(DISTINCT trx_key) AS visits, count(DISTINCT item_detail_id) AS distinct_items,
       {build_sum_sql()} AS ttl_spend
FROM (SELECT *, date_trunc('month', calendar_date)::DATE AS sales_month FROM ({NET_SALES_LINES}))
GROUP BY CUBE (store_name, sales_month)
HAVING count(*) > 0
"""

EXACT_PERIOD_REACH = "UNION ALL".join(f"""
SELECT department_id, '{name}' AS period_name, count(DISTINCT calendar_date) AS active_days,
       count(DISTINCT clt_id) AS customers
FROM ({NET_SALES_LINES})
WHERE clt_id <> '' AND {date_filter}
GROUP BY department_id
""" for name, date_filter in _PERIOD_FILTERS.items())

STORE_GROWTH_BRIDGE = f"""
WITH lines AS MATERIALIZED (
    SELECT clt_id, store_name, ttl_dollars,
           CASE WHEN calendar_date >= DATE '2025-01-02' THEN 'last'
                WHEN calendar_date >= DATE '2024-10-02' THEN 'prior' ELSE 'before' END AS period
    FROM ({NET_SALES_LINES})
    WHERE clt_id IS NOT NULL
),
moved AS (
    SELECT *, list(DISTINCT period) OVER (PARTITION BY clt_id) AS anywhere,
           list(DISTINCT period) OVER (PARTITION BY clt_id, store_name) AS here
    FROM lines
),
sums AS (
    SELECT store_name,
           CASE WHEN clt_id = '' THEN 'anonymous'
                WHEN 'last' IN here AND 'prior' IN here THEN 'stayed'
                WHEN NOT 'last' IN anywhere THEN 'lost'
                WHEN NOT 'last' IN here THEN 'switched_out'
                WHEN 'prior' IN anywhere THEN 'switched_in'
                WHEN 'before' IN anywhere THEN 'won_back'
                ELSE 'new' END AS movement,
           count(DISTINCT nullif(clt_id, '')) AS customers,
           {build_sum_sql(where="period = 'prior'")} AS prior3_months_spend,
           {build_sum_sql(where="period = 'last'")} AS last3_months_spend
    FROM moved
    WHERE period <> 'before'
    GROUP BY store_name, movement
)
SELECT *, (last3_months_spend - prior3_months_spend)::DOUBLE
          / nullif(sum(prior3_months_spend) OVER (PARTITION BY store_name), 0)::DOUBLE
          AS growth_contribution
FROM sums
"""
