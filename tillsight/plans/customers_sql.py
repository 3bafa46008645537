"""DuckDB SQL equivalents of the customer reports, using the default settings."""

from tillsight.plans.kpis_sql import (
    CUSTOMER_MAIN_STORE,
    IDENTIFIED_CUSTOMER_KPIS,
    MAIN_GROUP_ORDER,
    NET_SALES_LINES,
    build_growth_sql,
    build_sum_sql,
    percent,
)

_IDENTIFIED_LINES = f"(SELECT * FROM ({NET_SALES_LINES}) WHERE clt_id <> '')"
_CUSTOMERS_WITH_SPEND = (
    f"(SELECT * FROM ({IDENTIFIED_CUSTOMER_KPIS}) WHERE ttl_spend IS NOT NULL)"
)

CUSTOMER_TRUE_DISTINCTS = f"""
SELECT clt_id,
       count(DISTINCT (disc_level, store_name, trx_key)) AS summed_visits,
       count(DISTINCT (trx_key, calendar_date)) AS true_visits,
       count(DISTINCT (disc_level, store_name, item_detail_id)) AS summed_items,
       count(DISTINCT item_detail_id) AS true_items,
       count(DISTINCT store_name) AS stores,
       first(store_name ORDER BY store_spend DESC, store_name) AS top_store
FROM (
    SELECT *, sum(coalesce(ttl_dollars, 0)) OVER (PARTITION BY clt_id, store_name) AS store_spend
    FROM {_IDENTIFIED_LINES}
)
GROUP BY clt_id
"""

CUSTOMER_MAIN_DEPARTMENT = f"""
SELECT clt_id, first(department_id ORDER BY spend DESC, department_id) AS main_department_id,
       max(spend) AS main_department_spend, {build_sum_sql("spend")} AS ttl_spend,
       {percent("max(spend)", "sum(spend)")} AS main_department_pct, count(*) AS departments
FROM (SELECT clt_id, department_id, {build_sum_sql()} AS spend FROM {_IDENTIFIED_LINES} GROUP BY clt_id, department_id)
GROUP BY clt_id
"""

TOP_CUSTOMERS_PER_STORE = f"""
SELECT main_store,
       row_number() OVER (PARTITION BY main_store ORDER BY ttl_spend DESC, clt_id)::INT
           AS store_rank,
       clt_id, clt_type, ttl_spend, ttl_visit, days_since_last_visit
FROM {_CUSTOMERS_WITH_SPEND}
QUALIFY store_rank <= 10
"""

CUSTOMER_SPEND_RANKING = f"""
SELECT clt_id, ttl_spend, rank() OVER (ORDER BY ttl_spend DESC) AS spend_rank,
       (1 + 10 * (spend_rank - 1) // count(*) OVER ())::INT AS decile,
       sum(ttl_spend) OVER (ORDER BY ttl_spend DESC)::DECIMAL(28, 2) AS cumulative_spend,
       {percent("cumulative_spend", "sum(ttl_spend) OVER ()")} AS cumulative_pct
FROM (SELECT clt_id, {build_sum_sql()} AS ttl_spend FROM {_IDENTIFIED_LINES} GROUP BY clt_id)
"""


def _score(order_by: str) -> str:
    return f"(1 + 5 * (rank() OVER (ORDER BY {order_by}) - 1) // count(*) OVER ())::INT"


CUSTOMER_RFM_SCORES = f"""
SELECT clt_id, days_since_last_visit, ttl_visit, ttl_spend,
       {_score("days_since_last_visit DESC")} AS recency_score,
       {_score("ttl_visit")} AS frequency_score,
       {_score("ttl_spend")} AS monetary_score
FROM {_CUSTOMERS_WITH_SPEND}
"""

CUSTOMER_VISIT_GAPS = f"""
SELECT clt_id, count(*) AS shopping_days, min(gap)::INT AS min_gap, max(gap)::INT AS max_gap,
       avg(gap) AS mean_gap, median(gap) AS median_gap, stddev_pop(gap) AS std_gap
FROM (
    SELECT clt_id,
           calendar_date - lag(calendar_date) OVER (PARTITION BY clt_id ORDER BY calendar_date)
               AS gap
    FROM (SELECT DISTINCT clt_id, calendar_date FROM {_IDENTIFIED_LINES})
)
GROUP BY clt_id
"""

OVERDUE_CUSTOMERS = f"""
SELECT clt_id, main_store, ttl_visit, days_since_last_visit, avg_days_between_visits,
       days_since_last_visit // greatest(avg_days_between_visits, 1) AS missed_visits,
       missed_visits * avg_spend_per_visit AS missed_spend
FROM {_CUSTOMERS_WITH_SPEND}
WHERE ttl_visit >= 4 AND missed_visits >= 3
"""

CUSTOMER_TRAILING_GROWTH = f"""
WITH daily AS MATERIALIZED (
    SELECT clt_id, calendar_date, {build_sum_sql()} AS spend FROM {_IDENTIFIED_LINES} GROUP BY clt_id, calendar_date
)
SELECT clt_id, calendar_date, day_spend,
       {build_sum_sql("spend", "recent")} AS last3_months_spend,
       {build_sum_sql("spend", "NOT recent")} AS prior3_months_spend,
       {build_growth_sql("last3_months_spend::DOUBLE", "prior3_months_spend::DOUBLE")}
           AS last3_months_growth_ratio
FROM (
    SELECT a.clt_id, a.calendar_date, a.spend AS day_spend, b.spend,
           b.calendar_date > a.calendar_date - INTERVAL 3 MONTH AS recent
    FROM daily a JOIN daily b ON a.clt_id = b.clt_id
    WHERE b.calendar_date <= a.calendar_date
      AND b.calendar_date > a.calendar_date - INTERVAL 6 MONTH
)
GROUP BY clt_id, calendar_date, day_spend
"""

FIRST_VISIT_COHORT_RETENTION = f"""
WITH cohorts AS (
    SELECT *,
           date_trunc('month', min(calendar_date) OVER (PARTITION BY clt_id))::DATE AS cohort_month
    FROM {_IDENTIFIED_LINES}
),
sizes AS (SELECT cohort_month, count(DISTINCT clt_id) AS cohort_size FROM cohorts GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, calendar_date)::INT AS months_since,
       cohort_size, count(DISTINCT clt_id) AS active_customers,
       100 * active_customers / cohort_size AS retention_pct, {build_sum_sql()} AS ttl_spend
FROM cohorts JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
"""


def _build_half_year_main_store_sql(prefix: str, start_date: str, end_date: str) -> str:
    return f"""(
SELECT clt_id, first(store_name ORDER BY {MAIN_GROUP_ORDER}) AS {prefix}_store,
       sum(ttl_spend) AS {prefix}_spend
FROM (
    SELECT clt_id, disc_level, store_name, sum(ttl_dollars) AS ttl_spend
    FROM {_IDENTIFIED_LINES}
    WHERE calendar_date BETWEEN DATE '{start_date}' AND DATE '{end_date}'
    GROUP BY clt_id, disc_level, store_name
)
GROUP BY clt_id
)"""


MAIN_STORE_SWITCHES = f"""
SELECT prior_store, last_store, count(*) AS customers,
       {build_sum_sql("prior_spend")} AS prior6_months_spend, {build_sum_sql("last_spend")} AS last6_months_spend
FROM {_build_half_year_main_store_sql("prior", "2024-04-02", "2024-10-01")}
FULL JOIN {_build_half_year_main_store_sql("last", "2024-10-02", "2025-03-31")} USING (clt_id)
GROUP BY prior_store, last_store
"""

CROSS_STORE_SPEND = f"""
SELECT *, {percent("ttl_spend", "sum(ttl_spend) OVER (PARTITION BY main_store)")} AS spend_pct
FROM (
    SELECT main_store, store_name, count(DISTINCT clt_id) AS customers,
           count(DISTINCT (clt_id, trx_key)) AS visits, {build_sum_sql()} AS ttl_spend
    FROM {_IDENTIFIED_LINES} JOIN ({CUSTOMER_MAIN_STORE}) USING (clt_id)
    GROUP BY main_store, store_name
)
"""
