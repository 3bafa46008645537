"""DuckDB SQL equivalents of the KPI jobs, using the default settings."""

from tillsight.sources.schemas import FEATURES

_LOAD_TIME_COLUMNS = ", d.loaded_at AS line_at, h.loaded_at AS header_at"
_AS_OF_RUN_DATE_FILTER = "calendar_date <= run_date"


def _build_net_lines_sql(case_fn: str = "", extra: str = "") -> str:
    return f"""
SELECT d.trx_key, c.calendar_date, {case_fn}(rtrim(h.clt_id, ' ')) AS clt_id, h.disc_level, h.store_id,
       {case_fn}(rtrim(s.store_name, ' ')) AS store_name, d.item_detail_id, subdepartment_id,
       department_id, d.ttl_dollars, {case_fn}(rtrim(d.discount_type, ' ')) AS discount_type,
       {case_fn}(rtrim(d.price_type, ' ')) AS price_type {extra}
FROM sales_detail d
JOIN item_detail USING (item_detail_id)
JOIN subdepartment USING (subdepartment_id)
JOIN department USING (department_id)
JOIN sales_header h USING (trx_key, trx_date_id)
JOIN store_master s USING (store_id)
JOIN fiscal_calendar c ON c.fiscal_calendar_id = d.trx_date_id
WHERE {case_fn}(rtrim(d.is_net_sales_r, ' ')) = {case_fn}('Yes')
  AND {case_fn}(rtrim(h.is_net_sales_h, ' ')) = {case_fn}('Yes')
  AND c.calendar_date BETWEEN DATE '2024-01-01' AND DATE '2025-03-31'
  AND d.item_detail_id NOT IN (29084, 6417)
"""


def build_price_bucket_sql(case_fn: str = "") -> str:
    """Build a CASE expression that maps a net sales line to its price bucket name."""
    return f"""
CASE discount_type
    WHEN {case_fn}('Fare Point') THEN 'fare_point'
    WHEN {case_fn}('Seniors Discount') THEN 'senior_day'
    WHEN {case_fn}('No Discount') THEN
        CASE price_type = {case_fn}('REG') WHEN true THEN 'full_price' WHEN false THEN 'sale_price' END
    WHEN discount_type THEN 'other_discount'
END"""


def build_growth_sql(current: str, prior: str, division_op: str = "/") -> str:
    """Build an expression for the growth ratio between two period totals."""
    return f"if({prior} = 0, ({current} <> 0)::INT, {current} {division_op} nullif({prior}, 0) - 1)"


def percent(numerator: str, denominator: str) -> str:
    """Build a percentage expression that is null when the denominator is 0."""
    return f"100 * ({numerator})::DOUBLE / nullif({denominator}, 0)::DOUBLE"


def build_sum_sql(amount: str = "ttl_dollars", where: str = "true") -> str:
    """Build a filtered sum expression that treats nulls as 0."""
    return f"coalesce(sum({amount}) FILTER ({where}), 0)::DECIMAL(28, 2)"


def _spend(prefix: str, where: str) -> str:
    return f"sum(if({where}, ttl_dollars, 0))::DECIMAL(28, 2) AS {prefix}_spend"


def _build_rollup_sql(
    run_dates_sql: str, case_fn: str = "", counts: str = _AS_OF_RUN_DATE_FILTER
) -> str:
    price_buckets = (
        "full_price",
        "fare_point",
        "senior_day",
        "other_discount",
        "sale_price",
    )
    return f"""
SELECT run_date, clt_id, disc_level, store_name,
       min(calendar_date) AS first_visit, max(calendar_date) AS last_visit,
       count(DISTINCT trx_key) AS ttl_visits, {_spend("ttl", "true")},
       {_spend("last3_months", "age = 3")}, {_spend("prior3_months", "age = 6")},
       {_spend("last6_months", "age <= 6")}, {_spend("prior6_months", "age = 12")},
       count(DISTINCT trx_key) FILTER (age = 3) AS last3_months_visits,
       count(DISTINCT trx_key) FILTER (age = 6) AS prior3_months_visits,
       count(DISTINCT item_detail_id) AS distinct_items,
       {", ".join(_spend(bucket, f"bucket = '{bucket}'") for bucket in price_buckets)}
FROM (
    SELECT *, {build_price_bucket_sql(case_fn)} AS bucket,
           CASE WHEN calendar_date > run_date - INTERVAL 3 MONTH THEN 3
                WHEN calendar_date > run_date - INTERVAL 6 MONTH THEN 6
                WHEN calendar_date > run_date - INTERVAL 12 MONTH THEN 12 END AS age
    FROM ({_build_net_lines_sql(case_fn, _LOAD_TIME_COLUMNS)}) JOIN ({run_dates_sql}) ON {counts}
)
GROUP BY run_date, clt_id, disc_level, store_name
"""


MAIN_GROUP_ORDER = "ttl_spend DESC NULLS LAST, store_name, disc_level NULLS FIRST"


def _build_summary_sql(
    run_dates_sql: str, case_fn: str = "", counts: str = _AS_OF_RUN_DATE_FILTER
) -> str:
    def sum_spend(prefix: str) -> str:
        return f"sum({prefix}_spend)::DOUBLE"

    bucket_columns_sql = ", ".join(
        f"{sum_spend(bucket)} AS {bucket}_spend, {percent(sum_spend(bucket), sum_spend('ttl'))} AS {bucket}_spend_pct"
        for bucket in (
            "full_price",
            "senior_day",
            "fare_point",
            "other_discount",
            "sale_price",
        )
    )
    period_columns_sql = ", ".join(
        f"{sum_spend(period + '_months')} AS {period}_months_spend"
        for period in ("last3", "prior3", "last6", "prior6")
    )
    visit_growth_sql = build_growth_sql(
        "sum(last3_months_visits)", "sum(prior3_months_visits)", "//"
    )
    return f"""
SELECT run_date, clt_id, first(store_name ORDER BY {MAIN_GROUP_ORDER}) AS main_store,
       CASE WHEN clt_id = '' THEN 'NA'
            WHEN first(disc_level ORDER BY {MAIN_GROUP_ORDER}) = 0 THEN 'FarePoint'
            ELSE 'Staff' END AS clt_type,
       {sum_spend("ttl")} AS ttl_spend, sum(ttl_visits)::BIGINT AS ttl_visit, {bucket_columns_sql},
       max(last_visit) AS last_visit, run_date - max(last_visit) AS days_since_last_visit,
       min(first_visit) AS first_visit, run_date - min(first_visit) AS days_since_first_purchase,
       max(last_visit) - min(first_visit) AS customer_tenure_days,
       customer_tenure_days // nullif(ttl_visit - 1, 0) AS avg_days_between_visits,
       {sum_spend("ttl")} / ttl_visit AS avg_spend_per_visit,
       sum(distinct_items)::BIGINT AS basket_diversity, {period_columns_sql},
       sum(last3_months_visits)::BIGINT AS last3_months_visits,
       sum(prior3_months_visits)::BIGINT AS prior3_months_visits,
       {build_growth_sql(sum_spend("last3_months"), sum_spend("prior3_months"))} AS last3_months_growth_ratio,
       {build_growth_sql(sum_spend("last6_months"), sum_spend("prior6_months"))} AS last6_months_growth_ratio,
       {visit_growth_sql}::BIGINT AS last3_months_visits_growth_ratio
FROM ({_build_rollup_sql(run_dates_sql, case_fn, counts)})
WHERE clt_id IS NOT NULL
GROUP BY run_date, clt_id, if(clt_id = '', store_name, NULL)
"""


def build_as_of_summaries_sql(*run_dates: str) -> str:
    """Build a query for the KPI summary as of noon on each date, using only rows loaded by then."""
    load_time_filter = "greatest(line_at, header_at) < run_date + INTERVAL 12 HOUR"
    return _build_summary_sql(
        f"SELECT unnest({list(run_dates)})::DATE AS run_date", counts=load_time_filter
    )


_RUN_DATE = "SELECT DATE '2025-04-01' AS run_date"
_MONTH_ENDS = """
SELECT last_day(DATE '2024-04-01' + to_months(n::INT)) AS run_date FROM range(12) months(n)
"""

NET_SALES_LINES = _build_net_lines_sql()
NET_LINES_WITH_LOAD_TIMES = _build_net_lines_sql(extra=_LOAD_TIME_COLUMNS)

CUSTOMER_STORE_ROLLUP = (
    f"SELECT * EXCLUDE (run_date) FROM ({_build_rollup_sql(_RUN_DATE)})"
)

CUSTOMER_MAIN_STORE = f"""
SELECT clt_id, store_name AS main_store, disc_level,
       if(disc_level = 0, 'FarePoint', 'Staff') AS clt_type
FROM ({CUSTOMER_STORE_ROLLUP})
WHERE clt_id <> ''
QUALIFY row_number() OVER (PARTITION BY clt_id ORDER BY {MAIN_GROUP_ORDER}) = 1
"""

CUSTOMER_KPI_SUMMARY = (
    f"SELECT * EXCLUDE (run_date) FROM ({_build_summary_sql(_RUN_DATE)})"
)
IDENTIFIED_CUSTOMER_KPIS = f"SELECT * FROM ({CUSTOMER_KPI_SUMMARY}) WHERE clt_id <> ''"
ANONYMOUS_STORE_KPIS = f"SELECT * FROM ({CUSTOMER_KPI_SUMMARY}) WHERE clt_id = ''"
CUSTOMER_KPI_CSV_HANDOFF = CUSTOMER_KPI_SUMMARY

CUSTOMER_KPI_SUMMARY_IGNORING_CASE = f"""
SELECT * EXCLUDE (run_date) FROM ({_build_summary_sql(_RUN_DATE, "lower")})
"""

MONTH_END_KPI_BACKFILL = f"""
SELECT run_date, clt_id, main_store, clt_type, {", ".join(FEATURES)}
FROM ({_build_summary_sql(_MONTH_ENDS)})
WHERE clt_id <> ''
"""
