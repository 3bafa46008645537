"""Declared schemas for the input tables and the KPI summary. Schema inference is not used."""

# KPI columns used as features for customer segmentation.
FEATURES = (
    "days_since_last_visit",
    "customer_tenure_days",
    "basket_diversity",
    "avg_spend_per_visit",
    "avg_days_between_visits",
    "ttl_spend",
    "last3_months_growth_ratio",
    "last6_months_growth_ratio",
    "last3_months_visits_growth_ratio",
)

SALES_TABLES = {
    "sales_detail": (
        "trx_key bigint, trx_date_id bigint, item_detail_id bigint, ttl_dollars decimal(18,2), "
        "discount_type string, price_type string, is_net_sales_r string, loaded_at timestamp_ntz"
    ),
    "sales_header": (
        "trx_key bigint, trx_date_id bigint, clt_id string, disc_level int, store_id bigint, "
        "is_net_sales_h string, loaded_at timestamp_ntz"
    ),
}
MASTER_TABLES = {
    "fiscal_calendar": (
        "fiscal_calendar_id bigint, calendar_date date, fiscal_year int, fiscal_period int"
    ),
    "store_master": "store_id bigint, store_name string",
    "item_detail": "item_detail_id bigint, subdepartment_id bigint, item_name string",
    "subdepartment": "subdepartment_id bigint, department_id bigint, subdepartment_name string",
    "department": "department_id bigint, department_name string",
}
SEGMENTATION_TABLES = {
    "kpi_export": "line_id bigint, file_name string, line_text string",
    "start_centres": ", ".join(
        ["cluster_id bigint", *(f"{name} double" for name in FEATURES)]
    ),
}
TABLES = SALES_TABLES | MASTER_TABLES | SEGMENTATION_TABLES

# Columns required to compute the KPIs.
KPI_COLUMNS = {
    "sales_detail": (
        "trx_key",
        "trx_date_id",
        "item_detail_id",
        "ttl_dollars",
        "discount_type",
        "price_type",
        "is_net_sales_r",
    ),
    "sales_header": (
        "trx_key",
        "trx_date_id",
        "clt_id",
        "disc_level",
        "store_id",
        "is_net_sales_h",
    ),
    "fiscal_calendar": ("fiscal_calendar_id", "calendar_date"),
    "store_master": ("store_id", "store_name"),
    "item_detail": ("item_detail_id", "subdepartment_id"),
    "subdepartment": ("subdepartment_id", "department_id"),
    "department": ("department_id",),
}

# Composite key for a receipt; trx_key alone is not unique across days.
RECEIPT_KEY = ["trx_key", "trx_date_id"]

# KPI summary columns and their types, in CSV column order.
SUMMARY_TYPES = {
    "clt_id": "string",
    "main_store": "string",
    "clt_type": "string",
    "ttl_spend": "double",
    "ttl_visit": "bigint",
    "full_price_spend": "double",
    "full_price_spend_pct": "double",
    "senior_day_spend": "double",
    "senior_day_spend_pct": "double",
    "fare_point_spend": "double",
    "fare_point_spend_pct": "double",
    "other_discount_spend": "double",
    "other_discount_spend_pct": "double",
    "sale_price_spend": "double",
    "sale_price_spend_pct": "double",
    "last_visit": "date",
    "days_since_last_visit": "bigint",
    "first_visit": "date",
    "days_since_first_purchase": "bigint",
    "customer_tenure_days": "bigint",
    "avg_days_between_visits": "bigint",
    "avg_spend_per_visit": "double",
    "basket_diversity": "bigint",
    "last3_months_spend": "double",
    "prior3_months_spend": "double",
    "last6_months_spend": "double",
    "prior6_months_spend": "double",
    "last3_months_visits": "bigint",
    "prior3_months_visits": "bigint",
    "last3_months_growth_ratio": "double",
    "last6_months_growth_ratio": "double",
    "last3_months_visits_growth_ratio": "bigint",
}
SUMMARY_FIELDS = tuple(SUMMARY_TYPES)
SUMMARY_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in SUMMARY_TYPES.items())
TEXT_FIELDS = tuple(name for name, dtype in SUMMARY_TYPES.items() if dtype == "string")
DATE_FIELDS = tuple(name for name, dtype in SUMMARY_TYPES.items() if dtype == "date")
NUMBER_FIELDS = tuple(
    name for name in SUMMARY_FIELDS if name not in TEXT_FIELDS + DATE_FIELDS
)
