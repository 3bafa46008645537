"""Column expressions that define the customer KPIs.

Building a column takes many JVM calls, and every load and batch uses the same expressions, so
they are cached.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.functions.columns import first_match, alias_columns
from tillsight.functions.money import growth_rate, int_growth_rate, safe_int_divide

# Point-of-sale values for the net-sales flag, the regular price type and the named discount types.
NET_SALE = "Yes"
REGULAR_PRICE = "REG"
NO_DISCOUNT = "No Discount"
LOYALTY_DISCOUNT = "Fare Point"
SENIOR_DISCOUNT = "Seniors Discount"

# Customer types: loyalty members, staff, and shoppers without a card.
LOYALTY_CUSTOMER = "FarePoint"
STAFF_CUSTOMER = "Staff"
ANONYMOUS_CUSTOMER = "NA"

SPEND_BUCKETS = (
    "full_price",
    "senior_day",
    "fare_point",
    "other_discount",
    "sale_price",
)


def is_identified() -> Column:
    """Check whether the row has a card ID. A null ID is neither identified nor anonymous."""
    return F.col("clt_id") != ""


def is_anonymous() -> Column:
    """Check whether the card ID is empty, meaning no card was presented."""
    return F.col("clt_id") == ""


def clean_text(col_name: str, ignore_case: bool = False) -> Column:
    """Normalise text for comparison: trim trailing fixed-width padding and optionally lowercase."""
    return F.lower(F.rtrim(col_name)) if ignore_case else F.rtrim(col_name)


@cache
def is_net(flag: str, ignore_case: bool = False) -> Column:
    """Check whether a raw flag column marks the row as a net sale."""
    return clean_text(flag, ignore_case) == (
        NET_SALE.lower() if ignore_case else NET_SALE
    )


@cache
def price_bucket(ignore_case: bool = False) -> Column:
    """Map a line's cleaned ``discount_type`` and ``price_type`` to an index in ``SPEND_BUCKETS``.

    The result is null if the type that determines the bucket is null, so the five buckets may not
    add up to the total.
    """
    regular, undiscounted, loyalty, senior = (
        label.lower() if ignore_case else label
        for label in (REGULAR_PRICE, NO_DISCOUNT, LOYALTY_DISCOUNT, SENIOR_DISCOUNT)
    )
    discount_type = F.col("discount_type")
    price_type = F.col("price_type")
    rules = {
        "fare_point": discount_type == loyalty,
        "senior_day": discount_type == senior,
        "other_discount": discount_type != undiscounted,
        "full_price": discount_type.isNotNull() & (price_type == regular),
        "sale_price": discount_type.isNotNull() & price_type.isNotNull(),
    }
    return first_match(
        {SPEND_BUCKETS.index(bucket): rule for bucket, rule in rules.items()}
    )


def sum_cents_where(condition: Column, cents: str = "ttl_cents") -> Column:
    """Sum ``cents``, counting non-matching rows as 0. Null only if all rows match and are null."""
    return F.sum(F.when(condition, F.col(cents)).otherwise(0))


def bucket_cents(cents: str = "ttl_cents") -> dict[str, Column]:
    """Return the overall sum and the sum for each price bucket, keyed by output column name."""
    bucket_index = F.col("bucket")
    bucket_sums = {
        f"{name}_cents": sum_cents_where(bucket_index == i, cents)
        for i, name in enumerate(SPEND_BUCKETS)
    }
    return {"ttl_cents": F.sum(cents), **bucket_sums}


@cache
def store_standing() -> Column:
    """Build a sort-key struct whose minimum selects a customer's main store and discount level.

    Groups are ordered by ``ttl_cents`` descending, nulls last. Ties are broken by the smallest
    ``store_name``, then the smallest ``disc_level``; both can be read from the struct.
    """
    sort_keys = {"unknown": F.isnull("ttl_cents"), "shortfall": F.negative("ttl_cents")}
    return F.struct(*alias_columns(sort_keys), "store_name", "disc_level")


@cache
def customer_type(disc_level: str) -> Column:
    """Classify a customer as anonymous, loyalty (level 0) or staff (any other level, even null)."""
    rules = {
        ANONYMOUS_CUSTOMER: is_anonymous(),
        LOYALTY_CUSTOMER: F.col(disc_level) == 0,
    }
    return first_match(rules).otherwise(STAFF_CUSTOMER)


@cache
def spend(amount: str) -> Column:
    """Convert the ``<amount>_cents`` column to floating-point dollars."""
    return F.col(f"{amount}_cents").cast("double") / 100


@cache
def growth_ratios() -> dict[str, Column]:
    """Compute the three growth KPIs from per-period spend and visit counts."""
    return {
        "last3_months_growth_ratio": growth_rate(
            spend("last3_months"), spend("prior3_months")
        ),
        "last6_months_growth_ratio": growth_rate(
            spend("last6_months"), spend("prior6_months")
        ),
        "last3_months_visits_growth_ratio": int_growth_rate(
            "last3_months_visits", "prior3_months_visits"
        ),
    }


def behaviour_kpis(run_date: Column) -> dict[str, Column]:
    """Compute main store, recency, frequency, basket and growth KPIs from a customer's rollup."""
    tenure = F.datediff("last_visit", "first_visit").cast("bigint")
    visits = F.col("ttl_visits")
    ttl_spend = spend("ttl")
    return {
        "main_store": F.col("main.store_name"),
        "clt_type": customer_type("main.disc_level"),
        "ttl_spend": ttl_spend,
        "ttl_visit": visits,
        "days_since_last_visit": F.datediff(run_date, "last_visit").cast("bigint"),
        "days_since_first_purchase": F.datediff(run_date, "first_visit").cast("bigint"),
        "customer_tenure_days": tenure,
        "avg_days_between_visits": safe_int_divide(tenure, visits - 1),
        "avg_spend_per_visit": F.try_divide(ttl_spend, visits),
        "basket_diversity": F.col("distinct_items"),
        **growth_ratios(),
    }
