"""Deduplicate receipt headers to the latest version of each receipt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.kpis import clean_text
from tillsight.functions.periods import timestamp_ntz_literal
from tillsight.sources.schemas import RECEIPT_KEY

_HEADER_COLUMNS = ["clt_id", "disc_level", "store_id", "is_net_sales_h", "loaded_at"]


def to_header_versions(headers: DataFrame) -> DataFrame:
    """Clean the text columns of raw headers and set ``first_loaded_at`` to ``loaded_at``."""
    cleaned_columns = {name: clean_text(name) for name in ("clt_id", "is_net_sales_h")}
    return headers.withColumns(
        {**cleaned_columns, "first_loaded_at": F.col("loaded_at")}
    )


def latest_headers(versions: DataFrame) -> DataFrame:
    """Return the last loaded version per receipt, breaking ties by smallest values, nulls first.

    The selection uses ``min``, which is associative and commutative, so it supports map-side
    partial aggregation and can be reapplied to stored and newly loaded versions.
    """
    age = (timestamp_ntz_literal("9999-12-31") - F.col("loaded_at")).alias("age")
    sort_key = F.struct(
        age, "store_id", "disc_level", "clt_id", "is_net_sales_h", "loaded_at"
    )
    receipts = versions.groupBy(*RECEIPT_KEY).agg(
        F.min(sort_key).alias("latest"),
        F.min("first_loaded_at").alias("first_loaded_at"),
    )
    return receipts.select(
        *RECEIPT_KEY, *(f"latest.{name}" for name in _HEADER_COLUMNS), "first_loaded_at"
    )
