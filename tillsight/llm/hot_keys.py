"""Joins for skewed data, where one key (e.g. a heavily duplicated text's digest) may dominate.

Adaptive query execution only splits a skewed partition if both join sides come directly from a
shuffle, which is not the case after an aggregation. This module detects and salts hot keys instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.frames import settle
from tillsight.relational import find_skewed_keys, join_in_parts

# Keys with more rows than this are salted into buckets of roughly this size.
PART_ROWS = 200_000
# Key counts are estimated by sampling one in this many rows, so a full bucket has 200 sampled rows.
ROWS_PER_PROBE = 1000


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner, left or semi join on non-null keys, salting hot keys across tasks.

    ``salt_col`` should distinguish rows with the same key. ``rows`` is scanned an extra time to
    estimate key counts, so it should be cheap to compute. The estimates only affect the query plan;
    every row is still joined.
    """
    sample = rows.filter(F.pmod(F.xxhash64(salt_col), ROWS_PER_PROBE) == 0)
    skewed_keys = find_skewed_keys(sample, keys, PART_ROWS // ROWS_PER_PROBE)
    if skewed_keys.count() == 0:
        return rows.join(lookup, list(keys), how)
    return join_in_parts(rows, lookup, settle(skewed_keys), salt_col, how)


def skew_lookup(
    rows: DataFrame, key: str, lookup: DataFrame, spread: Column, output_col: str
) -> DataFrame:
    """Add the ``lookup`` row whose first column matches ``key`` as the struct ``output_col``.

    This is a null-safe left ``skew_join`` for caller-supplied rows, whose other columns may have
    any names. ``spread`` is the salt expression and should distinguish rows with the same key.
    """
    packed_rows = rows.select(F.array(key), spread, F.struct("*")).toDF(
        "key", "spread", "row"
    )
    packed_lookup = lookup.select(F.array(lookup[0]), F.struct("*")).toDF(
        "key", "found"
    )
    joined = skew_join(packed_rows, packed_lookup, ["key"], "spread", "left")
    return joined.select("row.*", F.col("found").alias(output_col))
