"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.sources.folders import materialize, scratch_folder

Store = Callable[[DataFrame], DataFrame]

MAX_RANGES = 50_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SAMPLES_PER_RANGE = 32


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a query ends instead of at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def settle(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` in the shared folder and clean up its shuffle files.

    The data is kept until the application ends.
    """
    with _shuffle_cleanup_enabled(frame.sparkSession):
        return materialize(frame)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``settle`` whose temporary tables are deleted on context exit."""
    with scratch_folder(spark) as folder:

        def store(frame: DataFrame) -> DataFrame:
            path = f"{folder}/{uuid.uuid4().hex}"
            with _shuffle_cleanup_enabled(spark):
                frame.write.parquet(path)
            return spark.read.schema(frame.schema).parquet(path)

        yield store


def unique_column_name(frame: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``frame``."""
    existing_names = {column.lower() for column in frame.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(frame: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting any with the same names."""
    temp_col = unique_column_name(frame, "fields")
    frame = frame.withColumn(temp_col, struct)
    fields = frame.schema[temp_col].dataType.names
    return frame.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def bounded_sample(frame: DataFrame, hash_expr: Column, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows with the smallest ``hash_expr``, sorted by that hash.

    ``hash_expr`` must be a uniform 64-bit hash. The sample is independent of partitioning. Rows are
    prefiltered by a hash threshold so that only slightly more than ``limit`` leave their tasks.
    """
    fraction = (1.1 * limit + 100) / max(frame.count(), 1)
    if fraction < 1:
        frame = frame.filter(hash_expr < int((fraction - 0.5) * 2**64))
    return frame.orderBy(hash_expr).limit(limit)


def sample_range_bounds(frame: DataFrame, column: str, n_ranges: int) -> list:
    """Return sorted boundaries that partition a non-null column into roughly equal-sized ranges.

    The number of ranges is capped at ``MAX_RANGES``, which limits both the sample and the result.
    """
    n_ranges = min(n_ranges, MAX_RANGES)
    sample = bounded_sample(
        frame.select(column), F.xxhash64(column), _SAMPLES_PER_RANGE * n_ranges
    )
    values = sorted(value for (value,) in sample.collect())
    return sorted(
        {values[len(values) * i // n_ranges] for i in range(1, n_ranges) if values}
    )
