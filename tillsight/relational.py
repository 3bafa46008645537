"""DataFrame helpers for joins, skew handling, ranking and caching."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.columns import ColumnOrName
from tillsight.sources.folders import materialize

# Up to this rank, Spark applies the per-group limit map-side, before the shuffle.
_MAP_SIDE_RANK_LIMIT = "spark.sql.optimizer.windowGroupLimitThreshold"
_RANK_SALT_BUCKETS = 1024
_LOOKUP_REPLICAS = 256


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns from ``left``."""
    right_aliases = {key: f"other_{key}" for key in keys}
    condition = [F.equal_null(key, alias) for key, alias in right_aliases.items()]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def lacking(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the rows that are not in ``existing``.

    An anti-join alone would always shuffle ``existing``. Running a semi-join first lets Spark
    avoid that shuffle when ``rows`` is small enough to broadcast.
    """
    matched = join_null_safe(existing, rows, rows.columns, "left_semi")
    return join_null_safe(rows, matched, rows.columns, "left_anti")


def find_skewed_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_bucket: int
) -> DataFrame:
    """Return keys with over ``rows_per_bucket`` rows, and their salt bucket count as ``parts``."""
    bucket_counts = rows.groupBy(*keys).agg(
        F.ceil(F.count("*") / rows_per_bucket).alias("parts")
    )
    return bucket_counts.filter(F.col("parts") > 1)


def with_salt(rows: DataFrame, busy: DataFrame, spread_by: str) -> DataFrame:
    """Add a ``salt`` column, hashed from ``spread_by`` for skewed keys and null for other keys.

    ``busy`` is the small result of ``find_skewed_keys``. It is replicated so that the bucket count
    lookup is not itself a skewed join, even without a broadcast.
    """
    keys = [*busy.drop("parts").columns, "lane"]
    salt_hash = F.xxhash64(spread_by)
    replicated_keys = busy.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(_LOOKUP_REPLICAS - 1)))
    )
    bucketed_rows = rows.withColumn(
        "lane", F.pmod(salt_hash, _LOOKUP_REPLICAS).cast("int")
    )
    # A separate stage gives AQE the size of the skewed-key table before it plans the join.
    joined = join_null_safe(
        bucketed_rows, replicated_keys.hint("rebalance"), keys, "left"
    )
    return joined.withColumn("salt", F.pmod(salt_hash, "parts")).drop("lane", "parts")


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    rows_per_bucket: int,
    count_source: DataFrame | None = None,
) -> DataFrame:
    """Inner-join to ``lookup``, salting skewed keys into buckets of about ``rows_per_bucket`` rows.

    If given, ``count_source`` is used instead of ``rows`` to detect skew. It should be cheaper to
    compute and have at least as many rows per key.
    """
    # Materialize so that Spark knows the table is small and avoids a shuffle for the key lookups.
    skewed_keys = materialize(
        find_skewed_keys(
            rows if count_source is None else count_source, keys, rows_per_bucket
        )
    )
    return join_in_parts(rows, lookup, skewed_keys, spread_by, "inner")


def join_in_parts(
    rows: DataFrame, lookup: DataFrame, busy: DataFrame, spread_by: str, how: str
) -> DataFrame:
    """Run an inner, left or semi join on the keys of ``busy``, salted into ``parts`` buckets."""
    keys = busy.drop("parts").columns
    salts = F.explode_outer(F.sequence(F.lit(0), F.col("parts") - 1))
    salted_lookup = (
        join_null_safe(lookup, busy, keys, "left")
        .withColumn("salt", salts)
        .drop("parts")
    )
    salted_rows = with_salt(rows, busy, spread_by)
    return join_null_safe(salted_rows, salted_lookup, [*keys, "salt"], how).drop("salt")


def get_top_n_per_group(
    frame: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return each group's first ``limit`` rows by ``order_by``, numbered from 1 in ``rank_col``.

    To avoid shuffling a whole group to one task, the limit is first applied per map task, or per
    salt bucket if the limit is large.
    """

    def rank_and_limit(rows: DataFrame, *salt: Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*keys, *salt).orderBy(*order_by)
        )
        return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)

    if limit > int(frame.sparkSession.conf.get(_MAP_SIDE_RANK_LIMIT)):
        frame = rank_and_limit(
            frame, F.pmod(F.xxhash64(*frame.columns), _RANK_SALT_BUCKETS)
        )
    return rank_and_limit(frame)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` within the context. Lost partitions are recomputed from their lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def kept_on_disk(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` to disk within the context. Unlike a table, it keeps its partitioning."""
    frame.persist(StorageLevel.DISK_ONLY)
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def measured(frame: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``frame`` so that joins in the context are planned with its actual size."""
    with cached(frame):
        frame.count()
        yield frame
