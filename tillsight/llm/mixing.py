"""Weighted source mixing by hash-threshold sampling, using only DataFrame operations.

Each source meets its target with full passes over its documents, plus those whose hash is at or
below a threshold. The threshold is found with successively finer histograms of size by source and
hash bucket, each restricted to the bucket where the budget was exhausted. Documents are never
sorted and histograms are aggregated map-side, so a dominant source causes no task skew.

Document hashes are deterministic, so a smaller budget's mix is a subset of a larger budget's.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.frames import settle, unique_column_name
from tillsight.llm.hot_keys import skew_lookup
from tillsight.relational import join_null_safe

# Low bits of the 63-bit hash dropped at each histogram level: 4,096 buckets, then 4,096 sub-buckets
# of one bucket, then the individual hashes in about one 16-millionth of the source.
_IGNORED_BITS = (51, 39, 0)

# Quota tables up to this size are broadcast. Larger ones use a salted join.
MAX_BROADCAST_BYTES = 2**25
_QUOTA_FIELDS = ("source", "source_size", "target", "passes", "threshold")
# Estimated size of a quota row, excluding the source name.
_QUOTA_BYTES = 64


def document_sizes(docs: DataFrame) -> DataFrame:
    """Materialise ``doc_id``, ``source`` and ``size`` (the word count, or 0 for null text)."""
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")
    )
    return settle(
        docs.select("doc_id", "source", word_count.cast("long").alias("size"))
    )


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin by code point, nulls last."""
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    weight = F.lit([float(weight) for weight in cycle])[source_index % len(cycle)]
    return sizes.select("source").distinct().withColumn("weight", weight)


@dataclass(frozen=True)
class Mixture:
    """Quotas per source and budget: ``source_size``, ``target``, ``passes`` and ``threshold``."""

    quotas: DataFrame
    seed: int

    @classmethod
    def plan(
        cls,
        sizes: DataFrame,
        weights: DataFrame,
        budgets: Sequence[float] = (1.0,),
        max_passes: int = 3,
        seed: int = 0,
    ) -> Mixture:
        """Plan a mix for each budget, given as a multiple of the corpus size.

        ``sizes`` has ``doc_id``, ``source`` and ``size`` and is scanned three times, so it should
        be materialised. ``weights`` has ``source`` and ``weight``. Each budget is allocated by
        weight, with every source capped at ``max_passes`` times its size and the excess
        redistributed to the others. Sampled sizes are within half a document of their targets.

        Null is a valid source. Null sizes count as 0, and a source without a positive weight or
        size gets a target of 0. Duplicate rows are all counted. Rows with the same source and id,
        including null ids, share a hash and are sampled together. Other columns are ignored, and
        empty input produces an empty plan.
        """
        size = F.coalesce("size", F.lit(0)).alias("size")
        hashed = sizes.select("source", size, _hash_doc_id(seed).alias("hash"))
        histogram = settle(_histogram(hashed, ["source"], _IGNORED_BITS[0]))
        totals = histogram.groupBy("source").agg(F.sum("size").alias("source_size"))
        quotas = settle(_compute_quotas(totals, weights, budgets, max_passes))

        keys = ["source", "budget", "rest"]
        boundary = _find_boundary_bucket(
            join_null_safe(histogram, quotas.select(keys), ["source"], "inner")
        )
        for coarse_shift, fine_shift in zip(_IGNORED_BITS, _IGNORED_BITS[1:]):
            bucketed = hashed.withColumn("bucket", F.shiftright("hash", coarse_shift))
            boundary_buckets = settle(boundary.drop("size"))
            boundary_docs = join_null_safe(
                bucketed, boundary_buckets, ["source", "bucket"], "inner"
            )
            boundary = _find_boundary_bucket(
                _histogram(boundary_docs, keys, fine_shift)
            )

        overshoots = (2 * F.col("rest") < F.col("size")).cast("long")
        thresholds = boundary.select(
            "source", "budget", (F.col("bucket") - overshoots).alias("threshold")
        )
        plan_df = join_null_safe(
            quotas.drop("rest"), thresholds, ["source", "budget"], "left"
        )
        return cls(settle(plan_df), seed)

    def assign(self, docs: DataFrame, budget: float = 1.0) -> DataFrame:
        """Add each row's number of ``copies`` and its source's ``source_size`` and ``target``.

        Only ``doc_id`` and ``source`` are read. Existing columns with the three new names are
        overwritten. For a budget or source not in the plan, copies is 0 and the other two are null.
        """
        quota_col = unique_column_name(docs, "quota")
        new_cols = {
            field: F.col(quota_col)[field] for field in ("source_size", "target")
        }
        joined_df = self._with_quota(docs, budget, quota_col)
        return joined_df.withColumns(
            {**new_cols, "copies": self._copies(F.col(quota_col))}
        ).drop(quota_col)

    def take(self, docs: DataFrame, budget: float = 1.0) -> DataFrame:
        """Return the sampled mix, with one row per copy and a zero-based ``copy`` index."""
        quota_col = unique_column_name(docs, "quota")
        copies = self._copies(F.col(quota_col))
        sampled_df = self._with_quota(docs, budget, quota_col).filter(copies > 0)
        return sampled_df.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), copies - 1))
        ).drop(quota_col)

    def _with_quota(self, docs: DataFrame, budget: float, quota_col: str) -> DataFrame:
        quotas = self.quotas.filter(F.col("budget") == budget).select(*_QUOTA_FIELDS)
        row_bytes = F.coalesce(F.octet_length("source"), F.lit(0)) + _QUOTA_BYTES
        if (quotas.agg(F.sum(row_bytes)).first()[0] or 0) > MAX_BROADCAST_BYTES:
            return skew_lookup(docs, "source", quotas, F.col("doc_id"), quota_col)
        broadcast_quotas = F.broadcast(quotas.select(F.struct("*").alias(quota_col)))
        return docs.join(
            broadcast_quotas,
            F.col("source").eqNullSafe(F.col(quota_col)["source"]),
            "left",
        )

    def _copies(self, quota: Column) -> Column:
        extra_copy = F.when(_hash_doc_id(self.seed) <= quota["threshold"], 1).otherwise(
            0
        )
        return F.coalesce(quota["passes"], F.lit(0)) + extra_copy


def _hash_doc_id(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1)


def _histogram(rows: DataFrame, keys: list[str], ignored_bits: int) -> DataFrame:
    bucket = F.shiftright("hash", ignored_bits).alias("bucket")
    return rows.groupBy(*keys, bucket).agg(F.sum("size").alias("size"))


def _find_boundary_bucket(histogram: DataFrame) -> DataFrame:
    """Find the bucket where the cumulative size reaches ``rest``, per source and budget.

    The returned ``rest`` is the amount remaining at the start of that bucket.
    """
    cumulative_size = F.sum("size").over(
        Window.partitionBy("source", "budget").orderBy("bucket")
    )
    remaining_df = histogram.withColumn(
        "rest", F.col("rest") - (cumulative_size - F.col("size"))
    )
    return remaining_df.filter((F.col("rest") > 0) & (F.col("rest") <= F.col("size")))


def _compute_quotas(
    totals: DataFrame, weights: DataFrame, budgets: Sequence[float], max_passes: int
) -> DataFrame:
    """Compute the target, number of full passes and remainder for each source and budget."""
    weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    sources = join_null_safe(totals, weights, ["source"], "left").select(
        "source",
        "source_size",
        F.greatest("weight", F.lit(0.0)).alias("weight"),
        F.explode(F.lit(sorted(set(map(float, budgets))))).alias("budget"),
    )
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * max_passes
    # Water-filling: sources saturate in order of cap / weight. Assuming only the preceding sources
    # are saturated gives a lower bound on the level that is exact for one source, so take the max.
    budget_window = Window.partitionBy("budget")
    ordered_window = budget_window.orderBy(
        F.try_divide(cap, weight).asc_nulls_last(), "source"
    )
    saturated_size = F.sum(cap).over(ordered_window) - cap
    remaining_weight = (
        F.sum(weight).over(budget_window) - F.sum(weight).over(ordered_window) + weight
    )
    level = F.try_divide(
        F.sum(size).over(budget_window) * F.col("budget") - saturated_size,
        remaining_weight,
    )
    levels_df = sources.withColumn("level", F.when(weight > 0, level).otherwise(0.0))
    target = F.least(cap.cast("double"), weight * F.max("level").over(budget_window))
    passes = F.coalesce(F.floor(F.try_divide("target", size)), F.lit(0))
    return (
        levels_df.select("source", "budget", "source_size", target.alias("target"))
        .withColumn("passes", passes)
        .withColumn("rest", F.col("target") - F.col("passes") * size)
    )
