"""Build a globally sorted index of captures with an external k-way merge.

Tasks sort their input into runs and partition each run at sampled range bounds. The runs are
materialised, and one task per key range merges them with a loser tree (Knuth, The Art of Computer
Programming, 5.4.1). Range partitioning uses the full sort key, so a URL with many captures is
spread across as many tasks as needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillsight.functions.columns import ColumnOrName
from tillsight.llm.blocks import sizes_to_offsets
from tillsight.llm.frames import sample_range_bounds, settle, working_tables
from tillsight.llm.hot_keys import skew_join

CAPTURES_PER_RANGE = 200_000

_ADDED_COLUMNS = ("url_key", "position", "capture_no", "n_captures")
# Regex groups: host, port, path and query, after an optional scheme and user info.
_URL_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)([^/?#]*)([^?#]*)\??([^#]*)"


def url_key(url: ColumnOrName) -> Column:
    """Build a canonical SURT-style key, so equivalent URLs match and a site's pages sort together.

    ``https://www.Example.com:443/a?y=2&x=1#top`` becomes ``com,example)/a?x=1&y=2``. A null URL is
    treated as an empty string.
    """
    normalised = F.regexp_replace(
        F.lower(F.trim(F.coalesce(url, F.lit("")))), r"[\x00-\x20]", "%20"
    )
    host, port, path, query = (
        F.regexp_extract(normalised, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    return F.concat(
        F.array_join(
            F.reverse(F.split(F.regexp_replace(host, r"^www\d*\.|\.$", ""), r"\.")), ","
        ),
        F.regexp_replace(port, "^:(80|443)?$", ""),
        F.lit(")/"),
        F.regexp_replace(path, "^/|/$", ""),
        F.when(query != "", "?").otherwise(""),
        F.array_join(F.sort_array(F.split(query, "&")), "&"),
    )


def build_capture_index(
    captures: DataFrame, range_captures: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Add a ``url_key`` and a global index position to each row of ``captures``.

    ``position`` is zero-based and ordered by URL key, ``captured_at`` and ``page_id``, nulls first.
    ``capture_no`` runs from 1 to ``n_captures`` within each URL key. Tied rows get adjacent
    positions, ordered by a hash of their other columns. Each task merges about ``range_captures``
    rows. Existing columns with these four output names are overwritten, and all others are
    preserved. Empty input produces empty output.
    """
    captures = captures.drop(*_ADDED_COLUMNS).withColumn("url_key", url_key("url"))
    unsigned_id = F.col("page_id").cast("long").bitwiseXOR(F.lit(-(2**63)))
    sort_key = F.concat_ws(
        " ",
        "url_key",
        F.coalesce(F.col("captured_at").cast("string"), F.lit("")),
        F.coalesce(F.lpad(F.hex(unsigned_id), 16, "0"), F.lit("")),
        F.hex(F.xxhash64(F.to_json(F.struct("*")))),
    )
    with working_tables(captures.sparkSession) as store:
        keyed = store(
            captures.select(sort_key.alias("key"), F.struct("*").alias("capture"))
        )
        range_bounds = sample_range_bounds(
            keyed, "key", math.ceil(keyed.count() / range_captures)
        )
        merged = settle(
            _merge_runs(
                store(_build_sorted_runs(keyed, range_bounds)), len(range_bounds) + 1
            )
        )
    url_stats = merged.groupBy("capture.url_key").agg(
        F.min("position").alias("first"), F.count("*").alias("n_captures")
    )
    repeated_urls = settle(url_stats.filter(F.col("n_captures") > 1))
    indexed = merged.select("*", "capture.url_key")
    return skew_join(indexed, repeated_urls, ["url_key"], "position", "left").select(
        "capture.*",
        "position",
        (F.col("position") - F.coalesce("first", "position") + 1).alias("capture_no"),
        F.coalesce("n_captures", F.lit(1)).alias("n_captures"),
    )


def loser_tree_merge(keys: Sequence, offsets: Sequence[int]) -> Iterator[int]:
    """Merge the sorted runs delimited by ``offsets``, yielding indices in ascending key order.

    Each internal node stores the loser of its comparison, so replacing the winner takes one
    comparison per level. The merge is stable: equal keys from earlier runs come first.
    """
    n_runs = len(offsets) - 1
    cursors = list(offsets[:-1])

    def peek(run: int) -> tuple:
        return (
            (False, keys[cursors[run]], run)
            if cursors[run] < offsets[run + 1]
            else (True, None, run)
        )

    winners = [None] * n_runs + [peek(run) for run in range(n_runs)]
    losers = [None] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1] if n_runs else None
    for _ in range(offsets[-1] - offsets[0]):
        run = winner[2]
        yield cursors[run]
        cursors[run] += 1
        winner, node = peek(run), (n_runs + run) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2


def _build_sorted_runs(keyed: DataFrame, range_bounds: list[str]) -> DataFrame:
    """Sort each batch of captures and emit one ``run`` row for each key ``range`` it contains."""

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = np.array(range_bounds, object)
        for batch in batches:
            sorted_batch = batch.sort_by("key")
            range_ids = np.searchsorted(
                bounds, sorted_batch["key"].to_numpy(zero_copy_only=False)
            )
            unique_range_ids, starts = np.unique(range_ids, return_index=True)
            offsets = np.append(starts, len(sorted_batch)).astype(np.int32)
            runs = pa.ListArray.from_arrays(offsets, sorted_batch.to_struct_array())
            yield pa.record_batch({"range": unique_range_ids, "run": runs})

    schema = StructType().add("range", "long").add("run", ArrayType(keyed.schema))
    return keyed.mapInArrow(sort_runs, schema)


def _merge_runs(runs: DataFrame, n_ranges: int) -> DataFrame:
    """Merge runs to assign each ``capture`` a ``position``. Only range sizes are collected."""
    range_sizes = dict(runs.groupBy("range").agg(F.sum(F.size("run"))).collect())
    range_offsets = sizes_to_offsets(
        np.array([range_sizes.get(range_id, 0) for range_id in range(n_ranges)])
    )

    def merge_runs(group: pa.Table) -> pa.Table:
        range_runs = group["run"].combine_chunks()
        rows = range_runs.flatten()
        offsets = sizes_to_offsets(range_runs.value_lengths().to_numpy()).tolist()
        order = np.fromiter(
            loser_tree_merge(rows.field("key").to_pylist(), offsets), np.int64
        )
        positions = range_offsets[group["range"][0].as_py()] + np.arange(len(order))
        return pa.table(
            {"capture": rows.field("capture").take(order), "position": positions}
        )

    capture_field = runs.schema["run"].dataType.elementType["capture"]
    schema = StructType([capture_field]).add("position", "long")
    return runs.groupBy("range").applyInArrow(merge_runs, schema)
