"""Exact substring deduplication with a distributed sparse suffix array.

A window is a substring of ``length`` bytes. Its anchor (minimizer) is the position where the next
``lead`` bytes have the lowest hash, so equal windows have their anchors at the same offset. Only
suffixes that start at an anchor, about one in 75, are sorted. Each stores the bytes its windows
cover after (``ahead``) and before (``behind``) the anchor.

1. Identical texts are deduplicated, and suffixes with a unique lead hash are dropped.
2. The rest are range-partitioned into buckets by their leading bytes, using sampled bounds. Ties
   are split too, so even a very frequent passage cannot cause partition skew.
3. Each task sorts its bucket by multikey quicksort, forward and backward. Two windows are equal if
   the common prefixes in both directions cover them.
4. A window can have a duplicate in another bucket only if it matches its own bucket's first or
   last suffix. These boundary windows are repartitioned by the bytes before the anchor, and any
   still on a boundary are then grouped by their bytes.

Hashes are only used to select and filter suffixes; window equality is checked on the actual bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.blocks import (
    SpanHasher,
    block_udf,
    is_run_start,
    make_list_array,
    runs,
    text_blocks,
    utf8_bytes,
)
from tillsight.llm.frames import Store, settle, unique_column_name, working_tables
from tillsight.llm.hot_keys import skew_join
from tillsight.llm.suffix_sort import SortedStrings, pad_strings, unpad_strings
from tillsight.relational import union_all

# Each row identifies a text by its digest and holds either a candidate suffix or a duplicate span.
_FINDINGS_SCHEMA = (
    "digest binary, anchor long, ahead binary, behind binary, start long, end long"
)
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_SUFFIXES_PER_BATCH = 2**14


@dataclass(frozen=True)
class RepeatSettings:
    """Minimum duplicate size in bytes (``length``) and target task size (``bucket_suffixes``)."""

    length: int = 200
    bucket_suffixes: int = 60_000

    def __post_init__(self):
        if self.length < 1 or self.bucket_suffixes < 1:
            raise ValueError("length and bucket_suffixes must be positive")

    @property
    def lead(self) -> int:
        """The number of bytes, starting at an anchor, that all of its windows share."""
        return max(self.length // 4, 1)


def remove_repeats(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Add ``removed`` (duplicate UTF-8 byte spans) and ``kept`` (the remaining bytes) to ``docs``.

    A byte is removed if it is in a ``length``-byte substring that also occurs at another position
    in any text, including overlapping positions. All occurrences are removed. Spans are maximal,
    ascending and end-exclusive. They may split a multi-byte character, so ``kept`` is binary.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Each row is a
    separate document regardless of its id, so duplicate rows have their text removed. Existing
    ``removed`` and ``kept`` columns are overwritten; all others are preserved. Empty input returns
    an empty DataFrame.
    """
    texts = docs.select("doc_id", _text_digest().alias("digest"), "text")
    with working_tables(docs.sparkSession) as store:
        eligible_df = texts.filter(F.octet_length("text") >= settings.length)
        hashed_df = store(_compute_lead_hashes(eligible_df, settings))
        distinct_df = store(
            hashed_df.groupBy("digest", "n_bytes").agg(
                F.min("doc_id").alias("doc_id"),
                F.count("*").alias("copies"),
                F.first("leads").alias("leads"),
            )
        )
        findings = store(
            _extract_suffixes(
                eligible_df, store(_find_shared_leads(distinct_df, store)), settings
            )
        )
        forward_df = store(_compare_in_buckets(findings, settings, backward=False))
        backward_df = store(_compare_in_buckets(forward_df, settings, backward=True))
        full_text_spans = distinct_df.filter(F.col("copies") > 1).select(
            "digest", F.lit(0).alias("start"), F.col("n_bytes").alias("end")
        )
        spans = _merge_spans(
            [
                full_text_spans,
                findings,
                forward_df,
                backward_df,
                _find_duplicate_windows(backward_df),
            ]
        )
        doc_keys = hashed_df.select("doc_id", "digest").distinct()
        doc_spans = settle(skew_join(doc_keys, spans, ["digest"], "doc_id"))

    temp_col = unique_column_name(docs, "repeats")
    repeats = F.col(temp_col)
    join_cond = F.col("doc_id").eqNullSafe(repeats["doc_id"]) & (
        _text_digest() == repeats["digest"]
    )
    joined_df = docs.join(
        doc_spans.select(F.struct("*").alias(temp_col)), join_cond, "left"
    )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    deduped = block_udf(_cut_spans, "binary")(
        F.when(repeats.isNotNull(), text_bytes), repeats["spans"]
    )
    spans = F.coalesce(repeats["spans"], F.array().cast(_SPANS_TYPE))
    return joined_df.withColumns(
        {"removed": spans, "kept": F.coalesce(deduped, text_bytes)}
    ).drop(temp_col)


def _text_digest() -> Column:
    return F.unhex(F.substring(F.sha2("text", 256), 1, 32))


class _Anchors:
    """The anchors in a block, each with its text index, lead hash and the span of its windows."""

    def __init__(self, texts: pa.Array, settings: RepeatSettings):
        self.data, self.offsets = utf8_bytes(texts)
        self.hasher = SpanHasher(self.data)
        hashes = self.hasher.sliding(settings.lead)
        min_keys = hashes & np.uint64(0xFFFFFFFF << 32) | np.arange(
            len(hashes), dtype=np.uint64
        )
        covered = 1
        n_positions = settings.length - settings.lead + 1
        while step := min(covered, n_positions - covered):
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            covered = covered + step
        minimizers = min_keys.astype(np.int32)
        for end in self.offsets[1:-1].tolist():
            minimizers[max(end - settings.length + 1, 0) : end] = -1
        run_starts = np.flatnonzero(is_run_start(minimizers))
        is_within_text = minimizers[run_starts] >= 0
        self.start = run_starts[is_within_text]
        self.end = (
            np.append(run_starts, len(minimizers))[1:][is_within_text]
            + settings.length
            - 1
        )
        self.position = minimizers[self.start].astype(np.int64)
        self.text = np.searchsorted(self.offsets, self.position, "right") - 1
        self.lead = hashes[self.position].view(np.int64)

    def echoes(self) -> np.ndarray:
        """Flag anchors in periodic text, whose surrounding bytes equal the previous anchor's."""
        context_hashes = self.hasher.spans(self.start, self.end)
        is_periodic = (
            ~is_run_start(context_hashes)
            & ~is_run_start(self.text)
            & ~is_run_start(self.end - self.start)
        )
        for run_start, run_end in zip(*runs(is_periodic, np.array([0]))):
            start = self.start[run_start - 1]
            end = self.end[run_end - 1]
            period = self.start[run_start] - start
            original = self.data[start : end - period]
            shifted = self.data[start + period : end]
            is_periodic[run_start:run_end] = np.array_equal(original, shifted)
        return is_periodic


def _compute_lead_hashes(texts: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Replace each text with its lead hashes, keeping at most two per run of equal hashes."""

    def hash_leads(block: pa.Array) -> pa.Array:
        anchors = _Anchors(block, settings)
        keep_mask = is_run_start(anchors.lead) | is_run_start(anchors.text)
        keep_mask |= np.roll(keep_mask, 1)
        return make_list_array(
            anchors.lead[keep_mask], anchors.text[keep_mask], len(block)
        )

    leads = block_udf(hash_leads, "array<long>")("text").alias("leads")
    return texts.select(
        "doc_id", "digest", F.octet_length("text").alias("n_bytes"), leads
    )


def _find_shared_leads(distinct_df: DataFrame, store: Store) -> DataFrame:
    """List each text's leads that occur more than once in ``distinct_df``; omit texts with none."""
    leads = distinct_df.select("doc_id", "digest", F.explode("leads").alias("lead"))
    shared_leads = store(
        leads.groupBy("lead").count().filter(F.col("count") > 1).select("lead")
    )
    matched_leads = skew_join(leads, shared_leads, ["lead"], "digest", "left_semi")
    return matched_leads.groupBy("doc_id", "digest").agg(
        F.collect_list("lead").alias("leads")
    )


def _make_findings_batch(
    digest: pa.Array, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Build a record batch matching ``_FINDINGS_SCHEMA``, filling omitted columns with nulls."""
    types = dict(
        anchor="int64", ahead="binary", behind="binary", start="int64", end="int64"
    )
    null_columns = {name: pa.nulls(len(digest), dtype) for name, dtype in types.items()}
    return pa.record_batch({"digest": digest, **null_columns, **columns})


def _extract_suffixes(
    texts: DataFrame, shared_leads: DataFrame, settings: RepeatSettings
) -> DataFrame:
    """Extract suffixes with a shared lead. Periodic runs yield one suffix and a duplicate span."""
    length = settings.length

    def process_block(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        anchors = _Anchors(block["text"], settings)
        digests = block["digest"].take(anchors.text)
        text_offsets = anchors.offsets[anchors.text]
        is_periodic = anchors.echoes()
        run_starts, run_ends = runs(is_periodic, np.array([0]))
        start = (anchors.start - text_offsets)[run_starts - 1]
        end = (anchors.end - text_offsets)[run_ends - 1]
        yield _make_findings_batch(digests.take(run_starts), start=start, end=end)

        windows = sliding_window_view(np.pad(anchors.data, length), length)
        candidates = np.flatnonzero(
            np.isin(anchors.lead, block["leads"].flatten().to_numpy()) & ~is_periodic
        )
        for chunk in np.array_split(
            candidates, len(candidates) // _SUFFIXES_PER_BATCH + 1
        ):
            positions = anchors.position[chunk]
            yield _make_findings_batch(
                digests.take(chunk),
                anchor=positions - text_offsets[chunk],
                ahead=unpad_strings(
                    windows[positions + length], anchors.end[chunk] - positions
                ),
                behind=unpad_strings(
                    windows[positions, ::-1], positions - anchors.start[chunk]
                ),
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                yield from process_block(batch[block])

    shared_leads = shared_leads.toDF("wanted_id", "wanted_digest", "leads")
    join_cond = F.equal_null("doc_id", "wanted_id") & (
        F.col("digest") == F.col("wanted_digest")
    )
    matched_df = texts.join(shared_leads, join_cond).select("digest", "text", "leads")
    return matched_df.mapInArrow(process_partition, _FINDINGS_SCHEMA)


def _compare_in_buckets(
    findings: DataFrame, settings: RepeatSettings, backward: bool
) -> DataFrame:
    """Range-partition the suffixes and find each bucket's duplicate spans and boundary suffixes."""

    def sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if bucket_batches := list(batches):
            yield from _compare_bucket(
                pa.concat_batches(bucket_batches), settings, backward
            )

    suffixes = findings.filter(F.col("anchor").isNotNull()).drop("start", "end")
    n_buckets = max(math.ceil(suffixes.count() / settings.bucket_suffixes), 1)
    range_keys = (
        [F.substring("ahead", 1, settings.lead), "behind"] if backward else ["ahead"]
    )
    buckets = suffixes.repartitionByRange(n_buckets, *range_keys, "digest", "anchor")
    return buckets.mapInArrow(sort_bucket, _FINDINGS_SCHEMA)


def _compare_bucket(
    bucket: pa.RecordBatch, settings: RepeatSettings, backward: bool
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's duplicate spans, then its suffixes trimmed to their boundary windows.

    A window is identified by its suffix and offset, the number of its bytes before the anchor.
    """
    length = settings.length
    lead = settings.lead
    n = len(bucket)
    anchor = bucket["anchor"].to_numpy()
    ahead, n_ahead = pad_strings(bucket["ahead"], length)
    behind, n_behind = pad_strings(bucket["behind"], length - lead)
    by_ahead = SortedStrings(ahead)
    by_behind = SortedStrings(np.hstack((ahead[:, :lead], behind)))
    boundary_lcp = (by_behind if backward else by_ahead).shared_with_an_end()

    min_offset = np.full(n, length)
    max_offset = np.full(n, -1)
    boundary_rows = []
    for offset in range(length - lead + 1):
        rows = np.flatnonzero((offset <= n_behind) & (length - offset <= n_ahead))
        window_keys = by_ahead.groups(length - offset, rows) * n + by_behind.groups(
            lead + offset, rows
        )
        order = np.argsort(window_keys)
        rows = rows[order]
        is_first = is_run_start(window_keys[order])
        dup_rows = rows[~(is_first & np.roll(is_first, -1))]
        min_offset[dup_rows], max_offset[dup_rows] = (
            np.minimum(min_offset[dup_rows], offset),
            offset,
        )
        if backward:
            boundary_rows.append(rows[is_first & (boundary_lcp[rows] >= lead + offset)])

    rows = np.flatnonzero(max_offset >= 0)
    start = (anchor - max_offset)[rows]
    end = (anchor - min_offset + length)[rows]
    yield _make_findings_batch(bucket["digest"].take(rows), start=start, end=end)

    if backward:
        rows = np.concatenate(boundary_rows)
        n_behind = np.repeat(
            np.arange(len(boundary_rows)), [len(group) for group in boundary_rows]
        )
        n_ahead = length - n_behind
    else:
        n_ahead = np.minimum(n_ahead, boundary_lcp)
        rows = np.flatnonzero(n_ahead + n_behind >= length)
        n_ahead, n_behind = n_ahead[rows], n_behind[rows]
    yield _make_findings_batch(
        bucket["digest"].take(rows),
        anchor=anchor[rows],
        ahead=unpad_strings(ahead[rows], n_ahead),
        behind=unpad_strings(behind[rows], n_behind),
    )


def _find_duplicate_windows(findings: DataFrame) -> DataFrame:
    """Return the spans of duplicate boundary windows. A bucket emits each window at most once."""
    windows = findings.filter(F.col("anchor").isNotNull())
    counts_df = windows.withColumn(
        "n", F.count("*").over(Window.partitionBy("ahead", "behind"))
    )
    return counts_df.filter(F.col("n") > 1).select(
        "digest",
        (F.col("anchor") - F.length("behind")).alias("start"),
        (F.col("anchor") + F.length("ahead")).alias("end"),
    )


def _merge_spans(findings: list[DataFrame]) -> DataFrame:
    """Merge adjacent or overlapping spans into a sorted ``spans`` array for each text."""
    spans = union_all(df.select("digest", "start", "end") for df in findings).dropna()
    window_spec = Window.partitionBy("digest").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens", F.when(F.col("start") <= prev_max_end, 0).otherwise(1)
        )
        .withColumn("run", F.sum("opens").over(window_spec))
        .groupBy("digest", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("digest")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def _cut_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def strip_spans(text: bytes, text_spans: list[dict[str, int]]) -> bytes:
        bounds = [
            0,
            *(bound for span in text_spans for bound in span.values()),
            len(text),
        ]
        return b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    pairs = zip(texts.to_pylist(), spans.to_pylist())
    return pa.array(
        [text_spans and strip_spans(text, text_spans) for text, text_spans in pairs],
        pa.binary(),
    )
