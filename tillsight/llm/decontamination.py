"""Benchmark decontamination: approximate matching of benchmark passages in documents.

If a passage of m characters occurs with at most k edits, at least m + 1 - q(k + 1) of its q-grams
occur unchanged, on at most k + 1 adjacent diagonals of the alignment matrix. Shared q-grams are
therefore counted in a sliding window over overlapping diagonal bands, and only passages that reach
this threshold are aligned. The filter has no false negatives, regardless of where a passage starts
in its item. See Rasmussen, Stoye and Myers, "Efficient q-gram filters for finding all
epsilon-matches over a given length" (2006).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.blocks import (
    UNICODE_TABLES,
    block_udf,
    code_points,
    slice_by_weight,
    is_run_start,
    make_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    make_struct_array,
)
from tillsight.llm.frames import settle, unique_column_name

_MATCHES = "array<struct<item_id: long, start: long, end: long, edits: int>>"
_HITS_AT_ONCE = 2**20
_BANDS_AT_ONCE = 2**13
_PASSAGES_PER_SECTION = 2**10
_BETWEEN_TEXTS = 1


@dataclass(frozen=True)
class MatchSettings:
    """Settings for matching benchmark items against documents.

    Texts are lowercased and each run of non-alphanumeric characters is collapsed to one space.
    Every window of ``passage_chars`` characters in an item is a passage, so partial quotes are also
    detected; a shorter item is a single passage. Items shorter than ``least_chars`` are too short
    to indicate contamination and never match. The edit budget is ``edit_share`` of the passage
    length, capped so that at least one q-gram stays intact.

    The benchmark is indexed in shards of about ``shard_chars`` characters, with one pass over the
    documents per shard. This limits the broadcast size and does not affect the result.
    """

    passage_chars: int = 100
    least_chars: int = 24
    edit_share: float = 0.1
    q: int = 8
    shard_chars: int = 2_000_000

    def __post_init__(self):
        if not 1 <= self.q <= self.least_chars <= self.passage_chars:
            raise ValueError(
                "q, least_chars and passage_chars must be positive and ascending"
            )

    def edit_budget(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum number of edits allowed for each passage length."""
        return np.minimum(
            np.int64(length * self.edit_share + 1e-9), length // self.q - 1
        )


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    output_col: str = "matches",
) -> DataFrame:
    """Add ``output_col`` to ``docs``, listing the benchmark items found anywhere in each text.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each matched item gets one entry,
    sorted by id, with the code point span from its first matching passage to its last (end
    exclusive) and the minimum edit distance among those passages. Documents are never shuffled.

    Null or empty texts on either side, or an empty benchmark, produce no matches. Benchmark rows
    with the same id, including null, are treated as one item. Documents are processed
    independently, so duplicates and null ids have no effect. An existing ``output_col`` is
    overwritten; all other columns are preserved.
    """
    marked = docs.withColumn(output_col, F.array().cast(_MATCHES))
    temp_col = unique_column_name(marked, "found")
    for shard, shard_matches in enumerate(_search_shards(benchmark, settings)):
        # Materialize between shards so that no task holds two indexes in memory.
        marked = (settle(marked) if shard else marked).withColumn(
            temp_col, shard_matches
        )
        marked = marked.withColumn(
            output_col, _summarise_matches_by_item(F.concat(output_col, temp_col))
        ).drop(temp_col)
    return marked


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``mark_contamination`` finds no match."""
    temp_col = unique_column_name(docs, "matches")
    return (
        mark_contamination(docs, benchmark, settings, temp_col)
        .filter(F.size(temp_col) == 0)
        .drop(temp_col)
    )


def _summarise_matches_by_item(matches: Column) -> Column:
    def summarise_item(item_id: Column) -> Column:
        item_matches = F.filter(
            matches, lambda match: match["item_id"].eqNullSafe(item_id)
        )
        return F.struct(
            item_id.alias("item_id"),
            F.array_min(item_matches["start"]).alias("start"),
            F.array_max(item_matches["end"]).alias("end"),
            F.array_min(item_matches["edits"]).alias("edits"),
        )

    return F.transform(
        F.array_sort(F.array_distinct(matches["item_id"])), summarise_item
    )


def _search_shards(benchmark: DataFrame, settings: MatchSettings) -> Iterator[Column]:
    """Yield one expression per benchmark shard that finds its passages in the ``text`` column."""

    def split_sections(texts: pa.Array) -> pa.Array:
        return _split_into_sections(texts, settings)

    section_expr = F.explode(block_udf(split_sections, "array<string>")("text")).alias(
        "section"
    )
    sections = settle(
        benchmark.select(F.col("item_id").cast("long"), section_expr).distinct()
    )
    n_chars = sections.agg(F.sum(F.length("section"))).first()[0] or 0
    n_shards = math.ceil(n_chars / settings.shard_chars)
    for shard in range(n_shards):
        shard_sections = sections.filter(
            F.pmod(F.xxhash64("item_id", "section"), n_shards) == shard
        )
        yield _search_shard(shard_sections, settings)


def _search_shard(sections: DataFrame, settings: MatchSettings) -> Column:
    broadcast_sections = sections.sparkSession.sparkContext.broadcast(
        sections.toArrow()
    )
    index_cache: list[_PassageIndex] = []

    def find_passages(texts: pa.Array) -> pa.Array:
        if not index_cache:
            index_cache.append(_PassageIndex(broadcast_sections.value, settings))
        return index_cache[0].search(texts)

    # Mark the UDF nondeterministic so a downstream filter on its result does not evaluate it twice.
    return block_udf(find_passages, _MATCHES).asNondeterministic()("text")


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return normalised symbols (0 for a space), text offsets, and each symbol's original index."""
    codes, offsets = code_points(texts)
    symbols = UNICODE_TABLES.small_letters_and_digits.take(codes)
    follows_alnum = np.concatenate(([False], symbols > 0))
    follows_alnum[offsets] = False
    kept_idx = np.flatnonzero((symbols > 0) | follows_alnum[:-1])
    bounds = np.searchsorted(kept_idx, offsets)
    return (
        symbols[kept_idx],
        bounds,
        kept_idx - np.repeat(offsets[:-1], np.diff(bounds)),
    )


def _split_into_sections(items: pa.Array, settings: MatchSettings) -> pa.Array:
    """Split items into bounded-size sections that overlap so every passage fits entirely in one."""
    symbols, bounds, _ = _normalise_texts(items)
    joined = symbols.tobytes().decode("utf-32-le").replace("\0", " ")
    width = settings.passage_chars
    step = _PASSAGES_PER_SECTION
    sections = []
    for start, end in zip(bounds, bounds[1:]):
        item = joined[start:end].rstrip()
        last_start = max(len(item) - width, 0)
        starts = (
            range(0, last_start + 1, step) if len(item) >= settings.least_chars else []
        )
        sections.append([item[offset : offset + step + width - 1] for offset in starts])
    return pa.array(sections, pa.list_(pa.string()))


def _select_best_matches(occurrences: np.ndarray) -> np.ndarray:
    """Keep the occurrence with the smallest (edits, start, end) for each text and passage.

    Each column of ``occurrences`` holds (text, passage, edits, start, end).
    """
    ordered = occurrences[:, np.lexsort(occurrences[::-1])]
    return ordered[:, is_run_start(ordered[0]) | is_run_start(ordered[1])]


class _PassageIndex:
    """Inverted q-gram index over benchmark sections. Hash collisions only add extra candidates.

    Sections are concatenated in ``symbols``; q-grams and passages are identified by their offset.
    """

    def __init__(self, sections: pa.Table, settings: MatchSettings):
        codes, offsets = code_points(sections["section"].combine_chunks())
        self.symbols = UNICODE_TABLES.small_letters_and_digits.take(codes)
        self.items = sections["item_id"].combine_chunks()
        self.section_at = offsets_to_segment_ids(offsets).astype(np.int32)
        self.q = settings.q
        self.longest = settings.passage_chars
        self.lengths = np.minimum(np.diff(offsets), self.longest)
        self.first_passage, self.last_passage = offsets[:-1], offsets[1:] - self.lengths
        self.budgets = settings.edit_budget(self.lengths)
        self.least_hits = self.lengths + 1 - self.q * (self.budgets + 1)
        # A band spans two adjacent strips of diagonals, so every alignment fits within some band.
        self.strip = int(settings.edit_budget(self.longest)) + 1
        self.slot_bits = min(22, (16 * len(codes) + 1).bit_length())

        gram_offsets = concat_ranges(offsets[:-1], np.diff(offsets) - self.q + 1)
        slots = self._slots(self.symbols)[gram_offsets]
        self.gram_place = gram_offsets[np.argsort(slots, kind="stable")]
        sizes = np.bincount(slots, minlength=2**self.slot_bits)
        self.occupied = sizes > 0
        self.slot_start = sizes_to_offsets(sizes).astype(np.int32)

    def _slots(self, symbols: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(len(symbols) - self.q + 1, 0), np.uint32)
        for offset in range(self.q):
            hashes += symbols[offset : offset + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
        return hashes >> (32 - self.slot_bits)

    def search(self, texts: pa.Array) -> pa.Array:
        """Return one match per text and matched section, spanning its passages' best alignments."""
        symbols, bounds, original_positions = _normalise_texts(texts)
        # Pad between texts with more separators than any edit budget, so no match spans two texts.
        padded = np.insert(symbols, np.repeat(bounds, self.strip), _BETWEEN_TEXTS)
        text_starts = bounds + self.strip * np.arange(1, len(bounds) + 1)

        def get_text_index(position: np.ndarray) -> np.ndarray:
            return np.searchsorted(text_starts - self.strip, position, "right") - 1

        summaries, best = [], np.empty((5, 0), np.int64)
        for positions, gram_offsets in self._hits(padded):
            # Texts before this batch are complete, so only their summaries need to be kept.
            current_text = get_text_index(positions[0])
            summaries.append(self._by_section(best[:, best[0] < current_text]))
            best = best[:, best[0] >= current_text]
            for passage, edits, start, end in self._occurrences(
                padded, positions, gram_offsets
            ):
                batch = np.array([get_text_index(start), passage, edits, start, end])
                best = _select_best_matches(
                    np.hstack((best, batch[:, batch[0] >= current_text]))
                )
        text_idx, section, edits, start, end = np.hstack(
            (*summaries, self._by_section(best))
        )

        def get_original_position(position: np.ndarray) -> np.ndarray:
            offset = position - text_starts[text_idx] + bounds[text_idx]
            return original_positions[
                np.clip(offset, bounds[text_idx], bounds[text_idx + 1] - 1)
            ]

        matches = make_struct_array(
            item_id=self.items.take(section),
            start=get_original_position(start),
            end=get_original_position(end - 1) + 1,
            edits=edits.astype(np.int32),
        )
        return make_list_array(matches, text_idx, len(texts))

    def _by_section(self, occurrences: np.ndarray) -> np.ndarray:
        """Aggregate sorted occurrences into (text, section, min edits, min start, max end)."""
        text_idx, passage, edits, start, end = occurrences
        section = self.section_at[passage]
        bounds = np.flatnonzero(is_run_start(text_idx) | is_run_start(section))
        minima = (np.minimum.reduceat(values, bounds) for values in (edits, start))
        return np.array(
            [
                text_idx[bounds],
                section[bounds],
                *minima,
                np.maximum.reduceat(end, bounds),
            ]
        )

    def _hits(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of q-gram hits as ascending text positions and their offsets in the index.

        Batches overlap so that all hits of an occurrence appear together in at least one batch.
        """
        slots = self._slots(symbols)
        positions = np.flatnonzero(self.occupied.take(slots))
        slots = slots[positions]
        slot_starts = self.slot_start.take(slots)
        n_hits = self.slot_start.take(slots + 1) - slot_starts
        for batch in slice_by_weight(n_hits, _HITS_AT_ONCE):
            batch = slice(batch.start, batch.stop + self.longest + self.strip)
            grams = concat_ranges(slot_starts[batch], n_hits[batch])
            yield np.repeat(positions[batch], n_hits[batch]), self.gram_place.take(
                grams
            )

    def _promising_runs(
        self, positions: np.ndarray, gram_offsets: np.ndarray
    ) -> np.ndarray:
        """Find runs of consecutive candidate passages that each meet the hit threshold in one band.

        Return each run's first passage, last passage and the lowest diagonal of its band, where a
        diagonal is the text position minus the index offset.
        """
        shift = len(self.symbols) + self.strip
        hits = (positions + shift - gram_offsets) // self.strip << 32 | gram_offsets
        hits = np.sort(np.concatenate((hits, hits - 2**32)))
        hits = hits[is_run_start(hits)]
        section = self.section_at.take(hits & 0xFFFFFFFF)
        # A passage containing a hit meets the threshold if it also contains the hit at this index.
        required_idx = np.arange(len(hits)) + self.least_hits.take(section) - 1
        span = (
            np.append(hits, hits[-1] + 2**32).take(required_idx, mode="clip")
            - hits
            + self.q
        )
        valid = np.flatnonzero(span <= self.longest)
        band = hits[valid] >> 32
        offset = hits[valid] & 0xFFFFFFFF
        section = section[valid]
        first = np.maximum(
            offset + span[valid] - self.lengths[section], self.first_passage[section]
        )
        last = np.minimum(offset, self.last_passage[section])
        band, first, last = np.array([band, first, last])[:, first <= last]
        is_start = is_run_start(band) | (first > np.roll(last, 1))
        return np.array(
            [
                first[is_start],
                last[np.roll(is_start, -1)],
                band[is_start] * self.strip - shift,
            ]
        )

    def _occurrences(
        self, symbols: np.ndarray, positions: np.ndarray, gram_offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of (passage, edits, start, end) for alignments within the edit budget.

        Adjacent passages share a core substring whose edit distance is a lower bound on theirs.
        Aligning the core can prune a whole group; only the remaining groups are aligned passage by
        passage.
        """
        first, last, diagonal = self._promising_runs(positions, gram_offsets)
        max_group_size = self.longest // 3 + 1
        n_groups = (last - first) // max_group_size + 1
        first, last, diagonal = np.repeat([first, last, diagonal], n_groups, axis=1)
        first += max_group_size * concat_ranges(0, n_groups)
        size = np.minimum(last - first + 1, max_group_size)
        section = self.section_at[first]
        core_lengths = self.lengths[section] - size + 1
        core_edits, _, _ = self._align(
            symbols, first + size - 1, core_lengths, diagonal
        )
        candidates = np.flatnonzero(core_edits <= self.budgets[section])
        for batch in slice_by_weight(size[candidates], _HITS_AT_ONCE):
            groups = candidates[batch]
            passage = concat_ranges(first[groups], size[groups])
            passage_section = self.section_at[passage]
            min_diagonal = np.repeat(diagonal[groups], size[groups])
            aligned = self._align(
                symbols, passage, self.lengths[passage_section], min_diagonal
            )
            yield np.vstack((passage, aligned))[
                :, aligned[0] <= self.budgets[passage_section]
            ]

    def _align(
        self,
        symbols: np.ndarray,
        place: np.ndarray,
        lengths: np.ndarray,
        diagonal: np.ndarray,
    ) -> np.ndarray:
        """Return (edits, start, end) of each pattern's best semi-global alignment in its band."""
        aligned = np.empty((3, len(place)), np.int64)
        for offset in range(0, len(place), _BANDS_AT_ONCE):
            batch = slice(offset, offset + _BANDS_AT_ONCE)
            rows = (
                np.arange(lengths[batch].max() + 2 * self.strip)[:, None] + place[batch]
            )
            windows = symbols.take(rows + diagonal[batch], mode="clip")
            patterns = self.symbols.take(rows, mode="clip")
            aligned[:, batch] = _banded_edit_distance(
                patterns, windows, lengths[batch], 2 * self.strip
            )
        aligned[1:] += place + diagonal
        return aligned


def _banded_edit_distance(
    patterns: np.ndarray, windows: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Align each column of ``patterns`` within its text window and return (edits, start, end).

    Only the first ``lengths`` symbols of each pattern are aligned. Each DP cell stores the edit
    count times the band width, plus the diagonal on which its path started.
    """
    edit_cost = np.min_scalar_type((len(patterns) + 1) * width).type(width)
    cells = np.repeat(
        np.arange(width, dtype=edit_cost.dtype)[:, None], len(lengths), axis=1
    )
    last_row = cells.copy()
    gaps = [2**power for power in range((width - 1).bit_length())]
    for row in range(lengths.max()):
        prev_cells = cells
        cells = cells + edit_cost * (windows[row : row + width] != patterns[row])
        np.minimum(cells[:-1], prev_cells[1:] + edit_cost, out=cells[:-1])
        for gap in gaps:
            np.minimum(cells[gap:], cells[:-gap] + gap * edit_cost, out=cells[gap:])
        completed = np.flatnonzero(lengths == row + 1)
        last_row[:, completed] = cells[:, completed]
    edits, start_diagonal = np.divmod(last_row.min(0).astype(np.int64), width)
    return np.array([edits, start_diagonal, last_row.argmin(0) + lengths])
