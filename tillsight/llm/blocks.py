"""Texts inside a task: blocks of whole texts as flat arrays, with offsets that part them.

A task's working memory follows the block size or the longest single text, never the partition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 2**18

SPACE, LETTER, CAPITAL, DIGIT, PUNCTUATION, SYMBOL = range(6)

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# From about a thousand symbols on, some regular strings collide under any polynomial modulo 2**64.
_MAX_POLYNOMIAL_LENGTH = 512


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most ``limit``, or hold one heavier element."""
    totals, start = sizes_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1, int(np.searchsorted(totals, totals[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Slices of whole texts of about ``block_bytes`` together."""
    return slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + 16, block_bytes
    )


def release_memory() -> None:
    """Give Arrow's freed buffers back to the system. An idle worker would keep them for good."""
    pa.default_memory_pool().release_unused()


def block_udf(
    function: Callable[..., pa.Array], schema: str, block_bytes: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """An Arrow UDF that gives ``function`` a block of rows at a time. The text comes first."""

    def by_block(*columns: pa.Array) -> pa.Array:
        blocks = text_blocks(columns[0], block_bytes)
        result = pa.concat_arrays(
            [function(*(c[block] for c in columns)) for block in blocks]
        )
        release_memory()
        return result

    by_block.__name__ = function.__name__.lstrip("_")
    return F.arrow_udf(by_block, schema)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these sizes start, and where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The concatenation of ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the piece that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and the texts' offsets in them. Null is empty."""
    raw = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = raw.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(raw) + 1, raw.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts, and the texts' offsets in them. Null is empty."""
    strings = decode_texts(texts)
    codes = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    return codes, sizes_to_offsets(
        np.fromiter(map(len, strings), np.int64, len(strings))
    )


def decode_texts(texts: pa.Array) -> list[str]:
    """The texts as strings. Null is empty, and bytes that are no UTF-8 become U+FFFD."""
    raw = texts.cast(pa.large_binary()).fill_null(b"")
    return [
        text.decode(errors="replace") for text in raw.to_numpy(zero_copy_only=False)
    ]


def runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the longest stretches of True that stay within one text."""
    cut = np.ones(len(mask) + 1, bool)
    cut[1:-1] = mask[1:] != mask[:-1]
    cut[offsets] = True
    edges = np.flatnonzero(cut)
    wanted = np.flatnonzero(mask[edges[:-1]])
    return edges[wanted], edges[wanted + 1]


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Which elements differ from the one before them."""
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    return first


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """An Arrow struct column from its fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def make_list_array(
    values: np.ndarray | pa.Array, owner: np.ndarray, count: int
) -> pa.ListArray:
    """``count`` lists, from values that are sorted by the number of their list."""
    offsets = np.searchsorted(owner, np.arange(count + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values in which every bit depends on all others (SplitMix64)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class SpanHasher:
    """Fast 64-bit hashes of an array's spans, which depend only on a span's content."""

    def __init__(self, symbols: np.ndarray):
        self._symbols = symbols
        powers = np.cumprod(np.broadcast_to(ODD_MULTIPLIER, len(symbols) + 1))
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum((symbols + np.uint64(1)) * powers[:-1], out=self._sums[1:])
        self._unshift = powers[::-1] * np.uint64(pow(int(powers[-1]), -1, 2**64))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hashes of the given spans."""
        hashes = mix64((self._sums[ends] - self._sums[starts]) * self._unshift[starts])
        for span in np.flatnonzero(ends - starts > _MAX_POLYNOMIAL_LENGTH):
            digest = hashlib.blake2b(
                self._symbols[starts[span] : ends[span]], digest_size=8
            )
            hashes[span] = int.from_bytes(digest.digest())
        return hashes

    def sliding(self, width: int) -> np.ndarray:
        """The hashes of all spans of one width. Their high bits are the well-mixed ones."""
        return (self._sums[width:] - self._sums[:-width]) * self._unshift[:-width]


class UnicodeTables:
    """Lookup tables over all code points. A task builds those it uses; they are never shipped."""

    def __reduce__(self):
        return type(self), ()

    @cached_property
    def kinds(self) -> np.ndarray:
        """SPACE, LETTER, CAPITAL, DIGIT, PUNCTUATION (that of plain prose) or SYMBOL."""
        characters = np.arange(0x40000, dtype=np.uint32).view("U1")
        letters = np.flatnonzero(np.strings.isalpha(characters))
        kinds = np.full(0x110000, SYMBOL, np.uint8)
        kinds[letters] = np.where(
            np.strings.isupper(characters[letters]), CAPITAL, LETTER
        )
        kinds[np.flatnonzero(np.strings.isdecimal(characters))] = DIGIT
        kinds[np.flatnonzero(np.strings.isspace(characters))] = SPACE
        kinds[[ord(mark) for mark in ".,;:?'\"()-’“”«»。、，"]] = PUNCTUATION
        return kinds

    @cached_property
    def small_letters(self) -> np.ndarray:
        """A letter's lower case; 0 for anything else."""
        table = np.where(self.kinds == LETTER, np.arange(0x110000, dtype=np.uint32), 0)
        capitals = np.flatnonzero(self.kinds == CAPITAL)
        table[capitals] = [ord(chr(code).lower()[0]) for code in capitals]
        return table

    @cached_property
    def small_letters_and_digits(self) -> np.ndarray:
        """A letter's lower case, or the digit itself; 0 for anything else."""
        table = self.small_letters.copy()
        digits = np.flatnonzero(self.kinds == DIGIT)
        table[digits] = digits
        return table


UNICODE_TABLES = UnicodeTables()
