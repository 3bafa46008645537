"""Document fingerprints based on polynomial prefix hashes.

The prefix array of a text holds the cumulative sums of (code point + 1) * base ** position, modulo
a prime. Hashing any span then takes one subtraction and one multiplication, which gives a fast span
equality check. Binary search with this check finds the longest common extension of two positions.
See Karp and Rabin, "Efficient randomized pattern-matching algorithms" (1987).

Two 32-bit primes are used, so spans of equal length collide with a probability of about 1 in
2 ** 64. The bases are fixed to keep stored fingerprints comparable, so the hashes do not resist
adversarial collisions.

A prefix array is sixteen times the size of its text, so it is rebuilt inside the task that needs it
and never stored or shuffled. Positions are zero-based code point offsets, and null is treated as an
empty text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.columns import ColumnOrName
from tillsight.llm.blocks import block_udf, code_points, make_struct_array
from tillsight.llm.frames import unique_column_name, with_struct_fields
from tillsight.llm.hot_keys import skew_lookup

PRIMES = (4_294_967_291, 4_294_967_279)
BASES = (2_654_435_761, 2_246_822_519)


def fingerprint(text: ColumnOrName) -> Column:
    """Return a 24-digit hex fingerprint encoding the full text's length and its two hashes."""
    return block_udf(_fingerprint_texts, "string")(text)


def compare(text: ColumnOrName, *others: ColumnOrName) -> Column:
    """Compare a text with others, returning its ``fingerprint`` and an ``others`` result array.

    Each element holds the other text's ``fingerprint``, the lengths of the ``common_prefix`` and
    the non-overlapping ``common_suffix``, and ``likeness``, their sum as a fraction of the longer
    text. ``likeness`` is 1 only for equal texts, including two empty ones. The metric suits
    revisions, which tend to keep their start and end. Rows are processed independently, so
    duplicates and other columns have no effect.
    """
    fields = "fingerprint: string, common_prefix: long, common_suffix: long, likeness: double"
    schema = f"fingerprint string, others array<struct<{fields}>>"
    return block_udf(_compare_texts, schema)(text, *others)


def answer_span_queries(queries: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each query's ``common_extension`` and an ``equal`` flag for whether its spans match.

    A query has ``left_id``, ``left_start``, ``right_id``, ``right_start`` and ``length``. Its
    common extension is the length of the two documents' common prefix from those offsets. An
    out-of-range start gives 0, an unknown id is treated as an empty text, and a null start or
    length propagates as null. ``docs`` is deduplicated by id, keeping the minimum text. Duplicate
    queries are retained. Existing columns with the two output names are overwritten; all others
    are preserved.
    """
    texts = (
        docs.dropna(subset="doc_id").groupBy("doc_id").agg(F.min("text").alias("text"))
    )
    doc_cols = {
        side: unique_column_name(queries, f"{side}_doc") for side in ("left", "right")
    }
    salt = F.xxhash64("left_id", "left_start", "right_id", "right_start", "length")
    for side, name in doc_cols.items():
        queries = skew_lookup(queries, f"{side}_id", texts, salt, name)
    starts = [F.col(f"{side}_start").cast("long") for side in doc_cols]
    extend_udf = block_udf(_extend_spans, "common_extension long")
    result = with_struct_fields(
        queries, extend_udf(*(f"{name}.text" for name in doc_cols.values()), *starts)
    )
    is_equal = F.col("common_extension") >= F.col("length")
    return result.withColumn("equal", is_equal).drop(*doc_cols.values())


def _fast_mod(values: np.ndarray, prime: int) -> np.ndarray:
    """Compute ``values % prime``. NumPy's division by a constant is much faster than its modulo."""
    return values - values // np.uint64(prime) * np.uint64(prime)


def _modular_powers(base: int, prime: int, count: int) -> np.ndarray:
    powers, n_computed = np.ones(count, np.uint64), 1
    while step := min(n_computed, count - n_computed):
        factor = np.uint64(pow(base, n_computed, prime))
        powers[n_computed : n_computed + step] = _fast_mod(
            powers[:step] * factor, prime
        )
        n_computed += step
    return powers


class PrefixHashes:
    """Prefix hash arrays over concatenated texts. Methods are vectorised over positions."""

    def __init__(self, texts: pa.Array):
        codes, offsets = code_points(texts)
        self.starts, self.ends = offsets[:-1], offsets[1:]
        self._lanes = []
        for base, prime in zip(BASES, PRIMES):
            powers = _modular_powers(base, prime, len(codes) + 1)
            sums = np.zeros(len(codes) + 1, np.uint64)
            np.cumsum(_fast_mod((codes + 1) * powers[:-1], prime), out=sums[1:])
            self._lanes.append(
                (prime, sums, powers[::-1], np.uint64(pow(base, -len(codes), prime)))
            )

    def span_hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each span's two hashes, normalised to position 0 and packed into one uint64."""
        hashes = np.zeros(len(starts), np.uint64)
        for prime, sums, reversed_powers, inverse_power in self._lanes:
            span_sums = _fast_mod(sums[starts + lengths] - sums[starts], prime)
            hashes = hashes << 32 | _fast_mod(
                _fast_mod(span_sums * reversed_powers[starts], prime) * inverse_power,
                prime,
            )
        return hashes

    def equal(
        self, left: np.ndarray, right: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Check by hash whether the spans starting at ``left`` and ``right`` are equal."""
        return self.span_hashes(left, lengths) == self.span_hashes(right, lengths)

    def common_extension(
        self,
        left: np.ndarray,
        right: np.ndarray,
        limit: np.ndarray,
        backward: bool = False,
    ) -> np.ndarray:
        """Return the length of the longest common extension of two positions, up to ``limit``.

        If ``backward`` is set, compare the code points before the positions instead.
        """
        low, high = np.zeros_like(limit), limit
        while (low < high).any():
            middle = (low + high + 1) // 2
            is_equal = self.equal(
                left - backward * middle, right - backward * middle, middle
            )
            low = np.where(is_equal, middle, low)
            high = np.where(is_equal, high, middle - 1)
        return low

    def fingerprints(self) -> pa.Array:
        """Return the fingerprint of each text."""
        lengths = self.ends - self.starts
        pairs = zip(lengths.tolist(), self.span_hashes(self.starts, lengths).tolist())
        return pa.array([f"{length:08x}{value:016x}" for length, value in pairs])


def _hash_distinct_texts(
    columns: tuple[pa.Array, ...],
) -> tuple[PrefixHashes, np.ndarray]:
    """Return prefix hashes of the columns' distinct texts, and each value's dictionary index."""
    encoded = pc.dictionary_encode(pa.concat_arrays(columns).fill_null(""))
    return PrefixHashes(encoded.dictionary), encoded.indices.to_numpy().reshape(
        len(columns), -1
    )


def _fingerprint_texts(texts: pa.Array) -> pa.Array:
    return PrefixHashes(texts).fingerprints()


def _compare_texts(*columns: pa.Array) -> pa.Array:
    hashes, indices = _hash_distinct_texts(columns)
    fingerprints = hashes.fingerprints()
    lengths = hashes.ends - hashes.starts
    left = np.repeat(indices[0], len(columns) - 1)
    right = indices[1:].T.ravel()
    shorter, longer = np.sort([lengths[left], lengths[right]], axis=0)
    prefix = hashes.common_extension(hashes.starts[left], hashes.starts[right], shorter)
    suffix = hashes.common_extension(
        hashes.ends[left], hashes.ends[right], shorter - prefix, True
    )
    comparisons = make_struct_array(
        fingerprint=fingerprints.take(right),
        common_prefix=prefix,
        common_suffix=suffix,
        likeness=np.where(longer > 0, (prefix + suffix) / np.maximum(longer, 1), 1.0),
    )
    offsets = np.arange(indices.shape[1] + 1, dtype=np.int32) * (len(columns) - 1)
    others = pa.ListArray.from_arrays(offsets, comparisons)
    return make_struct_array(fingerprint=fingerprints.take(indices[0]), others=others)


def _extend_spans(left: pa.Array, right: pa.Array, *starts: pa.Array) -> pa.Array:
    hashes, indices = _hash_distinct_texts((left, right))
    lengths = (hashes.ends - hashes.starts)[indices]
    raw_starts = np.array([side.fill_null(-1).to_numpy() for side in starts])
    clamped_starts = np.where(raw_starts < 0, lengths, np.minimum(raw_starts, lengths))
    extensions = hashes.common_extension(
        *(hashes.starts[indices] + clamped_starts), (lengths - clamped_starts).min(0)
    )
    has_null_start = pc.or_(*(side.is_null() for side in starts))
    return make_struct_array(
        common_extension=pc.if_else(has_null_start, None, extensions)
    )
