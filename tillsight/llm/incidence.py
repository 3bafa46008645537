"""Task-local row construction and panel products for the document-by-shingle incidence matrix."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tillsight.functions.columns import ColumnOrName
from tillsight.llm.blocks import (
    ODD_MULTIPLIER,
    SpanHasher,
    block_udf,
    is_run_start,
    concat_ranges,
    runs,
    make_struct_array,
    utf8_bytes,
)

_SLAB_COLUMNS = 1024
# Approximate number of dense multiplications that cost as much as one sparse scatter-add.
_DENSE_SPEEDUP = 512


def shingle_set(text: ColumnOrName, width: int, fraction: float = 1.0) -> Column:
    """Return a text's distinct ``width``-word shingles as a row of the incidence matrix.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words
    has one shingle, and a text with no words has none. ``key`` and ``check`` form a 128-bit digest
    of the set. ``columns`` holds the 64-bit shingle hashes that fall in the lowest ``fraction`` of
    the hash space.
    """
    max_hash = min(int((fraction - 0.5) * 2**64), 2**63 - 1)

    def shingle_texts(texts: pa.Array) -> pa.Array:
        sets = _shingle_sets(texts, width)
        digests = b"".join(hashlib.sha256(columns).digest()[:16] for columns in sets)
        key, check = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        sampled = [
            columns[: columns.searchsorted(max_hash, "right")] for columns in sets
        ]
        sizes = np.array([len(columns) for columns in sets])
        columns = pa.array(sampled, pa.list_(pa.int64()))
        return make_struct_array(key=key, check=check, size=sizes, columns=columns)

    return block_udf(
        shingle_texts, "key long, check long, size long, columns array<long>"
    )(text)


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    data, offsets = utf8_bytes(pc.ascii_lower(texts))
    starts, ends = runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets)
    bounds = np.searchsorted(starts, offsets)
    # Zero-pad each text so that one with too few words still produces a single shingle.
    words = np.insert(
        SpanHasher(data).spans(starts, ends), np.repeat(bounds[1:], width), 0
    )
    shingles = np.zeros(len(words) - width + 1, np.uint64)
    for offset in range(width):
        shingles *= ODD_MULTIPLIER
        shingles += words[offset : offset + len(shingles)]
    n_words = np.diff(bounds)
    counts = np.maximum(n_words - width + 1, n_words > 0)
    text_starts = bounds[:-1] + width * np.arange(len(texts))
    ordered = (
        np.sort(shingles[i : i + n].view(np.int64)) for i, n in zip(text_starts, counts)
    )
    return [columns[is_run_start(columns)] for columns in ordered]


class Panel:
    """A block of incidence matrix rows, stored in compressed sparse column form."""

    def __init__(self, rows: pa.ListArray):
        entries = rows.flatten().to_numpy()
        order = np.argsort(entries)
        self.height = len(rows)
        self.rows = pc.list_parent_indices(rows).to_numpy()[order]
        self.starts = np.flatnonzero(is_run_start(entries[order]))
        self.counts = np.diff(self.starts, append=len(entries))
        self.columns = entries[order[self.starts]]

    def overlaps(self, other: Panel) -> np.ndarray:
        """Count shared shingles per row pair by multiplying this panel by the other's transpose.

        Shared columns are processed in batches of similar density. Sparse batches use scatter-add,
        and dense batches use dense matrix multiplication.
        """
        _, self_cols, other_cols = np.intersect1d(
            self.columns, other.columns, True, return_indices=True
        )
        n_products = self.counts[self_cols] * other.counts[other_cols]
        order = np.argsort(n_products)
        total = np.zeros((self.height, other.height), np.int64)
        for offset in range(0, len(order), _SLAB_COLUMNS):
            batch = order[offset : offset + _SLAB_COLUMNS]
            if n_products[batch].sum() * _DENSE_SPEEDUP > total.size * len(batch):
                total += (
                    self._dense(self_cols[batch]) @ other._dense(other_cols[batch]).T
                ).astype(np.int64)
            else:
                rows, column_idx = self._entries(self_cols[batch])
                other_rows, entry_idx = other._entries(other_cols[batch][column_idx])
                np.add.at(
                    total.reshape(-1), rows[entry_idx] * other.height + other_rows, 1
                )
        return total

    def _entries(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and the index into ``columns`` of each nonzero entry in those columns."""
        counts = self.counts[columns]
        column_idx = np.repeat(np.arange(len(columns)), counts)
        return self.rows[concat_ranges(self.starts[columns], counts)], column_idx

    def _dense(self, columns: np.ndarray) -> np.ndarray:
        matrix = np.zeros((self.height, len(columns)), np.float32)
        matrix[self._entries(columns)] = 1
        return matrix


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node of a small graph with the smallest node id in its connected component."""
    root = np.arange(n_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    return root
