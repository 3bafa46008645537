"""Multikey quicksort and longest common prefix (LCP) lengths for a bucket of byte strings.

See Bentley and Sedgewick, "Fast algorithms for sorting and searching strings" (1997).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tillsight.llm.blocks import sizes_to_offsets, concat_ranges, utf8_bytes


def pad_strings(strings: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte strings as zero-padded matrix rows, along with their lengths."""
    data, offsets = utf8_bytes(strings)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(strings), width), np.uint8)
    matrix[np.arange(width) < lengths[:, None]] = data
    return matrix, lengths


def unpad_strings(matrix: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Return the first ``lengths`` bytes of each row as byte strings."""
    data = matrix[np.arange(matrix.shape[1]) < lengths[:, None]]
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(lengths).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix.

    Each step partitions every unsorted segment into rows less than, equal to and greater than a
    pivot, comparing the eight bytes at the segment's depth. Only the equal partition advances to
    the next eight bytes.
    """
    words = np.pad(strings, ((0, 0), (0, -strings.shape[1] % 8))).view(">u8")
    order = np.arange(len(words))
    rng = np.random.default_rng(0)
    start, size, depth = np.array([[0], [len(words)], [0]])
    while (is_unsorted := (size > 1) & (depth < words.shape[1])).any():
        start = start[is_unsorted]
        size = size[is_unsorted]
        depth = depth[is_unsorted]
        positions = concat_ranges(start, size)
        segment_ids = np.repeat(np.arange(len(size)), size)
        rows = order[positions]
        value = words[rows, depth[segment_ids]]
        pivot = words[order[start + rng.integers(size)], depth][segment_ids]
        partition_ids = 3 * segment_ids + (value >= pivot) + (value > pivot)
        order[positions] = rows[np.argsort(partition_ids, kind="stable")]
        sizes = np.bincount(partition_ids, minlength=3 * len(size)).reshape(-1, 3)
        start = (start[:, None] + sizes.cumsum(1) - sizes).ravel()
        size = sizes.ravel()
        depth = (depth[:, None] + [0, 1, 0]).ravel()
    return order


class SortedStrings:
    """The sort ranks of a byte matrix's rows, and the LCP lengths of adjacent sorted rows."""

    def __init__(self, strings: np.ndarray):
        order = multikey_quicksort(strings)
        sorted_strings = strings[order]
        mismatches = sorted_strings[1:] != sorted_strings[:-1]
        self._common = np.where(
            mismatches.any(1), mismatches.argmax(1), strings.shape[1]
        )
        self._rank = np.argsort(order)
        self._width = strings.shape[1]

    def groups(self, prefix_length: int, rows: np.ndarray) -> np.ndarray:
        """Return a group id per row, shared by rows with the same first ``prefix_length`` bytes."""
        return sizes_to_offsets(self._common < prefix_length)[self._rank[rows]]

    def shared_with_an_end(self) -> np.ndarray:
        """Return each row's LCP length with the first or last sorted row, whichever is greater."""
        full_width = [self._width]
        lcp_first = np.minimum.accumulate(np.concatenate((full_width, self._common)))
        lcp_last = np.minimum.accumulate(
            np.concatenate((full_width, self._common[::-1]))
        )[::-1]
        return np.maximum(lcp_first, lcp_last)[self._rank]
