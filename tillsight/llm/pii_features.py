"""Candidate span generation and span-level feature extraction for PII detection.

A token is an alphanumeric run or any other single visible character. Every supported entity format
contains a trigger: a digit, an at sign, the word "dot", a very long word, or the word after a
secret cue such as ``token = ...`` or ``Bearer ...``. Spans without a trigger are not candidates, so
decoding only around triggers yields the most likely labelling of the whole text.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa

from tillsight.llm.blocks import (
    UNICODE_TABLES,
    CAPITAL,
    DIGIT,
    ODD_MULTIPLIER,
    SPACE,
    SpanHasher,
    code_points,
    is_run_start,
    sizes_to_offsets,
    runs,
    mix64,
)
from tillsight.llm.pii_patterns import LUHN_DOUBLED
from tillsight.llm.span_crf import FEATURE_BITS

MAX_ENTITY_TOKENS = 16

_LONG_WORD_LETTERS = 20
_SHORT_SECRET_CHARS = 12
_SECRET_NAMES = ("token", "key", "secret", "password")
_SECRET_SCHEME = "bearer"
# Matches every line in which ``Candidates`` finds a trigger.
TRIGGER_PATTERN = (
    r"(?i)[\p{Nd}@]"
    rf"|(^|[^a-z])(dot|{_SECRET_SCHEME})([^a-z]|$)"
    rf"|({'|'.join(_SECRET_NAMES)})\PL*[=:]"
    rf"|[a-z\x{{80}}-\x{{10FFFF}}]{{{_LONG_WORD_LETTERS}}}"
)

_LENGTH_BIN_EDGES = (2, 3, 4, 5, 7, 9, 12, 16, 20, 32)
# Shape ids for non-symbol tokens, numbered above the Unicode code point range.
_WORD, _NUMBER, _MIXED, _AT, _DOT, _LONG_WORD = range(0x110000, 0x110006)


class Candidates:
    """All spans in a batch of lines with a trigger and at most ``MAX_ENTITY_TOKENS`` tokens.

    A candidate starts with a letter, digit, "+" or "(" and ends with a letter or digit. ``first``
    holds its first token index and ``length`` its token count.
    """

    def __init__(self, lines: pa.Array):
        codes, self._offsets = code_points(lines)
        kinds = UNICODE_TABLES.kinds.take(codes)
        folded = UNICODE_TABLES.small_letters_and_digits.take(codes)
        symbols = np.flatnonzero((folded == 0) & (kinds != SPACE))
        word_starts, word_ends = runs(folded > 0, self._offsets)
        self._starts = starts = np.sort(np.concatenate((word_starts, symbols)))
        self._ends = ends = np.sort(np.concatenate((word_ends, symbols + 1)))
        self._line = np.searchsorted(self._offsets, starts, "right") - 1
        self._opens_line = np.append(is_run_start(self._line), True)
        self._glued = np.append(starts == np.roll(ends, 1), False) & ~self._opens_line

        self._digits_before = sizes_to_offsets(kinds == DIGIT)
        self._capitals_before = sizes_to_offsets(kinds == CAPITAL)
        digits = (codes[kinds == DIGIT] & 0xF).clip(0, 9)
        index_parity = np.arange(len(digits)) % 2
        doubled = np.take(LUHN_DOUBLED, digits)
        luhn_terms = (
            np.where(index_parity == parity, doubled, digits) for parity in (0, 1)
        )
        self._luhn_before = np.array([sizes_to_offsets(terms) for terms in luhn_terms])

        self._words = SpanHasher(folded).spans(starts, ends)
        n_digits = self._digits_before[ends] - self._digits_before[starts]
        is_at, is_dot = (self._words == _word_hash(word) for word in ("at", "dot"))
        self._shape = np.select(
            [
                folded[starts] == 0,
                is_at,
                is_dot,
                n_digits == ends - starts,
                n_digits > 0,
            ],
            [codes[starts].astype(np.int64), _AT, _DOT, _NUMBER, _MIXED],
            _WORD,
        )
        self._announced = self._after_secret_cue()
        maybe_secret = self._shape_lettered_secrets()
        self._describe_tokens(codes)
        triggers = (n_digits > 0) | is_dot | (self._shape == ord("@")) | maybe_secret
        self.first, self.length = self._segments(triggers)

    def _shape_lettered_secrets(self) -> np.ndarray:
        """Return a mask of alphabetic tokens that could be secrets, and update their shapes.

        Those with many internal uppercase letters are reclassified as mixed tokens.
        """
        size = self._ends - self._starts
        is_long = size >= _LONG_WORD_LETTERS
        maybe_secret = (self._shape == _WORD) & (is_long | self._announced)
        inner_capitals = (
            self._capitals_before[self._ends] - self._capitals_before[self._starts + 1]
        )
        self._shape[maybe_secret & is_long] = _LONG_WORD
        self._shape[maybe_secret & (5 * inner_capitals >= size)] = _MIXED
        return maybe_secret

    def _after_secret_cue(self) -> np.ndarray:
        """Return a mask of tokens assigned to a secret name or directly after the auth scheme."""
        words = np.flatnonzero(self._shape >= _WORD)
        cue, value = words[:-1], words[1:]
        operators_before = sizes_to_offsets(np.isin(self._shape, [ord("="), ord(":")]))
        is_secret_name = np.isin(
            self._words[cue], [_word_hash(name) for name in _SECRET_NAMES]
        )
        is_assigned = is_secret_name & (operators_before[value] > operators_before[cue])
        follows_scheme = (self._words[cue] == _word_hash(_SECRET_SCHEME)) & (
            value == cue + 1
        )
        follows_cue = np.zeros(len(self._shape), bool)
        follows_cue[value] = (is_assigned | follows_scheme) & (
            self._line[cue] == self._line[value]
        )
        return follows_cue

    def _describe_tokens(self, codes: np.ndarray) -> None:
        """Precompute hashers and prefix sums so each span's features take constant time."""
        shape = self._shape
        size = self._ends - self._starts
        is_adjacent = self._glued[:-1]
        self._sized = _combine_hashes(
            shape, np.where(shape == _NUMBER, np.minimum(size, 20), 0)
        )
        coarse_shape = np.where((shape == _NUMBER) | (shape == _MIXED), _WORD, shape)
        self._views = [
            (view, SpanHasher(_combine_hashes(view, is_adjacent)))
            for view in (self._sized, shape, coarse_shape)
        ]
        prefix_value = sum(
            10 ** (2 - i) * (codes.take(self._starts + i, mode="clip") & 0xF)
            for i in range(3)
        )
        token_flags = {
            "gaps": ~is_adjacent,
            "words": shape == _WORD,
            "ats": (shape == _AT) | (shape == ord("@")),
            "dots": (shape == _DOT) | (shape == ord(".")),
            "colons": shape == ord(":"),
            "beyond_byte": (shape == _NUMBER)
            & ((size > 3) | (size == 3) & (prefix_value > 255)),
            "word_pairs": (coarse_shape == _WORD) & (np.roll(coarse_shape, 1) == _WORD),
        }
        self._counts_before = {
            name: sizes_to_offsets(flags) for name, flags in token_flags.items()
        }
        self._last_word = np.maximum.accumulate(
            np.where(shape == _WORD, np.arange(len(shape)), 0)
        )

    def _segments(self, triggers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        is_alnum = self._shape >= _WORD
        triggers_before = sizes_to_offsets(triggers)
        starts = np.flatnonzero(is_alnum | np.isin(self._shape, [ord("+"), ord("(")]))
        starts_by_length = []
        for offset in range(MAX_ENTITY_TOKENS):
            last = starts + offset
            starts_by_length.append(
                starts[
                    is_alnum[last]
                    & (triggers_before[last + 1] > triggers_before[starts])
                ]
            )
            starts = starts[~self._opens_line[last + 1]]
        lengths = np.repeat(
            np.arange(1, MAX_ENTITY_TOKENS + 1, dtype=np.int32),
            list(map(len, starts_by_length)),
        )
        return (
            np.concatenate(starts_by_length, dtype=np.int32, casting="same_kind"),
            lengths,
        )

    def places(
        self, indices: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the line index and line-relative start and end of each selected candidate."""
        first = self.first[indices]
        last = self.first[indices] + self.length[indices] - 1
        line_offset = self._offsets[self._line[first]]
        return (
            self._line[first],
            self._starts[first] - line_offset,
            self._ends[last] - line_offset,
        )

    def features(self, indices: np.ndarray | slice) -> np.ndarray:
        """Return one row of hashed feature indices for each selected candidate."""
        first = self.first[indices]
        length = self.length[indices]
        stop = first + length
        start = self._starts[first]
        end = self._ends[stop - 1]

        def count(name: str, max_count: int, skip: int = 0) -> np.ndarray:
            prefix_sums = self._counts_before[name]
            return np.minimum(prefix_sums[stop] - prefix_sums[first + skip], max_count)

        def neighbour_shape(token: np.ndarray, boundary: np.ndarray) -> np.ndarray:
            return np.where(
                self._opens_line[boundary], 0, self._shape.take(token, mode="clip")
            )

        sized_hash, shape_hash, coarse_hash = (
            _combine_hashes(view[first], hasher.spans(first + 1, stop))
            for view, hasher in self._views
        )
        digits_from = self._digits_before[start]
        digits_to = self._digits_before[end]
        n_digits = np.minimum(digits_to - digits_from, 20)
        parity = digits_to % 2
        luhn = (
            self._luhn_before[parity, digits_to]
            - self._luhn_before[parity, digits_from]
        )
        length_bin = np.searchsorted(_LENGTH_BIN_EDGES, end - start, "right")
        has_uppercase = self._capitals_before[end] > self._capitals_before[start]
        n_ats = count("ats", 2)
        n_dots = count("dots", 1)
        n_words = count("words", 1)
        adjacent_left = self._glued[first]
        adjacent_right = self._glued[stop]
        continues_left = adjacent_left & self._glued[first - 1]
        continues_left &= self._shape.take(first - 2, mode="clip") >= _WORD
        continues_right = adjacent_right & self._glued.take(stop + 1, mode="clip")
        continues_right &= self._shape.take(stop + 1, mode="clip") >= _WORD
        cue = self._last_word[first - 1]
        has_cue = (
            (cue < first) & (first - cue <= 4) & (self._line[cue] == self._line[first])
        )
        single_token_shape = np.where(length == 1, self._shape[first], 0)
        has_secret_cue = self._announced[first] & (length == 1)
        is_plain_secret = has_secret_cue & (single_token_shape == _WORD)
        templates = [
            (np.zeros_like(first),),
            (sized_hash,),
            (shape_hash, count("beyond_byte", 1)),
            (coarse_hash,),
            (n_digits, n_words, luhn % 10 == 0, single_token_shape == _MIXED, n_dots),
            (n_digits, n_words, self._shape[first], count("gaps", 4, 1)),
            (n_ats, n_dots, count("colons", 3), count("word_pairs", 2, 1), n_words),
            (n_ats, count("gaps", 3, 1), count("words", 3)),
            (single_token_shape, length_bin, has_uppercase),
            (self._sized[first], self._sized[stop - 1], n_ats),
            (
                self._shape[first],
                adjacent_left,
                continues_left,
                neighbour_shape(first - 1, first),
            ),
            (
                self._shape[stop - 1],
                adjacent_right,
                continues_right,
                neighbour_shape(stop, stop),
            ),
            (continues_left, continues_right),
            (np.where(has_cue, self._words[cue], 0), single_token_shape, n_words),
            (
                np.where(n_ats > 0, self._words[stop - 1], 0),
                self._shape[np.maximum(stop - 2, first)],
            ),
            (has_secret_cue, has_secret_cue & (end - start >= _SHORT_SECRET_CHARS)),
            (
                np.where(is_plain_secret, self._words[cue], 0),
                np.where(is_plain_secret, neighbour_shape(first - 1, first), 0),
            ),
        ]
        slots = [
            _combine_hashes(*parts, template_id) >> (64 - FEATURE_BITS)
            for template_id, parts in enumerate(templates)
        ]
        return np.array(slots, np.int64).T


def _combine_hashes(*parts: np.ndarray | int) -> np.ndarray:
    values = (np.asarray(part).astype(np.uint64) for part in parts)
    return mix64(reduce(lambda acc, x: acc * ODD_MULTIPLIER + x, values))


def _word_hash(word: str) -> np.uint64:
    codes, offsets = code_points(pa.array([word]))
    return SpanHasher(codes).spans(offsets[:1], offsets[1:])[0]
