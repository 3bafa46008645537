"""PII detection and redaction using strict regex patterns and a semi-Markov CRF.

The CRF scores whole candidate spans by shape, check digits and context, and predicts boundaries
and kinds jointly. It covers what the patterns miss: national phone numbers, spelled-out and
non-ASCII email addresses, IPv6, card numbers adjacent to other numbers, social security numbers and
access tokens. It doesn't detect names or postal addresses.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.blocks import block_udf, decode_texts, sizes_to_offsets, text_blocks
from tillsight.llm.frames import bounded_sample, settle
from tillsight.llm.pii_examples import make_example
from tillsight.llm.pii_features import TRIGGER_PATTERN, Candidates
from tillsight.llm.pii_patterns import KINDS, Span, find_pattern_spans
from tillsight.llm.span_crf import Batch, Lattice, span_scores, train

MAX_EXAMPLES = 3000

_SPAN_FIELDS = "kind: string, start: long, end: long"
_DETECTED_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "learned": pa.bool_()}
)
_EXAMPLES_PER_BATCH = 50
_TEXT_BLOCK_BYTES = 2**22
_LINE_BLOCK_BYTES = 2**16
_CANDIDATES_PER_BATCH = 2**16
_PLAIN_WORD_PATTERN = re.compile(r"(?<!\S)[^\W\d_]{1,20}[.,]?(?!\S)")


def generate_training_examples(
    docs: DataFrame, n_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Generate about ``n_examples`` labelled lines for ``PiiModel.fit``.

    Context words are drawn from a sample of ``docs``. Empty input produces no examples.
    """
    examples_per_text = -(-n_examples // max(min(docs.count(), n_examples), 1))

    def label_lines(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        def generate_lines(text: str, rng: random.Random) -> Iterator[dict]:
            words = _PLAIN_WORD_PATTERN.findall(text)
            for line, spans in (
                make_example(words, rng) for _ in range(examples_per_text)
            ):
                yield {"text": line, "spans": spans}

        rngs = map(random.Random, seeds.to_pylist())
        example_type = pa.struct(
            {
                "text": pa.string(),
                "spans": pa.list_(pa.struct(list(_DETECTED_SPAN_TYPE)[:3])),
            }
        )
        return pa.array(
            [list(generate_lines(*pair)) for pair in zip(decode_texts(texts), rngs)],
            pa.list_(example_type),
        )

    seeded_df = docs.select("text", F.xxhash64("doc_id", "text").alias("seed"))
    label_udf = block_udf(
        label_lines,
        f"array<struct<text: string, spans: array<struct<{_SPAN_FIELDS}>>>>",
    )
    sample = bounded_sample(seeded_df, F.col("seed"), n_examples)
    return settle(sample.select(F.inline(label_udf("text", "seed"))))


@dataclass(frozen=True)
class PiiModel:
    """PII detector with one CRF weight per hashed feature and kind in ``KINDS`` (under 1 MB)."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        epochs: int = 4,
        learning_rate: float = 1.0,
    ) -> PiiModel:
        """Train on lines of ``text`` labelled with ``spans`` (kind, start, end).

        At most ``max_examples`` lines are sampled by hash. Null span lists are treated as empty,
        and spans with an unknown kind or no matching candidate are ignored. With no examples, the
        model only detects pattern matches.
        """
        lines = examples.select("text", "spans")
        sample = bounded_sample(
            lines, F.xxhash64("text", "spans"), max_examples
        ).collect()
        batches = [
            _build_training_batch(rows) for rows in batched(sample, _EXAMPLES_PER_BATCH)
        ]
        return cls(
            train(
                [batch for batch in batches if batch], len(KINDS), epochs, learning_rate
            )
        )

    def find(self, docs: DataFrame, output_col: str = "spans") -> DataFrame:
        """Add ``output_col`` to ``docs`` with the PII spans detected in the full ``text``.

        Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a
        ``learned`` flag that is true if pattern matches don't cover it. Spans are sorted by kind in
        ``KINDS`` order, then by start, and may overlap. Null or empty text has no spans. Rows are
        processed independently, so duplicates and null ids have no effect. An existing
        ``output_col`` is overwritten; all other columns are preserved.
        """
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def find_spans(texts: pa.Array) -> pa.Array:
            return _find_pii_spans(texts, broadcast_weights.value)

        schema = f"array<struct<{_SPAN_FIELDS}, learned: boolean>>"
        return docs.withColumn(
            output_col, block_udf(find_spans, schema, _TEXT_BLOCK_BYTES)("text")
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

        Overlapping spans are merged and take the kind of the first. Null text stays null.
        """
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        # Detect and redact in one UDF. Separate UDFs would start two Python workers per core, and
        # the executor keeps them alive, holding their memory, through all subsequent jobs.
        def redact_spans(texts: pa.Array) -> pa.Array:
            return _redact_texts(texts, _find_pii_spans(texts, broadcast_weights.value))

        redacted = block_udf(redact_spans, "string", _TEXT_BLOCK_BYTES)("text")
        return docs.withColumn("text", F.coalesce(redacted, "text"))


def _build_training_batch(rows: tuple) -> Batch | None:
    candidates = Candidates(pa.array([row["text"] for row in rows], pa.string()))
    if not len(candidates.first):
        return None
    line_ids, starts, ends = candidates.places(slice(None))
    labels = np.full(len(line_ids), -1)
    for line_id, row in enumerate(rows):
        for span in filter(
            lambda span: span and span["kind"] in KINDS, row["spans"] or ()
        ):
            is_match = (
                (line_ids == line_id)
                & (starts == span["start"])
                & (ends == span["end"])
            )
            labels[is_match] = KINDS.index(span["kind"])
    lattice = Lattice(candidates.first, candidates.length)
    return Batch(lattice, candidates.features(slice(None)), labels)


def _decode(lines: pa.Array, weights: np.ndarray) -> list[list[Span]]:
    """Return the spans in the most likely labelling of each line."""
    candidates = Candidates(lines)
    spans = [[] for _ in lines]
    best_kinds = np.zeros(len(candidates.first), np.int8)
    best_scores = np.zeros(len(candidates.first), "f")
    for offset in range(0, len(best_kinds), _CANDIDATES_PER_BATCH):
        batch = slice(offset, offset + _CANDIDATES_PER_BATCH)
        scores = span_scores(weights, candidates.features(batch))
        best_kinds[batch], best_scores[batch] = scores.argmax(1), scores.max(1)
    # Leaving tokens unlabelled scores 0, so spans without a positive score can be pruned.
    positive = np.flatnonzero(best_scores > 0)
    if len(positive):
        lattice = Lattice(candidates.first[positive], candidates.length[positive])
        selected = positive[lattice.best(best_scores[positive])]
        for kind_id, line_id, start, end in zip(
            best_kinds[selected], *candidates.places(selected)
        ):
            spans[line_id].append((KINDS[kind_id], start, end))
    return spans


def _find_pii_spans(texts: pa.Array, weights: np.ndarray) -> pa.Array:
    """Return the PII spans in each text.

    Every entity lies within one line and contains a trigger, so only lines with one are scanned.
    """
    lines_by_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_by_text.flatten()
    text_ids = pc.list_parent_indices(lines_by_text).to_numpy()
    line_offsets = sizes_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    line_offsets = (
        line_offsets[:-1] - line_offsets[lines_by_text.offsets.to_numpy()][text_ids]
    )
    trigger_line_ids = np.flatnonzero(pc.match_substring_regex(lines, TRIGGER_PATTERN))
    lines = lines.take(trigger_line_ids)
    spans = [[] for _ in texts]
    for block in text_blocks(lines, _LINE_BLOCK_BYTES):
        predictions = _decode(lines[block], weights)
        for line_id, line, crf_spans in zip(
            trigger_line_ids[block], decode_texts(lines[block]), predictions
        ):
            covered = bytearray(len(line))
            offset = line_offsets[line_id]
            for kind, start, end in find_pattern_spans(line):
                covered[start:end] = b"\1" * (end - start)
                spans[text_ids[line_id]].append(
                    (kind, offset + start, offset + end, False)
                )
            for kind, start, end in crf_spans:
                if not all(covered[start:end]):
                    spans[text_ids[line_id]].append(
                        (kind, offset + start, offset + end, True)
                    )
    for text_spans in spans:
        text_spans.sort(key=lambda span: (KINDS.index(span[0]), span))
    return pa.array(spans, pa.list_(_DETECTED_SPAN_TYPE))


def _redact_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def redact_text(text: str, text_spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in sorted(text_spans, key=lambda span: (span["start"], -span["end"])):
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = max(cursor, span["end"])
        return "".join(parts) + text[cursor:]

    pairs = zip(decode_texts(texts), spans.to_pylist())
    return pa.array(
        [
            redact_text(text, text_spans) if text_spans else None
            for text, text_spans in pairs
        ],
        pa.string(),
    )
