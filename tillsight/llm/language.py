"""Language identification for multilingual texts.

A text is modelled as a bag of short monolingual phrases, each scored by the character n-grams of
its words. Expectation-maximisation (EM) estimates the language proportions, and a language is
selected only if its log-likelihood gain exceeds a penalty. See Lui, Lau and Baldwin,
"Automatic detection and language identification of multilingual documents" (2014).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.blocks import (
    UNICODE_TABLES,
    block_udf,
    code_points,
    is_run_start,
    make_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    release_memory,
    make_struct_array,
    text_blocks,
)
from tillsight.llm.frames import unique_column_name, with_struct_fields

UNDETERMINED = "und"

NGRAM_ORDERS = 3
# N-grams hash into 2**SLOT_BITS slots, so a model takes 256 KB per language at any corpus size.
SLOT_BITS = 16

_BLOCK_BYTES = 2**20
_BACKGROUND_SHARE = 0.01
_MIN_LOG_RATIO = -30.0
_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class MixtureSettings:
    """Settings for language mixture inference.

    Texts are split into phrases of ``phrase_words`` words, with any remainder in the last phrase.
    Each language after the first is penalised by ``penalty * log(1 + n_phrases)``. EM runs for a
    fixed number of ``iterations``, so a text's result never depends on the other texts in its
    batch.
    """

    phrase_words: int = 6
    penalty: float = 4.0
    iterations: int = 8


@dataclass(frozen=True)
class LanguageModel:
    """Per-language n-gram log-probabilities, ordered by descending training data size."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, labelled_df: DataFrame) -> LanguageModel:
        """Fit a model by counting the n-grams in the full ``text`` of each row, per ``lang``.

        Counts are pre-aggregated within each task, and only the totals are collected to the driver.
        Rows with a null lang or no letters are skipped. Duplicate rows are all counted, and other
        columns are ignored.
        """
        train_df = labelled_df.filter(F.col("lang").isNotNull()).select("lang", "text")
        partial_counts = train_df.mapInArrow(
            _count_ngrams, "lang string, slot int, n long"
        )
        slot_counts = (
            partial_counts.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
        )
        lang_totals = slot_counts.group_by("lang").aggregate([("n", "sum")])
        labels = lang_totals.sort_by([("n_sum", "descending"), ("lang", "ascending")])[
            "lang"
        ]
        counts = np.zeros((len(labels), 2**SLOT_BITS))
        lang_ids = pc.index_in(slot_counts["lang"], labels.combine_chunks()).to_numpy()
        counts[lang_ids, slot_counts["slot"].to_numpy()] = slot_counts["n"].to_numpy()
        frequencies = counts / counts.sum(1, keepdims=True)
        # Smooth with a shared background distribution so unseen n-grams favour no language.
        background = (frequencies.sum(0) + 2.0**-SLOT_BITS) / (len(labels) + 1)
        smoothed = (
            1 - _BACKGROUND_SHARE
        ) * frequencies + _BACKGROUND_SHARE * background
        return cls(tuple(labels.to_pylist()), np.log(smoothed).astype(np.float32))

    def identify(
        self, docs: DataFrame, settings: MixtureSettings = MixtureSettings()
    ) -> DataFrame:
        """Add three language prediction columns to ``docs``, based only on the full ``text``.

        ``languages`` lists the selected languages by descending share, and ``lang_pred`` is the
        first. ``score`` is its share multiplied by its posterior probability against the unselected
        languages. Ties go to the language with more training data. If the text is null or has no
        letters, or the model has no languages, the result is ``und``, 0 and an empty list.
        Rows are scored independently, so duplicates and null ids have no effect. Existing columns
        with these three names are overwritten; all others are preserved.
        """
        return with_struct_fields(docs, self._inferred(docs.sparkSession, settings))

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = 0.5,
        languages: Sequence[str] | None = None,
        settings: MixtureSettings = MixtureSettings(),
    ) -> DataFrame:
        """Filter ``docs`` to rows scoring above ``min_score`` for ``languages`` (default: all).

        Shares are summed over the requested languages, so a text that mixes them evenly is kept.
        """
        temp_col = unique_column_name(docs, "inferred")
        inferred_df = docs.withColumn(
            temp_col, self._inferred(docs.sparkSession, settings)
        )
        detected = F.col(temp_col)["languages"]
        allowed = self.languages if languages is None else languages
        matched = F.filter(detected, lambda language: language["lang"].isin(*allowed))
        share = F.aggregate(matched["share"], F.lit(0.0), lambda acc, x: acc + x)
        confidence = F.try_divide(
            F.col(temp_col)["score"], F.array_max(detected["share"])
        )
        return inferred_df.filter(share * confidence > min_score).drop(temp_col)

    def _inferred(self, spark: SparkSession, settings: MixtureSettings) -> Column:
        broadcast_log_probs = spark.sparkContext.broadcast(self.log_probabilities)
        labels = pa.array([*self.languages, UNDETERMINED])

        def infer_languages(texts: pa.Array) -> pa.Array:
            return _identify_languages(
                texts, broadcast_log_probs.value, labels, settings
            )

        # Mark the UDF nondeterministic so a downstream filter doesn't evaluate it a second time.
        return block_udf(infer_languages, _SCHEMA, _BLOCK_BYTES).asNondeterministic()(
            "text"
        )


class _Words:
    """The words in a block that contain a letter. N-grams are extracted once per distinct word."""

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        self.n_entries = len(encoded.dictionary)
        self.gram_entry, self.gram_slot = _extract_ngrams(encoded.dictionary)
        entry_ids = encoded.indices.to_numpy()
        has_letter = (
            np.bincount(self.gram_entry, minlength=self.n_entries)[entry_ids] > 0
        )
        self.entry = entry_ids[has_letter]
        self.text = pc.list_parent_indices(tokens).to_numpy()[has_letter]


def _extract_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash slot of each n-gram that contains a letter.

    Word boundaries and non-letters are treated as blanks.
    """
    codes, offsets = code_points(words)
    letters = np.insert(
        UNICODE_TABLES.small_letters.take(codes), np.repeat(offsets, 2)[1:-1], 0
    )
    word_ids = offsets_to_segment_ids(offsets + 2 * np.arange(len(offsets)))
    hashes = np.ones(len(letters) + 1, np.uint32)
    has_letter = np.zeros(len(letters) + 1, bool)
    ngrams = []
    for shift in range(NGRAM_ORDERS):
        hashes = (hashes[:-1] + letters[shift:]) * np.uint32(0x9E3779B1)
        has_letter = has_letter[:-1] | (letters[shift:] > 0)
        is_valid = has_letter & (word_ids[shift:] == word_ids[: len(hashes)])
        ngrams.append(
            (word_ids[shift:][is_valid], hashes[is_valid] >> (32 - SLOT_BITS))
        )
    return tuple(np.concatenate(column, dtype=np.int64) for column in zip(*ngrams))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for block in text_blocks(texts, 2 * _BLOCK_BYTES):
                words = _Words(texts[block])
                occurrences = np.bincount(words.entry, minlength=words.n_entries)[
                    words.gram_entry
                ]
                counts[lang] = counts.get(lang, 0) + np.bincount(
                    words.gram_slot, occurrences, 2**SLOT_BITS
                )
        release_memory()
    for lang, slot_counts in counts.items():
        slots = np.flatnonzero(slot_counts).astype(np.int32)
        columns = [
            pa.repeat(lang, len(slots)),
            slots,
            slot_counts[slots].astype(np.int64),
        ]
        yield pa.record_batch(columns, ["lang", "slot", "n"])


def _identify_languages(
    texts: pa.Array,
    log_probabilities: np.ndarray,
    labels: pa.Array,
    settings: MixtureSettings,
) -> pa.Array:
    words = _Words(texts)
    shares = np.zeros((len(texts), len(log_probabilities)))
    pred_ids = np.full(len(texts), len(log_probabilities))
    score = np.zeros(len(texts))
    if len(words.text) and len(log_probabilities):
        text_starts = np.flatnonzero(is_run_start(words.text))
        n_phrases = np.maximum(
            np.diff(text_starts, append=len(words.text)) // settings.phrase_words, 1
        )
        phrase_starts = (
            np.repeat(text_starts, n_phrases)
            + concat_ranges(0, n_phrases) * settings.phrase_words
        )
        word_scores = (
            np.bincount(words.gram_entry, row.take(words.gram_slot))
            for row in log_probabilities
        )
        # Each letter appears in n-grams of every order; divide by NGRAM_ORDERS to avoid overcounting.
        phrase_scores = np.array(
            [
                np.add.reduceat(row.take(words.entry), phrase_starts)
                for row in word_scores
            ]
        )
        selected_shares, confidence = _select_languages(
            phrase_scores / NGRAM_ORDERS, n_phrases, settings
        )
        scored_ids = words.text[text_starts]
        shares[scored_ids], pred_ids[scored_ids] = (
            selected_shares.T,
            selected_shares.argmax(0),
        )
        score[scored_ids] = np.minimum(selected_shares.max(0) * confidence, 1)
    text_ids, lang_ids = np.nonzero(shares)
    order = np.lexsort((-shares[text_ids, lang_ids], text_ids))
    lang_shares = make_struct_array(
        lang=labels.take(lang_ids[order]), share=shares[text_ids, lang_ids][order]
    )
    languages = make_list_array(lang_shares, text_ids, len(texts))
    return make_struct_array(
        lang_pred=labels.take(pred_ids), score=score, languages=languages
    )


def _fit_mixture_em(
    likelihoods: np.ndarray, n_phrases: np.ndarray, shares: np.ndarray, iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run expectation-maximisation from the initial ``shares``. Zero shares remain zero.

    Matrices have one row per language. Returns each text's fitted shares and log-likelihood.
    """
    starts = sizes_to_offsets(n_phrases)[:-1]
    for _ in range(iterations):
        joint = np.repeat(shares, n_phrases, axis=1) * likelihoods
        shares = np.add.reduceat(joint / joint.sum(0), starts, axis=1) / n_phrases
    marginal = (np.repeat(shares, n_phrases, axis=1) * likelihoods).sum(0)
    return shares, np.add.reduceat(np.log(marginal), starts)


def _select_languages(
    phrase_scores: np.ndarray, n_phrases: np.ndarray, settings: MixtureSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's selected language shares and the confidence in its dominant language.

    Uses greedy forward selection: languages are ranked by an unconstrained fit, then added in that
    order, refitting each time, until the penalised likelihood stops improving.
    """
    log_ratios = np.maximum(phrase_scores - phrase_scores.max(0), _MIN_LOG_RATIO)
    likelihoods = np.exp(log_ratios)
    initial_shares = np.ones((len(phrase_scores), len(n_phrases)))
    full_shares, _ = _fit_mixture_em(
        likelihoods, n_phrases, initial_shares, settings.iterations
    )
    rank = np.argsort(np.argsort(-full_shares, 0, kind="stable"), 0)
    best_shares = np.zeros_like(full_shares)
    best_scores = np.full(len(n_phrases), -np.inf)
    improving = np.ones(len(n_phrases), bool)
    for n_extra in range(len(phrase_scores)):
        iterations = settings.iterations if n_extra else 1
        shares, log_likelihood = _fit_mixture_em(
            likelihoods, n_phrases, full_shares * (rank <= n_extra), iterations
        )
        penalised = log_likelihood - n_extra * settings.penalty * np.log1p(n_phrases)
        improving &= penalised > best_scores
        if not improving.any():
            break
        best_shares[:, improving], best_scores[improving] = (
            shares[:, improving],
            penalised[improving],
        )
    monolingual_scores = np.add.reduceat(
        log_ratios, sizes_to_offsets(n_phrases)[:-1], axis=1
    )
    log_odds = (
        monolingual_scores
        - monolingual_scores[best_shares.argmax(0), np.arange(len(n_phrases))]
    )
    return best_shares, 1 / (
        1 + np.where(best_shares > 0, 0, np.exp(np.minimum(log_odds, 50))).sum(0)
    )
