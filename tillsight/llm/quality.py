"""An interpretable text quality classifier based on additive lookup tables.

``text_features`` extracts document-level features, ``QualityModel.fit`` trains a boosted additive
model on labelled features, and ``QualityModel.score`` sums its table lookups. No step shuffles the
text column.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.columns import ColumnOrName
from tillsight.llm.additive_model import AdditiveModel, BoostingSettings
from tillsight.llm.blocks import (
    UNICODE_TABLES,
    CAPITAL,
    DIGIT,
    LETTER,
    ODD_MULTIPLIER,
    PUNCTUATION,
    SPACE,
    SYMBOL,
    SpanHasher,
    block_udf,
    code_points,
    is_run_start,
    offsets_to_segment_ids,
    runs,
)
from tillsight.llm.frames import bounded_sample
from tillsight.sources.tables import create_small_dataframe

FEATURES = (
    "log_words",
    "log_words_per_line",
    "mean_word_length",
    "word_length_spread",
    "short_word_share",
    "letter_share",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "symbol_led_word_share",
    "symbol_ended_word_share",
    "distinct_word_share",
    "commonest_word_share",
    "echoed_word_share",
    "distinct_word_pair_share",
    "finished_line_share",
    "distinct_line_share",
)

MAX_TRAINING_ROWS = 50_000


def text_features(text: ColumnOrName) -> Column:
    """Compute a text's ``FEATURES`` as an array. All are 0 for null, empty or blank text."""
    return block_udf(_measure_texts, "array<float>")(text)


@dataclass(frozen=True)
class QualityModel:
    """An additive model with lookup tables for ``FEATURES`` and selected pairwise interactions."""

    additive: AdditiveModel

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        settings: BoostingSettings = BoostingSettings(),
        max_rows: int = MAX_TRAINING_ROWS,
    ) -> QualityModel:
        """Train on the columns ``doc_id``, ``features`` and ``label`` (1 for good, 0 for bad).

        At most ``max_rows`` rows are sampled by hash; the id is only used for sampling. Rows with
        null features or any other label are skipped, duplicate rows are not removed, and other
        columns are ignored. With no training examples, every text scores 0.5.
        """
        valid_df = examples.filter(
            F.col("label").isin(0, 1) & F.col("features").isNotNull()
        )
        sample_df = bounded_sample(
            valid_df, F.xxhash64("doc_id", "features", "label"), max_rows
        )
        table = sample_df.select("features", F.col("label").cast("double")).toArrow()
        features = _to_feature_matrix(table["features"].combine_chunks())
        return cls(AdditiveModel.fit(features, table["label"].to_numpy(), settings))

    def score(self, features: ColumnOrName) -> Column:
        """Predict the probability of label 1 from the output of ``text_features``."""
        additive = self.additive

        @F.arrow_udf("double")
        def predict_probability(rows: pa.Array) -> pa.Array:
            return pa.array(additive.probability(_to_feature_matrix(rows)))

        return predict_probability(features)

    def lookup_tables(self, spark: SparkSession) -> DataFrame:
        """Return one row per table cell: its one or two features, bin upper bounds and log-odds."""
        bounds = [[*map(float, edges), float("inf")] for edges in self.additive.edges]
        cells = [
            (
                [FEATURES[f] for f in term],
                [bounds[f][b] for f, b in zip(term, cell)],
                table[cell],
            )
            for term, table in self.additive.tables.items()
            for cell in np.ndindex(*(len(bounds[feature]) for feature in term))
        ]
        schema = "features array<string>, up_to array<double>, log_odds double"
        return create_small_dataframe(
            spark, [([], [], self.additive.intercept), *cells], schema
        )


def _to_feature_matrix(rows: pa.ListArray) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(len(rows), len(FEATURES))


def _hash_frequency_stats(
    hashes: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hash count and the highest hash frequency for each text."""
    keys = np.sort(text_ids << 40 | (hashes >> 24).view(np.int64))
    run_starts = np.flatnonzero(is_run_start(keys))
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(
        max_counts, keys[run_starts] >> 40, np.diff(run_starts, append=len(keys))
    )
    return np.bincount(keys[run_starts] >> 40, minlength=n_texts), max_counts


def _measure_texts(texts: pa.Array) -> pa.Array:
    codes, offsets = code_points(texts)
    kinds = UNICODE_TABLES.kinds.take(codes)
    hasher = SpanHasher(codes)
    n = len(texts)
    text_ids = offsets_to_segment_ids(offsets)
    kind_counts = np.bincount(
        text_ids * (SYMBOL + 1) + kinds, minlength=n * (SYMBOL + 1)
    ).reshape(n, -1)
    shares = kind_counts.T / np.maximum(np.diff(offsets) - kind_counts[:, SPACE], 1)

    starts, ends = runs(kinds != SPACE, offsets)
    word_hashes = hasher.spans(starts, ends)
    word_text_ids = text_ids[starts]
    lengths = ends - starts
    prev_hashes = np.where(is_run_start(word_text_ids), 0, np.roll(word_hashes, 1))
    n_words = np.bincount(word_text_ids, minlength=n)
    inv_n_words = 1 / np.maximum(n_words, 1)
    distinct_words, max_word_freq = _hash_frequency_stats(word_hashes, word_text_ids, n)
    distinct_bigrams, _ = _hash_frequency_stats(
        prev_hashes * ODD_MULTIPLIER + word_hashes, word_text_ids, n
    )

    line_starts, line_ends = runs((codes != ord("\n")) & (codes != ord("\r")), offsets)
    line_text_ids = text_ids[line_starts]
    inv_n_lines = 1 / np.maximum(np.bincount(line_text_ids, minlength=n), 1)
    distinct_lines, _ = _hash_frequency_stats(
        hasher.spans(line_starts, line_ends), line_text_ids, n
    )
    punctuated_lines = np.bincount(
        line_text_ids, kinds[line_ends - 1] == PUNCTUATION, n
    )

    def word_mean(values: np.ndarray) -> np.ndarray:
        return np.bincount(word_text_ids, values, n) * inv_n_words

    features = {
        "log_words": np.log1p(n_words),
        "log_words_per_line": np.log1p(n_words * inv_n_lines),
        "mean_word_length": word_mean(lengths),
        "word_length_spread": word_mean(
            np.abs(lengths - word_mean(lengths)[word_text_ids])
        ),
        "short_word_share": word_mean(lengths <= 3),
        "letter_share": shares[LETTER] + shares[CAPITAL],
        "capital_share": shares[CAPITAL],
        "digit_share": shares[DIGIT],
        "punctuation_share": shares[PUNCTUATION],
        "symbol_share": shares[SYMBOL],
        "symbol_led_word_share": word_mean(kinds[starts] == SYMBOL),
        "symbol_ended_word_share": word_mean(kinds[ends - 1] == SYMBOL),
        "distinct_word_share": distinct_words * inv_n_words,
        "commonest_word_share": max_word_freq * inv_n_words,
        "echoed_word_share": word_mean(word_hashes == prev_hashes),
        "distinct_word_pair_share": distinct_bigrams * inv_n_words,
        "finished_line_share": punctuated_lines * inv_n_lines,
        "distinct_line_share": distinct_lines * inv_n_lines,
    }
    matrix = np.stack([features[name] * (n_words > 0) for name in FEATURES], 1).astype(
        np.float32
    )
    return pa.ListArray.from_arrays(
        np.arange(n + 1, dtype=np.int32) * len(FEATURES), matrix.ravel()
    )
