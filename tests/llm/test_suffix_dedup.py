import hashlib
import random
import re
from collections import Counter
from itertools import compress

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    apply_random_edits,
)
from tillsight.llm.queries import read_corpus_table, repeated_passages
from tillsight.llm.suffix_dedup import RepeatSettings, remove_repeats
from tillsight.llm.suffix_sort import multikey_quicksort
from tillsight.sources.tables import create_small_dataframe


def brute_force_remove_repeats(texts, length):
    """Yield the removed spans and remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[start : start + length])
        for data in encoded_texts
        for start in range(len(data) - length + 1)
    )
    for data in encoded_texts:
        keep_mask = bytearray(b"\1" * len(data))
        for start in range(len(data) - length + 1):
            if window_counts[hash(data[start : start + length])] > 1:
                keep_mask[start : start + length] = bytes(length)
        yield [match.span() for match in re.finditer(b"\0+", keep_mask)], bytes(
            compress(data, keep_mask)
        )


def collect_results(df):
    return [
        ([tuple(s.values()) for s in row["removed"]], row["kept"])
        for row in collect_sorted(df)
    ]


def test_multikey_quicksort_matches_builtin_sort():
    strings = (
        np.random.default_rng(0)
        .choice([0, 200], (3000, 19), p=[0.9, 0.1])
        .astype(np.uint8)
    )
    assert list(map(bytes, strings[multikey_quicksort(strings)])) == sorted(
        map(bytes, strings)
    )


@pytest.mark.parametrize("length, bucket_suffixes", [(16, 60_000), (21, 45), (1, 5000)])
def test_remove_repeats_matches_brute_force(spark, length, bucket_suffixes):
    rng, alphabet = random.Random(length), "ab\0é"

    def random_string(max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))

    # The shared passage is slightly shorter than a window, so matches depend on the text around it.
    shared = "The common passage."[: length - 3]
    texts = [random_string(6) + shared + random_string(6) for _ in range(150)] + [
        random_string(150) for _ in range(20)
    ]
    texts += [
        "".join(apply_random_edits(rng, text, rng.randint(0, 4), alphabet))
        for text in texts[-20:]
    ]
    texts += [
        "q" * length,
        "r" * (length + 1),
        random_string(9) + "xyz" * 30 + random_string(9),
        *EDGE_CASE_TEXTS[:-1],
    ]
    result_df = remove_repeats(
        documents(spark, texts), RepeatSettings(length, bucket_suffixes)
    )
    assert collect_results(result_df) == list(brute_force_remove_repeats(texts, length))


def test_handles_long_texts_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text_a, text_b, text_c = (
        random.Random(seed).randbytes(150).hex() for seed in range(3)
    )
    rows = [
        (1, text_a),
        (1, text_a),
        (2, "é" + EDGE_CASE_TEXTS[-1] + "!"),
        (3, text_b[:199] + "!"),
        (4, None),
    ]
    rows += [(5, f"{text_b}-{text_c}"), (None, f"+{text_c[:200]}+")]
    schema = "doc_id long, text string, kept string, repeats string, digest string"
    result_df = remove_repeats(
        create_small_dataframe(
            spark, [(*row, "old", "mine", "mine") for row in rows], schema
        )
    )
    assert collect_results(result_df) == list(
        brute_force_remove_repeats([text for _, text in rows], 200)
    )
    assert result_df.select("repeats", "digest").distinct().collect() == [
        ("mine", "mine")
    ]


def test_handles_empty_input(spark):
    assert collect_results(remove_repeats(documents(spark, []))) == []


def test_repeated_passages_match_brute_force_on_sample(spark, sample):
    texts = [
        row["text"]
        for row in collect_sorted(read_corpus_table(spark, sample, "documents"))
    ]
    rows = collect_sorted(repeated_passages(spark, sample))
    for row, (spans, kept_bytes) in zip(
        rows, brute_force_remove_repeats(texts, 200), strict=True
    ):
        assert (row["n_spans"], row["n_bytes"] - row["n_removed"]) == (
            len(spans),
            len(kept_bytes),
        )
        assert row["kept_sha256"] == hashlib.sha256(kept_bytes).hexdigest()
