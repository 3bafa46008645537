import random
from os.path import commonprefix

from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    apply_random_edits,
)
from tillsight.llm.fingerprints import (
    BASES,
    PRIMES,
    answer_span_queries,
    compare,
    fingerprint,
)
from tillsight.sources.tables import create_small_dataframe

QUERIES_SCHEMA = "n long, left_id long, left_start long, right_id long, right_start long, length long"


def horner_fingerprint(text):
    digest = f"{len(text):08x}"
    for base, prime in zip(BASES, PRIMES):
        value = 0
        for character in reversed(text):
            value = (value * base + ord(character) + 1) % prime
        digest += f"{value:08x}"
    return digest


def test_fingerprint_matches_polynomial_hash_of_full_text(spark):
    texts = [*EDGE_CASE_TEXTS, "ab", "ba", "ab", "\U0010ffff" * 5000]
    rows = collect_sorted(
        documents(spark, texts).withColumn("print", fingerprint("text"))
    )
    assert [row["print"] for row in rows] == [
        horner_fingerprint(text or "") for text in texts
    ]


def test_common_prefixes_and_suffixes_match_direct_comparison(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("a😀", k=rng.randint(0, 40))) for _ in range(200)
    ] + EDGE_CASE_TEXTS
    rows = [
        (n, t, "".join(apply_random_edits(rng, t or "", n % 3, "a😀")), None)
        for n, t in enumerate(texts)
    ]
    pairs = create_small_dataframe(
        spark, rows, "doc_id long, text string, other string, absent string"
    )
    for row in collect_sorted(
        pairs.withColumn("found", compare("text", "other", "absent"))
    ):
        text = row["text"] or ""
        for other, comparison in zip(
            [row["other"], ""], row["found"]["others"], strict=True
        ):
            prefix_len = len(commonprefix([text, other]))
            suffix_len = len(
                commonprefix([text[prefix_len:][::-1], other[prefix_len:][::-1]])
            )
            assert (comparison["common_prefix"], comparison["common_suffix"]) == (
                prefix_len,
                suffix_len,
            )
            same_fingerprint = comparison["fingerprint"] == row["found"]["fingerprint"]
            assert (comparison["likeness"] == 1) == same_fingerprint == (text == other)


def test_span_queries_match_direct_comparison(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aé", [9, 1], k=30)) for _ in range(4)] + [None]
    ids = [*range(6), None]
    starts = [*range(-1, 33), None]
    rows = [
        (n, *map(rng.choice, (ids, starts, ids, starts, [0, 3, 9, None])))
        for n in range(400)
    ]
    queries = create_small_dataframe(spark, rows, QUERIES_SCHEMA).withColumn(
        "left_doc", F.lit("mine")
    )
    docs = documents(spark, texts, length="clash")
    results = collect_sorted(answer_span_queries(queries, docs.union(docs)), "n")
    text_by_id = dict(enumerate(texts))
    for (_, left_id, i, right_id, j, length), result in zip(rows, results, strict=True):
        prefix_len = is_equal = None
        if None not in (i, j):
            suffixes = [
                (text_by_id.get(left_id) or "")[i:],
                (text_by_id.get(right_id) or "")[j:],
            ]
            prefix_len = len(commonprefix(suffixes)) if min(i, j) >= 0 else 0
            is_equal = None if length is None else prefix_len >= length
        assert (result["common_extension"], result["equal"], result["left_doc"]) == (
            prefix_len,
            is_equal,
            "mine",
        )


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert docs.select(fingerprint("text"), compare("text", "text")).collect() == []
    assert (
        answer_span_queries(
            create_small_dataframe(spark, [], QUERIES_SCHEMA), docs
        ).collect()
        == []
    )
