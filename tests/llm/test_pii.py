"""Tests for PII detection and redaction. All addresses, numbers and tokens are synthetic."""

import hashlib
import random
import re
import string

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted, documents, random_text
from tillsight.llm.pii import PiiModel, generate_training_examples
from tillsight.llm.pii_examples import make_example
from tillsight.llm.pii_patterns import find_pattern_spans
from tillsight.llm.queries import personal_data, read_corpus_table
from tillsight.llm.span_crf import Lattice


def by_plain_patterns(text):
    def extract_digits(match):
        return [int(digit) for digit in re.sub("[^0-9]", "", match)]

    def is_valid_card(match):
        luhn_terms = (
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(match)[::-1])
        )
        return (
            16 <= len(extract_digits(match)) <= 19
            and sum(n // 10 + n % 10 for n in luhn_terms) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    return PiiModel.fit(
        generate_training_examples(
            documents(spark, [random_text(rng, 50) for _ in range(40)] + [None])
        )
    )


def test_pattern_spans_match_reference_regexes():
    rng = random.Random(0)
    fragments = [
        *"a@@.. -+_(é09",
        "b.c",
        "1.2",
        "0255.",
        "256",
        "4111 1111",
        "11111111",
        "+49 30",
    ]
    texts = ["".join(rng.choices(fragments, k=14)) for _ in range(30_000)]
    expected = list(map(by_plain_patterns, texts))
    assert [list(find_pattern_spans(text)) for text in texts] == expected
    assert len({kind for spans in expected for kind, _, _ in spans}) == 4


def test_lattice_marginals_and_best_path_match_brute_force():
    spans = [
        (0, 1),
        (0, 3),
        (1, 1),
        (1, 2),
        (2, 2),
        (3, 1),
        (4, 2),
        (8, 1),
        (8, 3),
        (9, 2),
    ]
    scores = np.random.default_rng(0).normal(size=(len(spans), 2))
    labelings = [([], 0)]
    for span_index, (start, length) in enumerate(spans):
        prefixes = [path for path, end in labelings if end <= start]
        labelings += [
            ([*p, (span_index, kind)], start + length)
            for p in prefixes
            for kind in (0, 1)
        ]
    weights = np.exp(
        [sum(scores[assignment] for assignment in path) for path, _ in labelings]
    )
    expected = np.zeros_like(scores)
    for (path, _), weight in zip(labelings, weights):
        for assignment in path:
            expected[assignment] += weight / weights.sum()
    lattice = Lattice(*np.transpose(spans))
    np.testing.assert_allclose(lattice.marginals(scores), expected)
    assert sorted(lattice.best(scores.max(1))) == [
        n for n, _ in labelings[weights.argmax()][0]
    ]


def test_predicts_span_boundaries_and_kinds_on_unseen_examples(spark, model):
    rng = random.Random(1)
    examples = [
        make_example(random_text(rng, 9, "qrstuvwxyz").split(), rng) for _ in range(500)
    ]
    rows = collect_sorted(model.find(documents(spark, [line for line, _ in examples])))
    predicted = [{tuple(span.values())[:3] for span in row["spans"]} for row in rows]
    assert (
        np.mean(
            [
                spans == set(expected)
                for spans, (_, expected) in zip(predicted, examples)
            ]
        )
        > 0.97
    )


def test_crf_redacts_pii_missed_by_patterns_without_false_positives(spark, model):
    redactions = {
        "😀\nring (555) 010-4477 today": "😀\nring [PHONE] today",
        "ask jane [at] example [dot] org first": "ask [EMAIL] first",
        "to muñoz.12@mail.example.com, please": "to [EMAIL], please",
        "paid 4111111111111111 5500005555555559 twice": "paid [CARD] [CARD] twice",
        "SSN: 000-12-3456 from 192.0.2.44.": "SSN: [SSN] from [IP].",
        f'token = "{"0a1b2c3d4e" * 4}"': 'token = "[SECRET]"',
    }
    clean_texts = [
        "Version 2.0 came on 2021-03-04 at 12:30 for $19.99.",
        "order 4111111111111112",
        "a dot",
    ]
    rows = collect_sorted(model.redact(documents(spark, [*redactions, *clean_texts])))
    assert [row["text"] for row in rows] == [*redactions.values(), *clean_texts]


def test_redacts_alphabetic_secrets_and_preserves_ordinary_words(spark, model):
    # These secrets are synthetic.
    rng = random.Random(2)
    templates = [
        'token = "{}"',
        "token = {}",
        "api_key={}",
        "Bearer {}",
        "use {} now",
        "step 2: {}",
    ]
    redactions = {
        template.format(
            "".join(rng.choices(string.ascii_letters, k=length))
        ): template.format("[SECRET]")
        for template in templates
        for length in (24, 40)
    }
    redactions |= {
        f"token = {'0a1b2c3d4e' * 4}": "token = [SECRET]",
        "api_key=qWxRtZpLmKvB": "api_key=[SECRET]",
        f"secret: {'qwxrtzpl' * 3}": "secret: [SECRET]",
        "password = 'moonbeam'": "password = '[SECRET]'",
        f"use ghp_{'qWxRtZpLm' * 4} now": "use [SECRET] now",
    }
    clean_texts = [
        "Die Donaudampfschifffahrtsgesellschaft fährt.",
        "an AbstractSingletonProxyFactoryBean for internationalization",
        "the bearer of a token of the secret garden",
        "my secret: always sort by key=len",
        "这是一个没有空格也没有任何秘密的很长很长的中文句子",
    ]
    rows = collect_sorted(model.redact(documents(spark, [*redactions, *clean_texts])))
    assert [row["text"] for row in rows] == [*redactions.values(), *clean_texts]


def test_redact_handles_edge_cases_and_conflicting_columns(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "@",
        "7" * 300_000,
        "a" * 300_000 + "@",
        EDGE_CASE_TEXTS[-1] + "a@example.com",
    ]
    docs = documents(spark, texts, spans="mine")
    rows = collect_sorted(model.redact(docs.union(docs)))
    assert rows[::2] == rows[1::2] and rows[0]["spans"] == "mine"
    assert [row["text"] for row in rows[::2]] == [
        *texts[:-1],
        EDGE_CASE_TEXTS[-1] + "[EMAIL]",
    ]


def test_empty_training_set_yields_only_pattern_matches(spark):
    empty_df = documents(spark, [])
    untrained_model = PiiModel.fit(generate_training_examples(empty_df))
    [row] = collect_sorted(
        untrained_model.find(documents(spark, ["(555) 010-4477 192.0.2.1"]))
    )
    assert row["spans"] == [{"kind": "ip", "start": 15, "end": 24, "learned": False}]
    assert collect_sorted(untrained_model.redact(empty_df)) == []


def test_sample_report_includes_every_pattern_match(spark, sample):
    docs = collect_sorted(read_corpus_table(spark, sample, "documents"))
    for doc, row in zip(
        docs, collect_sorted(personal_data(spark, sample)), strict=True
    ):
        expected = [
            f"{kind}:{start}:{end}"
            for kind, start, end in by_plain_patterns(doc["text"])
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row["n_email"] + row["n_ip"] + row["n_card"] + row["n_phone"] == len(
            expected
        )
        assert [
            span for span in row["spans"].split(",") if span in expected
        ] == expected
