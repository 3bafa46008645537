import random

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted, documents, random_text
from tillsight.llm.language import LanguageModel
from tillsight.llm.queries import document_languages, read_corpus_table
from tillsight.sources.tables import create_small_dataframe

# Synthetic languages with overlapping alphabets.
LETTERS_BY_LANGUAGE = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "ijklmnöp"}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (lang, random_text(rng, 3000 - 500 * n, LETTERS_BY_LANGUAGE[lang]))
        for n, lang in enumerate(LETTERS_BY_LANGUAGE)
    ]
    rows += [(None, "unlabelled"), ("dd", None), ("dd", "123")]
    return LanguageModel.fit(
        create_small_dataframe(spark, rows, "lang string, text string")
    )


def test_fit_ignores_rows_without_labels_or_letters(model):
    assert model.languages == ("aa", "bb", "cc")


def test_identifies_languages_and_proportions_in_multilingual_texts(spark, model):
    rng = random.Random(1)
    mixes = [{"bb": 1}, {"cc": 0.7, "aa": 0.3}, {"aa": 0.5, "bb": 0.3, "cc": 0.2}]
    texts = [
        " ".join(
            random_text(rng, int(600 * share), LETTERS_BY_LANGUAGE[lang])
            for lang, share in mix.items()
        ).upper()
        for mix in mixes
    ]
    for row, mix in zip(collect_sorted(model.identify(documents(spark, texts))), mixes):
        predicted_shares = {
            language["lang"]: language["share"] for language in row["languages"]
        }
        assert list(predicted_shares) == list(
            mix
        ) and predicted_shares == pytest.approx(mix, abs=0.03)
        assert row["score"] == pytest.approx(mix[row["lang_pred"]], abs=0.03)


def test_single_foreign_word_does_not_add_second_language(spark, model):
    text = random_text(random.Random(2), 60, LETTERS_BY_LANGUAGE["aa"]) + " mn"
    [row] = collect_sorted(model.identify(documents(spark, [text])))
    assert row["languages"] == [{"lang": "aa", "share": 1.0}]


def test_handles_edge_case_texts_duplicates_and_column_collisions(spark, model):
    docs = documents(
        spark, EDGE_CASE_TEXTS, score="old", fields="mine", **{"a.b": "dotted"}
    )
    rows = collect_sorted(model.identify(docs.union(docs)))
    assert rows[::2] == rows[1::2]
    for row, text in zip(rows[::2], EDGE_CASE_TEXTS):
        assert (row["lang_pred"] != "und") == any(map(str.isalpha, text or ""))
        assert 0 <= row["score"] <= 1 and (row["fields"], row["a.b"]) == (
            "mine",
            "dotted",
        )


def test_drops_unknown_scripts_and_excluded_languages(spark, model):
    docs = documents(
        spark, ["abc dab cab", "mnö pöm", "жук дом", None], inferred="mine"
    )
    assert collect_sorted(model.keep_identified(docs)) == collect_sorted(docs)[:2]
    assert (
        collect_sorted(model.keep_identified(docs, languages=["cc"]))
        == collect_sorted(docs)[1:2]
    )


def test_keeps_even_mixtures_of_allowed_languages(spark, model):
    rng = random.Random(3)
    mixes = [("aa", "cc"), ("aa", "bb", "cc"), ("bb",)]
    texts = [
        " ".join(random_text(rng, 300, LETTERS_BY_LANGUAGE[lang]) for lang in mix)
        for mix in mixes
    ]
    docs = documents(spark, texts)
    assert collect_sorted(model.keep_identified(docs)) == collect_sorted(docs)
    assert (
        collect_sorted(model.keep_identified(docs, languages=["aa", "cc"]))
        == collect_sorted(docs)[:2]
    )
    assert (
        collect_sorted(model.keep_identified(docs, 0.9, ["aa", "cc"]))
        == collect_sorted(docs)[:1]
    )
    assert collect_sorted(model.keep_identified(docs, languages=[])) == []


def test_handles_empty_input(spark, model):
    empty_docs = documents(spark, [], lang="aa")
    assert collect_sorted(model.identify(empty_docs)) == []
    [row] = collect_sorted(
        LanguageModel.fit(empty_docs).identify(documents(spark, ["abc"]))
    )
    assert (row["lang_pred"], row["score"], row["languages"]) == ("und", 0, [])


def test_held_out_accuracy(spark, sample):
    ground_truth = read_corpus_table(spark, sample, "documents").select(
        "doc_id", "lang"
    )
    rows = collect_sorted(
        document_languages(spark, sample)
        .filter("held_out")
        .join(ground_truth, "doc_id")
    )
    assert np.mean([row["lang_pred"] == row["lang"] for row in rows]) > 0.98
