"""Tests for the corpus pipeline. All documents and the email address are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import collect_sorted, random_text
from tillsight.llm.frames import settle
from tillsight.sources.tables import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = ("score", "matches", "spans", "size", "target", "component_id")
BENCHMARK_ITEM = random_text(random.Random(9), 30)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    benchmark_df = create_small_dataframe(
        spark, [(0, BENCHMARK_ITEM), (1, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(path / "benchmark.parquet"))
    create_small_dataframe(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(path / "documents.parquet")
    )
    return str(path)


def test_each_stage_affects_only_its_target_rows(spark, folder):
    rng = random.Random(0)
    texts = {n: random_text(rng, 200) for n in range(60)}
    texts |= {60: None, 61: "", 62: "12 + 34", 63: texts[0], 64: texts[1] + " abc"}
    texts |= {
        65: f"{random_text(rng, 90)} {BENCHMARK_ITEM}",
        66: "mail abe@example.com back",
        None: random_text(rng, 99),
    }
    rows = [
        (n, text, "aa", ["a", "b", None][(n or 0) % 3], None)
        for n, text in texts.items()
    ]
    rows += [rows[2], (67, random_text(rng, 100_000), None, "b", None)]
    docs = create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
    )
    *filter_stages, (_, mix_stage) = corpus_pipeline.PIPELINE_STAGES
    for (_, stage), dropped_ids in zip(
        filter_stages, [[60, 61, 62], [2, 63, 64], [65], []], strict=True
    ):
        input_docs, docs = docs, settle(stage(spark, docs, folder))
        input_counts, output_counts = (
            Counter(row["doc_id"] for row in collect_sorted(df))
            for df in (input_docs, docs)
        )
        assert (
            input_counts == output_counts + Counter(dropped_ids)
            and docs.dtypes == input_docs.dtypes
        )
    redacted = {
        row["doc_id"]: (row["text"], row["n_chars"]) for row in collect_sorted(docs)
    }
    assert redacted[66] == ("mail [EMAIL] back", 17) and redacted[5] == (
        texts[5],
        len(texts[5]),
    )
    mixed_rows = collect_sorted(mix_stage(spark, docs, folder))
    assert Counter(row["doc_id"] for row in mixed_rows)[0] == 3
    assert {row[name] for row in mixed_rows for name in CONFLICTING_COLUMNS} == {"mine"}


def test_redaction_needs_only_one_python_worker_per_task(spark, folder, capsys):
    docs = create_small_dataframe(
        spark, [(1, "mail abe@example.com back", "aa", "a", 25)], DOCUMENTS_SCHEMA
    )
    redacted_df = corpus_pipeline.redact_personal_data(spark, settle(docs), folder)
    redacted_df.explain()
    assert capsys.readouterr().out.count("EvalPython") == 1
    assert redacted_df.first().text == "mail [EMAIL] back"


def test_language_filter_preserves_unlabeled_corpus(spark, folder):
    docs = create_small_dataframe(
        spark, [(1, "some words", None, "a", 10)], DOCUMENTS_SCHEMA
    )
    assert (
        corpus_pipeline.keep_known_languages(spark, docs, folder).collect()
        == docs.collect()
    )


def test_pipeline_handles_empty_corpus(spark, folder):
    result_df = corpus_pipeline.run(spark, folder)
    assert result_df.columns == ["doc_id", "text", "lang", "source", "n_chars", "copy"]
    assert result_df.collect() == []
