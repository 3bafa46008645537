import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted, documents, random_text
from tillsight.llm.additive_model import AdditiveModel, BoostingSettings
from tillsight.llm.frames import bounded_sample
from tillsight.llm.quality import FEATURES, QualityModel, text_features
from tillsight.llm.queries import is_held_out, quality_scores, read_corpus_table


def test_text_features_match_hand_computed_values(spark):
    docs = documents(spark, ["Buy buy buy now!\nok 42.\nok 42.", None, " \n "])
    text_row, *blank_rows = collect_sorted(
        docs.withColumn("features", text_features("text"))
    )
    features = dict(zip(FEATURES, text_row["features"]))
    expected = {
        "mean_word_length": 23 / 8,
        "capital_share": 1 / 23,
        "digit_share": 4 / 23,
        "symbol_ended_word_share": 1 / 8,
        "distinct_word_share": 5 / 8,
        "commonest_word_share": 2 / 8,
        "echoed_word_share": 1 / 8,
        "finished_line_share": 2 / 3,
        "distinct_line_share": 2 / 3,
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)
    assert not any(value for row in blank_rows for value in row["features"])


def test_learning_xor_requires_pairwise_interaction():
    features = np.random.default_rng(0).random((4000, 5))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(float)

    def fit_and_evaluate(n_pairs):
        model = AdditiveModel.fit(
            features[:3000], labels[:3000], BoostingSettings(pairs=n_pairs)
        )
        return model, np.mean(
            (model.probability(features[3000:]) > 0.5) == labels[3000:]
        )

    model, accuracy = fit_and_evaluate(1)
    assert (1, 3) in model.tables and accuracy > 0.95 and fit_and_evaluate(0)[1] < 0.6


def test_score_is_sigmoid_of_summed_lookup_table_log_odds(spark):
    rng = random.Random(0)
    texts = [random_text(rng, 30) + " $$$" * 20 * (i % 2) for i in range(60)]
    examples = documents(spark, [*texts, *EDGE_CASE_TEXTS], score="clash").withColumns(
        {
            "features": text_features("text"),
            "label": F.expr("if(doc_id < 60, 1 - doc_id % 2, null)"),
        }
    )
    model = QualityModel.fit(examples.union(examples))
    rows = collect_sorted(examples.withColumn("score", model.score("features")))
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert [round(row["score"]) for row in rows[:60]] == [1, 0] * 30
    feature_values = dict(zip(FEATURES, rows[0]["features"]))
    contributions = {}
    for names, upper_bounds, log_odds in model.lookup_tables(spark).collect():
        if all(
            feature_values[name] <= bound for name, bound in zip(names, upper_bounds)
        ):
            contributions.setdefault(tuple(names), log_odds)
    assert rows[0]["score"] == pytest.approx(
        1 / (1 + np.exp(-sum(contributions.values())))
    )


def test_empty_training_set_yields_neutral_score(spark):
    empty_df = documents(spark, []).withColumns(
        {"features": text_features("text"), "label": F.lit(1)}
    )
    score = QualityModel.fit(empty_df).score(text_features("text"))
    assert documents(spark, ["a", None]).select(score).distinct().collect() == [(0.5,)]
    assert empty_df.select(score).collect() == []


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    first_df, second_df = (
        bounded_sample(spark.range(0, 9000, 1, n), F.xxhash64("id"), 50) for n in (1, 7)
    )
    assert first_df.collect() == second_df.collect() and first_df.count() == 50


def test_classifies_held_out_documents_without_label_leakage(spark, sample, tmp_path):
    labels = read_corpus_table(spark, sample, "labels")
    scores = quality_scores(spark, sample)
    held_out_rows = collect_sorted(scores.filter("held_out").join(labels, "doc_id"))
    assert np.mean([row["predicted"] == row["quality"] for row in held_out_rows]) > 0.95
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    flipped_label = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert collect_sorted(quality_scores(spark, str(tmp_path))) == collect_sorted(
        scores
    )
