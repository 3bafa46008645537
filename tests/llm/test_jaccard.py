import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    apply_random_edits,
    random_text,
)
from tillsight.llm import jaccard
from tillsight.llm.components import connected_components
from tillsight.llm.incidence import Panel
from tillsight.llm.jaccard import JaccardSettings, drop_near_duplicates, link_similar
from tillsight.llm.queries import read_corpus_table, similar_documents
from tillsight.sources.tables import create_small_dataframe


def brute_force_similarity(texts, width, threshold_pct):
    """Return each text's shingle count, link count and component ID by comparing all pairs."""
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized
    ]

    def is_similar(a, b):
        passes_size_filter = 100 * min(len(a), len(b)) >= threshold_pct * max(
            len(a), len(b), 1
        )
        return passes_size_filter and (100 + threshold_pct) * len(
            a & b
        ) >= threshold_pct * (len(a) + len(b))

    links = [
        [j for j, b in enumerate(shingle_sets) if i != j and is_similar(a, b)]
        for i, a in enumerate(shingle_sets)
    ]
    component_ids = {}
    for root in range(len(shingle_sets)):
        queue = [root]
        for node in queue:
            if node not in component_ids:
                component_ids[node] = root
                queue += links[node]
    return [
        (len(shingle_sets[n]), len(links[n]), component_ids[n])
        for n in range(len(shingle_sets))
    ]


def collect_link_stats(linked):
    return [
        (row["n_shingles"], row["n_links"], row["component_id"])
        for row in collect_sorted(linked)
    ]


@pytest.mark.parametrize(
    "settings",
    [JaccardSettings(4, 85), JaccardSettings(2, 60, panel_rows=3, panel_entries=150)],
)
def test_links_match_brute_force(spark, settings):
    rng = random.Random(0)
    footer = random_text(rng, 25)
    texts = [
        random_text(rng, rng.randint(1, 120)) + rng.choice(["", f"\n{footer}"])
        for _ in range(40)
    ]
    for _ in range(200):
        words = apply_random_edits(
            rng,
            rng.choice(texts[-60:]).split(),
            rng.randint(0, 3),
            ["x", "Y", "É", "é"],
        )
        texts.append(rng.choice(" \t\n").join(words))
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b",
        "A  b",
        "a",
        *(f"{footer} {n}" for n in range(20)),
    ]
    rng.shuffle(texts)
    linked = link_similar(documents(spark, texts, size="clash", row="clash"), settings)
    assert collect_link_stats(linked) == brute_force_similarity(
        texts, settings.width, settings.percent
    )


def test_shared_template_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(3)
    original_multiply = jaccard._multiply
    tile_counts = []

    def count_and_multiply(tiles, percent):
        tile_counts.append(tiles.count())
        return original_multiply(tiles, percent)

    monkeypatch.setattr(jaccard, "_multiply", count_and_multiply)
    template = random_text(rng, 50)
    texts = [template, *(f"{template} {random_text(rng, 10)}" for _ in range(600))]
    linked = link_similar(documents(spark, texts), JaccardSettings(panel_rows=10))
    assert collect_link_stats(linked) == [(46, 600, 0)] + [(56, 1, 0)] * 600
    assert tile_counts[0] < 700


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d", "a b c d e", "f g h", "f g h i"]
    linked = link_similar(documents(spark, texts), JaccardSettings(width=1, percent=80))
    assert collect_link_stats(linked) == [(4, 1, 0), (5, 1, 0), (3, 0, 2), (4, 0, 3)]


@pytest.mark.parametrize("n_columns", [60, 40_000])
def test_dense_and_sparse_overlaps_match_set_intersection_sizes(n_columns):
    rng = random.Random(1)
    left, right = (
        [rng.sample(range(n_columns), 40) for _ in range(n)] for n in (90, 70)
    )
    expected = [[len(set(a) & set(b)) for b in right] for a in left]
    np.testing.assert_array_equal(
        Panel(pa.array(left)).overlaps(Panel(pa.array(right))), expected
    )


def test_shuffled_chain_forms_single_component(spark):
    chain = random.Random(2).sample(range(-5, 60), 65)
    edges = create_small_dataframe(
        spark, [*zip(chain, chain[1:]), (70, 70), (81, 80)], "a long, b long"
    )
    expected = {node: -5 for node in range(-4, 60)} | {81: 80}
    assert dict(connected_components(edges).collect()) == expected


def test_dedup_handles_duplicate_and_null_ids(spark):
    rows = [
        (2, "a b"),
        (2, "a b"),
        (5, "A B"),
        (None, "a b"),
        (7, None),
        (8, None),
        (9, "c"),
        (9, "d"),
    ]
    docs = create_small_dataframe(
        spark,
        [(*row, "mine") for row in rows],
        "doc_id long, text string, place string",
    )
    deduplicated = collect_sorted(drop_near_duplicates(docs))
    assert [(row["doc_id"], row["place"]) for row in deduplicated] == [
        (n, "mine") for n in (2, 7, 8, 9, None)
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_sample_data_links_match_brute_force(spark, sample):
    texts = [
        row["text"]
        for row in collect_sorted(read_corpus_table(spark, sample, "documents"))
    ]
    assert collect_link_stats(
        similar_documents(spark, sample)
    ) == brute_force_similarity(texts, 4, 85)
