import random
import re

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    apply_random_edits,
    random_text,
)
from tillsight.llm import decontamination
from tillsight.llm.decontamination import (
    MatchSettings,
    drop_contaminated,
    mark_contamination,
)
from tillsight.llm.queries import benchmark_contamination, read_corpus_table
from tillsight.sources.tables import create_small_dataframe

# Synthetic benchmark question.
QUESTION = (
    "Which river flows through the old town of Quellhausen, and where does it rise?"
)


def benchmark(spark, items):
    return create_small_dataframe(spark, items, "item_id long, text string")


def least_edits(passage, text):
    """Return the minimum edit distance from ``passage`` to any substring of ``text`` (full DP)."""
    row = [0] * (len(text) + 1)
    for passage_char in passage:
        prev_row, row = row, [row[0] + 1]
        for i, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (passage_char != text_char),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@pytest.mark.parametrize("shard_chars, hits_at_once", [(10_000, 2**20), (150, 40)])
def test_filter_has_no_false_negatives(spark, monkeypatch, shard_chars, hits_at_once):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng, alphabet = random.Random(0), "abcé"
    settings = MatchSettings(40, 12, 0.15, 4, shard_chars)

    def random_string(max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))

    items = [
        "ab" * 15,
        *("".join(rng.choices(alphabet, k=n)) for n in (12, 20, 27, 34, 40, 40)),
    ]
    variants = (
        "".join(apply_random_edits(rng, rng.choice(items), rng.randint(0, 9), alphabet))
        for _ in range(150)
    )
    texts = [random_string(25) + variant + random_string(3) for variant in variants]
    marked = mark_contamination(
        documents(spark, texts), benchmark(spark, enumerate(items)), settings
    )
    for row in collect_sorted(marked):
        distances = [
            (n, least_edits(item, row["text"])) for n, item in enumerate(items)
        ]
        expected = [(n, d) for n, d in distances if d <= len(items[n]) * 15 // 100]
        assert [
            (match["item_id"], match["edits"]) for match in row["matches"]
        ] == expected
        for item_id, start, end, edits in map(dict.values, row["matches"]):
            assert least_edits(items[item_id], row["text"][start:end]) == edits


def min_passage_edit_distance(item, text, width):
    """Return the minimum ``least_edits`` over all passages of ``item``, one array column each."""
    passages = np.lib.stride_tricks.sliding_window_view(np.array(list(item)), width)
    text_chars = np.array(list(text))[:, None]
    offsets = np.arange(len(text) + 1)[:, None]
    row = np.zeros((len(text) + 1, len(passages)), int)
    for passage_chars in passages.T:
        row = np.vstack(
            (
                row[0] + 1,
                np.minimum(row[:-1] + (passage_chars != text_chars), row[1:] + 1),
            )
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


@pytest.mark.parametrize(
    "settings", [MatchSettings(), MatchSettings(40, 12, 0.15, 4, 300)]
)
def test_fuzzy_passage_search_in_long_items_matches_brute_force(spark, settings):
    rng = random.Random(2)
    alphabet = "abcé"
    width = settings.passage_chars

    def random_string(length):
        return "".join(rng.choices(alphabet, k=length))

    def make_edited_excerpt(item):
        offset = rng.randint(0, len(item) - width)
        excerpt = item[offset : offset + width + rng.randint(-5, 15)]
        return "".join(
            apply_random_edits(rng, excerpt, rng.randint(0, width // 5), alphabet)
        )

    items = [
        random_string(width + 1),
        random_string(190),
        random_string(260),
        random_string(7) * 25,
    ]
    texts = [
        random_string(rng.randint(0, 25))
        + make_edited_excerpt(rng.choice(items))
        + random_string(3)
        for _ in range(60)
    ]
    docs = documents(spark, texts)
    rows = collect_sorted(
        mark_contamination(docs, benchmark(spark, enumerate(items)), settings)
    )
    for row in rows:
        distances = enumerate(
            min_passage_edit_distance(item, row["text"], width) for item in items
        )
        expected = [(n, d) for n, d in distances if d <= settings.edit_budget(width)]
        assert [
            (match["item_id"], match["edits"]) for match in row["matches"]
        ] == expected
        for item_id, start, end, edits in map(dict.values, row["matches"]):
            assert (
                min_passage_edit_distance(items[item_id], row["text"][start:end], width)
                == edits
            )
    assert {bool(row["matches"]) for row in rows} == {True, False}


def test_finds_verbatim_passage_at_every_offset(spark):
    item = "".join(random.Random(3).choices("abcdefghijklmnop", k=2300))
    docs = documents(
        spark,
        [item[offset : offset + 100] for offset in range(len(item) - 99)] + [item[:89]],
    )
    *passage_rows, too_short = collect_sorted(
        mark_contamination(docs, benchmark(spark, [(5, item)]))
    )
    expected = [{"item_id": 5, "start": 0, "end": 100, "edits": 0}]
    assert [row["doc_id"] for row in passage_rows if row["matches"] != expected] == []
    assert too_short["matches"] == []


def test_ignores_case_and_punctuation_and_reports_original_offsets(spark):
    obfuscated = re.sub(r"\W+", " -- ", QUESTION[:-1]).upper()
    docs = documents(spark, [f"😀  See: {obfuscated}!"])
    [row] = collect_sorted(mark_contamination(docs, benchmark(spark, [(7, QUESTION)])))
    assert row["matches"] == [
        {"item_id": 7, "start": 8, "end": 8 + len(obfuscated), "edits": 0}
    ]


def test_finds_excerpt_of_long_item_without_matching_across_documents(spark):
    item = random_text(random.Random(1), 120)
    docs = (
        documents(spark, [item[170:330], QUESTION[:40], QUESTION[40:]])
        .coalesce(1)
        .sort("doc_id")
    )
    clean_docs = drop_contaminated(docs, benchmark(spark, [(0, item), (1, QUESTION)]))
    assert collect_sorted(clean_docs) == collect_sorted(docs)[1:]


def test_handles_edge_case_rows_and_column_collisions(spark):
    items = [
        (None, QUESTION),
        (None, QUESTION),
        (1, None),
        (2, ""),
        (3, "word word"),
        (4, "z" * 500),
    ]
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1] + QUESTION, "z" * 30_000]
    docs = documents(spark, texts, matches="mine", found="mine")
    rows = collect_sorted(mark_contamination(docs.union(docs), benchmark(spark, items)))
    assert rows[::2] == rows[1::2] and rows[0]["found"] == "mine"
    matched_ids = [[match["item_id"] for match in row["matches"]] for row in rows[::2]]
    assert matched_ids == [[]] * len(EDGE_CASE_TEXTS) + [[None], [4]]
    assert (
        collect_sorted(drop_contaminated(docs, benchmark(spark, items)))
        == collect_sorted(docs)[:-2]
    )


def test_handles_empty_input(spark):
    assert (
        drop_contaminated(documents(spark, [QUESTION]), benchmark(spark, [])).count()
        == 1
    )
    assert (
        collect_sorted(
            mark_contamination(documents(spark, []), benchmark(spark, [(1, QUESTION)]))
        )
        == []
    )


def test_flags_all_verbatim_items_in_sample_data_with_few_extra_matches(spark, sample):
    items = read_corpus_table(spark, sample, "benchmark").collect()
    docs = collect_sorted(read_corpus_table(spark, sample, "documents"))
    verbatim_ids = {
        doc["doc_id"] for doc in docs if any(item.text in doc["text"] for item in items)
    }
    flagged_ids = {
        row["doc_id"]
        for row in collect_sorted(benchmark_contamination(spark, sample))
        if row["n_items"]
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids - verbatim_ids) <= 2
    )
