import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted, documents
from tillsight.llm.mixing import Mixture, document_sizes, assign_cyclic_weights
from tillsight.llm.queries import source_mix
from tillsight.sources.tables import create_small_dataframe

SIZES_SCHEMA = "doc_id long, source string, size long"


def reference_capped_targets(sizes, budget):
    """Allocate the budget by weight, capping each source's target at three times its size.

    The excess is redistributed among uncapped sources until no target exceeds its cap.
    """
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining * w / sum(weights.values())
            for source, w in weights.items()
        }
        if not (
            over_cap := [
                source for source in weights if targets[source] > 3 * sizes[source]
            ]
        ):
            return targets | capped
        for source in over_cap:
            capped[source] = 3 * sizes[source]
            del weights[source]


def test_threshold_sampling_matches_hash_order_and_is_monotonic_in_budget(spark):
    rng, budgets = random.Random(0), (0.2, 1.0, 4.0)
    sources = ["hot"] * 30_000 + ["A", "b", "é", None] * 1500 + ["tiny"] * 3
    rows = [(n, source, rng.randrange(200)) for n, source in enumerate(sources)] + [
        (-1, "Z", 0)
    ]
    sizes = create_small_dataframe(spark, rows, SIZES_SCHEMA).repartition(3)
    mixture = Mixture.plan(sizes, assign_cyclic_weights(sizes, (5, 2, 1)), budgets)
    hashed = sizes.withColumn(
        "hash", F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id"), 1)
    )
    copies_by_budget = []
    for budget in budgets:
        assigned, by_source = collect_sorted(
            mixture.assign(hashed, budget), "hash"
        ), defaultdict(list)
        for row in assigned:
            by_source[row["source"]].append(row)
        totals = {
            source: sum(row["size"] for row in source_rows)
            for source, source_rows in by_source.items()
        }
        for source, target in reference_capped_targets(totals, budget).items():
            source_rows = by_source[source]
            assert (source_rows[0]["source_size"], source_rows[0]["target"]) == (
                totals[source],
                pytest.approx(target),
            )
            cumulative_sizes = accumulate(
                [row["size"] for row in source_rows] * 3, initial=0
            )
            abs_error = abs(
                sum(row["size"] * row["copies"] for row in source_rows) - target
            )
            assert abs_error == pytest.approx(
                min(abs(size - target) for size in cumulative_sizes)
            )
        copies_by_budget.append([row["copies"] for row in assigned])
    assert all(
        small <= medium <= large <= 3 for small, medium, large in zip(*copies_by_budget)
    )


def test_handles_edge_case_rows_and_column_collisions(spark):
    docs = documents(
        spark,
        EDGE_CASE_TEXTS,
        source="only",
        size="clash",
        quota="mine",
        threshold="mine",
    )
    docs = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None)))
    sizes = document_sizes(docs)
    assert [row["size"] for row in collect_sorted(sizes)[:18:2]] == [
        0,
        0,
        0,
        1,
        2,
        1,
        2,
        1,
        200_000,
    ]
    sampled = Mixture.plan(sizes, assign_cyclic_weights(sizes, [1])).take(docs)
    assert sampled.columns == [*docs.columns, "copy"]
    assert Counter(sampled.drop("copy").collect()) == Counter(docs.collect())


def test_excludes_source_without_weight(spark):
    sizes = create_small_dataframe(
        spark, [(1, "a", 10), (2, "b", 10), (3, "b", None)], SIZES_SCHEMA
    )
    weights = create_small_dataframe(
        spark, [("a", 1.0), ("absent", 9.0)], "source string, weight double"
    )
    sampled = Mixture.plan(sizes, weights).take(sizes).select("doc_id", "copy")
    assert sorted(sampled.collect()) == [(1, 0), (1, 1)]


def test_handles_empty_input(spark):
    sizes = create_small_dataframe(spark, [], SIZES_SCHEMA)
    assert (
        Mixture.plan(sizes, assign_cyclic_weights(sizes, [1])).take(sizes).collect()
        == []
    )


def test_sample_data_mix_preserves_total_size_without_python_udfs(
    spark, sample, capsys
):
    mixed = source_mix(spark, sample)
    input_size, sampled_size = mixed.agg(F.sum("size"), F.sum("taken")).first()
    mixed.explain()
    assert (
        sampled_size == pytest.approx(input_size, rel=0.02)
        and "Python" not in capsys.readouterr().out
    )
