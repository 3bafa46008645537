import random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import collect_sorted, documents, random_text
from tillsight.llm import hot_keys, mixing
from tillsight.llm.capture_index import build_capture_index
from tillsight.llm.components import connected_components
from tillsight.llm.fingerprints import answer_span_queries
from tillsight.llm.hot_keys import skew_join
from tillsight.llm.jaccard import JaccardSettings, link_similar
from tillsight.llm.suffix_dedup import remove_repeats
from tillsight.llm.warc import read_archives, write_archives
from tillsight.sources.tables import create_small_dataframe


@pytest.fixture
def tiny_parts(monkeypatch):
    monkeypatch.setattr(hot_keys, "PART_ROWS", 4)
    monkeypatch.setattr(hot_keys, "ROWS_PER_PROBE", 1)


def test_skew_join_spreads_hot_key_across_partitions_without_broadcast_or_aqe(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 23)
    n_rows = 6 * hot_keys.PART_ROWS
    skewed_df = session.range(n_rows).withColumn("key", F.least("id", F.lit(9)))
    joined_df = skew_join(skewed_df, session.range(10).toDF("key"), ["key"], "id")
    partition_counts = dict(joined_df.groupBy(F.spark_partition_id()).count().collect())
    assert (
        sum(partition_counts.values()) == n_rows
        and max(partition_counts.values()) < n_rows / 2
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_matches_regular_join(spark, tiny_parts, how):
    keys = ["hot"] * 30 + ["hot and unknown"] * 20 + ["rare", "rare", "unknown"]
    skewed_df = create_small_dataframe(spark, enumerate(keys), "id long, key string")
    lookup_rows = [("hot", 1), ("hot", 2), ("rare", 3), ("unused", 4)]
    lookup_df = create_small_dataframe(spark, lookup_rows, "key string, value int")
    expected = skewed_df.join(lookup_df, "key", how)
    actual = skew_join(skewed_df, lookup_df, ["key"], "id", how)
    assert sorted(actual.columns) == sorted(expected.columns)
    assert sorted(actual.select(expected.columns).collect()) == sorted(
        expected.collect()
    )


def test_salting_preserves_duplicate_and_near_duplicate_links(spark, tiny_parts):
    rng = random.Random(0)
    duplicate_text, template, unique_text = (random_text(rng, 80) for _ in range(3))
    texts = (
        [duplicate_text] * 12
        + [f"{template} end{n}" for n in range(12)]
        + [None] * 6
        + [unique_text]
    )
    rows = collect_sorted(
        link_similar(documents(spark, texts), JaccardSettings(panel_rows=5))
    )
    expected = [(0, 11)] * 12 + [(12, 11)] * 12 + [(n, 0) for n in range(24, 31)]
    assert [(row["component_id"], row["n_links"]) for row in rows] == expected


def test_salted_star_graph_forms_single_component(spark, tiny_parts):
    edges = create_small_dataframe(
        spark, [(1, 0), *((n, 1) for n in range(2, 30))], "a long, b long"
    )
    assert dict(connected_components(edges).collect()) == dict.fromkeys(range(1, 30), 0)


def test_salted_dedup_removes_all_duplicates_and_repeated_passages(spark, tiny_parts):
    rng, markers = random.Random(1), "ABCDEFGHIJKL"
    duplicate_text, passage, unique_text = (random_text(rng, 60) for _ in range(3))
    texts = (
        [duplicate_text] * 12
        + [marker + passage + marker for marker in markers]
        + [unique_text]
    )
    deduplicated = [
        row["kept"].decode()
        for row in collect_sorted(remove_repeats(documents(spark, texts)))
    ]
    assert deduplicated == [""] * 12 + [2 * marker for marker in markers] + [
        unique_text
    ]


def test_salted_payload_and_url_keep_single_response_and_capture_history(
    spark, tiny_parts, out
):
    # Synthetic pages.
    rows = [(n, "https://example.com/", "x" * 200) for n in range(20)] + [
        (20, None, "y" * 200)
    ]
    pages = create_small_dataframe(spark, rows, "page_id long, url string, html string")
    captures = collect_sorted(
        build_capture_index(read_archives(write_archives(pages, out))), "page_id"
    )
    assert [row["refers_to"] for row in captures] == [None] + [0] * 19 + [None]
    capture_positions = [(row["capture_no"], row["n_captures"]) for row in captures]
    assert capture_positions == [(n + 1, 20) for n in range(20)] + [(1, 1)]


def test_mix_is_unchanged_when_quotas_exceed_broadcast_limit(
    spark, tiny_parts, monkeypatch
):
    sources = ["hot", None, "hot", None, "rare", "unplanned"]
    rows = [
        (n, sources[n % 6 if n < 12 else n % 4], "mine", "mine", "mine")
        for n in range(300)
    ]
    schema = "doc_id long, source string, key string, salt string, `a.b` string"
    docs = create_small_dataframe(spark, rows, schema)
    sizes = docs.filter(~F.col("source").eqNullSafe("unplanned")).withColumn(
        "size", F.lit(5)
    )
    mixture = mixing.Mixture.plan(sizes, mixing.assign_cyclic_weights(sizes, (5, 2, 1)))
    expected = collect_sorted(mixture.assign(docs))
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", 0)
    with patch.object(
        hot_keys, "join_in_parts", wraps=hot_keys.join_in_parts
    ) as salted_join_spy:
        assert collect_sorted(mixture.assign(docs)) == expected
    assert salted_join_spy.call_count == 1


def test_span_queries_on_hot_document_use_salted_joins(spark, tiny_parts):
    texts = [(0, "ab" * 200), (1, "abax"), (None, "ab")]
    docs = create_small_dataframe(spark, texts, "doc_id long, text string")
    rows = [(0, start, [1, None, 7][start % 3], 0, 2) for start in range(300)]
    schema = (
        "left_id int, left_start long, right_id long, right_start long, length long"
    )
    with patch.object(
        hot_keys, "join_in_parts", wraps=hot_keys.join_in_parts
    ) as salted_join_spy:
        results = collect_sorted(
            answer_span_queries(create_small_dataframe(spark, rows, schema), docs),
            "left_start",
        )
    assert [row["common_extension"] for row in results] == [
        3 * (n % 6 == 0) for n in range(300)
    ]
    assert salted_join_spy.call_count == 2
