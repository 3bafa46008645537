"""Tests for WARC archives and the capture index. All pages are synthetic."""

import gzip
import hashlib
import random
from datetime import datetime, timedelta
from itertools import accumulate, groupby
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F

from tests.llm.corpus import collect_sorted
from tillsight.llm.capture_index import build_capture_index, loser_tree_merge, url_key
from tillsight.llm.queries import archived_pages, read_corpus_table
from tillsight.llm.warc import UNKNOWN_TIME, read_archives, write_archives
from tillsight.sources.tables import create_small_dataframe

PAGES_SCHEMA = "page_id long, url string, html string, captured_at timestamp_ntz"
CAPTURE_TIME = datetime(2025, 3, 9, 12, 0, 0, 250)


def test_round_trip_preserves_pages_and_stores_duplicates_as_revisits(spark, out):
    duplicate_html = "é" * 50
    short_html = "x" * 99
    warc_like_html = "\r\n\r\nWARC/1.1\r\n\0" + "long " * 300_000
    html_bodies = [
        duplicate_html,
        short_html,
        warc_like_html,
        duplicate_html,
        short_html,
        None,
        "",
        duplicate_html,
    ]
    rows = [
        (n, f"http://example.com/{n}", html, CAPTURE_TIME)
        for n, html in enumerate(html_bodies)
    ]
    rows += [
        rows[0],
        rows[3],
        (None, "http://example.com/é <a>\r\nX: 1", duplicate_html, None),
        (9, None, "", CAPTURE_TIME),
    ]
    pages = (
        create_small_dataframe(spark, rows, PAGES_SCHEMA)
        .repartition(2)
        .withColumn("digest", F.lit("clash"))
    )
    manifest = write_archives(pages, out, archive_bytes=900)
    captures = collect_sorted(read_archives(manifest), "page_id")
    assert manifest.count() > 2 and len(captures) == len(rows)
    for page, capture in zip(collect_sorted(pages, "page_id"), captures):
        payload = (page["html"] or "").encode()
        is_revisit = page["page_id"] in (3, 7)
        expected = ("revisit", 0, None) if is_revisit else ("response", None, payload)
        assert (
            capture["record_type"],
            capture["refers_to"],
            capture["payload"],
        ) == expected
        assert capture["payload_bytes"] == len(payload)
        assert capture["payload_digest"] == hashlib.sha256(payload).hexdigest()
        assert capture["captured_at"] == (page["captured_at"] or UNKNOWN_TIME)
        gzip_member = Path(capture["archive"]).read_bytes()[capture["offset"] :][
            : capture["length"]
        ]
        assert f"\r\nWARC-Target-URI: {capture['url']}\r\n".encode() in gzip.decompress(
            gzip_member
        )
    expected_urls = ["about:blank", "http://example.com/%C3%A9%20%3Ca%3E%0D%0AX:%201"]
    assert [capture["url"] for capture in captures[-2:]] == expected_urls


def test_rejects_existing_output_and_corrupt_archives(spark, out):
    pages = create_small_dataframe(
        spark, [(1, "http://example.com", "original", CAPTURE_TIME)], PAGES_SCHEMA
    )
    manifest = write_archives(pages, out)
    with pytest.raises(AnalysisException):
        write_archives(pages, out)
    archive = Path(manifest.first().archive)
    original = archive.read_bytes()
    # Deliberately corrupt the payload so that it no longer matches its digest.
    tampered = gzip.compress(
        gzip.decompress(original).replace(b"original", b"tampered")
    )
    for corrupt_bytes, message in (
        (original[:-9], "ends inside"),
        (tampered, "match its digest"),
    ):
        archive.write_bytes(corrupt_bytes)
        with pytest.raises(PythonException, match=message):
            read_archives(manifest).collect()


def test_url_key_canonicalizes_urls(spark):
    expected = {
        "https://www.Example.com:443/a/?y=2&x=1#top": "com,example)/a?x=1&y=2",
        "http://user@blog.example.com:8080": "com,example,blog:8080)/",
        "example.org/a b": "org,example)/a%20b",
        None: ")/",
    }
    urls = create_small_dataframe(spark, [(url,) for url in expected], "url string")
    assert dict(urls.select("url", url_key("url")).collect()) == expected


@pytest.mark.parametrize("n_runs", [0, 1, 2, 5, 16, 37])
def test_loser_tree_merge_is_stable(n_runs):
    rng = random.Random(n_runs)
    runs = [sorted(rng.choices(range(20), k=rng.randrange(9))) for _ in range(n_runs)]
    keys = sum(runs, [])
    bounds = list(accumulate(map(len, runs), initial=0))
    assert list(loser_tree_merge(keys, bounds)) == sorted(
        range(len(keys)), key=keys.__getitem__
    )


def test_capture_index_is_globally_sorted_when_hot_key_spans_ranges(spark):
    rng = random.Random(0)
    urls = ["http://example.com/hot"] * 20 + [
        None,
        *(f"example.com/hot{'é!'[n % 2] * n}" for n in range(30)),
    ]
    timestamps = [
        None,
        *(CAPTURE_TIME + timedelta(hours=hours) for hours in range(-12, 12)),
    ]
    rows = [
        (
            rng.choice([None, *range(-9, 9)]),
            rng.choice(urls),
            "",
            rng.choice(timestamps),
        )
        for _ in range(600)
    ]
    captures = create_small_dataframe(spark, rows + rows[:9], PAGES_SCHEMA).repartition(
        5
    )
    captures = captures.withColumns({"position": F.lit("old"), "key": F.lit("mine")})
    index = collect_sorted(build_capture_index(captures, range_captures=50), "position")
    sort_keys = [
        (
            row["url_key"],
            row["captured_at"] or datetime.min,
            row["page_id"] is not None,
            row["page_id"] or 0,
        )
        for row in index
    ]
    assert sort_keys == sorted(sort_keys) and [
        row["position"] for row in index
    ] == list(range(609))
    for _, url_captures in groupby(index, lambda row: row["url_key"]):
        actual = [
            (row["capture_no"], row["n_captures"], row["key"]) for row in url_captures
        ]
        assert actual == [(n + 1, len(actual), "mine") for n in range(len(actual))]


def test_handles_empty_input(spark, out):
    manifest = write_archives(create_small_dataframe(spark, [], PAGES_SCHEMA), out)
    assert (
        manifest.collect()
        == build_capture_index(read_archives(manifest)).collect()
        == []
    )


def test_round_trip_preserves_all_sample_pages(spark, sample):
    expected_df = read_corpus_table(spark, sample, "pages").select(
        "page_id", F.sha2("html", 256)
    )
    actual_df = archived_pages(spark, sample).select("page_id", "payload_digest")
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())
