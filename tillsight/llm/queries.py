"""Queries that run the corpus operators on a folder of Parquet tables and return compact reports.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality), ``benchmark`` (item_id, text), ``conversations`` (conv_id, turn, role, text) and ``pages``
(page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.capture_index import build_capture_index
from tillsight.llm.chat import format_chats
from tillsight.llm.decontamination import mark_contamination
from tillsight.llm.frames import settle
from tillsight.llm.jaccard import JaccardSettings, link_similar
from tillsight.llm.language import LanguageModel
from tillsight.llm.mixing import Mixture, document_sizes, assign_cyclic_weights
from tillsight.llm.pii import PiiModel, generate_training_examples
from tillsight.llm.pii_patterns import PATTERN_KINDS
from tillsight.llm.quality import QualityModel, text_features
from tillsight.llm.suffix_dedup import remove_repeats
from tillsight.llm.warc import read_archives, write_archives
from tillsight.sources.folders import generate_scratch_path

QUALITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{table_name}.parquet")


def is_held_out() -> Column:
    """Flag a deterministic 25% holdout of the documents, which no model is trained on."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality probability and whether it meets ``QUALITY_THRESHOLD``."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    labels = read_corpus_table(spark, corpus_dir, "labels")
    labels = labels.select("doc_id", F.col("quality").alias("label"))
    features_df = settle(docs.select("doc_id", text_features("text").alias("features")))
    model = QualityModel.fit(features_df.filter(~is_held_out()).join(labels, "doc_id"))
    score = model.score("features").alias("score")
    scored_df = features_df.select("doc_id", is_held_out().alias("held_out"), score)
    return scored_df.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's primary language, confidence score and language proportions."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    predictions = LanguageModel.fit(docs.filter(~is_held_out())).identify(docs)
    held_out = is_held_out().alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "languages")


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the word count sampled from each document (``taken``) for a corpus-sized mixture."""
    sizes = document_sizes(read_corpus_table(spark, corpus_dir, "documents"))
    mixture_df = Mixture.plan(
        sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    ).assign(sizes)
    n_sampled = (F.col("size") * F.col("copies")).alias("taken")
    return mixture_df.select(
        "doc_id", "size", "source_size", "target", n_sampled, "copies", "source"
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and edit distances."""
    docs = read_corpus_table(spark, corpus_dir, "documents").select("doc_id", "text")
    return mark_contamination(
        docs, read_corpus_table(spark, corpus_dir, "benchmark")
    ).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").alias("n_items"),
        F.array_min("matches.edits").alias("least_edits"),
        "matches",
    )


def formatted_chats(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Format each conversation as ChatML and list the edits that made its role sequence valid."""
    return format_chats(read_corpus_table(spark, corpus_dir, "conversations"))


def similar_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity over four-word shingles."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    return link_similar(docs, JaccardSettings(width=4, percent=85)).drop("n_rows")


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 200-byte substrings and hash the remaining bytes."""
    docs = read_corpus_table(spark, corpus_dir, "documents").select("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeats(docs).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count and hash PII pattern matches per document, and list all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    docs = read_corpus_table(spark, corpus_dir, "documents")
    pattern_spans = F.filter("spans", lambda span: ~span["learned"])
    return (
        PiiModel.fit(generate_training_examples(docs))
        .find(docs)
        .select(
            "doc_id",
            *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
            F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
            format_spans(F.col("spans")).alias("spans"),
        )
    )


def archived_pages(
    spark: SparkSession, corpus_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, read them back, and index the captures by URL key and time."""
    pages = read_corpus_table(spark, corpus_dir, "pages").select(
        "page_id", "url", "html"
    )
    manifest = write_archives(
        pages, output_dir or generate_scratch_path(spark, "archives")
    )
    return build_capture_index(read_archives(manifest, with_payload=False)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
        "capture_no",
        "n_captures",
    )
