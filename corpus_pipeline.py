"""From raw documents to a training mix, in five stages.

Each stage takes the SparkSession, the current documents DataFrame and the input data directory.
All stages except the last preserve the input columns. Documents have nullable doc_id, text, lang,
source and n_chars columns. Extra columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.decontamination import drop_contaminated
from tillsight.llm.frames import settle, working_tables
from tillsight.llm.jaccard import drop_near_duplicates
from tillsight.llm.language import LanguageModel
from tillsight.llm.mixing import Mixture, document_sizes, assign_cyclic_weights
from tillsight.llm.pii import PiiModel, generate_training_examples
from tillsight.llm.queries import SOURCE_WEIGHTS, read_corpus_table
from tillsight.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents identified as being in the languages labelled in the ``lang`` column.

    Rows whose text is null or contains no letters are dropped. If there is no labelled text to
    train the model on, the input is returned unchanged.
    """
    model = LanguageModel.fit(docs)
    return model.keep_identified(docs) if model.languages else docs


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest ID per near-duplicate cluster.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 80%.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a passage from the benchmark table. Empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``. No rows are dropped."""
    redacted = PiiModel.fit(generate_training_examples(docs)).redact(docs)
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to match its weight. ``copy`` indexes repeated rows."""
    sizes = document_sizes(docs)
    return Mixture.plan(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS)).take(docs)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_quotes),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing intermediate results to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = PIPELINE_STAGES
    with working_tables(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return settle(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "folder", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the mix")
    given = parser.parse_args()
    run(build_session(), given.folder).write.parquet(given.output)
