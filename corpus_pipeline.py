"""Turn raw documents into training tokens: filter, deduplicate, decontaminate and tokenize.

Every stage takes the Spark session, the previous stage's output and the corpus folder. The folder
provides the benchmark and the labelled training data for the two filters. All stages except the last
pass every column through unchanged, regardless of its name.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <corpus> <output>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from plumbline.llm import decontamination, quality, queries, simhash, toxicity
from plumbline.runtime import build_session, drops_intermediates, materialize
from plumbline.sources.folders import Folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier.

    Rows are scored independently on their full text, so null ids and duplicates have no effect and identical
    texts get the same result. Null text is scored as an empty string. Without labels, nothing is dropped.
    Empty input produces empty output.
    """
    return quality.drop_low_quality(docs, queries.train_quality_model(spark, sf_dir))


def keep_non_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity lexicon.

    Rows are scored independently on their full text, so null ids and duplicates have no effect and identical
    texts get the same result. Null and empty texts are kept. Without labels, nothing is dropped.
    Empty input produces empty output.
    """
    return toxicity.drop_toxic(docs, queries.train_toxicity_lexicon(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping the row with the lowest id (nulls last) in each group.

    Null and empty texts form a single group. All shingles are used, however long the text. Ties on id are
    broken by text hash, and exact duplicate rows are reduced to one. Empty input produces empty output.
    """
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashConfig(shingle_words=4, max_distance=4)
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item anywhere in their text, regardless of length.

    Each row is checked on its own text, even if its id is null or not unique, and duplicates get the same
    result. Null and empty texts are kept. With an empty benchmark, nothing is dropped.
    Empty input produces empty output.
    """
    return decontamination.drop_contaminated(
        docs, queries.read_corpus(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded text.

    Emits one row per input row, including null ids and duplicates, and drops extra columns. Texts are never
    truncated; null or empty text yields no tokens. Empty input produces empty output.
    """
    return queries.audit_tokens(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("toxicity", keep_non_toxic),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing intermediate results as Parquet in the shared folder."""
    docs = queries.read_corpus(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def publish(
    spark: SparkSession, corpus_folder: str, output_folder: str
) -> dict[str, int]:
    """Write each stage's output to a subfolder named after it, and return the row count per stage.

    Subfolders are written atomically and completed stages are skipped, so an interrupted run resumes where
    it stopped. An output folder is therefore tied to one corpus; use a new folder if the corpus changes.
    """
    output = Folder(spark, output_folder)
    corpus_uri = Folder(spark, corpus_folder).uri()
    docs = queries.read_corpus(spark, corpus_folder, "documents")
    row_counts = {}
    if not output.has("source"):
        output.publish_text("source", "corpus.txt", corpus_uri)
    if (stored_uri := output.read_text("source/corpus.txt")) != corpus_uri:
        raise ValueError(f"{output_folder} holds the stages of {stored_uri}")
    for name, stage in STAGES:
        if not output.has(name):
            with drops_intermediates():
                output.publish_revision(
                    name, stage(spark, docs, corpus_folder).write.parquet
                )
        docs = spark.read.parquet(f"{output.path}/{name}")
        row_counts[name] = docs.count()
    return row_counts


def main() -> None:
    """Publish any missing stages and print the document count after each stage."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus_folder")
    parser.add_argument("output_folder")
    for name, row_count in publish(
        build_session(), **vars(parser.parse_args())
    ).items():
        print(f"{name}: {row_count:,} documents")


if __name__ == "__main__":
    main()
