"""Entry points that run each corpus operator on a directory of corpus tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.llm import (
    bpe,
    decontamination,
    language,
    main_text,
    packing,
    quality,
    simhash,
    toxicity,
)
from plumbline.llm.additive import AdditiveModel
from plumbline.llm.chat import (
    ChatFormatter,
    compute_conversation_digests,
    format_conversations,
)
from plumbline.llm.examples import in_fold, sample_labelled_texts
from plumbline.llm.lexical_search import search_documents
from plumbline.llm.periodic_runs import collapse_runs
from plumbline.llm.projection_forest import find_near_duplicate_vectors
from plumbline.llm.token_counts import UnigramCounter, count_tokens
from plumbline.llm.wordwise import WordLevelCachingTokenizer

# (number of folds, fold held out from training for evaluation)
LABEL_FOLDS = (3, 1)
LANGUAGE_FOLDS = (4, 2)


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the file or directory ``<table>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def train_quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Train the quality model on the labels in ``data_dir``, excluding the held-out fold."""
    return quality.fit_quality_model(_load_training_texts(spark, data_dir, "quality"))


def train_toxicity_lexicon(spark: SparkSession, data_dir: str) -> toxicity.Lexicon:
    """Train the toxicity lexicon on the labels in ``data_dir``, excluding the held-out fold."""
    return toxicity.fit_lexicon(_load_training_texts(spark, data_dir, "toxic"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names and units."""
    docs, benchmark = (
        read_corpus(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return decontamination.build_contamination_report(docs, benchmark)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate group (Hamming distance at most 4)."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def chat_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each conversation to formatted text, token ids and a loss mask for training."""
    turns = read_corpus(spark, data_dir, "conversations")
    return format_conversations(turns, ChatFormatter(bpe.BytePairCodec.load()))


def audit_chats(turns: DataFrame) -> DataFrame:
    """Format conversations for training, then decode the tokens into digests of the turns and the loss text."""
    formatter = ChatFormatter(bpe.BytePairCodec.load())
    return compute_conversation_digests(
        format_conversations(turns, formatter), formatter
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    score = toxicity.toxicity_score(train_toxicity_lexicon(spark, data_dir))
    return _predict_labels(
        read_corpus(spark, data_dir, "documents"), score, toxicity.THRESHOLD
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and near-duplicate group within its label (cosine similarity >= 0.98)."""
    return find_near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good quality and its predicted label."""
    score = quality.quality_score(train_quality_model(spark, data_dir))
    return _predict_labels(
        read_corpus(spark, data_dir, "documents"), score, quality.THRESHOLD
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability."""
    docs = read_corpus(spark, data_dir, "documents")
    is_held_out = in_fold(*LANGUAGE_FOLDS)
    predictions = language.identify_languages(
        docs, language.fit_languages(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using unigram tokenization with the default subword vocabulary."""
    return count_tokens(
        read_corpus(spark, data_dir, "documents"), UnigramCounter.load()
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on known articles in a variety of layouts."""
    pages = read_corpus(spark, data_dir, "pages")
    model = main_text.layout_extractor(spark)
    return main_text.extract_main_text(pages, model).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def byte_pair_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as token ids using the default byte-level BPE vocabulary."""
    return bpe.encode_documents(
        read_corpus(spark, data_dir, "documents"), bpe.BytePairCodec.load()
    )


def byte_pair_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    return audit_tokens(read_corpus(spark, data_dir, "documents")).drop("ids")


def audit_tokens(docs: DataFrame) -> DataFrame:
    """Return the ``byte_pair_digests`` columns for the given documents, followed by the token ``ids``."""
    return bpe.round_trip_documents(docs, bpe.BytePairCodec.load()).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 1,024-token sequences, with a checksum of its ids."""
    chunks = _load_document_pieces(spark, data_dir).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return packing.pack_pieces(chunks.drop("ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents' token ids into 1,024-token sequences using best-fit decreasing."""
    return packing.assemble_sequences(
        packing.pack_pieces(_load_document_pieces(spark, data_dir))
    )


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item, ranked by BM25."""
    return search_documents(
        *(read_corpus(spark, data_dir, table) for table in ("documents", "benchmark"))
    )


def collapsed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's periodic word runs and its text with the repetitions removed."""
    return collapse_runs(read_corpus(spark, data_dir, "documents"))


def audit_runs(docs: DataFrame) -> DataFrame:
    """Return each document's run count and longest run, with digests of all runs and the collapsed text."""
    run_lines = F.transform(
        "runs",
        lambda run: F.format_string("%d,%d,%d\n", run.start, run.length, run.period),
    )
    # Runs are sorted by start and period, so taking the first of maximum length breaks ties in that order.
    longest_run = F.get(
        "runs",
        F.array_position("runs.length", F.array_max("runs.length")).cast("int") - 1,
    )
    return (
        collapse_runs(docs)
        .withColumn("longest", longest_run)
        .select(
            "doc_id",
            F.size("runs").cast("bigint").alias("n_runs"),
            "longest.*",
            F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
            F.sha2(F.array_join(run_lines, ""), 256).alias("runs_sha256"),
            F.sha2("text", 256).alias("collapsed_sha256"),
        )
    )


def _load_document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    return packing.chunk_documents(
        read_corpus(spark, data_dir, "documents"), WordLevelCachingTokenizer.load()
    )


def _load_training_texts(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_corpus(spark, data_dir, "labels").filter(~in_fold(*LABEL_FOLDS))
    return sample_labelled_texts(
        read_corpus(spark, data_dir, "documents"), labels, label_col
    )


def _predict_labels(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", in_fold(*LABEL_FOLDS).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
