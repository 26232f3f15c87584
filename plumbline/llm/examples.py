"""Select labelled examples for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.llm.tasks import sanitize_text

MAX_EXAMPLES = 1_000_000


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int = 20_000
) -> DataFrame:
    """Return ``label`` (0 or 1) and ``text`` for up to ``max_examples`` documents, sampled by id hash.

    Rows of ``labels`` with a null id or a ``label_col`` value other than 0 or 1 are ignored. Conflicting
    labels for an id resolve to 1. The result is deduplicated on label and text.
    The sampled ids are small enough to broadcast, so only the sampled texts are shuffled.
    """
    if max_examples > MAX_EXAMPLES:
        raise ValueError(f"at most {MAX_EXAMPLES} examples can be chosen")
    valid_labels = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    valid_labels = valid_labels.filter(
        F.isnotnull("doc_id") & F.col("label").isin(0, 1)
    )
    deduplicated = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled = deduplicated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = docs.select("doc_id", sanitize_text("text").alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    return texts.select("label", "text").distinct()
