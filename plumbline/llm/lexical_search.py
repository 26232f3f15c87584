"""Rank all documents for a set of queries with BM25, using reverse search (indexing the queries).

The corpus is never indexed or shuffled. Instead, a small inverted index of the query terms is broadcast.
Each document's term counts are streamed through it to update a top-k heap per query, and the per-task heaps
are then merged. Scores are integers, so ranks do not depend on summation order.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from plumbline.llm import tasks
from plumbline.llm.tasks import (
    BroadcastModel,
    flatten_lists,
    to_list_array,
    map_rows,
    enumerate_groups,
    sanitize_text,
)
from plumbline.operators.ordering import running_sum, with_running_aggregates
from plumbline.operators.relational import create_empty_df
from plumbline.runtime import materialize

# A term is a run of ASCII alphanumeric or non-ASCII characters. Only A-Z are lowercased.
_NORMALIZATION_TABLE = bytes(
    code if code > 0x7F or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()
# Fixed overhead added to each query's text size, so the number of heaps per block is also bounded.
_QUERY_BYTES = 64
# Approximate limit on the score accumulators and postings that a task processes at once.
_MAX_CELLS_PER_BATCH = 1 << 19
_HEAPS_PER_MERGE = 256
_HIT_SCHEMA = pa.schema(
    {"query": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()}
)


@dataclass(frozen=True)
class Bm25Config:
    """BM25 settings: the number of results per query, k1 in tenths and b in percent.

    ``block_bytes`` limits the total size of the queries that share one index. It does not affect results.
    """

    top: int = 20
    k1_tenths: int = 12
    b_percent: int = 25
    block_bytes: int = 1 << 23

    def __post_init__(self) -> None:
        if self.top < 1 or self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "top must be positive, k1 not negative, and b from 0 to 100 percent"
            )

    def term_weights(self, doc_freqs: np.ndarray, num_docs: int) -> np.ndarray:
        """Return each term's inverse document frequency (IDF), in thousandths."""
        ratios = (
            (2 * num_docs + 2) / (2 * doc_freq + 1) for doc_freq in doc_freqs.tolist()
        )
        return np.fromiter(
            (math.floor(1_000 * math.log(ratio)) for ratio in ratios), np.int64
        )

    def length_norms(
        self, lengths: np.ndarray, num_docs: int, total_length: int
    ) -> np.ndarray:
        """Return k1 times the length normalization, in thousandths. Intermediate products may exceed 64 bits."""
        relative_lengths = (
            self.b_percent * length * num_docs // total_length
            for length in lengths.tolist()
        )
        return self.k1_tenths * (
            100 - self.b_percent + np.fromiter(relative_lengths, np.int64)
        )


def search_documents(
    docs: DataFrame, items: DataFrame, config: Bm25Config = Bm25Config()
) -> DataFrame:
    """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` of the top ``docs`` for each item's ``text``.

    Only positive scores are returned. Ties are broken by ascending integer ``doc_id``, nulls last. Documents
    are not deduplicated, so duplicate rows are counted and ranked separately. Texts that are null, empty or
    have no terms are ignored as documents and match nothing as items. Texts are never truncated. Items are
    deduplicated, different texts with the same ``item_id`` are ranked separately, and null ids are treated
    like any other id. Empty input returns no rows.

    Items are processed in size-bounded blocks, with one corpus scan per block, so there is no limit on their
    number. Document frequencies and length statistics are always computed over the whole corpus.
    """
    distinct_items = items.select(
        "item_id", sanitize_text("text").alias("text")
    ).distinct()
    size = F.octet_length("text").cast("bigint") + _QUERY_BYTES
    # The cumulative byte count serves as a unique query id and also determines the query's block.
    queries = materialize(
        with_running_aggregates(
            distinct_items, [], ["item_id", "text"], query=running_sum(size)
        )
    )
    block_col = F.expr(f"(query - 1) div {config.block_bytes:d}")
    blocks = [
        queries.where(block_col == block_id)
        for (block_id,) in queries.select(block_col).distinct().collect()
    ]

    empty_df = create_empty_df(docs.sparkSession, from_arrow_schema(_HIT_SCHEMA))
    hits = reduce(
        DataFrame.union,
        (_search_block(docs, block, config) for block in blocks),
        empty_df,
    )
    top_hits = _select_top_k(hits, ["query"], config.top)
    return top_hits.join(queries, "query").select("item_id", "rank", "doc_id", "score")


class QueryIndex:
    """Inverted index mapping each term to its postings: the queries that contain it, with term frequencies."""

    def __init__(self, names: np.ndarray, texts: pa.Array):
        terms, query_indices = _tokenize(texts)
        encoded = terms.dictionary_encode()
        self.names = names
        self.vocabulary = encoded.dictionary
        term_ids, self._queries, self._repeats = _count_pairs(
            encoded.indices.to_numpy(), query_indices
        )
        self._starts = np.searchsorted(term_ids, np.arange(len(self.vocabulary) + 1))

    def term_counts(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, pa.ListArray, pa.ListArray]:
        """Return each text's total term count, the ids of its indexed terms, and their frequencies."""
        terms, text_indices = _tokenize(texts)
        term_ids = pc.index_in(terms, self.vocabulary).fill_null(-1).to_numpy()
        matched_texts, matched_terms, counts = _count_pairs(
            text_indices[term_ids >= 0], term_ids[term_ids >= 0]
        )
        sizes = np.bincount(matched_texts, minlength=len(texts))
        return (
            np.bincount(text_indices, minlength=len(texts)),
            to_list_array(matched_terms, sizes),
            to_list_array(counts, sizes),
        )

    def postings(self, term_ids: np.ndarray) -> np.ndarray:
        """Return the number of queries that contain each term."""
        return self._starts[term_ids + 1] - self._starts[term_ids]

    def scores(
        self,
        num_docs: int,
        doc_indices: np.ndarray,
        term_ids: np.ndarray,
        term_scores: np.ndarray,
    ) -> np.ndarray:
        """Sum the scores of (document, term) pairs into a document-by-query score matrix."""
        pair_indices, offsets = enumerate_groups(self.postings(term_ids))
        postings = self._starts[term_ids][pair_indices] + offsets
        totals = np.zeros(num_docs * len(self.names), np.int64)
        cells = (doc_indices * len(self.names))[pair_indices] + self._queries[postings]
        np.add.at(totals, cells, term_scores[pair_indices] * self._repeats[postings])
        return totals.reshape(num_docs, -1)


class TopKHeaps:
    """One bounded min-heap per query, holding the top-k documents seen so far."""

    def __init__(self, num_queries: int, size: int):
        self._size = size
        self._heaps = [[] for _ in range(num_queries)]
        self._least_scores = np.ones(num_queries, np.int64)

    def offer(self, doc_ids: Sequence[int | None], scores: np.ndarray) -> None:
        """Add the documents that qualify for each query's top k. ``scores`` has one row per document."""
        rows, queries = np.nonzero(scores >= self._least_scores)
        # On equal scores, the larger tiebreaker ranks higher: ascending doc_id, nulls last.
        tiebreakers = [
            (False, 0) if doc_id is None else (True, ~doc_id) for doc_id in doc_ids
        ]
        has_id, inverted_ids = np.array(tiebreakers, np.int64)[rows].T
        order = np.lexsort([inverted_ids, has_id, scores[rows, queries], queries])
        # Only the batch's top k can survive, so push at most k per query even when many duplicates tie.
        rows, queries = rows[order], queries[order]
        is_top_k = (
            np.searchsorted(queries, queries, "right") - np.arange(len(queries))
            <= self._size
        )
        for row, query in zip(rows[is_top_k].tolist(), queries[is_top_k].tolist()):
            heap = self._heaps[query]
            push = heapq.heappush if len(heap) < self._size else heapq.heappushpop
            push(heap, (scores.item(row, query), tiebreakers[row], doc_ids[row]))
            if len(heap) == self._size:
                self._least_scores[query] = heap[0][0]

    def hits(self, names: np.ndarray) -> Iterator[tuple]:
        """Yield ``(query_id, doc_id, score)`` for every heap entry."""
        for query_id, heap in zip(names.tolist(), self._heaps):
            yield from ((query_id, doc_id, score) for score, _, doc_id in heap)


def _search_block(docs: DataFrame, queries: DataFrame, config: Bm25Config) -> DataFrame:
    """Search one block of queries, scanning the texts once and reusing term counts for statistics and scores."""
    spark = docs.sparkSession
    query_table = queries.select("query", "text").toArrow()
    index = QueryIndex(
        query_table["query"].to_numpy(), query_table["text"].combine_chunks()
    )
    broadcast_index = BroadcastModel(spark, index)

    def count_terms(batch: pa.RecordBatch) -> tuple:
        return broadcast_index.get().term_counts(batch["text"])

    texts = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    counts_schema = "length bigint, terms array<int>, counts array<bigint>"
    term_counts_df = materialize(
        map_rows(texts, count_terms, counts_schema, tasks.WORD_SLICE_BYTES).where(
            "length > 0"
        )
    )

    num_docs, total_length = term_counts_df.agg(F.count("*"), F.sum("length")).first()
    doc_freq_table = (
        term_counts_df.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freqs = np.zeros(len(index.vocabulary), np.int64)
    doc_freqs[doc_freq_table["term"].to_numpy()] = doc_freq_table["count"].to_numpy()
    broadcast_idf = BroadcastModel(spark, config.term_weights(doc_freqs, num_docs))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_index = broadcast_index.get()
        heaps = TopKHeaps(len(local_index.names), config.top)
        for batch in _split_by_postings(batches, local_index):
            (term_ids, sizes), (counts, _) = flatten_lists(
                batch["terms"]
            ), flatten_lists(batch["counts"])
            doc_indices = np.repeat(np.arange(len(batch)), sizes)
            norms = config.length_norms(
                batch["length"].to_numpy(), num_docs, total_length
            )
            term_scores = broadcast_idf.get()[term_ids] * (
                10**9 * counts // (1_000 * counts + norms[doc_indices])
            )
            heaps.offer(
                batch["doc_id"].to_pylist(),
                local_index.scores(len(batch), doc_indices, term_ids, term_scores),
            )
        yield from tasks.rows_to_batches(heaps.hits(local_index.names), _HIT_SCHEMA)

    hits = term_counts_df.mapInArrow(score_partition, from_arrow_schema(_HIT_SCHEMA))
    # Merge the heaps in two stages, so no single task receives a query's hits from every partition.
    grouped_hits = hits.withColumn(
        "tasks", F.expr(f"spark_partition_id() div {_HEAPS_PER_MERGE}")
    )
    return _select_top_k(grouped_hits, ["query", "tasks"], config.top).select(
        _HIT_SCHEMA.names
    )


def _split_by_postings(
    batches: Iterator[pa.RecordBatch], index: QueryIndex
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        term_ids, sizes = flatten_lists(batch["terms"])
        posting_counts = np.bincount(
            np.repeat(np.arange(len(batch)), sizes),
            index.postings(term_ids),
            len(batch),
        )
        for rows in tasks.slice_by_weight(
            posting_counts + len(index.names), _MAX_CELLS_PER_BATCH
        ):
            yield batch[rows]


def _select_top_k(hits: DataFrame, group_cols: Sequence[str], k: int) -> DataFrame:
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    return hits.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= k
    )


def _tokenize(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Return the flattened terms of all texts and the index of each term's source text."""
    normalized = [
        text.translate(_NORMALIZATION_TABLE)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    tokens = pc.ascii_split_whitespace(
        pa.array(normalized, pa.binary()).view(pa.string())
    )
    is_term = pc.not_equal(tokens.values, "")
    return (
        tokens.values.filter(is_term),
        tokens.value_parent_indices().filter(is_term).to_numpy(),
    )


def _count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (left, right) pairs in sorted order, with their counts."""
    pairs, counts = np.unique(left.astype(np.int64) << 32 | right, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
