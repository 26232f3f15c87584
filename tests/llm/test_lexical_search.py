"""Tests for reverse BM25 search against brute-force scoring of every document-item pair."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from plumbline.llm import queries, queries_sql
from plumbline.llm.lexical_search import Bm25Config, search_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    create_test_df,
    build_edge_case_documents,
    generate_prose,
)
from tests.results import assert_rows_equal, collect_rows


def terms(text: str | None) -> Counter:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered))


def brute_force_search(
    docs: list[tuple], items: list[tuple], top_k: int
) -> list[tuple]:
    doc_terms = [
        (doc_id, term_freqs) for doc_id, text in docs if (term_freqs := terms(text))
    ]
    doc_freqs = Counter(term for _, term_freqs in doc_terms for term in term_freqs)
    total_terms = sum(term_freqs.total() for _, term_freqs in doc_terms)

    def score(term_freqs: Counter, query_terms: Counter) -> int:
        length_norm = 75 + 25 * term_freqs.total() * len(doc_terms) // total_terms
        return sum(
            math.floor(
                1_000 * math.log((2 * len(doc_terms) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (
                10**9
                * term_freqs[term]
                // (1_000 * term_freqs[term] + 12 * length_norm)
            )
            for term in query_terms.elements()
        )

    results = []
    for item_id, text in set(items):
        scored = [
            (-score(term_freqs, terms(text)), doc_id is None, doc_id)
            for doc_id, term_freqs in doc_terms
        ]
        top_hits = sorted(entry for entry in scored if entry[0])[:top_k]
        results += [
            (item_id, rank, doc_id, -negated_score)
            for rank, (negated_score, _, doc_id) in enumerate(top_hits, 1)
        ]
    return results


def benchmark(spark, items):
    return create_test_df(spark, "item_id bigint, text string", items)


def test_scores_match_hand_computed_values(spark):
    docs = documents(spark, [(1, "Cat, cat; dog"), (2, "dog"), (3, "?!")])
    # N = 2 documents and L = 4 terms. The IDF weights are 693 and 182, and the length norms are 112 and 87.
    first_score = 2 * 693 * (2 * 10**9 // (2_000 + 12 * 112)) + 182 * (
        10**9 // (1_000 + 12 * 112)
    )
    second_score = 182 * (10**9 // (1_000 + 12 * 87))
    actual = search_documents(docs, benchmark(spark, [(7, "CAT dog cat bird")]))
    assert_rows_equal(actual, [(7, 1, 1, first_score), (7, 2, 2, second_score)])


@pytest.mark.parametrize("block_bytes", [1_500, 1 << 23])
def test_edge_case_rankings_match_brute_force(spark, block_bytes):
    docs = [
        *build_edge_case_documents(),
        *((n, generate_prose(n, 5 + n % 40)) for n in range(100, 200)),
    ]
    docs += [(doc_id, "É é_Tie") for doc_id in (-(2**63), 2**63 - 1, None, None, 0)]
    items = [
        *enumerate([None, *EDGE_CASE_TEXTS, "unheard", "é TIE"]),
        *((n, generate_prose(n, 12)) for n in range(20, 40)),
    ]
    items += [
        (None, generate_prose(2, 30)),
        (20, generate_prose(20, 12)),
        (21, "ba ba ba de"),
    ]
    config = Bm25Config(top=4, block_bytes=block_bytes)
    actual = search_documents(documents(spark, docs), benchmark(spark, items), config)
    assert_rows_equal(actual, brute_force_search(docs, items, 4))


def test_breaks_ties_among_many_duplicates_by_lowest_doc_id(spark):
    descending_ids = spark.range(60_000, 0, -1, 3)
    docs = descending_ids.selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'same', 'other') AS text"
    )
    actual = search_documents(
        docs, benchmark(spark, [(n, "same") for n in range(30)]), Bm25Config(top=3)
    )
    assert_rows_equal(
        actual.drop("score"),
        [(n, rank, 3 * rank) for n in range(30) for rank in (1, 2, 3)],
    )


def test_common_term_with_zero_idf_returns_no_rows(spark):
    docs = spark.range(2_000).selectExpr("id AS doc_id", "'everywhere' AS text")
    assert_rows_equal(search_documents(docs, benchmark(spark, [(1, "everywhere")])), [])


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "")])]
)
def test_empty_tables_and_texts_return_no_rows(spark, docs, items):
    assert_rows_equal(
        search_documents(documents(spark, docs), benchmark(spark, items)), []
    )


def test_length_norms_are_exact_for_large_corpus():
    assert Bm25Config().length_norms(
        np.array([10**8]), 10**11, 10**14
    ).tolist() == [12 * (75 + 25 * 10**5)]


def test_sample_rankings_match_reference_sql(spark, small_data):
    expected = run_corpus_sql(queries_sql.BEST_DOCUMENTS, small_data)
    actual = queries.best_documents(spark, small_data).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert len(expected) > 500
    assert_rows_equal(actual, collect_rows(expected))
