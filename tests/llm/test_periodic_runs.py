"""Test the recompression grammar and periodic run detection against brute-force references."""

from __future__ import annotations

import re
from hashlib import sha256
from itertools import combinations, groupby
from os.path import commonprefix

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plumbline.llm import periodic_runs, queries
from plumbline.llm.periodic_runs import collapse_runs, find_runs
from plumbline.llm.recompression import BACKWARD, FORWARD, Grammar
from tests.llm.corpus import documents, build_edge_case_documents, generate_prose
from tests.results import assert_rows_equal, collect_rows

repetitive_sequences = st.recursive(
    st.lists(st.integers(0, 2), max_size=4),
    lambda children: st.builds(
        lambda parts, n: sum(parts, [])[:25] * n, st.lists(children), st.integers(1, 4)
    ),
    max_leaves=8,
)
property_test_settings = settings(
    max_examples=250, deadline=None, database=None, derandomize=True
)


def brute_force_runs(words: list, min_words: int = 12) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each run by checking every period at every position."""
    period_by_span = {}
    word_ids = np.unique(words, return_inverse=True)[1]
    for period in range(1, len(words) // 2 + 1):
        match_positions = np.flatnonzero(
            word_ids[:-period] == word_ids[period:]
        ).tolist()
        for _, group in groupby(
            enumerate(match_positions), lambda entry: entry[1] - entry[0]
        ):
            positions = [position for _, position in group]
            if len(positions) + period >= max(min_words, 2 * period):
                period_by_span.setdefault(
                    (positions[0], len(positions) + period), period
                )
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def reference_collapse(text: str | None) -> tuple[list[str], list[tuple], str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = brute_force_runs([sha256(word.encode()).hexdigest() for word in words])
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return (
        words,
        runs,
        " ".join(word for i, word in enumerate(words) if i not in dropped_positions),
    )


def expected_row(doc_id: int | None, text: str | None) -> tuple:
    words, runs, collapsed = reference_collapse(text)
    return (
        doc_id,
        len(words),
        [dict(zip(("start", "length", "period"), run)) for run in runs],
        collapsed,
    )


def fibonacci_word(length: int) -> list[int]:
    previous, current = [0], [0, 1]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


def detect_runs(texts: list[list[int]], min_words: int) -> list[tuple]:
    words = np.array(sum(texts, []), np.int32)
    sizes = np.array(list(map(len, texts)), np.int64)
    runs = find_runs(words, sizes, min_words).T.tolist()
    return [(start, end - start, period) for start, end, period in runs]


@property_test_settings
@given(repetitive_sequences)
def test_grammar_computes_exact_longest_common_extensions(symbols):
    sequence = [3, *symbols, 4]
    pairs = list(combinations(range(1, len(sequence)), 2))
    grammar, (left, right) = (
        Grammar(np.array(sequence)),
        np.array(pairs, int).reshape(-1, 2).T,
    )
    expected_forward = [
        len(commonprefix([sequence[i:], sequence[j:]])) for i, j in pairs
    ]
    expected_backward = [
        len(commonprefix([sequence[:i][::-1], sequence[:j][::-1]])) for i, j in pairs
    ]
    assert grammar.extensions(left, right, FORWARD).tolist() == expected_forward
    assert grammar.extensions(left, right, BACKWARD).tolist() == expected_backward


def test_long_repetition_compresses_to_small_shallow_grammar():
    grammar = Grammar(np.array([5, *[0, 1, 1, 2, 3] * 200_000, 4]))
    assert grammar.symbols < 50 and grammar.depth < 50
    assert grammar.extensions(np.array([1]), np.array([6]), FORWARD).tolist() == [
        999_995
    ]


@property_test_settings
@given(st.lists(repetitive_sequences, max_size=4), st.sampled_from([0, 2, 5, 12]))
def test_finds_all_runs_within_document_boundaries(texts, min_words):
    offset_texts = zip(np.cumsum([0, *map(len, texts)]).tolist(), texts)
    runs = [
        (offset + start, *run)
        for offset, text in offset_texts
        for start, *run in brute_force_runs(text, min_words)
    ]
    assert detect_runs(texts, min_words) == runs


@pytest.mark.parametrize(
    "words", [fibonacci_word(1_500), [n.bit_count() % 2 for n in range(1_500)]]
)
def test_batched_probes_find_all_runs_in_highly_repetitive_sequences(
    words, monkeypatch
):
    monkeypatch.setattr(periodic_runs, "_PROBES_AT_A_TIME", 100)
    expected = brute_force_runs(words)
    assert len(expected) > 100 and detect_runs([words], 12) == expected


def test_finds_long_runs_with_min_and_max_period():
    repeat_unit = list(range(1, 100_001))
    assert detect_runs([[0] * 200_000, repeat_unit * 2], 12) == [
        (0, 200_000, 1),
        (200_000, 200_000, 100_000),
    ]


def test_audit_reports_nested_runs(spark):
    phrase = f"{'la ' * 12}hey"
    docs_df = documents(
        spark, [(1, f" So\t{phrase}\n{phrase} La end "), (2, "la " * 11)]
    )
    runs = [(1, 12, 1), (1, 26, 13), (14, 12, 1)]

    def sha256_hex(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    assert_rows_equal(
        queries.audit_runs(docs_df),
        [
            (
                1,
                3,
                1,
                26,
                13,
                2_000,
                sha256_hex(serialized_runs),
                sha256_hex("So la hey La end"),
            ),
            (
                2,
                0,
                None,
                None,
                None,
                None,
                sha256_hex(""),
                sha256_hex(" ".join(["la"] * 11)),
            ),
        ],
    )


def test_audit_reports_first_run_when_lengths_tie(spark):
    audit_df = queries.audit_runs(
        documents(spark, [(1, f"x {'a b c ' * 4}a {'d ' * 13}")])
    )
    assert_rows_equal(
        audit_df.drop("runs_sha256", "collapsed_sha256"), [(1, 2, 1, 13, 3, 4_333)]
    )


def test_handles_edge_case_documents(spark):
    rows = [row for row in build_edge_case_documents() if len(row[1] or "") < 10_000]
    rows += [
        (20, "a b \x00 " * 7),
        (21, "no No " * 5 + "no"),
        *[(22, f"{generate_prose(3, 7)} " * 3)] * 2,
    ]
    long_text = generate_prose(0, 60_000)
    expected_long_row = (
        30,
        180_000,
        [{"start": 0, "length": 180_000, "period": 60_000}],
        long_text,
    )
    actual_df = collapse_runs(documents(spark, [*rows, (30, f"{long_text}\n" * 3)]))
    assert_rows_equal(
        actual_df, [*(expected_row(*row) for row in rows), expected_long_row]
    )
    assert_rows_equal(collapse_runs(documents(spark, [(1, None)])), [(1, 0, [], "")])
    assert_rows_equal(queries.audit_runs(documents(spark, [])), [])


def test_collapsed_sample_documents_match_brute_force(spark, tiny_data):
    texts = collect_rows(
        pq.read_table(f"{tiny_data}/documents.parquet", columns=["doc_id", "text"])
    )
    expected = [expected_row(*row) for row in texts]
    assert any(runs for _, _, runs, _ in expected)
    assert_rows_equal(queries.collapsed_documents(spark, tiny_data), expected)
