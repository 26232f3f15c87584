"""Test best-fit packing against a brute-force reference, and token IDs against the tokenizers library."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plumbline.llm import queries, wordwise
from plumbline.llm.best_fit import best_fit_decreasing
from plumbline.llm.packing import (
    PackingConfig,
    assemble_sequences,
    chunk_documents,
    pack_pieces,
)
from plumbline.llm.wordwise import TOKENIZER_FILE, WordLevelCachingTokenizer
from plumbline.runtime import BLOCK_ROWS_SETTING
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_test_df,
    build_edge_case_documents,
    generate_prose,
)
from tests.results import assert_rows_equal, collect_rows

WHITESPACE_CHARS = " \n\t\r\x0b\x1c\x85\u00a0\u2028"
FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"'.,!_-\x00\x7f",
    "  ",
    "'s",
    "'ll",
    "a",
    "Th",
    "7",
    "é",
    "中",
    "😀",
]
edge_case_texts = st.lists(
    st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), max_size=25
).map("".join)
property_test_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def build_reference_encoder(filename: str = TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], filename)))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def packed(ids: list[int]) -> bytes:
    return b"".join(token_id.to_bytes(4, "little") for token_id in ids)


def reference_chunks(doc_id: int | None, ids: list[int], capacity: int) -> list[tuple]:
    ends = range(len(ids), 0, -capacity)[::-1]
    spans = [(max(end - capacity, 0), end) for end in ends]
    return [
        (doc_id, i, start, end - start, packed(ids[start:end]))
        for i, (start, end) in enumerate(spans)
    ]


def brute_force_bin_fills(lengths: list[int], capacity: int) -> list[int]:
    """Return sorted bin fill levels for best-fit decreasing, scanning every bin for each piece."""
    fills = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            i for i, fill in enumerate(fills) if fill + length <= capacity
        ]
        if candidate_bins:
            fills[max(candidate_bins, key=fills.__getitem__)] += length
        else:
            fills.append(length)
    return sorted(fills)


def get_contiguous_fills(placements) -> list[int]:
    """Return sorted sequence fill levels, asserting that the (sequence, offset, length) placements are contiguous."""
    sequences = defaultdict(list)
    for sequence_id, *span in placements:
        sequences[sequence_id].append(span)
    assert sorted(sequences) == list(range(len(sequences)))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1]))
    return sorted(sum(length for _, length in spans) for spans in sequences.values())


@pytest.fixture(scope="module")
def tokenizer():
    return WordLevelCachingTokenizer.load()


@pytest.fixture(scope="module")
def ids_of():
    return build_reference_encoder()


@property_test_settings
@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
def test_packing_plan_matches_brute_force(case):
    capacity, lengths = case
    lengths = [*lengths, *lengths[::3] * 4]
    plan = best_fit_decreasing(Counter(lengths), capacity)
    ranks = [lengths[:i].count(length) for i, length in enumerate(lengths)]
    bins, offsets = plan.places(np.array(lengths, int), np.array(ranks, int))
    fills = get_contiguous_fills(zip(bins.tolist(), offsets.tolist(), lengths))
    assert fills == brute_force_bin_fills(lengths, capacity) and plan.bins == len(fills)


def test_trillion_piece_plan_is_compact_with_minimal_padding():
    counts = {length: 10**12 // (length + 100) for length in range(1, 1_025)}
    plan = best_fit_decreasing(counts, 1_024)
    assert len(plan.steps) < 10_000
    assert plan.bins * 1_024 < 1.0001 * sum(
        length * count for length, count in counts.items()
    )


@property_test_settings
@given(st.lists(edge_case_texts, max_size=4))
def test_word_level_encoding_matches_full_text_encoding(tokenizer, ids_of, texts):
    assert tokenizer.encode_all(texts) == [packed(ids_of(text)) for text in texts]


def test_sliced_encoding_matches_full_text_encoding(tokenizer, ids_of, monkeypatch):
    monkeypatch.setattr(wordwise, "WORD_SLICE_BYTES", 7)
    texts = [
        *EDGE_CASE_TEXTS,
        " \n ".join(EDGE_CASE_TEXTS),
        generate_prose(1, 200),
        "end",
    ]
    assert tokenizer.encode_all(texts) == [packed(ids_of(text)) for text in texts]


def test_normalizing_tokenizer_falls_back_to_full_text_encoding():
    filename = "word_bpe_49k.json"
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 50)]
    actual = WordLevelCachingTokenizer.load(
        str(Path(os.environ["TOKENIZER_DIR"], filename))
    ).encode_all(texts)
    assert actual == list(map(packed, map(build_reference_encoder(filename), texts)))


@pytest.mark.parametrize("capacity", [1, 2, 64])
def test_edge_case_documents_round_trip_through_packing(
    spark, tokenizer, ids_of, capacity
):
    rows = [
        row
        for row in build_edge_case_documents()
        if capacity > 2 or len(row[1] or "") < 1_000
    ]
    config = PackingConfig(capacity, closing_id=50_256)
    expected = [
        piece
        for doc_id, text in rows
        for piece in reference_chunks(doc_id, [*ids_of(text), 50_256], capacity)
    ]
    pieces_df = chunk_documents(documents(spark, rows), tokenizer, config)
    assert_rows_equal(pieces_df, expected)

    sequences = collect_rows(assemble_sequences(pack_pieces(pieces_df, config)))
    unpacked = Counter(
        (
            piece["doc_id"],
            piece["piece"],
            ids[4 * piece["offset"] :][: 4 * piece["length"]],
        )
        for _, _, ids, sequence_pieces in sequences
        for piece in sequence_pieces
    )
    assert unpacked == Counter(
        (doc_id, piece_index, ids) for doc_id, piece_index, _, _, ids in expected
    )
    assert all(
        4 * n_tokens == len(ids) <= 4 * capacity for _, n_tokens, ids, _ in sequences
    )


def test_placements_are_independent_of_partitioning_and_block_size(spark, configure):
    rows = [(n % 400, 16 if n % 3 == 0 else 1 + n * n % 13) for n in range(1_200)]
    pieces_df = create_test_df(spark, "doc_id bigint, length int", rows)
    packed_df = pack_pieces(pieces_df, PackingConfig(16))
    assert packed_df.columns == [
        *pieces_df.drop("offset", "sequence_id").columns,
        "sequence_id",
        "offset",
    ]
    fills = get_contiguous_fills(
        collect_rows(packed_df.select("sequence_id", "offset", "length"))
    )
    assert fills == brute_force_bin_fills([length for _, length in rows], 16)
    configure(BLOCK_ROWS_SETTING, 50)
    assert_rows_equal(
        pack_pieces(
            pieces_df.orderBy(F.desc("doc_id")).repartition(5), PackingConfig(16)
        ),
        collect_rows(packed_df),
    )


@pytest.mark.parametrize("length", [None, 0, 17])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces do not have"):
        pack_pieces(
            create_test_df(spark, "length int", [(3,), (length,)]), PackingConfig(16)
        )


def test_empty_input_produces_no_sequences(spark, tokenizer):
    assert_rows_equal(
        assemble_sequences(
            pack_pieces(chunk_documents(documents(spark, []), tokenizer))
        ),
        [],
    )


def test_sample_document_packing_matches_brute_force(spark, small_data, ids_of):
    texts = collect_rows(
        pq.read_table(f"{small_data}/documents.parquet", columns=["doc_id", "text"])
    )
    expected = [
        piece
        for doc_id, text in texts
        for piece in reference_chunks(doc_id, [*ids_of(text), 2], 1_024)
    ]
    actual = collect_rows(queries.packed_pieces(spark, small_data))
    assert sorted(row[:5] for row in actual) == sorted(
        (*piece, crc32(ids)) for *piece, ids in expected
    )
    fills = get_contiguous_fills((*row[5:], row[3]) for row in actual)
    assert fills == brute_force_bin_fills([piece[3] for piece in expected], 1_024)
