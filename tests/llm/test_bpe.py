"""Tests for byte-pair encoding: parity with tiktoken and exact incremental appends and edits."""

from __future__ import annotations

import os
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from plumbline.llm import bpe, queries
from plumbline.llm.bpe import BytePairCodec, PrefixTable
from plumbline.llm.tasks import BoundedCache
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_test_df,
    build_edge_case_documents,
    generate_prose,
)
from tests.results import assert_rows_equal

edge_case_texts = st.text("aeslltvrmd'  \n\t\u00a0\x1c1٣!.é中😀", max_size=40)
property_test_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.load()


def build_tiktoken_encoder(codec: BytePairCodec, pattern: str = bpe.SPLIT_PATTERN):
    ranks = {token: rank for rank, token in enumerate(codec.tokens)}
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def expected(codec):
    return build_tiktoken_encoder(codec)


@property_test_settings
@given(st.lists(edge_case_texts, max_size=4))
def test_encode_all_matches_tiktoken(codec, expected, texts):
    assert codec.encode_all(texts).to_pylist() == list(map(expected, texts))


def test_encoding_with_custom_vocabulary_matches_tiktoken():
    codec = BytePairCodec.load(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    )
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 500),
        "Привет, как дела? こんにちは世界 <|endoftext|>",
    ]
    assert codec.encode_all(texts).to_pylist() == list(
        map(build_tiktoken_encoder(codec), texts)
    )


def test_token_unreachable_by_merges_only_matches_whole_piece():
    ranks = {**{bytes([byte]): byte for byte in range(256)}, b"abc": 256}
    assert BytePairCodec(ranks).encode_all(["abc", "abcd"]).to_pylist() == [
        [256],
        [97, 98, 99, 100],
    ]
    with pytest.raises(ValueError, match="no order of merges"):
        BytePairCodec({**ranks, b"ab": 257})


def test_incremental_append_matches_tiktoken_for_every_prefix(codec):
    text = "aaaaaaanternationalisation0000000-----"
    table = PrefixTable(codec)
    encode_unsplit = build_tiktoken_encoder(codec, ".+")
    for char in text:
        table.append(char.encode())
    assert [table.ids(length) for length in range(len(text))] == [
        encode_unsplit(text[:n]) for n in range(len(text))
    ]


@pytest.mark.parametrize(
    ("start", "end", "data"),
    [(0, 3, b""), (2_500, 2_501, b"there"), (4_990, 5_000, b"z")],
)
def test_replace_recomputes_only_nearby_entries(codec, start, end, data):
    piece = "".join(filter(str.isalpha, generate_prose(3, 2_000))).encode()[:5_000]
    table = PrefixTable(codec, piece)
    assert table.replace(start, end, data) <= 3 * codec.longest_token
    assert table.ids() == PrefixTable(codec, piece[:start] + data + piece[end:]).ids()


@property_test_settings
@given(edge_case_texts, edge_case_texts, edge_case_texts, edge_case_texts)
def test_incremental_edit_matches_full_reencoding(
    codec, expected, prefix, old, new, suffix
):
    edited_ids = codec.edit(
        expected(prefix + old + suffix), len(prefix), len(prefix + old), new
    )
    assert edited_ids.tolist() == expected(prefix + new + suffix)


def test_bounded_cache_clears_when_full():
    cache = BoundedCache(len, entries=2, longest_key=3)
    assert [cache[key] for key in ("a", "bb", "ccc", "dddd")] == [1, 2, 3, 4]
    assert cache == {"ccc": 3}


def test_edge_case_documents_round_trip(spark, codec, expected):
    rows = build_edge_case_documents()
    encoded_df = bpe.encode_documents(documents(spark, rows), codec)
    assert_rows_equal(
        encoded_df, [(doc_id, expected(text or "")) for doc_id, text in rows]
    )
    expected_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert_rows_equal(bpe.decode_documents(encoded_df, codec), expected_rows)
    assert_rows_equal(bpe.round_trip_documents(documents(spark, []), codec), [])


def test_unknown_ids_decode_to_null(spark, codec):
    rows = [(1, None), (2, [64, 50_256]), (3, [None]), (4, [-1]), (5, [64])]
    decoded_df = bpe.decode_documents(
        create_test_df(spark, "doc_id int, ids array<int>", rows), codec
    )
    assert_rows_equal(
        decoded_df, [(1, b""), (2, None), (3, None), (4, None), (5, b"a")]
    )


def test_edit_documents_applies_appends_and_edits(spark, codec, expected):
    ids = expected("one inter two")
    rows = [
        (1, ids, None, None, "fold"),
        (2, ids, 9, None, "national"),
        (3, ids, -5, 4, None),
        (4, None, 9, 2, "a"),
    ]
    edits_df = create_test_df(
        spark, "doc_id int, ids array<int>, start int, end int, inserted string", rows
    )
    edited_texts = ["one inter twofold", "one international two", "inter two", "a"]
    assert_rows_equal(
        bpe.edit_documents(edits_df, codec),
        enumerate(map(expected, edited_texts), start=1),
    )


def test_sample_document_digests_match_tiktoken(spark, small_data, expected):
    def build_expected_row(doc_id: int, text: str, **_) -> tuple:
        ids = expected(text)
        hash_inputs = (" ".join(map(str, ids)), text)
        return (
            doc_id,
            len(ids),
            *(sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    rows = pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    assert_rows_equal(
        queries.byte_pair_digests(spark, small_data),
        [build_expected_row(**row) for row in rows],
    )
