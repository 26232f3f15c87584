"""Test token counts against the unigram tokenizers in the tokenizers and SentencePiece libraries."""

from __future__ import annotations

import os
import struct
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from plumbline.llm import queries
from plumbline.llm.token_counts import PIECE_FILE, UnigramCounter, count_tokens
from tests.llm.corpus import documents, build_edge_case_documents
from tests.results import assert_rows_equal

# Use a few integer scores and a small alphabet to make ties and unknown characters frequent.
integer_scores = st.integers(-4, -1).map(float)
vocabularies = st.dictionaries(
    st.text("ab▁é", min_size=1, max_size=4), integer_scores, min_size=1
)
property_test_settings = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def expected():
    model = SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], PIECE_FILE))
    )
    pieces = [
        (model.id_to_piece(piece_id), model.get_score(piece_id))
        for piece_id in range(model.get_piece_size())
    ]
    unigram = Unigram(pieces, unk_id=0, byte_fallback=True)
    return lambda text: len(unigram.tokenize(model.normalize(text or "")))


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Build a serialized SentencePiece model protobuf with each piece's text, score and type."""

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        body = b"\x0a%c%b\x15%b\x18%c" % (
            len(text.encode()),
            text.encode(),
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%b" % (len(body), body)

    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(text, score, 1) for text, score in scores.items()
    )


def test_score_ties_prefer_longer_last_piece():
    counter = UnigramCounter({"a": -1, "b": -1, "c": -1, "bc": -2, "ab": -2.5})
    assert counter.count_all(["abc", "ab", "axxbc", ""]).tolist() == [2, 2, 3, 0]


@property_test_settings
@given(vocabularies, st.lists(st.text("ab▁éx", max_size=25), max_size=3))
def test_counts_with_ties_and_unknowns_match_tokenizers_library(scores, texts):
    reference = Unigram([("<unk>", 0.0), *scores.items()], unk_id=0)
    assert UnigramCounter(scores).count_all(texts).tolist() == [
        len(reference.tokenize(text)) for text in texts
    ]


@property_test_settings
@given(vocabularies, st.text("ab éx", max_size=25))
def test_counts_with_ties_and_unknowns_match_sentencepiece(scores, text):
    reference = SentencePieceProcessor(model_proto=build_unigram_model(scores))
    counter = UnigramCounter(scores, normalizer=reference)
    assert counter.count_all([text]).tolist() == [len(reference.encode(text))]


def test_counts_all_tokens_in_edge_case_documents(spark, expected):
    rows = build_edge_case_documents()
    counter = UnigramCounter.load()
    assert_rows_equal(
        count_tokens(documents(spark, rows), counter),
        [(row[0], expected(row[1])) for row in rows],
    )
    assert_rows_equal(count_tokens(documents(spark, []), counter), [])


def test_sample_document_token_counts_match_reference(spark, small_data, expected):
    rows = pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    expected_counts = [(row["doc_id"], expected(row["text"])) for row in rows]
    assert_rows_equal(queries.unigram_token_counts(spark, small_data), expected_counts)
