"""Tests that chunked text processing preserves results and bounds memory usage for very large texts."""

from __future__ import annotations

import tracemalloc
from functools import cache

import numpy as np
import pytest

from plumbline.llm import language, quality, simhash, tasks, templates
from plumbline.llm.bpe import BytePairCodec
from plumbline.llm.lexicon import TermMatcher
from plumbline.llm.token_counts import UnigramCounter
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose

codec = cache(BytePairCodec.load)
counter = cache(UnigramCounter.load)
TEXT_PROCESSORS = {
    "templates": lambda texts: list(templates.Tokens.of(texts)),
    "fingerprints": lambda texts: [
        list(map(simhash.SimHashConfig().fingerprint, texts))
    ],
    "insults": lambda texts: list(
        TermMatcher(["shut up", "bade*", "up"], ["up to"]).find(texts)
    ),
    "measures": lambda texts: list(quality.compute_text_features(texts).values()),
    "n-grams": lambda texts: list(language.NgramFeaturizer().counts(texts)),
    "token counts": lambda texts: [counter().count_all(texts)],
    "token ids": lambda texts: list(tasks.flatten_lists(codec().encode_all(texts))),
}


@pytest.mark.parametrize("reader", TEXT_PROCESSORS)
@pytest.mark.parametrize("size", [1, 40])
def test_chunked_results_match_unchunked_results(reader, size, monkeypatch):
    lines = (
        "So  Mary Jane-Doe ran twenty five km, 3.5 more.\n\n Shut \t up! 小明有5个，苹果。 up to\r\n"
        * 4
    )
    texts = [
        lines,
        *EDGE_CASE_TEXTS,
        " \n ".join(EDGE_CASE_TEXTS),
        "two words",
        generate_prose(1, 300),
        "",
        lines,
    ]
    expected = TEXT_PROCESSORS[reader](texts)
    split_text = tasks.text_pieces
    monkeypatch.setattr(
        tasks, "text_pieces", lambda text, _, boundary: split_text(text, size, boundary)
    )
    monkeypatch.setattr(simhash, "text_pieces", lambda text: split_text(text, size))
    monkeypatch.setattr(language, "_CHARACTERS_AT_A_TIME", size)
    np.testing.assert_equal(TEXT_PROCESSORS[reader](texts), expected)


@pytest.mark.parametrize(
    "reader", [name for name in TEXT_PROCESSORS if name != "fingerprints"]
)
def test_peak_memory_is_bounded_relative_to_text_size(reader):
    text = f"{generate_prose(1, 3_000)}\n" * 1_200
    TEXT_PROCESSORS[reader](["loads the vocabulary"])
    tracemalloc.start()
    try:
        TEXT_PROCESSORS[reader]([text])
        assert tracemalloc.get_traced_memory()[1] < 12 * len(text)
    finally:
        tracemalloc.stop()
