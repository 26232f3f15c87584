"""Corpus encoding with a ``tokenizers`` tokenizer, caching the token ids of each distinct word."""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from functools import cached_property
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from plumbline.llm.tasks import WORD_SLICE_BYTES, iter_text_chunks, to_list_array

TOKENIZER_FILE = "byte_bpe_50k.json"
# Token ids are serialized with this dtype, which is the format that training code memory-maps.
PACKED_ID = np.dtype("<u4")
# Pre-tokenizer settings under which a word's encoding does not depend on its context.
_WORDWISE_SPLIT = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_CALL = 256


class WordLevelCachingTokenizer:
    """Produces the same ids as the library, adding no special tokens and encoding their names as plain text.

    A byte-level tokenizer never merges across words, so it is only called for words missing from the
    worker's cache. Any other tokenizer encodes whole texts.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        splits_words = (
            _WORDWISE_SPLIT.items() <= (config["pre_tokenizer"] or {}).items()
        )
        only_special_tokens = all(token["special"] for token in config["added_tokens"])
        self._by_words = (
            splits_words and only_special_tokens and not config["normalizer"]
        )
        self._definition, self._known = tokenizer_json, {}

    @classmethod
    def load(cls, path: str | None = None) -> WordLevelCachingTokenizer:
        """Load a tokenizer from a JSON file, by default ``TOKENIZER_FILE`` in ``$TOKENIZER_DIR``."""
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)).read_text(
                "utf-8"
            )
        )

    def encode_all(self, texts: Sequence[str]) -> list[bytes]:
        """Return the packed token ids of each text."""
        if not self._by_words:
            return [np.array(self._ids(text), PACKED_ID).tobytes() for text in texts]
        encoded_chunks = [[] for _ in texts]
        for text_indices, chunks in iter_text_chunks(texts, WORD_SLICE_BYTES):
            for text_index, packed_ids in zip(text_indices, self._encode_words(chunks)):
                encoded_chunks[text_index].append(packed_ids)
        return list(map(b"".join, encoded_chunks))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, by id. A byte-level vocabulary uses one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        return np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)

    def _ids(self, text: str | Sequence[str]) -> list[int]:
        is_pretokenized = not isinstance(text, str)
        return self._tokenizer.encode(
            text, is_pretokenized=is_pretokenized, add_special_tokens=False
        ).ids

    def _encode_words(self, texts: Sequence[str]) -> list[bytes]:
        words, word_counts = _pretokenize([text.encode() for text in texts])
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        if len(self._known) > _REMEMBERED_WORDS:
            self._known.clear()
        self._learn([word for word in distinct_words if word not in self._known])
        packed_ids = pa.array(
            list(map(self._known.__getitem__, distinct_words)), pa.binary()
        )
        return pc.binary_join(
            to_list_array(packed_ids.take(words.indices), word_counts), b""
        ).to_pylist()

    def _learn(self, words: Sequence[bytes]) -> None:
        batches = batched(map(bytes.decode, words), _WORDS_PER_CALL)
        ids = np.fromiter(chain.from_iterable(map(self._ids, batches)), PACKED_ID)
        offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), np.cumsum([0, *map(len, words)]), "right"
        )
        packed_ids = ids.tobytes()
        spans = pairwise((offsets * PACKED_ID.itemsize).tolist())
        self._known.update(zip(words, (packed_ids[start:end] for start, end in spans)))


def _pretokenize(texts: Sequence[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts where the pre-tokenizer regex always splits, returning the words and their count per text.

    Only ASCII is considered: a word starts at a space or line feed adjacent to a visible character, and
    at any visible non-alphanumeric character that follows a letter or digit.
    """
    data = b"".join(texts)
    codes = np.frombuffer(data, np.uint8)
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_visible = codes - ord("!") <= ord("~") - ord("!")
    is_space = (codes == ord(" ")) | (codes == ord("\n"))
    is_alnum = ((codes | 0x20) - ord("a") < 26) | (codes - ord("0") < 10)
    is_start = np.zeros(len(codes) + 1, bool)
    is_start[1:-1] = (is_space[1:] & is_visible[:-1]) | (
        is_alnum[:-1] & ~is_alnum[1:] & is_visible[1:]
    )
    is_start[:-2] |= is_space[:-1] & is_visible[1:]
    is_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_start)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
    return words.dictionary_encode(), np.diff(
        np.searchsorted(word_offsets, text_offsets)
    )
