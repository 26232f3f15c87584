"""Byte-level byte-pair encoding (BPE) using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded in
isolation, yields the same two tokens. Each prefix of a text therefore has exactly one valid last token:
the one that ends there and is compatible with the last token of the preceding prefix. Backtracking
through a table of these tokens encodes the text, and entries before an edit position remain valid.
"""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.llm import tasks
from plumbline.llm.characters import ConcatenatedTexts, build_class_table
from plumbline.llm.tasks import (
    BoundedCache,
    BroadcastModel,
    flatten_lists,
    to_list_array,
    map_rows,
    map_texts,
    sanitize_text,
)

RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for the rank file. Each match, called a *piece*, is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_LETTER, _NUMBER, _OTHER, _SPACE, _TEXT_END = range(5)
_CHAR_CLASSES = build_class_table(
    {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\p{White_Space}"}, _OTHER
)
# A piece always ends where whitespace begins, regardless of the surrounding context.
_NEXT_BREAK = regex.compile(r"\P{White_Space}\p{White_Space}")
_PREVIOUS_BREAK = regex.compile(_NEXT_BREAK.pattern, regex.REVERSE)
_NUM_BYTE_TOKENS = 256
# Encodings are cached as packed bytes, which use far less memory than lists of ids.
_TOKEN_ID_DTYPE = np.dtype("<i4")
_ID_BYTES = _TOKEN_ID_DTYPE.itemsize


def find_piece_starts(texts: ConcatenatedTexts) -> np.ndarray:
    """Return the start offsets of ``SPLIT_PATTERN`` matches and of each text's newline terminator (vectorized)."""
    classes = texts.through(_CHAR_CLASSES)
    classes[texts.ends - 1] = _TEXT_END
    is_start = (classes != np.roll(classes, 1)) | (classes == _TEXT_END)
    # The last whitespace character before a word is split from its run, and joins the word if it is a plain space.
    before_word = np.flatnonzero((classes[:-1] == _SPACE) & (classes[1:] < _SPACE))
    is_start[before_word] = True
    is_start[before_word + 1] = texts.codes[before_word] != ord(" ")
    apostrophes = np.flatnonzero(is_start & (texts.codes == ord("'")))
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, char in enumerate(contraction):
            matches = matches[texts.codes[matches + offset] == ord(char)]
        is_start[matches + 1] = False
        is_start[matches + len(contraction)] = True
    return np.flatnonzero(is_start)


class BytePairCodec:
    """BPE tokenizer in which a token's id is its merge rank and the 256 single-byte tokens come first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.tokens = sorted(ranks, key=ranks.get)
        is_contiguous = [ranks[token] for token in self.tokens] == list(
            range(len(ranks))
        )
        if (
            not is_contiguous
            or [len(token) for token in self.tokens[:_NUM_BYTE_TOKENS]]
            != [1] * _NUM_BYTE_TOKENS
        ):
            raise ValueError(
                "ranks must count from 0 without gaps, and start with the 256 single bytes"
            )
        self.longest_token = max(map(len, self.tokens))
        self._halves = {
            rank: pair
            for token, rank in ranks.items()
            if (pair := _find_last_merge(token, ranks))
        }
        self._merged = {pair: rank for rank, pair in self._halves.items()}
        reachable = {
            self.tokens[rank]: rank
            for rank in [*range(_NUM_BYTE_TOKENS), *self._halves]
        }
        # Index every token suffix, so a search over increasingly long suffixes can stop at the first miss.
        self._endings = {
            token[i:]: None for token in reachable for i in range(len(token))
        } | reachable
        # A token that is unreachable through merges is still used for a piece that matches it exactly.
        self._whole_pieces = {
            token: _pack_token_id(ranks[token])
            for token in ranks.keys() - reachable.keys()
        }
        self._token_bytes = pa.array(self.tokens, pa.binary())
        self._prefixes, self._stay_apart = BoundedCache(
            self._encode_prefix
        ), BoundedCache(self._check_pair, entries=200_000)

    @classmethod
    def load(cls, path: str | None = None) -> BytePairCodec:
        """Load a ``.tiktoken`` rank file. Defaults to ``RANK_FILE`` in ``$TOKENIZER_DIR``."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], RANK_FILE))
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode a single text into token ids."""
        return self.encode_all([text]).values.to_numpy()

    def encode_all(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode each text into token ids. Special token strings are treated as ordinary text."""
        chunks = tasks.iter_text_chunks(texts, tasks.WORD_SLICE_BYTES)
        text_indices, encoded = zip(
            *((indices, self._encode_together(chunk)) for indices, chunk in chunks)
        )
        ids, lengths = flatten_lists(pa.concat_arrays(encoded))
        return to_list_array(
            ids, np.bincount(np.concatenate(text_indices), lengths, len(texts))
        )

    def decode(self, ids: Sequence[int]) -> bytes:
        """Decode token ids into bytes."""
        return b"".join(map(self.tokens.__getitem__, ids))

    def decode_all(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list into bytes. A null list yields empty bytes; any null or unknown id yields null."""
        ids, lengths = flatten_lists(id_lists)
        in_vocab = (ids >= 0) & (ids < len(self.tokens))
        tokens = self._token_bytes.take(pa.array(ids, pa.int32(), mask=~in_vocab))
        return pc.binary_join(to_list_array(tokens, lengths), b"")

    def edit(
        self, ids: Sequence[int], start: int, end: int, inserted: str
    ) -> np.ndarray:
        """Return the ids after replacing code points ``start`` to ``end``, re-encoding only the affected words."""
        text = self.decode(ids).decode()
        prev_break = _PREVIOUS_BREAK.search(text, 0, start)
        next_break = _NEXT_BREAK.search(text, end)
        left = prev_break.start() + 1 if prev_break else 0
        right = next_break.start() + 1 if next_break else len(text)
        token_ends = np.cumsum([len(self.tokens[token]) for token in ids])
        first, last = np.searchsorted(
            token_ends, [len(text[:pos].encode()) for pos in (left, right)], "right"
        )
        original_ids = np.asarray(ids, np.int32)
        replacement_ids = self.encode(text[left:start] + inserted + text[end:right])
        return np.concatenate(
            [original_ids[:first], replacement_ids, original_ids[last:]]
        )

    def last_token(self, data: bytes, last_token_before: Callable[[int], int]) -> int:
        """Return the valid last token of ``data``, where ``last_token_before(n)`` is that of ``data[:-n]``."""
        candidates = []
        for size in range(2, len(data) + 1):
            if (suffix := data[-size:]) not in self._endings:
                break
            if (token := self._endings[suffix]) is not None:
                candidates.append((token, size))
        for token, size in reversed(candidates):
            if size == len(data) or self._stay_apart[last_token_before(size), token]:
                return token
        return self._endings[data[-1:]]

    def _encode_together(self, texts: Sequence[str]) -> pa.ListArray:
        concatenated = ConcatenatedTexts(texts)
        starts = find_piece_starts(concatenated)
        distinct_pieces, piece_ids = concatenated.distinct_pieces(starts)
        packed = [
            self._whole_pieces.get(piece) or self._prefixes[piece]
            for piece in distinct_pieces
        ]
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // _ID_BYTES
        encodings = to_list_array(
            np.frombuffer(b"".join(packed), _TOKEN_ID_DTYPE), sizes
        )
        terminators = np.searchsorted(starts, concatenated.ends - 1)
        piece_ids = np.delete(piece_ids, terminators)
        text_indices = concatenated.owners(np.delete(starts, terminators))
        return to_list_array(
            encodings.take(piece_ids).flatten(),
            np.bincount(text_indices, sizes[piece_ids], concatenated.count),
        )

    def _encode_prefix(self, data: bytes) -> bytes:
        """Encode ``data`` into packed ids. Short pieces share a cache, since most words have common prefixes."""
        if len(data) > self._prefixes.longest_key or not data:
            return b"".join(map(_pack_token_id, PrefixTable(self, data).ids()))
        cache = self._prefixes
        token = self.last_token(
            data,
            lambda size: int.from_bytes(cache[data[:-size]][-_ID_BYTES:], "little"),
        )
        return cache[data[: -len(self.tokens[token])]] + _pack_token_id(token)

    def _check_pair(self, pair: tuple[int, int]) -> bool:
        """Undo both tokens' merges, latest first, and return True if no earlier merge crosses their boundary."""
        left, right = pair
        rank_limit = math.inf
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if left < _NUM_BYTE_TOKENS and right < _NUM_BYTE_TOKENS:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                # Equal-rank merges apply left to right, and the boundary is to the left of this merge.
                rank_limit = right + 1
                right = self._halves[right][0]
        return False


class PrefixTable:
    """The bytes of one piece and the last token of each prefix, updated incrementally on appends and edits."""

    def __init__(self, codec: BytePairCodec, data: bytes = b""):
        self._codec = codec
        self._data = bytearray()
        self._last_tokens = []
        self.append(data)

    def append(self, data: bytes) -> None:
        """Append bytes. Existing entries are unchanged."""
        self._data += data
        self._fill(len(self._data))

    def replace(self, start: int, end: int, data: bytes) -> int:
        """Replace bytes ``start`` to ``end`` with ``data`` and return the number of entries recomputed.

        An entry depends only on the preceding window of ``longest_token`` bytes. Once such a window
        after the edit matches the old table, the rest of the old table can be reused.
        """
        old_table = self._last_tokens
        window = self._codec.longest_token
        shift = start + len(data) - end
        self._data[start:end] = data
        self._last_tokens = new_table = old_table[:start]
        for length in range(start + len(data) + window, len(self._data), window):
            self._fill(length)
            if (
                new_table[-window:]
                == old_table[length - shift - window : length - shift]
            ):
                new_table += old_table[length - shift :]
                return length - start
        self._fill(len(self._data))
        return len(new_table) - start

    def ids(self, length: int | None = None) -> list[int]:
        """Return the token ids of the first ``length`` bytes (all bytes by default)."""
        ids = []
        pos = len(self._data) if length is None else length
        while pos:
            ids.append(self._last_tokens[pos - 1])
            pos -= len(self._codec.tokens[ids[-1]])
        return ids[::-1]

    def _fill(self, length: int) -> None:
        table = self._last_tokens
        window = self._codec.longest_token + 1
        for end in range(len(table) + 1, length + 1):
            suffix = bytes(self._data[max(0, end - window) : end])
            table.append(self._codec.last_token(suffix, lambda size: table[-size]))


def encode_documents(docs_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for every row, including null and duplicate keys, without a shuffle.

    Texts are never truncated. A null or empty text yields no tokens, and empty input yields empty output.
    """
    broadcast_codec = BroadcastModel(docs_df.sparkSession, codec)
    slice_bytes = tasks.WORD_SLICE_BYTES
    return map_texts(
        docs_df,
        lambda texts: [broadcast_codec.get().encode_all(texts)],
        "ids array<int>",
        size=slice_bytes,
    )


def decode_documents(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return ``doc_id`` and the ``decoded`` bytes of each row's ``ids``; see ``BytePairCodec.decode_all``."""
    broadcast_codec = BroadcastModel(encoded_df.sparkSession, codec)
    ids_df = encoded_df.select("doc_id", "ids")
    return map_rows(
        ids_df,
        lambda batch: [broadcast_codec.get().decode_all(batch["ids"])],
        "decoded binary",
    )


def round_trip_documents(docs_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return the columns of ``encode_documents`` and ``decode_documents`` in a single pass, to audit a corpus."""
    broadcast_codec = BroadcastModel(docs_df.sparkSession, codec)

    def round_trip(texts: list[str]) -> list[pa.Array]:
        ids = broadcast_codec.get().encode_all(texts)
        return [ids, broadcast_codec.get().decode_all(ids)]

    return map_texts(
        docs_df,
        round_trip,
        "ids array<int>, decoded binary",
        size=tasks.WORD_SLICE_BYTES,
    )


def edit_documents(edits_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Apply one edit per encoded text and return ``doc_id`` and ``ids``, identical to a full re-encode.

    ``edits_df`` has ``doc_id``, ``ids``, and the ``inserted`` text that replaces code points ``start`` to
    ``end``. A null ``start`` appends, a null ``end`` deletes nothing, and positions are clamped to the text.
    """
    broadcast_codec = BroadcastModel(edits_df.sparkSession, codec)
    start = F.greatest(F.coalesce("start", F.lit(2**31 - 1)), F.lit(0))
    normalized_df = edits_df.select(
        "doc_id",
        F.coalesce("ids", F.array()).alias("ids"),
        start.alias("start"),
        F.greatest("end", start).alias("end"),
        sanitize_text("inserted").alias("inserted"),
    )

    def apply_edits(batch: pa.RecordBatch) -> list[pa.Array]:
        edited = [
            broadcast_codec.get().edit(**row)
            for row in batch.drop_columns("doc_id").to_pylist()
        ]
        return [to_list_array(np.concatenate(edited), [len(ids) for ids in edited])]

    return map_rows(normalized_df, apply_edits, "ids array<int>")


def _pack_token_id(token: int) -> bytes:
    return token.to_bytes(_ID_BYTES, "little")


def _find_last_merge(
    token: bytes, ranks: Mapping[bytes, int]
) -> tuple[int, int] | None:
    """Return the two token ids that merge into ``token``, or None for a single byte or an unreachable token."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        merge_ranks = [
            ranks.get(left + right, math.inf) for left, right in pairwise(parts)
        ]
        min_rank = min(merge_ranks)
        if min_rank == math.inf:
            return None
        if min_rank > ranks[token]:
            raise ValueError(
                f"{token!r} ranks before one of its parts, so the ranks are no order of merges"
            )
        i = merge_ranks.index(min_rank)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return (ranks[parts[0]], ranks[parts[1]]) if len(parts) == 2 else None
