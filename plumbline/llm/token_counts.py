"""Count unigram tokenizer tokens without materializing them.

An Aho-Corasick automaton finds the vocabulary pieces in a text. A Viterbi pass stores only the best score
and its piece count for each prefix, so no lattice or backtracking is needed.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from collections.abc import Mapping, Sequence
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from plumbline.llm.characters import ConcatenatedTexts
from plumbline.llm.tasks import (
    WORD_SLICE_BYTES,
    BoundedCache,
    BroadcastModel,
    iter_text_chunks,
    map_texts,
)

PIECE_FILE = "piece_bpe_32k.model"
# SentencePiece's space marker, and the penalty for an unknown character relative to the lowest piece score.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0
_UNKNOWN = (1, None)
_WORD_START = re.compile(f"(?<!{SPACE_MARKER}){SPACE_MARKER}")


class UnigramCounter:
    """Count tokens using unigram tokenizer rules, accumulating scores in double precision.

    Ties between segmentations go to the one with the longer last piece. A character that is not itself in
    the vocabulary may be treated as *unknown*, which loses all ties. With ``byte_fallback``, it counts as one
    token per UTF-8 byte; otherwise consecutive unknown characters count as a single token.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        byte_fallback: bool = False,
        normalizer: SentencePieceProcessor | None = None,
    ):
        self._byte_fallback = byte_fallback
        self._normalizer = normalizer
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._known_characters = {piece for piece in scores if len(piece) == 1}
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        # If no piece spans a word boundary, every segmentation splits there, so words can be counted independently.
        self._by_words = SPACE_MARKER in scores and all(
            SPACE_MARKER not in p.lstrip(SPACE_MARKER) for p in scores
        )
        self._counts = BoundedCache(self._viterbi)

    @classmethod
    def load(cls, path: str | None = None) -> UnigramCounter:
        """Load pieces, scores and normalization rules from a SentencePiece model file.

        Defaults to ``PIECE_FILE`` in ``$TOKENIZER_DIR``. Scores are always interpreted as unigram scores.
        For a BPE model, including the default one, the counts therefore reflect unigram tokenization over
        its vocabulary rather than BPE merges.
        """
        model = SentencePieceProcessor(
            model_file=str(path or Path(os.environ["TOKENIZER_DIR"], PIECE_FILE))
        )
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = [
            piece_id
            for piece_id in ids
            if not any(is_special(piece_id) for is_special in special_checks)
        ]
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in regular_ids
        }
        return cls(scores, any(map(model.is_byte, ids)), model)

    def count_all(self, texts: Sequence[str]) -> np.ndarray:
        """Return the number of tokens in each text."""
        if self._normalizer is not None:
            texts = list(map(self._normalizer.normalize, texts))
        if not self._by_words:
            return self._count_together(texts)
        counts = np.zeros(len(texts), np.int64)
        for text_indices, chunks in iter_text_chunks(
            texts, WORD_SLICE_BYTES, _WORD_START
        ):
            counts[text_indices] += self._count_together(chunks)
        return counts

    def _count_together(self, texts: Sequence[str]) -> np.ndarray:
        joined = ConcatenatedTexts(texts)
        is_marker = joined.codes == ord(SPACE_MARKER)
        is_start = is_marker & ~np.roll(is_marker, 1) & self._by_words
        separators = joined.ends - 1
        is_start[separators] = is_start[separators - joined.lengths] = True
        starts = np.flatnonzero(is_start)
        distinct_words, word_ids = joined.distinct_pieces(starts)
        counts = np.fromiter(
            map(self._counts.__getitem__, distinct_words), np.int64, len(distinct_words)
        )[word_ids]
        counts[np.searchsorted(starts, separators)] = 0
        return np.bincount(joined.owners(starts), counts, joined.count).astype(np.int64)

    def _viterbi(self, word: bytes) -> int:
        text = word.decode()
        # Matches are ordered by end position, longest first, so only a strictly higher score replaces the best.
        matches = self._pieces.iter(text)
        if not self._known_characters.issuperset(text):
            unknown_matches = (
                (pos, _UNKNOWN)
                for pos, char in enumerate(text)
                if char not in self._known_characters
            )
            matches = heapq.merge(matches, unknown_matches, key=itemgetter(0))
        # Index n holds the prefix ending at character n; index -1 holds the empty prefix.
        scores = [-math.inf] * len(text) + [0.0]
        counts = [0] * (len(text) + 1)
        last_unknown_pos = None
        for pos, (length, score) in matches:
            path_score = scores[pos - length] + (
                self._unknown_score if score is None else score
            )
            if path_score > scores[pos]:
                num_tokens = 1
                if score is None:
                    num_tokens = (
                        len(text[pos].encode())
                        if self._byte_fallback
                        else last_unknown_pos != pos - 1
                    )
                    last_unknown_pos = pos
                scores[pos], counts[pos] = path_score, counts[pos - length] + num_tokens
        return counts[-2]


def count_tokens(docs: DataFrame, counter: UnigramCounter) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for every row, including null ids and duplicates, without a shuffle.

    Texts are never truncated. Null and empty texts have 0 tokens. Empty input produces empty output.
    """
    broadcast_counter = BroadcastModel(docs.sparkSession, counter)
    size = WORD_SLICE_BYTES
    return map_texts(
        docs,
        lambda texts: [broadcast_counter.get().count_all(texts)],
        "n_tokens bigint",
        size=size,
    )
