"""Document quality scoring with an additive model over full-text features.

The features apply to any language with space-delimited words: character class ratios, word and line
statistics, and repetition. Each feature has its own lookup table, so predictions are explainable.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame

from plumbline.llm import characters
from plumbline.llm.additive import AdditiveModel, BoostingConfig, fit_additive_model
from plumbline.llm.characters import (
    DIGIT,
    HASH_BASE,
    LOWER,
    PUNCTUATION,
    SPACE,
    SYMBOL,
    UPPER,
    ConcatenatedTexts,
)
from plumbline.llm.tasks import (
    flatten_lists,
    iter_text_chunks,
    map_texts,
    matrix_to_lists,
    apply_text_scorer,
)

THRESHOLD = 0.5
_LONG_WORD_LENGTH = 30
_TEXT_INDEX_SHIFT = np.uint64(40)


class _WordStats(NamedTuple):
    """Per-word inputs to feature extraction: text index (``owners``), hash and shape attributes."""

    owners: np.ndarray
    hashes: np.ndarray
    first_kinds: np.ndarray
    last_kinds: np.ndarray
    is_long: np.ndarray
    opens_line: np.ndarray


def compute_text_features(texts: Sequence[str]) -> dict[str, np.ndarray]:
    """Return each feature's values for the texts. Ratios with a zero denominator, as in an empty text, are 0."""
    char_counts, (text_ids, hashes, first_kinds, last_kinds, is_long, is_line_start) = (
        _scan_texts(texts)
    )
    num_texts = len(texts)
    non_space_counts = char_counts.sum(axis=0) - char_counts[SPACE]
    line_starts = np.flatnonzero(is_line_start)
    line_ends = np.append(line_starts, len(hashes))[1:]
    line_hashes = characters.hash_spans(hashes, line_starts, line_ends)
    is_trigram = text_ids[2:] == text_ids[:-2]
    trigrams = ((hashes[:-2] * HASH_BASE + hashes[1:-1]) * HASH_BASE + hashes[2:])[
        is_trigram
    ]

    def count_per_text(selector: np.ndarray | slice) -> np.ndarray:
        return np.bincount(text_ids[selector], minlength=num_texts)

    def ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    word_counts = count_per_text(slice(None))
    line_counts = count_per_text(line_starts)
    repeated_words, max_repeats = _repeats(text_ids, hashes, num_texts)
    adjacent_repeats = np.flatnonzero(
        (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    )
    return {
        "words": word_counts,
        "word_length": ratio(non_space_counts, word_counts),
        "words_per_line": ratio(word_counts, line_counts),
        "letter_share": ratio(
            char_counts[LOWER] + char_counts[UPPER], non_space_counts
        ),
        "capital_share": ratio(
            char_counts[UPPER], char_counts[LOWER] + char_counts[UPPER]
        ),
        "digit_share": ratio(char_counts[DIGIT], non_space_counts),
        "punctuation_share": ratio(char_counts[PUNCTUATION], non_space_counts),
        "symbol_share": ratio(char_counts[SYMBOL], non_space_counts),
        "words_opening_with_letter": ratio(
            count_per_text(first_kinds <= UPPER), word_counts
        ),
        "words_closing_with_letter": ratio(
            count_per_text(last_kinds <= UPPER), word_counts
        ),
        "long_words": ratio(count_per_text(is_long), word_counts),
        "punctuated_lines": ratio(
            count_per_text(line_starts[last_kinds[line_ends - 1] == PUNCTUATION]),
            line_counts,
        ),
        "repeated_words": ratio(repeated_words, word_counts),
        "commonest_word": ratio(max_repeats, word_counts),
        "stuttered_words": ratio(count_per_text(adjacent_repeats), word_counts),
        "repeated_triples": ratio(
            _repeats(text_ids[2:][is_trigram], trigrams, num_texts)[0], word_counts
        ),
        "repeated_lines": ratio(
            _repeats(text_ids[line_starts], line_hashes, num_texts)[0], line_counts
        ),
    }


def fit_quality_model(
    examples: DataFrame, boosting: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Train on the bounded DataFrame from ``sample_labelled_texts``, where label 1 means good quality.

    Features are computed on the executors, so the texts are never collected. Each term's ``features`` are
    indices into ``FEATURE_NAMES``. With no training examples, every text scores 0.5 and is therefore kept.
    """
    features_df = map_texts(
        examples,
        lambda texts: [matrix_to_lists(_rows(texts))],
        "row array<double>",
        "label",
    )
    table = features_df.toArrow()
    features = flatten_lists(table["row"])[0].reshape(-1, len(FEATURE_NAMES))
    labels = table["label"].to_numpy()
    # Sort so that the model does not depend on how the examples were partitioned.
    order = np.lexsort([labels, *features.T])
    return fit_additive_model(features[order], labels[order], boosting)


def quality_score(model: AdditiveModel, text: str | Column = "text") -> Column:
    """Return the probability that the full text is good quality.

    Null is scored as an empty string. Identical texts get identical scores.
    """
    return apply_text_scorer(lambda texts: model.probabilities(_rows(texts)), text)


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score at least ``threshold``, preserving all input columns regardless of their names.

    Each row is scored independently on its full text, so ids and duplicate rows have no effect. Empty input
    produces empty output.
    """
    return docs.filter(quality_score(model) >= threshold)


def _scan_texts(texts: Sequence[str]) -> tuple[np.ndarray, _WordStats]:
    """Compute per-text character class counts and per-word statistics, one chunk at a time."""
    char_counts = np.zeros((len(texts), SYMBOL + 1), np.int64)
    chunk_stats = []
    last_text_id = -1
    for chunk_text_ids, chunks in iter_text_chunks(texts):
        joined = ConcatenatedTexts(chunks)
        kinds = joined.through(characters.CHAR_KINDS)
        kind_counts = np.bincount(
            joined.owners() * (SYMBOL + 1) + kinds,
            minlength=joined.count * (SYMBOL + 1),
        )
        char_counts[chunk_text_ids] += kind_counts.reshape(joined.count, SYMBOL + 1)

        starts, ends = characters.runs(kinds != SPACE)
        text_ids = chunk_text_ids.astype(np.int32)[joined.owners(starts)]
        hashes = characters.hash_spans(
            joined.through(characters.LOWER_CASE_TABLE), starts, ends
        )
        line_numbers = np.searchsorted(
            np.flatnonzero(joined.codes == ord("\n")), starts
        )
        is_line_start = (np.diff(line_numbers, prepend=0) > 0) | (
            np.diff(text_ids, prepend=last_text_id) > 0
        )
        last_text_id = text_ids.max(initial=last_text_id)
        chunk_stats.append(
            (
                text_ids,
                hashes,
                kinds[starts],
                kinds[ends - 1],
                ends - starts > _LONG_WORD_LENGTH,
                is_line_start,
            )
        )
    return char_counts.T, _WordStats(*map(np.concatenate, zip(*chunk_stats)))


def _rows(texts: Sequence[str]) -> np.ndarray:
    return np.column_stack(list(compute_text_features(texts).values()))


def _repeats(
    text_ids: np.ndarray, hashes: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count duplicates per text, excluding first occurrences: in total, and for the most frequent item."""
    keys = text_ids.astype(np.uint64) << _TEXT_INDEX_SHIFT | hashes >> (
        64 - _TEXT_INDEX_SHIFT
    )
    distinct_keys, counts = np.unique(keys, return_counts=True)
    key_text_ids = (distinct_keys >> _TEXT_INDEX_SHIFT).astype(np.int64)
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, key_text_ids, counts - 1)
    return np.bincount(key_text_ids, counts - 1, num_texts), max_repeats


FEATURE_NAMES = tuple(compute_text_features([]))
