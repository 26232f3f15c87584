"""Detect and collapse periodic repetition in text, such as the output of a model stuck in a generation loop.

A *run* is a maximal span of words with smallest period q and length at least 2q. Each of its first q words
equals the word q positions later, so probing every q-th word for period q hits every run. This *harmonic grid*
takes O(n log n) probes across all periods. Each hit is extended in both directions with exact longest common
extension (LCE) queries on the recompression grammar of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from plumbline.llm.recompression import BACKWARD, FORWARD, Grammar
from plumbline.llm.tasks import (
    to_list_array,
    map_rows,
    enumerate_groups,
    slice_by_weight,
    sanitize_text,
)

MIN_WORDS = 12
_COLUMNS = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string"
_SLICE_BYTES = 1 << 20
_PROBES_AT_A_TIME = 1 << 16


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs`` and the collapsed ``text`` for each row, without a shuffle.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. ``runs`` lists the ``start``,
    ``length`` and ``period`` of every run of at least ``min_words`` words, sorted by start and then period.
    Runs may overlap and nest. ``text`` drops every word that falls after the first period of any run and joins
    the remaining words with single spaces.

    Each text is searched in full for every period, regardless of its length. Null or empty text yields no
    words, no runs and an empty ``text``. Null ids and duplicate rows are preserved. Empty input returns an
    empty DataFrame.
    """

    def collapse_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        tokens = pc.ascii_split_whitespace(batch["text"])
        is_word = pc.not_equal(tokens.values, "")
        words = tokens.values.filter(is_word)
        sizes = np.bincount(
            tokens.value_parent_indices().filter(is_word).to_numpy(),
            minlength=len(batch),
        )
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        starts, ends, periods = find_runs(
            words.dictionary_encode().indices.to_numpy(), sizes, min_words
        )

        doc_indices = np.searchsorted(offsets, starts, "right") - 1
        runs = pa.StructArray.from_arrays(
            [starts - offsets[doc_indices], ends - starts, periods],
            ["start", "length", "period"],
        )
        coverage_deltas = np.zeros(len(words) + 1, np.int32)
        np.add.at(coverage_deltas, starts + periods, 1)
        np.add.at(coverage_deltas, ends, -1)
        keep_indices = np.flatnonzero(
            np.cumsum(coverage_deltas[:-1], dtype=np.int32) == 0
        )
        collapsed = pc.binary_join(
            to_list_array(
                words.take(keep_indices),
                np.diff(np.searchsorted(keep_indices, offsets)),
            ),
            " ",
        )
        return [
            sizes,
            to_list_array(runs, np.bincount(doc_indices, minlength=len(batch))),
            collapsed,
        ]

    return map_rows(
        docs.select("doc_id", sanitize_text("text").alias("text")),
        collapse_batch,
        _COLUMNS,
        _SLICE_BYTES,
    )


def find_runs(
    words: np.ndarray, sizes: np.ndarray, min_words: int = MIN_WORDS
) -> np.ndarray:
    """Return the starts, ends and periods of all runs, sorted by start and then period.

    ``words`` holds the concatenated non-negative word ids of texts whose lengths are given by ``sizes``. Runs
    never cross a text boundary.
    """
    # A unique sentinel before each text and after the last one stops extensions at text boundaries.
    sentinels = words.max(initial=0) + 1 + np.arange(len(sizes) + 1)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    sequence = np.insert(words, offsets, sentinels)
    doc_starts = offsets[:-1] + np.arange(len(sizes)) + 1
    grammar = Grammar(sequence)
    runs = np.zeros((3, 0), np.int64)
    for positions, periods in _find_probe_hits(sequence, doc_starts, sizes, min_words):
        backward_lce = grammar.extensions(positions, positions + periods, BACKWARD)
        # Many probes hit the same long run, so keep only the first.
        is_first = backward_lce < _compute_strides(periods, min_words)
        positions = positions[is_first]
        periods = periods[is_first]
        backward_lce = backward_lce[is_first]
        forward_lce = grammar.extensions(positions, positions + periods, FORWARD)
        spans = np.stack(
            [positions - backward_lce, positions + periods + forward_lce, periods]
        )
        is_run = backward_lce + forward_lce >= _compute_strides(periods, min_words)
        runs = _keep_smallest_periods(np.hstack([runs, spans[:, is_run]]))
    runs[:2] -= np.searchsorted(doc_starts, runs[0], "right")
    return runs[:, np.lexsort([runs[2], runs[0]])]


def _compute_strides(periods: np.ndarray, min_words: int) -> np.ndarray:
    """Return the probe stride per period: how many consecutive words must match the word one period later."""
    return np.maximum(periods, min_words - periods)


def _find_probe_hits(
    sequence: np.ndarray, doc_starts: np.ndarray, sizes: np.ndarray, min_words: int
) -> Iterator[np.ndarray]:
    """Yield bounded batches of the positions and periods of probes whose word recurs one period later."""
    buffer = [np.zeros((2, 0), np.int64)]
    num_buffered = 0
    doc_indices, periods = enumerate_groups(sizes // 2)
    periods += 1
    probe_counts = (sizes[doc_indices] - periods) // _compute_strides(
        periods, min_words
    )
    for chunk in slice_by_weight(probe_counts, _PROBES_AT_A_TIME):
        group_indices, steps = enumerate_groups(probe_counts[chunk])
        probe_periods = periods[chunk][group_indices]
        positions = (doc_starts[doc_indices[chunk]] - 1)[group_indices] + (
            steps + 1
        ) * _compute_strides(probe_periods, min_words)
        hit_indices = np.flatnonzero(
            sequence.take(positions) == sequence.take(positions + probe_periods)
        )
        buffer.append(np.stack([positions[hit_indices], probe_periods[hit_indices]]))
        num_buffered += len(hit_indices)
        if num_buffered >= _PROBES_AT_A_TIME:
            yield np.hstack(buffer)
            buffer, num_buffered = buffer[:1], 0
    yield np.hstack(buffer)


def _keep_smallest_periods(spans: np.ndarray) -> np.ndarray:
    """Deduplicate spans by start and end, keeping the smallest period.

    A span of at least two periods has the same endpoints for each multiple of its smallest period.
    """
    sorted_spans = spans[:, np.lexsort(spans[::-1])]
    return sorted_spans[:, np.diff(sorted_spans[:2], prepend=-1).any(axis=0)]
