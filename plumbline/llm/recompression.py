"""Run-length grammar construction by recompression, with longest common extension (LCE) queries.

Recompression (Jeż, 2015) alternates two steps until one symbol remains. *Block compression* replaces each run
of a repeated symbol with a new symbol. *Pair compression* partitions the symbols into left and right sets, and
replaces each adjacent left-right pair with a new symbol. Both steps are local, so equal substrings are parsed
identically except near their boundaries. An LCE query can therefore skip increasingly large matching symbols,
and takes a number of steps logarithmic in the sequence length (I, 2017). Substrings are never compared by
hash, so results are exact.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa

from plumbline.llm.characters import mix64, runs

FORWARD, BACKWARD = range(2)


class Grammar:
    """The production rules for one sequence, plus the largest symbols adjacent to each boundary in it.

    Terminals are non-negative integers. The sequence must start and end with a unique sentinel, so that every
    extension stops within bounds. A rule's id is always greater than the ids of its children.
    """

    def __init__(self, terminals: np.ndarray):
        self._terminals = self.symbols = int(terminals.max()) + 1
        max_symbols = self._terminals + len(terminals)
        # Per symbol: its expanded length, its first and last child, and that child's repeat count (exponent).
        self._lengths, self._powers = np.ones((2, max_symbols), np.int32)
        self._parts = np.zeros((2, max_symbols), np.int32)
        # For the boundary before each position: the largest symbols that start and end there. Inside a
        # block, also the number of repeats remaining in that direction.
        self._beside = np.zeros((2, len(terminals)), np.int32)
        self._repeats = np.ones((2, len(terminals)), np.int32)

        sequence = terminals.astype(np.int32)
        positions = np.arange(len(terminals), dtype=np.int32)
        for depth in count():
            if len(sequence) < 2:
                break
            sequence, positions = self._compress_pairs(
                *self._compress_blocks(sequence, positions), depth
            )
        self.depth = depth

    def extensions(
        self, left: np.ndarray, right: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return the LCE length, in terminals, for each pair of distinct boundaries in the given direction."""
        adjacent = self._beside[direction]
        repeats = self._repeats[direction]
        children = self._parts[direction]
        match_lengths = np.zeros(len(left), np.int64)
        pending = np.arange(len(left))
        offsets = np.stack([left, right])
        symbols = adjacent[offsets]
        copies = repeats[offsets]
        while len(pending):
            larger = symbols.max(axis=0)
            are_equal = symbols[0] == symbols[1]
            step = are_equal * self._lengths[larger] * copies.min(axis=0)
            match_lengths[pending] += step
            offsets += step if direction == FORWARD else -step
            # On a match, both sides restart at their new boundaries. Otherwise, expand the rule with the larger id.
            should_expand = symbols == larger
            copies = np.where(
                are_equal,
                repeats[offsets],
                np.where(should_expand, self._powers[larger], copies),
            )
            symbols = np.where(
                are_equal,
                adjacent[offsets],
                np.where(should_expand, children[larger], symbols),
            )
            active = np.flatnonzero(are_equal | (larger >= self._terminals))
            pending = pending[active]
            offsets = offsets[:, active]
            symbols = symbols[:, active]
            copies = copies[:, active]
        return match_lengths

    def _compress_blocks(
        self, sequence: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_repeat = sequence[1:] == sequence[:-1]
        if not is_repeat.any():
            return sequence, positions
        starts, ends = runs(is_repeat)
        interior = np.flatnonzero(is_repeat) + 1
        self._repeats[FORWARD, positions[interior]] = (
            np.repeat(ends + 1, ends - starts) - interior
        )
        self._repeats[BACKWARD, positions[interior]] = interior - np.repeat(
            starts, ends - starts
        )
        block_rules = self._rules(sequence[starts], sequence[starts], ends + 1 - starts)
        return self._replaced(sequence, positions, starts, block_rules, interior)

    def _compress_pairs(
        self, sequence: np.ndarray, positions: np.ndarray, depth: int
    ) -> tuple[np.ndarray, ...]:
        """Merge left-right pairs. Sides are reassigned at each depth, so on average 1/4 of adjacent pairs merge."""
        is_left = (
            mix64(sequence.astype(np.uint64) + np.uint64((depth + 1) << 32)).view(
                np.int64
            )
            < 0
        )
        starts = np.flatnonzero(is_left[:-1] & ~is_left[1:])
        pair_rules = self._rules(
            sequence[starts], sequence[starts + 1], np.ones_like(starts)
        )
        return self._replaced(sequence, positions, starts, pair_rules, starts + 1)

    def _rules(
        self, first: np.ndarray, last: np.ndarray, exponents: np.ndarray
    ) -> np.ndarray:
        """Allocate a new symbol for each distinct pair (exponent 1) or distinct block."""
        encoded = pa.array(
            first.astype(np.int64) << 32 | last + exponents
        ).dictionary_encode()
        rules = encoded.indices.to_numpy() + self.symbols
        self.symbols += len(encoded.dictionary)
        (
            self._parts[FORWARD, rules],
            self._parts[BACKWARD, rules],
            self._powers[rules],
        ) = (first, last, exponents)
        self._lengths[rules] = self._lengths[first] + self._lengths[last] * np.maximum(
            exponents - 1, 1
        )
        return rules

    def _replaced(
        self,
        sequence: np.ndarray,
        positions: np.ndarray,
        starts: np.ndarray,
        rules: np.ndarray,
        interior: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply ``rules`` and return the next level's sequence and positions.

        The boundaries before the ``interior`` symbols are merged away, so their adjacent symbols are now final.
        """
        self._beside[FORWARD, positions[interior]] = sequence[interior]
        self._beside[BACKWARD, positions[interior]] = sequence[interior - 1]
        sequence[starts] = rules
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[interior] = False
        remaining = np.flatnonzero(keep_mask)
        return sequence.take(remaining), positions.take(remaining)
