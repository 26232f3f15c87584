"""Best-fit decreasing bin packing, planned from a histogram of item lengths.

Items are processed longest first, and each goes into the open bin with the smallest remaining capacity that
fits it. A segment tree over the remaining capacities finds that bin in logarithmic time (Ding et al., 2024).

Items of equal length are interchangeable, as are bins with equal remaining capacity. A bin that receives an
item also remains the best fit for the next item of that length, until no more fit. A single lookup can
therefore assign a batch of items to a range of bins, with the same result as placing them one at a time. The
plan has only a few steps per length, regardless of the number of items.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np


class BinSegmentTree:
    """Segment tree of bin id ranges, indexed by remaining capacity. Each node stores its subtree's maximum."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._ranges: list[list[range]] = [[] for _ in range(capacity + 1)]

    def put(self, free_space: int, bins: range) -> None:
        """Insert ``bins``, each with ``free_space`` remaining. Full bins are not tracked."""
        if free_space and bins:
            self._ranges[free_space].append(bins)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop a range of best-fit bins for ``length``. Return their free space and ids, or None if none fit."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < length)
        free_space = node - self._leaves
        bins = self._ranges[free_space].pop()
        self._refresh(free_space)
        return free_space, bins

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._greatest[node] = free_space if self._ranges[free_space] else 0
        while node := node // 2:
            self._greatest[node] = max(
                self._greatest[2 * node], self._greatest[2 * node + 1]
            )


@dataclass(frozen=True)
class PackingPlan:
    """Assignment of items to bins. Items are indexed longest first; ``longer[n]`` counts those longer than n.

    Each row of ``steps`` is (first item index, first bin, items per bin, offset of the first item).
    """

    bins: int
    longer: np.ndarray
    steps: np.ndarray

    def places(
        self, lengths: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's bin and offset, given its zero-based rank among items of the same length."""
        item_indices = self.longer[lengths] + ranks
        step_indices = np.searchsorted(self.steps[:, 0], item_indices, "right") - 1
        first_item, first_bin, items_per_bin, first_offset = self.steps[step_indices].T
        bins_before, items_before = np.divmod(item_indices - first_item, items_per_bin)
        return first_bin + bins_before, first_offset + items_before * lengths


def best_fit_decreasing(length_counts: Mapping[int, int], capacity: int) -> PackingPlan:
    """Build a packing plan from the item count per length. Lengths must be between 1 and ``capacity``."""
    open_bins = BinSegmentTree(capacity)
    longer_counts = np.zeros(capacity + 1, np.int64)
    steps = []
    num_bins = num_placed = 0
    for length in sorted(length_counts, reverse=True):
        longer_counts[length], end_index = (
            num_placed,
            num_placed + length_counts[length],
        )
        while num_pending := end_index - num_placed:
            best_fit = open_bins.take_tightest(length)
            free_space, bins = best_fit or (
                capacity,
                range(num_bins, num_bins + num_pending),
            )
            items_per_bin = min(free_space // length, num_pending)
            used_bins = bins[: num_pending // items_per_bin]
            if best_fit:
                open_bins.put(free_space, bins[len(used_bins) :])
            else:
                num_bins = used_bins.stop
            open_bins.put(free_space - items_per_bin * length, used_bins)
            steps.append(
                (num_placed, used_bins.start, items_per_bin, capacity - free_space)
            )
            num_placed += len(used_bins) * items_per_bin
    return PackingPlan(
        num_bins, longer_counts, np.array(steps, np.int64).reshape(-1, 4)
    )
