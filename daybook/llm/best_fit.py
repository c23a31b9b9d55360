"""Best-fit-decreasing bin packing over a histogram of lengths, with a segment tree to find the best-fit bin.

Bins that hold the same lengths are processed as a group, so the running time depends on the bin capacity
rather than the number of items.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class BinPattern(NamedTuple):
    """A layout shared by ``bins`` bins, given as ordered ``runs`` of (item length, item count)."""

    runs: tuple[tuple[int, int], ...]
    bins: int


class CapacityTree:
    """Segment tree of open bins, indexed by free space. Each node stores the maximum free space in its subtree."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._patterns: list[list[BinPattern]] = [[] for _ in range(capacity + 1)]

    def put(self, free_space: int, pattern: BinPattern) -> None:
        """Add a pattern whose bins each have ``free_space`` remaining."""
        self._patterns[free_space].append(pattern)
        self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, BinPattern] | None:
        """Pop the best-fit pattern for ``length``. Return (free space, pattern), or None if no bin fits."""
        if self._most[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._most[2 * node] >= length else 2 * node + 1
        free_space = node - self._leaves
        pattern = self._patterns[free_space].pop()
        self._refresh(free_space)
        return free_space, pattern

    def patterns(self) -> list[BinPattern]:
        """Return all bin patterns, fullest first."""
        return [pattern for patterns in self._patterns for pattern in patterns]

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most[node] = free_space if self._patterns[free_space] else 0
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Pack ``counts[length]`` items of each length, longest first, each into the fullest bin it fits in."""
    if not all(0 < length <= capacity for length in counts):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    open_bins = CapacityTree(capacity)
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            free_space, pattern = open_bins.take_tightest(length) or (
                capacity,
                BinPattern((), remaining),
            )
            # The chosen bin remains the best fit until it has no space for another item of this length.
            items_per_bin = min(free_space // length, remaining)
            bins_used = min(pattern.bins, remaining // items_per_bin)
            if pattern.runs and bins_used < pattern.bins:
                open_bins.put(
                    free_space, BinPattern(pattern.runs, pattern.bins - bins_used)
                )
            open_bins.put(
                free_space - items_per_bin * length,
                BinPattern((*pattern.runs, (length, items_per_bin)), bins_used),
            )
            remaining -= items_per_bin * bins_used
    return open_bins.patterns()


class PlacementRun(NamedTuple):
    """Bin assignment for the items of one ``length`` with ranks in ``[first_rank, end_rank)``.

    They fill consecutive bins from ``first_bin``, with ``each`` items per bin starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    each: int
    first_bin: int
    first_offset: int


def assign_placements(patterns: list[BinPattern]) -> list[PlacementRun]:
    """Number the bins and assign their slots to the items of each length in rank order."""
    runs, ranks, first_bin = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, items_per_bin in pattern.runs:
            runs.append(
                PlacementRun(
                    length,
                    ranks[length],
                    ranks[length] + items_per_bin * pattern.bins,
                    items_per_bin,
                    first_bin,
                    offset,
                )
            )
            ranks[length] += items_per_bin * pattern.bins
            offset += items_per_bin * length
        first_bin += pattern.bins
    return runs
