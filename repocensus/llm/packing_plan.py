"""Build a bin-packing plan for sequences using only the histogram of piece lengths.

A plan maps each pattern (the piece lengths in one sequence) to the number of sequences that use it. Plan size and
running time depend on the capacity and are almost independent of the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping

import numpy as np

Pattern = tuple[int, ...]
_MAX_COMPLEMENT = 3


class _LengthInventory:
    """Remaining piece counts by length, with an index of the sums reachable using one, two or three lengths.

    ``_ways[n][total]`` is the number of ordered selections of ``n`` available lengths that sum to ``total``.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(histogram)] = list(histogram.values())
        self._ways = [(np.arange(capacity + 1) == 0).astype(np.int64)]
        for _ in range(_MAX_COMPLEMENT):
            self._ways.append(
                np.convolve(self._ways[-1], self.counts > 0)[: capacity + 1]
            )

    def remove(self, length: int, count: int) -> None:
        self.counts[length] -= count
        if self.counts[length]:
            return
        # The index stores the powers of a polynomial p. Update it using the binomial expansion of (p - x^length)^n.
        for n, coefficients in (3, (-3, 3, -1)), (2, (-2, 1)), (1, (-1,)):
            for power, coefficient in enumerate(coefficients, 1):
                self._ways[n][power * length :] += (
                    coefficient * self._ways[n - power][: -power * length]
                )

    def complement(self, gap: int, available: np.ndarray) -> Pattern | None:
        """Return the fewest lengths (at most three) that sum to ``gap`` given the ``available`` counts, or None."""
        candidates = (
            self._choose(n, gap, available) for n in range(_MAX_COMPLEMENT + 1)
        )
        return next((lengths for lengths in candidates if lengths is not None), None)

    def _choose(self, n: int, gap: int, available: np.ndarray) -> Pattern | None:
        if not self._ways[n][gap]:
            return None
        if n == 0:
            return ()
        candidates = np.flatnonzero(
            (available[: gap + 1] > 0) & (self._ways[n - 1][gap::-1] > 0)
        )
        # Choose the longest of the n lengths first. Prefer even splits to save short pieces for small gaps.
        for length in candidates[candidates * n >= gap].tolist():
            available[length] -= 1
            rest = self._choose(n - 1, gap - length, available)
            available[length] += 1
            if rest is not None:
                return (length, *rest)
        return None


def _find_exact_pattern(inventory: _LengthInventory, capacity: int) -> Pattern | None:
    """Find an exact-fit pattern by greedily adding the longest piece that fits until the gap has a complement."""
    available = inventory.counts.copy()
    gap = capacity
    pattern = []
    while len(candidates := np.flatnonzero(available[: gap + 1])):
        length = int(candidates[-1])
        pattern.append(length)
        available[length] -= 1
        gap -= length
        if (complement := inventory.complement(gap, available)) is not None:
            return (*pattern, *complement)
    return None


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Pattern]:
    """Assign each piece, longest first, to the bin with the tightest fit. Identical bins are filled in bulk."""
    open_bins: list[tuple[int, Pattern, int]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            bin_idx = bisect_left(open_bins, (length,))
            gap, pattern, bin_count = (
                open_bins.pop(bin_idx)
                if bin_idx < len(open_bins)
                else (capacity, (), remaining)
            )
            per_bin = min(gap // length, remaining)
            bins_used = min(bin_count, remaining // per_bin)
            insort(
                open_bins,
                (gap - per_bin * length, pattern + (length,) * per_bin, bins_used),
            )
            if pattern and bins_used < bin_count:
                insort(open_bins, (gap, pattern, bin_count - bins_used))
            remaining -= per_bin * bins_used
    plan = Counter()
    for _, pattern, bin_count in open_bins:
        plan[pattern] += bin_count
    return plan


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Apply exact-fit patterns as often as the piece counts allow, then pack the rest with best-fit decreasing."""
    inventory = _LengthInventory(histogram, capacity)
    plan = Counter()
    residual = {}
    while len(available_lengths := np.flatnonzero(inventory.counts)):
        pattern = _find_exact_pattern(inventory, capacity)
        if pattern is None:
            longest = int(available_lengths[-1])
            residual[longest] = int(inventory.counts[longest])
            inventory.remove(longest, residual[longest])
            continue
        required_counts = Counter(pattern)
        sequence_count = min(
            int(inventory.counts[length]) // per_sequence
            for length, per_sequence in required_counts.items()
        )
        plan[pattern] += sequence_count
        for length, per_sequence in required_counts.items():
            inventory.remove(length, per_sequence * sequence_count)
    return plan + best_fit_decreasing(residual, capacity)
