"""Build a bin-packing plan for training sequences from the histogram of chunk lengths alone.

Each step repeats a pattern as many times as the remaining chunks allow, so run time and plan size
depend on the sequence capacity rather than the number of chunks.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """Chunk counts by length for one sequence (``pieces``), repeated ``sequences`` times."""

    pieces: Counter
    sequences: int

    @property
    def tokens(self) -> int:
        return sum(length * count for length, count in self.pieces.items())


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack sequences exactly where up to three chunks fill the free space, then use best-fit decreasing for the rest."""
    inventory = _ChunkInventory(histogram, capacity)
    exact_patterns, residual = [], Counter()
    while max_length := inventory.longest(capacity, Counter()):
        if chunks := inventory.exact_fill(max_length):
            num_sequences = min(
                int(inventory.counts[length]) // count
                for length, count in chunks.items()
            )
            exact_patterns.append(PackingPattern(chunks, num_sequences))
            inventory.take(chunks, num_sequences)
        else:
            residual[max_length] = int(inventory.counts[max_length])
            inventory.take({max_length: 1}, residual[max_length])
    return exact_patterns + best_fit_decreasing(residual, capacity)


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each chunk, longest first, to the fullest sequence with enough free space."""
    bins: list[tuple[int, PackingPattern]] = []

    def add_pattern(chunks: Counter, num_sequences: int) -> None:
        if num_sequences and chunks:
            pattern = PackingPattern(chunks, num_sequences)
            insort(
                bins, (capacity - pattern.tokens, pattern), key=lambda entry: entry[0]
            )

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            bin_idx = bisect_left(bins, length, key=lambda entry: entry[0])
            free_space, target = (
                bins.pop(bin_idx)
                if bin_idx < len(bins)
                else (capacity, PackingPattern(Counter(), remaining))
            )
            chunks_per_sequence = min(free_space // length, remaining)
            num_filled = min(target.sequences, remaining // chunks_per_sequence)
            add_pattern(
                target.pieces + Counter({length: chunks_per_sequence}), num_filled
            )
            add_pattern(target.pieces, target.sequences - num_filled)
            remaining -= num_filled * chunks_per_sequence
    return [pattern for _, pattern in bins]


class _ChunkInventory:
    """Remaining chunk counts, with lookup tables counting the ways one, two or three lengths add up to each sum."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(histogram)] = list(histogram.values())
        singles = np.sign(self.counts)
        pairs = np.convolve(singles, singles)[: capacity + 1]
        self._sums = {
            1: singles,
            2: pairs,
            3: np.convolve(pairs, singles)[: capacity + 1],
        }

    def take(self, chunks: Mapping[int, int], repeats: int) -> None:
        for length, count in chunks.items():
            self.counts[length] -= count * repeats
            if not self.counts[length]:
                self._forget(length)

    def longest(self, max_length: int, reserved: Counter) -> int:
        """Return the largest length up to ``max_length`` with an unreserved chunk, or 0 if there is none."""
        lengths = np.flatnonzero(self.counts[: max(max_length, 0) + 1])[::-1]
        return next(
            (
                int(length)
                for length in lengths
                if self.counts[length] > reserved[length]
            ),
            0,
        )

    def exact_fill(self, first_length: int) -> Counter | None:
        """Return chunks that exactly fill a sequence starting with ``first_length``, or None if none are found.

        Long chunks are added greedily until at most three more can fill the remaining gap.
        """
        chunks = Counter({first_length: 1})
        gap = self.capacity - first_length
        while gap:
            for num_chunks in self._sums:
                if solution := self._complement(gap, num_chunks, chunks, gap):
                    return solution
            filler_length = self.longest(gap // 2, chunks)
            if not filler_length:
                return None
            copies = max(
                1,
                min(
                    gap // filler_length - 3,
                    int(self.counts[filler_length]) - chunks[filler_length],
                ),
            )
            chunks[filler_length] += copies
            gap -= copies * filler_length
        return chunks

    def _complement(
        self, gap: int, num_chunks: int, reserved: Counter, max_length: int
    ) -> Counter | None:
        """Return ``reserved`` plus ``num_chunks`` available chunks up to ``max_length`` that sum to ``gap``, or None."""
        if not self._sums[num_chunks][gap]:
            return None
        if num_chunks == 1:
            return (
                reserved + Counter([gap]) if self.counts[gap] > reserved[gap] else None
            )
        # Try balanced splits first to conserve short chunks, the only ones that can fill small gaps.
        candidates = np.arange(-(-gap // num_chunks), min(gap, max_length + 1))
        for length in candidates[
            (self.counts[candidates] > 0)
            & (self._sums[num_chunks - 1][gap - candidates] > 0)
        ].tolist():
            if self.counts[length] > reserved[length]:
                if solution := self._complement(
                    gap - length, num_chunks - 1, reserved + Counter([length]), length
                ):
                    return solution
        return None

    def _forget(self, length: int) -> None:
        """Remove every ordered tuple containing ``length`` one, two or three times from the sum tables."""
        singles, pairs, triples = self._sums.values()

        def subtract_at(table: np.ndarray, counts: np.ndarray, offset: int) -> None:
            view = table[offset : offset + len(counts)]
            view -= counts[: len(view)]

        unit_count = np.ones(1, np.int64)
        singles[length] = 0
        subtract_at(pairs, 2 * singles, length)
        subtract_at(pairs, unit_count, 2 * length)
        subtract_at(triples, 3 * pairs, length)
        subtract_at(triples, 3 * singles, 2 * length)
        subtract_at(triples, unit_count, 3 * length)
