"""Builds a bin-packing plan for training sequences from a histogram of piece lengths.

Each step creates as many identical sequences as the counts allow, so runtime and plan size depend
on the capacity rather than the number of pieces.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

MAX_COMPLEMENT_PIECES = 3


class PackingPattern(NamedTuple):
    """A layout of ordered (length, piece count) ``runs``, repeated ``sequences`` times."""

    runs: tuple[tuple[int, int], ...]
    sequences: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack ``counts[length]`` pieces of each length: exact fits first, the rest by best fit."""
    inventory = _PieceInventory(counts, capacity)
    exact_patterns = list(_pack_exact_fit(inventory, capacity))
    return exact_patterns + _pack_best_fit(inventory.set_aside, capacity)


class _PieceInventory:
    """Counts of unpacked pieces by length, with a subset-sum index for up to three pieces."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.set_aside: Counter[int] = Counter()
        # _ways[k, s] counts the k-piece subsets that sum to s, using up to three pieces per length.
        self._ways = np.zeros((MAX_COMPLEMENT_PIECES + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.add(length, count)

    def add(self, length: int, count: int) -> None:
        num_indexed = min(self.counts[length], MAX_COMPLEMENT_PIECES)
        self.counts[length] += count
        delta = min(self.counts[length], MAX_COMPLEMENT_PIECES) - num_indexed
        for _ in range(delta):
            self._ways[1:, length:] += self._ways[:-1, :-length].copy()
        for _ in range(-delta):
            for num_pieces in range(1, MAX_COMPLEMENT_PIECES + 1):
                self._ways[num_pieces, length:] -= self._ways[num_pieces - 1, :-length]

    def longest(self, max_length: int) -> int:
        return int(np.flatnonzero(self.counts[: max_length + 1]).max(initial=0))

    def complement(self, gap: int) -> list[int] | None:
        """Return the fewest available lengths (at most three) that sum to ``gap``, or None."""
        subset_sizes = np.flatnonzero(self._ways[:, gap])
        return self._split(gap, subset_sizes[0]) if len(subset_sizes) else None

    def _split(self, gap: int, num_pieces: int) -> list[int]:
        """Return ``num_pieces`` available lengths that sum to ``gap``.

        Similar lengths are preferred, to save short pieces for small gaps.
        """
        if num_pieces == 0:
            return []
        candidates = np.arange(gap // num_pieces, 0, -1)
        is_candidate = (self.counts[candidates] > 0) & (
            self._ways[num_pieces - 1, gap - candidates] > 0
        )
        for length in candidates[is_candidate].tolist():
            self.add(length, -1)
            is_feasible = self._ways[num_pieces - 1, gap - length] > 0
            other_lengths = (
                self._split(gap - length, num_pieces - 1) if is_feasible else None
            )
            self.add(length, 1)
            if is_feasible:
                return [*other_lengths, length]
        raise AssertionError("the index lists a sum that the stock cannot make")


def _pack_exact_fit(
    inventory: _PieceInventory, capacity: int
) -> Iterator[PackingPattern]:
    """Yield patterns that start with the longest piece and fill the remaining gap exactly.

    If three or fewer pieces cannot fill the gap, it is first reduced by adding the longest pieces
    that fit. Pieces with no exact fit are moved to ``inventory.set_aside``.
    """
    while first_length := inventory.longest(capacity):
        reserved, gap, length, complement = Counter(), capacity, first_length, None
        while length and complement is None:
            num_pieces = int(
                min(
                    inventory.counts[length],
                    max(1, gap // length - MAX_COMPLEMENT_PIECES),
                )
            )
            inventory.add(length, -num_pieces)
            reserved[length] += num_pieces
            gap -= length * num_pieces
            complement, length = inventory.complement(gap), inventory.longest(gap)
        for length, num_pieces in reserved.items():
            inventory.add(length, num_pieces)
        runs = (
            Counter([first_length])
            if complement is None
            else reserved + Counter(complement)
        )
        num_sequences = int(
            min(
                inventory.counts[length] // num_pieces
                for length, num_pieces in runs.items()
            )
        )
        for length, num_pieces in runs.items():
            inventory.add(length, -num_pieces * num_sequences)
        if complement is None:
            inventory.set_aside[first_length] = num_sequences
        else:
            yield PackingPattern(tuple(runs.items()), num_sequences)


def _pack_best_fit(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack by best-fit decreasing: longest piece first, into the smallest gap that fits it."""
    patterns_by_gap: dict[int, list[PackingPattern]] = defaultdict(list)
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            gap = next(
                (gap for gap in range(length, capacity) if patterns_by_gap.get(gap)),
                capacity,
            )
            runs, num_sequences = (
                patterns_by_gap[gap].pop()
                if gap < capacity
                else PackingPattern((), remaining)
            )
            num_pieces = min(gap // length, remaining)
            num_filled = min(num_sequences, remaining // num_pieces)
            patterns_by_gap[gap - num_pieces * length].append(
                PackingPattern((*runs, (length, num_pieces)), num_filled)
            )
            if runs and num_filled < num_sequences:
                patterns_by_gap[gap].append(
                    PackingPattern(runs, num_sequences - num_filled)
                )
            remaining -= num_pieces * num_filled
    return [pattern for patterns in patterns_by_gap.values() for pattern in patterns]
