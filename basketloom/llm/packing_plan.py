"""Plan the bin packing of pieces into sequences, using only a histogram of piece lengths.

Running time and plan size depend on the sequence capacity, not on the number of pieces.
"""

from collections import Counter, defaultdict
from math import comb
from typing import NamedTuple

import numpy as np

_MAX_COMPLEMENTS = 3


class Layout(NamedTuple):
    """A combination of piece ``lengths`` shared by ``n_sequences`` sequences."""

    lengths: tuple[int, ...]
    n_sequences: int


class _UnplacedPieces:
    """Counts of unplaced pieces by length, with an index of the sums of one, two or three lengths."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((_MAX_COMPLEMENTS + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.counts[length] = count
            self._index(length, 1)

    def longest(self, reserved: Counter) -> int:
        """Return the longest available length after excluding ``reserved`` pieces, or 0 if none remain."""
        lengths = np.flatnonzero(self.counts)[::-1]
        return next(
            (
                int(length)
                for length in lengths
                if self.counts[length] > reserved[length]
            ),
            0,
        )

    def complement(self, gap: int, reserved: Counter) -> Counter | None:
        """Return the fewest unreserved pieces (at most three) that fill ``gap`` exactly, or None if not possible."""
        candidates = (
            self._reach(gap, n_pieces, reserved)
            for n_pieces in np.flatnonzero(self._ways[:, gap])
        )
        return next((pieces for pieces in candidates if pieces is not None), None)

    def take_all(self, pieces: Counter) -> Layout:
        """Consume a combination of pieces as many times as the remaining counts allow, and return its layout."""
        n_sequences = int(min(self.counts[length] // n for length, n in pieces.items()))
        for length, n in pieces.items():
            self.counts[length] -= n * n_sequences
            if not self.counts[length]:
                self._index(length, -1)
        return Layout(tuple(sorted(pieces.elements(), reverse=True)), n_sequences)

    def _reach(self, total: int, n_pieces: int, reserved: Counter) -> Counter | None:
        if not n_pieces:
            return Counter()
        lengths = np.flatnonzero(
            (self.counts[: total + 1] > 0) & (self._ways[n_pieces - 1, total::-1] > 0)
        )
        # Try lengths closest to an even split first, saving short pieces for gaps that nothing else fits.
        for length in lengths[
            np.argsort(np.abs(lengths * n_pieces - total), kind="stable")
        ].tolist():
            if self.counts[length] > reserved[length]:
                piece = Counter([length])
                if (
                    rest := self._reach(total - length, n_pieces - 1, reserved + piece)
                ) is not None:
                    return rest + piece
        return None

    def _index(self, length: int, sign: int) -> None:
        """Add or remove a length. ``_ways[n, total]`` counts the ordered choices of n lengths that sum to ``total``."""
        for n in range(_MAX_COMPLEMENTS, 0, -1):
            for k in range(1, n + 1):
                self._ways[n, k * length :] += (
                    comb(n, k) * sign**k * self._ways[n - k, : -k * length]
                )


def plan_layouts(counts: dict[int, int], capacity: int) -> list[Layout]:
    """Return layouts that pack exactly the given number of pieces of each length.

    Each sequence starts with the longest remaining piece, and its gap is looked up among the sums of one, two or three
    lengths. If the gap is too large, more long pieces are added first. Pieces with no exact complement fall back to
    best-fit decreasing.
    """
    unplaced = _UnplacedPieces(counts, capacity)
    layouts = []
    residuals = Counter()
    while first_length := unplaced.longest(Counter()):
        reserved = Counter([first_length])
        gap = capacity - first_length
        while (rest := unplaced.complement(gap, reserved)) is None and 0 < (
            length := unplaced.longest(reserved)
        ) < gap:
            n = min(
                max(1, gap // length - _MAX_COMPLEMENTS),
                int(unplaced.counts[length]) - reserved[length],
            )
            reserved[length] += n
            gap -= n * length
        if rest is None:
            residuals[first_length] = unplaced.take_all(
                Counter([first_length])
            ).n_sequences
        else:
            layouts.append(unplaced.take_all(reserved + rest))
    return layouts + best_fit(residuals, capacity)


def best_fit(counts: dict[int, int], capacity: int) -> list[Layout]:
    """Pack pieces using best-fit decreasing. Sequences with identical layouts are filled in bulk."""
    layouts_by_gap = defaultdict(list, {capacity: [Layout((), sum(counts.values()))]})
    for length, n_remaining in sorted(counts.items(), reverse=True):
        while n_remaining:
            gap = next(
                gap for gap in range(length, capacity + 1) if layouts_by_gap.get(gap)
            )
            lengths, n_available = layouts_by_gap[gap].pop()
            n_per_sequence = min(gap // length, n_remaining)
            n_used = min(n_available, n_remaining // n_per_sequence)
            layouts_by_gap[gap - n_per_sequence * length].append(
                Layout(lengths + n_per_sequence * (length,), n_used)
            )
            if n_used < n_available:
                layouts_by_gap[gap].append(Layout(lengths, n_available - n_used))
            n_remaining -= n_used * n_per_sequence
    return [
        layout
        for gap in sorted(layouts_by_gap)
        for layout in layouts_by_gap[gap]
        if layout.lengths
    ]
