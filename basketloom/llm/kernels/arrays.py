"""Utilities for ragged arrays, stored as flat values plus ``offsets`` that mark the list boundaries."""

from collections.abc import Iterator

import numpy as np


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal on all keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``limit``. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans within each row, and sort them by row and start."""
    start_keys, end_keys = (
        np.sort(rows.astype(np.int64) << 32 | bounds) for bounds in (starts, ends)
    )
    is_gap = np.ones(len(rows) + 1, bool)
    is_gap[1:-1] = start_keys[1:] > end_keys[:-1]
    start_keys = start_keys[is_gap[:-1]]
    end_keys = end_keys[is_gap[1:]]
    return start_keys >> 32, start_keys.astype(np.int32), end_keys.astype(np.int32)
