"""Suffix arrays of bounded depth and their longest previous factors (Crochemore and Ilie, 2008)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` at ``starts`` by their first ``depth`` bytes.

    Returns indices into ``starts`` in suffix order, and the longest common prefix (LCP) array capped at ``depth``.
    """
    prefixes = sliding_window_view(data, depth)
    order = np.argsort(prefixes[starts].view(f"V{depth}").ravel())
    sorted_prefixes = prefixes[starts[order]]
    is_mismatch = np.ones((len(order), depth + 1), bool)
    np.not_equal(sorted_prefixes[1:], sorted_prefixes[:-1], out=is_mismatch[1:, :depth])
    return order, is_mismatch.argmax(axis=1)


def longest_previous_factors(order: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return the length of the longest prefix that each suffix shares with an earlier suffix, in text order.

    Of all earlier suffixes, the best match is the nearest one on either side in suffix order.
    """
    left_lcp = _match_with_previous_smaller(order, lcp)
    right_lcp = _match_with_previous_smaller(order[::-1], np.roll(lcp[::-1], 1))[::-1]
    factors = np.empty_like(lcp)
    factors[order] = np.maximum(left_lcp, right_lcp)
    return factors


def longest_next_factors(order: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return the length of the longest prefix that each suffix shares with a later suffix, in text order."""
    return longest_previous_factors(len(order) - 1 - order, lcp)[::-1]


def _match_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return the range minimum of ``lcp`` back to each entry's previous smaller position, using pointer jumping."""
    pointers = np.arange(len(positions)) - 1
    lengths = lcp.copy()
    active = np.flatnonzero(lengths)
    while len(active := active[positions[pointers[active]] > positions[active]]):
        skipped = pointers[active]
        lengths[active] = np.minimum(lengths[active], lengths[skipped])
        pointers[active] = pointers[skipped]
        active = active[lengths[active] > 0]
    return lengths
