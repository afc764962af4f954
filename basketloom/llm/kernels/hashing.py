"""Vectorised 64-bit hashing of values and substrings, deterministic across machines and runs."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIXER = 0xBF58476D1CE4E5B9
_SECOND_MIXER = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = (values ^ values >> 30) * _FIRST_MIXER
    values = (values ^ values >> 27) * _SECOND_MIXER
    return values ^ values >> 31


def random_numbers(n: int) -> np.ndarray:
    """Return the first ``n`` values of a fixed pseudorandom sequence of unsigned 64-bit integers."""
    return mix64(np.arange(1, n + 1, dtype=np.uint64) * _GOLDEN)


class SubstringHashes:
    """Karp-Rabin prefix sums for hashing any substring of a symbol sequence in constant time."""

    def __init__(self, symbols: np.ndarray):
        powers = np.cumprod(np.full(len(symbols) + 1, _GOLDEN, np.uint64))
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * powers[:-1] + powers[:-1], out=self._sums[1:])
        self._shifts = powers[::-1] * pow(_GOLDEN, -len(symbols), 2**64)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of ``symbols[start:end]`` for each start and end."""
        return mix64((self._sums[ends] - self._sums[starts]) * self._shifts[starts])

    def rolling(self, width: int) -> np.ndarray:
        """Return the rolling hash of each window of ``width`` symbols. Only the high bits are well mixed."""
        return (self._sums[width:] - self._sums[:-width]) * self._shifts[:-width]
