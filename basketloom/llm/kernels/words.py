"""Split a batch of texts into words. A word is a lowercased run of Unicode letters and digits."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from basketloom.llm.kernels.arrays import lengths_to_offsets
from basketloom.llm.kernels.hashing import SubstringHashes

_ASCII = np.arange(128, dtype=np.uint32)


def code_points(utf8: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of the lowercased texts, each padded with a space on both sides."""
    texts = [f" {text.decode(errors='replace').lower()} " for text in utf8.to_pylist()]
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"), lengths_to_offsets(
        [len(text) for text in texts]
    )


def classify_chars(
    chars: np.ndarray, predicate: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply a predicate such as ``np.strings.isalpha`` to each code point, using a lookup table for ASCII."""
    mask = predicate(_ASCII.view("U1")).take(chars, mode="clip")
    non_ascii = np.flatnonzero(chars >= len(_ASCII))
    mask[non_ascii] = predicate(chars[non_ascii].view("U1"))
    return mask


class Words:
    """The ``hashes`` of all words in a batch, their ``lengths`` in characters, and per-text ``offsets``."""

    def __init__(self, utf8: pa.Array):
        chars, text_offsets = code_points(utf8)
        in_word = classify_chars(chars, np.strings.isalnum)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._substrings = SubstringHashes(chars)
        self._starts = boundaries[::2]
        self.lengths = boundaries[1::2] - self._starts
        self.hashes = self._substrings.between(self._starts, boundaries[1::2])
        self.offsets = np.searchsorted(self._starts, text_offsets)

    def beginnings(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return word indices and the hashes of their ``length``-character prefixes, skipping shorter words."""
        indices = np.flatnonzero(self.lengths >= length)
        return indices, self._substrings.between(
            self._starts[indices], self._starts[indices] + length
        )
