"""Language-independent prefix stemming. A word's stems are its first three to eight characters and the whole word.

Each stem is encoded as a 64-bit hash whose low bits hold its length, or 0 for a whole word.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from basketloom.llm.kernels.arrays import parent_indices, run_offsets
from basketloom.llm.kernels.words import Words

WHOLE_WORD = 0
STEM_LENGTHS = WHOLE_WORD, 3, 4, 5, 6, 7, 8
# A stem gets full weight if it occurs at least once per this many words, and is downweighted otherwise.
WORDS_PER_USE = 400

_MAX_TERM_FREQUENCY = 3
_FILTER_BITS = 18


class StemCounts(NamedTuple):
    """A sparse document-term matrix of stem counts in coordinate format, plus the word count of each text."""

    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray
    n_words: np.ndarray

    @property
    def evidence(self) -> np.ndarray:
        """Capped, length-normalised counts that limit the weight of repetition and of rare mentions in long texts."""
        density = np.minimum(1, self.counts * WORDS_PER_USE / self.n_words[self.rows])
        return np.minimum(self.counts, _MAX_TERM_FREQUENCY) * density


class Vocabulary:
    """A set of distinct stems, indexed in sorted order."""

    def __init__(self, stems: np.ndarray):
        self.stems = np.unique(stems)

    def count(self, words: Words) -> StemCounts:
        """Count the occurrences of vocabulary stems in each text."""
        prefilter = np.zeros(2**_FILTER_BITS, bool)
        prefilter[self.stems >> 64 - _FILTER_BITS] = True
        word_to_row = parent_indices(words.offsets)
        cells = []
        for word_indices, stems in _iter_stems(words):
            candidates = np.flatnonzero(prefilter[stems >> 64 - _FILTER_BITS])
            columns = np.searchsorted(self.stems, stems[candidates])
            in_vocab = self.stems.take(columns, mode="clip") == stems[candidates]
            cells.append(
                (word_to_row[word_indices[candidates]] << 32 | columns)[in_vocab]
            )
        cells, counts = np.unique(np.concatenate(cells), return_counts=True)
        return StemCounts(
            cells >> 32, cells & 0xFFFFFFFF, counts, np.diff(words.offsets)
        )


def count_all_stems(words: Words) -> Iterator[StemCounts]:
    """Yield the counts of all stems, one stem length at a time, with stem hashes as column ids."""
    word_to_row = parent_indices(words.offsets)
    for word_indices, stems in _iter_stems(words):
        order = np.argsort(stems, kind="stable")
        rows = word_to_row[word_indices[order]]
        stems = stems[order]
        runs = run_offsets(rows, stems)
        yield StemCounts(
            rows[runs[:-1]], stems[runs[:-1]], np.diff(runs), np.diff(words.offsets)
        )


def whole_word_stems(text: str) -> np.ndarray:
    """Return the whole-word stem of each word in a text."""
    return _tag_with_length(Words(pa.array([text.encode()])).hashes, WHOLE_WORD)


def get_stem_lengths(stems: np.ndarray) -> np.ndarray:
    """Return the ``STEM_LENGTHS`` value encoded in each stem."""
    return stems & 15


def _iter_stems(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for length in STEM_LENGTHS:
        word_indices, hashes = (
            words.beginnings(length)
            if length
            else (np.arange(len(words.hashes)), words.hashes)
        )
        yield word_indices, _tag_with_length(hashes, length)


def _tag_with_length(hashes: np.ndarray, length: int) -> np.ndarray:
    return hashes.view(np.int64) & ~15 | length
