"""Word shingles, MinHash signatures and exact Jaccard similarity for a batch of texts."""

import numpy as np
import pyarrow as pa
import xxhash

from basketloom.functions.vectors import chunk_slices
from basketloom.llm.kernels.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from basketloom.llm.kernels.hashing import mix64, random_numbers
from basketloom.llm.kernels.words import Words


class Shingles:
    """The ``hashes`` of all shingles of ``width`` words, with per-text ``offsets``.

    A text with fewer words produces one shingle. A text with no words produces one that only matches identical texts.
    """

    def __init__(self, utf8: pa.Array, width: int):
        words = Words(utf8)
        n_words = np.diff(words.offsets)
        starts = lengths_to_offsets(np.maximum(n_words, width))
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], n_words)] = words.hashes
        for row in np.flatnonzero(n_words == 0):
            padded[starts[row]] = xxhash.xxh3_64_intdigest(utf8[row].as_py())
        n = len(padded) - width + 1
        n_shingles = np.diff(starts) - width + 1
        sums = sum(
            padded[pos : pos + n] * factor
            for pos, factor in enumerate(random_numbers(width) | 1)
        )
        self.hashes = mix64(sums[concat_ranges(starts[:-1], n_shingles)])
        self.offsets = lengths_to_offsets(n_shingles)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest per text for detecting identical word sequences."""
        return [
            xxhash.xxh3_128_digest(text_hashes)
            for text_hashes in np.split(self.hashes, self.offsets[1:-1])
        ]

    def signatures(self, length: int) -> np.ndarray:
        """Return a b-bit MinHash signature of ``length`` one-byte values per text (Li and König, 2010)."""
        hashes = self.hashes.astype(np.uint32) | 1
        factors = random_numbers(length).astype(np.uint32) | 1
        minhashes = np.stack(
            [
                np.minimum.reduceat(hashes * factor, self.offsets[:-1])
                for factor in factors
            ],
            axis=1,
        )
        return (minhashes >> 1).astype(np.uint8)

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the exact Jaccard similarity of text pairs, using bitsets of the shingles found in multiple texts."""
        order = np.argsort(self.hashes, kind="stable")
        hashes = self.hashes[order]
        rows = parent_indices(self.offsets)[order]
        distinct = run_offsets(hashes, rows)[:-1]
        rows = rows[distinct]
        doc_freqs = np.diff(run_offsets(hashes[distinct]))
        sizes = np.bincount(rows)
        is_shared = doc_freqs > 1
        columns = parent_indices(lengths_to_offsets(doc_freqs[is_shared])).astype(
            np.uint64
        )
        bitsets = np.zeros((len(sizes), is_shared.sum() // 64 + 1), np.uint64)
        np.bitwise_or.at(
            bitsets,
            (rows[np.repeat(is_shared, doc_freqs)], columns >> 6),
            1 << (columns & 63),
        )
        intersection_sizes = np.zeros(len(left), np.int64)
        for chunk in chunk_slices(len(left), bitsets.shape[1]):
            intersection_sizes[chunk] = np.bitwise_count(
                bitsets[left[chunk]] & bitsets[right[chunk]]
            ).sum(axis=1)
        return intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)
