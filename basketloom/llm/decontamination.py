"""Detect benchmark passages in training texts, using spaced seeds to tolerate word substitutions.

A seed hashes the words at a mask's 1 positions and ignores those at its 0 positions (Ma, Tromp and Li, 2002). The two
tables are joined on their seeds, and each hit is verified against the context words stored with the seed. A
bounded-size Bloom filter of the benchmark's seeds removes nearly all corpus seeds before the shuffle.
"""

import warnings
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.llm.corpus import (
    KEY_TYPE,
    NULL_ID_SENTINEL,
    doc_key,
    keyed_texts,
    row_key,
    checkpoint_and_cleanup,
    to_utf8,
    join_results,
)
from basketloom.llm.kernels.batches import (
    Batches,
    binary_column,
    flatten_binary,
    split_batches,
)
from basketloom.llm.kernels.hashing import random_numbers
from basketloom.llm.kernels.words import Words

_MOST_BITMAP_CELLS = 2**21
# Below this length, a match with one substituted word is as likely to be a different phrase as a copy.
_MIN_WORDS_FOR_SUBSTITUTION = 7


def _bloom_bits(seeds: np.ndarray) -> np.ndarray:
    """Return the six bits each seed sets in its Bloom filter block. High bits select these; low bits the block."""
    return np.bitwise_or.reduce(
        [1 << (seeds >> shift & 63) for shift in range(28, 64, 6)]
    )


def _mask_indices(mask: str) -> np.ndarray:
    return np.flatnonzero([char == "1" for char in mask])


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` consecutive words that match with at most ``substitutions`` mismatches.

    An item shorter than the window is matched as a whole. With seven or more words it may have one mismatch, unless
    ``substitutions`` is 0; with one to six words it must match exactly. To avoid false negatives, the masks must leave
    at least one seed of a full window intact under any allowed substitutions. Shorter windows use their own masks.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111101", "1011000111")

    def __post_init__(self):
        if not all(0 < len(mask) <= self.window and "1" in mask for mask in self.masks):
            raise ValueError("every mask must hold a 1 and fit into the window")
        seeds = [
            set(_mask_indices(mask) + shift)
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(replaced) for seed in seeds):
                raise ValueError(
                    f"the masks miss an overlap whose words {replaced} were replaced"
                )

    @property
    def reach(self) -> np.ndarray:
        """Word offsets covered by all windows that contain a seed, relative to the seed's first word."""
        return np.arange(
            min(len(mask) - width for width, mask in self.all_masks), self.window
        )

    @property
    def all_masks(self) -> list[tuple[int, str]]:
        """``(window width, mask)`` pairs for the full window and every shorter width.

        A repeating 110 mask that fits a window at three offsets skips each word at least once.
        """
        short_masks = [
            (n, ("110" * n)[: n - 2] if self.allowed(n) else "1" * n)
            for n in range(1, self.window)
        ]
        return [(self.window, mask) for mask in self.masks] + short_masks

    def allowed(self, n_words: np.ndarray | int) -> np.ndarray | int:
        """Return the number of substitutions allowed in an item shorter than the window."""
        return min(1, self.substitutions) * (n_words >= _MIN_WORDS_FOR_SUBSTITUTION)

    def seeds(
        self,
        words: Words,
        bloom_filter: np.ndarray | None,
        widths: Collection[int] | None,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the window width, row indices, seed hashes and contexts for each mask. Contexts are zero-padded.

        Seeds are generated for the given window ``widths``. If None, each text uses its own width as a benchmark item.
        """
        masks = self.all_masks
        item_widths = np.minimum(np.diff(words.offsets), self.window)
        for (width, mask), multipliers in zip(
            masks, random_numbers(len(masks) * self.window).reshape(-1, self.window)
        ):
            if width not in (item_widths if widths is None else widths):
                continue
            n_seeds = max(0, len(words.hashes) - len(mask) + 1)
            seeds = sum(
                words.hashes[offset : offset + n_seeds] * (multipliers[offset] | 1)
                for offset in _mask_indices(mask)
            )
            if bloom_filter is None:
                starts = np.arange(n_seeds)
            else:
                bits = _bloom_bits(seeds)
                starts = np.flatnonzero(
                    bloom_filter[seeds & len(bloom_filter) - 1] & bits == bits
                )
            rows = np.searchsorted(words.offsets, starts, "right") - 1
            is_valid = starts + len(mask) <= words.offsets[rows + 1]
            if widths is None:
                is_valid &= item_widths[rows] == width
            rows = rows[is_valid]
            positions = starts[is_valid, None] + self.reach
            in_bounds = (positions >= words.offsets[rows, None]) & (
                positions < words.offsets[rows + 1, None]
            )
            contexts = (
                words.hashes.take(positions, mode="clip").astype(np.uint32) | 1
            ) * in_bounds
            yield width, rows, seeds[starts[is_valid]], contexts

    def holds(self, doc_contexts: pa.Array, item_contexts: pa.Array) -> pa.Array:
        """Return whether the document and item contexts of each hit satisfy the overlap rule."""
        doc_words, item_words = (
            flatten_binary(side)[0].view(np.uint32).reshape(len(side), -1)
            for side in (doc_contexts, item_contexts)
        )
        matches = (doc_words == item_words) & (item_words > 0)
        in_both = (doc_words > 0) & (item_words > 0)
        n_matches = sliding_window_view(matches, self.window, axis=1).sum(axis=2)
        is_full_window = sliding_window_view(in_both, self.window, axis=1).all(axis=2)
        has_window_match = (
            is_full_window & (n_matches >= self.window - self.substitutions)
        ).any(axis=1)
        # The context covers all of a short item, and at least one full window of any other item.
        n_words = (item_words > 0).sum(axis=1)
        is_covered = (n_words < self.window) & (in_both.sum(axis=1) == n_words)
        has_short_item_match = is_covered & (
            matches.sum(axis=1) >= n_words - self.allowed(n_words)
        )
        return pa.array(has_window_match | has_short_item_match)


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the ``(key, item)`` keys of each overlapping pair of document and ``(item_id, text)`` benchmark item."""
    item_texts = benchmark.select(
        row_key("item_id", "text").alias("key"), to_utf8()
    ).distinct()
    item_seeds = checkpoint_and_cleanup(
        _extract_seeds(item_texts, rule)
    ).withColumnsRenamed({"key": "item", "around": "in_item"})
    counts_by_width = dict(
        item_seeds.groupBy("width").agg(F.count_distinct("item")).collect()
    )
    if n_unchecked := item_texts.count() - sum(counts_by_width.values()):
        warnings.warn(
            f"benchmark items without a word cannot be checked: {n_unchecked}",
            stacklevel=2,
        )
    candidates = _extract_seeds(
        keyed_texts(docs), rule, _build_bloom_filter(item_seeds), set(counts_by_width)
    ).drop("bits", "width")
    # Deduplicate item contexts so that wording shared by many items is verified only once.
    hits = candidates.join(
        checkpoint_and_cleanup(item_seeds.select("seed", "in_item").distinct()), "seed"
    )
    # Force a shuffle: verifying in the same stage as the scan would double the Python workers per executor.
    hits = hits.hint("rebalance")

    def has_overlap(doc_contexts: pa.Array, item_contexts: pa.Array) -> pa.Array:
        return rule.holds(doc_contexts, item_contexts)

    # Mark the UDF nondeterministic so that Spark does not push the filter down below that shuffle.
    verified = hits.filter(
        F.arrow_udf(has_overlap, "boolean").asNondeterministic()("around", "in_item")
    )
    return (
        verified.join(item_seeds, ["seed", "in_item"]).select("key", "item").distinct()
    )


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add ``n_items`` (the number of benchmark items a text overlaps), ``first_item_id`` and ``contaminated``.

    Matching ignores case and punctuation, and long texts are not truncated. Null texts, empty texts and an empty
    benchmark produce no overlaps. Duplicate documents get the same result, and duplicate items count once. Ids may be
    null. Other columns are preserved unless an added column has the same name.

    Every item with at least one word is checked, so an item that is just a common phrase flags every text containing
    it. A warning reports how many items have no words.
    """
    aggregations = F.count("*").alias("n_items"), F.nullif(
        F.min("item.id"), F.lit(NULL_ID_SENTINEL)
    ).alias("first_item_id")
    overlap_stats = checkpoint_and_cleanup(
        find_benchmark_overlaps(docs, benchmark, rule).groupBy("key").agg(*aggregations)
    )
    annotated = join_results(docs, doc_key(), overlap_stats)
    return annotated.withColumns(
        {
            "n_items": F.coalesce("n_items", F.lit(0)),
            "contaminated": F.isnotnull("n_items"),
        }
    )


def _extract_seeds(
    texts: DataFrame,
    rule: OverlapRule,
    bloom_filter: Broadcast | None = None,
    widths: Collection[int] | None = None,
) -> DataFrame:
    def hash_seeds(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            for width, rows, seeds, contexts in rule.seeds(
                Words(batch["utf8"]), bloom_filter and bloom_filter.value, widths
            ):
                source_cols = {
                    "key": batch["key"].take(rows),
                    "width": np.full(len(rows), width, np.int32),
                }
                hash_cols = {
                    "seed": seeds.view(np.int64),
                    "bits": _bloom_bits(seeds).view(np.int64),
                }
                packed_contexts = binary_column(
                    contexts, np.arange(len(rows) + 1) * contexts.shape[1]
                )
                yield pa.record_batch(
                    {**source_cols, **hash_cols, "around": packed_contexts}
                )

    return texts.mapInArrow(
        hash_seeds, f"key {KEY_TYPE}, width int, seed long, bits long, around binary"
    )


def _build_bloom_filter(seeds: DataFrame) -> Broadcast:
    """Broadcast a blocked Bloom filter of at most 16 MB. More seeds add false positives, but never false negatives."""
    n_blocks = min(1 << seeds.count().bit_length(), _MOST_BITMAP_CELLS)
    blocks = (
        seeds.groupBy(F.col("seed").bitwiseAND(n_blocks - 1))
        .agg(F.bit_or("bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_blocks, np.int64)
    bitmap[blocks[0].to_numpy()] = blocks[1].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(bitmap.view(np.uint64))
