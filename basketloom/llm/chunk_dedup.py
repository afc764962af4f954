"""Find duplicate passages by splitting texts into content-defined chunks and keeping one chunk per digest.

A chunk boundary is placed wherever the gear hash (Xia et al., 2014) is the minimum within a radius. Boundaries depend
only on nearby bytes, so an insertion affects only the boundaries next to it. Local minima also give more uniform chunk
sizes than a bitmask test on the hash, so short passages reliably contain a complete chunk.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.llm.corpus import KEY_TYPE, keyed_texts, checkpoint_and_cleanup
from basketloom.llm.kernels.arrays import concat_ranges, sliding_min
from basketloom.llm.kernels.batches import Batches, flatten_binary, split_batches
from basketloom.llm.kernels.hashing import random_numbers
from basketloom.llm.spans import spans_by_document, with_spans

GEAR_TABLE = random_numbers(256).astype(np.uint32)
GEAR_WINDOW_BYTES = 32


def find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, radius: int, max_bytes: int
) -> np.ndarray:
    """Return the start offset of every chunk in the concatenated texts, followed by the end offset of the last."""
    # Unrolled form of hash = 2 * hash + GEAR_TABLE[byte]. Each byte is shifted out after 32 steps.
    hashes = GEAR_TABLE[data]
    for step in (1, 2, 4, 8, 16):
        hashes[step:] += hashes[:-step] << step
    window_min = sliding_min(hashes, radius)
    interior = hashes[radius:-radius]
    cut_points = (
        np.flatnonzero(
            (interior < window_min[: len(interior)])
            & (interior <= window_min[radius + 1 :])
        )
        + radius
        + 1
    )
    rows = np.searchsorted(offsets, cut_points) - 1
    within_one_text = (cut_points - offsets[rows] >= GEAR_WINDOW_BYTES + radius) & (
        offsets[rows + 1] - cut_points >= radius
    )
    boundaries = np.union1d(offsets, cut_points[within_one_text])
    n_parts = -(-np.diff(boundaries) // max_bytes)
    return np.append(
        np.repeat(boundaries[:-1], n_parts) + concat_ranges(0, n_parts) * max_bytes,
        len(data),
    )


def content_defined_chunks(
    docs: DataFrame, radius: int = 24, max_bytes: int = 256
) -> DataFrame:
    """Return ``(key, start, end, digest_high, digest_low)`` for each chunk of every text.

    Chunks average ``2 * radius + 1`` bytes and have a 128-bit digest. Null and empty texts produce no chunks.
    """
    if not 0 < radius < max_bytes:
        raise ValueError("radius must be positive and less than max_bytes")

    def chunk_texts(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            data, offsets = flatten_binary(batch["utf8"])
            boundaries, raw_bytes = (
                find_chunk_boundaries(data, offsets, radius, max_bytes),
                data.tobytes(),
            )
            chunks = map(
                raw_bytes.__getitem__,
                map(slice, boundaries[:-1].tolist(), boundaries[1:].tolist()),
            )
            high, low = (
                np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, chunks)), "<i8")
                .reshape(-1, 2)
                .T
            )
            rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
            start, end = (
                (bounds - offsets[rows]).astype(np.int32)
                for bounds in (boundaries[:-1], boundaries[1:])
            )
            keys = batch["key"].take(rows)
            yield pa.record_batch(
                {
                    "key": keys,
                    "start": start,
                    "end": end,
                    "digest_high": high,
                    "digest_low": low,
                }
            )

    return keyed_texts(docs).mapInArrow(
        chunk_texts,
        f"key {KEY_TYPE}, start int, end int, digest_high long, digest_low long",
    )


def with_duplicate_chunks(
    docs: DataFrame, radius: int = 24, max_bytes: int = 256, min_bytes: int = 64
) -> DataFrame:
    """Add ``spans``: the runs of consecutive duplicate chunks in ``text`` that total at least ``min_bytes``.

    A chunk is a duplicate if it occurs in a document with a smaller ``doc_id`` or earlier in the same document. Only
    the first occurrence of each digest is joined back, so a very frequent chunk costs no more than any other.

    Null and empty texts have no spans, and long texts are not truncated. Null ids sort last, and ties on id are broken
    by text hash. Rows with the same id and text are treated as one document and get the same spans. Other columns are
    preserved, and an existing ``spans`` column is replaced.
    """
    chunks = content_defined_chunks(docs, radius, max_bytes)
    first_occurrence = F.min(F.struct("key.id", "key.hash", "start", "end")).alias(
        "first"
    )
    unique_chunks = (
        chunks.groupBy("digest_high", "digest_low")
        .agg(first_occurrence)
        .select("first.*")
    )
    unique_spans = checkpoint_and_cleanup(
        spans_by_document(unique_chunks.withColumn("key", F.struct("id", "hash")))
    )

    gap_starts = F.array_prepend("spans.end", 0)
    gap_ends = F.array_append(
        "spans.start", F.coalesce(F.octet_length("text"), F.lit(0))
    )
    gaps = F.zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    long_gaps = F.filter(
        gaps, lambda gap: gap["end"] - gap["start"] >= max(min_bytes, 1)
    )
    return with_spans(docs, unique_spans).withColumn("spans", long_gaps)
