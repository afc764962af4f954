"""Find all long repeated byte strings using suffix arrays and longest previous factors.

The corpus suffix array is built in independent buckets. A suffix's *window* is its first ``min_bytes`` bytes, and its
bucket key is the window's *anchor* (minimizer): the substring of a fixed, shorter length with the smallest hash. Equal
windows have equal anchors, so no match crosses buckets. Adjacent suffixes usually share an anchor and are shuffled
together as one *segment* of text. Segments are first counted by hash only. Duplicate segments tie in suffix order, so
only the first occurrence is added to the bucket. Each bucket is then handled according to its size:

- one segment: there is nothing to sort, and its text is never shuffled;
- several segments: their bytes are fetched, and one task builds the suffix array and computes the factors;
- too many segments for one task: they are rebucketed with longer anchors, up to the full window length.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.llm.corpus import KEY_TYPE, keyed_texts, checkpoint_and_cleanup
from basketloom.llm.kernels.arrays import (
    merge_spans,
    lengths_to_offsets,
    parent_indices,
    slices_by_weight,
    concat_ranges,
    run_offsets,
    sliding_min,
)
from basketloom.llm.kernels.batches import (
    Batches,
    flatten_binary,
    split_batches,
    rebatch_by_group,
)
from basketloom.llm.kernels.hashing import SubstringHashes
from basketloom.llm.kernels.suffix_arrays import (
    longest_next_factors,
    longest_previous_factors,
    suffix_array,
)
from basketloom.llm.spans import spans_by_document, with_spans

_SPAN_SCHEMA = f"key {KEY_TYPE}, start int, end int"
_SUFFIXES_PER_BATCH = 4096


def with_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 400,
    keep_first: bool = True,
    max_bucket_segments: int = 256,
) -> DataFrame:
    """Add ``spans``: the byte ranges of ``text`` covered by a ``min_bytes``-byte substring that also occurs earlier.

    An earlier occurrence is in a document with a smaller ``doc_id`` or at a lower offset in the same document, and
    occurrences may overlap. If ``keep_first`` is false, first occurrences are covered too. ``max_bucket_segments``
    limits the size of the buckets a task sorts, which bounds its memory use and does not affect the result.

    Null, empty and short texts have no spans, and long texts are not truncated. Null ids sort last, and texts that
    share an id are ordered by hash. Rows with the same id and text are duplicates, but neither counts as earlier.
    Other columns are preserved, and an existing ``spans`` column is replaced.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts, span_dfs = keyed_texts(docs).withColumn("start", F.lit(0)), []
    for anchor_bytes in sorted(
        {max(1, min_bytes // 4), min_bytes - min_bytes // 12, min_bytes}
    ):
        segment_texts = partial(
            _segment_texts,
            min_bytes=min_bytes,
            anchor_bytes=anchor_bytes,
            keep_first=keep_first,
        )
        segments = checkpoint_and_cleanup(
            texts.mapInArrow(
                segment_texts, f"{_SPAN_SCHEMA}, origin int, anchor long, digest long"
            )
        )
        unique_segments, duplicates = _deduplicate_segments(
            segments.filter("anchor is not null")
        )
        span_dfs += [
            segments.filter("anchor is null"),
            duplicates.filter("not is_first") if keep_first else duplicates,
        ]

        is_oversized = (F.col("count") > max_bucket_segments) & F.lit(
            anchor_bytes < min_bytes
        )
        buckets = checkpoint_and_cleanup(
            unique_segments.groupBy("anchor")
            .count()
            .filter("count > 1")
            .select("anchor", is_oversized.alias("crowded"))
        )
        if buckets.isEmpty():
            break
        segments_with_bytes = _with_segment_bytes(
            unique_segments.join(buckets, "anchor"), texts
        )
        span_dfs.append(
            checkpoint_and_cleanup(
                _find_repeated_windows(
                    segments_with_bytes.filter("not crowded"), min_bytes, keep_first
                )
            )
        )
        if buckets.filter("crowded").isEmpty():
            break
        texts = segments_with_bytes.filter("crowded").select("key", "utf8", "start")
    spans = reduce(
        DataFrame.union, (df.select("key", "start", "end") for df in span_dfs)
    )
    return with_spans(docs, checkpoint_and_cleanup(spans_by_document(spans.distinct())))


def _segment_texts(
    texts: Batches, min_bytes: int, anchor_bytes: int, keep_first: bool
) -> Batches:
    """Split texts into segments. Consecutive repeats of a segment are emitted as one span with a null anchor."""
    for batch in split_batches(texts):
        data, offsets = flatten_binary(batch["utf8"])
        window_starts = concat_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - min_bytes + 1, 0)
        )
        if not len(window_starts):
            continue
        hashes = SubstringHashes(data).rolling(anchor_bytes)
        sort_keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        anchor_starts = sliding_min(sort_keys, min_bytes - anchor_bytes + 1).astype(
            np.uint32
        )[window_starts]
        anchor_runs = run_offsets(anchor_starts)
        starts = window_starts[anchor_runs[:-1]]
        ends = window_starts[anchor_runs[1:] - 1] + min_bytes
        view, bounds = memoryview(data), zip(starts.tolist(), ends.tolist())
        digests = np.array(
            [xxhash.xxh3_64_intdigest(view[start:end]) for start, end in bounds],
            np.uint64,
        )
        rows = np.searchsorted(offsets, starts, "right") - 1

        digest_runs = run_offsets(rows, digests)
        run_starts = digest_runs[:-1]
        has_repeats = np.diff(digest_runs) > 1
        first_repeats, last_repeats = (
            run_starts[has_repeats] + keep_first,
            digest_runs[1:][has_repeats] - 1,
        )
        distinct = _to_document_spans(
            batch, offsets, rows[run_starts], starts[run_starts], ends[run_starts]
        )
        hash_columns = {
            "anchor": hashes[anchor_starts[anchor_runs[run_starts]]].view(np.int64),
            "digest": digests[run_starts].view(np.int64),
        }
        yield pa.record_batch(
            {
                **distinct,
                "origin": batch["start"].take(rows[run_starts]),
                **hash_columns,
            }
        )
        if has_repeats.any():
            repeats = _to_document_spans(
                batch,
                offsets,
                rows[first_repeats],
                starts[first_repeats],
                ends[last_repeats],
            )
            null_columns = {
                name: pa.nulls(len(first_repeats), pa.int64()) for name in hash_columns
            }
            yield pa.record_batch(
                {
                    **repeats,
                    "origin": batch["start"].take(rows[first_repeats]),
                    **null_columns,
                }
            )


def _deduplicate_segments(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each segment's first occurrence, and all occurrences of duplicated ones, skipping singleton buckets."""
    candidates = checkpoint_and_cleanup(
        segments.join(
            checkpoint_and_cleanup(
                segments.groupBy("anchor").count().filter("count > 1")
            ),
            "anchor",
            "semi",
        )
    )
    position = F.struct("key", "start", "end", "origin")
    first_occurrences = checkpoint_and_cleanup(
        candidates.groupBy("anchor", "digest").agg(
            F.min(position).alias("first"), F.count("*").alias("n")
        )
    )
    duplicates = candidates.join(
        first_occurrences.filter("n > 1"), ["anchor", "digest"]
    ).withColumn("is_first", position == F.col("first"))
    return first_occurrences.select("anchor", "first.*"), duplicates


def _with_segment_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Join segments to their source texts and extract their bytes."""

    def extract_segments(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            data, offsets = flatten_binary(batch["utf8"])
            rows = parent_indices(batch["wanted"].offsets.to_numpy())
            start, end, anchor, is_oversized = batch["wanted"].flatten().flatten()
            shifts, buffer = (offsets[:-1] - batch["origin"].to_numpy())[
                rows
            ], data.tobytes()
            bounds = zip(
                (start.to_numpy() + shifts).tolist(), (end.to_numpy() + shifts).tolist()
            )
            segment_bytes = pa.array(
                [buffer[low:high] for low, high in bounds], pa.binary()
            )
            keys = batch["key"].take(rows)
            yield pa.record_batch(
                {
                    "key": keys,
                    "start": start,
                    "anchor": anchor,
                    "crowded": is_oversized,
                    "utf8": segment_bytes,
                }
            )

    source_key = F.struct("key", "origin").alias("source")
    segment_struct = F.struct("start", "end", "anchor", "crowded")
    sources = (
        texts.withColumnRenamed("start", "origin")
        .select(source_key, "utf8")
        .dropDuplicates(["source"])
    )
    joined = sources.join(
        segments.groupBy(source_key).agg(
            F.collect_list(segment_struct).alias("wanted")
        ),
        "source",
    )
    joined = joined.select("source.*", "utf8", "wanted")
    return checkpoint_and_cleanup(
        joined.mapInArrow(
            extract_segments,
            f"key {KEY_TYPE}, start int, anchor long, crowded boolean, utf8 binary",
        )
    )


def _find_repeated_windows(
    segments: DataFrame, min_bytes: int, keep_first: bool
) -> DataFrame:
    """Return the spans of windows whose longest previous factor covers the whole window.

    If ``keep_first`` is false, windows covered by their longest next factor are included too.
    """

    def find_repeats(batches: Batches) -> Batches:
        for batch, bucket_offsets in rebatch_by_group(batches, "anchor"):
            n_suffixes = np.diff(flatten_binary(batch["utf8"])[1]) - min_bytes + 1
            for bucket_slice in slices_by_weight(
                np.add.reduceat(n_suffixes, bucket_offsets[:-1]), _SUFFIXES_PER_BATCH
            ):
                row_slice = slice(
                    bucket_offsets[bucket_slice.start],
                    bucket_offsets[bucket_slice.stop],
                )
                data, offsets = flatten_binary(batch["utf8"][row_slice])
                starts = concat_ranges(offsets[:-1], n_suffixes[row_slice])
                index = suffix_array(data, starts, min_bytes)
                is_repeated = longest_previous_factors(*index) == min_bytes
                if not keep_first:
                    is_repeated |= longest_next_factors(*index) == min_bytes
                if is_repeated.any():
                    rows = parent_indices(lengths_to_offsets(n_suffixes[row_slice]))[
                        is_repeated
                    ]
                    starts = starts[is_repeated]
                    merged = merge_spans(rows, starts, starts + min_bytes)
                    yield pa.record_batch(
                        _to_document_spans(batch[row_slice], offsets, *merged)
                    )

    sorted_segments = (
        segments.drop("crowded")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "key", "start")
    )
    return sorted_segments.mapInArrow(find_repeats, _SPAN_SCHEMA)


def _to_document_spans(
    batch: pa.RecordBatch,
    offsets: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> dict:
    """Convert batch-relative byte offsets to document-relative spans."""
    shifts = (batch["start"].to_numpy() - offsets[:-1])[rows]
    starts = (starts + shifts).astype(np.int32)
    ends = (ends + shifts).astype(np.int32)
    return {"key": batch["key"].take(rows), "start": starts, "end": ends}
