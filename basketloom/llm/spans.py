"""Merge spans (half-open UTF-8 byte ranges) per document and remove them from the text."""

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.llm.corpus import KEY_TYPE, doc_key, to_utf8, join_results
from basketloom.llm.kernels.arrays import merge_spans, parent_indices
from basketloom.llm.kernels.batches import Batches, list_column, rebatch_by_group

SPANS_TYPE = "array<struct<start: int, end: int>>"

_MAX_WORD_BYTES = 40
_SPACE = re.compile(rb"\s")


def spans_by_document(spans: DataFrame) -> DataFrame:
    """Aggregate ``(key, start, end)`` rows into ``(key, spans)``, with each document's spans merged and sorted."""

    def merge_document_spans(batches: Batches) -> Batches:
        for batch, offsets in rebatch_by_group(batches, "hash", "id"):
            rows, *bounds = merge_spans(
                parent_indices(offsets),
                batch["start"].to_numpy(),
                batch["end"].to_numpy(),
            )
            merged = list_column(
                pa.StructArray.from_arrays(bounds, ["start", "end"]), np.bincount(rows)
            )
            keys = batch.select(["id", "hash"]).take(offsets[:-1]).to_struct_array()
            yield pa.record_batch({"key": keys, "spans": merged})

    partitioned = (
        spans.select("key.*", "start", "end")
        .repartition("hash", "id")
        .sortWithinPartitions("hash", "id")
    )
    return partitioned.mapInArrow(
        merge_document_spans, f"key {KEY_TYPE}, spans {SPANS_TYPE}"
    )


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add a ``spans`` column from ``(key, spans)`` rows, defaulting to an empty array for unmatched documents."""
    return join_results(docs, doc_key(), spans).withColumn(
        "spans", F.coalesce("spans", F.array().cast(SPANS_TYPE))
    )


def bytes_in_spans() -> Column:
    """Return the number of bytes covered by a document's ``spans``."""
    return F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def bytes_outside_spans() -> Column:
    """Return the exact bytes of ``text`` not covered by ``spans``. The result may not be valid UTF-8."""

    def remove_ranges(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                _remove_byte_ranges(text, (span.values() for span in doc_spans))
                for text, doc_spans in pairs
            ],
            pa.binary(),
        )

    return F.arrow_udf(remove_ranges, "binary")(to_utf8(), "spans")


def remove_spans(docs: DataFrame) -> DataFrame:
    """Remove ``spans`` from ``text``, shrinking each span to word boundaries. Null texts stay null."""

    def remove_ranges(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                _remove_byte_ranges(
                    text, (_snap_to_word_boundaries(text, **span) for span in doc_spans)
                )
                for text, doc_spans in pairs
            ],
            "binary",
        )

    has_spans = F.size("spans") > 0
    remaining_text = F.arrow_udf(remove_ranges, "binary")(
        F.when(has_spans, to_utf8()).otherwise(b""), "spans"
    ).cast("string")
    return docs.withColumn(
        "text", F.when(has_spans, remaining_text).otherwise(F.col("text"))
    )


def _remove_byte_ranges(text: bytes, spans: Iterable[tuple[int, int]]) -> bytes:
    bounds = [
        0,
        *(bound for start, end in spans if start < end for bound in (start, end)),
        len(text),
    ]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))


def _snap_to_word_boundaries(text: bytes, start: int, end: int) -> tuple[int, int]:
    return _find_word_boundary(text, start, 1), _find_word_boundary(text, end, -1)


def _find_word_boundary(text: bytes, offset: int, step: int) -> int:
    """Return the offset of the nearest whitespace or text boundary in the direction of ``step``.

    Falls back to the nearest UTF-8 character boundary if none is in range, as in scripts without spaces.
    """
    for candidate in range(offset, offset + step * _MAX_WORD_BYTES, step):
        if candidate in (0, len(text)) or _SPACE.match(text, candidate):
            return candidate
    while 0 < offset < len(text) and text[offset] & 0xC0 == 0x80:
        offset += step
    return offset
