"""Split and regroup a task's Arrow batches, and convert between Arrow columns and ragged arrays."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketloom.llm.kernels.arrays import (
    lengths_to_offsets,
    slices_by_weight,
    run_offsets,
)

Batches = Iterator[pa.RecordBatch]

_MIN_ROW_BYTES = 128


def split_batches(batches: Batches, max_bytes: int = 2**18) -> Batches:
    """Split batches so that each has at most ``max_bytes`` in its ``utf8`` column, or a single oversized text.

    Each row counts as at least 128 bytes. Working memory is proportional to the bytes in a batch, so this bounds it
    regardless of Spark's batch size.
    """
    for batch in batches:
        row_bytes = np.maximum(
            pc.binary_length(batch["utf8"]).to_numpy(), _MIN_ROW_BYTES
        )
        for row_slice in slices_by_weight(row_bytes, max_bytes):
            yield batch[row_slice]
        release_memory()


def release_memory() -> None:
    """Release unused memory to the OS. Reused Python workers would otherwise hold their peak memory in later stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def rebatch_by_group(
    batches: Batches, *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of complete groups with their group offsets. The input must be sorted by the numeric ``keys``."""
    pending_group = None
    for batch in filter(len, batches):
        batch = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        offsets = run_offsets(*(batch[key].to_numpy() for key in keys))
        if offsets[-2]:
            yield batch[: offsets[-2]], offsets[:-1]
        pending_group = batch[offsets[-2] :]
    if pending_group is not None:
        yield pending_group, np.array([0, len(pending_group)])


def flatten_binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a binary column. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of each list."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int64)),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_column(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build a list column from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def sum_by_keys(batches: Batches, *keys: str, buffer_rows: int = 500_000) -> Batches:
    """Sum the other columns by the leading ``keys``, about ``buffer_rows`` rows at a time, to reduce task output."""

    def aggregate_buffer(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(buffer)
        aggs = [(name, "sum") for name in table.column_names[len(keys) :]]
        return (
            table.group_by(keys, use_threads=False)
            .aggregate(aggs)
            .rename_columns(table.column_names)
            .to_batches()
        )

    buffer, n_rows = [], 0
    for batch in batches:
        buffer, n_rows = [*buffer, batch], n_rows + len(batch)
        if n_rows >= buffer_rows:
            yield from aggregate_buffer(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield from aggregate_buffer(buffer)
