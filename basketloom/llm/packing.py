"""Pack pieces of documents into as few fixed-length training sequences as possible."""

from collections import Counter
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketloom.llm.corpus import checkpoint_and_cleanup
from basketloom.llm.packing_plan import Layout, plan_layouts

_SLOT_COLUMNS = "length", "first_rank", "n_sequences", "first_sequence", "offset"


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` in that sequence, based on its ``length``.

    A global packing plan is built from the length histogram. Pieces are then ranked within each length, using one
    hash bucket per shuffle partition, and the n-th piece is assigned to the n-th slot of that length.

    Duplicate rows are packed as separate pieces. Raises ``ValueError`` if a length is null or outside 1 to
    ``capacity``. Input columns are preserved unless an output column has the same name.
    """
    spark = pieces.sparkSession
    bucket = F.pmod(
        F.xxhash64("*"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    ).alias("part")
    row = F.struct("*").dropFields("sequence_id", "offset").alias("row")
    bucketed = checkpoint_and_cleanup(
        pieces.select(F.col("length").cast("long").alias("length"), bucket, row)
    )
    bucket_counts = checkpoint_and_cleanup(bucketed.groupBy("length", "part").count())

    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(bucket_counts.groupBy(valid_length).sum("count").collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    slots = spark.createDataFrame(_build_slot_table(plan_layouts(counts, capacity)))

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - F.col("count")
    row_number = F.row_number().over(
        Window.partitionBy("length", "part").orderBy("row")
    )
    ranked = bucketed.join(
        bucket_counts.select("length", "part", rank_offset.alias("earlier")),
        ["length", "part"],
    )
    ranked = ranked.select(
        "length", "row", (F.col("earlier") + row_number - 1).alias("rank")
    )
    slot_rank = F.col("rank") - F.col("first_rank")
    assigned = ranked.join(F.broadcast(slots), "length").filter(
        (slot_rank >= 0) & (slot_rank < F.col("n_sequences"))
    )
    return assigned.select(
        "row.*", (F.col("first_sequence") + slot_rank).alias("sequence_id"), "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Group packed pieces into ``(sequence_id, doc_ids, offsets, ids)``. Offsets allow per-document attention masks."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
        "ids"
    )
    doc_columns = F.col("pieces.doc_id").alias("doc_ids"), F.col("pieces.offset").alias(
        "offsets"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select("sequence_id", *doc_columns, ids)
    )


def _build_slot_table(layouts: list[Layout]) -> pa.Table:
    """Build a table with one row per slot in each layout. The row count is bounded by the capacity alone."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for lengths, n_sequences in layouts:
        for length, offset in zip(lengths, accumulate(lengths, initial=0)):
            rows.append(
                dict(
                    zip(
                        _SLOT_COLUMNS,
                        (
                            length,
                            next_rank[length],
                            n_sequences,
                            first_sequence,
                            offset,
                        ),
                    )
                )
            )
            next_rank[length] += n_sequences
        first_sequence += n_sequences
    return pa.Table.from_pylist(
        rows, pa.schema((name, pa.int64()) for name in _SLOT_COLUMNS)
    )
