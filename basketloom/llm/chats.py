"""Convert chat logs into training texts.

A service that logs the full history with every request produces many snapshots of one conversation, each a prefix of
the next. Training on all of them would overweight early turns, so only maximal conversations are rendered. These are
identified from turn digests without shuffling any text. The text is then shuffled once, except in oversized
conversations (too many rows for one task), which are first deduplicated and split into parts.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketloom.llm.corpus import NULL_ID_SENTINEL, checkpoint_and_cleanup
from basketloom.operators.joins import Lookup

_TURN_COLUMNS = ["conv_id", "turn", "digest"]
_TURNS_PER_CHUNK = 2**14
_HASH_HALVES = "high", "low"


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters placed before a turn's role, between its role and text, and after its text. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_chats(
    chat_log: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 4096
) -> DataFrame:
    """Render a log of ``(conv_id, turn, role, text)`` as ``(conv_id, part, n_turns, n_copies, text, trained_spans)``.

    A conversation is dropped if its roles and texts are a prefix of a longer one. Identical conversations are
    deduplicated to the smallest id and counted in ``n_copies``. Conversations longer than ``part_turns`` turns are
    split into multiple rows, numbered by ``part`` from 0. ``trained_spans`` holds the half-open character ranges of the
    trained role's texts and their closing delimiters, for use as a loss mask.

    Null roles become ``unknown``, null texts become empty, and long texts are not truncated. Turns are ordered by
    ``turn`` (nulls last), then by digest, and duplicate rows count once. Rows with a null ``conv_id`` are dropped.
    Other columns are ignored.
    """
    if part_turns < 1:
        raise ValueError("part_turns must be positive")
    message_cols = F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce(
        "text", F.lit("")
    ).alias("text")
    turns = chat_log.filter("conv_id is not null").select(
        "conv_id",
        F.coalesce("turn", F.lit(NULL_ID_SENTINEL)).alias("turn"),
        *message_cols
    )
    hashed_turns = _with_prefix_hashes(
        _with_digest(turns).select(_TURN_COLUMNS).distinct()
    )
    maximal = checkpoint_and_cleanup(_maximal_conversations(hashed_turns))
    oversized_ids = (
        turns.groupBy("conv_id")
        .count()
        .filter(F.col("count") > part_turns)
        .drop("count")
    )
    oversized = Lookup(
        checkpoint_and_cleanup(oversized_ids.join(maximal, "conv_id", "left")),
        "conv_id",
    )

    regular_turns = _with_digest(
        oversized.join(turns, "anti").repartition("conv_id")
    ).dropDuplicates(_TURN_COLUMNS)
    single_part = regular_turns.join(maximal, "conv_id").withColumn(
        "part", F.lit(0).cast("long")
    )
    part = F.floor((F.col("position") - 1) / part_turns).alias("part")
    part_assignments = (
        oversized.join(hashed_turns)
        .filter("n_copies is not null")
        .select(*_TURN_COLUMNS, "n_copies", part)
    )
    multi_part = (
        _with_digest(oversized.join(turns, "semi"))
        .dropDuplicates(_TURN_COLUMNS)
        .join(part_assignments, _TURN_COLUMNS)
    )
    return _render(single_part, template).union(_render(multi_part, template))


def _with_digest(turns: DataFrame) -> DataFrame:
    return turns.withColumn(
        "digest", F.unhex(F.md5(F.to_json(F.struct("role", "text"))))
    )


def _with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Add each turn's ``position`` and its exclusive (``before``) and inclusive (``through``) 128-bit prefix hashes."""

    def turn_hash(half: str) -> Column:
        return F.xxhash64(F.lit(half), "position", "digest")

    chunked = turns.withColumn(
        "stretch", F.call_function("div", F.col("turn"), F.lit(_TURNS_PER_CHUNK))
    )
    numbered = _with_running_aggregates(chunked, F.sum, position=F.lit(1))
    hashed = _with_running_aggregates(
        numbered, F.bit_xor, **{half: turn_hash(half) for half in _HASH_HALVES}
    )
    exclusive_hash = F.struct(
        *(F.col(half).bitwiseXOR(turn_hash(half)).alias(half) for half in _HASH_HALVES)
    )
    return hashed.select(
        *_TURN_COLUMNS,
        "position",
        exclusive_hash.alias("before"),
        F.struct(*_HASH_HALVES).alias("through")
    )


def _with_running_aggregates(
    turns: DataFrame, agg_func: Callable[[str], Column], **values: Column
) -> DataFrame:
    """Add running aggregates per conversation, computed in chunks so that no task holds all of a very long one."""
    turns = turns.withColumns(values)
    chunk_keys = ["conv_id", "stretch"]
    preceding_chunks = (
        Window.partitionBy("conv_id")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = turns.groupBy(chunk_keys).agg(
        *(agg_func(name).alias(name) for name in values)
    )
    carryover = carryover.withColumns(
        {name: agg_func(name).over(preceding_chunks) for name in values}
    ).dropna()
    chunk_window = Window.partitionBy(chunk_keys).orderBy(
        F.asc_nulls_first("turn"), "digest"
    )
    running_aggs = {
        name: agg_func(name).over(
            chunk_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        for name in values
    }
    return checkpoint_and_cleanup(
        turns.unionByName(carryover, allowMissingColumns=True)
        .withColumns(running_aggs)
        .dropna(subset="turn")
    )


def _maximal_conversations(hashed_turns: DataFrame) -> DataFrame:
    """Return ``(conv_id, n_copies)`` for each distinct conversation that is not a prefix of a longer one.

    Both sides of the anti-join have one row per hash, so a common prefix does not become a hot key.
    """
    conv_hashes = hashed_turns.groupBy("conv_id").agg(
        F.max_by("through", "position").alias("prefix")
    )
    deduplicated = checkpoint_and_cleanup(
        conv_hashes.groupBy("prefix").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
        )
    )
    return deduplicated.join(
        hashed_turns.select(F.col("before").alias("prefix")).distinct(),
        "prefix",
        "anti",
    ).drop("prefix")


def _render(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    header = F.concat(F.lit(template.before_role), "role", F.lit(template.after_role))
    body = F.concat("text", F.lit(template.after_text))
    part_window = Window.partitionBy("conv_id", "part").orderBy("turn", "digest")
    end_offset = F.sum(F.length(header) + F.length(body)).over(
        part_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    span = F.struct((F.col("end") - F.length(body)).alias("start"), "end")
    rendered = F.array_sort(
        F.collect_list(F.struct("end", F.concat(header, body).alias("text")))
    )
    aggregations = {
        "n_turns": F.count("*"),
        "n_copies": F.max("n_copies"),
        "text": F.array_join(rendered["text"], ""),
        "trained_spans": F.array_sort(
            F.collect_list(F.when(F.col("role") == template.trained_role, span))
        ),
    }
    parts = turns.withColumn("end", end_offset).groupBy("conv_id", "part")
    return parts.agg(*(expr.alias(name) for name, expr in aggregations.items()))
