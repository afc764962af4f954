"""Tests for chat formatting. All chat turns are synthetic."""

import random
from hashlib import md5

from basketloom.llm import queries
from basketloom.llm.chats import ChatTemplate, format_chats
from basketloom.llm.corpus import read_corpus_table
from tests.helpers import assert_rows_equal, get_physical_plan, collect_rows
from tests.llm.corpora import random_text, with_conflicting_columns

CHAT_LOG_SCHEMA = "conv_id long, turn long, role string, text string"
PLAIN_TEMPLATE = ChatTemplate("<", ">", ";")


def test_drops_duplicate_and_prefix_conversations(strained):
    rng = random.Random(0)
    lengths = [rng.randint(1, 5) for _ in range(150)]
    chats = [
        [(rng.choice(["user", "assistant"]), rng.choice("ab")) for _ in range(n)]
        for n in lengths
    ]
    rows = [
        (conv_id, 10 * turn + conv_id, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    expected = [
        (
            conv_id,
            len(chat),
            chats.count(chat),
            "".join(f"<{role}>{text};" for role, text in chat),
        )
        for conv_id, chat in enumerate(chats)
        if chats.index(chat) == conv_id
        and not any(other[: len(chat)] == chat != other for other in chats)
    ]
    formatted_df = format_chats(
        strained.createDataFrame(rng.sample(rows, len(rows)), CHAT_LOG_SCHEMA),
        PLAIN_TEMPLATE,
    )
    assert_rows_equal(formatted_df.drop("part", "trained_spans"), expected)
    assert "Python" not in get_physical_plan(formatted_df)


def test_oversized_conversation_is_hashed_in_chunks_and_rendered_in_parts(spark):
    def make_snapshot_df(conv_id: int, n_turns: int, turn_expr: str):
        return spark.range(n_turns).selectExpr(
            f"{conv_id} conv_id", f"{turn_expr} turn", "'u' role", "string(id) text"
        )

    log_df = (
        make_snapshot_df(1, 2400, "id")
        .union(make_snapshot_df(2, 2500, "id * 77 - 5000"))
        .union(make_snapshot_df(3, 2500, "id * 1000"))
    )
    texts = [
        "".join(f"<u>{turn};" for turn in range(2500)[start : start + 1000])
        for start in (0, 1000, 2000)
    ]
    expected = [
        (2, part, text.count(";"), 2, text, []) for part, text in enumerate(texts)
    ]
    assert_rows_equal(format_chats(log_df, PLAIN_TEMPLATE, part_turns=1000), expected)


def test_deduplicates_prefixes_across_oversized_and_regular_conversations(
    either_session,
):
    def make_turns(conv_id: int, texts: str) -> list[tuple]:
        return [(conv_id, turn, "u", text) for turn, text in enumerate(texts)]

    rows = (
        50 * make_turns(1, "a")
        + make_turns(2, "ab")
        + make_turns(3, "x")
        + make_turns(4, "xyz")
        + 50 * make_turns(5, "q")
        + make_turns(6, "q")
    )
    expected = [
        (2, 0, 2, 1, "<u>a;<u>b;"),
        (4, 0, 2, 1, "<u>x;<u>y;"),
        (4, 1, 1, 1, "<u>z;"),
        (5, 0, 1, 2, "<u>q;"),
    ]
    formatted_df = format_chats(
        either_session.createDataFrame(rows, CHAT_LOG_SCHEMA),
        PLAIN_TEMPLATE,
        part_turns=2,
    )
    assert_rows_equal(formatted_df.drop("trained_spans"), expected)


def test_formatted_chats_query_preserves_all_turns_of_distinct_conversations(
    spark, small_shop
):
    turn_counts_df = (
        read_corpus_table(spark, small_shop, "conversations").groupBy("conv_id").count()
    )
    assert_rows_equal(
        queries.formatted_chats(spark, small_shop).select("conv_id", "n_turns"),
        collect_rows(turn_counts_df),
    )


def test_trained_spans_cover_assistant_messages(spark):
    long_answer = random_text(100_000, 1)
    roles = "system", "user", "assistant", "user", "assistant"
    turns = list(zip(roles, ["Be kind.", "Hé 🙂", "Hello", "Go on", long_answer]))
    rows = [
        (length, turn, *turns[turn]) for length in (2, 3, 5) for turn in range(length)
    ]
    (chat,) = format_chats(spark.createDataFrame(rows, CHAT_LOG_SCHEMA)).collect()
    assert chat.conv_id == 5 and chat.text.startswith(
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user\n"
    )
    span_texts = [chat.text[start:end] for start, end in chat.trained_spans]
    assert span_texts == ["Hello<|im_end|>\n", f"{long_answer}<|im_end|>\n"]


def test_edge_case_turns_are_ordered_and_rendered_deterministically(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
    ]
    rows += [
        (None, 0, "user", "nobody's"),
        (2, 0, "unknown", ""),
        (3, 0, "us", "erx"),
        (4, 0, "user", "x"),
    ]
    first, second = sorted(
        "ab",
        key=lambda text: md5(f'{{"role":"user","text":"{text}"}}'.encode()).digest(),
    )
    expected = [
        (1, 4, f"<unknown>;<user>{first};<user>{second};<user>last;"),
        (3, 1, "<us>erx;"),
        (4, 1, "<user>x;"),
    ]
    formatted_df = format_chats(
        with_conflicting_columns(spark.createDataFrame(rows, CHAT_LOG_SCHEMA)),
        PLAIN_TEMPLATE,
    )
    assert_rows_equal(formatted_df.select("conv_id", "n_turns", "text"), expected)


def test_empty_log_returns_no_conversations(spark):
    assert format_chats(spark.createDataFrame([], CHAT_LOG_SCHEMA)).collect() == []
