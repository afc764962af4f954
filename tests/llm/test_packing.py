import os
import random
import struct
import uuid
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from basketloom.llm import queries
from basketloom.llm.corpus import read_corpus_table
from basketloom.llm.packing import assemble_sequences, pack_pieces
from basketloom.llm.packing_plan import Layout, best_fit, plan_layouts
from basketloom.llm.tokenizing import WordEncoder, tokenize_documents
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)

EDGE_CASE_CHARACTERS = "aeİßÉſΣé.,!?'1 \n\x1c\x85\xa0\u0301日"


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(queries.get_tokenizer_path())


def expected_pieces(
    rows: list[tuple], tokenizer: Tokenizer, max_tokens: int = 2048
) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for piece, start in enumerate(range(0, len(token_ids), max_tokens)):
            piece_tokens = token_ids[start : start + max_tokens]
            pieces.append(
                (
                    doc_id,
                    piece,
                    start,
                    len(piece_tokens),
                    struct.pack(f"<{len(piece_tokens)}I", *piece_tokens),
                )
            )
    return pieces


def count_sequences(packed_rows: list, capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for offsets, lengths in (zip(*sorted(pieces)) for pieces in sequences.values()):
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0)) and sum(
            lengths
        ) <= capacity
    return len(sequences)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*EDGE_CASE_CHARACTERS, "'s", "<|endoftext|>"])
        | st.text(max_size=3)
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, parts):
    text = "".join(parts)
    token_ids = tokenizer.encode(text, add_special_tokens=False).ids
    assert WordEncoder(tokenizer).encode(
        pa.array([b"", text.encode(), text.encode()])
    ).to_pylist() == [[], token_ids, token_ids]


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30)))
def test_plan_assigns_every_piece_once_within_capacity(counts):
    for layouts in (plan_layouts(counts, 40), best_fit(counts, 40)):
        assert (
            Counter(
                length
                for lengths, n_sequences in layouts
                for length in lengths * n_sequences
            )
            == counts
        )
        assert all(
            sum(lengths) <= 40 and n_sequences > 0 for lengths, n_sequences in layouts
        )


def test_plan_fills_gaps_with_up_to_three_available_pieces():
    assert plan_layouts({70: 3, 30: 2}, 100) == [Layout((70, 30), 2), Layout((70,), 1)]
    assert plan_layouts({51: 10**9, 26: 10**9, 23: 10**9}, 100) == [
        Layout((51, 26, 23), 10**9)
    ]
    assert plan_layouts({40: 1, 25: 1, 20: 1, 15: 1}, 100) == [
        Layout((40, 25, 20, 15), 1)
    ]
    adversarial_counts = {51: 6, 27: 6, 26: 6, 23: 12}
    assert [
        sum(n_sequences for _, n_sequences in planner(adversarial_counts, 100))
        for planner in (plan_layouts, best_fit)
    ] == [9, 11]


@pytest.mark.parametrize("centre", [4, 5, 6.4])
def test_large_plans_are_close_to_lower_bound(centre):
    rng = random.Random(0)
    lengths = [int(rng.lognormvariate(centre, 1)) % 2048 + 1 for _ in range(50_000)]
    assert (
        sum(n_sequences for _, n_sequences in plan_layouts(Counter(lengths), 2048))
        <= 1.001 * sum(lengths) / 2048 + 1
    )


def test_packed_documents_query_matches_tokenizer_and_nearly_fills_sequences(
    spark, small_shop, tokenizer
):
    rows = (
        read_corpus_table(spark, small_shop, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(rows, tokenizer)
    ]
    packed_df = queries.packed_documents(spark, small_shop)
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    assert (
        count_sequences(packed_df.collect(), 2048)
        <= sum(piece[3] for piece in expected) / 2048 + 2
    )


@pytest.mark.parametrize("file", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_and_long_texts_round_trip_through_packing(strained, file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    rows = [
        *make_edge_case_rows(),
        (1, random_text(20_000, 1)),
        (2, " a" * 127),
        (3, " a" * 128),
    ]
    packed_df = pack_pieces(
        tokenize_documents(make_documents_df(strained, rows), path, 128), 128
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    packed_rows = packed_df.collect()
    assert count_sequences(packed_rows, 128) == len(sequences)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"),
        expected_pieces(rows, Tokenizer.from_file(path), 128),
    )


def test_fully_packs_skewed_lengths_and_preserves_conflicting_columns(spark):
    pieces_df = with_conflicting_columns(
        spark.range(3000).selectExpr(
            "if(id < 2000, 3, 4) as length", "id", "-1 as offset"
        )
    )
    packed_rows = pack_pieces(pieces_df, 10).collect()
    assert (
        count_sequences(packed_rows, 10) == 1000
        and len(packed_rows) == 3000
        and packed_rows[0].row == "own"
    )


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack_pieces(
            tokenize_documents(
                make_documents_df(spark, []), queries.get_tokenizer_path()
            )
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            spark.createDataFrame([(None,), (0,), (11,), (5,)], "length int"), 10
        )


def test_tokenizer_is_loaded_once_per_worker(spark, tmp_path, monkeypatch):
    def record_load(loaded_tokenizer: Tokenizer) -> bool:
        (
            tmp_path
            / f"{os.getpid()}-{vars(loaded_tokenizer).setdefault('load', uuid.uuid4().hex)}"
        ).touch()
        return True

    monkeypatch.setattr(WordEncoder, "suits", staticmethod(record_load))
    docs = spark.range(60, numPartitions=60).selectExpr(
        "id doc_id", "'some words' text"
    )
    assert len(tokenize_documents(docs, queries.get_tokenizer_path()).collect()) == 60
    assert set(
        Counter(
            marker_file.name.split("-")[0] for marker_file in tmp_path.iterdir()
        ).values()
    ) == {1}
