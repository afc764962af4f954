from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from basketloom.llm import queries
from basketloom.llm.chunk_dedup import (
    GEAR_TABLE,
    GEAR_WINDOW_BYTES,
    find_chunk_boundaries,
    with_duplicate_chunks,
)
from basketloom.llm.corpus import read_corpus_table
from basketloom.llm.kernels.arrays import lengths_to_offsets
from basketloom.llm.spans import remove_spans
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_edge_case_rows,
    random_text,
    find_flagged_ranges,
)


def reference_chunks(
    text: bytes, radius: int = 24, max_bytes: int = 256
) -> list[bytes]:
    rolling_hash = 0
    hashes = []
    gear_table = GEAR_TABLE.tolist()
    for byte in text:
        rolling_hash = (2 * rolling_hash + gear_table[byte]) % 2**32
        hashes.append(rolling_hash)
    boundaries = [
        i + 1
        for i in range(GEAR_WINDOW_BYTES - 1 + radius, len(text) - radius)
        if hashes[i] < min(hashes[i - radius : i])
        and hashes[i] <= min(hashes[i + 1 : i + radius + 1])
    ]
    chunks = [text[start:end] for start, end in pairwise([0, *boundaries, len(text)])]
    return [
        chunk[i : i + max_bytes]
        for chunk in chunks
        for i in range(0, len(chunk), max_bytes)
    ]


@settings(deadline=None)
@given(
    st.lists(st.binary(max_size=30) | st.binary(min_size=60, max_size=200), min_size=1),
    st.integers(1, 12),
)
def test_batch_chunking_matches_per_text_chunking(texts, radius):
    data = b"".join(texts)
    boundaries = find_chunk_boundaries(
        np.frombuffer(data, np.uint8),
        lengths_to_offsets([len(text) for text in texts]),
        radius,
        40,
    )
    expected = [chunk for text in texts for chunk in reference_chunks(text, radius, 40)]
    assert [data[start:end] for start, end in pairwise(boundaries)] == expected


def test_chunk_dedup_query_matches_brute_force(spark, small_shop):
    seen, expected = set(), []
    for doc_id, text in sorted(
        read_corpus_table(spark, small_shop, "documents")
        .select("doc_id", "text")
        .collect()
    ):
        duplicate_flags = []
        for chunk in reference_chunks(text.encode()):
            duplicate_flags += [chunk in seen] * len(chunk)
            seen.add(chunk)
        span_lengths = [
            end - start
            for start, end in find_flagged_ranges(duplicate_flags)
            if end - start >= 64
        ]
        expected.append(
            (doc_id, len(duplicate_flags), sum(span_lengths), len(span_lengths))
        )
    assert any(0 < row[2] < row[1] for row in expected)
    assert_rows_equal(
        queries.chunk_deduplicated_texts(spark, small_shop).drop("text"), expected
    )


def test_insertions_affect_only_nearby_chunks(strained):
    text = random_text(100_000, 1)
    edited_text = f"new opening {text[:5000]} INSERTED {text[5000:]}"
    spans_df = with_duplicate_chunks(
        make_documents_df(strained, [(1, text), (2, edited_text)])
    )
    deduped_texts = dict(remove_spans(spans_df).select("doc_id", "text").collect())
    assert deduped_texts[1] == text
    assert (
        deduped_texts[2].startswith("new opening")
        and "INSERTED" in deduped_texts[2]
        and len(deduped_texts[2]) < 600
    )


def test_detects_repeated_passages_over_fifty_words_without_false_positives(spark):
    rows = [
        (
            n,
            f"{random_text(30, 1000 + n)} {random_text(51, n // 2)} {random_text(30, 2000 + n)}",
        )
        for n in range(400)
    ]
    result_rows = with_duplicate_chunks(make_documents_df(spark, rows)).collect()
    assert sorted(row.doc_id for row in result_rows if row.spans) == list(
        range(1, 400, 2)
    )


def test_edge_case_rows_and_empty_input_are_unchanged(spark):
    spans_df = with_duplicate_chunks(make_documents_df(spark, make_edge_case_rows()))
    assert set(spans_df.columns) == {"doc_id", "text", *CONFLICTING_COLUMNS}
    assert_rows_equal(
        remove_spans(spans_df).select("doc_id", "text"), make_edge_case_rows()
    )
    assert with_duplicate_chunks(make_documents_df(spark, [])).collect() == []


def test_cjk_text_is_split_on_character_boundaries(spark):
    passage = "".join(chr(0x4E00 + n * 37 % 5000) for n in range(400))
    spans_df = with_duplicate_chunks(
        make_documents_df(
            spark, [(1, passage), (2, f"{'山川' * 40}{passage}{'日月' * 40}")]
        )
    )
    deduped_text = (
        remove_spans(spans_df)
        .filter("doc_id = 2")
        .selectExpr("cast(text as binary)")
        .first()[0]
        .decode()
    )
    assert (
        deduped_text.startswith("山川" * 40)
        and deduped_text.endswith("日月" * 40)
        and len(deduped_text) < 300
    )
