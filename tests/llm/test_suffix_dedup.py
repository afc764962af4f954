import hashlib
import os
import random
import string
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketloom.llm import queries
from basketloom.llm.corpus import read_corpus_table
from basketloom.llm.kernels.suffix_arrays import (
    longest_next_factors,
    longest_previous_factors,
    suffix_array,
)
from basketloom.llm.spans import remove_spans
from basketloom.llm.suffix_dedup import with_repeated_spans
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_edge_case_rows,
    random_text,
    find_flagged_ranges,
)


def mark_duplicate_bytes(
    texts: list[str | None], window_size: int, keep_first: bool
) -> list[list[bool]]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        text[start : start + window_size]
        for text in encoded
        for start in range(len(text) - window_size + 1)
    )
    seen = set()
    duplicate_masks = [[False] * len(text) for text in encoded]
    for text, mask in zip(encoded, duplicate_masks):
        for start in range(len(text) - window_size + 1):
            window = text[start : start + window_size]
            if counts[window] > 1 and (window in seen or not keep_first):
                mask[start : start + window_size] = [True] * window_size
            seen.add(window)
    return duplicate_masks


def collect_spans(spans_df) -> list[list[tuple[int, int]]]:
    return [
        [tuple(span) for span in row.spans]
        for row in spans_df.orderBy("doc_id").collect()
    ]


@settings(deadline=None)
@given(st.text("ab", min_size=6, max_size=40), st.integers(1, 6))
def test_longest_previous_and_next_factors_match_brute_force(text, depth):
    prefixes = [text[start : start + depth] for start in range(len(text) - depth + 1)]
    index = suffix_array(
        np.frombuffer(text.encode(), np.uint8), np.arange(len(prefixes)), depth
    )

    def max_common_prefix_length(prefix: str, others: list[str]) -> int:
        return max(
            (len(os.path.commonprefix([prefix, other])) for other in others), default=0
        )

    assert [prefixes[start] for start in index[0]] == sorted(prefixes)
    assert longest_previous_factors(*index).tolist() == [
        max_common_prefix_length(prefix, prefixes[:n])
        for n, prefix in enumerate(prefixes)
    ]
    assert longest_next_factors(*index).tolist() == [
        max_common_prefix_length(prefix, prefixes[n + 1 :])
        for n, prefix in enumerate(prefixes)
    ]


@pytest.mark.parametrize(
    "keep_first, bucket_segments", [(True, 256), (False, 256), (True, 2), (False, 2)]
)
def test_spans_match_brute_force_regardless_of_bucket_splitting(
    strained, keep_first, bucket_segments
):
    rng = random.Random(1)
    passage = random_text(12, 0)
    texts = [
        f"{random_text(6, n)} {passage[n % 3 :]} {random_text(6, -n - 50)}"
        for n in range(1, 25)
    ]
    texts += ["".join(rng.choices("ab", [12, 1], k=300)) for _ in range(6)]
    texts += [
        "z" * 36,
        "y" * 37,
        "x" * 200,
        "uvw" * 50,
        "uvw" * 20,
        texts[0],
        texts[0],
        None,
        "",
    ]
    texts += [
        delimiter + string.ascii_letters[:length] + delimiter
        for delimiter, length in zip("#$%", (35, 36, 37))
    ]
    texts += [
        random_text(9, 77)[:25],
        random_text(9, 77)[25:],
        random_text(9, 77)[10:45],
    ]
    spans_df = with_repeated_spans(
        make_documents_df(strained, list(enumerate(texts))),
        36,
        keep_first,
        bucket_segments,
    )
    assert collect_spans(spans_df) == [
        find_flagged_ranges(mask)
        for mask in mark_duplicate_bytes(texts, 36, keep_first)
    ]


def test_repeated_substrings_query_matches_brute_force(spark, small_shop):
    ids, texts = zip(
        *read_corpus_table(spark, small_shop, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = []
    for doc_id, text, mask in zip(
        ids, texts, mark_duplicate_bytes(texts, 400, keep_first=False)
    ):
        remaining_bytes = bytes(
            byte for byte, is_duplicate in zip(text.encode(), mask) if not is_duplicate
        )
        expected.append(
            (
                doc_id,
                len(mask),
                sum(mask),
                len(find_flagged_ranges(mask)),
                hashlib.sha256(remaining_bytes).hexdigest(),
            )
        )
    assert any(0 < row[2] < row[1] for row in expected)
    assert_rows_equal(queries.repeated_substrings(spark, small_shop), expected)


@pytest.mark.parametrize("keep_first", [True, False])
def test_edge_case_rows_keep_columns_and_duplicate_rows_both_count_as_first(
    spark, keep_first
):
    spans_df = with_repeated_spans(
        make_documents_df(spark, make_edge_case_rows()), 100, keep_first
    )
    assert set(spans_df.columns) == {"doc_id", "text", *CONFLICTING_COLUMNS}
    rows = spans_df.collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        row.key == "own" for row in rows
    )
    assert [row.doc_id for row in rows if row.spans] == (
        [] if keep_first else [905, 905]
    )


def test_duplicate_span_at_end_of_long_text_is_removed_at_word_boundaries(spark):
    passage = random_text(80, 1)
    long_text = random_text(150_000, 2)
    rows = [
        (1, f"é{passage}é"),
        (2, f"{long_text} ĩ{passage}è end"),
        (3, "-" * 500_000),
        (4, None),
    ]
    deduplicated_texts = dict(
        remove_spans(with_repeated_spans(make_documents_df(spark, rows)))
        .select("doc_id", "text")
        .collect()
    )
    first_word, *_, last_word = passage.split()
    assert deduplicated_texts == {
        1: rows[0][1],
        2: f"{long_text} ĩ{first_word} {last_word}è end",
        3: "-",
        4: None,
    }


def test_empty_input_produces_no_spans(spark):
    assert (
        remove_spans(with_repeated_spans(make_documents_df(spark, []))).collect() == []
    )
