import random
import re
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from basketloom.llm import decontamination, queries, queries_sql
from basketloom.llm.corpus import read_corpus_table
from basketloom.llm.decontamination import OverlapRule, with_contamination
from tests.helpers import assert_matches_sql, assert_rows_equal, get_physical_plan
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
    random_words,
)

ITEMS_SCHEMA = "item_id long, text string"


def overlaps(document: list[str], item: list[str]) -> bool:
    ngram_size, max_mismatches = (
        (13, 2) if len(item) >= 13 else (len(item), int(len(item) >= 7))
    )
    return ngram_size > 0 and any(
        sum(
            doc_word != item_word
            for doc_word, item_word in zip(document[i : i + ngram_size], item[j:])
        )
        <= max_mismatches
        for i in range(len(document) - ngram_size + 1)
        for j in range(len(item) - ngram_size + 1)
    )


def test_matches_with_two_substitutions_but_not_three(spark):
    item = random_words(13, 0)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    edited_texts = [
        " ".join("other" if i in positions else word for i, word in enumerate(item))
        for positions in substitutions
    ]
    docs = make_documents_df(
        spark,
        [
            (n, f"{random_text(n % 3, n)} {text} {random_text(n % 2, -n)}")
            for n, text in enumerate(edited_texts)
        ],
    )
    flagged_df = with_contamination(
        docs, spark.createDataFrame([(1, " ".join(item))], ITEMS_SCHEMA)
    )
    assert_rows_equal(
        flagged_df.select("doc_id", "contaminated"),
        [(n, len(positions) == 2) for n, positions in enumerate(substitutions)],
    )


def test_short_items_match_exactly_or_with_one_substitution_from_seven_words(
    spark, tmp_path
):
    items = {n: [f"w{n}x{i}" for i in range(n)] for n in range(1, 13)}
    texts = []
    expected = []
    for length, item in items.items():
        for positions in (
            positions for n in range(3) for positions in combinations(range(length), n)
        ):
            edited_text, n = " ".join(
                "other" if i in positions else word for i, word in enumerate(item)
            ), len(texts)
            texts += [
                f"{random_text(n % 3, n)} {edited_text} {random_text(n % 4, -n)}",
                " ".join(item[1:]),
            ]
            expected += [
                (n, length if len(positions) <= (length >= 7) else None),
                (n + 1, None),
            ]
    tables = {
        "documents": {"doc_id": range(len(texts)), "text": texts},
        "benchmark": {
            "item_id": list(items),
            "text": [" ".join(item) for item in items.values()],
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    flagged_df = queries.benchmark_contamination(spark, str(tmp_path))
    assert_rows_equal(flagged_df.select("doc_id", "first_item_id"), expected)
    assert_matches_sql(
        flagged_df, queries_sql.BENCHMARK_CONTAMINATION, str(tmp_path), list(tables)
    )


def test_warns_about_items_without_words(spark):
    benchmark_df = spark.createDataFrame(
        [(1, None), (2, "?!"), (2, "?!"), (3, "word")], ITEMS_SCHEMA
    )
    with pytest.warns(UserWarning, match="cannot be checked: 2"):
        with_contamination(make_documents_df(spark, []), benchmark_df)


@pytest.mark.parametrize("bitmap_cells", [2**21, 1])
def test_overlaps_match_brute_force_even_with_saturated_bitmap(
    spark, monkeypatch, bitmap_cells
):
    monkeypatch.setattr(decontamination, "_MOST_BITMAP_CELLS", bitmap_cells)
    rng = random.Random(3)
    items = [rng.choices("ab", k=length) for length in (3, 6, 7, 9, 12, 13, 14, 20)]
    texts = [rng.choices("ab", k=rng.randint(0, 30)) for _ in range(300)] + items
    matches = [
        [n for n, item in enumerate(items) if overlaps(text, item)] for text in texts
    ]
    benchmark_df = spark.createDataFrame(
        [(n, " ".join(item)) for n, item in enumerate(items)], ITEMS_SCHEMA
    )
    docs = make_documents_df(
        spark, [(n, ", ".join(text).upper()) for n, text in enumerate(texts)]
    )
    flagged_df = with_contamination(docs, benchmark_df)
    expected = [
        (n, len(item_ids), min(item_ids, default=None))
        for n, item_ids in enumerate(matches)
    ]
    assert_rows_equal(flagged_df.select("doc_id", "n_items", "first_item_id"), expected)


def test_contamination_query_flags_documents_containing_benchmark_items(
    spark, medium_shop
):
    def read_normalized_texts(table: str) -> dict[int, str]:
        rows = read_corpus_table(spark, medium_shop, table).collect()
        return {row[0]: " ".join(re.findall(r"\w+", row.text.lower())) for row in rows}

    items = read_normalized_texts("benchmark").values()
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in read_normalized_texts("documents").items()
    ]
    assert any(flag for _, flag in expected)
    assert_rows_equal(
        queries.benchmark_contamination(spark, medium_shop).select(
            "doc_id", "contaminated"
        ),
        expected,
    )


def test_handles_edge_case_rows_in_both_tables_and_overlap_at_end_of_long_text(
    strained,
):
    items = [
        (1, None),
        (2, ""),
        (None, random_text(20, 1)),
        (3, random_text(60, 905)),
        (3, random_text(60, 905)),
    ]
    docs = make_documents_df(
        strained,
        [
            *make_edge_case_rows(),
            (1, f"{random_text(200_000, 2)} {random_text(20, 1)}"),
        ],
    )
    flagged_df = with_contamination(
        docs, with_conflicting_columns(strained.createDataFrame(items, ITEMS_SCHEMA))
    )
    assert (
        set(CONFLICTING_COLUMNS) < set(flagged_df.columns)
        and flagged_df.count() == len(make_edge_case_rows()) + 1
    )
    contaminated_df = flagged_df.filter("contaminated").select(
        "doc_id", "n_items", "first_item_id"
    )
    assert_rows_equal(contaminated_df, [(1, 1, None), (905, 1, 3), (905, 1, 3)])


def test_empty_inputs_produce_no_overlaps(spark):
    rows, empty_rows = [(1, random_text(20, 1))], []
    assert (
        with_contamination(
            make_documents_df(spark, empty_rows),
            spark.createDataFrame(rows, ITEMS_SCHEMA),
        ).collect()
        == []
    )
    assert (
        not with_contamination(
            make_documents_df(spark, rows),
            spark.createDataFrame(empty_rows, ITEMS_SCHEMA),
        )
        .first()
        .contaminated
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapRule(masks=("1111101",))


def test_scan_and_verification_run_in_separate_stages(spark):
    docs = make_documents_df(spark, [(1, random_text(40, 1))])
    benchmark_df = spark.createDataFrame([(1, random_text(20, 1))], ITEMS_SCHEMA)
    plan = get_physical_plan(
        decontamination.find_benchmark_overlaps(docs, benchmark_df)
    )
    assert "Exchange" in plan[plan.index("ArrowEvalPython") : plan.index("MapInArrow")]
