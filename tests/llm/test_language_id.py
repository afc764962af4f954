from collections import Counter, defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from basketloom.llm import queries
from basketloom.llm.corpus import read_corpus_table
from basketloom.llm.language_id import LanguageProfiles
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, random_text

# Synthetic training sentences.
TRAINING_ROWS = [
    ("the cat sat with the other cats in the north", "en"),
    ("кошка сидела с другими кошками на севере", "ru"),
    ("".join(chr(0x4E00 + n * 7 % 3000) for n in range(4000)), "zh"),
    (random_text(300, 1), "xx"),
    (random_text(300, 1), "xx"),
    (None, "en"),
    ("no label at all", None),
]


def build_ngram_profile(texts: list[str | None], size: int) -> dict[str, int]:
    ngram_counts = Counter()
    for is_word, letters in (
        run for text in texts for run in groupby((text or "").lower(), str.isalpha)
    ):
        word = f" {''.join(letters)} " if is_word else ""
        ngram_counts.update(
            word[i : i + n] for n in (1, 2, 3) for i in range(len(word) - n + 1)
        )
    ranked = sorted(
        set(ngram_counts) - {" "},
        key=lambda ngram: (-ngram_counts[ngram], len(ngram), ngram),
    )
    return {ngram: rank for rank, ngram in enumerate(ranked[:size])}


def test_distances_match_brute_force_on_edge_case_and_long_texts(strained):
    texts_by_language = defaultdict(list)
    for text, lang in TRAINING_ROWS[:-1]:
        texts_by_language[lang].append(text)
    profiles = {
        lang: build_ngram_profile(texts_by_language[lang], 50)
        for lang in sorted(texts_by_language)
    }
    rows = [
        *make_edge_case_rows(),
        (1, "The north!"),
        (2, "КОШКА"),
        (3, TRAINING_ROWS[2][0]),
        (4, "12 34"),
        (5, "ყ"),
    ]
    rows.append((6, "the cat " * 500 + random_text(30_000, 2)))
    expected = []
    for doc_id, text in rows:
        doc_profile = build_ngram_profile([text], 20)
        distances = {
            lang: sum(
                abs(ranks[ngram] - doc_profile[ngram]) if ngram in ranks else 50
                for ngram in doc_profile
            )
            for lang, ranks in profiles.items()
        }
        nearest = min(distances, key=distances.get)
        expected.append(
            (doc_id, nearest, 1 - distances[nearest] / (50 * len(doc_profile)))
            if doc_profile
            else (doc_id, "und", 0.0)
        )
    model = LanguageProfiles.learn(
        strained.createDataFrame(TRAINING_ROWS, "text string, lang string"), size=50
    )
    assert_rows_equal(
        model.identify(make_documents_df(strained, rows), 20).select(
            "doc_id", "lang_pred", "score"
        ),
        expected,
    )
    assert [lang for _, lang, _ in expected[-6:]] == [
        "en",
        "ru",
        "zh",
        "und",
        "en",
        "xx",
    ]


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_shop, tmp_path
):
    docs = read_corpus_table(spark, medium_shop, "documents")
    predictions_df = queries.document_languages(spark, medium_shop)
    joined_df = docs.join(predictions_df, "doc_id")
    assert (
        joined_df.filter("held_out").selectExpr("avg(int(lang = lang_pred))").first()[0]
        > 0.98
    )
    mislabeled_df = joined_df.select(
        "doc_id", "text", F.expr("if(held_out, 'wrong', lang) as lang")
    )
    mislabeled_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(
        queries.document_languages(spark, str(tmp_path)), collect_rows(predictions_df)
    )


def test_empty_training_set_predicts_undetermined_language(spark):
    profiles = LanguageProfiles.learn(
        spark.createDataFrame([], "text string, lang string")
    )
    assert_rows_equal(
        profiles.identify(make_documents_df(spark, [(1, "some text")])).select(
            "lang_pred", "score"
        ),
        [("und", 0.0)],
    )
    assert profiles.identify(make_documents_df(spark, [])).collect() == []


def test_rejects_label_column_exceeding_max_languages(spark):
    with pytest.raises(ValueError, match="more than 3"):
        LanguageProfiles.learn(
            spark.createDataFrame(TRAINING_ROWS, "text string, lang string"),
            size=5,
            max_languages=3,
        )
