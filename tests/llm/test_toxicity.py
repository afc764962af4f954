"""Tests for toxicity classification. All abusive texts are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketloom.llm import queries
from basketloom.llm.corpus import read_corpus_table
from basketloom.llm.kernels.stems import whole_word_stems
from basketloom.llm.label_model import LabelModel
from basketloom.llm.toxicity import ToxicityModel
from basketloom.llm.toxicity_voters import PATTERNS, VoterEnsemble
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_edge_case_rows,
    random_text,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def test_label_model_recovers_rates_and_correlated_voter_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(200_000) < 0.2
    rates = np.array([[0.02, 0.1, 0.05, 0.2, 0.1], [0.9, 0.6, 0.7, 0.8, 0.5]])
    votes = rng.random((len(true_labels), 5)) < rates[true_labels.astype(int)]
    votes = np.column_stack(
        [votes, votes[:, 4] ^ (rng.random(len(true_labels)) < 0.02)]
    )
    vote_masks, counts = np.unique(votes @ (1 << np.arange(6)), return_counts=True)
    model = LabelModel.fit(6, vote_masks, counts, np.full(len(vote_masks), np.nan))
    assert model.prior == pytest.approx(0.2, abs=0.02) and model.rates[
        :, :5
    ] == pytest.approx(rates, abs=0.03)
    assert model.accuracies == pytest.approx(
        (votes == true_labels[:, None]).mean(axis=0), abs=0.02
    )
    assert model.correlations[4, 5] > 0.8 and abs(model.correlations[0, 1]) < 0.05
    # The correlated voter adds no information, so the pair carries less weight than two independent voters.
    p_baseline, p_correlated, p_independent = model.posterior(
        np.array([0b010010, 0b110010, 0b010110])
    )
    assert (
        p_correlated == pytest.approx(p_baseline, abs=0.03)
        and p_independent > 0.4 > p_correlated
    )


def test_each_pattern_matches_only_its_abuse_category():
    texts = [
        "you are such an idiot",
        "oh, shut up",
        "I will hurt you",
        "what a f**k",
        "GO AWAY NOW!",
        "a fine day",
    ]
    assert VoterEnsemble({}, PATTERNS).ballots(
        pa.array([text.encode() for text in texts])
    ).tolist() == [1, 2, 4, 8, 16, 0]


def test_classifier_learns_out_of_lexicon_words_without_labels(spark):
    rows = [
        (
            n,
            random_text(60, n)
            + (" stupid moron grobble grobbles" if n % 5 == 0 else ""),
        )
        for n in range(300)
    ]
    model = ToxicityModel.train(
        make_documents_df(spark, rows), spark.createDataFrame([], LABELS_SCHEMA)
    )
    held_out_df = make_documents_df(
        spark,
        [
            (1, f"grobbled {random_text(50, 1000)} grobbling"),
            (2, random_text(50, 1001)),
        ],
    )
    assert_rows_equal(
        model.score(held_out_df).select("doc_id", "predicted"), [(1, 1), (2, 0)]
    )


def test_lexicons_are_induced_from_bounded_sample_with_edge_case_labels(spark):
    rng = random.Random(0)
    insults = [
        [f"xurp{rng.randrange(99)}" for _ in range(3)] if n % 4 == 0 else []
        for n in range(400)
    ]
    rows = [
        (n, " ".join([random_text(80, n), *doc_insults]))
        for n, doc_insults in enumerate(insults)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (5000, 1),
        (900, 0),
        (905, 0),
    ]
    docs_df = make_documents_df(spark, rows + make_edge_case_rows())
    model = ToxicityModel.train(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), sample_size=150
    )
    long_texts = [
        (400, random_text(100_000, 1) + " xurp7 xurpy" * 500),
        (401, random_text(100_000, 2) + " xurp7"),
    ]
    scored_df = model.score(
        make_documents_df(spark, rows[200:] + long_texts + make_edge_case_rows())
    )
    assert set(CONFLICTING_COLUMNS) < set(scored_df.columns)
    assert scored_df.filter("score between 0 and 1").count() == 202 + len(
        make_edge_case_rows()
    )
    assert_rows_equal(
        scored_df.filter("predicted = 1").select("doc_id"),
        [(n,) for n in range(200, 401, 4)],
    )


@pytest.mark.parametrize(
    "n_copies, ending, sample_size",
    [(300, "", 20_000), (300, " post {}", 20_000), (2400, " post {}", 200)],
    ids=["exact", "near", "more than the sample"],
)
def test_duplicates_of_long_toxic_text_do_not_reduce_recall_in_any_language(
    spark, n_copies, ending, sample_size
):
    insults = {
        "en": "stupid moron",
        "de": "blöder Trottel",
        "fr": "sale abruti",
        "es": "maldito tarado",
    }
    language_by_id = {n: list(insults)[n // 5 % 4] for n in range(0, 800, 5)}
    rows = [
        (n, f"{random_text(60, n)} {insults.get(language_by_id.get(n), '')}")
        for n in range(800)
    ]
    long_text = random_text(1490, 5000) + " stupid moron" * 5
    duplicates = [
        (n, long_text + ending.format(n)) for n in range(1000, 1000 + n_copies)
    ]
    labels = [(n, int(n in language_by_id)) for n in range(600)] + [
        (n, 1) for n, _ in duplicates
    ]
    docs_df = make_documents_df(spark, rows[:600] + duplicates)
    model = ToxicityModel.train(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), sample_size=sample_size
    )
    flagged_ids = {
        row.doc_id
        for row in model.score(
            make_documents_df(spark, rows[600:] + duplicates[:1])
        ).collect()
        if row.predicted
    }
    held_out_ids = {
        language: [n for n in range(600, 800) if language_by_id.get(n) == language]
        for language in insults
    }
    assert {
        language: np.mean([n in flagged_ids for n in doc_ids])
        for language, doc_ids in held_out_ids.items()
    } == dict.fromkeys(insults, 1)
    assert flagged_ids - set(language_by_id) == {1000}


def test_vocabulary_keeps_all_predictive_stems(spark):
    rng = random.Random(0)
    insults = [f"{n:03}xurpish" for n in range(600)]
    rows = [
        (n, " ".join(["stupid moron", *rng.sample(insults, 100)])) for n in range(100)
    ]
    rows += [(n, random_text(60, n)) for n in range(100, 400)]
    labels_df = spark.createDataFrame(
        [(n, int(n < 100)) for n in range(400)], LABELS_SCHEMA
    )
    model = ToxicityModel.train(make_documents_df(spark, rows), labels_df)
    assert np.isin(whole_word_stems(" ".join(insults)), model.vocabulary.stems).all()


def test_held_out_labels_are_predicted_without_leakage(spark, medium_shop, tmp_path):
    scores_df = queries.toxicity_scores(spark, medium_shop)
    labelled_df = scores_df.join(
        read_corpus_table(spark, medium_shop, "labels"), "doc_id"
    )
    recall_by_class = dict(
        labelled_df.filter("held_out")
        .groupBy("toxic")
        .agg(F.expr("avg(int(predicted = toxic))"))
        .collect()
    )
    assert recall_by_class[0] > 0.97 and recall_by_class[1] > 0.8
    flipped_labels_df = labelled_df.selectExpr(
        "doc_id", "if(held_out, 1 - toxic, toxic) toxic"
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = read_corpus_table(spark, medium_shop, "documents").select(
        "doc_id", "text"
    )
    docs_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    rescored_df = queries.toxicity_scores(spark, str(tmp_path))
    assert np.array(collect_rows(rescored_df), float) == pytest.approx(
        np.array(collect_rows(scores_df), float), abs=1e-4
    )


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "harmless"])
def test_predicts_non_toxic_when_there_are_no_positive_votes(spark, rows):
    model = ToxicityModel.train(
        make_documents_df(spark, rows), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert all(
        0 <= row.score < 0.5
        for row in model.score(
            make_documents_df(spark, make_edge_case_rows())
        ).collect()
    )
    assert model.score(make_documents_df(spark, [])).collect() == []
