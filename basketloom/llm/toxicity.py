"""Score texts for toxicity by weak supervision.

1. A panel of voters is made of word lists, patterns and lexicons induced from whatever labels there are.
2. All of them vote on every document, and a label model estimates their accuracies and correlations from the counts.
3. Its posterior labels train a logistic regression over word stems, which also finds stems that no voter knows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from basketloom.llm.corpus import checkpoint_and_cleanup, to_utf8
from basketloom.llm.jaccard_join import JaccardSearch
from basketloom.llm.kernels.arrays import parent_indices
from basketloom.llm.kernels.batches import (
    Batches,
    list_column,
    split_batches,
    sum_by_keys,
)
from basketloom.llm.kernels.stems import (
    StemCounts,
    Vocabulary,
    count_all_stems,
    whole_word_stems,
)
from basketloom.llm.kernels.words import Words
from basketloom.llm.label_model import LabelModel
from basketloom.llm.toxicity_voters import (
    PATTERNS,
    WORD_LISTS,
    Lexicon,
    VoterEnsemble,
    induce_lexicons,
)

# There are two to this power ballots at most, whose counts are collected.
_MAX_VOTERS = 20
_REG_PARAM = 0.5
# Every step of the fit is a job, so its tasks follow the size of the sample and not that of the cluster.
_TEXTS_PER_TASK = 10_000
# A larger draw of ids meets its texts in a shuffle.
_MAX_BROADCAST_IDS = 500_000


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over stems, with the voters and the label model that taught it."""

    vocabulary: Vocabulary
    weights: np.ndarray
    intercept: float
    voters: VoterEnsemble
    label_model: LabelModel

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        word_lists: Mapping[str, str] = WORD_LISTS,
        patterns: Mapping[str, str] = PATTERNS,
        sample_size: int = 20_000,
    ) -> ToxicityModel:
        """Train on ``(doc_id, text)`` and on ``(doc_id, toxic)`` for any number of them, even none.

        Ballots are counted over all documents. Lexicons are induced from at most ``sample_size`` labelled ones, and
        the classifier is fitted to as many with posterior labels, over all telling stems. In both samples a group of
        exact or near copies counts once, or once per class if some of them are toxic and others clean.

        Null labels and null ids teach nothing. An id with several labels is toxic if one says so, and of its texts
        the greatest is sampled. If no voter ever votes, every score is low.
        """
        label = F.max(F.col("toxic").cast("boolean")).cast("double").alias("label")
        known = labels.filter("toxic is not null").groupBy("doc_id").agg(label)
        ids = docs.select("doc_id").dropna().distinct()
        labelled = _sample_distinct_texts(
            docs, ids.join(known, "doc_id"), F.col("label"), sample_size
        )
        candidates = Vocabulary(_select_candidate_stems(labelled))
        lexicons = {
            name: Lexicon(whole_word_stems(words)) for name, words in word_lists.items()
        }
        voters = VoterEnsemble(lexicons | _fit_lexicons(labelled, candidates), patterns)
        if not 0 < len(voters.names) <= _MAX_VOTERS:
            raise ValueError(
                f"there must be 1 to {_MAX_VOTERS} voters, induced ones included"
            )

        texts = docs.select(to_utf8()).unionByName(labelled, allowMissingColumns=True)
        counted = (
            texts.groupBy(
                _apply_text_udf(voters.ballots, "long", F.col("utf8")), "label"
            )
            .count()
            .toArrow()
        )
        ballots, known_labels, counts = (
            column.to_numpy() for column in counted.columns
        )
        label_model = LabelModel.fit(len(voters.names), ballots, counts, known_labels)

        posterior = _apply_text_udf(
            lambda part: label_model.posterior(voters.ballots(part)),
            "double",
            F.col("utf8"),
        )
        weak = _sample_distinct_texts(docs, ids, posterior, sample_size)
        vocabulary = Vocabulary(
            np.concatenate([_select_candidate_stems(weak), voters.vocabulary.stems])
        )
        return cls(vocabulary, *_fit_classifier(weak, vocabulary), voters, label_model)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, from 0 to 1, and ``predicted``, which is 1 from a score of 0.5, by each whole ``text`` alone.

        Null and empty texts get the score of a text without any telling stem. Other columns are kept, unless they have
        the name of an added one.
        """
        vocabulary = self.vocabulary
        weights = self.weights
        intercept = self.intercept

        def probabilities(texts: pa.Array) -> np.ndarray:
            counts = vocabulary.count(Words(texts))
            margins = intercept + np.bincount(
                counts.rows, counts.evidence * weights[counts.columns], len(texts)
            )
            return np.exp(-np.logaddexp(0, -margins))

        scored = docs.withColumn(
            "score", _apply_text_udf(probabilities, "double", to_utf8())
        )
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _apply_text_udf(
    compute: Callable[[pa.Array], np.ndarray], kind: str, texts: Column
) -> Column:
    def in_small_batches(column: pa.Array) -> pa.Array:
        parts = split_batches([pa.record_batch({"utf8": column})])
        return pa.array(np.concatenate([compute(part["utf8"]) for part in parts]))

    return F.arrow_udf(in_small_batches, kind)(texts)


def _sample_distinct_texts(
    docs: DataFrame, ids: DataFrame, label: Column, size: int
) -> DataFrame:
    """``(utf8, label)`` for the ``size`` ids with the least hashes whose texts do not copy one with a lesser hash.

    Copies take no places in the sample: the draw widens until it holds enough other texts, or all ids.
    """
    ids = checkpoint_and_cleanup(ids)
    draw = F.pmod(F.xxhash64("doc_id"), 2**53)
    n_ids, n_drawn = ids.count(), 2 * size
    while True:
        is_drawn = draw / 2**53 * n_ids < n_drawn
        drawn = (
            F.broadcast(ids.filter(is_drawn))
            if n_drawn <= _MAX_BROADCAST_IDS
            else ids.filter(is_drawn)
        )
        texts = docs.filter(is_drawn).select("doc_id", to_utf8()).join(drawn, "doc_id")
        texts = texts.groupBy(ids.columns).agg(F.max("utf8").alias("utf8"))
        texts = checkpoint_and_cleanup(
            texts.select(draw.alias("draw"), "utf8", label.alias("label"))
        )
        originals = _deduplicate_sample(texts)
        if n_drawn >= n_ids or originals.count() >= size:
            return texts.join(
                F.broadcast(
                    checkpoint_and_cleanup(originals.orderBy("draw").limit(size))
                ),
                "draw",
                "semi",
            ).drop("draw")
        n_drawn *= 4


def _deduplicate_sample(texts: DataFrame) -> DataFrame:
    """The ``draw`` of each text that is no exact or near copy of one of its class with a lesser draw.

    A text's MinHash signature is compared only with the first in each of its buckets, so the work for a group of
    copies grows with its size and not with the square of it.
    """
    search = JaccardSearch()
    keyed = texts.select(
        F.struct("draw", (F.col("label") > 0.5).alias("toxic")).alias("key"), "utf8"
    )
    columns = "key struct<draw: long, toxic: boolean>, digest binary, n_shingles long, signature binary"
    signed = checkpoint_and_cleanup(
        keyed.mapInArrow(search.sign, columns).select("key.*", "signature")
    )

    starts = F.sequence(F.lit(1), F.lit(search.n_values), F.lit(search.band_values))
    bucket = F.xxhash64(
        "toxic", "start", F.substring("signature", F.col("start"), search.band_values)
    )
    banded = signed.withColumn("start", F.explode(starts)).select(
        "draw", bucket.alias("bucket")
    )
    buckets = banded.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("draw").alias("leader")
    )
    followers = banded.join(
        checkpoint_and_cleanup(buckets.filter("size > 1")), "bucket"
    ).filter("draw != leader")
    pairs = followers.select("draw", "leader").distinct().join(signed, "draw")
    pairs = pairs.join(
        signed.selectExpr("draw as leader", "signature as leading"), "leader"
    )

    def agrees(place: Column) -> Column:
        return F.substring("signature", place, 1) == F.substring("leading", place, 1)

    n_matches = F.size(F.filter(F.sequence(F.lit(1), F.lit(search.n_values)), agrees))
    copies = pairs.filter(n_matches >= search.min_matches[-1]).select("draw")
    return checkpoint_and_cleanup(signed.select("draw").join(copies, "draw", "anti"))


def _select_candidate_stems(sample: DataFrame) -> np.ndarray:
    """All stems whose uses in toxic texts outweigh those in clean ones, if several toxic texts use them."""

    def weigh(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            for counts in count_all_stems(Words(batch["utf8"])):
                label = batch["label"].to_numpy()[counts.rows]
                lead = counts.evidence * (2 * label - 1)
                yield pa.record_batch(
                    {"stem": counts.columns, "n_toxic": label, "lead": lead}
                )

    weighed = sample.mapInArrow(
        lambda rows: sum_by_keys(weigh(rows), "stem"),
        "stem long, n_toxic double, lead double",
    )
    totals = weighed.groupBy("stem").agg(
        *(F.round(F.sum(name), 6).alias(name) for name in ("n_toxic", "lead"))
    )
    return totals.filter("n_toxic > 1.5 and lead > 2").toArrow()[0].to_numpy()


def _fit_lexicons(labelled: DataFrame, candidates: Vocabulary) -> dict[str, Lexicon]:
    """Collect how often the sampled texts use the candidate stems, and pick lexicons from them."""

    def count(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            counts = candidates.count(Words(batch["utf8"]))
            lengths = np.bincount(counts.rows, minlength=len(batch))
            stems, uses = (
                list_column(values.astype(np.int32), lengths)
                for values in (counts.columns, counts.counts)
            )
            yield pa.record_batch(
                {
                    "label": batch["label"],
                    "n_words": counts.n_words,
                    "stems": stems,
                    "uses": uses,
                }
            )

    table = labelled.mapInArrow(
        count, "label double, n_words long, stems array<int>, uses array<int>"
    ).toArrow()
    label, n_words, columns, counts = (
        column.combine_chunks() for column in table.columns
    )
    entries = (
        parent_indices(columns.offsets.to_numpy()),
        columns.flatten().to_numpy(),
        counts.flatten().to_numpy(),
    )
    return induce_lexicons(
        StemCounts(*entries, n_words.to_numpy()), candidates, label.to_numpy() > 0.5
    )


def _fit_classifier(
    weak: DataFrame, vocabulary: Vocabulary
) -> tuple[np.ndarray, float]:
    """Minimise the expected loss under the posterior: each text counts for both classes, weighted by their chances."""

    def sparse_vectors(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            counts = vocabulary.count(Words(batch["utf8"]))
            lengths = np.bincount(counts.rows, minlength=len(batch))
            vectors = {
                "type": np.zeros(len(batch), np.int8),
                "size": np.full(len(batch), max(1, len(vocabulary.stems)), np.int32),
                "indices": list_column(counts.columns.astype(np.int32), lengths),
                "values": list_column(counts.evidence, lengths),
            }
            yield pa.record_batch(
                {
                    "chance": batch["label"],
                    "features": pa.record_batch(vectors).to_struct_array(),
                }
            )

    n_texts = weak.count()
    if not n_texts:
        return np.zeros(len(vocabulary.stems)), -np.inf
    examples = weak.mapInArrow(
        sparse_vectors,
        StructType().add("chance", DoubleType()).add("features", VectorUDT()),
    )
    examples = examples.selectExpr(
        "features", "stack(2, 1D, chance, 0D, 1 - chance) as (label, weight)"
    )
    learner = LogisticRegression(
        weightCol="weight",
        regParam=_REG_PARAM / n_texts,
        standardization=False,
        maxIter=60,
    )
    fitted = learner.fit(
        checkpoint_and_cleanup(examples.repartition(n_texts // _TEXTS_PER_TASK + 1))
    )
    return fitted.coefficients.toArray(), fitted.intercept
