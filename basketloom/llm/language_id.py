"""Identify languages by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

The n-grams have one to three characters and come from lowercased runs of letters padded with a space on both sides.
A profile lists the most frequent ones. Ties are broken by length (shortest first), then by code point order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketloom.llm.corpus import to_utf8
from basketloom.llm.kernels.arrays import parent_indices, concat_ranges, run_offsets
from basketloom.llm.kernels.batches import Batches, split_batches, sum_by_keys
from basketloom.llm.kernels.words import classify_chars, code_points

UNDETERMINED = "und"

_COUNTS_SCHEMA = "lang string, gram long, n long"
_CODE_POINT_BITS = 21
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram rank profiles for a set of languages.

    ``ranks[g, l]`` is the rank of ``grams[g]`` in ``languages[l]``, or -1 if absent. The last row is a sentinel for
    out-of-vocabulary n-grams.
    """

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    @classmethod
    def learn(
        cls, docs: DataFrame, size: int = 1000, max_languages: int = 256
    ) -> LanguageProfiles:
        """Learn the ``size`` most frequent n-grams per ``lang`` from the full ``text`` of every labelled row.

        Rows are not deduplicated. Raises ``ValueError`` if ``lang`` has more than ``max_languages`` distinct values.
        """
        labelled = docs.filter("lang is not null").select(
            F.col("lang").cast("string").alias("lang"), to_utf8()
        )
        counts = labelled.mapInArrow(
            lambda batches: sum_by_keys(
                _count_ngrams_by_language(batches), "lang", "gram"
            ),
            _COUNTS_SCHEMA,
        )
        rank_window = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
        ranked = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        ranked = ranked.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= size
        )
        table = ranked.orderBy("rank").limit(size * max_languages + 1).toArrow()
        languages, columns = np.unique(table["lang"].to_numpy(), return_inverse=True)
        if len(languages) > max_languages:
            raise ValueError(f"lang has more than {max_languages} values")
        grams, rows = np.unique(table["gram"].to_numpy(), return_inverse=True)
        ranks = np.full((len(grams) + 1, len(languages)), -1, np.int32)
        ranks[rows, columns] = table["rank"].to_numpy() - 1
        return cls(
            languages.tolist(), np.append(grams, np.iinfo(np.int64).max), ranks, size
        )

    def identify(self, docs: DataFrame, doc_profile_size: int = 300) -> DataFrame:
        """Add ``lang_pred``, the language nearest to the profile of each full ``text``, and its ``score``.

        The out-of-place distance sums the rank differences of the text's top ``doc_profile_size`` n-grams, with a
        penalty of ``size`` for each one missing from the language. Scores range from 0 (no overlap) to 1 (identical
        ranks). Ties go to the first language in order. Returns ``und`` and 0 if the text is null or has no letters, or
        if no languages were learned. Input columns are preserved unless an output column has the same name.
        """

        def predict_language(texts: pa.Array) -> pa.Array:
            batches = split_batches([pa.record_batch({"utf8": texts})])
            scores = np.concatenate(
                [self._scores(batch["utf8"], doc_profile_size) for batch in batches]
            )
            predictions = pa.array([*self.languages, UNDETERMINED]).take(
                scores.argmax(axis=1)
            )
            return pa.StructArray.from_arrays(
                [predictions, scores.max(axis=1)], ["lang_pred", "score"]
            )

        scored = docs.withColumn(
            "lang_pred",
            F.arrow_udf(predict_language, "lang_pred string, score double")(to_utf8()),
        )
        return scored.withColumns(
            {name: F.col("lang_pred")[name] for name in ("lang_pred", "score")}
        )

    def _scores(self, texts: pa.Array, doc_profile_size: int) -> np.ndarray:
        """Return one score column per language (-1 for texts without letters) and a final zero column for ``und``."""
        rows, grams, counts = _count_ngrams(texts, np.arange(len(texts)))
        doc_ranks = concat_ranges(0, np.bincount(rows))
        top = np.argsort((rows << 32) - counts, kind="stable")[
            doc_ranks < doc_profile_size
        ]
        rows = rows[top]
        grams = grams[top]
        doc_ranks = doc_ranks[doc_ranks < doc_profile_size]
        gram_indices = np.searchsorted(self.grams, grams)
        gram_indices[self.grams[gram_indices] != grams] = -1
        n_grams = np.bincount(rows, minlength=len(texts))
        scores = np.zeros((len(texts), len(self.languages) + 1))
        for column, profile in enumerate(self.ranks.T):
            lang_ranks = profile[gram_indices]
            out_of_place = np.where(
                lang_ranks < 0,
                self.size,
                np.minimum(np.abs(lang_ranks - doc_ranks), self.size),
            )
            distances = np.bincount(rows, out_of_place, len(texts))
            scores[:, column] = np.where(
                n_grams, 1 - distances / (self.size * np.maximum(n_grams, 1)), -1
            )
        return scores


def _count_ngrams_by_language(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        languages = batch["lang"].dictionary_encode()
        groups, grams, counts = _count_ngrams(
            batch["utf8"], languages.indices.to_numpy()
        )
        yield pa.record_batch(
            {"lang": languages.dictionary.take(groups), "gram": grams, "n": counts}
        )


def _count_ngrams(
    texts: pa.Array, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted ``(group, gram, count)`` arrays, given each text's group. N-grams pack 21 bits per code point."""
    chars, offsets = code_points(texts)
    is_letter = classify_chars(chars, np.strings.isalpha)
    chars = np.where(is_letter, chars, _SPACE)
    letter_indices = np.flatnonzero(is_letter)

    # Dictionary-encode the batch's characters to leave room for the group id in the sort key.
    alphabet = np.append(0, np.flatnonzero(np.bincount(chars)))
    base = len(alphabet)
    dtype = np.uint32 if (int(groups.max()) + 1) * base**3 < 2**32 else np.uint64
    char_to_symbol = np.zeros(alphabet[-1] + 1, dtype)
    char_to_symbol[alphabet] = np.arange(base)
    symbols = char_to_symbol[chars]
    before = symbols[letter_indices - 1]
    letter = symbols[letter_indices]
    after = symbols[letter_indices + 1]
    group_prefix = (groups.astype(dtype) * base**3)[
        parent_indices(np.searchsorted(letter_indices, offsets))
    ]
    unigrams = group_prefix + letter
    bigrams = group_prefix + letter * base + after
    leading_bigrams = (unigrams + before * base)[before == char_to_symbol[_SPACE]]
    keys = np.sort(
        np.concatenate([unigrams, leading_bigrams, bigrams, bigrams + before * base**2])
    )

    runs = run_offsets(keys)
    keys, grams = keys[runs[:-1]], 0
    for pos in range(3):
        keys, symbol = np.divmod(keys, dtype(base))
        grams = grams | alphabet[symbol] << pos * _CODE_POINT_BITS
    return keys.astype(np.int64), grams, np.diff(runs)
