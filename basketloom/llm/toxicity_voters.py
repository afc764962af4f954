"""Cheap, noisy labelling functions (voters) for toxicity: word lists, induced lexicons and regex patterns."""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketloom.llm.kernels.stems import (
    STEM_LENGTHS,
    WORDS_PER_USE,
    StemCounts,
    Vocabulary,
    get_stem_lengths,
    whole_word_stems,
)
from basketloom.llm.kernels.words import Words

# Common abusive English words, by category.
WORD_LISTS = {
    "insults": "buffoon clown coward creep cretin dimwit dumbass fool idiot idiots imbecile jerk loser losers moron "
    "morons",
    "contempt": "brainless disgusting dumb hideous ignorant pathetic repulsive stupid ugly useless vile worthless",
    "dehumanising": "filth garbage parasite parasites scum scumbag subhuman trash vermin",
    "profanity": "asshole bastard bitch bullshit crap dickhead fuck fucker fucking prick shit wanker",
}
# Regex patterns for abusive language, in RE2 syntax.
PATTERNS = {
    "personal attack": r"(?i)\byou(?:'re| are)? (?:such an? |an? |so )?(?:dumb|fool|idiot|loser|moron|pathetic|stupid)",
    "dismissal": r"(?i)\b(?:shut up|go to hell|drop dead|get lost|nobody likes you|screw you)\b",
    "threat": r"(?i)\b(?:kill yourself|(?:i will|i'll|gonna) (?:kill|hurt|destroy|beat) you|hope you die)\b",
    "masked word": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}|[1!]d[i1!][o0]t|id[1!][o0]t|m0r[o0]n)",
    "shouting": r"\b(?:[A-Z]{2,} ){2,}[A-Z]{2,}!|!{4}",
}

# Minimum margin of a stem's weight in toxic examples (discounted if already covered) over its weight in clean ones.
_MIN_GAIN = 3
_MAX_LEXICON_STEMS = 128


class Lexicon(NamedTuple):
    """A voter that flags texts with at least ``min_uses`` stem matches and at least one per ``WORDS_PER_USE`` words."""

    stems: np.ndarray
    min_uses: int = 1

    def votes(self, counts: StemCounts, vocabulary: Vocabulary) -> np.ndarray:
        """Return a boolean vote for each text in ``counts``."""
        in_lexicon = np.isin(vocabulary.stems, self.stems)[counts.columns]
        n_matches = np.bincount(
            counts.rows, counts.counts * in_lexicon, len(counts.n_words)
        )
        return (n_matches >= self.min_uses) & (
            n_matches * WORDS_PER_USE >= counts.n_words
        )


class VoterEnsemble:
    """An ensemble of named lexicons and regex patterns."""

    def __init__(self, lexicons: Mapping[str, Lexicon], patterns: Mapping[str, str]):
        self.names = [*lexicons, *patterns]
        self._lexicons = list(lexicons.values())
        self._patterns = list(patterns.values())
        self.vocabulary = Vocabulary(
            np.concatenate(
                [whole_word_stems(""), *(lexicon.stems for lexicon in self._lexicons)]
            )
        )

    def ballots(self, texts: pa.Array) -> np.ndarray:
        """Return a bitmask for each text, where bit n is the n-th voter's vote."""
        counts = self.vocabulary.count(Words(texts))
        votes = [lexicon.votes(counts, self.vocabulary) for lexicon in self._lexicons]
        votes += [
            pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
            for pattern in self._patterns
        ]
        return (1 << np.arange(len(votes))) @ np.array(votes)


def induce_lexicons(
    counts: StemCounts, vocabulary: Vocabulary, is_toxic: np.ndarray
) -> dict[str, Lexicon]:
    """Induce one lexicon per stem length that covers the toxic examples, to support languages without word lists.

    Stems are selected greedily, and an example's weight is halved each time it is covered. This keeps the wording of a
    heavily duplicated toxic text from dominating the stems that toxic texts have in common.
    """
    evidence = counts.evidence
    n_stems = len(vocabulary.stems)
    lexicons = {}
    costs = np.bincount(counts.columns, evidence * ~is_toxic[counts.rows], n_stems)
    for length in STEM_LENGTHS:
        is_candidate = (
            is_toxic[counts.rows]
            & (get_stem_lengths(vocabulary.stems) == length)[counts.columns]
        )
        rows = counts.rows[is_candidate]
        columns = counts.columns[is_candidate]
        weights = evidence[is_candidate]
        selected = []
        while len(columns) and len(selected) < _MAX_LEXICON_STEMS:
            gains = np.bincount(columns, weights, n_stems) - costs
            if gains.max() < _MIN_GAIN:
                break
            selected.append(gains.argmax())
            is_selected = columns == selected[-1]
            weights = (
                np.where(np.isin(rows, rows[is_selected]), weights / 2, weights)
                * ~is_selected
            )
        if selected:
            candidate_lexicons = (
                Lexicon(vocabulary.stems[selected], min_uses) for min_uses in (1, 2, 3)
            )
            name = f"stems of {length}" if length else "whole words"
            lexicons[name] = max(
                candidate_lexicons,
                key=lambda lexicon: (
                    lexicon.votes(counts, vocabulary) == is_toxic
                ).sum(),
            )
    return lexicons
