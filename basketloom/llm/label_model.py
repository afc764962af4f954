"""A generative model of noisy labelling functions (LFs), given a mostly unobserved class (Ratner et al., 2016).

Given the class, each LF depends on at most one other LF. This dependency forest is learned along with the vote rates
(Chow and Liu, 1968), so that LFs with correlated errors are not counted as independent evidence. The model needs only
the count of each vote pattern, a bitmask whose n-th bit is the n-th LF's vote.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_SMOOTHING = 0.5
# The precision assumed for each positive vote when initialising the posteriors.
_ASSUMED_PRECISION = 0.9
# Per-iteration correlation threshold for treating two LFs as dependent. Near-duplicate LFs are modelled from the start,
# or their agreement would be mistaken for the class. Weak dependencies are added only once the classes have separated,
# or they would explain away the class signal.
_MIN_CORRELATIONS = np.linspace(0.6, 0.15, 50)


@dataclass(frozen=True)
class LabelModel:
    """A weak supervision label model with pairwise dependencies between LFs.

    ``pairs[y, a, b, i, j]`` is the probability that LF i votes a and LF j votes b, given class y. ``prior`` is the
    probability of class 1, and ``parents`` holds the index of each LF's parent, or its own index for a root.
    """

    prior: float
    pairs: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls, n_lfs: int, patterns: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> LabelModel:
        """Fit to vote pattern counts by expectation maximisation. ``labels`` are 0, 1 or NaN for unlabelled.

        If both classes have labels, the total weight of unlabelled patterns is capped at that of the labelled ones.
        """
        votes = _unpack_votes(patterns, n_lfs)
        unlabelled = np.isnan(labels)
        has_both_classes = {0, 1} <= set(labels[~unlabelled])
        discount = (
            min(1, counts[~unlabelled].sum() / max(1, counts[unlabelled].sum()))
            if has_both_classes
            else 1
        )
        weights = np.where(unlabelled, counts * discount, counts)
        posteriors = 1 - (1 - _ASSUMED_PRECISION) ** votes.sum(axis=1)
        for min_correlation in _MIN_CORRELATIONS:
            pos_weights = weights * np.where(unlabelled, posteriors, labels)
            pairs = np.stack(
                [
                    _pairwise_probabilities(votes, w, weights)
                    for w in (weights - pos_weights, pos_weights)
                ]
            )
            model = cls(
                (pos_weights.sum() + _SMOOTHING) / (weights.sum() + 2),
                pairs,
                np.arange(n_lfs),
            )
            model = cls(
                model.prior,
                pairs,
                _maximum_spanning_forest(np.abs(model.correlations), min_correlation),
            )
            posteriors = model.posterior(patterns)
        return model

    @property
    def rates(self) -> np.ndarray:
        """``rates[y, i]`` is the probability that LF i votes for class 1, given class y."""
        return np.diagonal(self.pairs[:, 1, 1], axis1=1, axis2=2)

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each LF."""
        return (1 - self.prior) * (1 - self.rates[0]) + self.prior * self.rates[1]

    @property
    def correlations(self) -> np.ndarray:
        """The pooled within-class correlation of each pair of LFs."""
        class_covariances = (
            self.pairs[:, 1, 1] - self.rates[:, :, None] * self.rates[:, None, :]
        )
        covariances = (1 - self.prior) * class_covariances[
            0
        ] + self.prior * class_covariances[1]
        std_devs = np.sqrt(np.diagonal(covariances))
        return covariances / np.outer(std_devs, std_devs)

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each vote pattern."""
        lfs = np.arange(len(self.parents))
        votes = _unpack_votes(patterns, len(lfs))
        parent_vote = votes[:, self.parents]
        joint = self.pairs[:, votes, parent_vote, lfs, self.parents]
        marginal = np.where(
            self.parents == lfs,
            1,
            self.pairs[:, parent_vote, parent_vote, self.parents, self.parents],
        )
        log_neg, log_pos = np.log(joint / marginal).sum(axis=2) + np.log(
            [[1 - self.prior], [self.prior]]
        )
        return np.exp(log_pos - np.logaddexp(log_neg, log_pos))


def _unpack_votes(patterns: np.ndarray, n_lfs: int) -> np.ndarray:
    return patterns[:, None] >> np.arange(n_lfs) & 1


def _pairwise_probabilities(
    votes: np.ndarray, class_weights: np.ndarray, total_weights: np.ndarray
) -> np.ndarray:
    """Estimate the pairwise joint vote probabilities for one class.

    They are smoothed towards the overall distribution, so an LF that never fires contributes no evidence.
    """
    class_weights = class_weights + _SMOOTHING * total_weights / max(
        1, total_weights.sum()
    )
    indicators = [1.0 - votes, 1.0 * votes]
    joint_counts = np.array(
        [
            [(left.T * class_weights) @ right for right in indicators]
            for left in indicators
        ]
    )
    return joint_counts / max(class_weights.sum(), _SMOOTHING) + 1e-9


def _maximum_spanning_forest(weights: np.ndarray, min_weight: float) -> np.ndarray:
    """Return each LF's parent in the maximum spanning forest of edges above ``min_weight``, using Prim's algorithm."""
    parents = np.arange(len(weights))
    best_weights = np.full(len(weights), min_weight)
    unvisited = np.ones(len(weights), bool)
    while unvisited.any():
        node = np.flatnonzero(unvisited)[best_weights[unvisited].argmax()]
        unvisited[node] = False
        improved = unvisited & (weights[node] > best_weights)
        parents[improved], best_weights[improved] = node, weights[node, improved]
    return parents
