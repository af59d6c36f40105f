"""A generative label model that estimates the reliability of noisy labeling functions (voters) from their agreement.

A vote is a nullable boolean: true is positive (flagged), false is negative and null abstains. Each document has a
latent class, and each voter has its own probability of voting positive given that class. That probability may also
depend on the vote of one other voter, so that correlated voters are not double-counted.

Spark counts the documents for each vote pattern. Expectation-maximisation (EM) needs only those counts, so its input
is bounded by the number of possible patterns regardless of corpus size. Use at most about twenty voters.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally.llm.text import Texts

_CLEARS, _FLAGS, _ABSTAINS = range(3)

# Priors, weighted as a pseudo-count of a few documents: positives are rare, and a voter has a low false positive
# rate and only moderate recall.
_PRIOR_DOCUMENTS = 2.0
_PRIOR_POSITIVE_RATE = 0.15
_PRIOR_FLAG_RATES = np.array([0.02, 0.4])

# Maximum total weight of unlabelled rows relative to labelled rows. The model is always somewhat misspecified, so
# unlabelled rows would otherwise bias its classes towards whichever two clusters the votes happen to form.
_UNLABELLED_WEIGHT = 0.5

_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model. Class 1 is the positive (flagged) class, with prior probability `share`.

    `flag_rates` is indexed by `[voter, class, parent vote]`. A voter with no dependency is its own parent and has
    the same rate for all three parent votes. `converged` is false if EM hit the iteration limit before converging.
    """

    voters: tuple[str, ...]
    share: float
    parents: tuple[int, ...]
    flag_rates: np.ndarray
    accuracies: dict[str, float]
    converged: bool = False

    @property
    def correlated_pairs(self) -> list[tuple[str, str]]:
        """The `(voter, parent)` pair for each learned dependency."""
        return [
            (self.voters[child], self.voters[parent])
            for child, parent in enumerate(self.parents)
            if child != parent
        ]

    def probability(self) -> Column:
        """Return the posterior probability of the positive class, computed from the voter columns."""
        log_odds = F.lit(self._prior_log_odds())
        for voter, parent, weights in zip(
            self.voters, self.parents, self._vote_weights()
        ):
            log_odds += F.lit(weights.ravel().tolist())[
                3 * _code(self.voters[parent]) + _code(voter)
            ]
        return 1 / (1 + F.exp(-log_odds))

    def probability_of(self, patterns: np.ndarray) -> np.ndarray:
        """Return the positive-class posterior for vote rows encoded as 0 (negative), 1 (positive) and 2 (abstain)."""
        weights = self._vote_weights()[
            np.arange(len(self.voters)), patterns[:, list(self.parents)], patterns
        ]
        return np.exp(-np.logaddexp(0, -self._prior_log_odds() - weights.sum(axis=1)))

    def _prior_log_odds(self) -> float:
        return float(np.log(self.share / (1 - self.share)))

    def _vote_weights(self) -> np.ndarray:
        """Return log-likelihood ratios indexed by `[voter, parent vote, vote]`. Abstentions have zero weight."""
        neg_rates = self.flag_rates[:, 0]
        pos_rates = self.flag_rates[:, 1]
        return np.stack(
            [
                np.log((1 - pos_rates) / (1 - neg_rates)),
                np.log(pos_rates / neg_rates),
                np.zeros_like(neg_rates),
            ],
            axis=-1,
        )


def fit_label_model(
    votes: DataFrame,
    voters: Sequence[str],
    known: str | None = None,
    correlated: bool = False,
    most_rounds: int = 200,
) -> LabelModel:
    """Fit the model with EM on all rows of `votes`, which has a boolean column for each voter.

    `known` names a boolean column of ground-truth labels, null for unlabelled rows. With `correlated`, each iteration
    also selects the best-fitting dependency forest over the voters. Empty input yields a model based on the priors.
    If EM does not converge within `most_rounds` iterations, a warning is issued and `converged` is false.
    """
    codes = [*map(_code, voters), _code(known) if known else F.lit(_ABSTAINS)]
    pattern = F.concat(*(code.cast("string") for code in codes)).alias("pattern")
    pattern_counts = votes.groupBy(pattern).count().toArrow().sort_by("pattern")
    digits = Texts.of(pattern_counts["pattern"].combine_chunks()).data.reshape(
        -1, len(codes)
    ) - ord("0")
    patterns = digits[:, :-1]
    labels = digits[:, -1]
    counts = pattern_counts["count"].to_numpy()
    if (labels == _FLAGS).any() and (labels == _CLEARS).any():
        is_unlabelled = labels == _ABSTAINS
        discount = (
            _UNLABELLED_WEIGHT
            * counts[~is_unlabelled].sum()
            / max(counts[is_unlabelled].sum(), 1)
        )
        counts = np.where(is_unlabelled, counts * min(discount, 1), counts)

    def apply_known_labels(estimates: np.ndarray) -> np.ndarray:
        return np.where(labels == _ABSTAINS, estimates, labels)

    posterior = apply_known_labels(1 - 0.5 ** (patterns == _FLAGS).sum(axis=1))
    for _ in range(most_rounds):
        model = _m_step(
            tuple(voters),
            patterns,
            np.stack([counts * (1 - posterior), counts * posterior]),
            correlated,
        )
        prev_posterior = posterior
        posterior = apply_known_labels(model.probability_of(patterns))
        if np.abs(posterior - prev_posterior).max(initial=0) < _TOLERANCE:
            return replace(model, converged=True)
    warnings.warn(
        f"The label model has not converged after {most_rounds} rounds.", RuntimeWarning
    )
    return model


def _code(vote: str) -> Column:
    return F.coalesce(F.col(vote).cast("int"), F.lit(_ABSTAINS))


def _joint_counts(
    votes_a: np.ndarray, votes_b: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return expected document counts indexed by `[class, vote a, vote b]`."""
    return np.stack(
        [
            np.bincount(3 * votes_a + votes_b, class_weights, minlength=9)
            for class_weights in weights
        ]
    ).reshape(2, 3, 3)


def _m_step(
    voters: tuple[str, ...], patterns: np.ndarray, weights: np.ndarray, correlated: bool
) -> LabelModel:
    """Estimate the model parameters from the expected document counts in `weights[class, pattern]`."""
    parents = (
        _fit_chow_liu_forest(patterns, weights)
        if correlated
        else tuple(range(len(voters)))
    )
    rates = np.empty((len(voters), 2, 3))
    accuracies = {}
    for child, parent in enumerate(parents):
        joint = _joint_counts(patterns[:, parent], patterns[:, child], weights)
        n_flags = joint[..., _FLAGS]
        n_votes = joint[..., _FLAGS] + joint[..., _CLEARS]
        marginal_rates = (
            n_flags.sum(axis=1) + _PRIOR_DOCUMENTS * _PRIOR_FLAG_RATES
        ) / (n_votes.sum(axis=1) + _PRIOR_DOCUMENTS)
        conditional_rates = (n_flags + _PRIOR_DOCUMENTS * marginal_rates[:, None]) / (
            n_votes + _PRIOR_DOCUMENTS
        )
        rates[child] = marginal_rates[:, None] if child == parent else conditional_rates
        if not n_flags.any():
            # A voter that never votes positive is uninformative, so give it zero weight.
            rates[child, 1] = rates[child, 0]
        n_correct = joint[1, :, _FLAGS].sum() + joint[0, :, _CLEARS].sum()
        accuracies[voters[child]] = (
            float(n_correct / n_votes.sum()) if n_votes.any() else float("nan")
        )
    # A positive vote may be uninformative, but must never favour the negative class. This also prevents label switching.
    rates[:, 1] = rates.max(axis=1)
    positive_rate = (weights[1].sum() + _PRIOR_DOCUMENTS * _PRIOR_POSITIVE_RATE) / (
        weights.sum() + _PRIOR_DOCUMENTS
    )
    return LabelModel(voters, float(positive_rate), parents, rates, accuracies)


def _fit_chow_liu_forest(patterns: np.ndarray, weights: np.ndarray) -> tuple[int, ...]:
    """Return each voter's parent in the forest maximising class-conditional mutual information (Chow and Liu, 1968).

    An edge is added only if its log-likelihood gain exceeds the BIC penalty for its two parameters.
    """
    n_voters = patterns.shape[1]
    gains = np.zeros((n_voters, n_voters))
    for i, j in combinations(range(n_voters), 2):
        joint = _joint_counts(patterns[:, i], patterns[:, j], weights) + _TOLERANCE
        independent = (
            joint.sum(2, keepdims=True)
            * joint.sum(1, keepdims=True)
            / joint.sum((1, 2), keepdims=True)
        )
        gains[i, j] = (joint * np.log(joint / independent)).sum() - np.log(
            weights.sum() + 2
        )
    gains += gains.T
    parents = list(range(n_voters))
    visited = [0]
    unvisited = list(range(1, n_voters))
    while unvisited:
        gain, parent, child = max(
            (gains[parent, child], parent, child)
            for parent in visited
            for child in unvisited
        )
        parents[child] = parent if gain > 0 else child
        visited.append(child)
        unvisited.remove(child)
    return tuple(parents)
