"""Weak supervision label model: heuristics vote or abstain, and their accuracy is estimated from agreement alone.

Implements a two-class Dawid and Skene (1979) model. Votes are conditionally independent given a document's
true label (good or bad), and each heuristic has a separate accuracy for each class.
Abstentions contribute no evidence.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1
# Fitting collects one count per distinct vote vector, so at most 3 ** MAX_HEURISTICS rows.
MAX_HEURISTICS = 12

# Prior pseudo-counts of correct and incorrect votes, per heuristic and class.
_PRIOR_RIGHT, _PRIOR_WRONG = 1.5, 0.5
# Cap on estimated accuracy. On a large corpus, a rarely contradicted heuristic would otherwise override the rest.
_MAX_ACCURACY = 0.99
# A document's initial probability of being good is this rate raised to its number of BAD votes.
_INITIAL_ERROR_RATE = 0.3
_TOLERANCE = 1e-10

VoteVector = tuple[int, ...]


@dataclass(frozen=True)
class Heuristic:
    """A labelling function that votes according to its ``bad`` and ``good`` SQL conditions, or else abstains.

    Both conditions are evaluated only where the ``needs`` precondition is true; it abstains on all other rows.
    """

    name: str
    good: str
    bad: str
    needs: str = "true"

    def vote(self) -> Column:
        """Return a non-null column of ``GOOD``, ``BAD`` or ``ABSTAIN``."""
        label = F.when(F.expr(self.bad), BAD).when(F.expr(self.good), GOOD)
        return F.coalesce(F.when(F.expr(self.needs), label), F.lit(ABSTAIN)).cast(
            "tinyint"
        )


def vote_vector(heuristics: Sequence[Heuristic]) -> Column:
    """Return each row's votes as an array, in the same order as ``heuristics``."""
    if not 0 < len(heuristics) <= MAX_HEURISTICS:
        raise ValueError(
            f"give 1 to {MAX_HEURISTICS} heuristics, not {len(heuristics)}"
        )
    return F.array(*[heuristic.vote() for heuristic in heuristics])


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document and each heuristic's accuracy on good and bad documents."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    @classmethod
    def fit(cls, votes_df: DataFrame, num_heuristics: int) -> LabelModel:
        """Fit the model to the ``votes`` column. Spark counts the distinct vote vectors in one pass."""
        counts = votes_df.groupBy("votes").count().collect()
        return cls.from_counts(
            {tuple(votes): count for votes, count in counts}, num_heuristics
        )

    @classmethod
    def from_counts(
        cls, counts: Mapping[VoteVector, int], num_heuristics: int
    ) -> LabelModel:
        """Run expectation-maximisation until the posteriors converge. Return the prior if ``counts`` is empty."""
        vote_counts = sorted(counts.items())
        posteriors = [
            _INITIAL_ERROR_RATE ** votes.count(BAD) for votes, _ in vote_counts
        ]
        while True:
            model = cls._most_likely(vote_counts, posteriors, num_heuristics)
            previous, posteriors = posteriors, [
                model.probability_of(votes) for votes, _ in vote_counts
            ]
            delta = sum(
                count * (new - old) ** 2
                for (_, count), new, old in zip(vote_counts, posteriors, previous)
            )
            if delta <= _TOLERANCE * sum(counts.values()):
                return model

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that each row is good, given its votes."""
        log_odds = F.lit(self._prior_log_odds())
        for i in range(len(self.accuracy_on_good)):
            good_evidence = F.when(votes[i] == GOOD, self._evidence(i, GOOD))
            log_odds += good_evidence.when(
                votes[i] == BAD, self._evidence(i, BAD)
            ).otherwise(0.0)
        return 1 / (1 + F.exp(-log_odds))

    def probability_of(self, votes: VoteVector) -> float:
        """Return the posterior probability that a document is good, given a single vote vector."""
        evidence = sum(
            self._evidence(i, vote) for i, vote in enumerate(votes) if vote != ABSTAIN
        )
        return 1 / (1 + math.exp(-self._prior_log_odds() - evidence))

    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _evidence(self, heuristic_idx: int, vote: int) -> float:
        """Return a vote's log-likelihood ratio. A heuristic that is worse than chance is ignored, not inverted."""
        sensitivity = self.accuracy_on_good[heuristic_idx]
        specificity = self.accuracy_on_bad[heuristic_idx]
        if sensitivity + specificity <= 1:
            return 0.0
        return math.log(
            sensitivity / (1 - specificity)
            if vote == GOOD
            else (1 - sensitivity) / specificity
        )

    @classmethod
    def _most_likely(
        cls,
        vote_counts: Sequence[tuple[VoteVector, int]],
        posteriors: Sequence[float],
        num_heuristics: int,
    ) -> LabelModel:
        good_weights = [
            count * posterior for (_, count), posterior in zip(vote_counts, posteriors)
        ]
        bad_weights = [
            count * (1 - posterior)
            for (_, count), posterior in zip(vote_counts, posteriors)
        ]

        def estimate_accuracy(i: int, weights: Sequence[float], label: int) -> float:
            correct = _PRIOR_RIGHT + sum(
                w for (votes, _), w in zip(vote_counts, weights) if votes[i] == label
            )
            incorrect = _PRIOR_WRONG + sum(
                w for (votes, _), w in zip(vote_counts, weights) if votes[i] == -label
            )
            return min(correct / (correct + incorrect), _MAX_ACCURACY)

        return cls(
            (sum(good_weights) + 1) / (sum(good_weights) + sum(bad_weights) + 2),
            tuple(
                estimate_accuracy(i, good_weights, GOOD) for i in range(num_heuristics)
            ),
            tuple(
                estimate_accuracy(i, bad_weights, BAD) for i in range(num_heuristics)
            ),
        )
