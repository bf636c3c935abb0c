"""Estimate the reliability of voting rules without ground-truth labels (Dawid and Skene, 1979)."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, get, lit

BAD, ABSTAIN, GOOD = -1, 0, 1
MAX_RULES = 12

# Prior distributions of a rule's vote on good and junk documents.
_PRIOR_ON_GOOD = {BAD: 0.03, ABSTAIN: 0.37, GOOD: 0.6}
_PRIOR_ON_JUNK = {BAD: 0.4, ABSTAIN: 0.25, GOOD: 0.35}
# Each class gets pseudo-counts that follow these priors: a constant plus a fraction of the corpus, or enough to bring a
# rare class up to the minimum share. Without them, a junk-free corpus would still be split into good and junk classes.
_PRIOR_DOCUMENTS = 10
_PRIOR_SHARE = 0.01
_MIN_CLASS_SHARE = 0.05
_MAX_STEPS, _CONVERGED = 200, 1e-7

Rates = Sequence[Mapping[int, float]]


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a document is good, and each rule's vote probabilities given each class."""

    good_share: float
    on_good: Rates
    on_junk: Rates

    @classmethod
    def fitted(cls, df: DataFrame, votes_col: str, n_rules: int) -> LabelModel:
        """Fit the model to an array column of votes using expectation-maximisation (EM).

        Documents with the same votes are indistinguishable to the model, so Spark aggregates the corpus into
        counts of at most 3^n_rules vote patterns in one pass, and the EM iterations run on those counts.
        """
        if n_rules > MAX_RULES:
            raise ValueError(f"at most {MAX_RULES} rules are supported")
        counts = dict(
            sorted(
                (tuple(votes), n)
                for votes, n in df.groupBy(votes_col).count().collect()
            )
        )
        model = cls(0.8, [_PRIOR_ON_GOOD] * n_rules, [_PRIOR_ON_JUNK] * n_rules)
        posteriors = {pattern: model.chance_of_good(pattern) for pattern in counts}
        for _ in range(_MAX_STEPS):
            model, prev_posteriors = (
                cls._most_likely(counts, posteriors, n_rules),
                posteriors,
            )
            posteriors = {pattern: model.chance_of_good(pattern) for pattern in counts}
            if all(
                abs(posteriors[pattern] - prev_posteriors[pattern]) < _CONVERGED
                for pattern in counts
            ):
                break
        return model

    def accuracies(self) -> list[float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        p_good = self.good_share
        p_junk = 1 - self.good_share
        return [
            (p_good * g[GOOD] + p_junk * j[BAD])
            / (p_good * (1 - g[ABSTAIN]) + p_junk * (1 - j[ABSTAIN]))
            for g, j in zip(self.on_good, self.on_junk)
        ]

    def chance_of_good(self, votes: Sequence[int]) -> float:
        """Return the posterior probability that a document with these votes is good."""
        log_odds = self._prior_log_odds() + sum(
            self._evidence(rule, vote) for rule, vote in enumerate(votes)
        )
        return 1 / (1 + math.exp(-log_odds))

    def posterior(self, votes: Column) -> Column:
        """Compute ``chance_of_good`` as a Spark expression over an array column of votes."""
        log_odds = lit(self._prior_log_odds())
        for rule in range(len(self.on_good)):
            log_odds += get(
                lit([self._evidence(rule, vote) for vote in (BAD, ABSTAIN, GOOD)]),
                votes[rule] - BAD,
            )
        return 1 / (1 + exp(-log_odds))

    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _evidence(self, rule: int, vote: int) -> float:
        return math.log(self.on_good[rule][vote] / self.on_junk[rule][vote])

    @classmethod
    def _most_likely(
        cls,
        counts: Mapping[tuple, int],
        posteriors: Mapping[tuple, float],
        n_rules: int,
    ) -> LabelModel:
        total = sum(counts.values())
        good = {pattern: n * posteriors[pattern] for pattern, n in counts.items()}
        junk = {pattern: n - good[pattern] for pattern, n in counts.items()}

        def pseudo_count(class_counts: Mapping[tuple, float]) -> float:
            return _PRIOR_DOCUMENTS + max(
                _PRIOR_SHARE * total,
                _MIN_CLASS_SHARE * total - sum(class_counts.values()),
            )

        def estimate_rates(
            class_counts: Mapping[tuple, float], prior: Mapping[int, float]
        ) -> Rates:
            tallies = [
                {
                    vote: pseudo_count(class_counts) * rate
                    for vote, rate in prior.items()
                }
                for _ in range(n_rules)
            ]
            for pattern, n in class_counts.items():
                for rule, vote in enumerate(pattern):
                    tallies[rule][vote] += n
            return [
                {vote: n / sum(tally.values()) for vote, n in tally.items()}
                for tally in tallies
            ]

        good_share = (sum(good.values()) + pseudo_count(good)) / (
            total + pseudo_count(good) + pseudo_count(junk)
        )
        return cls(
            good_share,
            estimate_rates(good, _PRIOR_ON_GOOD),
            estimate_rates(junk, _PRIOR_ON_JUNK),
        )
