"""Weak supervision: estimate labelling function accuracies from their agreement, without ground-truth labels.

Each labelling function (LF) votes +1, -1, or 0 to abstain. LFs are assumed to be conditionally independent given the
true class (Dawid and Skene, 1979). Spark counts the occurrences of each vote pattern, and expectation-maximisation
(EM) then runs on those counts, whose number does not grow with the data.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Smoothing prior: each LF starts with pseudo-counts of 8 correct votes out of 10.
_ASSUMED_ACCURACY, _ASSUMED_VOTES = 0.8, 10
_MOST_STEPS, _CONVERGED = 500, 1e-9


def cast_vote(is_positive: Column | bool, is_negative: Column | bool) -> Column:
    """Return +1 if ``is_positive``, else -1 if ``is_negative``, else 0 (abstain). Null conditions count as false."""
    return F.when(F.lit(is_positive), 1).when(F.lit(is_negative), -1).otherwise(0)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class LabelModel:
    """The positive class prior, and each LF's accuracy on positive and on negative rows."""

    prior: float
    sensitivity: np.ndarray
    specificity: np.ndarray

    @property
    def prior_log_odds(self) -> float:
        """The log-odds of the positive class before any votes are observed."""
        return float(np.log(self.prior / (1 - self.prior)))

    def evidence(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood ratios of each LF's +1 and -1 votes.

        An LF that is no better than chance is ignored, not inverted.
        """
        pos_weights = np.log(self.sensitivity / (1 - self.specificity))
        neg_weights = np.log((1 - self.sensitivity) / self.specificity)
        return np.maximum(pos_weights, 0), np.minimum(neg_weights, 0)

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class for each row of votes."""
        pos_weights, neg_weights = self.evidence()
        return sigmoid(
            self.prior_log_odds
            + (patterns > 0) @ pos_weights
            + (patterns < 0) @ neg_weights
        )

    def posterior_column(self, votes: Sequence[Column]) -> Column:
        """Return ``posterior`` as a Spark expression."""
        terms = [
            F.when(vote > 0, float(pos_weight))
            .when(vote < 0, float(neg_weight))
            .otherwise(0.0)
            for vote, pos_weight, neg_weight in zip(votes, *self.evidence())
        ]
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.prior_log_odds))))


def fit_class_conditional(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the class prior and per-LF sensitivity and specificity. Suits LFs that each detect one type of defect."""

    def em_step(model: LabelModel) -> LabelModel:
        pos_counts = counts * model.posterior(patterns)
        neg_counts = counts - pos_counts
        return LabelModel(
            float(_smoothed_accuracy(pos_counts.sum(), counts.sum())),
            _smoothed_accuracy(
                pos_counts @ (patterns > 0), pos_counts @ (patterns != 0)
            ),
            _smoothed_accuracy(
                neg_counts @ (patterns < 0), neg_counts @ (patterns != 0)
            ),
        )

    # Initialise EM near all-must-pass filtering, where one negative vote outweighs many positive votes.
    n_lfs = patterns.shape[1]
    return _iterate_until_converged(
        LabelModel(_ASSUMED_ACCURACY, np.full(n_lfs, 0.99), np.full(n_lfs, 0.3)),
        em_step,
    )


def fit_symmetric(
    patterns: np.ndarray, counts: np.ndarray, bounds: tuple[float, float]
) -> LabelModel:
    """Fit one accuracy per LF, clipped to ``bounds``, assuming balanced classes. Also suits single-polarity LFs.

    A single vote carries no information about its LF's accuracy, so only rows with multiple votes are used.
    """
    overlap_counts = counts * ((patterns != 0).sum(axis=1) > 1)

    def em_step(model: LabelModel) -> LabelModel:
        pos_counts = overlap_counts * model.posterior(patterns)
        n_correct = pos_counts @ (patterns > 0) + (overlap_counts - pos_counts) @ (
            patterns < 0
        )
        accuracy = np.clip(
            _smoothed_accuracy(n_correct, overlap_counts @ (patterns != 0)), *bounds
        )
        return LabelModel(0.5, accuracy, accuracy)

    initial_accuracy = np.full(patterns.shape[1], _ASSUMED_ACCURACY)
    return _iterate_until_converged(
        LabelModel(0.5, initial_accuracy, initial_accuracy), em_step
    )


def _smoothed_accuracy(n_correct: np.ndarray, n_votes: np.ndarray) -> np.ndarray:
    return (n_correct + _ASSUMED_ACCURACY * _ASSUMED_VOTES) / (n_votes + _ASSUMED_VOTES)


def _iterate_until_converged(
    model: LabelModel, em_step: Callable[[LabelModel], LabelModel]
) -> LabelModel:
    for _ in range(_MOST_STEPS):
        previous, model = model, em_step(model)
        deltas = [
            model.sensitivity - previous.sensitivity,
            model.specificity - previous.specificity,
        ]
        if np.abs(deltas).max() < _CONVERGED:
            break
    return model
