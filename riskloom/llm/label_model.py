"""Estimate the accuracy of overlapping labellers from their agreement, without ground truth (Dawid and Skene, 1979)."""

from dataclasses import dataclass

import numpy as np

GOOD, ABSTAIN, BAD = 1, 0, -1

# Prior pseudo-counts of correct and incorrect votes, so a labeller that rarely votes is rated modestly above chance.
_RIGHT_BEFOREHAND, _WRONG_BEFOREHAND = 2.0, 1.0


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good items and each labeller's accuracy on good and bad items, excluding abstentions."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(
        cls,
        vote_patterns: np.ndarray,
        counts: np.ndarray,
        tolerance: float = 1e-8,
        max_iter: int = 500,
    ) -> "LabelModel":
        """Fit the model by expectation-maximization over distinct vote patterns, weighted by ``counts``.

        Labellers detect different defects, so a single ``BAD`` vote sharply lowers the initial posterior.
        """
        posterior = 0.98 * 0.3 ** (vote_patterns == BAD).sum(axis=1)
        for _ in range(max_iter):
            good_counts = counts * posterior
            bad_counts = counts * (1 - posterior)
            accuracies = _estimate_accuracy(
                vote_patterns, good_counts, GOOD
            ), _estimate_accuracy(vote_patterns, bad_counts, BAD)
            model = cls((good_counts.sum() + 1) / (counts.sum() + 2), *accuracies)
            prev_posterior = posterior
            posterior = model.posterior(vote_patterns)
            if np.allclose(prev_posterior, posterior, rtol=0, atol=tolerance):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each item is good, given its row of votes. Abstentions are ignored."""
        good_vote_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_vote_weights = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_vote_weights
            + (votes == BAD) @ bad_vote_weights
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _estimate_accuracy(
    vote_patterns: np.ndarray, class_counts: np.ndarray, true_label: int
) -> np.ndarray:
    total_votes = (
        class_counts @ (vote_patterns != ABSTAIN)
        + _RIGHT_BEFOREHAND
        + _WRONG_BEFOREHAND
    )
    return (
        class_counts @ (vote_patterns == true_label) + _RIGHT_BEFOREHAND
    ) / total_votes
