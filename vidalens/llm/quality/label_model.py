"""Estimate each labeller's accuracy from votes alone, without ground-truth labels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from vidalens.llm.quality.labellers import ABSTAIN, GOOD, POOR
from vidalens.llm.training import sigmoid

_VOTE_VALUES = np.array([POOR, ABSTAIN, GOOD])

# Pseudo-counts for each labeller's votes on poor and good texts. They assume better-than-chance
# accuracy, which makes the two latent classes identifiable, and limit overfitting on small corpora.
_PRIOR_VOTES = np.array([[3.0, 0.5, 1.5], [0.1, 0.4, 4.5]])

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """Generative model in which votes are conditionally independent given the true class.

    ``chances[labeller, true_class, vote]`` holds the vote probabilities, with poor at index 0.
    """

    good_share: float
    chances: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit by expectation-maximisation over the distinct vote patterns and their counts."""
        one_hot_votes = patterns[..., None] == _VOTE_VALUES
        p_good = 0.5 ** np.sum(patterns == POOR, axis=1)
        for _ in range(_MAX_ITERATIONS):
            class_counts = counts[:, None] * np.column_stack([1 - p_good, p_good])
            vote_counts = (
                np.einsum("pt,plv->ltv", class_counts, one_hot_votes) + _PRIOR_VOTES
            )
            good_share = (class_counts[:, 1].sum() + 1) / (counts.sum() + 2)
            model = cls(good_share, vote_counts / vote_counts.sum(2, keepdims=True))
            prev_p_good = p_good
            p_good = model.posterior(patterns)
            if np.allclose(prev_p_good, p_good, rtol=0, atol=_TOLERANCE):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each text is good, given its row of votes."""
        log_ratios = np.log(self.chances[:, 1] / self.chances[:, 0])
        log_odds = log_ratios[np.arange(len(log_ratios)), votes - POOR].sum(1)
        return sigmoid(log_odds + np.log(self.good_share / (1 - self.good_share)))

    @property
    def accuracies(self) -> np.ndarray:
        """Estimated accuracy of each labeller, excluding abstentions."""
        joint = self.chances[..., _VOTE_VALUES != ABSTAIN] * [
            [1 - self.good_share],
            [self.good_share],
        ]
        return np.trace(joint, axis1=1, axis2=2) / joint.sum((1, 2))
