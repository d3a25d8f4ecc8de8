"""Estimate the reliability of each labeller from votes alone.

Implements the model of Dawid and Skene, "Maximum likelihood estimation of observer error-rates
using the EM algorithm" (1979). It only needs the count of each vote pattern, and there are at most
3 ** n patterns for n labellers, regardless of the number of texts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from playtally.llm.quality.labellers import ABSTAIN, FAULTY, FINE

# Vote pseudo-counts (fine, abstain, faulty) for clean and faulty texts. They prevent label
# switching and stabilise the estimates when the corpus is small.
_PRIOR_VOTES = np.array([[40.0, 0.0, 0.4], [2.0, 0.0, 2.0]])
_PRIOR_CLASS_COUNTS = np.array([9.0, 1.0])
_MAX_ITERATIONS = 200


class LabelModel(NamedTuple):
    """Clean and faulty priors (`shares`) and vote likelihoods by class and labeller (`chances`)."""

    shares: np.ndarray
    chances: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the text is faulty for each row of votes.

        Abstentions are ignored. Otherwise, in a corpus without defects, the short texts on which
        all labellers abstain would be learned as the faulty class.
        """
        likelihoods = self.chances[:, np.arange(votes.shape[1]), votes]
        p_clean, p_faulty = self.shares[:, None] * likelihoods.prod(
            axis=2, where=votes != ABSTAIN
        )
        return p_faulty / (p_clean + p_faulty)

    def accuracies(self) -> np.ndarray:
        """Return the estimated accuracy of each labeller, excluding abstentions."""
        p_clean, p_faulty = self.shares[:, None, None] * self.chances
        p_correct = p_clean[:, FINE] + p_faulty[:, FAULTY]
        p_incorrect = p_clean[:, FAULTY] + p_faulty[:, FINE]
        return p_correct / (p_correct + p_incorrect)


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit a label model by expectation-maximisation on distinct vote patterns and their counts."""
    one_hot = np.eye(3)[patterns]
    p_faulty = (np.sum(patterns == FAULTY, axis=1) >= 2).astype(float)
    for _ in range(_MAX_ITERATIONS):
        expected_counts = counts * np.stack([1 - p_faulty, p_faulty])
        vote_counts = (
            np.einsum("cp,plv->clv", expected_counts, one_hot) + _PRIOR_VOTES[:, None]
        )
        class_counts = expected_counts.sum(axis=1) + _PRIOR_CLASS_COUNTS
        model = LabelModel(
            class_counts / class_counts.sum(),
            vote_counts / vote_counts.sum(axis=2, keepdims=True),
        )
        prev_p_faulty = p_faulty
        p_faulty = model.posterior(patterns)
        if np.allclose(prev_p_faulty, p_faulty, atol=1e-6):
            break
    return model
