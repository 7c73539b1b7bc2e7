"""Aggregate weak labels from labellers of unknown accuracy using expectation-maximisation (Dawid and Skene, 1979).

Each labeller has a single accuracy that applies to all its votes. Abstentions are treated as uninformative: documents
can be bad in many ways, and a detector not firing for one defect is no evidence that the others are absent.
"""

from typing import NamedTuple

import numpy as np

BAD, ABSTAIN, GOOD = -1, 0, 1
# The prior on each labeller's accuracy, and its strength as a pseudo-count of votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 5


class LabelModel(NamedTuple):
    good_share: float
    accuracies: np.ndarray

    def log_odds(self) -> tuple[float, list[float]]:
        """Return the prior log odds of a good document and the log-odds weight of each labeller's vote."""
        probabilities = np.append(self.good_share, self.accuracies)
        prior, *weights = np.log(probabilities / (1 - probabilities)).tolist()
        return prior, weights

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the document is good for each row of votes."""
        prior, weights = self.log_odds()
        return sigmoid(prior + votes @ weights)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_label_model(
    patterns: np.ndarray,
    counts: np.ndarray,
    good_share: float = 0.5,
    tolerance: float = 1e-8,
) -> LabelModel:
    """Fit labeller accuracies from the distinct vote ``patterns`` and their ``counts``.

    The class prior ``good_share`` is fixed. If it were fitted on a mostly good corpus, a labeller that only ever
    votes ``BAD`` would be estimated to be mostly wrong.
    """
    model = LabelModel(good_share, np.full(patterns.shape[1], _PRIOR_ACCURACY))
    vote_counts = counts @ (patterns != ABSTAIN)
    posterior = model.posterior(patterns)
    while True:
        expected_correct = (counts * posterior) @ (patterns == GOOD) + (
            counts * (1 - posterior)
        ) @ (patterns == BAD)
        accuracies = (expected_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            vote_counts + _PRIOR_VOTES
        )
        model = LabelModel(good_share, accuracies)
        previous_posterior = posterior
        posterior = model.posterior(patterns)
        if np.abs(posterior - previous_posterior).max(initial=0) < tolerance:
            return model
