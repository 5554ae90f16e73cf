"""Train a classifier from noisy votes without ground truth (Dawid and Skene, 1979; Ratner et al., 2016).

The vote matrix has one row per example and one column per labeler: 1 is positive, -1 negative and 0 abstain.
"""

from typing import NamedTuple

import numpy as np

# The prior is 8 correct votes out of 10 per labeler. Estimates are clipped so no labeler is random or perfect.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.8, 10
RELIABILITY_LIMITS = (0.55, 0.99)
NO_VOTE_PRIOR = 0.1
N_HASH_BUCKETS = 1 << 16
_EM_STEPS, _FIT_STEPS, _PENALTY = 200, 300, 1.0


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sigmoid(score: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(score / 2)) / 2


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy by expectation-maximisation over distinct vote patterns and their counts."""
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    total_votes = counts @ (votes != 0) + PRIOR_VOTES
    for _ in range(_EM_STEPS):
        posteriors = _sigmoid(votes @ _logit(reliabilities))
        expected_correct = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        reliabilities = np.clip(
            (expected_correct + PRIOR_VOTES * PRIOR_RELIABILITY) / total_votes,
            *RELIABILITY_LIMITS
        )
    return reliabilities


def _add_all_abstain_column(votes: np.ndarray) -> np.ndarray:
    """Add an indicator column that is 1 where all labelers abstained."""
    return np.column_stack([votes, ~votes.any(axis=1)]).astype(float)


class Classifier(NamedTuple):
    """Logistic regression on votes and hashed features, with the labeler reliabilities used to train it."""

    reliabilities: np.ndarray
    vote_weights: np.ndarray
    feature_weights: np.ndarray

    def chances(self, votes: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of votes and feature bucket indices."""
        return _sigmoid(
            _add_all_abstain_column(votes) @ self.vote_weights
            + self.feature_weights[features].sum(axis=1)
        )


def train_classifier(
    reliabilities: np.ndarray, votes: np.ndarray, features: np.ndarray
) -> Classifier:
    """Fit a classifier to the soft labels from the reliability-weighted votes.

    Each example with votes is duplicated with its votes masked, so the model learns to use the features when all
    labelers abstain. Weights are regularised towards the vote-only model's, and equal them if there are no examples.
    """
    prior_weights = _logit(np.append(reliabilities, NO_VOTE_PRIOR))
    targets = _sigmoid(_add_all_abstain_column(votes) @ prior_weights)
    has_votes = votes.any(axis=1)
    vote_matrix = _add_all_abstain_column(np.vstack([votes, 0 * votes[has_votes]]))
    features, targets = np.vstack([features, features[has_votes]]), np.append(
        targets, targets[has_votes]
    )

    def sum_by_bucket(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            features.ravel(), np.repeat(values, features.shape[1]), N_HASH_BUCKETS
        )

    # Upper bounds on the curvature give each weight a step size that cannot overshoot.
    curvature = (np.abs(vote_matrix).sum(axis=1) + features.shape[1]) / 4
    vote_steps = 1 / (curvature @ np.abs(vote_matrix) + _PENALTY)
    feature_steps = 1 / (sum_by_bucket(curvature) + _PENALTY)
    vote_weights = prior_weights.copy()
    feature_weights = np.zeros(N_HASH_BUCKETS)
    for _ in range(_FIT_STEPS):
        errors = (
            _sigmoid(vote_matrix @ vote_weights + feature_weights[features].sum(axis=1))
            - targets
        )
        vote_weights -= vote_steps * (
            errors @ vote_matrix + _PENALTY * (vote_weights - prior_weights)
        )
        feature_weights -= feature_steps * (
            sum_by_bucket(errors) + _PENALTY * feature_weights
        )
    return Classifier(reliabilities, vote_weights, feature_weights)
