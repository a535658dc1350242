"""Weak supervision: fit a label model to votes by expectation-maximization, then a classifier.

Both train on a histogram with one row per pattern of votes and features, whose size is independent
of the number of examples. See Dawid and Skene, "Maximum likelihood estimation of observer
error-rates using the EM algorithm" (1979), and Ratner et al., "Data programming" (2016).
"""

import logging

import numpy as np

log = logging.getLogger(__name__)

# Prior on each labeler's accuracy, and its strength as a pseudo-count of votes.
PRIOR_ACCURACY, PRIOR_VOTES = 0.8, 20

# Assume labelers are better than chance but never perfect.
ACCURACY_RANGE = (0.7, 0.98)

# An example with no votes is more likely negative, but one reliable vote can flip the label.
BASE_RATE_RANGE = (0.25, 0.35)

_MAX_PASSES, _TOLERANCE = 10_000, 1e-6


def _logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def sigmoid(logit: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logit / 2)


def fit_label_model(
    votes: np.ndarray, groups: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each pattern's posterior probability of being positive.

    ``votes`` has one row per pattern and one column per labeler. Each group in ``groups`` has its
    own base rate, and ``counts`` holds the frequency of each pattern.
    """
    accuracy = np.full(votes.shape[1], PRIOR_ACCURACY)
    posterior = sigmoid(votes @ _logit(accuracy))
    for _ in range(_MAX_PASSES):
        correct = (counts * posterior) @ (votes > 0) + (counts * (1 - posterior)) @ (
            votes < 0
        )
        accuracy = (correct + PRIOR_ACCURACY * PRIOR_VOTES) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        accuracy = accuracy.clip(*ACCURACY_RANGE)
        base_rate = np.bincount(groups, counts * posterior) / (
            np.bincount(groups, counts) + 1
        )
        prior = _logit(base_rate.clip(*BASE_RATE_RANGE))[groups]
        prev_posterior = posterior
        posterior = sigmoid(prior + votes @ _logit(accuracy))
        if np.allclose(prev_posterior, posterior, rtol=0, atol=_TOLERANCE):
            break
    else:
        log.warning(
            "the labelers' accuracies had not settled after %d passes", _MAX_PASSES
        )
    return accuracy, posterior


def fit_classifier(
    features: np.ndarray, soft_labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a ridge logistic regression to soft labels by Newton's method and return its weights."""
    weights = np.zeros(features.shape[1])
    ridge = 0.01 * np.eye(len(weights))
    for _ in range(_MAX_PASSES):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - soft_labels)) + ridge @ weights
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + ridge
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < _TOLERANCE:
            break
    else:
        log.warning("the span classifier had not settled after %d passes", _MAX_PASSES)
    return weights
