"""Weak supervision: train a classifier from labeling function votes, without labelled data.

All models are fitted on aggregated counts of vote patterns or hashed features, so the input size
does not grow with the corpus.
"""

import numpy as np

_PRIOR_RELIABILITY = 0.85
_PRIOR_VOTES = 20
_RELIABILITY_RANGE = (0.6, 0.99)
_PRIOR_CANDIDATES = 5
_BASE_RATE_RANGE = (0.01, 0.5)
_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-8


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _logit(probs: np.ndarray) -> np.ndarray:
    return np.log(probs / (1 - probs))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy when it votes, and P(positive) for each vote pattern.

    `votes` has one row per pattern, with values 1, -1 and 0 (abstain). Expectation-maximisation
    alternates between the two estimates (Dawid and Skene, 1979). Labelers are assumed to be better
    than random, which rules out the label-flipped solution, and a weak prior regularizes labelers
    with low coverage.
    """
    reliability = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_MAX_ITERATIONS):
        p_positive = _sigmoid(votes @ np.log(reliability / (1 - reliability)))
        correct = (counts * p_positive) @ (votes > 0) + (counts * (1 - p_positive)) @ (
            votes < 0
        )
        accuracy = (correct + _PRIOR_VOTES * _PRIOR_RELIABILITY) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        previous = reliability
        reliability = np.clip(accuracy, *_RELIABILITY_RANGE)
        if np.abs(reliability - previous).max() < _CONVERGENCE_TOLERANCE:
            break
    return reliability, p_positive


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression on soft labels, with a unit Gaussian prior centred on `prior`.

    Uses Newton's method with a bounded step. A feature that never occurs keeps its prior weight.
    """
    weights = prior.astype(float)
    for _ in range(_MAX_ITERATIONS):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + weights - prior
        hessian = (features.T * counts * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(hessian + np.eye(len(weights)), gradient)
        weights -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            break
    return weights


def fit_abstention_model(
    matched: np.ndarray, abstained: np.ndarray, num_cued_matched: float, num_cued: float
) -> tuple[float, np.ndarray]:
    """Fit a bias and per-feature weights for candidates on which all labelers abstain.

    Word lists match only some of the positives. Their recall is estimated on the candidates with a
    cue, as `num_cued_matched` out of `num_cued`. Each `matched` candidate with a feature then
    implies a known number of positives among the `abstained` candidates with that feature
    (positive-unlabeled learning; Elkan and Noto, 2008). Features are combined as in naive Bayes.
    A candidate with no features has a probability of at most 0.5.
    """
    misses_per_hit = (num_cued - num_cued_matched) / (
        num_cued_matched + _PRIOR_CANDIDATES
    )
    missed = matched * misses_per_hit
    base_rate = np.clip(
        missed.sum() / (abstained.sum() + _PRIOR_CANDIDATES), *_BASE_RATE_RANGE
    )
    rates = (np.minimum(missed, abstained) + _PRIOR_CANDIDATES * base_rate) / (
        abstained + _PRIOR_CANDIDATES
    )
    return float(_logit(base_rate)), _logit(rates) - _logit(base_rate)
