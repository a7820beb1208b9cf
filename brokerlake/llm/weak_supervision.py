"""Train a classifier from the votes of noisy labeling functions, without ground-truth labels.

A labeling function votes 1 or -1, or abstains with 0. The model of Ratner et al., "Data Programming"
(2016), assumes that votes are conditionally independent given the true label, so fitting needs only
the counts of distinct vote patterns, regardless of corpus size.
"""

import numpy as np

POSITIVE_CLASS_PRIOR = 0.4

_PRIOR_WEIGHT = 0.1
_PRIOR_EXAMPLES = 20
_ACCURACY_RANGE = (0.5, 0.99)
_TOLERANCE = 1e-7


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, prior_accuracies: np.ndarray
) -> np.ndarray:
    """Estimate each labeling function's accuracy, excluding abstentions, by expectation-maximisation.

    ``counts`` is the frequency of each row of ``votes``. ``prior_accuracies`` dominates for functions
    that rarely vote, and breaks the tie between two that only ever contradict each other.
    """
    vote_counts = counts @ (votes != 0)
    prior_strength = _PRIOR_EXAMPLES + _PRIOR_WEIGHT * vote_counts
    accuracies = prior_accuracies
    while True:
        posteriors = posterior_probabilities(votes, accuracies)[:, None]
        expected_correct = counts @ (
            (votes == 1) * posteriors + (votes == -1) * (1 - posteriors)
        )
        updated = np.clip(
            (expected_correct + prior_strength * prior_accuracies)
            / (vote_counts + prior_strength),
            *_ACCURACY_RANGE
        )
        if np.abs(updated - accuracies).max() < _TOLERANCE:
            return updated
        accuracies = updated


def posterior_probabilities(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the posterior probability of the positive class for each row of votes."""
    return _sigmoid(_logit(POSITIVE_CLASS_PRIOR) + votes @ _logit(accuracies))


def fit_classifier(
    votes: np.ndarray,
    extra_features: np.ndarray,
    counts: np.ndarray,
    accuracies: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression on the soft labels and return weights for the intercept, votes and extra features.

    Half of the sample weight goes to copies with one vote masked. The extra features and the other votes
    learn to compensate for that labeling function, so the classifier also handles cases where it abstains.
    The weights are regularized towards those of the label model, which they equal if there is no data.
    """
    n_labelers = votes.shape[1]
    vote_masks = np.vstack([np.ones(n_labelers), 1 - np.eye(n_labelers)])
    features = np.vstack(
        [
            np.column_stack([np.ones(len(votes)), votes * mask, extra_features])
            for mask in vote_masks
        ]
    )
    targets = np.tile(posterior_probabilities(votes, accuracies), len(vote_masks))
    sample_weights = np.outer([1, *[1 / n_labelers] * n_labelers], counts / 2).ravel()
    prior_weights = np.concatenate(
        [
            [_logit(POSITIVE_CLASS_PRIOR)],
            _logit(accuracies),
            np.zeros(extra_features.shape[1]),
        ]
    )
    l2_penalty = _PRIOR_WEIGHT * (_PRIOR_EXAMPLES + _PRIOR_WEIGHT * counts.sum())

    # The logistic loss has curvature at most 1/4, so updates with this fixed Hessian bound always converge.
    preconditioner = np.linalg.inv(
        features.T @ (features * sample_weights[:, None]) / 4
        + l2_penalty * np.eye(len(prior_weights))
    )
    weights = prior_weights
    while True:
        delta = preconditioner @ (
            features.T @ (sample_weights * (targets - _sigmoid(features @ weights)))
            - l2_penalty * (weights - prior_weights)
        )
        weights = weights + delta
        if np.abs(delta).max() < _TOLERANCE:
            return weights


def _logit(probability):
    return np.log(probability / (1 - probability))


def _sigmoid(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-score))
