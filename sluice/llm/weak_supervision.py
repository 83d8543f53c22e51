"""Weak supervision from labeling function votes, without ground truth (Ratner et al., 2016)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

# A prior of 18 correct votes out of 20 per labeling function stabilises fits on small corpora.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.9, 20
# Clip estimates so that no labeling function is treated as perfect or worse than chance, and no
# group is classified as positive on its prior alone.
_ACCURACY_RANGE = (0.55, 0.99)
_SHARE_RANGE = (0.15, 0.35)
_TOLERANCE, _MAX_EM_STEPS = 1e-7, 500
_GRADIENT_STEPS = 60
_STEP_SIZE = 0.3
_WEIGHT_DECAY = 1.0


@dataclass(frozen=True)
class LabelModel:
    """Labeling function accuracies, excluding abstentions, and per-group positive class priors."""

    accuracies: np.ndarray
    shares: np.ndarray

    def log_odds(self, groups: np.ndarray | int, votes: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class, given votes of 1, -1 or 0 (abstain)."""
        return _logit(self.shares)[groups] + votes @ _logit(self.accuracies)


def fit_label_model(
    groups: np.ndarray, votes: np.ndarray, counts: np.ndarray, n_groups: int
) -> LabelModel:
    """Fit a label model by expectation-maximisation on the ``counts`` of (group, votes) patterns.

    Accuracies are estimated under a uniform class prior, so they depend only on agreement and
    conflict between labeling functions. Under a low prior, a function that often casts the only
    vote on positive examples would lose accuracy every iteration, even with no conflicting votes.
    """
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    model = LabelModel(accuracies, np.full(n_groups, _SHARE_RANGE[1]))
    n_votes = counts @ (votes != 0)
    n_examples = np.bincount(groups, counts, n_groups)
    for _ in range(_MAX_EM_STEPS):
        n_positive = counts * sigmoid(model.log_odds(groups, votes))
        n_positive_uniform = counts * sigmoid(votes @ _logit(model.accuracies))
        n_correct = n_positive_uniform @ (votes > 0) + (counts - n_positive_uniform) @ (
            votes < 0
        )
        accuracies = (n_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            n_votes + _PRIOR_VOTES
        )
        class_priors = (np.bincount(groups, n_positive, n_groups) + 1) / (
            n_examples + 2
        )
        previous = np.concatenate((model.accuracies, model.shares))
        model = LabelModel(
            accuracies.clip(*_ACCURACY_RANGE), class_priors.clip(*_SHARE_RANGE)
        )
        if (
            np.abs(np.concatenate((model.accuracies, model.shares)) - previous).max()
            < _TOLERANCE
        ):
            break
    return model


def fit_trait_weights(
    features: Sequence[Sequence[str]], targets: np.ndarray, partial_log_odds: np.ndarray
) -> Mapping[str, float]:
    """Fit a logistic regression of soft ``targets`` on each example's features, using AdaGrad.

    ``partial_log_odds`` has one row per view of the examples: their log odds with some labeling
    functions masked. The feature weights learn to compensate for the masked votes, so the model
    generalises to examples on which the labeling functions abstain.
    """
    if not len(features):
        return {}
    names, columns = np.unique(
        [name for example in features for name in example], return_inverse=True
    )
    rows = np.repeat(np.arange(len(features)), [len(example) for example in features])
    weights = np.zeros(len(names))
    squared_grad_sum = np.full(len(names), 1e-8)
    for _ in range(_GRADIENT_STEPS):
        predicted = sigmoid(
            partial_log_odds + np.bincount(rows, weights[columns], len(features))
        )
        errors = (predicted - targets).mean(axis=0)
        gradient = np.bincount(columns, errors[rows]) + _WEIGHT_DECAY * weights
        squared_grad_sum += gradient**2
        weights -= _STEP_SIZE * gradient / np.sqrt(squared_grad_sum)
    return dict(zip(names.tolist(), weights.tolist()))


def sigmoid(log_odds):
    """Convert log odds to a probability."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))
