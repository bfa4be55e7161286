"""Non-negative positive-unlabelled learning of a linear classifier (Kiryo et al., 2017).

Unlabelled data is a mixture of positives (a fraction ``prior``) and negatives. The risk on the
negatives can therefore be estimated without negative labels: take the loss of classifying all
unlabelled data as negative and subtract ``prior`` times the loss of classifying the labelled
positives as negative. The true risk is never below zero, so a negative estimate means the model is
overfitting the positives, and that step performs gradient ascent on the estimate to correct it.
"""

from dataclasses import dataclass

import numpy as np

from crosstally.llm.support.arrays import row_sums

# Adam's decay rates (beta1, beta2) for the first and second moments of the gradient.
_MOMENTUM, _MEMORY = 0.9, 0.99

# Approximate derivative of the loss for a well-classified example.
_CAUTION = 0.04


@dataclass(frozen=True)
class Examples:
    """The feature indices of each example, stored as a ragged array."""

    features: np.ndarray
    bounds: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each example's log-odds. The last weight is the intercept."""
        return row_sums(weights[self.features], self.bounds) + weights[-1]

    def gradient(self, margin_grads: np.ndarray, n_weights: int) -> np.ndarray:
        """Return the gradient of the mean loss, given the loss derivative at each margin."""
        sums = np.bincount(
            self.features, np.repeat(margin_grads, np.diff(self.bounds)), n_weights - 1
        )
        return np.append(sums, margin_grads.sum()) / len(margin_grads)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(margins / 2))


def train(
    positive: Examples,
    unlabelled: Examples,
    prior: float,
    n_features: int,
    *,
    steps: int = 300,
    learning_rate: float = 0.2,
    l1_penalty: float = 5e-5,
) -> np.ndarray:
    """Fit weights that minimise the non-negative risk under the sigmoid loss.

    Feature weights are constrained to be non-negative. Each has an L1 coefficient of ``l1_penalty``
    plus the standard error of its gradient, so features that occur in the labelled positives by
    chance keep a weight of zero.
    """
    n_positive = len(positive.bounds) - 1
    n_unlabelled = len(unlabelled.bounds) - 1
    frequency = (
        np.bincount(unlabelled.features, minlength=n_features) + 1
    ) / n_unlabelled
    penalty = l1_penalty + _CAUTION * prior * np.sqrt(frequency / n_positive)
    weights = np.append(np.zeros(n_features), np.log(prior / (1 - prior)))
    moment1, moment2 = np.zeros((2, len(weights)))
    for step in range(1, steps + 1):
        gradient = _risk_gradient(weights, positive, unlabelled, prior)
        gradient[:-1] += penalty
        moment1 += (1 - _MOMENTUM) * (gradient - moment1)
        moment2 += (1 - _MEMORY) * (gradient**2 - moment2)
        scale = np.sqrt(moment2 / (1 - _MEMORY**step)) + 1e-12
        weights -= (
            learning_rate * (1 - step / steps) * moment1 / (1 - _MOMENTUM**step) / scale
        )
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def _risk_gradient(
    weights: np.ndarray, positive: Examples, unlabelled: Examples, prior: float
) -> np.ndarray:
    pos_probs = sigmoid(positive.margins(weights))
    unl_probs = sigmoid(unlabelled.margins(weights))
    positive_grad = prior * positive.gradient(pos_probs * (1 - pos_probs), len(weights))
    negative_grad = (
        unlabelled.gradient(unl_probs * (1 - unl_probs), len(weights)) - positive_grad
    )
    negative_risk = unl_probs.mean() - prior * pos_probs.mean()
    return -negative_grad if negative_risk < 0 else negative_grad - positive_grad
