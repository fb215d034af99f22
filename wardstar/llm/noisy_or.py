"""Multiple-instance logistic regression: a bag is positive if any of its instances is.

An instance is positive with probability `sigmoid(bias + sum of its feature weights)`. A bag may
also be positive independently of its instances, with probability `sigmoid(leak)`. The leak term
absorbs label noise, which would otherwise inflate the bias and the score of every large bag.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

STEPS = 600
LEARNING_RATE = 0.2
INITIAL_LOGIT = -8.0
# The bias prior acts as one negative bag with this many instances, regardless of actual bag sizes.
PRIOR_INSTANCES = 100_000


def softplus(logits: np.ndarray | float) -> np.ndarray:
    """Compute `-log(1 - sigmoid(logits))`, which is additive under noisy-OR."""
    return np.logaddexp(0.0, logits)


def noisy_or_probability(softplus_sum: np.ndarray | float) -> np.ndarray:
    """Return the probability that at least one cause is active, given their `softplus` sum."""
    return -np.expm1(-softplus_sum)


def _sigmoid(logit: float) -> float:
    return noisy_or_probability(softplus(logit))


@dataclass(frozen=True)
class Bags:
    """Labeled bags in sparse format. Instances with no features are stored only as a count."""

    label: np.ndarray
    weight: np.ndarray
    blank_instances: np.ndarray
    bag_of_instance: np.ndarray
    instance_of_entry: np.ndarray
    feature_of_entry: np.ndarray


def loss_gradient(bags: Bags, parameters: np.ndarray) -> np.ndarray:
    """Compute the gradient of the bag-level log loss. `parameters` is `[*weights, bias, leak]`."""
    weights, (bias, leak) = parameters[:-2], parameters[-2:]
    logits = bias + np.bincount(bags.instance_of_entry, weights[bags.feature_of_entry])
    contributions = softplus(logits)
    background = softplus(leak) + bags.blank_instances * softplus(bias)
    totals = background + np.bincount(
        bags.bag_of_instance, contributions, len(bags.label)
    )
    bag_grad = bags.weight * (1 - bags.label / noisy_or_probability(totals))
    instance_grad = bag_grad[bags.bag_of_instance] * noisy_or_probability(contributions)
    entry_grad = instance_grad[bags.instance_of_entry]
    weight_grad = np.bincount(bags.feature_of_entry, entry_grad, len(weights))
    bias_grad = instance_grad.sum() + (
        bag_grad * bags.blank_instances
    ).sum() * _sigmoid(bias)
    return np.append(weight_grad, [bias_grad, bag_grad.sum() * _sigmoid(leak)])


def fit(bags: Bags, penalties: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Fit the weights, bias and leak using projected Adam with a per-feature L1 penalty.

    Weights are constrained to be non-negative, so benign content cannot offset positive evidence.
    """
    parameters = np.append(np.ones(len(penalties)), [INITIAL_LOGIT, INITIAL_LOGIT])
    moment1 = np.zeros_like(parameters)
    moment2 = np.zeros_like(parameters)
    for step in range(1, STEPS + 1):
        gradient = loss_gradient(bags, parameters)
        gradient[:-2] += penalties
        gradient[-2] += PRIOR_INSTANCES * _sigmoid(parameters[-2])
        moment1 += 0.1 * (gradient - moment1)
        moment2 += 0.05 * (gradient**2 - moment2)
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.95**step)) + 1e-3)
        )
        parameters -= LEARNING_RATE * (1 - step / STEPS) * direction
        np.maximum(parameters[:-2], 0, out=parameters[:-2])
    return parameters[:-2], float(parameters[-2]), float(parameters[-1])
