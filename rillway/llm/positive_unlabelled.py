"""A sparse linear classifier trained by positive-unlabelled (PU) learning (Kiryo, Niu, du Plessis, Sugiyama, 2017).

Unlabelled examples are a mixture of positives, with class prior ``prior``, and negatives. The risk on negatives can
therefore be estimated as the risk on unlabelled examples minus ``prior`` times the risk on positives::

    risk = prior * E_P[loss(g)] + max(0, E_U[loss(-g)] - prior * E_P[loss(-g)])

Overfitting the positives drives this estimate below zero, which is impossible for a true risk. It is therefore clamped,
and a gradient ascent step is taken whenever it is negative. ``loss`` is the bounded sigmoid loss.
"""

import numpy as np

from rillway.llm.adam import Adam
from rillway.llm.ragged import offsets_to_row_ids


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def risk_gradient(
    logits: np.ndarray, positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient for each logit. ``positive`` and ``unlabelled`` are sample weights that each sum to 1."""
    probs = sigmoid(logits)
    negative_weights = unlabelled - prior * positive
    weights = (
        negative_weights - prior * positive
        if negative_weights @ probs >= 0
        else -negative_weights
    )
    return weights * probs * (1 - probs)


def fit_positive_unlabelled(
    features: np.ndarray,
    offsets: np.ndarray,
    positive: np.ndarray,
    unlabelled: np.ndarray,
    *,
    prior: float,
    start: np.ndarray,
    penalties: np.ndarray,
    steps: int,
) -> tuple[np.ndarray, float]:
    """Fit the classifier on examples given as lists of feature indices, and return its weights and bias.

    Weights are initialized to ``start`` and kept non-negative, so padding a passage with benign text can't lower its
    score. Each weight has its own L1 penalty, in units of false negatives, which prunes unreliable, low-value features.
    """
    row_ids = offsets_to_row_ids(offsets)
    num_examples = len(offsets) - 1
    sample_weights = positive / positive.sum(), unlabelled / unlabelled.sum()
    false_negative_cost = prior / positive.sum()
    weights, bias = start.astype(np.float64), -3.0
    weight_optimizer = Adam(0.1, damping=false_negative_cost / 20)
    bias_optimizer = Adam(0.02)
    for _ in range(steps):
        logit_grad = risk_gradient(
            bias + np.bincount(row_ids, weights[features], num_examples),
            *sample_weights,
            prior,
        )
        weight_grad = (
            np.bincount(features, logit_grad[row_ids], len(weights))
            + penalties * false_negative_cost
        )
        weights = np.maximum(weights - weight_optimizer.step(weight_grad), 0)
        bias -= bias_optimizer.step(logit_grad.sum())
    return weights, float(bias)
