"""Linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) over hashed features.

A tag sequence's score is the sum of each token's feature weights for its tag, plus the transition weights
between adjacent tags. Every token has exactly one feature per template.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import iadd

import numpy as np

from rillway.llm.adam import Adam


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF parameters. ``weights`` has shape (feature, tag); ``transitions[a, b]`` scores tag b following tag a."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Compute emission scores per token and tag, given one array of feature indices per template."""
        return reduce(
            iadd, (self.weights.take(feature_idx, axis=0) for feature_idx in features)
        )


def viterbi(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Decode the highest-scoring tags for one sequence of any length, using tag 0 as the start state.

    The sequence is split into about sqrt(length) chunks that are processed in lockstep. The first pass finds each
    chunk's best score for every pair of boundary tags; Viterbi over the chunks then selects those tags, and a
    second pass recovers the path between them. The result matches standard Viterbi decoding.
    """
    length, tag_count = emissions.shape
    chunk_size = math.isqrt(length) + 1
    num_chunks = length // chunk_size + 1
    # Left-pad the sequence with tokens constrained to tag 0.
    padding = np.tile(
        np.where(np.arange(tag_count), -np.inf, 0),
        (num_chunks * chunk_size - length, 1),
    )
    scores = (
        np.vstack([padding, emissions])
        .reshape(num_chunks, chunk_size, tag_count)
        .transpose(1, 2, 0)
        .copy()
    )

    chunk_scores = transitions[:, :, None] + scores[0]
    for step in scores[1:]:
        chunk_scores = (chunk_scores[:, :, None] + transitions[:, :, None]).max(
            axis=1
        ) + step
    boundary_tags = _best_path(chunk_scores.transpose(2, 0, 1))

    best_scores = np.empty_like(scores)
    best_scores[0] = transitions[boundary_tags[:-1]].T + scores[0]
    for step in range(1, chunk_size):
        best_scores[step] = (
            best_scores[step - 1][:, None] + transitions[:, :, None]
        ).max(axis=0) + scores[step]
    path = np.empty((chunk_size, num_chunks), np.int64)
    path[-1] = boundary_tags[1:]
    for step in range(chunk_size - 1, 0, -1):
        path[step - 1] = (best_scores[step - 1] + transitions[:, path[step]]).argmax(
            axis=0
        )
    return path.T.ravel()[len(padding) :]


def _best_path(score_matrices: np.ndarray) -> np.ndarray:
    """Return the Viterbi path, including the start tag 0, given one transition score matrix per step."""
    best_scores = [np.where(np.arange(score_matrices.shape[1]), -np.inf, 0)]
    for step_scores in score_matrices:
        best_scores.append((best_scores[-1][:, None] + step_scores).max(axis=0))
    path = [best_scores.pop().argmax()]
    for step_scores in score_matrices[::-1]:
        path.append((best_scores.pop() + step_scores[:, path[-1]]).argmax())
    return np.array(path[::-1])


def compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on equal-length sequences, with ``emissions`` of shape (position, sequence, tag).

    Return the marginal tag probabilities per token and the expected transition counts summed over all sequences.
    """
    exp_emissions = np.exp(emissions - emissions.max(axis=2, keepdims=True))
    exp_transitions = np.exp(transitions)
    forward = exp_emissions.copy()
    backward = np.ones_like(exp_emissions)
    for step in range(1, len(exp_emissions)):
        forward[step] *= (
            forward[step - 1] / forward[step - 1].sum(axis=1, keepdims=True)
        ) @ exp_transitions
        next_scores = exp_emissions[-step] * backward[-step]
        backward[-step - 1] = (
            next_scores / next_scores.sum(axis=1, keepdims=True)
        ) @ exp_transitions.T
    unary = forward * backward
    pairwise = (
        forward[:-1, :, :, None]
        * exp_transitions
        * (exp_emissions * backward)[1:, :, None, :]
    )
    return unary / unary.sum(axis=2, keepdims=True), (
        pairwise / pairwise.sum(axis=(2, 3), keepdims=True)
    ).sum(axis=(0, 1))


def fit_linear_chain(
    features: np.ndarray,
    tags: np.ndarray,
    *,
    feature_count: int,
    tag_count: int,
    epochs: int,
    seed: int
) -> LinearChainCRF:
    """Maximise the L2-regularised likelihood of ``tags`` (position, sequence) given ``features`` (template, ...)."""
    is_observed = np.zeros(feature_count, bool)
    is_observed[features] = True
    observed_idx = np.flatnonzero(is_observed)
    features = (np.cumsum(is_observed, dtype=np.int32) - 1)[features]
    model = LinearChainCRF(
        np.zeros((len(observed_idx), tag_count)), np.zeros((tag_count, tag_count))
    )
    weight_optimiser = Adam(0.1, damping=1.0)
    transition_optimiser = Adam(0.05, damping=1.0)
    rng = np.random.default_rng(seed)
    num_batches = math.ceil(tags.shape[1] / 256)
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(tags.shape[1]), num_batches):
            batch_features, targets = (
                features[:, :, batch],
                np.eye(tag_count)[tags[:, batch]],
            )
            marginals, expected_transitions = compute_marginals(
                model.emissions(batch_features), model.transitions
            )
            errors = np.tile(
                (marginals - targets).reshape(-1, tag_count).T, len(batch_features)
            )
            gradient = np.stack(
                [
                    np.bincount(batch_features.ravel(), tag_errors, len(observed_idx))
                    for tag_errors in errors
                ],
                axis=1,
            )
            model.weights[:] -= weight_optimiser.step(
                gradient + model.weights * (0.3 / num_batches)
            )
            model.transitions[:] -= transition_optimiser.step(
                expected_transitions
                - np.einsum("pca,pcb->ab", targets[:-1], targets[1:])
            )
    weights = np.zeros((feature_count, tag_count), np.float32)
    weights[observed_idx] = model.weights
    return LinearChainCRF(weights, model.transitions)
