"""A linear-chain conditional random field over integer feature ids.

See Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001). The score of a tag sequence is the sum
of each token's feature weights for its tag and the transition weights between adjacent tags.
Every sequence starts from an implicit tag 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from wakeline.functions.workers import register_module_by_value

register_module_by_value(__name__)

_CHAINS_PER_BATCH = 256


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF parameters: `weights` indexed by (feature, tag) and `transitions` by (previous tag, next tag)."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Return emission scores by token and tag. Each array in `features` has one feature id per token."""
        return sum(self.weights.take(feature_ids, axis=0) for feature_ids in features)


def viterbi(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tag sequence.

    The sequence is split into blocks, which are scored in one vectorized pass for every possible preceding tag.
    A short pass over the blocks then picks the boundary tags, so the result matches sequential Viterbi decoding.
    """
    n_tokens, n_tags = emissions.shape
    if not n_tokens:
        return np.zeros(0, np.int64)
    block_size = math.isqrt(n_tokens)
    # Left-pad with steps that allow only tag 0.
    padding = np.tile(
        np.array([0] + [-np.inf] * (n_tags - 1), emissions.dtype),
        (-n_tokens % block_size, 1),
    )
    step_emissions = (
        np.concatenate([padding, emissions])
        .reshape(-1, block_size, n_tags)
        .transpose(1, 2, 0)
        .copy()
    )
    step_emissions -= step_emissions.max(axis=1, keepdims=True)
    blocks = np.arange(step_emissions.shape[2])
    transition_scores = transitions.astype(emissions.dtype)[:, :, None]

    scores = np.empty(
        (block_size, n_tags, n_tags, len(blocks)), emissions.dtype
    )  # Axes: step, entry tag, tag, block.
    scores[0] = transition_scores + step_emissions[0]
    for step in range(1, block_size):
        np.add(
            (scores[step - 1][:, :, None] + transition_scores).max(axis=1),
            step_emissions[step],
            out=scores[step],
        )

    boundary_tags = _decode_best_path(scores[-1].transpose(2, 0, 1))
    tags = np.empty((block_size, len(blocks)), np.int64)
    tags[-1] = boundary_tags[1:]
    for step in reversed(range(block_size - 1)):
        tags[step] = (
            scores[step, boundary_tags[:-1], :, blocks] + transitions.T[tags[step + 1]]
        ).argmax(axis=1)
    return tags.T.ravel()[len(padding) :]


def fit(
    features: np.ndarray,
    tags: np.ndarray,
    n_features: int,
    n_tags: int,
    *,
    epochs: int = 25,
    penalty: float = 0.1,
) -> LinearChainCRF:
    """Train a CRF with AdaGrad, maximizing the log-likelihood of `tags` with an L2 `penalty`.

    `tags` is indexed by (step, sequence) and `features` by (feature template, step, sequence).
    """
    active_features, feature_ids = np.unique(features, return_inverse=True)
    model = LinearChainCRF(
        np.zeros((len(active_features), n_tags)), np.zeros((n_tags, n_tags))
    )
    squared_grad_sums = [np.ones_like(model.weights), np.ones_like(model.transitions)]
    n_batches = math.ceil(tags.shape[1] / _CHAINS_PER_BATCH)
    batches = [
        (feature_ids[..., i::n_batches].copy(), tags[:, i::n_batches])
        for i in range(n_batches)
    ]
    for batch in batches * epochs:
        grads = compute_gradients(model, *batch)
        for params, grad, squared_grad_sum in zip(
            (model.weights, model.transitions), grads, squared_grad_sums
        ):
            grad -= penalty / n_batches * params
            squared_grad_sum += grad**2
            params += 0.4 * grad / np.sqrt(squared_grad_sum)
    weights = np.zeros((n_features, n_tags), np.float32)
    weights[active_features] = model.weights
    return LinearChainCRF(weights, model.transitions.astype(np.float32))


def compute_gradients(
    model: LinearChainCRF, features: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood gradients: observed counts minus expected counts from forward-backward."""
    emissions = model.emissions(features)
    one_hot = np.eye(len(model.transitions))
    exp_emissions = np.exp(emissions - emissions.max(axis=2, keepdims=True))
    exp_transitions = np.exp(model.transitions)
    forward = np.empty((len(tags) + 1, *exp_emissions.shape[1:]))
    forward[0], backward, scales = (
        one_hot[0],
        np.ones_like(exp_emissions),
        np.empty((*tags.shape, 1)),
    )
    for step in range(len(tags)):
        unnormalized = forward[step] @ exp_transitions * exp_emissions[step]
        scales[step] = unnormalized.sum(axis=1, keepdims=True)
        forward[step + 1] = unnormalized / scales[step]
    for step in range(len(tags) - 1, 0, -1):
        backward[step - 1] = (
            exp_emissions[step] * backward[step] / scales[step]
        ) @ exp_transitions.T

    observed = one_hot[np.concatenate([np.zeros_like(tags[:1]), tags])]
    residuals = (
        (observed[1:] - forward[1:] * backward).reshape(-1, len(one_hot)).T.copy()
    )
    tag_grads = [
        sum(np.bincount(ids.ravel(), residual, len(model.weights)) for ids in features)
        for residual in residuals
    ]
    observed_pairs = np.tensordot(observed[:-1], observed[1:], ((0, 1), (0, 1)))
    expected_pairs = exp_transitions * np.tensordot(
        forward[:-1], exp_emissions * backward / scales, ((0, 1), (0, 1))
    )
    return np.stack(tag_grads, axis=1), observed_pairs - expected_pairs


def _decode_best_path(block_scores: np.ndarray) -> np.ndarray:
    """Return the best tag at each block boundary, including both ends, starting from tag 0."""
    scores = block_scores[0][0].astype(np.float64)
    backpointers = []
    for matrix in block_scores[1:]:
        candidate_scores = scores[:, None] + matrix
        backpointers.append(candidate_scores.argmax(axis=0))
        scores = candidate_scores.max(axis=0)
    path = [scores.argmax()]
    for previous_tags in reversed(backpointers):
        path.append(previous_tags[path[-1]])
    return np.array([0, *reversed(path)])
