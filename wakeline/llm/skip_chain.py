"""A skip-chain conditional random field with loopy belief propagation.

See Sutton and McCallum, "Collective Segmentation and Labeling of Distant Entities in Information Extraction" (2004).
The score of a label sequence is the sum of per-token emission scores, *chain* potentials between adjacent tokens,
and *skip* potentials between similar, distant tokens. Skip edges introduce cycles, so marginals are approximated
by message passing until convergence. Label 0 means that a token is outside every entity.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from wakeline.functions.workers import register_module_by_value

register_module_by_value(__name__)

CHAIN, SKIP = range(2)

MAX_SWEEPS = 1000
"""Maximum number of message-passing sweeps. If messages have not converged by then, the current beliefs are used."""
_CONVERGENCE_TOLERANCE = 0.02
"""A message update is propagated only if its change in log space exceeds this value."""

_GIVEN_AWAY = 2
"""Score margin over the outside label above which a single mention is decisive for its whole group."""

_LEARNING_RATES = 0.7, 0.5
"""Learning rates for the weights and the potentials, respectively."""
_L2_PENALTY = 0.4

Edges = tuple[np.ndarray, np.ndarray]
"""The earlier and later token index of each edge. A token appears at most once in each array."""


class MentionGroups(NamedTuple):
    """Groups of similar `tokens`, each in sequence order and delimited by consecutive `offsets`."""

    tokens: np.ndarray
    offsets: np.ndarray

    def skip_edges(self) -> Edges:
        """Return edges linking each mention to the next one in its group."""
        later = np.delete(np.arange(len(self.tokens)), self.offsets[:-1])
        return self.tokens[later - 1], self.tokens[later]

    def discounted(self, emissions: np.ndarray) -> np.ndarray:
        """Cap a group's total evidence against a label at a score of 1 when one mention is decisive for it.

        The other mentions merely lack a contextual cue, as is typical of later mentions. Without the cap, the more
        often a person is named, the more likely they would be to outweigh the decisive mention.
        """
        scores = emissions[self.tokens]
        group_sizes = np.diff(self.offsets)
        result = emissions.copy()
        is_decisive = (
            np.maximum.reduceat(scores - scores[:, :1], self.offsets[:-1]) > _GIVEN_AWAY
        )
        max_deficit = np.repeat(
            np.where(is_decisive, 1 / group_sizes[:, None], np.inf), group_sizes, axis=0
        )
        result[self.tokens] = np.maximum(scores, scores[:, :1] - max_deficit)
        return result


class TrainingBatch(NamedTuple):
    """A batch of labelled tokens. `features` holds feature IDs, indexed by template and token."""

    features: np.ndarray
    chain: Edges
    mentions: MentionGroups
    labels: np.ndarray


@dataclass(frozen=True)
class SkipChainCRF:
    """A CRF with `weights` indexed by (feature, label) and `potentials` by (edge type, earlier label, later label)."""

    weights: np.ndarray
    potentials: np.ndarray

    def emissions(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Return the score of each label for each token. Each array in `features` has one feature ID per token."""
        return sum(self.weights.take(feature_ids, axis=0) for feature_ids in features)

    def beliefs(
        self, emissions: np.ndarray, chain_edges: Edges, mentions: MentionGroups
    ) -> BeliefPropagation:
        """Run belief propagation. A missing chain edge is treated as a neighbour with the outside label."""
        from_outside = self.potentials[CHAIN, 0, :]
        to_outside = self.potentials[CHAIN, :, 0]
        # Discount mentions as if both neighbours were outside, then undo that wherever a chain edge exists.
        scores = mentions.discounted(emissions + from_outside + to_outside)
        scores[chain_edges[0]] -= to_outside
        scores[chain_edges[1]] -= from_outside
        return BeliefPropagation(
            scores, (chain_edges, mentions.skip_edges()), self.potentials
        )

    def are_outside(self, emissions: np.ndarray) -> np.ndarray:
        """Return a mask of tokens best labelled outside regardless of neighbouring labels, assuming no skip edges."""
        transitions = self.potentials[CHAIN]
        max_gain = (transitions - transitions[:, :1]).max(axis=0) + (
            transitions - transitions[:1]
        ).max(axis=1)
        scores_by_label = np.ascontiguousarray(emissions.T)
        return (scores_by_label[1:] + max_gain[1:, None]).max(axis=0) < scores_by_label[
            0
        ]


class BeliefPropagation:
    """Sum-product message passing on a graph. A token resends only after one of its incoming messages changes."""

    def __init__(
        self, emissions: np.ndarray, edges: Sequence[Edges], potentials: np.ndarray
    ) -> None:
        self.edges = edges
        self._odds = np.exp(
            np.maximum(emissions - emissions.max(axis=1, keepdims=True), -40)
        )
        # Edge type k has two directions: 2k is forward (towards later tokens) and 2k + 1 is backward.
        self._couplings = [
            np.exp(matrix)
            for potential in potentials
            for matrix in (potential, potential.T)
        ]
        self._heard = np.ones((len(self._couplings), *emissions.shape), emissions.dtype)
        self._neighbours = np.full(self._heard.shape[:2], -1)
        for edge_type, (earlier, later) in enumerate(edges):
            (
                self._neighbours[2 * edge_type, earlier],
                self._neighbours[2 * edge_type + 1, later],
            ) = (later, earlier)
        self._propagate()

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label for each token."""
        return _normalize_rows(self._odds * self._heard.prod(axis=0))

    def expected_pairs(self, edge_type: int) -> np.ndarray:
        """Return the expected count of each label pair over the edges of one type."""
        earlier, later = self.edges[edge_type]
        earlier_beliefs = self._without(2 * edge_type + 1, earlier)
        later_beliefs = self._without(2 * edge_type, later)
        normalizers = np.einsum(
            "ij,ij->i", earlier_beliefs @ self._couplings[2 * edge_type], later_beliefs
        )
        return self._couplings[2 * edge_type] * (
            (earlier_beliefs / normalizers[:, None]).T @ later_beliefs
        )

    def _propagate(self) -> None:
        needs_update = np.ones(self._neighbours.shape, bool)
        for _ in range(MAX_SWEEPS):
            for direction, neighbours in enumerate(self._neighbours):
                senders = np.flatnonzero(needs_update[direction])
                senders, needs_update[direction] = (
                    senders[neighbours[senders] >= 0],
                    False,
                )
                receivers = neighbours[senders]
                incoming = self._heard[direction]
                messages = _normalize_rows(
                    self._without(direction ^ 1, senders) @ self._couplings[direction]
                )
                changed_tokens = receivers[
                    _row_sums(
                        np.abs(np.log(messages / incoming.take(receivers, axis=0)))
                    )
                    > _CONVERGENCE_TOLERANCE
                ]
                incoming[receivers] = messages
                for out_direction in set(range(len(needs_update))) - {direction ^ 1}:
                    needs_update[out_direction, changed_tokens] = True
            if not needs_update.any():
                return

    def _without(self, excluded_direction: int, tokens: np.ndarray) -> np.ndarray:
        """Return the beliefs of `tokens`, excluding incoming messages in one direction (the cavity distribution)."""
        belief = self._odds.take(tokens, axis=0)
        for direction in set(range(len(self._heard))) - {excluded_direction}:
            belief *= self._heard[direction].take(tokens, axis=0)
        return _normalize_rows(belief)


def compute_gradients(
    model: SkipChainCRF, batch: TrainingBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood gradients for the weights and potentials: observed minus expected counts."""
    beliefs = model.beliefs(
        model.emissions(batch.features), batch.chain, batch.mentions
    )
    observed = np.eye(model.weights.shape[1], dtype=model.weights.dtype)[batch.labels]
    residuals = np.tile((observed - beliefs.marginals()).T, len(batch.features))
    weight_gradients = [
        np.bincount(batch.features.ravel(), residual, len(model.weights))
        for residual in residuals
    ]
    observed_pairs = [
        observed[earlier].T @ observed[later] for earlier, later in beliefs.edges
    ]
    return np.stack(weight_gradients, axis=1), np.stack(observed_pairs) - [
        beliefs.expected_pairs(edge_type) for edge_type in (CHAIN, SKIP)
    ]


def fit(
    batches: Sequence[TrainingBatch], n_features: int, n_labels: int, epochs: int = 8
) -> SkipChainCRF:
    """Fit a model by maximizing the approximate, L2-regularized log-likelihood with AdaGrad.

    Features that occur in few batches are dropped to avoid overfitting. Potentials between equal labels are fixed
    at 0, so they reward only agreement and frequent repetition alone cannot turn a word into an entity.
    The returned parameters are averaged over the last epoch.
    """
    batch_frequency = sum(
        np.bincount(batch.features.ravel(), minlength=n_features) > 0
        for batch in batches
    )
    selected_features = np.flatnonzero(batch_frequency > min(len(batches) // 5, 12))
    feature_index = np.full(n_features, len(selected_features))
    feature_index[selected_features] = np.arange(len(selected_features))
    model = SkipChainCRF(
        *(
            np.zeros(shape, "f4")
            for shape in [
                (len(selected_features) + 1, n_labels),
                (2, n_labels, n_labels),
            ]
        )
    )
    parameters = model.weights, model.potentials
    squared_sums = [np.ones_like(param) for param in parameters]
    means = [np.zeros_like(param) for param in parameters]
    for epoch in range(epochs):
        for batch in batches:
            gradients = compute_gradients(
                model, batch._replace(features=feature_index[batch.features])
            )
            for param, gradient, squared_sum, learning_rate in zip(
                parameters, gradients, squared_sums, _LEARNING_RATES
            ):
                gradient -= _L2_PENALTY / len(batches) * param
                squared_sum += gradient**2
                param += learning_rate * gradient / np.sqrt(squared_sum)
            model.weights[-1] = 0
            model.potentials[:, np.eye(n_labels, dtype=bool)] = 0
            for param, mean in zip(parameters, means) if epoch == epochs - 1 else ():
                mean += param / len(batches)
    return SkipChainCRF(means[0][feature_index], means[1])


def _row_sums(values: np.ndarray) -> np.ndarray:
    return values @ np.ones(values.shape[1], values.dtype)


def _normalize_rows(values: np.ndarray) -> np.ndarray:
    return values / _row_sums(values)[:, None]
