"""A conditional random field on an arbitrary graph, using loopy belief propagation for inference and training."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 12
_CONVERGENCE_TOLERANCE = 0.01
IMPOSSIBLE_LOG_LIKELIHOOD = -30.0


class FeatureGraph(NamedTuple):
    """A graph with ``features`` of shape (n_features, n_nodes) and one (2, n_edges) ``edges`` array per edge type.

    High-cardinality features, such as the word itself, are ``hashed`` into buckets, where bucket 0 means absent.
    Their contribution to each node is scaled by its ``strength``.
    """

    features: np.ndarray
    edges: Sequence[np.ndarray]
    hashed: Sequence[np.ndarray] = ()
    strength: np.ndarray | float = 1.0


class TrainingExample(NamedTuple):
    """A graph and its ``evidence``: the log likelihood of each node's observations under each label."""

    graph: FeatureGraph
    evidence: np.ndarray


class Marginals(NamedTuple):
    """Label probabilities for each node, and expected label pair counts for each edge type."""

    nodes: np.ndarray
    pairs: np.ndarray


@dataclass(frozen=True)
class CrfModel:
    """Log potentials: ``unary`` by label and feature, ``pairwise`` by edge type and label pair (symmetric),
    and ``lexical`` by label and hash bucket.
    """

    unary: np.ndarray
    pairwise: np.ndarray
    lexical: np.ndarray | None = None

    def beliefs(
        self, graph: FeatureGraph, evidence: np.ndarray | None = None
    ) -> Marginals:
        """Compute marginals by synchronous message passing, until convergence or the iteration limit.

        The result is exact on trees whose diameter is within that limit, and approximate on graphs with cycles.
        """
        node_scores = self.unary.astype(np.float32) @ graph.features.astype(np.float32)
        node_scores += graph.strength * sum(
            self.lexical.take(buckets, axis=1) for buckets in graph.hashed
        )
        if evidence is not None:
            node_scores += evidence
        senders, receivers = np.hstack(
            [*graph.edges, *(endpoints[::-1] for endpoints in graph.edges)]
        )
        bounds = np.cumsum([0, *(endpoints.shape[1] for endpoints in graph.edges * 2)])
        edge_slices = [
            slice(start, end)
            for start, end in zip(bounds[:-1], bounds[1:], strict=True)
        ]
        potentials = np.exp(self.pairwise).astype(np.float32)
        messages = np.zeros((len(node_scores), len(senders)), np.float32)
        log_beliefs = node_scores
        for _ in range(_MAX_ITERATIONS):
            # Cavity distribution: the sender's belief without the reverse message, which is offset by half the array.
            cavity = _softmax(
                log_beliefs.take(senders, axis=1)
                - np.roll(messages, len(senders) // 2, axis=1)
            )
            updated = np.log(
                np.hstack(
                    [
                        potentials[k % len(potentials)] @ cavity[:, s]
                        for k, s in enumerate(edge_slices)
                    ]
                )
            )
            max_change, messages = np.abs(updated - messages).max(initial=0), updated
            log_beliefs = node_scores + np.array(
                [np.bincount(receivers, row, node_scores.shape[1]) for row in messages],
                np.float32,
            )
            if max_change < _CONVERGENCE_TOLERANCE:
                break
        pair_counts = [
            _expected_pair_counts(
                potential,
                cavity[:, edge_slices[k]],
                cavity[:, edge_slices[k + len(potentials)]],
            )
            for k, potential in enumerate(potentials)
        ]
        return Marginals(_softmax(log_beliefs), np.array(pair_counts))

    def fitted(
        self,
        examples: Sequence[TrainingExample],
        n_steps: int = 25,
        learning_rate: float = 1.5,
    ) -> CrfModel:
        """Maximize the evidence likelihood with AdaGrad, under a unit Gaussian prior centered on the current weights.

        Label 0 is the baseline. Weights are frozen for any label that no node is known to have, since there are
        no positive examples to balance its negative ones.
        """
        allowed = (
            np.hstack([evidence for _, evidence in examples])
            > IMPOSSIBLE_LOG_LIKELIHOOD
        )
        is_trainable = (allowed & (allowed.sum(axis=0) == 1)).any(axis=1)
        is_trainable[0] = True
        is_entity = np.arange(len(is_trainable)) > 0
        label_mask = (is_trainable & is_entity)[:, None]
        masks = (
            label_mask,
            np.outer(is_trainable, is_trainable) & (is_entity | is_entity[:, None]),
            label_mask,
        )
        priors = (self.unary, self.pairwise, self.lexical)
        weights = [prior.astype(np.float32) for prior in priors]
        sq_sums = [np.ones(prior.shape) for prior in priors]
        for _ in range(n_steps):
            gradients = map(
                sum, zip(*map(CrfModel(*weights)._gradients, examples), strict=True)
            )
            for weight, prior, gradient, sq_sum, mask in zip(
                weights, priors, gradients, sq_sums, masks, strict=True
            ):
                step = (gradient - (weight - prior)) * mask
                sq_sum += step**2
                weight += learning_rate * step / np.sqrt(sq_sum)
        return CrfModel(*weights)

    def _gradients(
        self, example: TrainingExample
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the log likelihood gradients: expected feature counts with the evidence minus those without it."""
        graph, evidence = example
        clamped = self.beliefs(graph, evidence)
        free = self.beliefs(graph)
        node_diff = clamped.nodes - free.nodes
        pair_diff = clamped.pairs - free.pairs
        buckets = np.concatenate(graph.hashed)
        n_buckets = self.lexical.shape[1]
        lexical = [
            np.bincount(buckets, np.tile(row, len(graph.hashed)), n_buckets)
            for row in node_diff * graph.strength
        ]
        return (
            node_diff @ graph.features.T,
            pair_diff + pair_diff.transpose(0, 2, 1),
            np.array(lexical),
        )


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=0))
    return weights / weights.sum(axis=0)


def _expected_pair_counts(
    potential: np.ndarray, src_cavity: np.ndarray, dst_cavity: np.ndarray
) -> np.ndarray:
    return potential * (
        (src_cavity / (src_cavity * (potential @ dst_cavity)).sum(axis=0))
        @ dst_cavity.T
    )
