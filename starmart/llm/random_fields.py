"""Conditional random fields on trees, with exact inference by sum-product message passing.

A linear chain is the special case in which each node's parent is the previous node. The upward and
downward passes then correspond to the backward and forward passes of the forward-backward algorithm.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from starmart.llm.fitting import minimise

NO_PARENT = -1


@dataclass(frozen=True)
class Trees:
    """A batch of trees as flat node arrays. ``edge_kind`` selects the potentials between a node and its parent."""

    features: np.ndarray
    parent: np.ndarray
    depth: np.ndarray
    edge_kind: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth. All messages of a level are sent in one step."""
        return group_by_depth(self.depth)


def group_by_depth(depth: np.ndarray) -> list[np.ndarray]:
    """Group node indices by depth, starting at depth 0."""
    return np.split(
        np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]
    )


@dataclass(frozen=True)
class RandomField:
    """A CRF with log potentials ``node_weights[feature, state]`` and ``edge_weights[kind, parent_state, state]``.

    A root is treated as the child of a virtual parent in state 0.
    """

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def marginals(self, trees: Trees) -> np.ndarray:
        """Return the marginal probability of each state at each node, given its whole tree."""
        return self._sum_product(trees)[0].sum(axis=1)

    @classmethod
    def fit(
        cls,
        trees: Trees,
        labels: np.ndarray,
        states: int,
        edge_kinds: int,
        penalty: float,
        steps: int = 80,
    ) -> "RandomField":
        """Maximise the likelihood of the nodes' ``labels``, with L2 regularisation of strength ``penalty``."""
        num_node_weights = trees.features.shape[1] * states
        kind_one_hot = np.eye(edge_kinds)[trees.edge_kind]

        def build_crf(weights: np.ndarray) -> RandomField:
            return cls(
                weights[:num_node_weights].reshape(-1, states),
                weights[num_node_weights:].reshape(-1, states, states),
            )

        def count_features(edge_marginals: np.ndarray) -> np.ndarray:
            by_feature = trees.features.T @ edge_marginals.sum(axis=1)
            by_kind = kind_one_hot.T @ edge_marginals.reshape(-1, states**2)
            return np.concatenate([by_feature.ravel(), by_kind.ravel()])

        labelled_edges = np.zeros((len(labels), states, states))
        labelled_edges[
            np.arange(len(labels)), np.append(labels, 0)[trees.parent], labels
        ] = 1
        observed_counts = count_features(labelled_edges)

        # Diagonal preconditioning puts rare and frequent features on a similar scale, for much faster convergence.
        squared_sums = [
            np.repeat((trees.features**2).sum(axis=0), states),
            np.repeat(kind_one_hot.sum(axis=0), states**2),
        ]
        scale = (np.concatenate(squared_sums) + 100) ** -0.25

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights = params * scale
            edge_marginals, log_partition = build_crf(weights)._sum_product(trees)
            loss = (
                log_partition
                - weights @ observed_counts
                + penalty * weights @ weights / 2
            )
            return (
                loss,
                (count_features(edge_marginals) - observed_counts + penalty * weights)
                * scale,
            )

        return build_crf(
            minimise(objective, np.zeros(len(observed_counts)), steps) * scale
        )

    def _sum_product(self, trees: Trees) -> tuple[np.ndarray, float]:
        """Return the joint marginals ``[node, parent_state, state]`` and the log partition function of all trees."""
        states = self.node_weights.shape[1]
        # The extra last row represents the virtual parent of all roots.
        upward_scores = np.vstack(
            [trees.features @ self.node_weights, np.zeros(states)]
        )
        edge_probs = np.empty((len(trees.parent), states, states))
        for level in reversed(trees.levels):
            scores = (
                self.edge_weights[trees.edge_kind[level]]
                + upward_scores[level, None, :]
            )
            message = np.logaddexp.reduce(scores, axis=2)
            edge_probs[level] = np.exp(scores - message[:, :, None])
            np.add.at(upward_scores, trees.parent[level], message)

        # Each edge now holds P(child | parent); the downward pass multiplies by the parent's belief to get the joint.
        beliefs = np.zeros_like(upward_scores)
        beliefs[NO_PARENT, 0] = 1
        for level in trees.levels:
            edge_probs[level] *= beliefs[trees.parent[level], :, None]
            beliefs[level] = edge_probs[level].sum(axis=1)
        return edge_probs, upward_scores[NO_PARENT, 0]
