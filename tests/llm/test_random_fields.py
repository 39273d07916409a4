"""Tests that message passing yields the same marginals as enumerating all labellings."""

from itertools import product

import numpy as np
import pytest

from starmart.llm.random_fields import NO_PARENT, RandomField, Trees


@pytest.mark.parametrize(
    ("parent", "depth"),
    [
        ([NO_PARENT, 0, 1, 2, 3], [0, 1, 2, 3, 4]),
        ([NO_PARENT, 0, 0, 2, 2, NO_PARENT], [0, 1, 1, 2, 2, 0]),
    ],
    ids=["a chain", "two trees"],
)
def test_marginals_match_brute_force(parent, depth):
    rng = np.random.default_rng(0)
    nodes = np.arange(len(parent))
    trees = Trees(
        rng.normal(size=(len(nodes), 4)), np.array(parent), np.array(depth), nodes % 2
    )
    model = RandomField(rng.normal(size=(4, 3)), rng.normal(size=(2, 3, 3)))
    weights = np.zeros((len(nodes), 3))
    for labels in map(np.array, product(range(3), repeat=len(nodes))):
        node_scores = (trees.features @ model.node_weights)[nodes, labels]
        edge_scores = model.edge_weights[
            trees.edge_kind, np.append(labels, 0)[parent], labels
        ]
        weights[nodes, labels] += np.exp(node_scores.sum() + edge_scores.sum())
    assert model.marginals(trees) == pytest.approx(
        weights / weights.sum(axis=1, keepdims=True)
    )


def test_learned_edge_weights_propagate_evidence_to_featureless_nodes():
    labels = np.repeat(np.arange(40) % 2, 5)
    depth = np.tile(np.arange(5), 40)
    features = np.where(depth == 2, 2.0 * labels - 1, 0)[:, None]
    trees = Trees(
        features,
        np.where(depth > 0, np.arange(200) - 1, NO_PARENT),
        depth,
        np.minimum(depth, 1),
    )
    model = RandomField.fit(trees, labels, states=2, edge_kinds=2, penalty=0.1)
    assert model.marginals(trees)[:, 1] == pytest.approx(labels, abs=0.05)
