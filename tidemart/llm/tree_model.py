"""A tree-structured conditional random field, with exact inference by sum-product message passing.

Each node takes one of a few states. Node features define a potential for each state, and each edge has a potential
for every (parent state, child state) pair. Trees are batched and processed one level at a time.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tidemart.llm.learning import minimize_adam, softmax

TRAINING_STEPS = 120
WEIGHT_DECAY = 0.2


@dataclass(frozen=True)
class Forest:
    """Trees stored as per-node arrays: parent index (a root points to itself), depth, feature ids and edge kind."""

    parents: np.ndarray
    depths: np.ndarray
    features: np.ndarray | None = None
    edge_kinds: np.ndarray | None = None

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, starting at depth 1."""
        return np.split(
            np.argsort(self.depths, kind="stable"),
            np.cumsum(np.bincount(self.depths))[:-1],
        )[1:]

    def sum_below(self, values: np.ndarray) -> np.ndarray:
        """Sum the integer `values` over each node's subtree."""
        sums = values.astype(np.int64)
        for level in reversed(self.levels):
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def sum_above(self, values: np.ndarray) -> np.ndarray:
        """Sum the integer `values` along the path from the root to each node, inclusive."""
        sums = values.astype(np.int64)
        for level in self.levels:
            sums[level] += sums[self.parents[level]]
        return sums


@dataclass(frozen=True)
class TreeModel:
    """Log potentials: `node_weights[feature, state]` and `edge_weights[edge kind, parent state, child state]`."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginal state probabilities of each node and of each (parent, node) pair."""
        evidence = sum(self.node_weights[column] for column in forest.features.T)
        potentials = np.exp(self.edge_weights)
        conditionals = []
        # Upward pass: each node sends its parent the likelihood of its subtree for each parent state.
        for level in reversed(forest.levels):
            joint = (
                potentials[forest.edge_kinds[level]]
                * softmax(evidence[level])[:, None, :]
            )
            message = joint.sum(axis=2)
            np.add.at(evidence, forest.parents[level], np.log(message))
            conditionals.append(joint / message[:, :, None])

        # Downward pass: the parent's marginal, divided by the child's own message, accounts for the rest of the tree.
        node_marginals = softmax(evidence)
        pair_marginals = np.zeros((len(node_marginals), *potentials.shape[1:]))
        for level in forest.levels:
            pair_marginals[level] = (
                node_marginals[forest.parents[level]][:, :, None] * conditionals.pop()
            )
            node_marginals[level] = pair_marginals[level].sum(axis=1)
        return node_marginals, pair_marginals


def fit_tree_model(
    forest: Forest,
    labels: np.ndarray,
    feature_count: int,
    edge_kind_count: int,
    state_count: int,
) -> TreeModel:
    """Fit a model to the true node states in `labels` by maximum likelihood with L2 regularization."""
    node_targets = np.eye(state_count)[labels]
    pair_targets = (
        node_targets[forest.parents][:, :, None]
        * node_targets[:, None, :]
        * (forest.depths > 0)[:, None, None]
    )

    def build_model(weights: np.ndarray) -> TreeModel:
        return TreeModel(
            weights[:feature_count],
            weights[feature_count:].reshape(edge_kind_count, state_count, state_count),
        )

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        node_marginals, pair_marginals = build_model(weights).marginals(forest)
        node_grad = sum(
            _sum_by_group(column, node_marginals - node_targets, feature_count)
            for column in forest.features.T
        )
        edge_grad = _sum_by_group(
            forest.edge_kinds,
            (pair_marginals - pair_targets).reshape(len(pair_marginals), -1),
            edge_kind_count,
        )
        return (
            np.vstack([node_grad, edge_grad.reshape(-1, state_count)])
            + WEIGHT_DECAY * weights
        )

    initial_weights = np.zeros(
        (feature_count + edge_kind_count * state_count, state_count)
    )
    return build_model(
        minimize_adam(compute_gradient, initial_weights, TRAINING_STEPS, rate=0.4)
    )


def _sum_by_group(groups: np.ndarray, rows: np.ndarray, group_count: int) -> np.ndarray:
    return np.column_stack(
        [np.bincount(groups, column, group_count) for column in rows.T]
    )
