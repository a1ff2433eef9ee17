"""Tree-structured conditional random field with exact marginals via sum-product message passing.

Node potentials depend on node features, and edge potentials on the parent and child states.
Inference is vectorized across trees: all nodes at one depth send messages in a single NumPy step.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from chartcue.llm.blocks import run_offsets


@dataclass(frozen=True)
class Forest:
    """Trees stored as flat arrays. Node `feature_nodes[i]` has the feature `features[i]`."""

    parents: np.ndarray
    depths: np.ndarray
    edge_kinds: np.ndarray
    feature_nodes: np.ndarray
    features: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, starting with the roots."""
        order = np.argsort(self.depths, kind="stable")
        return np.split(order, run_offsets(self.depths[order])[1:-1])


@dataclass(frozen=True)
class Posterior:
    """State marginals for each node, and joint parent-child marginals indexed by child node."""

    nodes: np.ndarray
    edges: np.ndarray


def _sum_by(group_ids: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum `values` by group along the last axis."""
    sums = [
        np.bincount(group_ids, row, n_groups)
        for row in values.reshape(-1, len(group_ids))
    ]
    return np.reshape(sums, (*values.shape[:-1], n_groups))


@dataclass(frozen=True)
class TreeCrf:
    """Log-potentials indexed by (state, feature) and (parent state, child state, edge type)."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def posterior(self, forest: Forest) -> Posterior:
        """Compute node and edge marginals with an upward and a downward message pass."""
        n_nodes, (roots, *levels) = len(forest.parents), forest.levels
        beliefs = _sum_by(
            forest.feature_nodes, self.node_weights.take(forest.features, 1), n_nodes
        )
        potentials = np.exp(self.edge_weights)
        edge_probs = np.zeros((len(beliefs), len(beliefs), n_nodes))

        # Upward pass: each node sends its parent the likelihood of its subtree per parent state.
        for level in reversed(levels):
            evidence = np.exp(beliefs[:, level] - beliefs[:, level].max(axis=0))
            joint = potentials.take(forest.edge_kinds[level], 2) * evidence
            messages = joint.sum(axis=1)
            edge_probs[:, :, level] = joint / messages[:, None]
            for belief, message in zip(beliefs, np.log(messages)):
                np.add.at(belief, forest.parents[level], message)

        # Downward pass: given its parent's state, a node depends only on its own subtree.
        node_probs = np.zeros_like(beliefs)
        evidence = np.exp(beliefs[:, roots] - beliefs[:, roots].max(axis=0))
        node_probs[:, roots] = evidence / evidence.sum(axis=0)
        for level in levels:
            edge_probs[:, :, level] *= node_probs[:, None, forest.parents[level]]
            node_probs[:, level] = edge_probs[:, :, level].sum(axis=0)
        return Posterior(node_probs, edge_probs)


def fit_tree_crf(
    forest: Forest,
    states: np.ndarray,
    shape: tuple[int, int, int],
    steps: int = 80,
    l2: float = 0.3,
) -> TreeCrf:
    """Maximize the L2-regularized log-likelihood of `states` with Adam (Kingma and Ba, 2015).

    Args:
        shape: Number of states, features and edge types.
    """
    n_states, n_features, n_edge_types = shape
    observed_nodes = np.eye(n_states)[:, states]
    observed_edges = (
        observed_nodes[:, None, forest.parents] * observed_nodes * (forest.depths > 0)
    )
    weights = [
        np.zeros((n_states, n_features)),
        np.zeros((n_states, n_states, n_edge_types)),
    ]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        # The gradient is the observed counts minus the expected counts under the model.
        expected = TreeCrf(*weights).posterior(forest)
        residuals = (observed_nodes - expected.nodes).take(forest.feature_nodes, 1)
        gradients = [
            _sum_by(forest.features, residuals, n_features),
            _sum_by(forest.edge_kinds, observed_edges - expected.edges, n_edge_types),
        ]
        learning_rate = 0.3 * (1 - (step - 1) / steps)
        for param, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments
        ):
            gradient -= l2 * param
            m += 0.2 * (gradient - m)
            v += 0.1 * (gradient**2 - v)
            param += (
                learning_rate
                * m
                / (1 - 0.8**step)
                / (np.sqrt(v / (1 - 0.9**step)) + 1e-8)
            )
    return TreeCrf(*weights)
