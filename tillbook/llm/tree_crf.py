"""A tree-structured conditional random field (CRF) with exact sum-product inference and supervised training."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tillbook.llm.arrays import run_starts
from tillbook.llm.optimize import minimize


@dataclass(frozen=True)
class Forest:
    """A batch of trees, stored as each node's parent, depth (0 for a root), features and parent edge type."""

    parents: np.ndarray
    depths: np.ndarray
    features: np.ndarray
    edge_kinds: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, so that message passing can process one level of all trees at a time."""
        return group_nodes_by_depth(self.depths)


def group_nodes_by_depth(depths: np.ndarray) -> list[np.ndarray]:
    """Return the node indices at each depth, starting with the roots."""
    order = np.argsort(depths, kind="stable")
    return np.split(order, run_starts(depths[order])[1:])


@dataclass(frozen=True)
class TreeModel:
    """CRF log potentials: unary weights by feature and state, pairwise by edge type, parent state and child state."""

    feature_weights: np.ndarray
    edge_weights: np.ndarray

    def infer(self, forest: Forest) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the node marginals, the expected state-pair counts per edge type, and the log partition function.

        The upward pass sends each parent the likelihood of a child's subtree for every parent state. The downward
        pass divides that message out of the parent's marginal to get the evidence from the rest of the tree.
        """
        log_inside = forest.features @ self.feature_weights
        edge_potentials = np.exp(self.edge_weights)
        roots, *lower_levels = forest.levels
        upward_pass = []
        for nodes in reversed(lower_levels):
            beliefs, log_norms = _softmax_with_logsumexp(log_inside[nodes])
            messages = np.einsum(
                "npc,nc->np", edge_potentials[forest.edge_kinds[nodes]], beliefs
            )
            for state, log_messages in enumerate((np.log(messages) + log_norms).T):
                np.add.at(log_inside[:, state], forest.parents[nodes], log_messages)
            upward_pass.append((nodes, beliefs, messages))

        marginals = np.empty_like(log_inside)
        pair_counts = np.zeros_like(edge_potentials)
        marginals[roots], log_partitions = _softmax_with_logsumexp(log_inside[roots])
        for nodes, beliefs, messages in reversed(upward_pass):
            outside = marginals[forest.parents[nodes]] / messages
            kinds = forest.edge_kinds[nodes]
            marginals[nodes] = (
                np.einsum("np,npc->nc", outside, edge_potentials[kinds]) * beliefs
            )
            pair_counts += [
                outside[kinds == kind].T @ beliefs[kinds == kind]
                for kind in range(len(edge_potentials))
            ] * edge_potentials
        return marginals, pair_counts, float(log_partitions.sum())

    def fitted(
        self,
        forest: Forest,
        states: np.ndarray,
        prior_weight: float,
        max_steps: int = 30,
    ) -> "TreeModel":
        """Return the MAP estimate given the nodes' true states, under a Gaussian prior centred on this model."""
        one_hot_states = np.eye(self.feature_weights.shape[1])[states]
        is_child = forest.depths > 0
        true_pair_counts = np.zeros_like(self.edge_weights)
        np.add.at(
            true_pair_counts,
            (forest.edge_kinds, states[forest.parents], states),
            is_child,
        )
        observed = np.append(forest.features.T @ one_hot_states, true_pair_counts)
        prior_mean = np.append(self.feature_weights, self.edge_weights)

        def build_model(parameters: np.ndarray) -> TreeModel:
            feature_weights, edge_weights = np.split(
                parameters, [self.feature_weights.size]
            )
            return TreeModel(
                feature_weights.reshape(self.feature_weights.shape),
                edge_weights.reshape(self.edge_weights.shape),
            )

        def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            marginals, pair_counts, log_partition = build_model(parameters).infer(
                forest
            )
            expected = np.append(forest.features.T @ marginals, pair_counts)
            deviation = parameters - prior_mean
            loss = (
                log_partition
                - parameters @ observed
                + prior_weight / 2 * (deviation @ deviation)
            )
            return loss, expected - observed + prior_weight * deviation

        return build_model(
            minimize(loss_and_gradient, prior_mean, max_steps, tolerance=1e-3)
        )


def _softmax_with_logsumexp(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax and the log-sum-exp of each row."""
    row_max = logits.T.copy().max(axis=0, initial=-np.inf)[:, None]
    exp_logits = np.exp(logits - row_max)
    row_sums = exp_logits @ np.ones((exp_logits.shape[1], 1))
    return exp_logits / row_sums, row_max + np.log(row_sums)
