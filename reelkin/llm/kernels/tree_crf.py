"""A tree-structured conditional random field (Lafferty, McCallum and Pereira, 2001).

Each node has a potential for every (parent state, node state) pair, which is log-linear in the node's
features. Upward and downward sum-product passes compute the exact marginals. Nodes at the same depth
are processed as one batch across all trees.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np


class Trees:
    """A forest stored as parent indices, with nodes grouped by depth. Roots have a virtual parent in state 0."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray):
        self.parents = parents
        by_depth = np.argsort(depths, kind="stable")
        self.roots, *self.levels = np.split(by_depth, np.bincount(depths).cumsum()[:-1])

    def gather_up(
        self, values: np.ndarray, edge_weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute subtree sums, optionally scaling each node's contribution to its parent by `edge_weights`."""
        sums = values.astype(np.float64)
        for level in reversed(self.levels):
            np.add.at(
                sums,
                self.parents[level],
                sums[level] * (1 if edge_weights is None else edge_weights[level]),
            )
        return sums

    def gather_down(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` along the path from the root to each node."""
        sums = values.astype(np.float64)
        for level in self.levels:
            sums[level] += sums[self.parents[level]]
        return sums

    def infer(self, log_potentials: np.ndarray) -> tuple[np.ndarray, float]:
        """Return pairwise marginals and log Z for log potentials indexed by (parent state, node state, node)."""
        n_states = len(log_potentials)
        child_messages = np.zeros(log_potentials.shape[1:])
        conditionals = []
        for level in [*reversed(self.levels), self.roots]:
            scores = log_potentials.take(level, axis=2) + child_messages.take(
                level, axis=1
            )
            max_scores = scores.max(axis=1, keepdims=True)
            weights = np.exp(scores - max_scores)
            totals = weights.sum(axis=1, keepdims=True)
            conditionals.append((level, weights / totals))
            messages = (max_scores + np.log(totals))[:, 0]
            for state in range(n_states if level is not self.roots else 0):
                np.add.at(child_messages[state], self.parents[level], messages[state])

        # The last column represents the roots' virtual parent (index -1).
        marginals = np.zeros((n_states, len(self.parents) + 1))
        marginals[0, -1] = 1
        joint = np.empty(log_potentials.shape)
        for level, conditional in reversed(conditionals):
            level_joint = (
                marginals.take(self.parents[level], axis=1)[:, None] * conditional
            )
            joint[..., level], marginals[:, level] = level_joint, level_joint.sum(
                axis=0
            )
        return joint, float(messages[0].sum())


def _minimize(
    objective: Callable, initial_point: np.ndarray, max_iter: int
) -> np.ndarray:
    """Run L-BFGS with backtracking on a strictly convex `objective` that returns its value and gradient."""
    point, (value, gradient), history = (
        initial_point,
        objective(initial_point),
        deque(maxlen=20),
    )
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            direction *= np.dot(*history[-1]) / (history[-1][1] @ history[-1][1])
        else:
            direction /= max(np.linalg.norm(direction), 1)
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction = (
                direction
                + (alpha - grad_delta @ direction / (step @ grad_delta)) * step
            )
        for step in (direction / 4**attempt for attempt in range(8)):
            new_value, new_gradient = objective(point + step)
            if new_value < value + 1e-4 * (gradient @ step):
                break
        else:
            return point
        history.append((step, new_gradient - gradient))
        point = point + step
        value = new_value
        gradient = new_gradient
    return point


def fit_weights(
    trees: Trees,
    features: np.ndarray,
    labels: np.ndarray,
    n_states: int,
    l2_penalty: float,
    max_iter: int,
) -> np.ndarray:
    """Fit weights indexed by (parent state, node state, feature) by L2-regularized maximum likelihood.

    `features` has one row per feature. Each weight is the sum of a component shared by all parent
    states and a state-specific one, so what is learned for one parent state transfers to the others.
    """
    one_hot = np.zeros((n_states, n_states, len(labels)))
    one_hot[np.append(labels, 0)[trees.parents], labels, np.arange(len(labels))] = 1
    observed = one_hot @ features.T
    shape = (n_states + 1, n_states, len(features))

    def to_weights(params: np.ndarray) -> np.ndarray:
        return params.reshape(shape)[1:] + params.reshape(shape)[0]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        joint, log_z = trees.infer(np.tensordot(to_weights(params), features, 1))
        weight_grad = np.tensordot(joint, features.T, 1) - observed
        gradient = (
            np.concatenate(
                [weight_grad.sum(axis=0, keepdims=True), weight_grad]
            ).ravel()
            + l2_penalty * params
        )
        return (
            log_z
            - np.vdot(to_weights(params), observed)
            + l2_penalty * (params @ params) / 2,
            gradient,
        )

    return to_weights(_minimize(objective, np.zeros(np.prod(shape)), max_iter))
