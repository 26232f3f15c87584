"""A tree-structured conditional random field, with exact inference by sum-product message passing.

Each node takes one of a few states. Its unary potential is log-linear in its features, and a transition
matrix links its state to its parent's. Trees are processed in batches, one depth level at a time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from plumbline.llm.sparse import SparseRows

_LOG_ZERO = -1e9
_LBFGS_HISTORY_SIZE = 30
_CURVATURE_PER_OCCURRENCE = 0.02
# A step must achieve at least this fraction of the improvement predicted by the gradient.
_ARMIJO_CONSTANT = 1e-4


class Trees(NamedTuple):
    """A batch of trees, indexed by node: parent (arbitrary for roots), depth, features and allowed states."""

    parents: np.ndarray
    depths: np.ndarray
    features: SparseRows
    allowed: np.ndarray


@dataclass(frozen=True)
class TreeCrf:
    """Log-potentials: ``weights`` by (state, feature) and ``transitions`` by (parent state, child state)."""

    weights: np.ndarray
    transitions: np.ndarray

    def infer(self, trees: Trees) -> tuple[np.ndarray, np.ndarray]:
        """Return the node marginals and the expected transition counts for each pair of states."""
        return self._pass_messages(trees, trees.features.times(self.weights))[:2]

    def likelihood(self, trees: Trees, states: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of the nodes' ``states``, followed by its gradient in ``packed`` order.

        The gradient is the observed minus the expected counts. Value and gradient are additive over trees.
        """
        scores = trees.features.times(self.weights)
        observed = np.eye(len(self.transitions))[states]
        marginals, expected_pairs, log_partition = self._pass_messages(trees, scores)
        is_child = trees.depths > 0
        observed_pairs = observed[trees.parents[is_child]].T @ observed[is_child]
        log_likelihood = (
            np.sum(scores * observed)
            + np.sum(self.transitions * observed_pairs)
            - log_partition
        )
        weight_grads = trees.features.slopes(
            observed - marginals, self.weights.shape[1]
        )
        return np.append(
            log_likelihood,
            TreeCrf(weight_grads, observed_pairs - expected_pairs).packed(),
        )

    def packed(self) -> np.ndarray:
        """Flatten all parameters into one vector."""
        return np.hstack([self.transitions, self.weights]).ravel()

    def unpacked(self, params: np.ndarray) -> TreeCrf:
        """Build a model of the same shape from a ``packed`` parameter vector."""
        num_states = len(self.transitions)
        transitions, weights = np.hsplit(params.reshape(num_states, -1), [num_states])
        return TreeCrf(weights, transitions)

    def _pass_messages(
        self, trees: Trees, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the node marginals, the expected transition counts and the log partition function."""
        order = np.argsort(trees.depths, kind="stable")
        levels = np.split(order, np.flatnonzero(np.diff(trees.depths[order])) + 1)[1:]
        edge_potentials = np.exp(self.transitions)

        # Upward pass: each node accumulates its subtree's messages, then sends a message to its parent.
        log_beliefs = np.where(trees.allowed, scores, _LOG_ZERO)
        messages = np.ones_like(log_beliefs)
        for nodes in reversed(levels):
            messages[nodes] = _softmax(log_beliefs[nodes]) @ edge_potentials.T
            np.add.at(log_beliefs, trees.parents[nodes], np.log(messages[nodes]))

        # Downward pass: the parent's marginals divided by the child's message cover the rest of the tree.
        marginals = _softmax(log_beliefs)
        pair_counts = np.zeros_like(edge_potentials)
        for nodes in levels:
            outside = marginals[trees.parents[nodes]] / messages[nodes]
            pair_counts += outside.T @ marginals[nodes]
            marginals[nodes] *= outside @ edge_potentials
        return (
            marginals,
            pair_counts * edge_potentials,
            np.logaddexp.reduce(log_beliefs, axis=1).sum(),
        )


Likelihood = Callable[[TreeCrf], np.ndarray]


def fit_tree_crf(
    likelihood_fn: Likelihood,
    prior: TreeCrf,
    feature_counts: np.ndarray,
    l2_penalty: float,
    max_iter: int,
) -> TreeCrf:
    """Maximize the summed ``TreeCrf.likelihood`` of labelled trees with L-BFGS, one evaluation per iteration.

    Weights are regularized towards ``prior`` by a Gaussian prior with precision ``l2_penalty``. Steps are
    preconditioned by ``feature_counts``, so that a rare word is learned as fast as a frequent tag.
    """
    prior_mean = prior.packed()
    edge_counts = np.full(prior.transitions.shape, feature_counts.mean())
    curvatures = TreeCrf(
        np.broadcast_to(feature_counts, prior.weights.shape), edge_counts
    ).packed()
    preconditioner = 1 / (l2_penalty + _CURVATURE_PER_OCCURRENCE * curvatures)

    def compute_log_posterior(params: np.ndarray) -> tuple[float, np.ndarray]:
        value_and_grad = likelihood_fn(prior.unpacked(params))
        delta = params - prior_mean
        return (
            value_and_grad[0] - l2_penalty * delta @ delta / 2,
            value_and_grad[1:] - l2_penalty * delta,
        )

    params, (objective, grad), history = (
        prior_mean,
        compute_log_posterior(prior_mean),
        deque(maxlen=_LBFGS_HISTORY_SIZE),
    )
    step = preconditioner * grad / max(np.linalg.norm(preconditioner * grad), 1)
    for _ in range(max_iter):
        new_objective, new_grad = compute_log_posterior(params + step)
        if new_objective < objective + _ARMIJO_CONSTANT * step @ grad:
            step = step / 3
            continue
        if step @ (grad - new_grad) <= 0:
            break
        history.append((step, grad - new_grad))
        params, objective, grad = params + step, new_objective, new_grad
        step = _compute_lbfgs_direction(grad, preconditioner, history)
    return prior.unpacked(params)


def _compute_lbfgs_direction(
    grad: np.ndarray, preconditioner: np.ndarray, history: Sequence[tuple]
) -> np.ndarray:
    """Compute the search direction with the L-BFGS two-loop recursion (Nocedal, 1980)."""
    direction, alphas = grad.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= (
        preconditioner * (step @ grad_diff) / (grad_diff @ (preconditioner * grad_diff))
    )
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def _softmax(log_values: np.ndarray) -> np.ndarray:
    values = np.exp(log_values - log_values.max(axis=1, keepdims=True))
    return values / values.sum(axis=1, keepdims=True)
