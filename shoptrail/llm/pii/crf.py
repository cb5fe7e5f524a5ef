"""A pairwise conditional random field on any graph, with loopy belief propagation (Sutton and McCallum, 2004)."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from shoptrail.llm.arrays import offsets_from_counts

UNLABELLED = -1

# Use a fixed iteration count so that a text's labels do not depend on the other texts in its batch.
_MESSAGE_PASSING_ITERATIONS = 10
_DAMPING = 0.25
_LOG_ZERO = -1e4


class Graph(NamedTuple):
    """Nodes with indexed features, and directed edges whose kind selects their pairwise potential."""

    fixed: np.ndarray  # observed label per node, or UNLABELLED
    features: np.ndarray  # rows of (node, feature)
    edges: np.ndarray  # rows of (source node, destination node, edge kind)


class Weights(NamedTuple):
    unary: np.ndarray  # feature x label
    pairwise: np.ndarray  # edge kind x source label x destination label


def merge_graphs(graphs: Sequence[Graph]) -> Graph:
    """Return the disjoint union of one or more graphs, so they can be processed in one vectorised pass."""
    offsets = offsets_from_counts([len(graph.fixed) for graph in graphs])
    return Graph(
        np.concatenate([graph.fixed for graph in graphs]),
        np.concatenate(
            [graph.features + (offset, 0) for graph, offset in zip(graphs, offsets)]
        ),
        np.concatenate(
            [
                graph.edges + (offset, offset, 0)
                for graph, offset in zip(graphs, offsets)
            ]
        ),
    )


def compute_marginals(graph: Graph, weights: Weights) -> tuple[np.ndarray, np.ndarray]:
    """Estimate label marginals per node and label-pair marginals per edge by sum-product message passing."""
    num_nodes = len(graph.fixed)
    num_labels = weights.unary.shape[1]
    unary = _sum_by(
        graph.features[:, 0], weights.unary[graph.features[:, 1]], num_nodes
    )
    is_observed = graph.fixed != UNLABELLED
    unary[is_observed] = np.where(
        np.arange(num_labels) == graph.fixed[is_observed, None], 0, _LOG_ZERO
    )

    src, dst, edge_kinds = graph.edges.T
    potentials = np.exp(weights.pairwise)[edge_kinds]
    msg_to_src, msg_to_dst = np.zeros((2, len(edge_kinds), num_labels))
    for _ in range(_MESSAGE_PASSING_ITERATIONS + 1):
        log_beliefs = (
            unary
            + _sum_by(src, msg_to_src, num_nodes)
            + _sum_by(dst, msg_to_dst, num_nodes)
        )
        msg_from_src = _softmax(log_beliefs[src] - msg_to_src)
        msg_from_dst = _softmax(log_beliefs[dst] - msg_to_dst)
        msg_to_dst += (1 - _DAMPING) * (
            np.log(np.einsum("ea,eab->eb", msg_from_src, potentials)) - msg_to_dst
        )
        msg_to_src += (1 - _DAMPING) * (
            np.log(np.einsum("eab,eb->ea", potentials, msg_from_dst)) - msg_to_src
        )
    joint = msg_from_src[:, :, None] * potentials * msg_from_dst[:, None, :]
    return _softmax(log_beliefs), joint / joint.sum(axis=(1, 2), keepdims=True)


def fit(
    graph: Graph,
    labels: np.ndarray,
    initial_weights: Weights,
    tied_kinds: Sequence[int],
    *,
    steps: int = 60,
    l2_penalty: float = 0.3
) -> Weights:
    """Maximise the L2-regularised log-likelihood of `labels` with AdaGrad, using beliefs as approximate marginals.

    Edge kinds in `tied_kinds` learn one weight for all pairs of equal labels, so repetition alone favours no label.
    """
    weights = Weights(*(param.copy() for param in initial_weights))
    squared_grad_sums = [np.full(param.shape, 1e-8) for param in weights]
    observed = np.eye(weights.unary.shape[1])[labels]
    src, dst, edge_kinds = graph.edges.T
    observed_pairs = observed[src, :, None] * observed[dst, None, :]
    for _ in range(steps):
        expected, expected_pairs = compute_marginals(graph, weights)
        pair_residuals = (observed_pairs - expected_pairs).reshape(
            len(edge_kinds), weights.pairwise[0].size
        )
        gradients = (
            _sum_by(
                graph.features[:, 1],
                (observed - expected)[graph.features[:, 0]],
                len(weights.unary),
            ),
            _sum_by(edge_kinds, pair_residuals, len(weights.pairwise)).reshape(
                weights.pairwise.shape
            ),
        )
        for tied_kind in tied_kinds:
            gradients[1][tied_kind] = np.trace(gradients[1][tied_kind]) * np.eye(
                observed.shape[1]
            )
        for param, gradient, squared_grad_sum in zip(
            weights, gradients, squared_grad_sums
        ):
            gradient -= l2_penalty * param
            squared_grad_sum += gradient**2
            param += gradient / np.sqrt(squared_grad_sum)
    return weights


def _sum_by(group_ids: np.ndarray, rows: np.ndarray, num_groups: int) -> np.ndarray:
    return np.stack(
        [np.bincount(group_ids, column, num_groups) for column in rows.T],
        axis=1,
        dtype=float,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
