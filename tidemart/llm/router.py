"""Learn a partitioning of the vector space from a sample.

The sample's k-NN graph is split into balanced partitions with a small edge cut, and a softmax classifier is trained
to predict which partitions contain a vector's neighbours (Dong, Indyk, Razenshteyn and Wagner, "Learning Space
Partitions for Nearest Neighbor Search", 2020).
"""

from dataclasses import dataclass

import numpy as np

from tidemart.llm.batches import offsets
from tidemart.llm.learning import minimize_adam, softmax
from tidemart.llm.vectors import normalize_vectors

GRAPH_NEIGHBOURS = 10
SMOOTHING_STEPS = 40
REFINING_STEPS = 8
TRAINING_STEPS = 80
ROW_BATCH_SIZE = 512


@dataclass(frozen=True)
class Router:
    """A linear classifier over normalized vectors. The last row of `weights` is the bias."""

    weights: np.ndarray

    @property
    def width(self) -> int:
        return len(self.weights) - 1

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, in descending order of probability."""
        return np.argsort(
            -(normalize_vectors(vectors) @ self.weights[:-1] + self.weights[-1]),
            axis=1,
            kind="stable",
        )


def fit_router(sample: np.ndarray, levels: int) -> Router:
    """Train a router with 2 ** `levels` partitions."""
    if levels == 0:
        return Router(np.zeros((sample.shape[1] + 1, 1)))
    points = normalize_vectors(sample).astype(np.float32)
    neighbours = build_knn_graph(points, min(GRAPH_NEIGHBOURS + 1, len(points)))
    labels = partition_graph(neighbours, levels)
    soft_targets = np.zeros((len(points), 2**levels), np.float32)
    np.add.at(
        soft_targets,
        (np.arange(len(points))[:, None], labels[neighbours]),
        1 / neighbours.shape[1],
    )

    mean = points.mean(axis=0)
    scale = max(float(np.sqrt(points.var(axis=0).mean())), 1e-6)
    features = np.column_stack(
        [(points - mean) / scale, np.ones(len(points), np.float32)]
    )

    def gradient(weights: np.ndarray) -> np.ndarray:
        return features.T @ (softmax(features @ weights) - soft_targets) + weights

    weights = minimize_adam(
        gradient,
        np.zeros((features.shape[1], 2**levels), np.float32),
        TRAINING_STEPS,
        rate=0.1,
    )
    coefficients = weights[:-1] / scale
    return Router(
        np.vstack([coefficients, weights[-1] - mean @ coefficients]).astype(np.float64)
    )


def build_knn_graph(points: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each unit vector's `k` nearest neighbours, which may include the vector itself."""
    blocks = (
        points[start : start + ROW_BATCH_SIZE] @ points.T
        for start in range(0, len(points), ROW_BATCH_SIZE)
    )
    return np.concatenate(
        [np.argpartition(block, -k, axis=1)[:, -k:].copy() for block in blocks]
    )


def partition_graph(neighbours: np.ndarray, levels: int) -> np.ndarray:
    """Return each node's partition after `levels` rounds of graph bisection. Partition sizes differ by at most one.

    Each round smooths random node values by repeated neighbour averaging within each partition, then splits at the
    median. Refinement moves nodes to the side with most of their neighbours, subject to the balance constraint.
    """
    num_nodes = len(neighbours)
    edges = np.array(
        [np.repeat(np.arange(num_nodes), neighbours.shape[1]), neighbours.ravel()]
    )
    edges = np.hstack([edges, edges[::-1]])
    labels = np.zeros(num_nodes, np.int64)
    rng = np.random.default_rng(0)
    for _ in range(levels):
        src, dst = edges[:, labels[edges[0]] == labels[edges[1]]]
        degrees = np.bincount(src, minlength=num_nodes) + 1
        sizes = np.bincount(labels)[labels]
        values = rng.normal(size=num_nodes)
        for _ in range(SMOOTHING_STEPS):
            values = (values + np.bincount(src, values[dst], num_nodes)) / degrees
            values -= np.bincount(labels, values)[labels] / sizes
            values /= np.sqrt(np.bincount(labels, values**2)[labels] / sizes) + 1e-30
        in_upper_half = _split_at_median(labels, values)
        for _ in range(REFINING_STEPS):
            in_upper_half = _split_at_median(
                labels,
                values + np.bincount(src, 2.0 * in_upper_half[dst] - 1, num_nodes),
            )
        labels = 2 * labels + in_upper_half
    return labels


def _split_at_median(labels: np.ndarray, values: np.ndarray) -> np.ndarray:
    sizes = np.bincount(labels)
    return (
        np.argsort(np.lexsort((values, labels))) - offsets(sizes)[labels]
        >= sizes[labels] // 2
    )
