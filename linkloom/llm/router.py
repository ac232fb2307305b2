"""Learn a partitioning of vector space from a bounded sample (Dong et al., 2020).

The sample's k-NN graph is split into balanced partitions with a small edge cut, and a softmax
classifier generalizes that partitioning to all vectors.
"""

import math

import numpy as np

from linkloom.llm.arrays import lengths_to_offsets, positions_in_row

GRAPH_NEIGHBOURS = 15
ROWS_PER_PRODUCT = 500
ALLOWED_IMBALANCE = 1.1
TRAINING_STEPS = 100
LEARNING_RATE = 4.0
MOMENTUM = 0.9


def fit_router(sample: np.ndarray, n_partitions: int) -> np.ndarray:
    """Fit classifier weights (one column per partition) to each row's neighbour partitions."""
    unit_vectors = _normalize_vectors(sample).astype(np.float32)
    neighbours = _build_knn_graph(unit_vectors)
    labels = partition_graph(
        neighbours,
        _assign_evenly(unit_vectors @ unit_vectors[:n_partitions].T),
        n_partitions,
    )
    targets = _count_votes(
        np.arange(len(sample))[:, None], labels[neighbours], n_partitions
    )
    return _fit_softmax(unit_vectors, targets.astype(np.float32) / neighbours.shape[1])


def predict_log_probabilities(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the log-probability of each partition for each vector."""
    logits = _normalize_vectors(vectors) @ weights[:-1] + weights[-1]
    logits -= logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def partition_graph(
    neighbours: np.ndarray, labels: np.ndarray, n_partitions: int
) -> np.ndarray:
    """Run size-constrained label propagation until the edge cut stops shrinking."""
    vertices = np.arange(len(labels))[:, None]

    def count_internal_edges(labels: np.ndarray) -> int:
        return (labels[neighbours] == labels[vertices]).sum()

    while True:
        votes = _count_votes(vertices, labels[neighbours], n_partitions)
        votes += _count_votes(neighbours, labels[vertices], n_partitions)
        # Break ties between partitions using the votes of two-hop neighbours.
        new_labels = _assign_evenly(
            votes + sum(votes[indices] for indices in neighbours.T) / len(neighbours.T)
        )
        if count_internal_edges(new_labels) <= count_internal_edges(labels):
            return labels
        labels = new_labels


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _build_knn_graph(unit_vectors: np.ndarray) -> np.ndarray:
    """Return the indices of each row's nearest neighbours, including the row itself."""
    k = min(GRAPH_NEIGHBOURS + 1, len(unit_vectors))
    slices = np.array_split(
        unit_vectors, math.ceil(len(unit_vectors) / ROWS_PER_PRODUCT)
    )
    return np.vstack(
        [np.argpartition(s @ unit_vectors.T, -k)[:, -k:].copy() for s in slices]
    )


def _count_votes(
    vertices: np.ndarray, labels: np.ndarray, n_partitions: int
) -> np.ndarray:
    flat_indices = vertices * n_partitions + labels
    return np.bincount(
        flat_indices.ravel(), minlength=len(flat_indices) * n_partitions
    ).reshape(-1, n_partitions)


def _assign_evenly(affinity: np.ndarray) -> np.ndarray:
    """Assign each row to its best partition with spare capacity, highest-affinity rows first."""
    n_rows, n_partitions = affinity.shape
    labels = np.full(n_rows, -1)
    capacity = np.full(
        n_partitions, math.ceil(ALLOWED_IMBALANCE * n_rows / n_partitions)
    )
    while len(unassigned := np.flatnonzero(labels < 0)):
        preferred = np.where(capacity > 0, affinity[unassigned], -np.inf).argmax(axis=1)
        order = np.lexsort((-affinity[unassigned, preferred], preferred))
        accepted = order[
            positions_in_row(lengths_to_offsets(np.bincount(preferred)))
            < capacity[preferred[order]]
        ]
        labels[unassigned[accepted]] = preferred[accepted]
        capacity -= np.bincount(preferred[accepted], minlength=n_partitions)
    return labels


def _fit_softmax(inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    mean = inputs.mean(axis=0)
    scale = max(float(inputs.std(axis=0).mean()), 1e-6)
    features = np.pad((inputs - mean) / scale, ((0, 0), (0, 1)), constant_values=1)
    weights = np.zeros((features.shape[1], targets.shape[1]), np.float32)
    velocity = np.zeros_like(weights)
    # The covariance's largest absolute row sum bounds the curvature, giving a safe step size.
    step_size = LEARNING_RATE / np.abs(features.T @ features).sum(axis=1).max()
    for _ in range(TRAINING_STEPS):
        logits = features @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors = exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets
        velocity = MOMENTUM * velocity - step_size * (features.T @ errors)
        weights += velocity
    coefficients = weights[:-1].astype(float) / scale
    return np.vstack([coefficients, weights[-1] - mean @ coefficients])
