"""Balanced partitioning of the k-nearest-neighbour graph of a bounded sample of points."""

import numpy as np

from fleetlens.llm.arrays import cumulative_count

_ROWS_PER_STEP = 512
_MAX_REFINEMENT_PASSES = 40


def build_knn_graph(points: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each point's ``k`` nearest neighbours, or of all other points if there are fewer."""
    k = min(k, len(points) - 1)
    half_squared_norms = np.einsum("ij,ij->i", points, points) / 2
    graph = np.empty((len(points), k), np.int64)
    for start in range(0, len(points), _ROWS_PER_STEP):
        rows = np.arange(start, min(start + _ROWS_PER_STEP, len(points)))
        distance_scores = half_squared_norms - points[rows] @ points.T
        distance_scores[rows - start, rows] = np.inf
        graph[rows] = np.argpartition(distance_scores, k, axis=1)[:, :k]
    return graph


def balanced_partition(
    points: np.ndarray, graph: np.ndarray, n_partitions: int, imbalance: float
) -> np.ndarray:
    """Assign each point a partition, cutting few ``graph`` edges and keeping sizes within ``imbalance`` of the mean.

    Recursive bisection gives equal-sized initial partitions. Each refinement pass then moves points to the partition
    they have the most edges to, in descending order of gain and subject to the size limits.
    """
    rng = np.random.default_rng(0)
    mean_size = len(points) / n_partitions
    min_size = int(mean_size * (1 - imbalance))
    max_size = int(np.ceil(mean_size * (1 + imbalance)))
    point_ids = np.arange(len(points))
    directed_src = np.repeat(point_ids, graph.shape[1])
    src = np.concatenate([directed_src, graph.ravel()])
    dst = np.concatenate([graph.ravel(), directed_src])

    labels = _bisect_recursively(points, n_partitions)
    for _ in range(_MAX_REFINEMENT_PASSES):
        edge_counts = np.bincount(
            src * n_partitions + labels[dst], minlength=len(points) * n_partitions
        ).reshape(-1, n_partitions)
        sizes = np.bincount(labels, minlength=n_partitions)
        targets = np.where(sizes < max_size, edge_counts, -1).argmax(axis=1)
        gains = edge_counts[point_ids, targets] - edge_counts[point_ids, labels]
        # Move only a random subset per pass; otherwise two neighbours could swap partitions indefinitely.
        candidates = np.flatnonzero((gains > 0) & (rng.random(len(points)) < 0.5))
        candidates = candidates[np.argsort(-gains[candidates], kind="stable")]
        candidates = candidates[
            cumulative_count(labels[candidates])
            < (sizes - min_size)[labels[candidates]]
        ]
        candidates = candidates[
            cumulative_count(targets[candidates])
            < (max_size - sizes)[targets[candidates]]
        ]
        labels[candidates] = targets[candidates]
    return labels


def _bisect_recursively(points: np.ndarray, n_partitions: int) -> np.ndarray:
    """Assign points to equal-sized partitions by recursively splitting along the first principal component."""
    labels = np.zeros(len(points), np.int64)
    if n_partitions > 1:
        centred = points - points.mean(axis=0, dtype=np.float64)
        projection = centred[:, centred.var(axis=0).argmax()]
        for _ in range(8):
            projection = centred @ (projection @ centred)
            projection /= np.abs(projection).max() or 1
        n_lower_partitions = n_partitions // 2
        lower, upper = np.split(
            np.argsort(projection, kind="stable"),
            [len(points) * n_lower_partitions // n_partitions],
        )
        labels[lower] = _bisect_recursively(points[lower], n_lower_partitions)
        labels[upper] = n_lower_partitions + _bisect_recursively(
            points[upper], n_partitions - n_lower_partitions
        )
    return labels
