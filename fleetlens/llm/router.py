"""A small classifier that generalises a partitioning of sample points to the whole vector space.

Follows Dong et al., "Learning Space Partitions for Nearest Neighbor Search" (2020): each point's soft label is the
distribution of partitions over the point and its neighbours, so lower-ranked predictions are also informative.
"""

from dataclasses import dataclass
from io import BytesIO
from typing import Self

import numpy as np
import pyarrow as pa

from fleetlens.llm.graph_partition import balanced_partition, build_knn_graph

_HIDDEN_UNITS = 128
_TRAINING_STEPS = 1200
_BATCH_SIZE = 256
_LEARNING_RATE = 0.01
# Clip standardised components: larger values add no information about the partition and could overflow float32.
_MAX_STANDARDISED_VALUE = 1e3


@dataclass(frozen=True)
class Router:
    """An MLP with one hidden layer and a skip connection. Inputs are standardised by ``centre`` and ``scale``."""

    centre: np.ndarray
    scale: float
    # The last row of each weight matrix is its bias.
    to_hidden: np.ndarray
    to_parts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_partitions: int, degree: int, imbalance: float
    ) -> Self:
        """Partition the k-NN graph of ``sample`` and train on the labels. Requires at least ``num_partitions`` rows."""
        rng = np.random.default_rng(0)
        dim = sample.shape[1]
        centre = np.median(sample, axis=0)
        router = cls(
            centre,
            float(np.median(np.abs(sample - centre).mean(axis=1))) or 1.0,
            rng.normal(0, dim**-0.5, (dim + 1, _HIDDEN_UNITS)).astype(np.float32),
            np.zeros((_HIDDEN_UNITS + dim + 1, num_partitions), np.float32),
        )
        if num_partitions > 1:
            points = router._standardised(sample)
            graph = build_knn_graph(points, degree)
            labels = balanced_partition(points, graph, num_partitions, imbalance)
            router._learn(points, np.column_stack([labels, labels[graph]]), rng)
        return router

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize a router written by :meth:`to_bytes`."""
        with np.load(BytesIO(data), allow_pickle=False) as arrays:
            return cls(
                arrays["centre"],
                float(arrays["scale"]),
                arrays["to_hidden"],
                arrays["to_parts"],
            )

    def to_bytes(self) -> bytes:
        """Serialize the weights as plain NumPy arrays, so that loading them cannot execute arbitrary code."""
        buffer = BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @property
    def parts(self) -> int:
        return self.to_parts.shape[1]

    def doubts(self, vectors: np.ndarray) -> np.ndarray:
        """Return the routing cost per vector and partition: the log-probability gap to the top prediction.

        Exactly one cost per vector is zero.
        """
        logits = np.nan_to_num(
            self._features(self._standardised(vectors)) @ self.to_parts
        )
        costs = np.maximum(
            logits.max(axis=1, keepdims=True) - logits, np.finfo(np.float32).tiny
        )
        costs[np.arange(len(logits)), logits.argmax(axis=1)] = 0
        return costs

    def _standardised(self, vectors: np.ndarray) -> np.ndarray:
        points = (pad_or_truncate(vectors, len(self.centre)) - self.centre) / self.scale
        return np.column_stack(
            [
                points.clip(-_MAX_STANDARDISED_VALUE, _MAX_STANDARDISED_VALUE),
                np.ones(len(points)),
            ]
        ).astype(np.float32)

    def _features(self, points: np.ndarray) -> np.ndarray:
        return np.hstack([np.maximum(points @ self.to_hidden, 0), points])

    def _learn(
        self,
        points: np.ndarray,
        neighbourhood_labels: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Minimise cross-entropy against ``neighbourhood_labels`` using Adam with linear learning rate decay to zero."""
        weights = self.to_hidden, self.to_parts
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in weights] for _ in range(2)
        )
        for step in range(1, _TRAINING_STEPS + 1):
            batch = rng.integers(len(points), size=_BATCH_SIZE)
            features = self._features(points[batch])
            logits = features @ self.to_parts
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            for labels in neighbourhood_labels[batch].T:
                error[np.arange(_BATCH_SIZE), labels] -= (
                    1 / neighbourhood_labels.shape[1]
                )
            hidden_error = (error @ self.to_parts[:_HIDDEN_UNITS].T) * (
                features[:, :_HIDDEN_UNITS] > 0
            )
            gradients = points[batch].T @ hidden_error, features.T @ error
            step_size = (
                _LEARNING_RATE
                * (1 - step / _TRAINING_STEPS)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for weight, gradient, first_moment, second_moment in zip(
                weights, gradients, first_moments, second_moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def to_padded_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padding the shorter ones."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def pad_or_truncate(vectors: np.ndarray, dim: int) -> np.ndarray:
    """Zero-pad or truncate each row to ``dim`` components."""
    padding = dim - vectors.shape[1]
    return np.pad(vectors, ((0, 0), (0, padding))) if padding > 0 else vectors[:, :dim]
