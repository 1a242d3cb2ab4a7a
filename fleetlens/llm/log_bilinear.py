"""A class-factored log-bilinear language model, trained by noise-contrastive estimation (NCE).

The model follows Mnih and Teh, "A fast and simple algorithm for training neural probabilistic language
models" (2012): the predicted vector is a position-weighted sum of the context embeddings, and a token's logit is
the dot product of its output embedding with that vector. As in Baltescu and Blunsom, "Pragmatic neural language
modelling in machine translation" (2015), a token's probability factors into P(class) * P(token | class). Training
only discriminates targets from noise samples; scoring normalises both factors exactly, with two small matrix products.

Examples are trained in random same-class groups whose targets serve as in-batch negatives (Oualil and Klakow, "A batch
noise contrastive estimation approach for training large vocabulary language models", 2017). Noise tokens therefore
need no extra embedding lookups, and every gradient is also a matrix product.
"""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np

from fleetlens.llm.arrays import RaggedArray

_GROUP_SIZE = 16
_GROUPS_PER_STEP = 128
_SCORING_BATCH = 2048
_CLASS_NOISE_SAMPLES = 12
_LEARNING_RATE = 1.0


@dataclass(frozen=True)
class LogBilinearModel:
    """A model in which class ``c`` covers the token IDs in ``[class_starts[c], class_starts[c + 1])``.

    ``weights`` has one row per input token (plus one for start-of-text padding), output token, class and context
    position. The last element of the predicted vector is fixed at 1, so the last column acts as a bias.
    """

    shares: np.ndarray
    class_starts: np.ndarray
    context_size: int
    weights: np.ndarray

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, classes: int, dimensions: int, context_size: int
    ) -> Self:
        """Initialise a model to the unigram distribution of ``counts``, which must be in descending order."""
        if dimensions % 2:
            raise ValueError(f"dimensions must be even, got {dimensions}")
        probs = counts / counts.sum()
        # Binning on power-smoothed probabilities keeps frequent-token classes small and the rest moderately sized.
        mass = probs**0.7
        bins = ((np.cumsum(mass) - mass) / mass.sum() * classes).astype(np.int64)
        class_starts = np.append(np.flatnonzero(np.diff(bins, prepend=-1)), len(counts))
        n_rows = 2 * len(counts) + len(class_starts) + context_size
        model = cls(
            probs,
            class_starts,
            context_size,
            np.zeros((n_rows, dimensions), np.float32),
        )
        input_weights, output_weights, class_weights, position_weights = model._parts(
            model.weights
        )
        input_weights[:, :-1] = np.random.default_rng(0).normal(
            0, 0.1, (len(input_weights), dimensions - 1)
        )
        position_weights[:] = 1 / np.arange(1, context_size + 1)[:, None] ** 2
        class_weights[:, -1] = np.log(model._class_shares())
        output_weights[:, -1] = np.log(probs / model._class_shares()[model._class_of()])
        return model

    def trained(
        self, sequences: RaggedArray, grad_sq_sums: np.ndarray, seed: int
    ) -> tuple[Self, np.ndarray]:
        """Return a copy of the model after one shuffled pass of row-wise Adagrad over all tokens in ``sequences``.

        ``grad_sq_sums`` holds each row's accumulated squared gradients; the updated sums are also returned.
        """
        model = replace(self, weights=self.weights.copy())
        trainer = _Trainer(model, grad_sq_sums.copy(), np.random.default_rng(seed))
        examples, is_padding = trainer.grouped(
            np.column_stack([sequences.values, *self._contexts(sequences)])
        )
        order = trainer.random.permutation(len(examples))
        for offset in range(0, len(order), _GROUPS_PER_STEP):
            group_ids = order[offset : offset + _GROUPS_PER_STEP]
            batch = (
                examples[group_ids]
                .reshape(-1, 1 + self.context_size)
                .T.astype(np.int64, order="C")
            )
            trainer.step(
                batch[1:],
                batch[0].reshape(-1, _GROUP_SIZE),
                np.flatnonzero(is_padding[group_ids]),
            )
        return model, trainer.squares

    def log_probabilities(self, sequences: RaggedArray) -> RaggedArray:
        """Return the natural log-probability of each token given the preceding tokens in its sequence."""
        _, output_weights, class_weights, _ = self._parts(self.weights)
        contexts = self._contexts(sequences)
        log_probs = np.empty(len(sequences.values))
        order = np.argsort(sequences.values, kind="stable")
        bounds = np.searchsorted(sequences.values[order], self.class_starts)
        for class_id, (start, end) in enumerate(
            zip(self.class_starts, self.class_starts[1:])
        ):
            for offset in range(bounds[class_id], bounds[class_id + 1], _SCORING_BATCH):
                batch = order[
                    offset : min(offset + _SCORING_BATCH, bounds[class_id + 1])
                ]
                predicted = self._predict(contexts[:, batch])[0]
                log_probs[batch] = _log_softmax_at(
                    class_weights @ predicted.T, class_id
                )
                if end - start > 1:
                    log_probs[batch] += _log_softmax_at(
                        output_weights[start:end] @ predicted.T,
                        sequences.values[batch] - start,
                    )
        return sequences.holding(log_probs)

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted vectors and the context embeddings they were computed from."""
        input_weights, _, _, position_weights = self._parts(self.weights)
        embeddings = input_weights.take(contexts, axis=0)
        predicted = np.einsum("pbd,pd->bd", embeddings, position_weights)
        predicted[:, -1] = 1
        return predicted, embeddings

    def _contexts(self, sequences: RaggedArray) -> np.ndarray:
        """Build the context matrix, where row ``p`` holds the token ``p + 1`` positions before each token."""
        contexts = np.empty(
            (self.context_size, len(sequences.values)), sequences.values.dtype
        )
        positions = sequences.places
        for lag, row in enumerate(contexts, 1):
            row[lag:] = sequences.values[:-lag]
            row[positions < lag] = len(self.shares)
        return contexts

    def _parts(self, array: np.ndarray) -> list[np.ndarray]:
        """Split ``array`` into views of its input token, output token, class and position rows."""
        size = len(self.shares)
        classes_end = len(array) - self.context_size
        return [
            array[: size + 1],
            array[size + 1 : 2 * size + 1],
            array[2 * size + 1 : classes_end],
            array[classes_end:],
        ]

    def _class_of(self) -> np.ndarray:
        return RaggedArray(self.shares, self.class_starts).owners

    def _class_shares(self) -> np.ndarray:
        return RaggedArray(self.shares, self.class_starts).sums()


class _Trainer:
    """Updates a model in place. Noise follows the unigram distribution over classes and over tokens within a class."""

    def __init__(
        self,
        model: LogBilinearModel,
        grad_sq_sums: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        self.squares = grad_sq_sums
        self.random = rng
        self._model = model
        self._inputs, self._tokens, self._classes, self._positions = zip(
            model._parts(model.weights), model._parts(grad_sq_sums)
        )
        self._class_of = model._class_of()
        self._class_shares = model._class_shares()
        self._share_below = np.concatenate([[0], np.cumsum(model.shares)])
        self._class_odds = np.log(_CLASS_NOISE_SAMPLES * self._class_shares).astype(
            np.float32
        )
        within_class_probs = model.shares / self._class_shares[self._class_of]
        self._token_odds = np.log((_GROUP_SIZE - 1) * within_class_probs).astype(
            np.float32
        )
        self._is_contested = np.diff(model.class_starts) > 1
        # One-hot labels marking the true candidate for each example in a group.
        self._true_class = np.eye(1 + _CLASS_NOISE_SAMPLES, 1, dtype=np.float32).repeat(
            _GROUP_SIZE, axis=1
        )
        self._true_token = np.eye(_GROUP_SIZE, dtype=np.float32)

    def grouped(self, examples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shuffle (target, context) rows into same-class groups, and return the groups with a padding mask.

        The last group of each class is padded with tokens sampled from that class, which serve only as noise.
        """
        class_counts = np.bincount(
            self._class_of[examples[:, 0]], minlength=len(self._class_shares)
        )
        pad_classes = np.repeat(
            np.arange(len(class_counts)), -class_counts % _GROUP_SIZE
        )
        starts = self._model.class_starts[pad_classes]
        ends = self._model.class_starts[pad_classes + 1]
        quantiles = (
            self._share_below[starts]
            + self.random.random(len(pad_classes)) * self._class_shares[pad_classes]
        )
        padding = np.zeros((len(pad_classes), examples.shape[1]), examples.dtype)
        padding[:, 0] = (
            np.minimum(
                np.searchsorted(self._share_below, quantiles, side="right"), ends
            )
            - 1
        )

        padded = np.concatenate([examples, padding])
        order = self.random.permutation(len(padded))
        order = order[
            np.argsort(
                self._class_of.astype(examples.dtype)[padded[:, 0]][order],
                kind="stable",
            )
        ]
        order = order.reshape(-1, _GROUP_SIZE)
        return padded.take(order, axis=0), order >= len(examples)

    def step(
        self, contexts: np.ndarray, targets: np.ndarray, pad_indices: np.ndarray
    ) -> None:
        """Train on one minibatch. ``targets`` has one row per group; ``contexts`` and ``pad_indices`` are per example."""
        predicted, embeddings = self._model._predict(contexts)
        predicted[pad_indices] = 0
        by_group = predicted.reshape(*targets.shape, -1)
        classes = self._class_of[targets[:, 0]]
        grad = _nce_step(
            *self._classes,
            by_group,
            self._with_noise(classes),
            self._class_odds,
            self._true_class,
        )
        multi_token_groups = np.flatnonzero(self._is_contested[classes])
        grad[multi_token_groups] += _nce_step(
            *self._tokens,
            by_group[multi_token_groups],
            targets[multi_token_groups],
            self._token_odds,
            self._true_token,
        )
        grad = grad.reshape(predicted.shape)
        grad[pad_indices] = grad[:, -1] = 0
        _adagrad_update(
            *self._inputs, contexts, np.einsum("bd,pd->pbd", grad, self._positions[0])
        )
        _adagrad_update(
            *self._positions,
            np.arange(len(contexts)),
            np.einsum("pbd,bd->pd", embeddings, grad),
        )

    def _with_noise(self, classes: np.ndarray) -> np.ndarray:
        """Return each group's true class followed by a stratified noise sample over all classes."""
        quantiles = (
            np.arange(_CLASS_NOISE_SAMPLES)[:, None]
            + self.random.random((_CLASS_NOISE_SAMPLES, len(classes)))
        ) / _CLASS_NOISE_SAMPLES
        noise = np.searchsorted(
            self._share_below[self._model.class_starts[1:-1]], quantiles, side="right"
        )
        return np.column_stack([classes, noise.T])


def _nce_step(
    weights: np.ndarray,
    grad_sq_sums: np.ndarray,
    predicted: np.ndarray,
    candidates: np.ndarray,
    noise_log_odds: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    """Update each group's ``candidates`` rows in ``weights``, and return the gradient with respect to ``predicted``."""
    embeddings = weights.take(candidates, axis=0)
    logit_grads = labels - _sigmoid(
        embeddings @ predicted.mT - noise_log_odds[candidates][:, :, None]
    )
    _adagrad_update(weights, grad_sq_sums, candidates, logit_grads @ predicted)
    return logit_grads.mT @ embeddings


def _adagrad_update(
    weights: np.ndarray, grad_sq_sums: np.ndarray, rows: np.ndarray, grads: np.ndarray
) -> None:
    """Sum ``grads`` over duplicate ``rows`` and apply one Adagrad ascent step to those rows of ``weights``."""
    rows = rows.ravel()
    n_pairs = weights.shape[1] // 2
    row_mask = np.zeros(len(weights), bool)
    row_mask[rows] = True
    unique_rows = np.flatnonzero(row_mask)
    row_to_index = np.empty(len(weights), np.int64)
    row_to_index[unique_rows] = np.arange(len(unique_rows))
    # Scatter-add costs the same per element for any dtype, so process each pair of floats as one complex number.
    flat_indices = (
        np.arange(len(unique_rows) * n_pairs)
        .reshape(-1, n_pairs)
        .take(row_to_index.take(rows), axis=0)
    )
    update = np.zeros((len(unique_rows), 2 * n_pairs), np.float32)
    np.add.at(
        update.ravel().view(np.complex64),
        flat_indices.ravel(),
        grads.ravel().view(np.complex64),
    )
    grad_sq_sums[unique_rows] += np.einsum("rd,rd->r", update, update)
    update *= (_LEARNING_RATE / np.sqrt(1 + grad_sq_sums[unique_rows]))[:, None]
    update += weights.take(unique_rows, axis=0)
    weights[unique_rows] = update


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _log_softmax_at(logits: np.ndarray, target_rows: np.ndarray | int) -> np.ndarray:
    """Return each column's log-softmax at its target row. Overwrites ``logits``."""
    logits -= logits.max(axis=0)
    target_logits = logits[target_rows, np.arange(logits.shape[1])]
    return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))
