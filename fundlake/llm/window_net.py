"""A NumPy neural network that predicts a masked symbol from its left and right context.

The context embeddings are concatenated and fed through one hidden layer. A two-level hierarchical softmax predicts
a class and then a member of it (Goodman, 2001), giving exact normalisation at the square root of the usual cost.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from fundlake.llm.batches import Ragged, sizes_to_offsets, concat_ranges
from fundlake.llm.training import Adam

NUM_CLASSES = 32
SYMBOLS_PER_CLASS = 32
NUM_SYMBOLS = NUM_CLASSES * SYMBOLS_PER_CLASS

# Padding for context windows that extend past a document boundary.
PAD_SYMBOL = NUM_SYMBOLS

CONTEXT_RADIUS = 2
CONTEXT_OFFSETS = np.array([*range(-CONTEXT_RADIUS, 0), *range(1, CONTEXT_RADIUS + 1)])
EMBEDDING_DIM = 12
HIDDEN_DIM = 32

TRAINING_BATCH_SIZE = 1024
SCORING_BATCH_SIZE = 8192
LEARNING_RATE = 0.02


def _pad_documents(documents: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Pad both ends of each document. Return the padded array and the positions of the original symbols in it."""
    padded = np.insert(
        documents.values, np.repeat(documents.offsets, CONTEXT_RADIUS), PAD_SYMBOL
    )
    return padded, concat_ranges(
        sizes_to_offsets(documents.sizes + CONTEXT_RADIUS)[:-1] + CONTEXT_RADIUS,
        documents.sizes,
    )


def _log_softmax_with_gradient(
    logits: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the target log probabilities and the loss gradient, overwriting ``logits`` (one column per example)."""
    example_indices = np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits[targets, example_indices]
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    logits /= sum_exp
    logits[targets, example_indices] -= 1
    return target_logits - np.log(sum_exp), logits


def _iter_class_slices(symbols: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield the id and slice of each class present in the sorted ``symbols``."""
    bounds = np.searchsorted(
        symbols, np.arange(NUM_CLASSES + 1) * SYMBOLS_PER_CLASS
    ).tolist()
    return (
        (class_id, slice(low, high))
        for class_id, (low, high) in enumerate(pairwise(bounds))
        if low < high
    )


class _ForwardPass(NamedTuple):
    inputs: np.ndarray
    hidden: np.ndarray
    log_probabilities: np.ndarray
    class_errors: np.ndarray
    member_errors: np.ndarray


class WindowNet(NamedTuple):
    """The weights and biases of each layer."""

    embeddings: np.ndarray
    hidden_weights: np.ndarray
    hidden_biases: np.ndarray
    class_weights: np.ndarray
    class_biases: np.ndarray
    member_weights: np.ndarray
    member_biases: np.ndarray

    @classmethod
    def unigram(cls, counts: np.ndarray, seed: int) -> "WindowNet":
        """Initialise an untrained network that predicts the unigram distribution with add-one smoothing."""
        rng = np.random.default_rng(seed)
        input_dim = len(CONTEXT_OFFSETS) * EMBEDDING_DIM
        smoothed_counts = counts.reshape(NUM_CLASSES, SYMBOLS_PER_CLASS, 1) + 1.0
        layers = (
            rng.normal(0, 0.3, (NUM_SYMBOLS + 1, EMBEDDING_DIM)),
            rng.normal(0, input_dim**-0.5, (input_dim, HIDDEN_DIM)),
            np.zeros(HIDDEN_DIM),
            np.zeros((NUM_CLASSES, HIDDEN_DIM)),
            np.log(smoothed_counts.sum(axis=1) / smoothed_counts.sum()),
            np.zeros((NUM_CLASSES, SYMBOLS_PER_CLASS, HIDDEN_DIM)),
            np.log(smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)),
        )
        return cls(*(layer.astype(np.float32) for layer in layers))

    def flat(self) -> np.ndarray:
        """Flatten all parameters into one vector."""
        return np.concatenate([layer.ravel() for layer in self])

    def with_flat(self, vector: np.ndarray) -> "WindowNet":
        """Return a network of the same shape with its parameters copied from ``vector``."""
        parts = np.split(
            vector.astype(np.float32), np.cumsum([layer.size for layer in self])[:-1]
        )
        return WindowNet(
            *(part.reshape(layer.shape) for part, layer in zip(parts, self))
        )

    def _forward(self, windows: np.ndarray, symbols: np.ndarray) -> _ForwardPass:
        inputs = self.embeddings.take(windows, axis=0).reshape(len(windows), -1)
        hidden = np.tanh(inputs @ self.hidden_weights + self.hidden_biases)
        member_logits = np.empty((SYMBOLS_PER_CLASS, len(symbols)), hidden.dtype)
        for class_id, span in _iter_class_slices(symbols):
            member_logits[:, span] = (
                self.member_weights[class_id] @ hidden[span].T
                + self.member_biases[class_id]
            )
        class_log_probs, class_errors = _log_softmax_with_gradient(
            self.class_weights @ hidden.T + self.class_biases,
            symbols // SYMBOLS_PER_CLASS,
        )
        member_log_probs, member_errors = _log_softmax_with_gradient(
            member_logits, symbols % SYMBOLS_PER_CLASS
        )
        return _ForwardPass(
            inputs,
            hidden,
            class_log_probs + member_log_probs,
            class_errors,
            member_errors,
        )

    def gradients(self, windows: np.ndarray, symbols: np.ndarray) -> "WindowNet":
        """Compute gradients of the total negative log-likelihood of the sorted ``symbols`` given their windows."""
        forward = self._forward(windows, symbols)
        grads = WindowNet(*map(np.zeros_like, self))
        grads.class_weights[:] = forward.class_errors @ forward.hidden
        grads.class_biases[:, 0] = forward.class_errors.sum(axis=1)
        hidden_grad = forward.class_errors.T @ self.class_weights
        for class_id, span in _iter_class_slices(symbols):
            errors = forward.member_errors[:, span]
            grads.member_weights[class_id] = errors @ forward.hidden[span]
            grads.member_biases[class_id, :, 0] = errors.sum(axis=1)
            hidden_grad[span] += errors.T @ self.member_weights[class_id]
        hidden_grad *= 1 - forward.hidden**2
        grads.hidden_weights[:], grads.hidden_biases[:] = (
            forward.inputs.T @ hidden_grad,
            hidden_grad.sum(axis=0),
        )
        flat_indices = windows.reshape(-1, 1).astype(
            np.int64
        ) * EMBEDDING_DIM + np.arange(EMBEDDING_DIM)
        np.add.at(
            grads.embeddings.ravel(),
            flat_indices.ravel(),
            (hidden_grad @ self.hidden_weights.T).ravel(),
        )
        return grads

    def trained(
        self, documents: Ragged, steps: int, seed: tuple[int, ...]
    ) -> "WindowNet":
        """Return a copy trained for ``steps`` steps. Masked positions are sampled without replacement until exhausted."""
        net = self.with_flat(self.flat())
        padded, positions = _pad_documents(documents)
        batches = np.resize(
            np.random.default_rng(seed).permutation(positions),
            (steps, TRAINING_BATCH_SIZE),
        )
        optimiser = Adam(net)
        for step, indices in enumerate(batches):
            indices = indices[np.argsort(padded[indices], kind="stable")]
            optimiser.step(
                net.gradients(
                    padded[indices[:, None] + CONTEXT_OFFSETS], padded[indices]
                ),
                LEARNING_RATE * (1 - step / steps),
            )
        return net

    def log_probabilities(self, documents: Ragged) -> np.ndarray:
        """Return the log probability of each symbol when only that symbol is masked."""
        padded, positions = _pad_documents(documents)
        result = np.empty(len(positions))
        for start in range(0, len(positions), SCORING_BATCH_SIZE):
            order = start + np.argsort(
                documents.values[start : start + SCORING_BATCH_SIZE], kind="stable"
            )
            indices = positions[order]
            result[order] = self._forward(
                padded.take(indices[:, None] + CONTEXT_OFFSETS), padded[indices]
            ).log_probabilities
        return result
