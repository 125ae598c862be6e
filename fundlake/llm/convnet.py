"""A convolutional text classifier in NumPy (Kim, 2014): hashed embeddings, several filter widths, max pooling.

Each word is embedded using two hashes of the full word and one per prefix. This avoids storing a vocabulary,
reduces the impact of collisions and lets inflected forms share weights. Embeddings have a learned channel and a
fixed channel. The fixed channel holds the positive-class log-odds ratio of each hash and of the bigram ending at
the word. Without it, max pooling would have to find the few discriminative words in a long text by chance.

Pooling keeps each filter's top k activations (k-max pooling, Kalchbrenner et al., 2014), so the output layer can
distinguish a single word that resembles an insult from several such words.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fundlake.llm.batches import (
    Ragged,
    view_text_buffer,
    hash_words,
    sizes_to_offsets,
    mix64,
    slice_by_size,
    split_words,
)
from fundlake.llm.training import Adam, sigmoid

NUM_BUCKETS = 1 << 18
PREFIX_LENGTHS = (4, 6)
NUM_HASHES = 2 + len(PREFIX_LENGTHS)
FIXED_DIMS = NUM_HASHES + 1
LEARNED_DIMS = 4
KERNEL_WIDTHS = (1, 2, 3)
NUM_FILTERS = 8
POOL_TOP_K = 3

# Additive smoothing: the pseudocount of texts per bucket, split according to the class prior.
SMOOTHING = 4.0

TRAINING_STEPS = 300
BATCH_SIZE = 32
LEARNING_RATE = 0.02
EMBEDDING_LEARNING_RATE = 0.02

# Number of positions convolved at a time during inference, regardless of text length.
BLOCK_WORDS = 1 << 14

# Non-ASCII punctuation to trim from both ends of a word.
UNICODE_PUNCTUATION = "«»‹›„“”‚‘’¡¿…–—、。，！？"


@dataclass(frozen=True)
class Tokens:
    """Texts encoded as word ids and padded on both sides with id 0, plus each word's hash ``buckets``.

    Bucket 0 is reserved for padding. Bigrams use a separate range of buckets.
    """

    texts: Ragged
    buckets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize texts into lowercase words, splitting on whitespace and punctuation."""
        text_bytes = view_text_buffer(texts)
        translation_table = np.arange(256, dtype=np.uint8)
        translation_table[list(string.punctuation.encode())] = ord(" ")
        cleaned_texts = (
            Ragged(translation_table.take(text_bytes.values), text_bytes.offsets)
            .to_binary()
            .view(pa.large_string())
        )
        word_ids, vocabulary = split_words(cleaned_texts)
        vocabulary = pc.utf8_lower(pc.utf8_trim(vocabulary, UNICODE_PUNCTUATION))
        hashes = [hash_words(vocabulary)] * 2
        for prefix_length in PREFIX_LENGTHS:
            prefixes = pc.utf8_slice_codeunits(
                vocabulary, 0, prefix_length
            ).dictionary_encode()
            hashes.append(hash_words(prefixes.dictionary)[prefixes.indices.to_numpy()])
        buckets = (
            mix64(np.column_stack(hashes) + np.arange(NUM_HASHES, dtype=np.uint64))
            % (NUM_BUCKETS - 1)
            + 1
        )
        pad_width = max(KERNEL_WIDTHS) - 1
        boundaries = np.concatenate([word_ids.offsets[:-1], word_ids.offsets[1:]])
        padded = Ragged(
            np.insert(word_ids.values + 1, np.repeat(boundaries, pad_width), 0),
            sizes_to_offsets(word_ids.sizes + 2 * pad_width),
        )
        return cls(
            padded,
            np.vstack([np.zeros(NUM_HASHES, np.int32), buckets.astype(np.int32)]),
        )

    @classmethod
    def of_many(cls, texts: pa.ChunkedArray) -> "Tokens":
        """Tokenize a large input in slices, offsetting each slice's word ids past those of earlier slices."""
        chunks = [
            cls.of(texts[rows].combine_chunks())
            for rows in slice_by_size(pc.binary_length(texts).to_numpy())
        ]
        id_offsets = sizes_to_offsets([len(chunk.buckets) for chunk in chunks]).tolist()
        word_ids = np.concatenate(
            [
                chunk.texts.values + id_offset
                for chunk, id_offset in zip(chunks, id_offsets)
            ]
        )
        sizes = np.concatenate([chunk.texts.sizes for chunk in chunks])
        return cls(
            Ragged(word_ids, sizes_to_offsets(sizes)),
            np.vstack([chunk.buckets for chunk in chunks]),
        )

    def take(self, rows: np.ndarray) -> "Tokens":
        """Select texts by row index."""
        return Tokens(self.texts.take(rows), self.buckets)

    def positions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all word ids, right-padded for the final windows, and the bucket of the bigram ending at each."""
        word_ids = np.pad(self.texts.values, (0, max(KERNEL_WIDTHS) - 1))
        current = self.buckets[word_ids, 0]
        previous = np.roll(self.buckets[word_ids, 1], 1)
        return word_ids, np.where(
            (current > 0) & (previous > 0), NUM_BUCKETS + (current ^ previous), 0
        )

    def texts_per_bucket(self, rows: np.ndarray) -> np.ndarray:
        """Compute each bucket's document frequency over the given rows."""
        counts = np.zeros(2 * NUM_BUCKETS, np.float32)
        for row in rows:
            word_ids, bigram_buckets = self.take(np.array([row])).positions()
            counts[np.append(self.buckets[word_ids], bigram_buckets)] += 1
        return counts


def _log_odds_ratios(
    pos_counts: np.ndarray, neg_counts: np.ndarray, pos_rate: float
) -> np.ndarray:
    """Compute each bucket's smoothed log-odds of the positive class, relative to the class prior."""
    odds_ratios = (np.maximum(pos_counts, 0) / pos_rate + SMOOTHING) / (
        np.maximum(neg_counts, 0) / (1 - pos_rate) + SMOOTHING
    )
    return np.append(0, np.log(odds_ratios[1:])).astype(np.float32)


def _convolve(
    kernel: np.ndarray, embeddings: np.ndarray, num_positions: int
) -> np.ndarray:
    """Apply a 1D convolution and return activations with shape (filters, positions)."""
    return sum(
        weights @ embeddings[shift : shift + num_positions].T
        for shift, weights in enumerate(kernel)
    )


def _top_k_positions(activations: np.ndarray) -> np.ndarray:
    """Return the positions of each filter's top k activations, with shape (k, filters) and the largest last."""
    remaining, positions = activations.copy(), []
    for _ in range(POOL_TOP_K):
        positions.append(remaining.argmax(axis=1))
        remaining[np.arange(len(remaining)), positions[-1]] = -np.inf
    return np.array(positions[::-1])


@dataclass(frozen=True)
class ConvNet:
    """A text CNN with fixed and learned embedding tables, one kernel per width, filter biases and an output layer."""

    evidence: np.ndarray
    learned: np.ndarray
    kernels: list[np.ndarray]
    biases: np.ndarray
    output: np.ndarray
    intercept: np.ndarray

    def _learned(self, buckets: np.ndarray) -> np.ndarray:
        return sum(self.learned.take(column, axis=0) for column in buckets.T)

    def _responses(self, embeddings: np.ndarray) -> np.ndarray:
        """Compute filter activations. Skip the trailing windows, which like each text's first are all padding."""
        return np.vstack(
            [
                _convolve(kernel, embeddings, len(embeddings) - max(KERNEL_WIDTHS) + 1)
                for kernel in self.kernels
            ]
        )

    def _blocks(self, tokens: Tokens) -> Iterator[tuple[int, np.ndarray]]:
        """Convolve block by block, yielding the row index and activations of each text that overlaps the block."""
        embedding_table = np.hstack(
            [
                np.pad(self.evidence[tokens.buckets], ((0, 0), (0, 1))),
                self._learned(tokens.buckets),
            ]
        )
        (word_ids, bigram_buckets), offsets = tokens.positions(), tokens.texts.offsets
        for start in range(0, offsets[-1], BLOCK_WORDS):
            block = slice(start, start + BLOCK_WORDS + max(KERNEL_WIDTHS) - 1)
            embeddings = embedding_table.take(word_ids[block], axis=0)
            embeddings[:, NUM_HASHES] = self.evidence.take(bigram_buckets[block])
            activations = self._responses(embeddings)
            for row in np.flatnonzero(
                (offsets[1:] > start) & (offsets[:-1] < start + BLOCK_WORDS)
            ):
                yield row, activations[
                    :, max(offsets[row] - start, 0) : offsets[row + 1] - start
                ]

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Predict the positive-class probability of each text, without truncation."""
        top_k = np.full((len(texts), len(self.biases), POOL_TOP_K), -np.inf, np.float32)
        for row, activations in self._blocks(Tokens.of(texts)):
            top_k[row] = np.partition(
                np.hstack([top_k[row], activations]), -POOL_TOP_K
            )[:, -POOL_TOP_K:]
        pooled = np.maximum(np.sort(top_k).swapaxes(1, 2) + self.biases, 0)
        return pa.array(
            sigmoid(
                (pooled * self.output).sum(axis=(1, 2), dtype=np.float64)
                + self.intercept
            )
        )

    def _learn(
        self,
        batch: Tokens,
        labels: np.ndarray,
        log_odds: np.ndarray,
        optimiser: Adam,
        lr_scale: float,
    ) -> None:
        """Take one gradient step on the logistic loss. Only windows selected by k-max pooling get a gradient."""
        texts, (word_ids, bigram_buckets) = batch.texts, batch.positions()
        buckets = batch.buckets.take(word_ids, axis=0)
        label_offsets = (
            np.pad(np.repeat(labels, texts.sizes), (0, max(KERNEL_WIDTHS) - 1))[:, None]
            * log_odds.shape[1]
        )
        embeddings = np.hstack(
            [
                log_odds.take(
                    label_offsets + np.column_stack([buckets, bigram_buckets])
                ),
                self._learned(buckets),
            ]
        )
        activations = self._responses(embeddings)
        top_positions = np.array(
            [
                start + _top_k_positions(activations[:, start:end])
                for start, end in pairwise(texts.offsets)
            ]
        )
        pooled = np.maximum(
            activations[np.arange(len(self.biases)), top_positions] + self.biases, 0
        )

        error = (
            sigmoid(np.tensordot(pooled, self.output) + self.intercept) - labels
        ).astype(np.float32)
        top_positions = np.vstack(top_positions)
        activation_grads = np.vstack(error[:, None, None] * self.output * (pooled > 0))
        kernel_grads = []
        for kernel, positions, grads in zip(
            self.kernels,
            np.hsplit(top_positions, len(KERNEL_WIDTHS)),
            np.hsplit(activation_grads, len(KERNEL_WIDTHS)),
        ):
            windows = positions + np.arange(len(kernel))[:, None, None]
            kernel_grads.append(np.einsum("tf,wtfd->wfd", grads, embeddings[windows]))
            embedding_grads = np.einsum(
                "tf,wfd->wtfd", grads, kernel[:, :, FIXED_DIMS:]
            )
            np.subtract.at(
                self.learned,
                buckets[windows],
                lr_scale * EMBEDDING_LEARNING_RATE * embedding_grads[:, :, :, None],
            )
        self.learned[0] = 0
        output_grads = np.tensordot(error, pooled, 1), error.sum(keepdims=True)
        optimiser.step(
            [*kernel_grads, activation_grads.sum(axis=0), *output_grads],
            lr_scale * LEARNING_RATE,
        )

    @classmethod
    def _untrained(cls, rng: np.random.Generator) -> "ConvNet":
        """Initialise a model with half of each kernel's filters sensitive to word log-odds and one to bigram log-odds."""
        kernels = [
            rng.normal(0, 0.15, (width, NUM_FILTERS, FIXED_DIMS + LEARNED_DIMS)).astype(
                np.float32
            )
            for width in KERNEL_WIDTHS
        ]
        for kernel in kernels:
            kernel[:, : NUM_FILTERS // 2, :NUM_HASHES] += 1 / (NUM_HASHES * len(kernel))
            kernel[:, NUM_FILTERS // 2, NUM_HASHES] += 1 / len(kernel)
        return cls(
            evidence=np.zeros(2 * NUM_BUCKETS, np.float32),
            learned=np.zeros((NUM_BUCKETS, LEARNED_DIMS), np.float32),
            kernels=kernels,
            biases=np.zeros(len(KERNEL_WIDTHS) * NUM_FILTERS, np.float32),
            output=np.zeros((POOL_TOP_K, len(KERNEL_WIDTHS) * NUM_FILTERS), np.float32),
            intercept=np.float32([-10]),
        )

    @classmethod
    def train(
        cls, tokens: Tokens, labels: np.ndarray, rows: np.ndarray, seed: int
    ) -> "ConvNet":
        """Train on the given rows with class-balanced batches. If either class is missing, all scores are near 0."""
        rng = np.random.default_rng(seed)
        model = cls._untrained(rng)
        rows_by_class = [rows[labels[rows] == label] for label in (0, 1)]
        if not all(map(len, rows_by_class)):
            return model

        neg_counts, pos_counts = map(tokens.texts_per_bucket, rows_by_class)
        pos_rate = len(rows_by_class[1]) / len(rows)
        model.evidence[:], model.output[:], model.intercept[:] = (
            _log_odds_ratios(pos_counts, neg_counts, pos_rate),
            0.1 / POOL_TOP_K,
            -2,
        )
        # Use leave-one-out log-odds to avoid target leakage: as at inference, a text's own counts are excluded.
        loo_log_odds = np.array(
            [
                _log_odds_ratios(pos_counts, neg_counts - 1, pos_rate),
                _log_odds_ratios(pos_counts - 1, neg_counts, pos_rate),
            ]
        )
        optimiser = Adam([*model.kernels, model.biases, model.output, model.intercept])
        for step in range(TRAINING_STEPS):
            batch_rows = np.concatenate(
                [
                    rng.choice(class_rows, BATCH_SIZE // 2)
                    for class_rows in rows_by_class
                ]
            )
            batch = Tokens(tokens.texts.take(batch_rows), tokens.buckets)
            model._learn(
                batch,
                labels[batch_rows],
                loo_log_odds,
                optimiser,
                1 - step / TRAINING_STEPS,
            )
        return model
