"""A log-bilinear trigram language model, trained by noise-contrastive estimation (NCE).

The model (Mnih and Teh, 2012) predicts a vector as the sum of the two context token embeddings,
each multiplied by a position matrix. The vector's last component is fixed at 1, so the last
component of an output embedding acts as a bias. The output is a class-factored softmax: one over
classes of consecutive tokens, and one over the tokens in the target class. Both are small enough to
be normalised exactly for every prediction.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise
from math import isqrt

import numpy as np

from siltworks.llm.arrays import sigmoid

BATCH_TOKENS = 4_096
# Tokens in a group share their noise samples, so they can be scored in one matrix product.
GROUP_TOKENS = 32
NOISE_SAMPLES = 8
LEARNING_RATE = 0.2
# Initial value of Adagrad's squared-gradient accumulator, which damps updates for rare tokens.
INITIAL_ACCUMULATOR = 1.0
# Number of tokens sorted by class at a time during scoring, and the smaller matmul batch size.
SORTED_TOKENS, PRODUCT_TOKENS = 1 << 16, 512


@dataclass(frozen=True)
class ModelShape:
    """Model dimensions. All parameters are rows of a single table so they can be averaged."""

    tokens: int
    dimensions: int

    @property
    def class_size(self) -> int:
        return isqrt(self.tokens - 1) + 1

    def class_outputs(self, tokens: np.ndarray | int) -> np.ndarray | int:
        """Return the output embedding index of each token's class."""
        return self.tokens + tokens // self.class_size

    def initial(self) -> np.ndarray:
        """Return initial parameters whose predictions are close to the unigram distribution."""
        num_rows = (
            self.tokens + 2 * self.dimensions + self.class_outputs(self.tokens - 1) + 1
        )
        table = (
            np.random.default_rng(0)
            .normal(0, 0.05, (num_rows, self.dimensions))
            .astype(np.float32)
        )
        _, positions, outputs = self.split(table)
        positions += np.eye(self.dimensions, dtype=np.float32) / 2
        outputs[:, -1] = 0
        return table

    def split(self, table: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return views of the input embeddings, position matrices and output embeddings.

        An output's score is a learned offset added to its log frequency.
        """
        dim = self.dimensions
        inputs, positions, outputs = np.split(
            table, [self.tokens, self.tokens + 2 * dim]
        )
        return inputs, positions.reshape(2, dim, dim), outputs


def train(
    shape: ModelShape,
    table: np.ndarray,
    frequencies: np.ndarray,
    examples: Iterable[np.ndarray],
    rng: np.random.Generator,
) -> int:
    """Update `table` in place with Adagrad and return the number of tokens processed.

    Each array in `examples` has three rows: the two context tokens, oldest first, and the target
    token. Noise tokens are sampled according to `frequencies`.
    """
    accumulator = np.full_like(table, INITIAL_ACCUMULATOR)
    cdf = np.cumsum(frequencies)
    tokens_seen = 0
    for trigrams in examples:
        count = trigrams.shape[1]
        order = np.resize(
            rng.permutation(count), -(-count // GROUP_TOKENS) * GROUP_TOKENS
        )
        for start in range(0, len(order), BATCH_TOKENS):
            batch = trigrams.take(order[start : start + BATCH_TOKENS], axis=1)
            draws = rng.random((batch.shape[1] // GROUP_TOKENS, NOISE_SAMPLES))
            noise = np.searchsorted(cdf[:-1], draws, "right")
            rows, gradient = contrastive_gradient(shape, table, batch, noise)
            accumulator[rows] = sum_squares = (
                accumulator.take(rows, axis=0) + gradient * gradient
            )
            table[rows] = table.take(rows, axis=0) - LEARNING_RATE * gradient / np.sqrt(
                sum_squares
            )
        tokens_seen += count
    return tokens_seen


def _predict_vectors(contexts: np.ndarray, positions: np.ndarray) -> np.ndarray:
    vectors = contexts[0] @ positions[0]
    vectors += contexts[1] @ positions[1]
    vectors[:, -1] = 1
    return vectors


def contrastive_gradient(
    shape: ModelShape, table: np.ndarray, batch: np.ndarray, noise: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the `table` rows used by a batch and their NCE loss gradients.

    The loss is the logistic loss of discriminating each target token, and its class, from its
    group's `noise` samples. The frequency term appears in both the model score and the noise
    probability, so it cancels out.
    """
    inputs, positions, outputs = shape.split(table)
    (num_groups, num_samples), dim = noise.shape, shape.dimensions
    targets = np.stack((batch[2], shape.class_outputs(batch[2])))
    noise = np.hstack((noise, shape.class_outputs(noise)))
    log_k = np.float32(np.log(num_samples))
    contexts = inputs.take(batch[:2], axis=0)
    predicted = _predict_vectors(contexts, positions)
    grouped = predicted.reshape(num_groups, -1, dim)
    target_vectors = outputs.take(targets, axis=0)
    noise_vectors = outputs.take(noise, axis=0)
    target_error = (
        sigmoid(np.einsum("nd,tnd->tn", predicted, target_vectors) - log_k)[:, :, None]
        - 1
    )
    noise_error = sigmoid(grouped @ noise_vectors.mT - log_k)

    grad_predicted = (target_error * target_vectors).sum(axis=0) + (
        noise_error @ noise_vectors
    ).reshape(-1, dim)
    grad_predicted[:, -1] = 0
    output_offset = len(table) - len(outputs)
    return _sum_by_row(
        len(table),
        (batch[:2], grad_predicted @ positions.mT),
        (np.arange(len(inputs), output_offset), contexts.mT @ grad_predicted),
        (output_offset + targets, target_error * predicted),
        (output_offset + noise, noise_error.mT @ grouped),
    )


def _sum_by_row(
    size: int, *updates: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate (row indices, vectors) pairs into the distinct rows and their summed vectors."""
    rows = np.concatenate([indices.ravel() for indices, _ in updates])
    vectors = np.concatenate(
        [values.reshape(indices.size, -1) for indices, values in updates]
    )
    is_used = np.bincount(rows, minlength=size) > 0
    unique_rows = np.flatnonzero(is_used)
    inverse = np.cumsum(is_used)[rows] - 1
    totals = np.zeros((vectors.shape[1], len(unique_rows)), vectors.dtype)
    for total, column in zip(totals, vectors.T, strict=True):
        np.add.at(total, inverse, column)
    return unique_rows, np.ascontiguousarray(totals.T)


@dataclass(frozen=True)
class LogBilinear:
    """A trained model and the unigram frequencies that its scores are relative to."""

    table: np.ndarray
    frequencies: np.ndarray

    def log_probabilities(self, trigrams: np.ndarray) -> np.ndarray:
        """Return each target token's natural log probability. See `train` for the input layout."""
        chunks = np.split(
            trigrams, range(SORTED_TOKENS, trigrams.shape[1], SORTED_TOKENS), axis=1
        )
        return np.minimum(
            np.concatenate([self._by_class(chunk) for chunk in chunks]), 0
        )

    def _by_class(self, trigrams: np.ndarray) -> np.ndarray:
        shape = ModelShape(len(self.frequencies), self.table.shape[1])
        inputs, positions, outputs = shape.split(self.table)
        class_bounds = [*range(0, shape.tokens, shape.class_size), shape.tokens]
        order = np.argsort(trigrams[2])
        targets = trigrams[2, order]
        frequencies = self.frequencies.astype(np.float32)
        predicted = _predict_vectors(
            inputs.take(trigrams[:2, order], axis=0), positions
        )

        class_vectors = outputs[shape.tokens :]
        class_freqs = np.add.reduceat(frequencies, class_bounds[:-1])
        log_probs = _log_softmax(
            predicted, class_vectors, class_freqs, targets // shape.class_size
        )
        spans = pairwise(np.searchsorted(targets, class_bounds))
        for (first, last), (start, end) in zip(
            pairwise(class_bounds), spans, strict=True
        ):
            members = (outputs[first:last], frequencies[first:last])
            span = slice(start, end)
            log_probs[span] += _log_softmax(
                predicted[span], *members, targets[span] - first
            )
        result = np.empty_like(log_probs)
        result[order] = log_probs
        return result


def _log_softmax(
    predicted: np.ndarray,
    outputs: np.ndarray,
    frequencies: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Return each target's log probability under a frequency-weighted softmax over `outputs`."""
    normalizers = np.empty(len(targets), np.float32)
    for start in range(0, len(targets), PRODUCT_TOKENS):
        scores = predicted[start : start + PRODUCT_TOKENS] @ outputs.T
        normalizers[start : start + PRODUCT_TOKENS] = (
            np.exp(scores, out=scores) @ frequencies
        )
    target_scores = np.einsum("nd,nd->n", predicted, outputs.take(targets, axis=0))
    return target_scores + np.log(frequencies[targets] / normalizers)
