"""A small convolutional network over UTF-8 bytes, in NumPy.

    bytes -> overlapping chunks -> embedding -> convolution -> max pooling per chunk -> hidden layer
          -> mean over the document's chunks -> probability

Adjacent chunks overlap by the filter width minus one byte, so every byte n-gram is seen exactly once.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillcast.llm.batches import lengths_to_offsets, concat_ranges, utf8_view

EMBEDDING, WIDTH, FILTERS, HIDDEN = 8, 4, 32, 32
STRIDE = 128
CHUNK_SIZE = STRIDE + WIDTH - 1
# Padding token ID for positions past the end of a text.
PADDING = 256
_CHUNK_BATCH_SIZE = 48


class Chunks:
    """Overlapping byte chunks for a batch of texts. Every text has at least one chunk, even if it is empty."""

    def __init__(self, texts: pa.Array):
        data, self._bounds = utf8_view(texts)
        self._windows = sliding_window_view(
            np.concatenate([data, np.zeros(CHUNK_SIZE, np.uint8)]), CHUNK_SIZE
        )
        self.counts = np.maximum(-(-np.diff(self._bounds) // STRIDE), 1)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)
        self._starts = self._bounds[self.owner] + STRIDE * concat_ranges(
            np.zeros_like(self.counts), self.counts
        )
        self._left = self._bounds[self.owner + 1] - self._starts
        # Weight chunks by length so a short final chunk contributes less than a full one.
        self.weights = np.clip(self._left, 1, STRIDE).astype(np.float32)

    def symbols(self, indices: slice | np.ndarray) -> np.ndarray:
        """Return one padded row of ``CHUNK_SIZE`` token IDs for each selected chunk."""
        valid_mask = np.arange(CHUNK_SIZE) < self._left[indices, None]
        return np.where(
            valid_mask, self._windows[self._starts[indices]], np.int16(PADDING)
        )


class Example(NamedTuple):
    """A training example: chunks from one document, their weights, and the target probability."""

    symbols: np.ndarray
    weights: np.ndarray
    target: float


class ByteNetwork(NamedTuple):
    """The model parameters, about 17 kB in total."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator, prior: float) -> "ByteNetwork":
        """Initialize a network with random filters and zero output weights, so it always predicts ``prior``."""
        params = (
            rng.normal(0, 0.5, (PADDING + 1, EMBEDDING)),
            rng.normal(0, (WIDTH * EMBEDDING) ** -0.5, (WIDTH * EMBEDDING, FILTERS)),
            np.full(FILTERS, -1.0),
            rng.normal(0, (2 / FILTERS) ** 0.5, (FILTERS, HIDDEN)),
            np.zeros(HIDDEN),
            np.zeros(HIDDEN),
            np.log([prior / (1 - prior)]),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def _convolve(self, token_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram embeddings and feature maps, both indexed by position, then chunk."""
        ngrams = self.embedding.take(
            sliding_window_view(token_ids.T, WIDTH, axis=0), axis=0
        )
        feature_maps = ngrams.reshape(-1, WIDTH * EMBEDDING) @ self.filters
        return ngrams.reshape(STRIDE, len(token_ids), -1), feature_maps.reshape(
            STRIDE, len(token_ids), FILTERS
        )

    def _activate(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(
            (pooled + self.filter_bias) @ self.hidden + self.hidden_bias, 0
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict a probability for each full text, treating null as empty. Chunks are batched to limit memory use."""
        chunks = Chunks(texts)
        logits = np.empty(len(chunks.owner))
        for start in range(0, len(logits), _CHUNK_BATCH_SIZE):
            indices = slice(start, start + _CHUNK_BATCH_SIZE)
            logits[indices] = (
                self._activate(self._convolve(chunks.symbols(indices))[1].max(axis=0))
                @ self.output
            )
        mean_logits = np.bincount(chunks.owner, logits * chunks.weights) / np.bincount(
            chunks.owner, chunks.weights
        )
        return _sigmoid(mean_logits + self.output_bias)

    def loss_and_gradient(
        self, batch: Sequence[Example]
    ) -> tuple[float, "ByteNetwork"]:
        """Return the mean cross-entropy loss of ``batch`` and its gradient with respect to each parameter."""
        token_ids = np.concatenate([example.symbols for example in batch])
        weights = np.concatenate(
            [example.weights / example.weights.sum() for example in batch]
        )
        counts = np.array([len(example.symbols) for example in batch])
        targets = np.array([example.target for example in batch], self.output.dtype)

        ngrams, feature_maps = self._convolve(token_ids)
        pooled = feature_maps.max(axis=0)
        hidden_out = self._activate(pooled)
        logits = (
            np.add.reduceat(
                hidden_out @ self.output * weights, lengths_to_offsets(counts)[:-1]
            )
            + self.output_bias
        )

        grad_logits = (_sigmoid(logits) - targets) / len(batch)
        grad_chunks = np.repeat(grad_logits, counts) * weights
        grad_hidden = grad_chunks[:, None] * self.output * (hidden_out > 0)
        grad_pooled = grad_hidden @ self.hidden.T
        # Max pooling propagates the gradient only to the argmax n-gram of each chunk and filter.
        chunk_idx = np.arange(len(token_ids))[:, None]
        max_idx = (feature_maps == pooled).argmax(axis=0)
        argmax_tokens = token_ids[
            chunk_idx[..., None], max_idx[..., None] + np.arange(WIDTH)
        ].ravel()
        grad_tokens = (grad_pooled[..., None] * self.filters.T).reshape(-1, EMBEDDING)
        gradient = ByteNetwork(
            embedding=np.stack(
                [
                    np.bincount(argmax_tokens, column, PADDING + 1)
                    for column in grad_tokens.T
                ],
                axis=1,
            ),
            filters=np.einsum("cfg,cf->gf", ngrams[max_idx, chunk_idx], grad_pooled),
            filter_bias=grad_pooled.sum(axis=0),
            hidden=(pooled + self.filter_bias).T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=grad_chunks @ hidden_out,
            output_bias=grad_logits.sum(keepdims=True),
        )
        return float(np.mean(np.logaddexp(0, logits) - targets * logits)), gradient


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _sample_chunks(
    example: Example, max_chunks: int, rng: np.random.Generator
) -> Example:
    indices = rng.permutation(len(example.symbols))[:max_chunks]
    return Example(example.symbols[indices], example.weights[indices], example.target)


def train_network(
    examples: Sequence[Example],
    steps: int,
    seed: int,
    batch_size: int = 32,
    learning_rate: float = 0.01,
) -> ByteNetwork:
    """Train the network with Adam and cosine learning rate decay, sampling a few chunks per document at each step.

    With fewer than two distinct targets, the model predicts a constant: their smoothed mean, or 0.5 with no examples.
    """
    rng = np.random.default_rng(seed)
    targets = [example.target for example in examples]
    network = ByteNetwork.untrained(rng, prior=(sum(targets) + 1) / (len(targets) + 2))
    if len(set(targets)) < 2:
        return network
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(examples), size=batch_size)
        _, gradient = network.loss_and_gradient(
            [_sample_chunks(examples[i], 6, rng) for i in batch_indices]
        )
        lr_t = (
            learning_rate
            * (0.5 + 0.5 * np.cos(np.pi * step / steps))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            network, gradient, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= lr_t * first_moment / (np.sqrt(second_moment) + 1e-6)
    return network
