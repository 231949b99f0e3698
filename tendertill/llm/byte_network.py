"""A small convolutional network over raw bytes, and its training step.

Each text is split into overlapping chunks, and every filter is convolved and max-pooled over each
chunk. The mean and maximum of those activations across all chunks feed one logistic unit.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tendertill.llm.characters import offsets
from tendertill.runtime import register_module_by_value

register_module_by_value(__name__)

CHUNK_BYTES = 128
CHUNK_OVERLAP = 8
FILTERS = 32
FILTER_BYTES = 4

# This byte never occurs in UTF-8.
_PADDING = b"\xff"
# Convolution batch size, small enough that the activations stay in CPU cache.
_CHUNKS_PER_BATCH = 24


class ByteNetwork(NamedTuple):
    """Model weights. ``filters[k, b]`` holds each filter's weight for byte ``b`` at index ``k``."""

    filters: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialize random filters and a zero output layer, so every prediction is 0.5."""
        filters = rng.normal(0, 0.1, (FILTER_BYTES, 256, FILTERS)).astype(np.float32)
        return cls(filters, np.zeros((2, FILTERS)), np.zeros(1))

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        chunks, bounds = chunk_texts(texts)
        pooled = np.concatenate(
            [self._responses(batch).max(axis=0) for batch in _batch_chunks(chunks)]
        )
        return self._decide(_mean_max_pool(np.maximum(pooled, 0), bounds))

    def gradient(self, texts: Sequence[bytes], labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean cross-entropy loss with respect to every weight."""
        chunks, bounds = chunk_texts(texts)
        argmax = np.concatenate(
            [self._responses(batch).argmax(axis=0) for batch in _batch_chunks(chunks)]
        )
        width, _, n_filters = self.filters.shape
        windows = np.stack(
            [np.take_along_axis(chunks, argmax + k, axis=1) for k in range(width)]
        )
        weight_indices = np.arange(width)[:, None, None], windows, np.arange(n_filters)
        pooled = np.maximum(self.filters[weight_indices].sum(axis=0), 0)
        features = _mean_max_pool(pooled, bounds)
        error = (self._decide(features) - labels) / len(labels)

        n_chunks = np.diff(bounds)
        text_ids = np.repeat(np.arange(len(texts)), n_chunks)
        is_max = pooled == features[text_ids, 1]
        max_pool_grad = (
            is_max / np.add.reduceat(is_max, bounds[:-1], dtype=np.int64)[text_ids]
        )
        pooled_grad = (
            self.readout[0] / n_chunks[text_ids, None] + self.readout[1] * max_pool_grad
        )
        filter_grad = np.zeros(self.filters.shape)
        np.add.at(
            filter_grad,
            weight_indices,
            (pooled > 0) * pooled_grad * error[text_ids, None],
        )
        return ByteNetwork(
            filter_grad, np.tensordot(error, features, 1), error.sum(keepdims=True)
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Convolve one-hot bytes, returning activations indexed by position, chunk and filter."""
        columns = chunks.T.astype(np.intp)
        n_positions = CHUNK_BYTES - len(self.filters) + 1
        activations = self.filters[0].take(columns[:n_positions], axis=0)
        for k in range(1, len(self.filters)):
            activations += self.filters[k].take(columns[k : k + n_positions], axis=0)
        return activations

    def _decide(self, features: np.ndarray) -> np.ndarray:
        logits = (features * self.readout).sum(axis=(1, 2)) + self.bias
        return 0.5 + 0.5 * np.tanh(logits / 2)


def chunk_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte matrix with one row per chunk, and the starting row offset of each text.

    The last chunk is aligned to the end of its text. Only texts shorter than one chunk are padded.
    """
    padded = [text.ljust(CHUNK_BYTES, _PADDING) for text in texts]
    byte_offsets = offsets([len(text) for text in padded])
    stride = CHUNK_BYTES - CHUNK_OVERLAP
    starts = [
        np.append(np.arange(start, end - CHUNK_BYTES, stride), end - CHUNK_BYTES)
        for start, end in zip(byte_offsets, byte_offsets[1:])
    ]
    windows = sliding_window_view(
        np.frombuffer(b"".join(padded), np.uint8), CHUNK_BYTES
    )
    return windows[np.concatenate(starts)], offsets(
        [len(chunk_starts) for chunk_starts in starts]
    )


def _batch_chunks(chunks: np.ndarray) -> list[np.ndarray]:
    return [
        chunks[i : i + _CHUNKS_PER_BATCH]
        for i in range(0, len(chunks), _CHUNKS_PER_BATCH)
    ]


def _mean_max_pool(pooled: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the mean and maximum of the chunk activations for each text."""
    means = (
        np.add.reduceat(pooled, bounds[:-1], dtype=np.float64)
        / np.diff(bounds)[:, None]
    )
    return np.stack([means, np.maximum.reduceat(pooled, bounds[:-1])], axis=1)
