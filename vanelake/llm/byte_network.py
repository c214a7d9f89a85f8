"""A small byte-level convolutional neural network implemented in NumPy.

It follows Kim, "Convolutional neural networks for sentence classification" (EMNLP 2014): an
embedding layer, filters of several widths, max pooling over each window, and a softmax.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from vanelake.llm.batches import concat_ranges

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 5)

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_PADDING_ID = 256
_EMBEDDING_SIZE = 8

# Sized so that one batch's activations fit in a CPU core's cache.
_INFERENCE_BATCH_SIZE = 32
_TRAINING_BATCH_SIZE = 64
_LEARNING_RATE = 0.02


class ByteNetwork(NamedTuple):
    """The network weights. Narrower filters are zero-padded to the maximum filter width."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        pooled = np.empty((len(windows), self.filters.shape[1]), np.float32)
        for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
            batch_slice = slice(start, start + _INFERENCE_BATCH_SIZE)
            pooled[batch_slice] = self._convolve(windows[batch_slice])[1].max(axis=0)
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Return the gradients of the mean cross-entropy loss with respect to the weights."""
        patches, activations = self._convolve(windows)
        max_positions = activations.argmax(axis=0)
        window_indices = np.arange(len(windows))[:, None]
        features, probs = self._classify(activations.max(axis=0))
        one_hot_labels = labels[:, None] == np.arange(len(self.output_bias))
        d_logits = (probs - one_hot_labels) / len(labels)
        d_pooled = (d_logits @ self.output.T) * (features > 0)
        d_patches = (d_pooled[:, :, None] * self.filters.T).reshape(-1, _EMBEDDING_SIZE)
        byte_ids = sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=1)[
            window_indices, max_positions
        ].ravel()
        return ByteNetwork(
            np.stack(
                [
                    np.bincount(byte_ids, column, _PADDING_ID + 1)
                    for column in d_patches.T
                ],
                axis=1,
            ),
            np.einsum("wfp,wf->pf", patches[max_positions, window_indices], d_pooled),
            d_pooled.sum(axis=0),
            features.T @ d_logits,
            d_logits.sum(axis=0),
        )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return input patches and activations, indexed by (position, window) for fast pooling."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        views = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::_EMBEDDING_SIZE
        ]
        patches = np.ascontiguousarray(views.swapaxes(0, 1))
        activations = patches.reshape(-1, len(self.filters)) @ self.filters
        return patches, activations.reshape(*patches.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def split_into_windows(
    texts: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into padded windows, returning them with their text indices and byte counts.

    Adjacent windows overlap so that the filters are applied at every byte position.
    """
    sizes = np.array([len(text) for text in texts], np.int64)
    n_windows = -(-sizes // WINDOW_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), n_windows)
    offsets = concat_ranges(np.zeros_like(sizes), n_windows) * WINDOW_BYTES
    remaining = sizes[text_indices] - offsets
    width = WINDOW_BYTES + _MAX_FILTER_WIDTH - 1
    content = np.frombuffer(b"".join([*texts, bytes(width)]), np.uint8)
    starts = (np.cumsum(sizes) - sizes)[text_indices] + offsets
    windows = _crop_windows(sliding_window_view(content, width)[starts], remaining)
    return windows, text_indices, np.minimum(remaining, WINDOW_BYTES)


def train_network(
    windows: np.ndarray,
    labels: np.ndarray,
    filters_per_width: int,
    steps: int,
    seed: int = 0,
) -> ByteNetwork:
    """Train a network with Adam, cropping half the windows in each batch to simulate short texts."""
    rng = np.random.default_rng(seed)
    widths = np.repeat(FILTER_WIDTHS, filters_per_width)
    filter_mask = (
        np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_SIZE)[:, None]
        < widths * _EMBEDDING_SIZE
    )
    n_classes = labels.max() + 1
    network = ByteNetwork(
        rng.normal(0, 0.5, (_PADDING_ID + 1, _EMBEDDING_SIZE)).astype("f4"),
        (rng.normal(0, 0.2, filter_mask.shape) * filter_mask).astype("f4"),
        np.zeros(len(widths), "f4"),
        rng.normal(0, 0.1, (len(widths), n_classes)).astype("f4"),
        np.zeros(n_classes, "f4"),
    )
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(windows), size=_TRAINING_BATCH_SIZE)
        lengths = rng.integers(
            _MAX_FILTER_WIDTH, WINDOW_BYTES // 2, size=_TRAINING_BATCH_SIZE
        )
        lengths[::2] = windows.shape[1]
        gradients = network.gradients(
            _crop_windows(windows[batch_indices], lengths), labels[batch_indices]
        )
        gradients.filters[~filter_mask] = 0
        step_size = (
            _LEARNING_RATE
            * (1 - step / (steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, gradient, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _crop_windows(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    length_mask = np.arange(windows.shape[1]) < lengths[:, None]
    return np.where(length_mask, windows, np.int16(_PADDING_ID))
