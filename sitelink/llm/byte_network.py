"""A CNN classifier for byte windows, with multiple filter widths, max pooling and a softmax output.

The architecture follows Kim, "Convolutional Neural Networks for Sentence Classification"
(EMNLP 2014), but operates on bytes, so it needs no vocabulary and supports any writing system.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from sitelink.llm.batches import concatenate_ranges

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 5)
EMBEDDING_SIZE = 8

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# Windows overlap so that each filter is applied exactly once at every byte position.
_STRIDE = WINDOW_BYTES - _MAX_FILTER_WIDTH + 1
_WINDOWS_PER_STEP = 64
_LEARNING_RATE = 0.02


def split_into_windows(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-padded, ASCII-lowercased windows covering all texts, and each window's source text index."""
    window_counts = -(-np.diff(offsets) // _STRIDE)
    text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    starts = offsets[text_indices] + _STRIDE * concatenate_ranges(
        np.zeros_like(window_counts), window_counts
    )
    padded = np.frombuffer(data.tobytes().lower() + bytes(WINDOW_BYTES), np.uint8)
    windows = sliding_window_view(padded, WINDOW_BYTES)[starts]
    return _truncate_windows(windows, offsets[text_indices + 1] - starts), text_indices


@dataclass(frozen=True)
class ByteNetwork:
    embedding: np.ndarray
    # One column per filter, zero-padded to the maximum width so that one matrix multiplication covers all widths.
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def train(
        cls,
        windows: np.ndarray,
        labels: np.ndarray,
        filters_per_width: int,
        steps: int,
        seed: int = 0,
    ) -> ByteNetwork:
        """Minimize cross-entropy with Adam. About a quarter of the windows are truncated to simulate short texts."""
        rng = np.random.default_rng(seed)
        widths = np.repeat(FILTER_WIDTHS, filters_per_width)
        filter_mask = (
            np.arange(_MAX_FILTER_WIDTH * EMBEDDING_SIZE)[:, None]
            < widths * EMBEDDING_SIZE
        )

        def init_weights(scale: float, *shape: int) -> np.ndarray:
            return scale * rng.standard_normal(shape, np.float32)

        n_classes = labels.max() + 1
        weights = [
            init_weights(0.3, 256, EMBEDDING_SIZE),
            init_weights(0.2, *filter_mask.shape) * filter_mask,
            init_weights(0.0, len(widths)),
            init_weights(0.1, len(widths), n_classes),
            init_weights(0.0, n_classes),
        ]
        network = cls(*weights)
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in weights] for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch_indices = rng.integers(len(windows), size=_WINDOWS_PER_STEP)
            batch = _truncate_windows(
                windows[batch_indices],
                rng.integers(
                    _MAX_FILTER_WIDTH, 4 * WINDOW_BYTES, size=len(batch_indices)
                ),
            )
            learning_rate = (
                _LEARNING_RATE
                * (1 - step / (steps + 1))
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for weight, m, v, grad in zip(
                weights,
                first_moments,
                second_moments,
                network.gradients(batch, labels[batch_indices]),
            ):
                m += 0.1 * (grad - m)
                v += 0.001 * (grad**2 - v)
                weight -= learning_rate * m / (np.sqrt(v) + 1e-8)
            network.filters[~filter_mask] = 0
        return network

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per window. Small batches keep the activations in the CPU cache."""
        pooled = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        for start in range(0, len(windows), _WINDOWS_PER_STEP):
            batch_slice = slice(start, start + _WINDOWS_PER_STEP)
            pooled[batch_slice] = self._convolve(windows[batch_slice])[1].max(axis=0)
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy in field order. Only max-pooled positions contribute."""
        patches, activations = self._convolve(windows)
        row_indices = np.arange(len(windows))[:, None]
        max_positions = activations.argmax(axis=0)
        features, d_logits = self._classify(activations.max(axis=0))
        d_logits[row_indices[:, 0], labels] -= 1
        d_logits /= len(windows)
        d_pooled = (d_logits @ self.output.T) * (features > 0)
        selected_bytes = sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=1)[
            row_indices, max_positions
        ].ravel()
        d_embedded = (d_pooled[:, :, None] * self.filters.T).reshape(-1, EMBEDDING_SIZE)
        return [
            np.stack(
                [np.bincount(selected_bytes, column, 256) for column in d_embedded.T],
                axis=1,
            ),
            np.einsum("wfp,wf->pf", patches[max_positions, row_indices], d_pooled),
            d_pooled.sum(axis=0),
            features.T @ d_logits,
            d_logits.sum(axis=0),
        ]

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded input patches and the filter activations, both indexed by position and window."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        views = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::EMBEDDING_SIZE
        ]
        patches = np.ascontiguousarray(views.swapaxes(0, 1))
        return patches, (patches.reshape(-1, len(self.filters)) @ self.filters).reshape(
            _STRIDE, len(windows), -1
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _truncate_windows(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return windows * (np.arange(WINDOW_BYTES) < lengths[:, None])
