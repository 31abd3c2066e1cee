"""A small NumPy convolutional network that classifies fixed-length byte windows.

The model consists of a byte embedding, convolution filters of several widths, global max pooling and a softmax output
layer. See Kim, "Convolutional Neural Networks for Sentence Classification" (2014). All filters share one kernel
matrix, with the narrower ones zero-padded, so convolving a window takes a single matrix multiplication.
"""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hirefunnel.llm.learning import softmax

PAD_ID = 256

_FILTER_WIDTHS = (1, 2, 3, 5)
_FILTERS_PER_WIDTH = 12
_EMBEDDING_SIZE = 8
_STRIDE = 128
_WINDOW_SIZE = _STRIDE + max(_FILTER_WIDTHS) - 1
_PATCH_SIZE = max(_FILTER_WIDTHS) * _EMBEDDING_SIZE
_FILTER_MASK = (
    np.arange(_PATCH_SIZE)[:, None]
    < np.repeat(_FILTER_WIDTHS, _FILTERS_PER_WIDTH) * _EMBEDDING_SIZE
)
_WINDOW_BATCH_SIZE = 16
_TRAINING_BATCH_SIZE = 64
_LEARNING_RATE = 0.02


def split_into_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded windows. Return the windows and the window count per text, which is at least one.

    Consecutive windows overlap just enough for the widest filter to cover every byte n-gram.
    """
    counts = np.array([max(-(-len(text) // _STRIDE), 1) for text in texts])
    starts = np.cumsum(counts + 1) - counts - 1
    byte_ids = np.full((counts + 1).sum() * _STRIDE + _WINDOW_SIZE, PAD_ID, np.int16)
    for text, start in zip(texts, starts * _STRIDE):
        byte_ids[start : start + len(text)] = np.frombuffer(text, np.uint8)
    window_indices = np.delete(np.arange((counts + 1).sum()), starts + counts)
    return sliding_window_view(byte_ids, _WINDOW_SIZE)[window_indices * _STRIDE], counts


class ByteNetwork:
    def __init__(self, num_classes: int, rng: np.random.Generator):
        num_filters = _FILTER_MASK.shape[1]
        weights = {
            "embedding": rng.normal(0, 1, (PAD_ID + 1, _EMBEDDING_SIZE)),
            "kernel": rng.normal(
                0, _FILTER_MASK.sum(axis=0) ** -0.5, _FILTER_MASK.shape
            )
            * _FILTER_MASK,
            "filter_bias": np.zeros(num_filters),
            "output": rng.normal(0, 0.01, (num_filters, num_classes)),
            "output_bias": np.zeros(num_classes),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities per window. Convolution runs in small batches to stay within the CPU cache."""
        pooled = [
            (
                self._patches(windows[start : start + _WINDOW_BATCH_SIZE])
                @ self.weights["kernel"]
            ).max(axis=1)
            for start in range(0, len(windows), _WINDOW_BATCH_SIZE)
        ]
        return self._classify(np.concatenate(pooled))[1]

    def fit(
        self,
        texts: Sequence[bytes],
        labels: np.ndarray,
        steps: int,
        rng: np.random.Generator,
    ) -> None:
        """Minimise cross-entropy with Adam on random, variable-length crops of the texts."""
        moment1, moment2 = (
            {name: np.zeros_like(values) for name, values in self.weights.items()}
            for _ in range(2)
        )
        inv_freq = 1 / np.bincount(labels)[labels]
        for step, batch in enumerate(
            rng.choice(
                len(texts), (steps, _TRAINING_BATCH_SIZE), p=inv_freq / inv_freq.sum()
            )
        ):
            windows, _ = split_into_windows(
                [_random_crop(texts[index], rng) for index in batch]
            )
            lr = (
                _LEARNING_RATE
                * (1 - step / steps)
                * (1 - 0.999 ** (step + 1)) ** 0.5
                / (1 - 0.9 ** (step + 1))
            )
            for name, gradient in self.gradients(windows, labels[batch]).items():
                moment1[name] += 0.1 * (gradient - moment1[name])
                moment2[name] += 0.001 * (gradient**2 - moment2[name])
                self.weights[name] -= (
                    lr * moment1[name] / (np.sqrt(moment2[name]) + 1e-8)
                )

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy. With max pooling, only each filter's argmax contributes."""
        patches = self._patches(windows)
        rows = np.arange(len(windows))[:, None]
        activations = patches @ self.weights["kernel"]
        max_positions = activations.argmax(axis=1)
        features, logit_grads = self._classify(activations.max(axis=1))
        logit_grads[rows[:, 0], labels] -= 1
        logit_grads /= len(windows)

        pooled_grads = logit_grads @ self.weights["output"].T * (features > 0)
        byte_ids = windows[
            rows[..., None], max_positions[..., None] + np.arange(max(_FILTER_WIDTHS))
        ].ravel()
        byte_grads = (pooled_grads[..., None] * self.weights["kernel"].T).reshape(
            -1, _EMBEDDING_SIZE
        )
        return {
            "embedding": np.stack(
                [np.bincount(byte_ids, column, PAD_ID + 1) for column in byte_grads.T],
                axis=1,
            ),
            "kernel": np.einsum(
                "wfp,wf->pf", patches[rows, max_positions], pooled_grads
            )
            * _FILTER_MASK,
            "filter_bias": pooled_grads.sum(axis=0),
            "output": features.T @ logit_grads,
            "output_bias": logit_grads.sum(axis=0),
        }

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Extract embedding patches the size of the widest filter, indexed by window and position."""
        embedded = (
            self.weights["embedding"].take(windows, axis=0).reshape(len(windows), -1)
        )
        return sliding_window_view(embedded, _PATCH_SIZE, axis=1)[
            :, ::_EMBEDDING_SIZE
        ].copy()

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["filter_bias"], 0)
        # Unlike matmul, einsum rounds a window's logits the same way regardless of its position in the batch.
        logits = np.einsum("wf,fc->wc", features, self.weights["output"])
        return features, softmax(logits + self.weights["output_bias"])


def _random_crop(text: bytes, rng: np.random.Generator) -> bytes:
    length = min(int(rng.integers(8, 2 * _STRIDE)), _STRIDE)
    start = int(rng.integers(max(len(text) - length, 0) + 1))
    return text[start : start + length]
