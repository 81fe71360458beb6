"""A convolutional text classifier in NumPy, based on Kim (2014).

Each word is hashed to two rows of an embedding table, and its vector is their element-wise minimum.
As in a count-min sketch, a word that collides with a predictive word in only one row does not
inherit its value. Filters of several widths are convolved over the vectors, followed by global max
pooling, a ReLU and a logistic output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from alertloom.llm.words import HashSequences, counts_to_offsets


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters. `rows` must be a power of two."""

    rows: int = 1 << 18
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 4)
    filters_per_width: int = 8
    epochs: int = 3
    min_steps: int = 200
    batch_texts: int = 32
    learning_rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class TextCnn:
    """A binary text classifier over hashed word embeddings.

    `kernels` holds one (width, filters, dimensions) array per width. Embedding row 0 is padding.
    """

    embeddings: np.ndarray
    kernels: list[np.ndarray]
    biases: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    def score(self, words: HashSequences) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        rows, starts = self._rows(words)
        return self._output(
            np.maximum.reduceat(self._convolve(rows), starts[:-1], axis=1).T
        )[1]

    def gradients(
        self, words: HashSequences, labels: np.ndarray, weights: np.ndarray
    ) -> list[tuple]:
        """Return the weighted log loss gradients as (parameter, row indices, gradient) tuples."""
        rows, starts = self._rows(words)
        feature_maps = self._convolve(rows)
        argmax = np.array(
            [
                a + feature_maps[:, a:b].argmax(axis=1)
                for a, b in zip(starts, starts[1:])
            ]
        )
        features, scores = self._output(
            feature_maps[np.arange(len(feature_maps)), argmax]
        )
        grad_logits = (scores - labels) * weights
        grad_pooled = grad_logits[:, None] * self.weights * (features > 0)
        grads = [
            (self.intercept, ..., grad_logits.sum()),
            (self.weights, ..., grad_logits @ features),
            (self.biases, ..., grad_pooled.sum(axis=0)),
        ]
        # Gradients flow only through the argmax windows, and only to the smaller of the two rows.
        row_indices, row_grads = [], []
        by_width = (
            np.split(values, len(self.kernels), axis=1)
            for values in (argmax, grad_pooled)
        )
        for kernel, kernel_argmax, grad_output in zip(self.kernels, *by_width):
            window_rows = rows[:, kernel_argmax[:, :, None] + np.arange(len(kernel))]
            first, second = self.embeddings[window_rows]
            grads.append(
                (
                    kernel,
                    ...,
                    np.einsum("tf,tfwd->wfd", grad_output, np.minimum(first, second)),
                )
            )
            grad_vectors = np.einsum("tf,wfd->tfwd", grad_output, kernel)
            row_indices.append(window_rows.ravel())
            grad_window_rows = grad_vectors * [first <= second, first > second]
            row_grads.append(grad_window_rows.reshape(window_rows.size, -1))
        unique_rows, inverse = np.unique(
            np.concatenate(row_indices), return_inverse=True
        )
        grad_embeddings = np.zeros((len(unique_rows), self.embeddings.shape[1]))
        np.add.at(grad_embeddings, inverse, np.concatenate(row_grads))
        return [
            *grads,
            (
                self.embeddings,
                unique_rows[unique_rows > 0],
                grad_embeddings[unique_rows > 0],
            ),
        ]

    def _rows(self, words: HashSequences) -> tuple[np.ndarray, np.ndarray]:
        """Return both embedding indices per word, padded around each text, and the text offsets."""
        padding = max(max(map(len, self.kernels)) - 1, 1)
        starts = words.offsets + padding * np.arange(len(words) + 1)
        rows = np.zeros((2, starts[-1] + padding), np.int64)
        positions = np.arange(len(words.hashes)) + padding * (words.owners + 1)
        rows[0, positions], rows[1, positions] = _hashed_rows(
            words.hashes, len(self.embeddings)
        )
        return rows, starts

    def _convolve(self, rows: np.ndarray) -> np.ndarray:
        """Compute the feature maps, with shape (filters, windows)."""
        vectors = np.minimum(*self.embeddings.take(rows, axis=0)).T
        n_windows = rows.shape[1] - max(max(map(len, self.kernels)) - 1, 1)
        feature_maps = np.zeros((len(self.biases), n_windows), vectors.dtype)
        for kernel, kernel_maps in zip(
            self.kernels, np.split(feature_maps, len(self.kernels))
        ):
            for shift, taps in enumerate(kernel):
                kernel_maps += taps @ vectors[:, shift : shift + n_windows]
        return feature_maps

    def _output(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.biases, 0).astype(np.float64)
        return features, 0.5 + 0.5 * np.tanh(
            (features @ self.weights + self.intercept) / 2
        )


def train(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    weights: np.ndarray,
    config: TrainingConfig,
) -> TextCnn:
    """Train a network on texts given as word hashes, using mini-batch AdaGrad."""
    rng = np.random.default_rng(config.seed)
    model = _init_model(config, rng, *_fit_noisy_or(texts, labels, weights))
    if not len(texts):
        return model
    weights = weights / weights.mean()
    accumulators: dict[int, np.ndarray] = {}
    n_batches = -(-len(texts) // config.batch_texts)
    for _ in range(max(config.epochs, -(-config.min_steps // n_batches))):
        for batch in np.array_split(rng.permutation(len(texts)), n_batches):
            batch_texts = [texts[i] for i in batch]
            words = HashSequences(
                np.concatenate(batch_texts),
                counts_to_offsets(list(map(len, batch_texts))),
            )
            for parameter, rows, gradient in model.gradients(
                words, labels[batch], weights[batch]
            ):
                if id(parameter) not in accumulators:
                    accumulators[id(parameter)] = np.full_like(parameter, 0.01)
                accumulator = accumulators[id(parameter)]
                accumulator[rows] += gradient**2
                parameter[rows] -= (
                    config.learning_rate * gradient / np.sqrt(accumulator[rows])
                )
    return model


def _hashed_rows(hashes: np.ndarray, n_rows: int) -> list[np.ndarray]:
    return [
        np.maximum(half.view(np.int64) & (n_rows - 1), 1)
        for half in (hashes, hashes >> 32)
    ]


def _init_model(
    config: TrainingConfig,
    rng: np.random.Generator,
    vocab: np.ndarray,
    word_probs: np.ndarray,
) -> TextCnn:
    """Initialize weights randomly, except for one dimension and filter seeded as a word detector.

    Max pooling propagates the gradient to only one window per text. With purely random
    initialization, it takes many epochs to find the one word in a long text that explains its label.
    """

    def random_normal(scale: float, *shape: int) -> np.ndarray:
        return rng.standard_normal(shape, np.float32) * np.float32(scale)

    n_filters = config.filters_per_width * len(config.widths)
    model = TextCnn(
        embeddings=random_normal(0.05, config.rows, config.dimensions),
        kernels=[
            random_normal(0.2, width, config.filters_per_width, config.dimensions)
            for width in config.widths
        ],
        biases=np.zeros(n_filters, np.float32),
        weights=random_normal(0.2, n_filters),
        intercept=np.full(1, -4, np.float32),
    )
    model.embeddings[0] = model.embeddings[:, 0] = model.kernels[0][:, 0] = 0
    for rows in _hashed_rows(vocab, config.rows):
        np.maximum.at(model.embeddings[:, 0], rows, word_probs)
    model.kernels[0][0, 0, 0], model.weights[0] = 1, 10
    return model


def _fit_noisy_or(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    weights: np.ndarray,
    iterations: int = 30,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary and the probability that each word alone causes label 1.

    Fits a noisy-OR model by expectation maximization, which explains away words that merely
    co-occur with a predictive word. Competing words get half weight; otherwise predictive words
    that co-occur would also explain each other away.
    """
    if not labels.any():
        return np.empty(0, np.uint64), np.empty(0, np.float32)
    unique_words = [np.unique(text) for text in texts]
    text_ids = np.repeat(np.arange(len(texts)), list(map(len, unique_words)))
    vocab, word_ids = np.unique(np.concatenate(unique_words), return_inverse=True)
    # Smooth with three negative pseudo-counts per word, so a single occurrence is weak evidence.
    counts = (
        np.bincount(word_ids, weights[text_ids], len(vocab))
        + 3 * weights[labels > 0].mean()
    )
    word_ids = word_ids[labels[text_ids] > 0]
    text_ids = text_ids[labels[text_ids] > 0]
    word_probs = np.full(len(vocab), 0.01)
    for _ in range(iterations):
        probs = word_probs[word_ids]
        text_probs = -np.expm1(
            np.bincount(text_ids, np.log1p(-probs), len(texts)) + np.log1p(-1e-3)
        )
        responsibilities = probs / (probs + (text_probs[text_ids] - probs) / 2)
        expected_counts = np.bincount(
            word_ids, responsibilities * weights[text_ids], len(vocab)
        )
        word_probs = expected_counts / counts
    return vocab, word_probs.astype(np.float32)
