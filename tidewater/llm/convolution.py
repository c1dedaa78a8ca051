"""A convolutional text classifier over hashed word embeddings (Kim, 2014), in NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tidewater.llm.arrays import lengths_to_offsets, concat_ranges
from tidewater.llm.texts import hash_strings, normalised_words

# Large enough that rare words seldom collide with predictive ones. Only trained buckets use memory.
BUCKET_BITS = 30
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 4
MIN_BUCKET_TEXTS = 2

BATCH_SIZE = 32
MIN_STEPS = 400
LEARNING_RATE = 0.1
EMBEDDING_RATE = 0.1
MOMENTUM = 0.9
# The positive class (label 1) is rare, so its examples are upweighted in the loss.
POSITIVE_CLASS_WEIGHT = 4

_MAX_FILTER_WIDTH = max(WIDTHS)
_WORDS_PER_BATCH = 8192


def word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash buckets of the distinct words, each token's index into them, and the text offsets."""
    words = normalised_words(texts)
    return (
        (hash_strings(words.distinct) >> (64 - BUCKET_BITS)).astype(np.int32),
        words.codes,
        words.offsets,
    )


@dataclass
class TextNetwork:
    """A text CNN with embeddings, filters of several widths, max pooling and a logistic output.

    `embeddings[i + 1]` is the embedding of `buckets[i]`. Row 0 stays zero and is used for padding and
    out-of-vocabulary buckets. Each filter is zero-padded to the maximum filter width.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability of each text, without truncating it."""
        buckets, codes, offsets = word_buckets(texts)
        pooled, _ = self._pool(*_pad_texts(self.rows_of(buckets)[codes], offsets))
        return self._output(pooled)[1]

    def rows_of(self, buckets: np.ndarray) -> np.ndarray:
        """Map buckets to row indices in `embeddings`, using 0 for unknown buckets."""
        indices = np.searchsorted(self.buckets, buckets, "right")
        return (indices * (np.append(-1, self.buckets)[indices] == buckets)).astype(
            np.int32
        )

    def _windows(self, token_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        spans = np.lib.stride_tricks.sliding_window_view(token_ids, _MAX_FILTER_WIDTH)[
            starts
        ]
        return self.embeddings.take(spans, axis=0).reshape(
            *starts.shape, _MAX_FILTER_WIDTH * DIMENSIONS
        )

    def _pool(
        self, token_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum response per text and its window start. Long texts are processed in chunks."""
        pooled = np.full((len(offsets) - 1, len(self.filters)), -np.inf, np.float32)
        positions = np.zeros(pooled.shape, np.int64)
        filter_indices = np.arange(len(self.filters))
        for text_idx, (text_start, end) in enumerate(
            zip(offsets[:-1].tolist(), offsets[1:].tolist())
        ):
            for start in range(text_start, end, _WORDS_PER_BATCH):
                responses = (
                    self.filters
                    @ self._windows(
                        token_ids, np.arange(start, min(start + _WORDS_PER_BATCH, end))
                    ).T
                )
                chunk_argmax = responses.argmax(axis=1)
                chunk_max = responses[filter_indices, chunk_argmax]
                positions[text_idx] = np.where(
                    chunk_max > pooled[text_idx],
                    start + chunk_argmax,
                    positions[text_idx],
                )
                pooled[text_idx] = np.maximum(chunk_max, pooled[text_idx])
        return pooled, positions

    def _output(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_biases, 0)
        logits = (features * self.weights).sum(axis=1, dtype=np.float64) + self.bias
        return features, (1 + np.tanh(logits / 2)) / 2

    def dense_parameters(self) -> list[np.ndarray]:
        return [self.filters, self.filter_biases, self.weights, self.bias]

    def gradients(
        self, token_ids: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple:
        """Return the weighted log loss gradients as (dense gradients, embedding row indices, embedding gradients)."""
        token_ids, offsets = _pad_texts(token_ids, offsets)
        pooled, positions = self._pool(token_ids, offsets)
        features, probabilities = self._output(pooled)
        logit_grads = (
            (probabilities - labels)
            * np.where(labels, POSITIVE_CLASS_WEIGHT, 1)
            / len(labels)
        )
        pooled_grads = logit_grads[:, None] * self.weights * (features > 0)
        filter_grads = (
            np.einsum("tf,tfw->fw", pooled_grads, self._windows(token_ids, positions))
            * _filter_mask()
        )
        embedding_rows = token_ids[
            positions[:, :, None] + np.arange(_MAX_FILTER_WIDTH)
        ].ravel()
        embedding_grads = (pooled_grads[:, :, None] * self.filters).reshape(
            -1, DIMENSIONS
        )
        dense_grads = [
            filter_grads,
            pooled_grads.sum(axis=0),
            logit_grads @ features,
            logit_grads.sum(keepdims=True),
        ]
        return (
            dense_grads,
            embedding_rows[embedding_rows > 0],
            embedding_grads[embedding_rows > 0],
        )


def train_network(
    texts: list[np.ndarray], labels: np.ndarray, epochs: int = 2, seed: int = 0
) -> TextNetwork:
    """Train a network by gradient descent on texts, given as arrays of word buckets, and binary labels.

    Unless both classes are present, training is skipped and the network always predicts the smoothed positive rate.
    """
    rng = np.random.default_rng(seed)
    network = _init_network(texts, labels, rng)
    if len(np.unique(labels)) < 2:
        network.weights[:] = 0
        return network

    texts = [network.rows_of(text) for text in texts]
    velocities = [np.zeros_like(parameter) for parameter in network.dense_parameters()]
    steps = max(MIN_STEPS, epochs * len(texts) // BATCH_SIZE)
    batches = np.resize(
        rng.permutation(len(texts)), (steps, min(BATCH_SIZE, len(texts)))
    )
    for batch, lr_scale in zip(batches, np.linspace(1, 0.1, steps)):
        batch_texts = [texts[i] for i in batch]
        offsets = lengths_to_offsets([len(text) for text in batch_texts])
        dense_grads, rows, embedding_grads = network.gradients(
            np.concatenate(batch_texts), offsets, labels[batch]
        )
        np.subtract.at(
            network.embeddings,
            rows,
            (lr_scale * EMBEDDING_RATE * embedding_grads).astype(np.float32),
        )
        for parameter, velocity, gradient in zip(
            network.dense_parameters(), velocities, dense_grads
        ):
            velocity[:] = MOMENTUM * velocity + gradient
            parameter -= lr_scale * LEARNING_RATE * velocity
    return network


def _init_network(
    texts: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator
) -> TextNetwork:
    """Initialise small random weights, with bucket scores in embedding dimension 0 and one filter per width using them.

    Max pooling propagates gradients to only a few words per text. With fully random initialisation, the network
    rarely finds the predictive words in long texts and overfits instead.
    """
    buckets, bucket_scores = _compute_bucket_scores(texts, labels)
    embeddings = rng.standard_normal(
        (len(buckets) + 1, DIMENSIONS), np.float32
    ) * np.float32(0.01)
    embeddings[0], embeddings[1:, 0] = 0, bucket_scores
    mask = _filter_mask()
    filters = rng.normal(0, 0.1, mask.shape)
    filters[::FILTERS_PER_WIDTH, ::DIMENSIONS] = 1 / np.array(WIDTHS)[:, None]
    weights = rng.normal(0, 0.1, len(filters))
    weights[::FILTERS_PER_WIDTH] = 1
    odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
    filters = (filters * mask).astype(np.float32)
    return TextNetwork(
        buckets, embeddings, filters, np.zeros(len(filters)), weights, np.log([odds])
    )


def _compute_bucket_scores(
    texts: list[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets that meet the minimum document frequency and their positive-class scores, from 0 to 1.

    The score is the lower bound of a wide Wilson interval for the positive rate among texts containing the bucket,
    minus the base rate and rescaled, so that words seen in only a few texts get little weight.
    """
    bucket_sets = [np.unique(text) for text in texts]
    empty = np.empty(0, np.int32)
    buckets, counts = np.unique(
        np.concatenate([empty, *bucket_sets]), return_counts=True
    )
    buckets = buckets[counts >= MIN_BUCKET_TEXTS]
    counts = counts[counts >= MIN_BUCKET_TEXTS]
    pos_buckets = np.sort(
        np.concatenate(
            [empty, *(text for text, label in zip(bucket_sets, labels) if label)]
        )
    )
    num_pos = np.searchsorted(pos_buckets, buckets, "right") - np.searchsorted(
        pos_buckets, buckets
    )
    z, base_rate = 3, labels.sum() / (len(labels) + 1)
    lower = (
        num_pos
        + z * z / 2
        - z * np.sqrt(num_pos * (counts - num_pos) / counts + z * z / 4)
    ) / (counts + z * z)
    return buckets, np.maximum(lower - base_rate, 0) / (1 - base_rate)


def _filter_mask() -> np.ndarray:
    return (
        np.arange(_MAX_FILTER_WIDTH * DIMENSIONS)
        < DIMENSIONS * np.repeat(WIDTHS, FILTERS_PER_WIDTH)[:, None]
    )


def _pad_texts(
    token_ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text so that no window spans two texts. Return the padded token IDs and per-text window offsets."""
    lengths = np.diff(offsets)
    window_offsets = lengths_to_offsets(lengths + _MAX_FILTER_WIDTH)
    padded = np.zeros(window_offsets[-1] + _MAX_FILTER_WIDTH, np.int32)
    padded[concat_ranges(window_offsets[:-1] + _MAX_FILTER_WIDTH, lengths)] = token_ids
    return padded, window_offsets
