"""A small NumPy convolutional text classifier (Kim, 2014) on hashed word embeddings.

Each word vector is the sum of two hashed embeddings, one for the word and one for its prefix, so that unseen
inflections resemble their stem. Filters of several widths are convolved over these vectors and max-pooled
across the whole text, and a logistic output layer turns the pooled activations into a score.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from grainsight.llm.text import ALPHANUMERIC_TOKEN_PATTERN
from grainsight.llm.word_hashes import (
    counts_to_offsets,
    hash_words,
    positions_within_groups,
    split_batches,
)

WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
DIMENSIONS = 8
# Size of the hash space. Only buckets that occur in more than one training text get an embedding.
BUCKETS = 1 << 24
MAX_EMBEDDINGS = 1 << 19

_SPAN = max(WIDTHS)
_STEM_BYTES = 4
_UNKNOWN, _PADDING = 0, 1
# All filters are stored at the maximum width; this mask zeroes the weights beyond each filter's own width.
_FILTER_MASK = (
    np.arange(_SPAN * DIMENSIONS)
    < DIMENSIONS * np.repeat(WIDTHS, FILTERS_PER_WIDTH)[:, None]
)
_WINDOWS_AT_ONCE = 1 << 14

_BATCH_TEXTS = 16
_MAX_EPOCHS = 64
_LEARNING_RATE = 0.1
_EMBEDDING_RATE = 0.03
_WORD_DROPOUT = 0.3
_MARKER_PRECISION = 0.9
_MARKER_ODDS = 0.001


class TextCnn(NamedTuple):
    """Model weights. ``embeddings`` has zero rows for unknown words and padding, then one per entry in ``buckets``."""

    buckets: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def predict(model: TextCnn, texts: pa.Array) -> np.ndarray:
    """Return a score from 0 to 1 for each text. Texts must be non-null and are not truncated."""
    buckets, offsets = _hash_to_buckets(texts)
    token_ids = _lookup_embedding_indices(model.buckets, buckets)
    pooled = np.full((len(texts), len(model.filters)), -np.inf, np.float32)
    for start, activations in _iter_activations(model, token_ids):
        first, last = (
            np.searchsorted(
                offsets, [start, start + activations.shape[1] - 1], side="right"
            )
            - 1
        )
        chunk_max = np.maximum.reduceat(
            activations, np.maximum(offsets[first : last + 1] - start, 0), axis=1
        )
        np.maximum(pooled[first : last + 1], chunk_max.T, out=pooled[first : last + 1])
    return _forward_output_layer(model, pooled)[1]


def train(
    texts: pa.ChunkedArray, labels: np.ndarray, *, steps: int = 1000, seed: int = 0
) -> TextCnn:
    """Train deterministically on untruncated texts and 0/1 labels for at most ``steps`` AdaGrad steps."""
    rng = np.random.default_rng(seed)
    slices = [
        _hash_to_buckets(batch["text"])
        for batch in split_batches(pa.table({"text": texts}).to_batches())
    ]
    examples = [
        text for buckets, offsets in slices for text in np.split(buckets, offsets[1:-1])
    ]
    model = _init_model(examples, labels, rng)
    # The examples are views of the slices, so this converts their buckets to embedding indices without a second copy.
    for buckets, _ in slices:
        buckets[:] = _lookup_embedding_indices(model.buckets, buckets)
    accumulators = TextCnn(*(np.full_like(weights, 0.1) for weights in model))
    for _ in range(min(steps, _MAX_EPOCHS * len(examples) // _BATCH_TEXTS)):
        batch_idx = rng.integers(len(examples), size=_BATCH_TEXTS)
        _train_step(
            model,
            accumulators,
            [_apply_word_dropout(examples[i], rng) for i in batch_idx],
            labels[batch_idx],
        )
    return model


def _hash_to_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return two buckets per word and the text offsets. Texts are padded with -1 so no filter spans two texts."""
    words = hash_words(texts, ALPHANUMERIC_TOKEN_PATTERN)
    lengths = np.diff(words.bounds)
    offsets = counts_to_offsets(lengths + _SPAN - 1)
    buckets = np.full((offsets[-1], 2), -1, np.int32)
    hashes = np.stack([words.hashes, words.prefix_hashes(_STEM_BYTES)], axis=1)
    buckets[np.repeat(offsets[:-1], lengths) + positions_within_groups(lengths)] = (
        hashes & np.uint64(BUCKETS - 1)
    )
    return buckets, offsets


def _lookup_embedding_indices(
    vocabulary: np.ndarray, buckets: np.ndarray
) -> np.ndarray:
    indices = pc.index_in(
        pa.array(buckets.ravel()), pa.array(np.append(np.int32(-1), vocabulary))
    ).fill_null(-1)
    return indices.to_numpy().reshape(buckets.shape) + 1


def _embed_windows(model: TextCnn, token_ids: np.ndarray) -> np.ndarray:
    """Concatenate the word vectors in the window starting at each position. Padding positions get zeros."""
    vectors = np.zeros((len(token_ids) + _SPAN - 1, DIMENSIONS), np.float32)
    for feature in token_ids.T:
        vectors[: len(token_ids)] += model.embeddings.take(feature, axis=0)
    return sliding_window_view(vectors.ravel(), _SPAN * DIMENSIONS)[::DIMENSIONS] * (
        token_ids[:, 1:] != _PADDING
    )


def _iter_activations(
    model: TextCnn, token_ids: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the start offset and filter activations for each chunk of positions. Chunking bounds memory use."""
    for start in range(0, len(token_ids), _WINDOWS_AT_ONCE):
        windows = _embed_windows(
            model, token_ids[start : start + _WINDOWS_AT_ONCE + _SPAN - 1]
        )
        yield start, model.filters @ windows[:_WINDOWS_AT_ONCE].T


def _max_activation_windows(model: TextCnn, token_ids: np.ndarray) -> np.ndarray:
    """Return the embedding indices of each filter's highest-activation window in a single text."""
    best, positions = -np.inf, 0
    for start, activations in _iter_activations(model, token_ids):
        top = activations.max(axis=1)
        best, positions = np.maximum(best, top), np.where(
            top > best, start + activations.argmax(axis=1), positions
        )
    return token_ids.take(positions[:, None] + np.arange(_SPAN), axis=0, mode="clip")


def _apply_word_dropout(token_ids: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Randomly mark words as unknown while keeping their stems, to simulate out-of-vocabulary words."""
    token_ids = token_ids.copy()
    token_ids[rng.random(len(token_ids)) < _WORD_DROPOUT, 0] = _UNKNOWN
    return token_ids


def _forward_output_layer(
    model: TextCnn, pooled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ReLU activations and the score for each text."""
    hidden = np.maximum(pooled + model.filter_biases, 0)
    logits = (hidden.astype(np.float64) * model.weights).sum(axis=1) + model.bias
    return hidden, 0.5 + 0.5 * np.tanh(logits / 2)


def _bucket_counts(
    examples: list[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted buckets in use, with their document frequencies overall and among positive examples."""
    in_use = np.zeros(BUCKETS, bool)
    for text in examples:
        in_use[text[text >= 0]] = True
    buckets = np.flatnonzero(in_use).astype(np.int32)
    doc_freq, positive_freq = np.zeros((2, len(buckets)), np.int32)
    for text, label in zip(examples, labels, strict=True):
        indices = np.searchsorted(buckets, np.unique(text[text >= 0]))
        doc_freq[indices] += 1
        positive_freq[indices] += label == 1
    return buckets, doc_freq, positive_freq


def _init_model(
    examples: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator
) -> TextCnn:
    """Initialize weights randomly, but set each embedding's first dimension to its evidence for the positive class.

    Max pooling passes gradients through only one window per filter. With purely random initialization they would
    rarely reach the few informative words in a long text.
    """
    buckets, doc_freq, positive_freq = _bucket_counts(examples, labels)
    selected = np.sort(
        np.argsort(-doc_freq, kind="stable")[
            : min(MAX_EMBEDDINGS, np.count_nonzero(doc_freq > 1))
        ]
    )

    prior = (labels.sum() + 0.5) / (len(labels) + 2)
    # Log odds that a bucket is a marker (nearly all texts containing it are positive) rather than an ordinary word.
    log_odds = (
        positive_freq[selected] * np.log(_MARKER_PRECISION / prior)
        + (doc_freq - positive_freq)[selected]
        * np.log((1 - _MARKER_PRECISION) / (1 - prior))
        + np.log(_MARKER_ODDS)
    )
    embeddings = rng.normal(0, 0.01, (len(selected) + 2, DIMENSIONS))
    embeddings[:2], embeddings[2:, 0] = 0, 1 + np.tanh(log_odds / 2)
    filters = rng.normal(0, 0.1, _FILTER_MASK.shape)
    # Initialize every second filter to detect that evidence, leaving the rest free to learn phrases.
    is_detector = np.arange(len(filters)) % 2
    filters[:, 0] += is_detector
    biases = -rng.uniform(0.5, 1.5, len(filters)) * is_detector
    weights = np.where(is_detector, 0.6, 0.1)
    layers = embeddings, filters * _FILTER_MASK, biases, weights
    return TextCnn(
        buckets[selected],
        *(np.float32(layer) for layer in (*layers, [np.log(prior / (1 - prior))]))
    )


def _train_step(
    model: TextCnn, accumulators: TextCnn, texts: list[np.ndarray], labels: np.ndarray
) -> None:
    """Apply one in-place AdaGrad step on the logistic loss. ``accumulators`` sums each weight's squared gradients."""
    window_ids = np.stack(
        [_max_activation_windows(model, token_ids) for token_ids in texts]
    )
    windows = (
        model.embeddings[window_ids]
        .sum(axis=-2)
        .reshape(len(texts), *model.filters.shape)
    )
    hidden, scores = _forward_output_layer(
        model, (windows * model.filters).sum(axis=-1)
    )

    errors = scores - labels
    grad_pooled = errors[:, None] * model.weights * (hidden > 0)
    grad_vectors = (grad_pooled[:, :, None] * model.filters).reshape(-1, 1, DIMENSIONS)
    unique_ids, inverse = np.unique(
        window_ids.reshape(-1, window_ids.shape[-1]), return_inverse=True
    )
    grad_embeddings = np.zeros((len(unique_ids), DIMENSIONS))
    np.add.at(grad_embeddings, inverse, grad_vectors)

    for name, index, gradient, rate in (
        (
            "embeddings",
            unique_ids,
            grad_embeddings * (unique_ids > _PADDING)[:, None],
            _EMBEDDING_RATE,
        ),
        (
            "filters",
            ...,
            np.einsum("tf,tfw->fw", grad_pooled, windows) * _FILTER_MASK,
            _LEARNING_RATE,
        ),
        ("filter_biases", ..., grad_pooled.sum(axis=0), _LEARNING_RATE),
        ("weights", ..., errors @ hidden, _LEARNING_RATE),
        ("bias", ..., errors.sum(), _LEARNING_RATE),
    ):
        getattr(accumulators, name)[index] += gradient**2
        getattr(model, name)[index] -= (
            rate * gradient / np.sqrt(getattr(accumulators, name)[index])
        )
