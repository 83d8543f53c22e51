"""A small convolutional text classifier in NumPy (Kim, 2014).

A word's embedding is the sum of the hashed embeddings of the word and its prefixes, so no
vocabulary is needed and inflected forms share parameters. Convolution filters of several widths
are followed by global max pooling and a logistic output layer. Max pooling lets a single phrase
determine the class of a text of any length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sluice.llm.arrays import (
    RangeHasher,
    slice_by_size,
    byte_sizes,
    flatten_bytes,
    mix_hashes,
    sizes_to_offsets,
    owners,
    split_words,
)

_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡«»¿‘’“”„…"
_STEM_BYTES = (4, 5, 6)
_BATCH_BYTES = 1 << 20
_BATCH_WORDS = 4096


@dataclass(frozen=True)
class TextCnnConfig:
    """Model architecture and training hyperparameters.

    Only hash buckets that occur in at least ``min_documents`` examples are trained.
    ``word_damping`` is Adam's epsilon for their embeddings: a large value limits how much a single
    example can change a word's embedding.
    """

    table_rows: int = 1 << 20
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 200
    batch_size: int = 32
    learning_rate: float = 0.01
    word_damping: float = 0.05
    word_dropout: float = 0.2
    min_documents: int = 3
    seed: int = 0


@dataclass(frozen=True)
class Encoded:
    """A batch of texts stored as a flat ``tokens`` array delimited by ``offsets``.

    Each token indexes a word's hash buckets in ``table_rows``; 0 is padding. Every text is
    right-padded so that it has at least one convolution window, even if empty, and its windows do
    not extend into the next text.
    """

    table_rows: np.ndarray
    tokens: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, config: TextCnnConfig) -> "Encoded":
        """Encode texts by hashing each word, lowercased and stripped of surrounding punctuation."""
        words, offsets = split_words(texts)
        words = words.dictionary_encode()
        padding = max(config.widths)
        data, bounds = flatten_bytes(
            pc.utf8_lower(pc.utf8_trim(words.dictionary, _PUNCTUATION))
        )
        starts, ends = bounds[:-1, None], bounds[1:, None]
        ends = np.hstack([ends, np.minimum(starts + _STEM_BYTES, ends)])
        hashes = mix_hashes(
            RangeHasher()(data, starts, ends)
            + np.arange(ends.shape[1], dtype=np.uint64)
        )
        table_rows = np.pad(
            (hashes % config.table_rows).astype(np.int32) + 1, [(1, 0), (0, 0)]
        )
        tokens = np.zeros(len(words) + padding * len(texts), np.int32)
        tokens[np.arange(len(words)) + padding * owners(offsets)] = (
            words.indices.to_numpy() + 1
        )
        return cls(table_rows, tokens, offsets + padding * np.arange(len(offsets)))

    def take(self, indices: np.ndarray) -> "Encoded":
        """Return the texts at ``indices``, keeping only the words they use."""
        parts = [self.tokens[self.offsets[i] : self.offsets[i + 1]] for i in indices]
        unique_tokens, tokens = np.unique(np.concatenate(parts), return_inverse=True)
        return Encoded(
            self.table_rows[unique_tokens],
            tokens,
            sizes_to_offsets(list(map(len, parts))),
        )


@dataclass(frozen=True)
class TextCnn:
    """A trained model. Only hash buckets in ``known_rows`` have embeddings; the rest are zero."""

    design: TextCnnConfig
    known_rows: np.ndarray
    embeddings: np.ndarray
    kernels: np.ndarray
    kernel_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @property
    def parameters(self) -> tuple[np.ndarray, ...]:
        """The trainable parameters."""
        return (
            self.embeddings,
            self.kernels,
            self.kernel_biases,
            self.weights,
            self.bias,
        )

    def scores(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Yield the probability of class 1 for each text. Null texts are treated as empty."""
        slots = self.slots()
        for texts in batches:
            scores = np.empty(len(texts))
            for chunk in slice_by_size(byte_sizes(texts), _BATCH_BYTES):
                encoded = Encoded.of(texts[chunk], self.design)
                pooled, _ = self._pool(
                    encoded, self._vectors(slots[encoded.table_rows])
                )
                scores[chunk] = _sigmoid(
                    self._features(pooled) @ self.weights + self.bias
                )
            yield pa.array(scores)

    def slots(self) -> np.ndarray:
        """Return a lookup array that maps each hash bucket to its row in ``embeddings``."""
        slots = np.zeros(self.design.table_rows + 1, np.int32)
        slots[self.known_rows] = np.arange(len(self.known_rows)) + 1
        return slots

    def gradients(
        self, batch: Encoded, slots: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss with respect to ``parameters``."""
        rows = slots[batch.table_rows]
        vectors = self._vectors(rows)
        pooled, max_positions = self._pool(batch, vectors, locate=True)
        features = self._features(pooled)
        d_logits = (_sigmoid(features @ self.weights + self.bias) - labels) / len(
            labels
        )
        d_pooled = d_logits[:, None] * self.weights * (features > 0)
        # Max pooling propagates the gradient only through each filter's argmax window.
        windows = batch.tokens.take(
            max_positions[..., None] + np.arange(len(self.kernels)), mode="clip"
        )
        d_kernels = np.einsum(
            "tf,tfpd->pfd", d_pooled, vectors[windows]
        ) * _build_kernel_mask(self.design)
        d_vectors = np.einsum("tf,pfd->tfpd", d_pooled, self.kernels).astype(
            self.embeddings.dtype
        )
        d_embeddings = np.zeros_like(self.embeddings)
        np.add.at(d_embeddings, rows[windows], d_vectors[..., None, :])
        d_embeddings[0] = 0
        return [
            d_embeddings,
            d_kernels,
            d_pooled.sum(0),
            d_logits @ features,
            d_logits.sum()[None],
        ]

    def _vectors(self, rows: np.ndarray) -> np.ndarray:
        return sum(self.embeddings.take(column, axis=0) for column in rows.T)

    def _features(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled + self.kernel_biases, 0)

    def _pool(
        self, texts: Encoded, vectors: np.ndarray, locate: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum response per text and, if ``locate``, its start position."""
        max_width, n_filters, _ = self.kernels.shape
        pooled = np.full((len(texts.offsets) - 1, n_filters), -np.inf)
        max_positions = np.zeros(pooled.shape, np.int64)
        invalid_starts = (
            texts.offsets[1:, None] - np.arange(max_width - 1, 0, -1)
        ).ravel()
        for start in range(0, len(texts.tokens) - max_width + 1, _BATCH_WORDS):
            words = vectors.take(
                texts.tokens[start : start + _BATCH_WORDS + max_width - 1], axis=0
            )
            n_windows = len(words) - max_width + 1
            responses = sum(
                tap @ words[i : i + n_windows].T for i, tap in enumerate(self.kernels)
            )
            span = start, start + n_windows
            responses[
                :, invalid_starts[slice(*np.searchsorted(invalid_starts, span))] - start
            ] = -np.inf
            first, stop = np.searchsorted(texts.offsets, (start + 1, span[1])) - (1, 0)
            text_starts = np.maximum(texts.offsets[first:stop] - start, 0)
            chunk_max = np.maximum.reduceat(responses, text_starts, axis=1).T
            if locate:
                chunk_argmax = [
                    part.argmax(1)
                    for part in np.split(responses, text_starts[1:], axis=1)
                ]
                is_new_max = chunk_max > pooled[first:stop]
                np.copyto(
                    max_positions[first:stop],
                    start + text_starts[:, None] + chunk_argmax,
                    where=is_new_max,
                )
            pooled[first:stop] = np.maximum(pooled[first:stop], chunk_max)
        return pooled, max_positions


def train_cnn(
    texts: pa.Array, labels: np.ndarray, config: TextCnnConfig = TextCnnConfig()
) -> TextCnn:
    """Train a model on texts labelled 0 or 1, using Adam with class-balanced mini-batches.

    If either class has no examples, training is skipped and every text scores 0.5.
    """
    rng = np.random.default_rng(config.seed)
    encoded = Encoded.of(texts, config)
    model = _init_model(*_compute_word_log_ratios(encoded, labels, config), config, rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        model.weights[:] = model.bias[:] = 0
        return model
    slots = model.slots()
    moments = [
        (np.zeros_like(param), np.zeros_like(param)) for param in model.parameters
    ]
    for step in range(1, config.steps + 1):
        batch_indices = np.concatenate(
            [rng.choice(rows, config.batch_size // 2) for rows in class_indices]
        )
        batch = encoded.take(batch_indices)
        batch.tokens[rng.random(len(batch.tokens)) < config.word_dropout] = 0
        gradients = model.gradients(batch, slots, labels[batch_indices])
        step_size = config.learning_rate * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for param, gradient, (mean, mean_square) in zip(
            model.parameters, gradients, moments
        ):
            mean += 0.1 * (gradient - mean)
            mean_square += 0.001 * (gradient**2 - mean_square)
            epsilon = config.word_damping if param is model.embeddings else 1e-8
            param -= step_size * mean / (np.sqrt(mean_square) + epsilon)
    return model


def _compute_word_log_ratios(
    texts: Encoded, labels: np.ndarray, config: TextCnnConfig
) -> tuple[np.ndarray, ...]:
    """Return the hash buckets that occur in at least ``min_documents`` texts and their log ratios.

    Each log ratio compares a bucket's relative frequency in the two classes and is shrunk towards
    zero by two standard errors.
    """
    counts = np.zeros((2, config.table_rows + 1))
    for label, start, stop in zip(labels, texts.offsets, texts.offsets[1:]):
        counts[label, texts.table_rows[texts.tokens[start:stop]]] += 1
    known_rows = np.flatnonzero(counts[:, 1:].sum(0) >= config.min_documents) + 1
    totals = counts.sum(1, keepdims=True) + 1
    smoothed = counts[:, known_rows] + 2 * totals / totals.sum()
    (log_ratios,) = np.diff(np.log(smoothed / totals), axis=0)
    std_errors = np.sqrt((1 / smoothed).sum(0))
    return known_rows, np.sign(log_ratios) * np.maximum(
        np.abs(log_ratios) - 2 * std_errors, 0
    )


def _init_model(
    known_rows: np.ndarray,
    log_ratios: np.ndarray,
    config: TextCnnConfig,
    rng: np.random.Generator,
) -> TextCnn:
    """Initialize small random weights, with the first embedding dimension set from ``log_ratios``.

    Max pooling only updates words that already produce the highest response. With fully random
    initialization, a rare predictive word in a long text seldom does, and the model overfits.
    """
    kernel_mask = _build_kernel_mask(config)
    embeddings = rng.normal(0, 0.02, (len(known_rows), config.dimensions))
    embeddings[:, 0] = log_ratios / (len(_STEM_BYTES) + 1)
    kernels = (
        rng.normal(0, 0.3, (*kernel_mask.shape[:2], config.dimensions)) * kernel_mask
    )
    weights = kernels[:, :, 0].sum(0)
    params = (
        np.pad(embeddings, [(1, 0), (0, 0)]),
        kernels,
        0 * weights,
        weights,
        np.zeros(1),
    )
    return TextCnn(config, known_rows, *(param.astype(np.float32) for param in params))


def _build_kernel_mask(config: TextCnnConfig) -> np.ndarray:
    """Return a mask of the positions in the widest window that fall within each filter's width."""
    widths = np.repeat(config.widths, config.filters_per_width)
    return (np.arange(widths.max())[:, None] < widths)[..., None]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
