"""A text classifier that runs a recurrent network over overlapping sliding windows of a text.

Each word is represented by its word embedding concatenated with the summed embeddings of its
character n-grams. Window logits are combined with log-sum-exp pooling, so a single positive passage
flags a text of any length, and training needs only document-level labels.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linewise.llm.arrays import (
    slice_by_budget,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    run_lengths,
    segment_sums,
)
from linewise.llm.batches import MAX_BATCH_BYTES, byte_lengths, as_byte_buffer
from linewise.llm.recurrent import Adam, Weights, forward, init_weights, sigmoid
from linewise.llm.words import ALPHANUMERIC_TABLE, Words, read_bytes

_NGRAM_SIZES = (4, 6, 8)
_FEATURE_BATCH_BYTES = 1 << 18
_POOLING_SHARPNESS = 2.0
_WINDOW_BATCH_SIZE = 512
_MIN_GRADIENT = 1e-3
_MAX_COUNT_PER_TEXT = 3
# Embeddings use a lower learning rate than the network to avoid overfitting to individual texts.
_EMBEDDING_LR_SCALE = 0.1

# The flattened feature values of a batch of words, and the feature count per word.
_Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Model architecture and training hyperparameters.

    Attributes:
        window: Window size in words.
        stride: Words between window starts; the last window is aligned to the end of the text.
        embedding: Dimension of the word embeddings and of the character n-gram embeddings.
        hidden: Number of hidden units per direction.
        features: Maximum vocabulary size, applied separately to words and n-grams.
        min_evidence: Minimum log-likelihood ratio towards the positive class to select a feature.
        steps: Number of training steps.
        batch: Number of texts sampled from each class per step.
        positive_weight: Loss weight of positive examples; negative examples have weight 1.
        rate: Initial learning rate, decayed linearly to zero.
        seed: Random seed for initialization and sampling.
    """

    window: int = 48
    stride: int = 36
    embedding: int = 6
    hidden: int = 10
    features: int = 20_000
    min_evidence: float = 8.0
    steps: int = 250
    batch: int = 16
    positive_weight: float = 0.25
    rate: float = 0.02
    seed: int = 0


def _extract_word_features(words: Words) -> _Features:
    return words.hashes(), np.ones_like(words.sizes)


def _extract_char_ngrams(words: Words) -> _Features:
    """Extract each word's n-grams as integers, padding the word with a space on both sides."""
    padded = b" " + as_byte_buffer(words.joined()).tobytes()
    counts = np.maximum(words.sizes[:, None] + 3 - _NGRAM_SIZES, 0)
    starts = concat_ranges(
        np.repeat(sizes_to_offsets(words.sizes + 1)[:-1], len(_NGRAM_SIZES)),
        counts.ravel(),
    )
    widths = np.repeat(np.tile(_NGRAM_SIZES, len(counts)), counts.ravel())
    return read_bytes(padded, starts, widths), counts.sum(axis=1)


_CHANNELS = {"words": _extract_word_features, "characters": _extract_char_ngrams}


class _EncodedTexts:
    """A batch of texts, tokenized and dictionary-encoded as word IDs."""

    def __init__(self, texts: pa.Array) -> None:
        word_batches, counts = [], []
        for rows in slice_by_budget(byte_lengths(texts), MAX_BATCH_BYTES):
            words = Words(pc.utf8_lower(texts[rows]), ALPHANUMERIC_TABLE)
            word_batches.append(words.spellings().cast(pa.string()))
            counts.append(words.counts)
        encoded = pc.dictionary_encode(pa.chunked_array(word_batches)).combine_chunks()
        self.tokens = np.asarray(encoded.indices)
        self.counts = np.concatenate(counts)
        self._starts = sizes_to_offsets(self.counts)[:-1]
        self._distinct = encoded.dictionary

    def features(self, channel: str) -> Iterator[_Features]:
        """Yield one channel's features for the distinct words, in batches."""
        for rows in slice_by_budget(byte_lengths(self._distinct), _FEATURE_BATCH_BYTES):
            yield _CHANNELS[channel](Words(self._distinct[rows], ALPHANUMERIC_TABLE))

    def words_of(self, rows: np.ndarray) -> np.ndarray:
        """Return the concatenated word IDs of the given texts."""
        return self.tokens[concat_ranges(self._starts[rows], self.counts[rows])]

    def windows(
        self, rows: np.ndarray, config: TrainingConfig
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows as columns of word IDs padded with -1, and the window count per text."""
        lengths = self.counts[rows]
        max_starts = np.maximum(lengths - config.window, 0)
        counts = -(-max_starts // config.stride) + (lengths > 0)
        text_ids = segment_ids(counts)
        window_starts = np.minimum(
            concat_ranges(0, counts) * config.stride, max_starts[text_ids]
        )
        positions = window_starts + np.arange(config.window)[:, None]
        words = self.tokens.take(positions + self._starts[rows][text_ids], mode="clip")
        return np.where(positions < lengths[text_ids], words, -1), counts


class _EmbeddingLookup:
    """A mapping from word IDs to one channel's embedding rows. The padding ID, -1, has no rows."""

    def __init__(self, features: Iterable[_Features], vocabulary: pa.Array) -> None:
        rows, counts = [], []
        for values, sizes in features:
            indices = pc.index_in(values, vocabulary)
            rows.append(np.asarray(indices.drop_null()))
            counts.append(segment_sums(np.asarray(indices.is_valid()), sizes))
        self._rows = np.concatenate(rows)
        self._counts = np.concatenate([*counts, [0]])
        self._starts = sizes_to_offsets(self._counts)[:-1]

    def rows_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the words' flattened embedding row indices, and the row count per word."""
        counts = self._counts[words]
        return self._rows[concat_ranges(self._starts[words], counts)], counts

    def embed(self, table: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Sum each word's embedding rows and divide by the square root of the row count."""
        rows, counts = self.rows_of(words)
        return (
            segment_sums(table[rows], counts)
            / np.sqrt(np.maximum(counts, 1), dtype="f4")[:, None]
        )

    def gradient(
        self, table: np.ndarray, words: np.ndarray, vector_grads: np.ndarray
    ) -> np.ndarray:
        """Backpropagate the word vector gradients to the embedding table."""
        rows, counts = self.rows_of(words)
        word_indices = segment_ids(counts)
        table_grad = np.zeros_like(table)
        np.add.at(
            table_grad,
            rows,
            vector_grads[word_indices]
            / np.sqrt(counts[word_indices, None], dtype="f4"),
        )
        return table_grad


def _softmax_pool(
    logits: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pooled logit per text and softmax weight per window. Counts must be positive."""
    max_logits = np.maximum.reduceat(logits, sizes_to_offsets(counts)[:-1])
    weights = np.exp(_POOLING_SHARPNESS * (logits - np.repeat(max_logits, counts)))
    totals = segment_sums(weights, counts)
    return max_logits + np.log(totals) / _POOLING_SHARPNESS, weights / np.repeat(
        totals, counts
    )


def _select_discriminative_features(
    texts: _EncodedTexts, labels: np.ndarray, channel: str, config: TrainingConfig
) -> tuple[pa.Array, np.ndarray]:
    """Return the features overrepresented in positive texts, and their smoothed log count ratios."""
    candidates = pa.chunked_array(
        pc.unique(values) for values, _ in texts.features(channel)
    ).unique()
    lookup = _EmbeddingLookup(texts.features(channel), candidates)
    observed = np.zeros((2, len(candidates)))
    for batch in slice_by_budget(texts.counts, _FEATURE_BATCH_BYTES // 8):
        rows = np.arange(batch.start, batch.stop)
        feature_ids, sizes = lookup.rows_of(texts.words_of(rows))
        pairs = np.sort(
            np.repeat(np.repeat(rows, texts.counts[rows]), sizes) << 32 | feature_ids
        )
        pairs = pairs[concat_ranges(0, run_lengths(pairs)) < _MAX_COUNT_PER_TEXT]
        np.add.at(
            observed.ravel(),
            labels[pairs >> 32] * len(candidates) + (pairs & 0xFFFFFFFF),
            1.0,
        )
    class_priors = (observed.sum(axis=1, keepdims=True) + 1) / (observed.sum() + 2)
    pmi = np.log(np.maximum(observed, 1e-9) / (observed.sum(axis=0) * class_priors))
    llr_scores = (observed * pmi).sum(axis=0) * (pmi[1] > 0)
    selected = np.argsort(-llr_scores, kind="stable")[: config.features]
    selected = selected[llr_scores[selected] >= config.min_evidence]
    log_negative, log_positive = np.log(observed[:, selected] / class_priors + 2)
    return candidates.take(selected), log_positive - log_negative


class WindowModel:
    """A binary sliding-window text classifier, trained on construction."""

    def __init__(
        self,
        texts: pa.Array,
        labels: np.ndarray,
        config: TrainingConfig = TrainingConfig(),
    ) -> None:
        """Fit the model to texts labelled 0 or 1; each class needs at least one text with words.

        The first dimension of each embedding is initialized from the feature's log ratio between
        the classes, which lets the network learn from a few dozen examples.
        """
        rng = np.random.default_rng(config.seed)
        encoded = _EncodedTexts(texts)
        self._shape = config
        self._network = init_weights(
            len(_CHANNELS) * config.embedding, config.hidden, rng
        )
        self._known: dict[str, pa.Array] = {}
        self._tables: Weights = {}
        for name in _CHANNELS:
            pa.default_memory_pool().release_unused()
            self._known[name], log_ratios = _select_discriminative_features(
                encoded, labels, name, config
            )
            self._tables[name] = rng.normal(
                0, 0.02, (len(log_ratios), config.embedding)
            ).astype("f4")
            self._tables[name][:, 0] = log_ratios / 2

        lookups = self._lookups(encoded)
        network_optimizer = Adam(self._network)
        table_optimizer = Adam(self._tables)
        rows_by_class = [
            np.flatnonzero((labels == label) & (encoded.counts > 0)) for label in (0, 1)
        ]
        for learning_rate in np.linspace(
            config.rate, 0, config.steps, endpoint=False
        ).tolist():
            rows = np.concatenate(
                [rng.choice(class_rows, config.batch) for class_rows in rows_by_class]
            )
            network_grads, table_grads = self._gradients(
                encoded, lookups, rows, labels[rows]
            )
            network_optimizer.step(network_grads, learning_rate)
            table_optimizer.step(table_grads, learning_rate * _EMBEDDING_LR_SCALE)

    def _lookups(self, texts: _EncodedTexts) -> dict[str, _EmbeddingLookup]:
        return {
            name: _EmbeddingLookup(texts.features(name), vocabulary)
            for name, vocabulary in self._known.items()
        }

    def _vectors(
        self, lookups: dict[str, _EmbeddingLookup], words: np.ndarray
    ) -> np.ndarray:
        vectors = [
            lookup.embed(self._tables[name], words.ravel())
            for name, lookup in lookups.items()
        ]
        return np.hstack(vectors).reshape(*words.shape, -1)

    def _logits(
        self, embed: Callable[[np.ndarray], np.ndarray], windows: np.ndarray
    ) -> np.ndarray:
        batches = np.hsplit(
            windows, range(_WINDOW_BATCH_SIZE, windows.shape[1], _WINDOW_BATCH_SIZE)
        )
        logits = [
            forward(self._network, embed(batch).mT, batch >= 0)[0] for batch in batches
        ]
        return np.concatenate(logits)

    def _gradients(
        self,
        texts: _EncodedTexts,
        lookups: dict[str, _EmbeddingLookup],
        rows: np.ndarray,
        labels: np.ndarray,
    ) -> tuple[Weights, Weights]:
        """Compute a batch's log loss gradients, using only the windows with the largest gradients."""
        windows, counts = texts.windows(rows, self._shape)
        embed = partial(self._vectors, lookups)
        pooled, window_weights = _softmax_pool(self._logits(embed, windows), counts)
        errors = (sigmoid(pooled) - labels) * np.where(
            labels, self._shape.positive_weight, 1
        )
        logit_grads = (np.repeat(errors, counts) * window_weights / len(rows)).astype(
            "f4"
        )
        selected = np.argsort(-np.abs(logit_grads), kind="stable")[:_WINDOW_BATCH_SIZE]
        selected = selected[
            np.abs(logit_grads[selected]) >= _MIN_GRADIENT * np.abs(logit_grads).max()
        ]

        windows = windows[:, selected]
        _, backward = forward(self._network, embed(windows).mT, windows >= 0)
        network_grads, input_grads = backward(logit_grads[selected])
        channel_grads = np.hsplit(
            input_grads.mT.reshape(windows.size, -1), len(lookups)
        )
        return network_grads, {
            name: lookup.gradient(self._tables[name], windows.ravel(), vector_grads)
            for (name, lookup), vector_grads in zip(
                lookups.items(), channel_grads, strict=True
            )
        }

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of the positive class for each text, or 0 if it has no words."""
        encoded = _EncodedTexts(texts)
        scores = np.zeros(len(texts))
        if len(rows := np.flatnonzero(encoded.counts)):
            words_and_padding = np.append(np.arange(encoded.tokens.max() + 1), -1)
            word_vectors = self._vectors(self._lookups(encoded), words_and_padding)
            windows, counts = encoded.windows(rows, self._shape)
            pooled, _ = _softmax_pool(
                self._logits(partial(word_vectors.take, axis=0), windows), counts
            )
            scores[rows] = sigmoid(pooled.astype(float))
        return scores
