"""Toxicity model: a recurrent network over word and character n-gram embeddings, trained on document-level labels.

Labels do not locate the toxic passage within a text, so each training round selects every text's highest-scoring
window and trains on it with the text's label (multiple-instance learning).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallymill.llm.batches import (
    expand_ranges,
    lengths_to_offsets,
    lengths_to_row_indices,
    run_start_mask,
)
from tallymill.llm.learning import Adam, Sequences, Spellings, scatter_add_rows
from tallymill.llm.toxicity.network import PADDING, Network, sigmoid

WINDOW_WORDS = 128
STRIDE_WORDS = 96

_NGRAM_SIZES = (4, 5, 6, 7, 8)
_FEATURE_BITS = 19
_EMBEDDING_SIZE = 4
_HIDDEN_UNITS = 8

_TRAINING_ROUNDS = 10
_STEPS_PER_ROUND = 20
_WINDOWS_PER_CLASS = 32
_NETWORK_LEARNING_RATE = 0.015
_EMBEDDING_LEARNING_RATE = 0.5


def build_overlapping_windows(texts: Sequences) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of word IDs with one column per window, and the number of windows per text.

    Each text gets enough windows to cover it, and at least one.
    """
    window_counts = 1 - np.minimum(WINDOW_WORDS - texts.lengths, 0) // STRIDE_WORDS
    lengths = texts.lengths.repeat(window_counts)
    offsets = lengths_to_offsets(texts.lengths)[:-1].repeat(window_counts)
    starts = np.minimum(
        expand_ranges(0, window_counts) * STRIDE_WORDS,
        np.maximum(lengths - WINDOW_WORDS, 0),
    )
    positions = starts + np.arange(WINDOW_WORDS)[:, None]
    return (
        np.append(texts.numbers, PADDING)[
            np.where(positions < lengths, offsets + positions, -1)
        ],
        window_counts,
    )


def _find_highest_scoring_windows(
    scores: np.ndarray, window_counts: np.ndarray
) -> np.ndarray:
    return np.lexsort((-scores, lengths_to_row_indices(window_counts)))[
        lengths_to_offsets(window_counts)[:-1]
    ]


def _pooling_scale(spellings: Spellings) -> np.ndarray:
    """Return 1 / sqrt(length), so that long words neither dilute an informative stem nor outweigh short words."""
    return spellings.lengths[:, None].astype(np.float32) ** -0.5


def _toxic_log_ratios(class_counts: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's toxic count to a chance bound based on its clean count, floored at 0."""
    clean, toxic = class_counts.T
    expected = (clean + 1) * (toxic.sum() + 1) / (clean.sum() + 1)
    return np.log(np.maximum(toxic / (expected + 3 * np.sqrt(expected) + 0.5), 1))


class ToxicityModel(NamedTuple):
    """Classifier whose input concatenates each word's embedding with its pooled character n-gram embeddings."""

    words: np.ndarray
    grams: np.ndarray
    network: Network

    @classmethod
    def fit(
        cls, texts: pa.Array, is_toxic: np.ndarray, seed: int = 0
    ) -> "ToxicityModel":
        """Train on ``texts`` labelled by the boolean mask ``is_toxic``, which must contain both classes."""
        rng = np.random.default_rng(seed)
        sequences = Sequences.of(texts)
        spellings = Spellings.of(sequences.forms, _NGRAM_SIZES, _FEATURE_BITS)
        embeddings = np.zeros((2, 2**_FEATURE_BITS + 1, _EMBEDDING_SIZE), np.float32)
        model = cls(
            *embeddings, Network.at_random(2 * _EMBEDDING_SIZE, _HIDDEN_UNITS, rng)
        )
        model._start_from_counts(sequences, spellings, is_toxic)
        windows, window_counts = build_overlapping_windows(sequences)
        optimizer = Adam(
            model.network, _NETWORK_LEARNING_RATE, _TRAINING_ROUNDS * _STEPS_PER_ROUND
        )
        for round_number in range(_TRAINING_ROUNDS):
            inputs = model._inputs(spellings)
            if round_number:
                scores = model.network.logits(inputs, windows)
            else:
                scores = np.append(inputs.sum(axis=1), 0)[windows].max(axis=0)
            top_windows = _find_highest_scoring_windows(scores, window_counts)
            for _ in range(_STEPS_PER_ROUND):
                batch = np.concatenate(
                    [
                        rng.choice(top_windows[mask], _WINDOWS_PER_CLASS)
                        for mask in (~is_toxic, is_toxic)
                    ]
                )
                model._learn(
                    optimizer,
                    spellings,
                    windows[:, batch],
                    np.repeat([0, 1], _WINDOWS_PER_CLASS),
                )
        return model

    def _start_from_counts(
        self, texts: Sequences, spellings: Spellings, is_toxic: np.ndarray
    ) -> None:
        """Initialize the first embedding dimension with toxic log ratios, so that a few dozen examples suffice."""
        doc_words = np.sort(lengths_to_row_indices(texts.lengths) << 32 | texts.numbers)
        doc_words = doc_words[run_start_mask(doc_words)]
        doc_freqs = scatter_add_rows(
            np.eye(2, dtype=np.float32)[is_toxic[doc_words >> 32] * 1],
            doc_words & 0xFFFFFFFF,
            len(texts.forms),
        )
        self.words[:, 0] = _toxic_log_ratios(
            scatter_add_rows(doc_freqs, spellings.whole, len(self.words))
        )
        self.grams[:, 0] = _toxic_log_ratios(
            spellings.unpool(doc_freqs, len(self.grams))
        )

    def _inputs(self, spellings: Spellings) -> np.ndarray:
        pooled_ngrams = spellings.pool(self.grams) * _pooling_scale(spellings)
        return np.hstack([self.words[spellings.whole], pooled_ngrams])

    def _learn(
        self,
        optimizer: Adam,
        spellings: Spellings,
        windows: np.ndarray,
        labels: np.ndarray,
    ) -> None:
        """Take one gradient step on the cross-entropy loss. Embeddings use plain SGD so rare features change little."""
        word_ids = np.unique(windows[windows != PADDING])
        spellings = spellings.take(word_ids)
        windows = np.searchsorted(word_ids, windows, "right") - 1
        logits, backward = self.network.traced_logits(self._inputs(spellings), windows)
        gradients, d_inputs = backward(
            (sigmoid(logits) - labels.astype(np.float32)) / len(labels)
        )
        optimizer.step(gradients)
        word_updates, pooled_updates = np.hsplit(
            -_EMBEDDING_LEARNING_RATE * d_inputs, 2
        )
        np.add.at(self.words, spellings.whole, word_updates)
        ngram_updates = (pooled_updates * _pooling_scale(spellings)).repeat(
            spellings.lengths, axis=0
        )
        for ngram_ids in spellings.grams:
            np.add.at(self.grams, ngram_ids, ngram_updates)
        self.grams[0] = 0

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the maximum toxicity probability over each text's windows, or 0 for a text without words."""
        sequences = Sequences.of(texts)
        windows, window_counts = build_overlapping_windows(sequences)
        logits = self.network.logits(
            self._inputs(Spellings.of(sequences.forms, _NGRAM_SIZES, _FEATURE_BITS)),
            windows,
        )
        return sigmoid(
            np.maximum.reduceat(logits, lengths_to_offsets(window_counts)[:-1]).astype(
                float
            )
        ) * (sequences.lengths > 0)
