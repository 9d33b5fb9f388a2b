"""Word-level language tagger with affix, n-gram and lexicon features, trained on synthetic code-switched text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.batches import (
    expand_ranges,
    factorize,
    lengths_to_offsets,
    lengths_to_row_indices,
    run_start_mask,
)
from tallymill.llm.language.crf import forward_backward
from tallymill.llm.learning import (
    Adam,
    Sequences,
    Spellings,
    normalize_words,
    scatter_add_rows,
)

# Character n-gram sizes. At word boundaries, these capture affixes of up to three letters.
_NGRAM_SIZES = (1, 2, 3, 4)
_FEATURE_BITS = 16

# Approximate words per training span, and the number of spans concatenated into each training sequence.
_SPAN_WORDS = 12
_SPANS_PER_SEQUENCE = 4

_TRAINING_STEPS = 25
_LEARNING_RATE = 0.25
_WEIGHT_DECAY = 1e-5


def _build_code_switched_sequences(
    sequences: Sequences, labels: np.ndarray
) -> tuple[Sequences, np.ndarray]:
    """Shuffle spans of monolingual texts into code-switched sequences, and return them with per-word labels."""
    rng = np.random.default_rng(0)
    row_indices = lengths_to_row_indices(sequences.lengths)
    span_starts = np.flatnonzero(
        run_start_mask(row_indices) | (rng.random(len(row_indices)) < 1 / _SPAN_WORDS)
    )
    order = rng.permutation(len(span_starts))
    span_lengths = np.diff(span_starts, append=len(row_indices))[order]
    word_indices = expand_ranges(span_starts[order], span_lengths)
    lengths = np.add.reduceat(
        span_lengths, np.arange(0, len(order), _SPANS_PER_SEQUENCE)
    )
    return (
        Sequences(lengths, sequences.numbers[word_indices], sequences.forms),
        labels[row_indices[word_indices]],
    )


@dataclass
class Tagger:
    """A conditional random field over ``languages``. ``listed`` flags the languages of each ``lexicon`` word."""

    languages: list[str]
    lexicon: pa.Array
    listed: np.ndarray
    gram_weights: np.ndarray
    lexicon_weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, sample: pa.Table, frequent_words: pa.Table) -> "Tagger":
        """Train on ``sample`` (``label``, ``text``), with a lexicon from ``frequent_words`` (``label``, ``word``)."""
        languages = pc.unique(sample["label"]).sort()
        frequent_words = frequent_words.filter(
            pc.is_in(frequent_words["label"], languages)
        )
        lexicon_ids, lexicon = factorize(
            normalize_words(frequent_words["word"].combine_chunks())
        )
        sizes = (len(lexicon) + 1, 2**_FEATURE_BITS + 1, len(languages), len(languages))
        tagger = cls(
            languages.to_pylist(),
            lexicon,
            *(np.zeros((size, len(languages)), np.float32) for size in sizes)
        )
        tagger.listed[
            lexicon_ids, pc.index_in(frequent_words["label"], languages).to_numpy()
        ] = 1
        sequences = Sequences.of(sample["text"].combine_chunks())
        if len(sequences.numbers):
            tagger._maximize_likelihood(
                *_build_code_switched_sequences(
                    sequences, pc.index_in(sample["label"], languages).to_numpy()
                )
            )
        return tagger

    def _features(self, forms: pa.Array) -> tuple[Spellings, np.ndarray]:
        lexicon_ids = (
            pc.index_in(forms, self.lexicon).fill_null(len(self.lexicon)).to_numpy()
        )
        return (
            Spellings.of(forms, _NGRAM_SIZES, _FEATURE_BITS),
            self.listed[lexicon_ids],
        )

    def _infer(
        self, sequences: Sequences, spellings: Spellings, lexicon_features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        form_scores = (
            spellings.pool(self.gram_weights) / len(_NGRAM_SIZES)
            + lexicon_features @ self.lexicon_weights
        )
        return forward_backward(
            form_scores.take(sequences.numbers, axis=0),
            sequences.lengths,
            self.transitions,
        )

    def _maximize_likelihood(self, sequences: Sequences, labels: np.ndarray) -> None:
        """Fit the weights with Adam. Each feature's gradient is its expected count minus its observed count."""
        spellings, lexicon_features = self._features(sequences.forms)
        observed = np.eye(len(self.languages), dtype=np.float32)[labels]
        successor_indices = np.delete(
            np.arange(len(labels)), lengths_to_offsets(sequences.lengths)[:-1]
        )
        observed_transitions = (
            observed[successor_indices - 1].T @ observed[successor_indices]
        )
        weights = [self.gram_weights, self.lexicon_weights, self.transitions]
        optimizer = Adam(weights, _LEARNING_RATE, _TRAINING_STEPS)
        for _ in range(_TRAINING_STEPS):
            expected, expected_transitions = self._infer(
                sequences, spellings, lexicon_features
            )
            residuals = scatter_add_rows(
                expected - observed, sequences.numbers, len(sequences.forms)
            )
            grads = (
                spellings.unpool(residuals, len(weights[0])),
                lexicon_features.T @ residuals,
                expected_transitions - observed_transitions,
            )
            optimizer.step(
                [
                    grad / len(labels) + _WEIGHT_DECAY * weight
                    for grad, weight in zip(grads, weights)
                ]
            )

    def probabilities(self, sequences: Sequences) -> np.ndarray:
        """Return each word's marginal language probabilities, conditioned on its full sequence."""
        return self._infer(sequences, *self._features(sequences.forms))[0]
