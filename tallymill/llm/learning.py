"""Tokenization, feature hashing and optimization shared by the two word-level models."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.batches import (
    expand_ranges,
    list_lengths,
    factorize,
    lengths_to_offsets,
)
from tallymill.llm.words import split_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase ``words`` and strip leading and trailing non-letters. Words without letters become empty strings."""
    trimmed = pc.extract_regex(pc.utf8_lower(words), r"(?P<form>\pL(?:.*[\pL\pM])?)")
    return pc.struct_field(trimmed, "form").fill_null("")


class Sequences(NamedTuple):
    """Tokenized texts: per-text word counts and per-word indices into ``forms``. Excludes words without letters."""

    lengths: np.ndarray
    numbers: np.ndarray
    forms: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Sequences":
        words = split_words(texts)
        raw_word_ids, unique_words = factorize(words.flatten())
        form_ids, forms = factorize(
            pa.concat_arrays([pa.array([""]), normalize_words(unique_words)])
        )
        word_ids = form_ids[1:][raw_word_ids] - 1
        lengths = np.diff(
            lengths_to_offsets(word_ids >= 0)[lengths_to_offsets(list_lengths(words))]
        )
        return cls(lengths, word_ids[word_ids >= 0], forms[1:])


class Spellings(NamedTuple):
    """Hashed word features: ``whole`` has one per word, and ``grams`` has one per n-gram size and character position.

    Words are padded with a space on each side to distinguish prefixes and suffixes from interior n-grams.
    Feature 0 is padding for n-grams that would run past the end of a word, and its weights must stay zero.
    """

    whole: np.ndarray
    grams: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(
        cls, words: pa.Array, ngram_sizes: Sequence[int], hash_bits: int
    ) -> "Spellings":
        """Hash ``words`` and their character n-grams to feature ids from 1 to ``2 ** hash_bits``."""
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64) + 2
        padded_text = (
            f" {'  '.join(words.to_numpy(zero_copy_only=False))} " if len(words) else ""
        )
        code_points = np.frombuffer(padded_text.encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        remaining_chars = -expand_ranges(-lengths, lengths)

        def mix_bits(values: np.ndarray) -> np.ndarray:
            return (values ^ values >> np.uint64(29)) * _HASH_MULTIPLIER

        def to_feature_ids(hashes: np.ndarray) -> np.ndarray:
            return (hashes >> np.uint64(64 - hash_bits)).astype(np.int32) + 1

        ngram_ids, hashes = [], np.zeros_like(code_points)
        for size in range(1, max(ngram_sizes) + 1):
            hashes = mix_bits(hashes + np.roll(code_points, 1 - size))
            if size in ngram_sizes:
                ngram_ids.append(to_feature_ids(hashes) * (remaining_chars >= size))
        positional_hashes = mix_bits(
            mix_bits(code_points) + remaining_chars.astype(np.uint64)
        )
        word_hashes = mix_bits(
            np.add.reduceat(
                mix_bits(positional_hashes), lengths_to_offsets(lengths)[:-1]
            )
        )
        return cls(to_feature_ids(word_hashes), np.array(ngram_ids), lengths)

    def take(self, indices: np.ndarray) -> "Spellings":
        positions = expand_ranges(
            lengths_to_offsets(self.lengths)[indices], self.lengths[indices]
        )
        return Spellings(
            self.whole[indices], self.grams[:, positions], self.lengths[indices]
        )

    def pool(self, table: np.ndarray) -> np.ndarray:
        """Look up each word's n-grams in ``table`` and sum the matching rows."""
        position_values = table.take(self.grams[0], axis=0)
        for ngram_ids in self.grams[1:]:
            position_values += table.take(ngram_ids, axis=0)
        return np.add.reduceat(position_values, lengths_to_offsets(self.lengths)[:-1])

    def unpool(self, word_values: np.ndarray, num_rows: int) -> np.ndarray:
        """Apply the transpose of ``pool``: for each n-gram, sum ``word_values`` over the words that contain it."""
        position_values = word_values.repeat(self.lengths, axis=0)
        table = sum(
            scatter_add_rows(position_values, ngram_ids, num_rows)
            for ngram_ids in self.grams
        )
        table[0] = 0
        return table


def scatter_add_rows(
    values: np.ndarray, indices: np.ndarray, num_rows: int
) -> np.ndarray:
    """Sum the rows of ``values`` into a new matrix of ``num_rows`` rows, at the given row ``indices``."""
    return np.stack(
        [np.bincount(indices, column, num_rows) for column in values.T],
        axis=1,
        dtype=values.dtype,
    )


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with in-place updates and linear learning rate decay."""

    def __init__(
        self, weights: Sequence[np.ndarray], learning_rate: float, num_steps: int
    ):
        self._weights = weights
        self._rates = enumerate(
            np.linspace(learning_rate, 0, num_steps, endpoint=False).tolist(), 1
        )
        self._moments = [
            np.zeros((2, *weight.shape), weight.dtype) for weight in weights
        ]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        step_num, learning_rate = next(self._rates)
        learning_rate *= (1 - 0.99**step_num) ** 0.5 / (1 - 0.9**step_num)
        for weights, gradient, (mean, mean_square) in zip(
            self._weights, gradients, self._moments, strict=True
        ):
            mean += 0.1 * (gradient - mean)
            mean_square += 0.01 * (gradient * gradient - mean_square)
            weights -= learning_rate * mean / (np.sqrt(mean_square) + 1e-6)
