"""Count-based quality signals, computed over each document's full text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tallymill.llm.batches import (
    apply_in_chunks,
    list_lengths,
    factorize,
    lengths_to_row_indices,
)
from tallymill.llm.words import WORD_PATTERN, split_words

SYMBOL_PATTERN = "[#*$%&|<>]"

SIGNALS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_upper_words",
    "n_letterless_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
]


def _repeated_trigram_mask(row_indices: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a trigram that occurs more than once in the same row."""
    starts = np.flatnonzero(row_indices[:-2] == row_indices[2:])
    trigram_ids = row_indices[starts]
    for offset in range(3):
        trigram_ids, _ = factorize(trigram_ids << 32 | word_ids[starts + offset])
    mask = np.zeros(len(word_ids), bool)
    mask[starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)] = True
    return mask


def _count_lines(texts: pa.Array) -> list[np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    line_ids, unique_lines = factorize(lines.flatten())
    has_word = pc.match_substring_regex(unique_lines, WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )[line_ids]
    line_keys = (lengths_to_row_indices(list_lengths(lines)) << 32 | line_ids)[has_word]
    total, distinct = (
        np.bincount(keys >> 32, minlength=len(texts))
        for keys in (line_keys, np.unique(line_keys))
    )
    return [total, total - distinct]


def _compute_signals(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    row_indices = lengths_to_row_indices(list_lengths(words))
    word_ids, unique_words = factorize(words.flatten())
    unique_word_stats = (
        pc.utf8_length(unique_words),
        pc.count_substring_regex(unique_words, SYMBOL_PATTERN),
        pc.utf8_is_upper(unique_words),
        pc.invert(pc.match_substring_regex(unique_words, r"\pL")),
    )
    word_stats = [
        stat.to_numpy(zero_copy_only=False)[word_ids] for stat in unique_word_stats
    ]
    word_stats.append(_repeated_trigram_mask(row_indices, word_ids))
    totals = (
        np.bincount(row_indices, stat, len(texts)).astype(np.int64)
        for stat in word_stats
    )
    return pa.StructArray.from_arrays(
        [list_lengths(words), *totals, *_count_lines(texts)], SIGNALS
    )


def text_signals(text: Column) -> Column:
    """Compute a struct of ``SIGNALS`` for a non-null ``text`` column.

    The fields count words, code points in words, characters matching ``SYMBOL_PATTERN``, uppercase words, words
    without letters, words covered by a repeated trigram, non-blank lines, and non-blank lines that duplicate an
    earlier line.
    """
    return apply_in_chunks(
        _compute_signals,
        f"struct<{', '.join(f'{name}: long' for name in SIGNALS)}>",
        text,
    )
