"""Substring deduplication: remove word sequences that already occur in an earlier document."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallymill.llm.batches import (
    expand_ranges,
    factorize,
    lengths_to_row_indices,
    run_start_mask,
)
from tallymill.llm.repeats.minimisers import reduce_sliding_windows
from tallymill.llm.repeats.routing import MAX_PIECES, SHARD_BYTES, WindowRouter
from tallymill.llm.repeats.units import SPANS_TYPE, Ranges, WordUnits

_RESULT_FIELDS = {
    "n_words": "long",
    "n_removed": "long",
    "removed": SPANS_TYPE,
    "kept_text": "string",
}


def _rank_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.unique(left << 32 | right, return_inverse=True)[1]


def _rank_windows(word_ids: np.ndarray, window: int) -> np.ndarray:
    """Rank the sliding windows of ``word_ids`` by prefix doubling. Ranks are equal exactly when the windows are."""
    return reduce_sliding_windows(word_ids, window, _rank_pairs)


def _find_first_windows(
    pieces: WordUnits, window: int, _copies: np.ndarray
) -> np.ndarray:
    """Return the position of the first occurrence of each distinct window."""
    windows = pieces.windows(window)
    positions = expand_ranges(windows.starts, windows.lengths)
    sorted_keys = np.sort(
        _rank_windows(factorize(pieces.words)[0], window)[positions] << 32 | positions
    )
    return np.sort(sorted_keys[run_start_mask(sorted_keys >> 32)] & 0xFFFFFFFF)


def _find_cross_document_duplicates(
    texts: WordUnits, window: int, first: Ranges
) -> Ranges:
    """Return the windows that are neither a ``first`` occurrence nor a duplicate of one in the same text."""
    duplicates = texts.windows(window, without=first)
    first_positions, duplicate_positions = (
        expand_ranges(ranges.starts, ranges.lengths) for ranges in (first, duplicates)
    )
    doc_word_ids, _ = factorize(
        lengths_to_row_indices(texts.lengths) << 32 | factorize(texts.words)[0]
    )
    ranks = _rank_windows(doc_word_ids, window)
    positions = duplicate_positions[
        np.isin(
            ranks[duplicate_positions],
            ranks[first_positions],
            invert=True,
            kind="table",
        )
    ]
    return Ranges(positions, positions + 1).merged()


def _remove_repeats(texts: WordUnits, window: int, first: Ranges) -> pa.StructArray:
    results = texts.remove(
        _find_cross_document_duplicates(texts, window, first), window
    )
    return pa.StructArray.from_arrays([texts.lengths, *results], list(_RESULT_FIELDS))


def remove_repeated_words(
    docs: DataFrame,
    window: int = 13,
    most_pieces: int = MAX_PIECES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Consecutive windows that share a minimiser are packed into one string (a super-k-mer) and shuffled to that
    minimiser's shard (see ``routing``), where they are unpacked and sorted to find exact duplicates. The result does
    not depend on ``most_pieces`` or ``shard_bytes``.

    Adds ``n_words``, ``n_removed``, ``removed`` (maximal spans as zero-based word offsets, ``stop`` exclusive) and
    ``kept_text`` (the remaining words joined by single spaces).

    Null text has no words, and repeats confined to one document are not removed. Rows with the same ``doc_id`` and
    text count as one document and get the same result. Different texts with the same id are ordered arbitrarily but
    deterministically, and null ids sort last. Texts are never truncated, and empty input returns no rows.
    """
    router = WindowRouter(
        WordUnits, window, _find_first_windows, most_pieces, shard_bytes
    )
    return router.apply(
        docs,
        _remove_repeats,
        ", ".join(f"{name}: {dtype}" for name, dtype in _RESULT_FIELDS.items()),
    )
