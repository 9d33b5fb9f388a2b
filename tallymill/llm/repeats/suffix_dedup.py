"""Suffix-array deduplication: remove every long byte sequence that occurs more than once in the corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallymill.llm.batches import expand_ranges
from tallymill.llm.repeats.routing import MAX_PIECES, SHARD_BYTES, WindowRouter
from tallymill.llm.repeats.suffix_array import (
    build_permuted_lcp_array,
    build_suffix_array,
)
from tallymill.llm.repeats.units import SPANS_TYPE, ByteUnits, Ranges

_RESULT_FIELDS = {
    "n_bytes": "long",
    "n_removed": "long",
    "removed": SPANS_TYPE,
    "kept_bytes": "binary",
    "kept_text": "string",
}


def _find_unique_windows(
    pieces: ByteUnits, window: int, copies: np.ndarray
) -> np.ndarray:
    """Return the positions of windows that occur exactly once.

    Duplicate windows are adjacent in the suffix array and share a prefix of at least ``window`` bytes.
    """
    suffixes = build_suffix_array(pieces.data)
    group_ids = np.empty(len(suffixes), np.int32)
    group_ids[suffixes] = np.cumsum(
        build_permuted_lcp_array(pieces.data, suffixes).take(suffixes) < window
    )
    windows = pieces.windows(window)
    positions = expand_ranges(windows.starts, windows.lengths)
    group_ids = group_ids[positions]
    return positions[
        np.bincount(group_ids, copies.repeat(windows.lengths))[group_ids] == 1
    ]


def _remove_repeats(texts: ByteUnits, window: int, unique: Ranges) -> pa.StructArray:
    n_removed, spans, kept_bytes = texts.remove(
        texts.windows(window, without=unique), window
    )
    kept_text = pa.array(
        [data.decode(errors="ignore").encode() for data in kept_bytes.to_pylist()],
        pa.string(),
    )
    return pa.StructArray.from_arrays(
        [texts.lengths, n_removed, spans, kept_bytes, kept_text], list(_RESULT_FIELDS)
    )


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    most_pieces: int = MAX_PIECES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every sequence of ``min_bytes`` bytes that also occurs at another position in ``docs``.

    All occurrences are removed, including overlapping ones and those within one document. Matches never cross
    document boundaries. Candidate text is partitioned into shards of about ``shard_bytes`` so that identical sequences
    are co-located (see ``routing``), and each shard is checked with a suffix array. The result is exact for any
    ``most_pieces`` and ``shard_bytes``.

    Adds ``n_bytes``, ``n_removed``, ``removed`` (maximal spans as zero-based UTF-8 byte offsets, ``stop`` exclusive),
    ``kept_bytes`` and ``kept_text``, which drops any partial characters left at span boundaries.

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Every row counts as an occurrence,
    so duplicate rows match each other. ``doc_id`` may be null or duplicated. Texts are never truncated, and empty
    input returns no rows.
    """
    router = WindowRouter(
        ByteUnits, min_bytes, _find_unique_windows, most_pieces, shard_bytes
    )
    return router.apply(
        docs,
        _remove_repeats,
        ", ".join(f"{name}: {dtype}" for name, dtype in _RESULT_FIELDS.items()),
    )
