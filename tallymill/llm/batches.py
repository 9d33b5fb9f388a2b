"""Helpers for processing Arrow batches inside tasks, representing ragged data as flat arrays with row offsets."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row ``lengths`` to start offsets, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened element, given the row ``lengths``."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the given integer ranges and concatenate them into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def to_list_array(lengths: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def filter_lists(lists: pa.ListArray, mask: np.ndarray) -> pa.ListArray:
    """Filter the elements of each list using a boolean ``mask`` over the flattened values."""
    if mask.all():
        return lists
    lengths = np.diff(lengths_to_offsets(mask)[lengths_to_offsets(list_lengths(lists))])
    return to_list_array(lengths, lists.flatten().filter(mask))


def concatenate_lists(lists: pa.ListArray, group_sizes: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive ``lists`` in groups of ``group_sizes``, returning one list per group."""
    return to_list_array(
        np.diff(
            lengths_to_offsets(list_lengths(lists))[lengths_to_offsets(group_sizes)]
        ),
        lists.flatten(),
    )


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of all non-null ``strings`` as one array, along with their offsets into it."""
    _, offsets, data = (binary_array := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def factorize(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values``, returning the codes and the unique values in order of first appearance."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices whose ``sizes`` sum to at most ``limit``. An oversized row gets its own slice."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return ``chunk_slices`` for ``texts``, measuring strings in bytes and token id lists in tokens."""
    sizes = (
        list_lengths(texts)
        if pa.types.is_list(texts.type)
        else pc.binary_length(texts).to_numpy()
    )
    return chunk_slices(sizes, limit)


def apply_in_chunks(
    function: Callable[..., pa.Array],
    result_type: str,
    *inputs: Column,
    limit: int = CHUNK_BYTES,
) -> Column:
    """Apply ``function`` to ``inputs`` as an Arrow UDF, in chunks of about ``limit`` bytes of the first (text) input.

    Spark's batches contain thousands of documents, so their intermediate arrays would exceed both the CPU cache and
    a worker's memory budget.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in text_chunks(batch.field(0), limit):
                yield function(*batch[chunk].flatten())

    # Marked nondeterministic only to stop the optimizer from duplicating the UDF call in a filter.
    return F.arrow_udf(apply, result_type).asNondeterministic()(F.struct(*inputs))
