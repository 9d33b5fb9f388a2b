"""Represent a batch of texts as a flat sequence of units (bytes or words), with position ranges into that sequence."""

from abc import ABC, abstractmethod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallymill.llm.batches import (
    to_list_array,
    get_bytes_and_offsets,
    expand_ranges,
    list_lengths,
    factorize,
    lengths_to_offsets,
)
from tallymill.llm.words import split_words

SPANS_TYPE = "array<struct<start: int, stop: int>>"


class Ranges(NamedTuple):
    """Half-open ranges of positions."""

    starts: np.ndarray
    stops: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return self.stops - self.starts

    def merged(self) -> "Ranges":
        """Merge adjacent or overlapping ranges. The ranges must be in ascending order."""
        has_gap = self.starts[1:] > self.stops[:-1]
        starts = self.starts[1:][has_gap]
        stops = self.stops[:-1][has_gap]
        return Ranges(
            np.append(self.starts[:1], starts), np.append(stops, self.stops[-1:])
        )

    def cut(self, max_length: int) -> "Ranges":
        """Split each range into the fewest subranges of at most ``max_length`` positions."""
        num_parts = -(-self.lengths // max_length)
        starts = self.starts.repeat(num_parts) + max_length * expand_ranges(
            0, num_parts
        )
        return Ranges(
            starts, np.minimum(starts + max_length, self.stops.repeat(num_parts))
        )


class TextUnits(ABC):
    """The units of a batch of texts, indexed consecutively. A window is identified by the position of its first unit."""

    SPARK_TYPE: str

    # The position of each text's first unit, followed by the total unit count.
    offsets: np.ndarray

    @abstractmethod
    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash per unit that is deterministic across tasks."""

    @abstractmethod
    def texts(self, ranges: Ranges, lengths: np.ndarray) -> pa.Array:
        """Concatenate the units in ``ranges`` into texts of the given ``lengths``."""

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def locate(self, ranges: Ranges) -> tuple[np.ndarray, Ranges]:
        """Return the text index and text-relative positions of each range. The ``ranges`` must each be non-empty."""
        rows = np.searchsorted(self.offsets, ranges.starts, "right") - 1
        return rows, Ranges(
            ranges.starts - self.offsets[rows], ranges.stops - self.offsets[rows]
        )

    def place(self, starts: pa.ListArray, stops: pa.ListArray) -> Ranges:
        """Convert text-relative ``starts`` and ``stops`` to ranges in the flat sequence."""
        shifted = (
            bounds.flatten().to_numpy() + self.offsets[:-1].repeat(list_lengths(bounds))
            for bounds in (starts, stops)
        )
        return Ranges(*shifted)

    def windows(self, window: int, without: Ranges | None = None) -> Ranges:
        """Return the maximal runs of windows that fit in one text and start outside the disjoint ranges ``without``."""
        text_ends = self.offsets[1:]
        tails = Ranges(np.maximum(self.offsets[:-1], text_ends - window + 1), text_ends)
        starts, stops = (
            tails
            if without is None
            else (np.sort(np.append(*pair)) for pair in zip(tails, without))
        )
        gaps = Ranges(np.append(0, stops[:-1]), starts)
        return Ranges(gaps.starts[gaps.lengths > 0], gaps.stops[gaps.lengths > 0])

    def remove(
        self, windows: Ranges, window: int
    ) -> tuple[np.ndarray, pa.ListArray, pa.Array]:
        """Remove the sorted ``windows``, returning each text's removed unit count, maximal spans and remaining text."""
        rows, _ = self.locate(windows)
        # Pad by one position between texts so that spans are not merged across text boundaries.
        padded = Ranges(
            windows.starts + rows, windows.stops + window - 1 + rows
        ).merged()
        rows = rows[np.searchsorted(windows.starts + rows, padded.starts)]
        removed = Ranges(padded.starts - rows, padded.stops - rows)
        counts = np.bincount(rows, removed.lengths, len(self.lengths)).astype(np.int64)
        bounds = [positions.astype(np.int32) for positions in self.locate(removed)[1]]
        spans = to_list_array(
            np.bincount(rows, None, len(counts)),
            pa.StructArray.from_arrays(bounds, ["start", "stop"]),
        )
        return (
            counts,
            spans,
            self.texts(self.windows(1, removed), self.lengths - counts),
        )


class ByteUnits(TextUnits):
    """Texts represented as byte sequences."""

    SPARK_TYPE = "binary"

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = get_bytes_and_offsets(texts)

    def hashes(self) -> np.ndarray:
        return self.data.astype(np.uint64)

    def texts(self, ranges: Ranges, lengths: np.ndarray) -> pa.Array:
        data = memoryview(self.data)
        joined = b"".join(
            [
                data[start:stop]
                for start, stop in zip(ranges.starts.tolist(), ranges.stops.tolist())
            ]
        )
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(lengths)),
            pa.py_buffer(joined),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
            pa.binary()
        )


class WordUnits(TextUnits):
    """Texts represented as word sequences. Text is rebuilt by joining words with single spaces."""

    SPARK_TYPE = "string"

    def __init__(self, texts: pa.Array):
        words = split_words(texts)
        self.words = words.flatten()
        self.offsets = lengths_to_offsets(list_lengths(words))

    def hashes(self) -> np.ndarray:
        word_ids, vocabulary = factorize(self.words)
        encoded_words = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded_words), np.uint64, len(encoded_words)
        )[word_ids]

    def texts(self, ranges: Ranges, lengths: np.ndarray) -> pa.Array:
        return pc.binary_join(
            to_list_array(
                lengths, self.words.take(expand_ranges(ranges.starts, ranges.lengths))
            ),
            " ",
        )
