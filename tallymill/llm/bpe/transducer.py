"""A minimal acyclic finite-state transducer from words to token ids, stored in flat arrays for memory mapping.

Ids are emitted on the earliest arc that determines them. States with the same remaining input and output are then
deduplicated, so words share suffixes as well as prefixes (Mihov and Maurel,
"Direct Construction of Minimal Acyclic Subsequential Transducers", 2001).
"""

from collections.abc import Iterable, Sequence
from itertools import chain, groupby
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.batches import (
    to_list_array,
    get_bytes_and_offsets,
    expand_ranges,
    lengths_to_offsets,
    lengths_to_row_indices,
)

# Words never contain spaces, so terminating each with a space gives a single final state.
_END_OF_WORD = " "

# The dtypes of the transducer's arrays. The file format is a header of array lengths followed by the arrays.
_DTYPES = ("<u8", "<i4", "<i4", "<i4", "<i4")


def _build_minimal_states(entries: list[tuple[bytes, tuple[int, ...]]]) -> list[tuple]:
    """Build states from sorted ``entries``, each a tuple of ``(byte, ids, target)`` arcs. The start state is last."""
    state_ids = {(): 0}

    def build_state(prefix_entries: list, depth: int, num_emitted: int) -> int:
        arcs = []
        for byte, group in groupby(prefix_entries, lambda entry: entry[0][depth]):
            group = list(group)
            output_prefix = (
                commonprefix([ids for _, ids in group])
                if len(group) > 1
                else group[0][1]
            )
            arcs.append(
                (
                    byte,
                    output_prefix[num_emitted:],
                    (
                        0
                        if byte == ord(_END_OF_WORD)
                        else build_state(group, depth + 1, len(output_prefix))
                    ),
                )
            )
        return state_ids.setdefault(tuple(arcs), len(state_ids))

    build_state(entries, 0, 0)
    return list(state_ids)


class Transducer(NamedTuple):
    """Maps words to token ids. Four 64-bit ``masks`` per state mark its arc labels; arcs are indexed in that order."""

    masks: np.ndarray
    arcs_before: np.ndarray
    targets: np.ndarray
    id_offsets: np.ndarray
    ids: np.ndarray

    @classmethod
    def compile(cls, entries: Iterable[tuple[str, Sequence[int]]]) -> "Transducer":
        """Build a transducer from ``(word, ids)`` pairs. Words must be unique."""
        states = _build_minimal_states(
            sorted(
                ((word + _END_OF_WORD).encode(), tuple(ids)) for word, ids in entries
            )
        )
        arcs = list(chain.from_iterable(states))
        labels = np.array([byte for byte, _, _ in arcs], np.int64)
        masks = np.zeros(4 * len(states), np.uint64)
        mask_indices = 4 * lengths_to_row_indices(
            np.array([len(state) for state in states])
        ) + (labels >> 6)
        np.bitwise_or.at(
            masks, mask_indices, np.uint64(1) << (labels & 63).astype(np.uint64)
        )
        arrays = (
            masks,
            lengths_to_offsets(np.bitwise_count(masks)),
            [target for _, _, target in arcs],
            lengths_to_offsets([len(ids) for _, ids, _ in arcs]),
            [token_id for _, ids, _ in arcs for token_id in ids],
        )
        return cls(*map(np.asarray, arrays, _DTYPES))

    def to_bytes(self) -> bytes:
        """Serialize to the file format read by ``memory_map``."""
        return b"".join(
            array.tobytes()
            for array in (np.array([len(field) for field in self], "<i8"), *self)
        )

    @classmethod
    def memory_map(cls, path: str) -> "Transducer":
        """Memory-map the file at ``path``, so that all workers on a machine share one copy in memory."""
        content = np.asarray(np.memmap(path, np.uint8, "r"))
        lengths = content[: 8 * len(_DTYPES)].view("<i8")
        offsets = lengths.nbytes + lengths_to_offsets(
            lengths * [np.dtype(dtype).itemsize for dtype in _DTYPES]
        )
        return cls(
            *(
                content[start:stop].view(dtype)
                for start, stop, dtype in zip(offsets, offsets[1:], _DTYPES)
            )
        )

    @property
    def num_states(self) -> int:
        return len(self.masks) // 4

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the ``words`` found, and their token ids. Vectorized across words, one byte per step."""
        data, offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(words, _END_OF_WORD, "")
        )
        arc_path = np.full(len(data), -1, np.int32)
        positions = offsets[:-1]
        states = np.full(len(words), self.num_states - 1)
        while len(positions):
            labels = data[positions]
            mask_indices = 4 * states + (labels >> 6)
            bits = np.uint64(1) << (labels & 63)
            masks = self.masks[mask_indices]
            arcs = self.arcs_before[mask_indices] + np.bitwise_count(
                masks & (bits - np.uint64(1))
            )
            arc_path[positions] = arcs = np.where(masks & bits, arcs, -1)
            is_active = (arcs >= 0) & (labels != ord(_END_OF_WORD))
            positions = positions[is_active] + 1
            states = self.targets[arcs[is_active]]
        is_known = arc_path[offsets[1:] - 1] >= 0
        lengths = np.diff(offsets)
        arc_path = arc_path[is_known.repeat(lengths)]
        output_lengths = self.id_offsets[arc_path + 1] - self.id_offsets[arc_path]
        token_counts = np.diff(
            lengths_to_offsets(output_lengths)[lengths_to_offsets(lengths[is_known])]
        )
        return is_known, to_list_array(
            token_counts,
            self.ids[expand_ranges(self.id_offsets[arc_path], output_lengths)],
        )
