"""Suffix array construction by induced sorting (SA-IS), and permuted longest-common-prefix (PLCP) arrays.

Based on Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting" (2009), and on
Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009). A suffix is *S-type* if it is smaller
than the next suffix in the text and *L-type* if it is larger. An *LMS* (leftmost S-type) suffix is an S-type suffix
preceded by an L-type suffix.
"""

import numpy as np

from tallymill.llm.batches import expand_ranges, lengths_to_offsets, run_start_mask

_RADIX_BITS = 16


def _radix_argsort(symbols: np.ndarray) -> np.ndarray:
    """Return a stable argsort computed in 16-bit passes, since NumPy uses radix sort for integers of up to 16 bits."""
    order = symbols.astype(np.uint16, copy=False).argsort(kind="stable")
    if symbols.dtype == np.uint16:
        return order
    return order[
        (symbols[order] >> _RADIX_BITS).astype(np.uint16).argsort(kind="stable")
    ]


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. Suffixes in a run of one symbol share a type, and the sentinel is S-type."""
    starts = np.flatnonzero(run_start_mask(text))
    symbols = text[starts]
    return np.append(symbols[:-1] < symbols[1:], True).repeat(
        np.diff(starts, append=len(text))
    )


def _induce_sort(
    text: np.ndarray, type_mask: np.ndarray, counts: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Induce the order of the suffixes in ``type_mask`` from the sorted ``seeds``.

    ``counts`` gives the number of masked suffixes per first symbol. Each symbol's bucket holds its masked suffixes
    followed by its seeds. For each suffix scanned, the preceding suffix, if in the mask, goes into the next free slot
    of its bucket, which is always ahead of the scan. All slots before the first empty one are final, so they are
    processed as one batch.
    """
    seed_symbols = text[seeds]
    bucket_offsets = lengths_to_offsets(
        counts + np.bincount(seed_symbols, minlength=len(counts))
    )
    seed_slots = np.cumsum(counts)[seed_symbols] + np.arange(len(seeds))
    slots = np.empty(bucket_offsets[-1], np.intp)
    is_filled = np.zeros(bucket_offsets[-1] + 1, bool)
    slots[seed_slots], is_filled[seed_slots] = seeds, True
    is_induced = ~is_filled[:-1]
    last_used = bucket_offsets - 1
    increments = np.arange(1, len(is_filled))
    cursor = 0
    while cursor < len(slots):
        predecessors = slots[cursor : cursor + is_filled[cursor:].argmin()] - 1
        cursor += len(predecessors)
        predecessors = predecessors.compress(type_mask.take(predecessors))
        predecessors = predecessors[_radix_argsort(text.take(predecessors))]
        symbols = text.take(predecessors).astype(np.intp)
        targets = (
            last_used[symbols]
            + increments[: len(predecessors)]
            - symbols.searchsorted(symbols)
        )
        # For repeated indices NumPy assigns the last value, which is the symbol's highest slot.
        slots[targets], is_filled[targets], last_used[symbols] = (
            predecessors,
            True,
            targets,
        )
    return slots.compress(is_induced)


class _RecursionLevel:
    """One SA-IS recursion level, for a text of symbols below ``alphabet_size`` that ends in a unique zero sentinel."""

    def __init__(self, text: np.ndarray, alphabet_size: int):
        self.text = text.astype(
            np.uint16 if alphabet_size <= 1 << _RADIX_BITS else np.uint32
        )
        self.mirrored = alphabet_size - 1 - self.text
        self.larger = ~_classify_suffixes(self.text)
        # The sentinel always sorts first and is never induced.
        self.smaller = np.append(~self.larger[:-1], False)
        self.is_leftmost = np.append(False, self.larger[:-1] & ~self.larger[1:])
        self.leftmost = np.flatnonzero(self.is_leftmost)
        self.larger_sizes = np.bincount(
            self.text.compress(self.larger), minlength=alphabet_size
        )
        self.smaller_sizes = (
            np.bincount(self.text[:-1], minlength=alphabet_size) - self.larger_sizes
        )

    def _induce(self, lms_suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Induce the L-type and S-type suffixes, which are sorted to the same extent as ``lms_suffixes``."""
        l_suffixes = _induce_sort(
            self.text, self.larger, self.larger_sizes, lms_suffixes
        )
        seeds = l_suffixes.compress(self.smaller.take(l_suffixes - 1))[::-1]
        return (
            l_suffixes,
            _induce_sort(self.mirrored, self.smaller, self.smaller_sizes[::-1], seeds)[
                ::-1
            ],
        )

    def _names(self, order: np.ndarray) -> np.ndarray:
        """Return the rank (SA-IS name) of each LMS substring, given their sorted ``order``."""
        starts = self.leftmost[order]
        lengths = np.append(np.diff(self.leftmost) + 1, 1)[order]
        is_new = run_start_mask(lengths)
        if len(ties := np.flatnonzero(~is_new)):
            positions = expand_ranges(starts[ties], lengths[ties])
            is_mismatch = (
                self.text[positions]
                != self.text[
                    positions + (starts[ties - 1] - starts[ties]).repeat(lengths[ties])
                ]
            )
            is_new[
                ties[
                    np.searchsorted(
                        np.cumsum(lengths[ties]), np.flatnonzero(is_mismatch), "right"
                    )
                ]
            ] = True
        ranks = np.empty(len(order), np.int32)
        ranks[order] = np.cumsum(is_new) - 1
        return ranks

    def _sorted_leftmost(self) -> np.ndarray:
        _, s_suffixes = self._induce(
            self.leftmost[_radix_argsort(self.text[self.leftmost])]
        )
        lms_indices = np.cumsum(self.is_leftmost, dtype=np.int32) - 1
        order = np.append(
            lms_indices[-1],
            lms_indices.take(s_suffixes.compress(self.is_leftmost.take(s_suffixes))),
        )
        ranks = self._names(order)
        alphabet_size = int(ranks[order[-1]]) + 1
        return self.leftmost[
            (
                order
                if alphabet_size == len(order)
                else _RecursionLevel(ranks, alphabet_size).suffixes()
            )
        ]

    def suffixes(self) -> np.ndarray:
        l_suffixes, s_suffixes = self._induce(self._sorted_leftmost())
        suffixes = np.full(len(self.text), len(self.text) - 1, np.int32)
        num_s_before = lengths_to_offsets(self.smaller_sizes)[:-1]
        num_l_before = np.cumsum(self.larger_sizes)
        suffixes[
            np.arange(1, len(l_suffixes) + 1) + num_s_before.repeat(self.larger_sizes)
        ] = l_suffixes
        suffixes[
            np.arange(1, len(s_suffixes) + 1) + num_l_before.repeat(self.smaller_sizes)
        ] = s_suffixes
        return suffixes


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of the byte array ``data``, in lexicographic order."""
    if not len(data):
        return np.empty(0, np.int32)
    return _RecursionLevel(np.pad(data.astype(np.uint16) + 1, (0, 1)), 257).suffixes()[
        1:
    ]


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix lengths of the suffixes at ``left`` and ``right``, comparing 8 bytes at a time."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)
    lengths = len(data) - np.maximum(left, right)
    active_pairs, offset = np.flatnonzero(lengths), 0
    while len(active_pairs):
        diff_bits = (
            uint64_view[left[active_pairs] + offset]
            ^ uint64_view[right[active_pairs] + offset]
        )
        is_mismatch = diff_bits != 0
        equal_bytes = (
            np.bitwise_count(
                ~diff_bits[is_mismatch] & (diff_bits[is_mismatch] - np.uint64(1))
            )
            >> 3
        )
        lengths[active_pairs[is_mismatch]] = np.minimum(
            lengths[active_pairs[is_mismatch]], equal_bytes.astype(np.intp) + offset
        )
        offset += 8
        active_pairs = active_pairs[~is_mismatch & (lengths[active_pairs] > offset)]
    return lengths


def build_permuted_lcp_array(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's common prefix length with its predecessor in ``suffixes``.

    If both suffixes are preceded by the same byte, the length is one less than at the previous position, so no
    comparison is needed.
    """
    positions = np.arange(len(data), dtype=np.int32)
    predecessors = np.full(len(data), len(data), np.int32)
    predecessors[suffixes[1:]] = suffixes[:-1]
    previous_bytes = np.pad(data.astype(np.int16), (1, 0), constant_values=-1)
    irreducible = np.flatnonzero(
        (previous_bytes[:-1] != previous_bytes.take(predecessors))
        | (predecessors == len(data))
    )
    match_ends = np.zeros(len(data), np.int32)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        data, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(match_ends) - positions
