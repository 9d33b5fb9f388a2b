"""Exact byte-pair merging: repeatedly merge the lowest-rank adjacent pair, leftmost first, until no rule applies."""

import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tallymill.llm.batches import to_list_array, list_lengths, lengths_to_offsets

# Words up to this many symbols use the vectorized path, one merge per iteration. Longer words each use a heap.
_MAX_VECTORIZED_LENGTH = 64


class MergeRules:
    """BPE merge rules, given as ``(left_id, right_id, merged_id)`` tuples in rank order."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]):
        self._ranks = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(rules)
        }
        self._wholes = np.array([merged_id for _, _, merged_id in rules], np.int64)
        self._never = len(rules)
        table = np.array(
            [*sorted(self._ranks.items()), (2**63 - 1, self._never)], np.int64
        )
        self._sorted_pairs, self._sorted_ranks = table.T.copy()

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self._sorted_pairs, pairs)
        return np.where(
            self._sorted_pairs[indices] == pairs,
            self._sorted_ranks[indices],
            self._never,
        )

    def _side_by_side(
        self, row_indices: np.ndarray, words: pa.ListArray
    ) -> list[tuple[np.ndarray, pa.ListArray]]:
        """Run vectorized merges on non-empty ``words``; return (row indices, merged words) in completion order."""
        symbols = words.flatten().to_numpy().astype(np.int64)
        lengths = list_lengths(words)
        finished = []
        ranks = self._ranks_of(symbols, np.roll(symbols, -1))
        while len(row_indices):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = self._never
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            can_merge = best_merges >> 32 != self._never
            keep_mask = can_merge.repeat(lengths)
            finished.append(
                (
                    row_indices[~can_merge],
                    to_list_array(
                        lengths[~can_merge], symbols[~keep_mask].astype(np.int32)
                    ),
                )
            )
            positions = best_merges[can_merge] & 0xFFFFFFFF
            symbols[positions], keep_mask[positions + 1] = (
                self._wholes[ranks[positions]],
                False,
            )
            ranks[positions - 1] = self._ranks_of(
                symbols[positions - 1], symbols[positions]
            )
            ranks[positions] = self._ranks_of(
                symbols[positions], symbols.take(positions + 2, mode="clip")
            )
            row_indices = row_indices[can_merge]
            lengths = lengths[can_merge] - 1
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
        return finished

    def _by_heap(self, word: list[int]) -> list[int]:
        # The sentinel -1 pads both ends of the word and also marks symbols removed by a merge.
        symbols, heap = [-1, *word, -1], []
        prev_pos = list(range(-1, len(symbols) - 1))
        next_pos = list(range(1, len(symbols) + 1))

        def get_rank(pos: int) -> int | None:
            return self._ranks.get(symbols[pos] << 32 | symbols[next_pos[pos]])

        def push_candidate(pos: int) -> None:
            if (rank := get_rank(pos)) is not None:
                heapq.heappush(heap, (rank, pos))

        for pos in range(1, len(word)):
            push_candidate(pos)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) == rank:
                symbols[pos], symbols[next_pos[pos]] = int(self._wholes[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [symbol for symbol in symbols if symbol >= 0]

    def apply(self, words: pa.ListArray) -> pa.ListArray:
        """Merge each list of symbol ids until no rule applies."""
        lengths = list_lengths(words)
        is_short = (lengths > 0) & (lengths <= _MAX_VECTORIZED_LENGTH)
        heap_results = pa.array(
            [self._by_heap(word) for word in words.filter(~is_short).to_pylist()],
            pa.list_(pa.int32()),
        )
        vectorized_results = self._side_by_side(
            np.flatnonzero(is_short), words.filter(is_short)
        )
        row_indices, merged = zip(
            (np.flatnonzero(~is_short), heap_results), *vectorized_results
        )
        return pa.concat_arrays(merged).take(np.argsort(np.concatenate(row_indices)))
