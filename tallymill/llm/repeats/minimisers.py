"""Minimisers: the n-gram with the smallest hash in each window. Identical windows have the same minimiser."""

from collections.abc import Callable

import numpy as np

from tallymill.llm.batches import run_start_mask
from tallymill.llm.repeats.units import Ranges, TextUnits

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly combining two sub-windows, which may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    mixed *= _HASH_MULTIPLIER
    return mixed


class Minimisers:
    """Computes the minimiser of every window of ``window`` units, using n-grams of ``ngram_size`` units."""

    def __init__(self, units: TextUnits, window: int, ngram_size: int):
        self._windows = units.windows(window)
        self._grams_per_window = window - ngram_size + 1
        self._grams = reduce_sliding_windows(
            units.hashes(), ngram_size, _combine_hashes
        )
        self._least = reduce_sliding_windows(
            self._grams, self._grams_per_window, np.minimum
        )

    def runs(self) -> tuple[Ranges, np.ndarray]:
        """Return the runs of consecutive windows that share a minimiser, and each run's minimiser hash.

        Run length is capped at the number of windows one n-gram can belong to. Longer runs, which occur in periodic
        text, are split.
        """
        boundaries = np.append(run_start_mask(self._least), True)
        boundaries[self._windows.starts] = boundaries[self._windows.stops] = True
        boundaries = np.flatnonzero(boundaries)
        starts, stops = boundaries[:-1], boundaries[1:]
        num_opened, num_closed = (
            np.searchsorted(endpoints, starts, "right") for endpoints in self._windows
        )
        runs = Ranges(
            starts[num_opened > num_closed], stops[num_opened > num_closed]
        ).cut(self._grams_per_window)
        return runs, self._least[runs.starts].view(np.int64)

    def recurring(self) -> np.ndarray:
        """Return the hashes of minimisers that occur twice in a row, where one run may contain duplicate windows."""
        width = self._grams_per_window
        if not len(self._least):
            return np.empty(0, np.int64)
        hashes = self._grams[
            self._grams
            == reduce_sliding_windows(np.pad(self._least, width - 1), width, np.maximum)
        ]
        return hashes[~run_start_mask(hashes)].view(np.int64)
