"""Range bars: candles that close once the price has moved through a given range.

Each bar's start depends on all earlier bars, but a high-volume day can still be split across tasks. The only
state a block of trades needs is the low and high of the bar that is open when the block begins, and that bar
can only close at a trade that sets a new low or high within the block. The algorithm has three steps:

1. For each such trade, compute the block's exit state assuming the incoming bar closes there.
2. Chain these transitions in one small pass per symbol and day to get each block's entry state.
3. Build partial bars within each block, then aggregate to merge the bars that span blocks.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.trades import SYMBOL_DATE_KEY, TRADE_ORDER
from tallymill.operators.market.cleaning import (
    build_trade_sequence,
    filter_valid_trades,
)
from tallymill.operators.ordering import BLOCK, repartition_by_block

_DAY_BLOCK_KEYS = (*SYMBOL_DATE_KEY, BLOCK)
_KEY_SCHEMA = f"symbol string, trade_date date, {BLOCK} bigint"
_TRANSITION_SCHEMA = f"{_KEY_SCHEMA}, low double, high double, num_closed bigint, exit_low double, exit_high double"
_ENTRY_STATE_SCHEMA = f"{_KEY_SCHEMA}, num_closed bigint, low double, high double"
_PARTIAL_BAR_SCHEMA = (
    f"{_KEY_SCHEMA}, bar_no bigint, first_id bigint, last_id bigint, "
    "open double, high double, low double, close double, volume double, num_trades bigint"
)


class _RangeBarState(NamedTuple):
    """The number of closed bars, and the low and high of the open bar."""

    num_closed: int = 0
    low: float = np.inf
    high: float = -np.inf


def _find_closing_index(
    prices: np.ndarray,
    start: int,
    ratio: float,
    state: _RangeBarState = _RangeBarState(),
) -> int | None:
    """Return the index at which the bar closes, or None, scanning from ``start`` in chunks of doubling size."""
    low, high, chunk_size = state.low, state.high, 64
    while start < len(prices):
        chunk = prices[start : start + chunk_size]
        lows = np.minimum(np.minimum.accumulate(chunk), low)
        highs = np.maximum(np.maximum.accumulate(chunk), high)
        low, high = lows[-1], highs[-1]
        if high >= ratio * low:
            return start + int((highs >= ratio * lows).argmax())
        start = start + chunk_size
        chunk_size = 2 * chunk_size
    return None


def _compute_exit_state(
    prices: np.ndarray, start: int, ratio: float, cache: dict[int, _RangeBarState]
) -> _RangeBarState:
    """Return the block's exit state if a new bar opens at ``start``.

    Bar boundaries from different starts converge quickly, so results are memoized in ``cache``.
    """
    pending_starts = []
    while start not in cache:
        close_idx = _find_closing_index(prices, start, ratio)
        if close_idx is None:
            cache[start] = _RangeBarState(
                0,
                prices[start:].min(initial=np.inf),
                prices[start:].max(initial=-np.inf),
            )
        else:
            pending_starts.append(start)
            start = close_idx + 1
    state = cache[start]
    for bar_start in reversed(pending_starts):
        state = cache[bar_start] = _RangeBarState(
            state.num_closed + 1, state.low, state.high
        )
    return state


def _sort_trades(block: pa.Table) -> pa.Table:
    return block.sort_by([(name, "ascending") for name in TRADE_ORDER])


def _build_keyed_table(source: pa.Table, rows: np.ndarray, **columns) -> pa.Table:
    """Build a table of ``columns`` with the symbol, day and block keys taken from ``source`` at indices ``rows``."""
    return pa.table(
        {**{name: source[name].take(rows) for name in _DAY_BLOCK_KEYS}, **columns}
    )


def _compute_block_transitions(block: pa.Table, ratio: float) -> pa.Table:
    """Return the block's running low, running high and exit state for each trade that could close an incoming bar."""
    prices = _sort_trades(block)["price"].to_numpy()
    max_close_idx = _find_closing_index(prices, 0, ratio)
    candidate_prices = prices if max_close_idx is None else prices[: max_close_idx + 1]
    lows = np.minimum.accumulate(candidate_prices)
    highs = np.maximum.accumulate(candidate_prices)
    extrema_indices = np.flatnonzero(
        np.r_[True, (np.diff(lows) != 0) | (np.diff(highs) != 0)]
    )
    cache: dict[int, _RangeBarState] = {}
    num_closed, exit_low, exit_high = zip(
        *(
            _compute_exit_state(prices, i + 1, ratio, cache)
            for i in extrema_indices.tolist()
        )
    )
    return _build_keyed_table(
        block,
        extrema_indices,
        low=lows[extrema_indices],
        high=highs[extrema_indices],
        num_closed=np.array(num_closed) + 1,
        exit_low=np.array(exit_low),
        exit_high=np.array(exit_high),
    )


def _compute_entry_states(transitions: pa.Table, ratio: float) -> pa.Table:
    """Return the entry state of each block for one symbol and day."""
    transitions = transitions.sort_by(
        [(BLOCK, "ascending"), ("high", "ascending"), ("low", "descending")]
    )
    blocks, lows, highs, num_closed, exit_lows, exit_highs = (
        transitions[name].to_numpy()
        for name in (BLOCK, "low", "high", "num_closed", "exit_low", "exit_high")
    )
    block_starts = np.flatnonzero(np.r_[True, np.diff(blocks) != 0])
    states = [_RangeBarState()]
    for start, end in zip(block_starts, block_starts[1:]):
        state = states[-1]
        low = np.minimum(lows[start:end], state.low)
        high = np.maximum(highs[start:end], state.high)
        closes_bar = high >= ratio * low
        idx = start + closes_bar.argmax()
        if closes_bar.any():
            states.append(
                _RangeBarState(
                    state.num_closed + num_closed[idx], exit_lows[idx], exit_highs[idx]
                )
            )
        else:
            states.append(_RangeBarState(state.num_closed, low[-1], high[-1]))
    return _build_keyed_table(
        transitions,
        block_starts,
        **{
            name: np.array(values)
            for name, values in zip(_RangeBarState._fields, zip(*states))
        },
    )


def _build_partial_bars(
    block: pa.Table, entry_state: pa.Table, ratio: float
) -> pa.Table:
    """Return a partial aggregate for each bar that overlaps the block."""
    block = _sort_trades(block)
    ids, prices, quantities = (
        block[name].to_numpy() for name in ("trade_id", "price", "quantity")
    )
    state = _RangeBarState(
        *(entry_state[name][0].as_py() for name in _RangeBarState._fields)
    )
    bar_starts = [0]
    close_idx = _find_closing_index(prices, 0, ratio, state)
    while close_idx is not None and close_idx + 1 < len(prices):
        bar_starts.append(close_idx + 1)
        close_idx = _find_closing_index(prices, close_idx + 1, ratio)
    first_indices = np.array(bar_starts)
    last_indices = np.r_[first_indices[1:], len(prices)] - 1
    return _build_keyed_table(
        block,
        first_indices,
        bar_no=state.num_closed + 1 + np.arange(len(first_indices)),
        first_id=ids[first_indices],
        last_id=ids[last_indices],
        open=prices[first_indices],
        high=np.maximum.reduceat(prices, first_indices),
        low=np.minimum.reduceat(prices, first_indices),
        close=prices[last_indices],
        volume=np.add.reduceat(quantities, first_indices),
        num_trades=last_indices - first_indices + 1,
    )


def range_bars(trades: DataFrame, ratio: float = 1.005) -> DataFrame:
    """Build range bars per symbol and UTC day, each closing at the trade that makes high >= ``ratio`` * low.

    Bars are numbered from 1, and only a day's last bar can have ``closed`` false. Duplicate rows are counted once.
    """
    sequence = build_trade_sequence(
        filter_valid_trades(trades), "price", "quantity", by_day=True
    )
    blocks = repartition_by_block(sequence, SYMBOL_DATE_KEY).groupBy(*_DAY_BLOCK_KEYS)
    entry_states = (
        blocks.applyInArrow(
            lambda block: _compute_block_transitions(block, ratio), _TRANSITION_SCHEMA
        )
        .groupBy(*SYMBOL_DATE_KEY)
        .applyInArrow(
            lambda transitions: _compute_entry_states(transitions, ratio),
            _ENTRY_STATE_SCHEMA,
        )
    )
    partial_bars = blocks.cogroup(entry_states.groupBy(*_DAY_BLOCK_KEYS)).applyInArrow(
        lambda block, entry_state: _build_partial_bars(block, entry_state, ratio),
        _PARTIAL_BAR_SCHEMA,
    )
    return partial_bars.groupBy(*SYMBOL_DATE_KEY, "bar_no").agg(
        F.min_by("first_id", BLOCK).alias("first_id"),
        F.max_by("last_id", BLOCK).alias("last_id"),
        F.min_by("open", BLOCK).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", BLOCK).alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("num_trades").alias("num_trades"),
        (F.max("high") >= ratio * F.min("low")).alias("closed"),
    )
