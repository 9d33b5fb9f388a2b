"""Tests for trade analytics with no reference SQL, checked against Python implementations and error bounds."""

import math
import random
from bisect import bisect_left, bisect_right

import pytest

from tallymill.functions.times import MINUTE_MS
from tallymill.operators.market.sequences import aggregate_trades
from tallymill.operators.market.series import compute_ema_and_rsi
from tallymill.plans.sequences import AGGREGATE_TRADES_SQL, range_bars
from tallymill.plans.series import candle_exponential_averages
from tallymill.plans.statistics import trade_size_quantiles
from tallymill.sources.catalog import read_table
from tests import brute_force
from tests.brute_force import group_by
from tests.comparing import assert_matches_sql, assert_rows, collect_rows
from tests.made_up import NEW_YEAR_MS, Trade, make_df, write_tables


def _compute_expected_range_bars(tables):
    for day, trades in group_by(
        brute_force.load_valid_trades(tables), brute_force.day_of
    ).items():
        bar_trades, bar_no = [], 1
        for trade in trades:
            bar_trades.append(trade)
            prices = [t.price for t in bar_trades]
            is_closed = max(prices) >= 1.005 * min(prices)
            if is_closed or trade is trades[-1]:
                candle = (
                    prices[0],
                    max(prices),
                    min(prices),
                    prices[-1],
                    sum(t.quantity for t in bar_trades),
                    len(bar_trades),
                )
                yield *day, bar_no, bar_trades[
                    0
                ].trade_id, trade.trade_id, *candle, is_closed
                bar_trades, bar_no = [], bar_no + 1


@pytest.mark.query(run=range_bars)
def test_range_bars_match_sequential_reference(result, tables):
    assert_rows(result, _compute_expected_range_bars(tables))


@pytest.mark.usefixtures("tiny_blocks")
def test_range_bars_handle_multi_block_spans_and_non_converging_boundaries(
    spark, tmp_path
):
    rng = random.Random(2)
    prices_by_symbol = {
        "CLIMB": [100 * 1.0007**step for step in range(500)],
        "FALL": [100 * 0.99995**step for step in range(500)],
        "DRIFT": [100 + math.sin(step / 60) + rng.random() / 5 for step in range(1000)],
        "JUMPY": [rng.choice([100.0, 100.5, 101.0]) for _ in range(300)],
    }
    trades = [
        Trade(symbol, step, price)
        for symbol, prices in prices_by_symbol.items()
        for step, price in enumerate(prices)
    ]
    tables = write_tables(tmp_path, trades=trades)
    assert_rows(range_bars(spark, tables), _compute_expected_range_bars(tables))


def test_consecutive_fills_are_aggregated_across_stripe_boundaries(spark, odd_tables):
    actual = aggregate_trades(read_table(spark, odd_tables, "trades"), stripe_ids=4)
    assert_matches_sql(actual, AGGREGATE_TRADES_SQL, odd_tables)


def _compute_ema(values, alpha):
    ema = values[:1]
    for value in values[1:]:
        ema.append(alpha * value + (1 - alpha) * ema[-1])
    return ema


def _compute_expected_emas(tables):
    for symbol, trades in group_by(
        brute_force.load_valid_trades(tables), lambda trade: trade.symbol
    ).items():
        close_by_minute = {
            trade.timestamp // MINUTE_MS * MINUTE_MS: trade.price for trade in trades
        }
        closes = list(close_by_minute.values())
        changes = [close - prev_close for prev_close, close in zip(closes, closes[1:])]
        avg_gains, avg_losses = (
            _compute_ema([max(sign * change, 0) for change in changes], 1 / 14)
            for sign in (1, -1)
        )
        rsi_values = [
            None,
            *(
                100 * gain / (gain + loss) if gain + loss else None
                for gain, loss in zip(avg_gains, avg_losses)
            ),
        ]
        for row in zip(
            close_by_minute,
            closes,
            _compute_ema(closes, 2 / 13),
            _compute_ema(closes, 2 / 27),
            rsi_values,
        ):
            yield symbol, *row


@pytest.mark.query(run=candle_exponential_averages)
def test_ema_matches_recurrence(result, tables):
    assert_rows(result, _compute_expected_emas(tables))


def test_ema_stays_accurate_over_full_days_and_long_flat_periods(spark, tmp_path):
    closes = (
        [5.0] * 3
        + [1e6 + 1e4 * math.sin(minute) for minute in range(3000)]
        + [1e-4] * 4000
    )
    trades = [
        Trade("ABC", step, close, timestamp=NEW_YEAR_MS + step * MINUTE_MS)
        for step, close in enumerate(closes)
    ]
    tables = write_tables(tmp_path, trades=trades)
    assert_rows(
        candle_exponential_averages(spark, tables), _compute_expected_emas(tables)
    )


def test_shortest_ema_spans_do_not_overflow(spark):
    closes = [1e6 + 1e4 * math.sin(minute) for minute in range(3000)]
    trades = [
        Trade("ABC", step, close, timestamp=NEW_YEAR_MS + step * MINUTE_MS)
        for step, close in enumerate(closes)
    ]
    actual = compute_ema_and_rsi(
        make_df(spark, "trades", trades), fast=2, slow=3, strength=2
    )
    expected = zip(
        (trade.timestamp for trade in trades),
        _compute_ema(closes, 2 / 3),
        _compute_ema(closes, 2 / 4),
    )
    assert_rows(actual.select("open_time", "ema_2", "ema_3"), expected)


@pytest.mark.query(run=trade_size_quantiles)
def test_size_quantiles_are_within_rank_error_bound(result, tables):
    positive_size_trades = [
        trade
        for trade in brute_force.load_trades(tables)
        if brute_force.is_positive(trade.quote_qty)
    ]
    groups = group_by(
        positive_size_trades,
        lambda trade: (trade.symbol, "sell" if trade.is_buyer_maker else "buy"),
    )
    groups |= group_by(positive_size_trades, lambda trade: (trade.symbol, "all"))
    rows = collect_rows(result)
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(trades)) for key, trades in groups.items()
    )
    for row in rows:
        sizes = sorted(trade.quote_qty for trade in groups[row.symbol, row.side])
        assert row.q50 <= row.q90 <= row.q99
        for quantile, estimate in ((0.5, row.q50), (0.9, row.q90), (0.99, row.q99)):
            assert estimate in sizes
            assert bisect_left(sizes, estimate) <= (quantile + 0.001) * len(sizes) + 1
            assert bisect_right(sizes, estimate) >= (quantile - 0.001) * len(sizes) - 1
