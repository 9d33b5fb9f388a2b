"""Backtest a breakout strategy on one-minute candles, with fills from one-second bars per side."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.times import MINUTE_MS, SECOND_MS, time_bucket
from tallymill.functions.trades import TRADE_ORDER, trade_side
from tallymill.operators.market.bars import compact_sort_key
from tallymill.operators.market.cleaning import filter_valid_trades
from tallymill.operators.market.series import symbol_window

_SIDES = ("buy", "sell")


def _build_minute_prices(trades: DataFrame) -> DataFrame:
    """Return each traded minute's ``high``, ``low`` and ``close``, and the VWAP of each side's first traded second."""

    def compute_vwap(side: str) -> Column:
        quantity = F.when(F.col("side") == side, F.col("quantity"))
        return F.sum(F.col("price") * quantity) / F.sum(quantity)

    fills = filter_valid_trades(trades).select(
        "symbol", *TRADE_ORDER, "price", "quantity", trade_side().alias("side")
    )
    return (
        fills.distinct()
        .groupBy("symbol", time_bucket("timestamp", SECOND_MS).alias("second"))
        .agg(
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", compact_sort_key(trades, SECOND_MS)).alias("close"),
            *(compute_vwap(side).alias(side) for side in _SIDES),
        )
        .groupBy("symbol", time_bucket("second", MINUTE_MS).alias("open_time"))
        .agg(
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "second").alias("close"),
            *(
                F.min_by(side, F.when(F.isnotnull(side), F.col("second"))).alias(side)
                for side in _SIDES
            ),
        )
    )


def backtest_breakout(trades: DataFrame, lookback: int = 20) -> DataFrame:
    """Return positions entered on a close above the previous ``lookback`` candles' high and exited on one below their low.

    An order is placed at the end of the signal minute and filled at the VWAP of the next second with trades
    on its side. Open positions and unfilled orders produce nulls. Duplicate rows are counted once.
    All windows run over minute candles partitioned by symbol and share one shuffle.
    """
    history_window = symbol_window()
    lookback_window = history_window.rowsBetween(-lookback, -1)
    forward_window = (
        Window.partitionBy("symbol")
        .orderBy(F.desc("open_time"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    close = F.col("close")
    breakout = F.when(close > F.max("high").over(lookback_window), "buy").when(
        close < F.min("low").over(lookback_window), "sell"
    )
    orders = (
        _build_minute_prices(trades)
        .withColumns(
            {
                side: F.last(side, ignorenulls=True).over(forward_window)
                for side in _SIDES
            }
        )
        .withColumn(
            "signal", F.when(F.row_number().over(history_window) > lookback, breakout)
        )
        .filter("signal IS NOT NULL")
        .withColumn("previous", F.lag("signal", default="sell").over(history_window))
        .filter("signal != previous")
    )
    positions = orders.select(
        "symbol",
        (F.col("open_time") + MINUTE_MS).alias("entry_time"),
        (F.lead("open_time").over(history_window) + MINUTE_MS).alias("exit_time"),
        F.col("buy").alias("entry_price"),
        F.lead("sell").over(history_window).alias("exit_price"),
        "signal",
    )
    return (
        positions.filter("signal = 'buy'")
        .drop("signal")
        .withColumn("growth", F.expr("exit_price / entry_price"))
    )
