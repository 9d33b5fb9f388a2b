"""Queries over each symbol's one-minute bars."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.market import backtest, series
from tallymill.plans.shared_sql import (
    CANDLE_COLUMNS,
    DISTINCT_VALID_TRADES,
    MINUTE_CANDLES,
    VALID_TRADES,
)
from tallymill.sources.catalog import read_table


def candles_gap_filled(spark: SparkSession, tables: str) -> DataFrame:
    """Build one-minute candles for each symbol's traded days, forward-filling gaps with the last close."""
    return series.build_gap_filled_candles(read_table(spark, tables, "trades"))


CANDLES_GAP_FILLED_SQL = f"""
    WITH traded AS ({MINUTE_CANDLES}),
    grid AS (
        SELECT symbol, epoch_ms(trade_date) + 60000 * unnest(range(1440)) AS open_time
        FROM (SELECT DISTINCT symbol, trade_date FROM traded)
    ),
    carried AS (
        SELECT grid.*, open, high, low, close, volume, num_trades, grid.open_time > traded.open_time AS filled
        FROM grid ASOF JOIN traded ON grid.symbol = traded.symbol AND grid.open_time >= traded.open_time
    )
    SELECT symbol, open_time, if(filled, close, open) AS open, if(filled, close, high) AS high,
           if(filled, close, low) AS low, close, if(filled, 0, volume) AS volume,
           if(filled, 0, num_trades) AS num_trades, filled
    FROM carried
"""


def order_flow_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Compute buy and sell order flow per minute, with the buy share and running daily totals for each side."""
    return series.compute_order_flow(read_table(spark, tables, "trades"))


ORDER_FLOW_BARS_SQL = f"""
    WITH flow AS (
        SELECT symbol, trade_date, open_time,
               coalesce(sum(quantity) FILTER (side = 'buy'), 0) AS buy_quantity,
               coalesce(sum(quantity) FILTER (side = 'sell'), 0) AS sell_quantity,
               sum(price * quantity) FILTER (side = 'buy') / sum(quantity) FILTER (side = 'buy') AS buy_vwap,
               sum(price * quantity) FILTER (side = 'sell') / sum(quantity) FILTER (side = 'sell') AS sell_vwap
        FROM ({VALID_TRADES})
        GROUP BY ALL
    )
    SELECT * EXCLUDE (trade_date), buy_quantity / (buy_quantity + sell_quantity) AS buy_share,
           sum(buy_quantity) OVER today AS day_buy_quantity, sum(sell_quantity) OVER today AS day_sell_quantity
    FROM flow
    WINDOW today AS (PARTITION BY symbol, trade_date ORDER BY open_time)
"""


def candle_moving_bands(spark: SparkSession, tables: str) -> DataFrame:
    """Compute Bollinger Bands: the mean of the last 20 one-minute closes, plus and minus two standard deviations."""
    return series.compute_bollinger_bands(read_table(spark, tables, "trades"))


CANDLE_MOVING_BANDS_SQL = f"""
    SELECT symbol, open_time, close, average, average + margin AS upper_band, average - margin AS lower_band
    FROM (
        SELECT *, CASE WHEN count(*) OVER recent = 20 THEN avg(close) OVER recent END AS average,
               2 * stddev_pop(close) OVER recent AS margin
        FROM ({MINUTE_CANDLES})
        WINDOW recent AS (PARTITION BY symbol ORDER BY open_time ROWS 19 PRECEDING)
    )
"""


def rolling_day_ticker(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each symbol's rolling 24-hour ticker statistics as of the end of every traded minute."""
    return series.compute_rolling_24h_stats(read_table(spark, tables, "trades"))


ROLLING_DAY_TICKER_SQL = f"""
    SELECT symbol, open_time, first(open) OVER past AS open, max(high) OVER past AS high, min(low) OVER past AS low,
           close, sum(volume) OVER past AS volume, sum(turnover) OVER past / sum(volume) OVER past AS vwap_price,
           CAST(sum(num_trades) OVER past AS BIGINT) AS num_trades
    FROM (
        SELECT symbol, open_time, {CANDLE_COLUMNS}, sum(price * quantity) AS turnover
        FROM ({VALID_TRADES})
        GROUP BY ALL
    )
    WINDOW past AS (PARTITION BY symbol ORDER BY open_time RANGE 1439 * 60000 PRECEDING)
"""


def daily_price_risk(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each symbol's daily realized volatility and maximum drawdown from one-minute closes."""
    return series.compute_daily_risk(read_table(spark, tables, "trades"))


DAILY_PRICE_RISK_SQL = f"""
    SELECT symbol, trade_date, count(step) AS num_returns, sqrt(sum(step * step)) AS volatility,
           min(close / peak) AS worst_ratio
    FROM (
        SELECT *, ln(close / lag(close) OVER today) AS step, max(close) OVER today AS peak
        FROM ({MINUTE_CANDLES})
        WINDOW today AS (PARTITION BY symbol, trade_date ORDER BY open_time)
    )
    GROUP BY ALL
"""


def candle_exponential_averages(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the 12- and 26-period EMAs and the 14-period RSI of one-minute closes."""
    return series.compute_ema_and_rsi(read_table(spark, tables, "trades"))


def breakout_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Backtest buying above and selling below the prior 20-candle range; return round trips with gross returns."""
    return backtest.backtest_breakout(read_table(spark, tables, "trades"))


BREAKOUT_BACKTEST_SQL = f"""
    WITH fills AS ({DISTINCT_VALID_TRADES}),
    seconds AS (
        SELECT symbol, side, floor(timestamp / 1000) * 1000 AS time, sum(price * quantity) / sum(quantity) AS price
        FROM fills
        GROUP BY ALL
    ),
    signals AS (
        SELECT symbol, open_time + 60000 AS time,
               CASE WHEN close > max(high) OVER recent THEN 'buy' WHEN close < min(low) OVER recent THEN 'sell' END side
        FROM (SELECT symbol, open_time, {CANDLE_COLUMNS} FROM fills GROUP BY ALL)
        WINDOW recent AS (PARTITION BY symbol ORDER BY open_time ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
        QUALIFY count(*) OVER recent = 20 AND side IS NOT NULL
    ),
    orders AS (FROM signals QUALIFY side != lag(side, 1, 'sell') OVER (PARTITION BY symbol ORDER BY time))
    SELECT symbol, time AS entry_time, lead(time) OVER history AS exit_time, price AS entry_price,
           lead(price) OVER history AS exit_price, exit_price / entry_price AS growth
    FROM (
        SELECT orders.*, price
        FROM orders ASOF LEFT JOIN seconds
            ON orders.symbol = seconds.symbol AND orders.side = seconds.side AND orders.time <= seconds.time
    )
    WINDOW history AS (PARTITION BY symbol ORDER BY time)
    QUALIFY side = 'buy'
"""
