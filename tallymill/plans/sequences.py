"""Queries over each symbol's ordered trade sequence."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.market import range_bars as ranges
from tallymill.operators.market import sequences
from tallymill.plans.shared_sql import CANDLE_COLUMNS, DISTINCT_VALID_TRADES
from tallymill.sources.catalog import read_table


def running_day_vwap(spark: SparkSession, tables: str) -> DataFrame:
    """Return each trade with its running intraday VWAP, the standard execution benchmark."""
    return sequences.running_day_vwap(read_table(spark, tables, "trades"))


RUNNING_DAY_VWAP_SQL = f"""
    SELECT symbol, trade_id, trade_date, price, sum(quantity) OVER today AS day_quantity,
           sum(price * quantity) OVER today / sum(quantity) OVER today AS day_vwap
    FROM ({DISTINCT_VALID_TRADES})
    WINDOW today AS (PARTITION BY symbol, trade_date ORDER BY timestamp, trade_id)
"""


def turnover_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Build one candle per 10,000 units of quote asset turnover, so more active periods produce more bars."""
    return sequences.turnover_bars(read_table(spark, tables, "trades"))


TURNOVER_BARS_SQL = f"""
    WITH priced AS (
        SELECT *, CAST(floor(quote_qty * 100) AS HUGEINT) AS cents
        FROM ({DISTINCT_VALID_TRADES})
        WHERE isfinite(quote_qty) AND quote_qty > 0
    )
    SELECT symbol, CAST(earlier // 1000000 AS BIGINT) AS bar_no,
           min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp, {CANDLE_COLUMNS}
    FROM (SELECT *, sum(cents) OVER (PARTITION BY symbol ORDER BY timestamp, trade_id) - cents AS earlier FROM priced)
    GROUP BY ALL
"""


def range_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Build candles that close as soon as the high is 0.5% above the low, resetting each day."""
    return ranges.range_bars(read_table(spark, tables, "trades"))


def price_spikes(spark: SparkSession, tables: str) -> DataFrame:
    """Detect trades priced more than 3% from the centered 21-trade median; these outliers distort highs and lows."""
    return sequences.detect_price_spikes(read_table(spark, tables, "trades"))


PRICE_SPIKES_SQL = """
    SELECT symbol, trade_id, timestamp, price, median_price, if(price > median_price, 'up', 'down') AS direction
    FROM (
        SELECT *, list_sort(list(price) OVER near)[(count(*) OVER near + 1) // 2] AS median_price
        FROM (SELECT DISTINCT * FROM trades WHERE isfinite(price) AND price > 0)
        WINDOW near AS (PARTITION BY symbol ORDER BY timestamp, trade_id ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING)
    )
    WHERE price > 1.03 * median_price OR price < 0.97 * median_price
"""


def aggregate_trades(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate consecutive fills of the same order at the same price into a single row."""
    return sequences.aggregate_trades(read_table(spark, tables, "trades"))


AGGREGATE_TRADES_SQL = f"""
    SELECT symbol, min(trade_id) AS first_id, max(trade_id) AS last_id, timestamp, price, side,
           sum(quantity) AS quantity, count(*) AS num_trades
    FROM (
        SELECT *, trade_id - row_number() OVER (PARTITION BY symbol, timestamp, price, side ORDER BY trade_id) AS run
        FROM ({DISTINCT_VALID_TRADES})
    )
    GROUP BY symbol, timestamp, price, side, run
"""


def trade_markouts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each trade with the previous traded minute's VWAP and the prices one second and one minute later."""
    return sequences.compute_markouts(read_table(spark, tables, "trades"))


TRADE_MARKOUTS_SQL = f"""
    WITH fills AS ({DISTINCT_VALID_TRADES}),
    minutes AS (SELECT symbol, open_time, sum(price * quantity) / sum(quantity) AS vwap FROM fills GROUP BY ALL),
    ticks AS (SELECT symbol, timestamp, arg_max(price, trade_id) AS price FROM fills GROUP BY ALL)
    SELECT fills.symbol, trade_id, side, fills.price, vwap AS prior_vwap,
           soon.price AS price_1s, later.price AS price_1m
    FROM fills
    ASOF LEFT JOIN minutes ON fills.symbol = minutes.symbol AND fills.open_time > minutes.open_time
    ASOF JOIN ticks soon ON fills.symbol = soon.symbol AND fills.timestamp + 1000 >= soon.timestamp
    ASOF JOIN ticks later ON fills.symbol = later.symbol AND fills.timestamp + 60000 >= later.timestamp
"""
