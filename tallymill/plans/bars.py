"""Queries that aggregate trades into time bars."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.times import MINUTE_MS, Intervals, datetime_to_millis
from tallymill.jobs import bars as jobs
from tallymill.operators.market import bars
from tallymill.plans.shared_sql import (
    CANDLE_COLUMNS,
    DISCRETE_COLUMNS,
    FINITE_AMOUNTS,
    SIDE,
    bucket_sql,
)
from tallymill.scratch import scratch_path
from tallymill.sources.catalog import read_table, table_path
from tallymill.sources.trade_store import read_trades

RANGE_START = datetime(2025, 1, 3, 12, tzinfo=UTC)
RANGE_END = datetime(2025, 1, 5, tzinfo=UTC)


def candles_build(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return 500ms, 1s and 1m candles for every symbol, each with one randomly sampled price."""
    output_path = scratch_path(spark, "candles")
    return jobs.build_candles(
        spark, table_path(tables, "trades"), output_path, jobs.CANDLE_INTERVALS
    )


CANDLES_WITHOUT_RANDOM_PRICE_SQL = f"""
    SELECT CAST(interval_ms AS BIGINT) AS interval_ms, symbol, {bucket_sql("interval_ms")} AS open_time,
           {CANDLE_COLUMNS}
    FROM (SELECT {FINITE_AMOUNTS}, unnest([500, 1000, 60000]) AS interval_ms FROM trades)
    GROUP BY ALL
"""


def discrete_trades_build(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return volume-weighted bars per symbol and side at 250ms, 500ms, 1s and 1h intervals."""
    output_path = scratch_path(spark, "discrete-trades")
    return jobs.build_discrete_trades(
        spark, table_path(tables, "trades"), output_path, jobs.DISCRETE_INTERVALS
    )


DISCRETE_TRADES_BUILD_SQL = f"""
    SELECT CAST(interval_ms AS BIGINT) AS interval_ms, symbol, {bucket_sql("interval_ms")} AS open_time,
           {SIDE} AS side, {DISCRETE_COLUMNS}
    FROM (SELECT {FINITE_AMOUNTS}, unnest([250, 500, 1000, 3600000]) AS interval_ms FROM trades)
    GROUP BY ALL
"""


def candles_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Build minute, hour and day candles by rolling up stored one-second candles instead of raw trades."""
    second_candles_path = scratch_path(spark, "second-candles")
    jobs.build_candles(spark, table_path(tables, "trades"), second_candles_path, "1s")
    return jobs.roll_up_candles(
        spark, second_candles_path, scratch_path(spark, "longer-candles")
    )


CANDLES_ROLLUP_SQL = f"""
    SELECT CAST(interval_ms AS BIGINT) AS interval_ms, symbol, {bucket_sql("interval_ms")} AS open_time,
           {CANDLE_COLUMNS}, count(DISTINCT {bucket_sql(1000)}) AS active_seconds
    FROM (SELECT {FINITE_AMOUNTS}, unnest([60000, 3600000, 86400000]) AS interval_ms FROM trades)
    GROUP BY ALL
"""


def trades_range_scan(
    spark: SparkSession,
    tables: str,
    start: datetime = RANGE_START,
    end: datetime = RANGE_END,
    interval: str = "250ms",
) -> DataFrame:
    """Return trades from ``start`` (inclusive) to ``end`` (exclusive), with their side and bucket start time."""
    trades = read_trades(
        spark,
        table_path(tables, "trades"),
        datetime_to_millis(start),
        datetime_to_millis(end),
    )
    return bars.with_side_and_bucket(trades, Intervals(interval).common_width).select(
        "symbol", "trade_id", "timestamp", "price", "quantity", "side", "open_time"
    )


TRADES_RANGE_SCAN_SQL = f"""
    SELECT symbol, trade_id, timestamp, price, quantity, {SIDE} AS side, {bucket_sql(250)} AS open_time
    FROM trades
    WHERE timestamp >= epoch_ms(TIMESTAMP '2025-01-03 12:00:00') AND timestamp < epoch_ms(TIMESTAMP '2025-01-05')
"""


def random_trade_sample(spark: SparkSession, tables: str, seed: int = 0) -> DataFrame:
    """Uniformly sample one trade per symbol and minute. The result is deterministic for a given ``seed``."""
    return bars.sample_trade_per_bucket(
        read_table(spark, tables, "trades"), MINUTE_MS, seed
    )
