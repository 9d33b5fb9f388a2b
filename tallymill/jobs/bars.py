"""Jobs that aggregate stored trades into bar tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.times import SECOND_MS, Intervals
from tallymill.operators.market import bars
from tallymill.sources.parquet import (
    read_parquet,
    require_source_outside_output,
    write_table,
)
from tallymill.sources.trade_store import read_trades

# Supported intervals for each bar type.
CANDLE_INTERVALS = ("500ms", "1s", "1m")
DISCRETE_INTERVALS = ("250ms", "500ms", "1s", "1h")
ROLLUP_INTERVALS = ("1m", "1h", "1d")


def _write_bars(df: DataFrame, output: str, intervals: Intervals) -> DataFrame:
    """Write bars sorted by symbol and time, partitioned by interval if there is more than one."""
    sort_cols = [name for name in ("symbol", "open_time", "side") if name in df.columns]
    partition_cols = ["interval_ms"] if len(intervals.lengths_ms) > 1 else []
    return write_table(
        df,
        output,
        sort_cols,
        partition_cols,
        formerly_per=["interval_ms"],
        in_ranges=bool(partition_cols),
    )


def build_candles(
    spark: SparkSession,
    source: str,
    output: str,
    intervals: str | Sequence[str],
    *,
    seed: int = 0,
    time_unit: str = "ms",
    per_symbol: bool = True,
    as_published: bool = False,
) -> DataFrame:
    """Build candles from the trades at ``source``, overwrite ``output`` with them in time order, and return them.

    ``source`` is a Parquet file, a Parquet directory or a daily trade store. All intervals are computed in one scan.
    ``open_time`` is in ``time_unit``, like the input. If ``per_symbol`` is false, all trades form a single series.

    Set ``as_published`` for unvalidated trades from archives. Rows with a missing id, price, quantity or timestamp
    are then dropped, and ties on timestamp and id are broken by price.
    """
    require_source_outside_output(spark, source, output)
    bar_intervals = Intervals(intervals, CANDLE_INTERVALS, time_unit)
    group_keys = bars.BY_SYMBOL if per_symbol else ()
    trades = read_trades(spark, source)
    sort_key = None
    if as_published:
        trades = trades.dropna(subset=["trade_id", "price", "quantity", "timestamp"])
        sort_key = bars.general_sort_key()
    candles = bars.build_candles_with_random_price(
        trades, bar_intervals, group_keys, seed, sort_key
    )
    return _write_bars(candles, output, bar_intervals)


def build_discrete_trades(
    spark: SparkSession,
    source: str,
    output: str,
    intervals: str | Sequence[str],
    *,
    time_unit: str = "ms",
    per_symbol: bool = True,
) -> DataFrame:
    """Write and return per-side volume-weighted bars, buys before sells. See ``build_candles`` for the arguments."""
    require_source_outside_output(spark, source, output)
    bar_intervals = Intervals(intervals, DISCRETE_INTERVALS, time_unit)
    group_keys = bars.BY_SYMBOL if per_symbol else ()
    discrete_bars = bars.discrete_trades(
        read_trades(spark, source), bar_intervals, group_keys
    )
    return _write_bars(discrete_bars, output, bar_intervals)


def roll_up_candles(
    spark: SparkSession,
    source: str,
    output: str,
    intervals: str | Sequence[str] = ROLLUP_INTERVALS,
    *,
    time_unit: str = "ms",
) -> DataFrame:
    """Roll up the one-second candles at ``source`` without rereading trades, then write and return the result."""
    require_source_outside_output(spark, source, output)
    bar_intervals = Intervals(intervals, ROLLUP_INTERVALS, time_unit)
    candles_1s = read_parquet(spark, source)
    if "interval_ms" in candles_1s.columns:
        candles_1s = candles_1s.filter(F.col("interval_ms") == SECOND_MS)
    group_keys = [name for name in bars.BY_SYMBOL if name in candles_1s.columns]
    rolled_up = bars.roll_up(candles_1s, bar_intervals, group_keys).withColumnRenamed(
        "num_parts", "active_seconds"
    )
    return _write_bars(rolled_up, output, bar_intervals)
