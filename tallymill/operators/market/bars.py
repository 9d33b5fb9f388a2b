"""Time bars: candles, volume-weighted bars per side, and one random trade per bucket.

Every bar uses partial aggregation before the shuffle, so a high-volume symbol or second costs no more to
shuffle than a low-volume one. Widths use the same unit as ``timestamp``. ``keys`` are the columns that
identify a series; if empty, all trades form one series.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.times import Intervals, time_bucket
from tallymill.functions.trades import (
    TRADE_ORDER,
    id_group,
    count_distinct_ids_in_group,
    is_finite,
    sum_or_zero,
    trade_side,
)
from tallymill.operators import tasks
from tallymill.operators.market.cleaning import with_finite_amounts

BY_SYMBOL = ("symbol",)
CANDLE_SCHEMA = (
    "symbol string, open_time bigint, open double, high double, low double, close double, "
    "volume double, num_trades bigint"
)
DISCRETE_SCHEMA = (
    "symbol string, open_time bigint, side string, vwap_price double, "
    "total_quantity double, total_quote_qty double, num_trades bigint"
)


def general_sort_key() -> Column:
    """Return a sort key that orders any trades by timestamp, then id, then price."""
    return F.struct(*TRADE_ORDER, "price")


def compact_sort_key(trades: DataFrame, width: int) -> Column:
    """Return a (timestamp, id) sort key for trades within a bucket, packed into one integer if all ids fit.

    An integer key allows a hash aggregate, whereas a struct forces a sort aggregate that takes about three times as
    long. The id range check runs eagerly, and on Parquet it is answered from file statistics.
    """
    id_bits = 63 - width.bit_length()
    if trades.filter(
        f"trade_id IS NULL OR trade_id < 0 OR trade_id >= {1 << id_bits}"
    ).count():
        return general_sort_key()
    return F.shiftleft(F.pmod("timestamp", width), id_bits) + F.col("trade_id")


def candle_aggregates(sort_key: Column) -> list[Column]:
    """Return the OHLCV and trade count aggregates, using ``sort_key`` to determine the open and close."""
    priced_sort_key = F.when(F.isnotnull("price"), sort_key)
    return [
        F.min_by("price", priced_sort_key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", priced_sort_key).alias("close"),
        sum_or_zero("quantity").alias("volume"),
        F.count("*").alias("num_trades"),
    ]


def _candle_rollup_aggregates() -> list[Column]:
    """Return the OHLCV and trade count aggregates over shorter candles, whose start time is in ``part_time``."""
    priced_sort_key = F.when(F.isnotnull("open"), F.col("part_time"))
    return [
        F.min_by("open", priced_sort_key).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", priced_sort_key).alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("num_trades").alias("num_trades"),
    ]


def _sampling_key(keys: Sequence[str], seed: int) -> Column:
    """Return a seeded hash of each priced trade. The minimum hash per bucket gives a deterministic uniform sample."""
    return F.when(
        F.isnotnull("price"), F.xxhash64(F.lit(seed), *keys, *TRADE_ORDER, "price")
    )


def _with_time_bucket(trades: DataFrame, width: int) -> DataFrame:
    return with_finite_amounts(trades).withColumn(
        "open_time", time_bucket("timestamp", width)
    )


def _rebucket_bars(bars: DataFrame, intervals: Intervals) -> DataFrame:
    """Explode bars by ``interval_ms``, with the new bucket as ``open_time`` and the original start as ``part_time``."""
    return (
        bars.withColumnRenamed("open_time", "part_time")
        .withColumn(
            "interval_ms",
            F.explode(F.lit(list(intervals.lengths_ms)).cast("array<bigint>")),
        )
        .withColumn(
            "open_time",
            time_bucket("part_time", F.col("interval_ms") * intervals.units_per_ms),
        )
    )


def _roll_up_to_intervals(
    intervals: Intervals,
    trades: DataFrame,
    base_bars: DataFrame,
    group_keys: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Roll up ``base_bars`` from the common width to all ``intervals``; the ``trades`` count bounds the bars per interval.

    With multiple intervals, the result is range-partitioned by series and time, so a sorted write needs no extra shuffle.
    """
    if len(intervals.lengths_ms) == 1:
        return base_bars.withColumn(
            "interval_ms", F.lit(intervals.lengths_ms[0]).cast("bigint")
        )
    # Repartition before exploding by interval so each base bar is shuffled only once.
    bars_with_span = base_bars.withColumn(
        "span", time_bucket("open_time", intervals.common_span)
    )
    range_keys = [*group_keys[: group_keys.index("open_time")], "span"]
    partitioned = tasks.repartition_by_range(
        bars_with_span, range_keys, trades.count() * len(intervals.lengths_ms)
    )
    return (
        _rebucket_bars(partitioned, intervals)
        .groupBy("interval_ms", *group_keys, "span")
        .agg(*aggregates)
    )


def candles(
    trades: DataFrame,
    width: int,
    keys: Sequence[str] = BY_SYMBOL,
    sort_key: Column | None = None,
) -> DataFrame:
    """Build one candle per series and non-empty bucket, using ``compact_sort_key`` by default. Does not deduplicate."""
    sort_key = compact_sort_key(trades, width) if sort_key is None else sort_key
    return (
        _with_time_bucket(trades, width)
        .groupBy(*keys, "open_time")
        .agg(*candle_aggregates(sort_key))
    )


def build_candles_with_random_price(
    trades: DataFrame,
    intervals: Intervals,
    keys: Sequence[str] = BY_SYMBOL,
    seed: int = 0,
    sort_key: Column | None = None,
) -> DataFrame:
    """Build ``candles`` for all ``intervals`` in one pass, with the price of a uniformly sampled trade in ``random``."""
    sampling_key = _sampling_key(keys, seed)
    group_keys = (*keys, "open_time")
    sort_key = (
        compact_sort_key(trades, intervals.common_width)
        if sort_key is None
        else sort_key
    )
    base_bars = (
        _with_time_bucket(trades, intervals.common_width)
        .groupBy(*group_keys)
        .agg(
            *candle_aggregates(sort_key),
            F.min_by("price", sampling_key).alias("random"),
            F.min(sampling_key).alias("lot"),
        )
    )
    aggregates = [
        *_candle_rollup_aggregates(),
        F.min_by("random", "lot").alias("random"),
    ]
    bars = _roll_up_to_intervals(intervals, trades, base_bars, group_keys, aggregates)
    return bars.select(
        "interval_ms",
        *group_keys,
        "open",
        "high",
        "low",
        "close",
        "random",
        "volume",
        "num_trades",
    )


def roll_up(
    base_candles: DataFrame, intervals: Intervals, keys: Sequence[str] = BY_SYMBOL
) -> DataFrame:
    """Roll up candles to ``intervals`` that are multiples of their width; ``num_parts`` counts the input candles."""
    return (
        _rebucket_bars(base_candles, intervals)
        .groupBy("interval_ms", *keys, "open_time")
        .agg(*_candle_rollup_aggregates(), F.count("*").alias("num_parts"))
    )


def discrete_trades(
    trades: DataFrame, intervals: Intervals, keys: Sequence[str] = BY_SYMBOL
) -> DataFrame:
    """Aggregate trades into one synthetic trade per interval, series, bucket and side that has trades.

    ``vwap_price`` uses only trades with both a price and a quantity; ``quote_qty`` is only summed.
    """
    price = F.col("price")
    quantity = F.col("quantity")
    totals = {
        "total_quantity": quantity,
        "total_quote_qty": F.col("quote_qty"),
        "num_trades": F.lit(1),
    }
    terms = {
        "priced_value": price * quantity,
        "priced_quantity": F.when(price.isNotNull(), quantity),
        **totals,
    }
    group_keys = (*keys, "open_time", "side")
    base_bars = (
        _with_time_bucket(trades, intervals.common_width)
        .withColumn("side", trade_side())
        .groupBy(*group_keys)
        .agg(*(sum_or_zero(term).alias(name) for name, term in terms.items()))
    )
    bars = _roll_up_to_intervals(
        intervals,
        trades,
        base_bars,
        group_keys,
        [F.sum(name).alias(name) for name in terms],
    )
    vwap_price = F.try_divide("priced_value", "priced_quantity").alias("vwap_price")
    return bars.select("interval_ms", *group_keys, vwap_price, *totals)


def sample_trade_per_bucket(trades: DataFrame, width: int, seed: int = 0) -> DataFrame:
    """Uniformly sample one priced trade per symbol and bucket, and count the candidates. Duplicates count once."""
    sampled_columns = [
        F.min_by(name, "lot").alias(name) for name in ("trade_id", "timestamp", "price")
    ]
    return (
        trades.filter(is_finite("price"))
        .withColumns(
            {
                "lot": _sampling_key(BY_SYMBOL, seed),
                "open_time": time_bucket("timestamp", width),
            }
        )
        .groupBy("symbol", "open_time", id_group())
        .agg(
            count_distinct_ids_in_group().alias("num_trades"),
            F.min("lot").alias("lot"),
            *sampled_columns,
        )
        .groupBy("symbol", "open_time")
        .agg(F.sum("num_trades").alias("num_trades"), *sampled_columns)
    )


def with_side_and_bucket(trades: DataFrame, width: int) -> DataFrame:
    """Add each trade's ``side`` and the ``open_time`` of its bucket."""
    return trades.withColumns(
        {"side": trade_side(), "open_time": time_bucket("timestamp", width)}
    )
