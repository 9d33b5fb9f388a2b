"""Indicators over each symbol's one-minute bars.

Trades are aggregated to minutes first. This bounds window partitions at 1,440 rows per symbol per day,
regardless of how skewed the trades are across symbols.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallymill.functions.times import DAY_MS, MINUTE_MS, time_bucket, utc_day
from tallymill.functions.trades import sum_or_zero, trade_side
from tallymill.operators.market.bars import candle_aggregates, compact_sort_key
from tallymill.operators.market.cleaning import filter_valid_trades

_OHLC_COLUMNS = ("open", "high", "low", "close")


def build_minute_bars(trades: DataFrame) -> DataFrame:
    """Build a candle per symbol and traded minute, with its notional ``value`` and the quantity and value by side."""
    quantity, side = F.col("quantity"), trade_side()
    notional = F.col("price") * quantity
    side_totals = [
        sum_or_zero(F.when(side == name, amount)).alias(f"{name}_{label}")
        for name in ("buy", "sell")
        for label, amount in (("quantity", quantity), ("value", notional))
    ]
    return (
        filter_valid_trades(trades)
        .groupBy("symbol", time_bucket("timestamp", MINUTE_MS).alias("open_time"))
        .agg(
            *candle_aggregates(compact_sort_key(trades, MINUTE_MS)),
            F.sum(notional).alias("value"),
            *side_totals,
        )
        .withColumn("trade_date", utc_day("open_time"))
    )


def symbol_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by ``open_time``."""
    return Window.partitionBy("symbol").orderBy("open_time")


def _symbol_day_window() -> WindowSpec:
    return Window.partitionBy("symbol", "trade_date").orderBy("open_time")


def build_gap_filled_candles(trades: DataFrame) -> DataFrame:
    """Build a candle for every minute of a symbol's traded days, starting at its first trade.

    Minutes without trades are flagged as ``filled`` and forward-filled with the latest close, even across days.
    """
    open_time = F.col("open_time")
    midnight = time_bucket(open_time, DAY_MS)
    # Each bar generates the empty minutes after it. A day's first bar also generates those before it.
    fill_ranges = build_minute_bars(trades).withColumns(
        {
            "previous_close": F.lag("close").over(symbol_window()),
            "covers_from": F.when(
                F.lag(open_time).over(symbol_window()) < midnight, midnight
            ).otherwise(open_time),
            "covers_to": F.least(
                F.lead(open_time).over(symbol_window()), midnight + DAY_MS
            )
            - MINUTE_MS,
        }
    )
    minute = F.col("minute")
    is_filled = minute != open_time
    last_close = F.when(minute < open_time, F.col("previous_close")).otherwise(
        F.col("close")
    )
    return fill_ranges.withColumn(
        "minute", F.explode(F.sequence("covers_from", "covers_to", F.lit(MINUTE_MS)))
    ).select(
        "symbol",
        minute.alias("open_time"),
        *(
            F.when(is_filled, last_close).otherwise(F.col(name)).alias(name)
            for name in _OHLC_COLUMNS
        ),
        *(
            F.when(is_filled, 0).otherwise(F.col(name)).alias(name)
            for name in ("volume", "num_trades")
        ),
        is_filled.alias("filled"),
    )


def compute_order_flow(trades: DataFrame) -> DataFrame:
    """Return buy and sell volume and VWAP for each traded minute, with running totals that reset at UTC midnight."""
    return build_minute_bars(trades).select(
        "symbol",
        "open_time",
        "buy_quantity",
        "sell_quantity",
        F.try_divide("buy_value", "buy_quantity").alias("buy_vwap"),
        F.try_divide("sell_value", "sell_quantity").alias("sell_vwap"),
        F.expr("buy_quantity / (buy_quantity + sell_quantity)").alias("buy_share"),
        F.sum("buy_quantity").over(_symbol_day_window()).alias("day_buy_quantity"),
        F.sum("sell_quantity").over(_symbol_day_window()).alias("day_sell_quantity"),
    )


def compute_bollinger_bands(
    trades: DataFrame, length: int = 20, num_stddevs: float = 2.0
) -> DataFrame:
    """Return the moving average of ``length`` closes, with bands ``num_stddevs`` standard deviations on either side.

    Minutes without trades are skipped, and all three values are null until a symbol has ``length`` closes.
    """
    rolling_window = symbol_window().rowsBetween(1 - length, 0)
    average = F.when(
        F.row_number().over(symbol_window()) >= length,
        F.avg("close").over(rolling_window),
    )
    band_offset = num_stddevs * F.stddev_pop("close").over(rolling_window)
    return build_minute_bars(trades).select(
        "symbol",
        "open_time",
        "close",
        average.alias("average"),
        (average + band_offset).alias("upper_band"),
        (average - band_offset).alias("lower_band"),
    )


def compute_rolling_24h_stats(trades: DataFrame) -> DataFrame:
    """Return the candle and VWAP over the 1,440 clock minutes ending with each traded minute.

    The period is split into the rest of the previous day and the current day to date. Two expanding frames cover
    these in linear time, whereas a single sliding frame would re-aggregate a full day for every row.
    """
    # Emit each bar twice: on its own day, and shifted by 24 hours to serve as the next day's lookback.
    replicated_bars = (
        build_minute_bars(trades)
        .withColumn("shift", F.explode(F.lit([0, DAY_MS])))
        .withColumn("seen_at", F.expr("open_time + shift"))
        .withColumn("seen_on", time_bucket("seen_at", DAY_MS))
    )
    day_window = Window.partitionBy("symbol", "seen_on")
    current_day_window = day_window.orderBy("seen_at").rangeBetween(
        Window.unboundedPreceding, 0
    )
    previous_day_window = day_window.orderBy(F.desc("seen_at")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    is_current_day = F.col("shift") == 0

    def aggregate_frames(agg_func, value: Column) -> tuple[Column, Column]:
        return (
            agg_func(F.when(~is_current_day, value)).over(previous_day_window),
            agg_func(F.when(is_current_day, value)).over(current_day_window),
        )

    def rolling_sum(name: str) -> Column:
        previous_day_sum, current_day_sum = aggregate_frames(F.sum, F.col(name))
        return F.zeroifnull(previous_day_sum) + current_day_sum

    rolling_stats = replicated_bars.select(
        "shift",
        "symbol",
        "open_time",
        F.least(*aggregate_frames(F.min, F.struct("open_time", "open")))["open"].alias(
            "open"
        ),
        F.greatest(*aggregate_frames(F.max, F.col("high"))).alias("high"),
        F.least(*aggregate_frames(F.min, F.col("low"))).alias("low"),
        "close",
        rolling_sum("volume").alias("volume"),
        (rolling_sum("value") / rolling_sum("volume")).alias("vwap_price"),
        rolling_sum("num_trades").alias("num_trades"),
    )
    return rolling_stats.filter(is_current_day).drop("shift")


def compute_daily_risk(trades: DataFrame) -> DataFrame:
    """Return realized volatility and the lowest close to running peak ratio per symbol and day, from minute closes."""
    close = F.col("close")
    returns = build_minute_bars(trades).withColumns(
        {
            "log_return": F.log(close / F.lag(close).over(_symbol_day_window())),
            "ratio_to_peak": close / F.max(close).over(_symbol_day_window()),
        }
    )
    return returns.groupBy("symbol", "trade_date").agg(
        F.count("log_return").alias("num_returns"),
        F.sqrt(F.sum(F.pow("log_return", 2))).alias("volatility"),
        F.min("ratio_to_peak").alias("worst_ratio"),
    )


# For an n-minute bucket the closed form scales by decay ** -n. Keep that below e to this power to avoid overflow.
_MAX_EXPONENT = 500


def _with_decaying_sums(
    minute_bars: DataFrame, decays: Mapping[str, float]
) -> DataFrame:
    """Replace each column named in ``decays`` with y, where y = value + decay * previous y over a symbol's history.

    The recurrence is linear, so each time bucket is solved independently in closed form, starting from zero. The
    decayed carry-over from earlier buckets is then added, computed by a fold over one summary row per bucket.
    """
    bucket_ms = int(_MAX_EXPONENT / -math.log(min(decays.values()))) * MINUTE_MS
    step = F.col("step")
    bucket_window = Window.partitionBy("symbol", "stretch").orderBy("open_time")
    local_sums = {
        name: F.pow(decay, step)
        * F.sum(F.col(name) * F.pow(decay, -step)).over(bucket_window)
        for name, decay in decays.items()
    }
    bucketed_bars = (
        minute_bars.withColumn("stretch", time_bucket("open_time", bucket_ms))
        .withColumn("step", F.row_number().over(bucket_window))
        .withColumns(local_sums)
    )

    def append_carry_over(acc: Column, summary: Column) -> Column:
        start, end = F.element_at(acc, -1), summary["end"]
        end_values = (
            start[name] * F.pow(decay, end["step"]) + end[name]
            for name, decay in decays.items()
        )
        return F.array_append(
            acc,
            F.struct(*(value.alias(name) for name, value in zip(decays, end_values))),
        )

    zeros = F.array(F.struct(*(F.lit(0.0).alias(name) for name in decays)))
    acc_type = f"array<struct<{', '.join(f'{name}: double' for name in decays)}>>"
    carry_overs = (
        bucketed_bars.groupBy("symbol", "stretch")
        .agg(F.max(F.struct("step", *decays)).alias("end"))
        .groupBy("symbol")
        .agg(F.sort_array(F.collect_list(F.struct("stretch", "end"))).alias("summary"))
        .withColumn(
            "start", F.aggregate("summary", zeros.cast(acc_type), append_carry_over)
        )
        .select("symbol", F.inline(F.arrays_zip("summary", "start")))
        .select("symbol", "summary.stretch", "start")
    )
    return bucketed_bars.join(carry_overs, ["symbol", "stretch"]).withColumns(
        {
            name: F.col(name) + F.col(f"start.{name}") * F.pow(decay, step)
            for name, decay in decays.items()
        }
    )


def compute_ema_and_rsi(
    trades: DataFrame, fast: int = 12, slow: int = 26, strength: int = 14
) -> DataFrame:
    """Return the fast and slow EMAs and the RSI of one-minute closes over each symbol's full history.

    The EMAs use alpha = 2 / (span + 1). The RSI smooths gains and losses with alpha = 1 / ``strength`` and is
    null until the price has changed. Each smoothed series is seeded with its first value.
    """
    if min(fast, slow, strength) < 2:
        raise ValueError("A span under 2 smooths nothing")
    close = F.col("close")
    row_no = F.row_number().over(symbol_window())
    change = F.zeroifnull(close - F.lag(close).over(symbol_window()))
    # Column name -> (input value, smoothing factor, seed row number).
    series_specs = {
        f"ema_{fast}": (close, 2 / (fast + 1), 1),
        f"ema_{slow}": (close, 2 / (slow + 1), 1),
        "gain": (F.greatest(change, F.lit(0.0)), 1 / strength, 2),
        "loss": (F.greatest(-change, F.lit(0.0)), 1 / strength, 2),
    }
    weighted = build_minute_bars(trades).withColumns(
        {
            name: F.when(row_no == seed_row, value).otherwise(alpha * value)
            for name, (value, alpha, seed_row) in series_specs.items()
        }
    )
    smoothed = _with_decaying_sums(
        weighted, {name: 1 - alpha for name, (_, alpha, _) in series_specs.items()}
    )
    rsi = F.expr("100 * try_divide(gain, gain + loss)").alias("rsi")
    return smoothed.select(
        "symbol", "open_time", "close", f"ema_{fast}", f"ema_{slow}", rsi
    )
