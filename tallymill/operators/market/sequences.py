"""Tick-level analytics over each symbol's ordered trades.

Trades can be heavily skewed toward one symbol, day or even millisecond, so none of these is used directly as a
window partition. Processing runs in blocks of bounded size instead. Duplicate rows are counted once.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallymill.functions.times import MINUTE_MS, SECOND_MS, time_bucket
from tallymill.functions.trades import TRADE_KEY, TRADE_ORDER, is_positive, trade_side
from tallymill.operators import tasks
from tallymill.operators.market.bars import candle_aggregates
from tallymill.operators.market.cleaning import (
    deduplicate_trades,
    build_trade_sequence,
    filter_valid_trades,
)
from tallymill.operators.market.series import symbol_window
from tallymill.operators.ordering import running_sums, with_neighbours
from tallymill.scratch import materialize

MARKOUT_HORIZONS = {"price_1s": SECOND_MS, "price_1m": MINUTE_MS}

_TIME_BUCKET_MS = 5 * MINUTE_MS
_TIME_BUCKET_KEYS = ["stretch", "symbol"]
# A bucket is skewed if it exceeds this fraction of a task's rows. Slices are much smaller so they distribute evenly.
_SKEW_THRESHOLD_FRACTION = 1 / 4
_SLICE_FRACTION = 1 / 64
_FILL_COLUMNS = (*TRADE_ORDER, "price", "quantity", "is_buyer_maker")


def running_day_vwap(trades: DataFrame) -> DataFrame:
    """Return the cumulative quantity and VWAP per symbol and UTC day, up to and including each trade."""
    sequence = build_trade_sequence(
        filter_valid_trades(trades), "price", "quantity", by_day=True, short_blocks=True
    )
    totals = running_sums(
        sequence,
        ["symbol", "trade_date"],
        TRADE_ORDER,
        day_quantity=F.col("quantity"),
        day_value=F.expr("price * quantity"),
    )
    return totals.selectExpr(
        *TRADE_KEY,
        "trade_date",
        "price",
        "day_quantity",
        "day_value / day_quantity AS day_vwap",
    )


def turnover_bars(trades: DataFrame, bar_cents: int = 1_000_000) -> DataFrame:
    """Build candles that each cover a turnover of ``bar_cents`` hundredths of the quote asset.

    Each trade is assigned entirely to the bar in which it starts, so a large trade can leave gaps in the bar
    numbers. Turnover is summed in whole cents to keep bar boundaries exact.
    """
    valid_trades = filter_valid_trades(trades).filter(is_positive("quote_qty"))
    sequence = build_trade_sequence(
        valid_trades, "price", "quantity", "quote_qty", short_blocks=True
    )
    cents = F.floor(F.col("quote_qty") * 100).cast("decimal(20,0)")
    bar_no = F.call_function("div", F.col("cents_so_far") - cents, F.lit(bar_cents))
    return (
        running_sums(
            sequence, ["symbol"], TRADE_ORDER, cents_so_far=cents, trade_no=F.lit(1)
        )
        .groupBy("symbol", bar_no.alias("bar_no"))
        .agg(
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
            *candle_aggregates(F.col("trade_no")),
        )
    )


def detect_price_spikes(
    trades: DataFrame,
    radius: int = 10,
    upper_ratio: float = 1.03,
    lower_ratio: float = 0.97,
) -> DataFrame:
    """Return trades priced above ``upper_ratio`` or below ``lower_ratio`` times the rolling median.

    The median covers the trade itself and ``radius`` trades on either side.
    """

    def build_median(window: WindowSpec) -> dict[str, Column]:
        prices = F.collect_list("price").over(window.rowsBetween(-radius, radius))
        return {
            "median_price": F.get(
                F.sort_array(prices), F.shiftright(F.size(prices) - 1, 1)
            )
        }

    sequence = build_trade_sequence(trades.filter(is_positive("price")), "price")
    price = F.col("price")
    median = F.col("median_price")
    direction = F.when(price > upper_ratio * median, "up").when(
        price < lower_ratio * median, "down"
    )
    spikes = with_neighbours(
        sequence,
        ["symbol"],
        TRADE_ORDER,
        radius,
        build_median,
        where=direction.isNotNull(),
    )
    return spikes.select(
        *TRADE_KEY, "timestamp", "price", "median_price", direction.alias("direction")
    )


def _merge_adjacent_runs(runs: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge runs with consecutive ids and the same timestamp, price and side.

    Uses gaps-and-islands grouping: adjacent runs have the same number of absent ids before them.
    """
    run_keys = ("timestamp", "price", "side")
    window = (
        Window.partitionBy("symbol", *run_keys, *extra_keys)
        .orderBy("last_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        runs.withColumn(
            "absent_ids", F.col("last_id") - F.sum("num_trades").over(window)
        )
        .groupBy("symbol", *run_keys, *extra_keys, "absent_ids")
        .agg(
            F.min("first_id").alias("first_id"),
            F.max("last_id").alias("last_id"),
            F.sum("quantity").alias("quantity"),
            F.sum("num_trades").alias("num_trades"),
        )
        .select("symbol", "first_id", "last_id", *run_keys, "quantity", "num_trades")
    )


def aggregate_trades(trades: DataFrame, stripe_ids: int = 1 << 16) -> DataFrame:
    """Return one row per run of fills with consecutive ids and the same timestamp, price and side.

    Runs are first merged within stripes of ``stripe_ids`` ids. Only runs at a stripe boundary need a second pass.
    """
    single_trade_runs = deduplicate_trades(filter_valid_trades(trades)).withColumns(
        {
            "side": trade_side(),
            "stripe": time_bucket("trade_id", stripe_ids),
            "first_id": F.col("trade_id"),
            "last_id": F.col("trade_id"),
            "num_trades": F.lit(1),
        }
    )
    runs = materialize(_merge_adjacent_runs(single_trade_runs, "stripe"))
    at_boundary = (F.pmod("first_id", stripe_ids) == 0) | (
        F.pmod("last_id", stripe_ids) == stripe_ids - 1
    )
    return runs.filter(~at_boundary).unionByName(
        _merge_adjacent_runs(runs.filter(at_boundary))
    )


def _with_forward_prices(
    rows: DataFrame, keys: Sequence[str], order: str, horizons: Mapping[str, int]
) -> DataFrame:
    """Add the as-of price at each of ``horizons``, taken from the row with the highest ``order`` up to that time."""
    time_window = Window.partitionBy(*keys).orderBy("timestamp")
    last_price = F.max_by(F.when(F.isnotnull("trade_id"), F.col("price")), order)
    forward_prices = {
        name: last_price.over(
            time_window.rangeBetween(Window.unboundedPreceding, horizon)
        )
        for name, horizon in horizons.items()
    }
    return rows.withColumns(forward_prices)


def _split_skewed_buckets(
    fills: DataFrame, skewed_buckets: DataFrame, horizons: Mapping[str, int]
) -> DataFrame:
    """Salt the fills in ``skewed_buckets`` with a ``slice`` from 1 to ``num_slices``; all others get ``slice`` 0.

    A slice holds only some of its bucket's prices, so forward prices for salted fills are precomputed here from one
    row per millisecond. The columns are named after ``horizons`` with a ``sliced_`` prefix.
    """
    tick_keys = [*_TIME_BUCKET_KEYS, "timestamp"]
    sliced_horizons = {f"sliced_{name}": horizon for name, horizon in horizons.items()}
    unsalted = fills.join(skewed_buckets, _TIME_BUCKET_KEYS, "left_anti").withColumn(
        "slice", F.lit(0)
    )
    skewed_fills = fills.join(skewed_buckets, _TIME_BUCKET_KEYS)
    last_trade = F.max("trade_id").alias("trade_id"), F.max_by(
        "price", "trade_id"
    ).alias("price")
    prices = _with_forward_prices(
        skewed_fills.groupBy(*tick_keys).agg(*last_trade),
        _TIME_BUCKET_KEYS,
        "timestamp",
        sliced_horizons,
    )
    salt = F.zeroifnull(F.pmod(F.xxhash64(*TRADE_ORDER), "num_slices")) + 1
    salted = (
        skewed_fills.join(prices.select(*tick_keys, *sliced_horizons), tick_keys)
        .withColumn("slice", salt)
        .drop("num_slices")
    )
    return unsalted.unionByName(salted, allowMissingColumns=True)


def _replicate_across_slices(rows: DataFrame, skewed_buckets: DataFrame) -> DataFrame:
    slices = F.coalesce(F.sequence(F.lit(1), "num_slices"), F.array(F.lit(0)))
    return (
        rows.join(skewed_buckets, _TIME_BUCKET_KEYS, "left")
        .withColumn("slice", F.explode(slices))
        .drop("num_slices")
    )


def compute_markouts(
    trades: DataFrame, horizons: Mapping[str, int] = MARKOUT_HORIZONS
) -> DataFrame:
    """Return each trade with the VWAP of the previous traded minute and the forward price at each horizon.

    ``horizons`` maps column names to milliseconds after the trade. Each forward price comes from the symbol's
    last trade as of that time, which may be the trade itself.

    Trades are shuffled once into minute-aligned time buckets, and the start of each bucket is replicated into the
    previous one for lookahead. Bucket sizes are counted eagerly so that skewed buckets can be salted.
    """
    max_horizon = max(horizons.values())
    bucket_ms = (max_horizon // _TIME_BUCKET_MS + 1) * _TIME_BUCKET_MS
    timestamp = F.col("timestamp")
    open_time = F.col("open_time")
    primary_bucket = time_bucket(timestamp, bucket_ms)
    buckets = F.sequence(
        time_bucket(timestamp - max_horizon, bucket_ms),
        primary_bucket,
        F.lit(bucket_ms),
    )
    # Apply the join's implicit null filters up front so both uses of the fills share one shuffle.
    valid_trades = filter_valid_trades(trades).filter(
        "symbol IS NOT NULL AND timestamp IS NOT NULL"
    )
    rows = valid_trades.select(
        F.explode(buckets).alias("stretch"), "symbol", *_FILL_COLUMNS
    )
    keys = _TIME_BUCKET_KEYS

    bucket_sizes = rows.groupBy(*_TIME_BUCKET_KEYS).count()
    task_fraction = F.col("count") / tasks.TASK_ROWS
    num_rows, num_skewed = bucket_sizes.agg(
        F.zeroifnull(F.sum("count")),
        F.count_if(task_fraction > _SKEW_THRESHOLD_FRACTION),
    ).first()
    if num_skewed:
        num_slices = F.ceil(task_fraction / _SLICE_FRACTION).alias("num_slices")
        skewed_buckets = materialize(
            bucket_sizes.filter(task_fraction > _SKEW_THRESHOLD_FRACTION).select(
                *_TIME_BUCKET_KEYS, num_slices
            )
        )
        rows = _split_skewed_buckets(rows, skewed_buckets, horizons)
        keys = [*_TIME_BUCKET_KEYS, "slice"]

    # Deduplicate: identical rows tie in this ordering, so only the first has a row number equal to its rank.
    dedup_window = Window.partitionBy(*keys).orderBy(
        *TRADE_ORDER, *rows.drop(*keys, *TRADE_ORDER).columns
    )
    rank_columns = {
        "position": F.row_number().over(dedup_window),
        "rank": F.rank().over(dedup_window),
    }
    fills = (
        tasks.repartition_by_keys(rows, keys, num_rows)
        .withColumns(rank_columns)
        .filter("position = rank")
    )
    is_primary = (F.col("stretch") == primary_bucket) & F.isnotnull("quantity")

    prior_vwap = F.lag(F.expr("sum(price * quantity) / sum(quantity)")).over(
        symbol_window()
    )
    by_minute = fills.filter(is_primary).withColumn(
        "open_time", time_bucket(timestamp, MINUTE_MS)
    )
    minute_vwaps = by_minute.groupBy("symbol", "open_time").agg(
        prior_vwap.alias("prior_vwap")
    )
    minute_vwaps = minute_vwaps.withColumn("stretch", time_bucket(open_time, bucket_ms))
    priced_fills = _with_forward_prices(fills, keys, "position", horizons).filter(
        is_primary
    )
    if num_skewed:
        minute_vwaps = _replicate_across_slices(minute_vwaps, skewed_buckets)
        is_unsalted = F.col("slice") == 0
        forward_prices = {
            name: F.when(is_unsalted, F.col(name)).otherwise(F.col(f"sliced_{name}"))
            for name in horizons
        }
        priced_fills = priced_fills.withColumns(forward_prices)

    # A bucket has few minutes, so a range filter is cheap. Using the minute as a join key would reshuffle the trades.
    in_minute = timestamp.between(open_time, open_time + (MINUTE_MS - 1))
    markouts = priced_fills.join(minute_vwaps, keys).filter(in_minute)
    return markouts.select(
        *TRADE_KEY, trade_side().alias("side"), "price", "prior_vwap", *horizons
    )
