"""Per-symbol trading statistics: volume profiles, trade size quantiles, price impact and return correlations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.times import HOUR_MS, time_bucket, utc_day
from tallymill.functions.trades import (
    SYMBOL_DATE_KEY,
    id_group,
    count_distinct_ids_in_group,
    is_positive,
    sum_or_zero,
    trade_side,
)
from tallymill.operators.market.bars import compact_sort_key
from tallymill.operators.market.cleaning import deduplicate_trades, filter_valid_trades
from tallymill.operators.market.series import build_minute_bars, symbol_window
from tallymill.operators.ordering import top_k
from tallymill.scratch import materialize

SIZE_QUANTILES = {"q50": 0.5, "q90": 0.9, "q99": 0.99}
BASIS_POINTS = 10_000


def _has_multiple_values(column_name: str) -> Column:
    """Return an aggregate testing for more than one distinct value. Unlike a variance, it has no rounding error."""
    return F.min(column_name) < F.max(column_name)


def compute_volume_profile(trades: DataFrame, num_levels: int = 50) -> DataFrame:
    """Return buy and sell volume in ``num_levels`` equal-width price bins between a symbol's daily low and high."""
    valid_trades = filter_valid_trades(trades).withColumn(
        "trade_date", utc_day("timestamp")
    )
    daily_ranges = valid_trades.groupBy(*SYMBOL_DATE_KEY).agg(
        F.min("price").alias("low"), F.max("price").alias("high")
    )
    normalized_price = F.expr("zeroifnull(try_divide(price - low, high - low))")
    level = F.least(F.floor(normalized_price * num_levels), F.lit(num_levels - 1)).cast(
        "int"
    )
    side, quantity = trade_side(), F.col("quantity")
    return (
        valid_trades.join(materialize(daily_ranges), list(SYMBOL_DATE_KEY))
        .groupBy(*SYMBOL_DATE_KEY, level.alias("level"))
        .agg(
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            sum_or_zero(F.when(side == "buy", quantity)).alias("buy_quantity"),
            sum_or_zero(F.when(side == "sell", quantity)).alias("sell_quantity"),
            F.count("*").alias("num_trades"),
            (
                F.sum(quantity)
                / F.sum(F.sum(quantity)).over(Window.partitionBy(*SYMBOL_DATE_KEY))
            ).alias("volume_share"),
        )
    )


def estimate_size_quantiles(trades: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of ``quote_qty`` per symbol and side, plus an ``all`` rollup."""
    quantiles = F.percentile_approx(
        "quote_qty", list(SIZE_QUANTILES.values()), int(1 / rank_error)
    )
    return (
        trades.filter(is_positive("quote_qty"))
        .withColumn("side", F.explode(F.array(trade_side(), F.lit("all"))))
        .groupBy("symbol", "side")
        .agg(
            F.count("*").alias("num_trades"),
            *(quantiles[i].alias(name) for i, name in enumerate(SIZE_QUANTILES)),
        )
    )


def fit_price_impact(trades: DataFrame) -> DataFrame:
    """Fit a per-symbol OLS regression of each minute's open-to-close log return, in basis points, on order imbalance.

    The imbalance ranges from -1 (all sells) to 1 (all buys). Duplicate rows are counted once.
    """
    observations = build_minute_bars(
        deduplicate_trades(filter_valid_trades(trades))
    ).selectExpr(
        "symbol",
        "(buy_quantity - sell_quantity) / (buy_quantity + sell_quantity) AS imbalance",
        f"{BASIS_POINTS} * ln(close / open) AS move",
    )
    covariance = F.covar_pop("imbalance", "move")
    slope = F.when(
        _has_multiple_values("imbalance"),
        F.try_divide(covariance, F.var_pop("imbalance")),
    )
    return observations.groupBy("symbol").agg(
        F.count("*").alias("num_minutes"),
        slope.alias("slope"),
        (F.avg("move") - slope * F.avg("imbalance")).alias("intercept"),
        F.when(
            _has_multiple_values("move"),
            F.try_divide(slope * covariance, F.var_pop("move")),
        ).alias("r_squared"),
    )


def _compute_hourly_closes(trades: DataFrame) -> DataFrame:
    """Return the closing price and distinct trade count per symbol and traded hour."""
    return (
        filter_valid_trades(trades)
        .withColumns(
            {
                "open_time": time_bucket("timestamp", HOUR_MS),
                "order": compact_sort_key(trades, HOUR_MS),
            }
        )
        .groupBy("symbol", "open_time", id_group())
        .agg(
            F.max_by("price", "order").alias("price"),
            F.max("order").alias("order"),
            count_distinct_ids_in_group().alias("ids"),
        )
        .groupBy("symbol", "open_time")
        .agg(
            F.max_by("price", "order").alias("close"), F.sum("ids").alias("num_trades")
        )
    )


def _compute_hourly_returns(hourly_closes: DataFrame) -> DataFrame:
    """Compute a log return for every hour after a symbol's first traded hour up to its last, filling gaps with 0."""
    returns = hourly_closes.withColumns(
        {
            "since": F.lag("open_time").over(symbol_window()) + HOUR_MS,
            "move": F.log(F.col("close") / F.lag("close").over(symbol_window())),
        }
    )
    return returns.withColumn(
        "hour", F.explode(F.sequence("since", "open_time", F.lit(HOUR_MS)))
    ).selectExpr("symbol", "hour", "IF(hour = open_time, move, 0D) AS move")


def compute_leader_correlations(
    trades: DataFrame, num_leaders: int = 20, min_hours: int = 10
) -> DataFrame:
    """Compute each symbol's hourly return correlation and beta against the top ``num_leaders`` symbols by trade count.

    Pairs with fewer than ``min_hours`` overlapping hourly returns are excluded. Duplicate rows are counted once.
    """
    hourly_closes = materialize(_compute_hourly_closes(trades))
    trade_counts = hourly_closes.groupBy("symbol").agg(
        F.sum("num_trades").alias("num_trades")
    )
    leaders = top_k(trade_counts, "num_trades", "symbol", num_leaders)
    returns = _compute_hourly_returns(hourly_closes)
    leader_returns = returns.join(leaders, "symbol", "left_semi").toDF(
        "leader", "hour", "leader_move"
    )
    covariance = F.when(
        _has_multiple_values("leader_move"), F.covar_pop("move", "leader_move")
    )
    stddev_product = F.when(
        _has_multiple_values("move"), F.stddev_pop("move") * F.stddev_pop("leader_move")
    )
    return (
        returns.join(leader_returns, "hour")
        .filter("symbol != leader")
        .groupBy("symbol", "leader")
        .agg(
            F.count("*").alias("num_hours"),
            F.try_divide(covariance, stddev_product).alias("correlation"),
            F.try_divide(covariance, F.var_pop("leader_move")).alias("beta"),
        )
        .filter(F.col("num_hours") >= min_hours)
    )
