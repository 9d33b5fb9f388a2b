"""Clean, filter and deduplicate trades for downstream analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.times import HOUR_MS, time_bucket, utc_day
from tallymill.functions.trades import (
    TRADE_KEY,
    TRADE_ORDER,
    finite_or_null,
    is_positive,
)
from tallymill.operators.ordering import deduplicate_with_blocks

_AMOUNT_COLUMNS = ("price", "quantity", "quote_qty")


def with_finite_amounts(trades: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices and quantities with null."""
    return trades.withColumns(
        {
            name: finite_or_null(name)
            for name in _AMOUNT_COLUMNS
            if name in trades.columns
        }
    )


def filter_valid_trades(trades: DataFrame) -> DataFrame:
    """Keep trades whose price and quantity are finite and positive."""
    return trades.filter(is_positive("price") & is_positive("quantity"))


def deduplicate_trades(trades: DataFrame) -> DataFrame:
    """Keep one row per symbol and trade id. Rows with the same key are assumed to be duplicates."""
    return trades.dropDuplicates(list(TRADE_KEY))


def deduplicate_trades_by_id_range(
    trades: DataFrame, range_bits: int = 12
) -> DataFrame:
    """Like ``deduplicate_trades``, but co-locate adjacent ids so bars can be mostly aggregated before the next shuffle."""
    partitioned = trades.withColumn(
        "_stripe", F.shiftright("trade_id", range_bits)
    ).repartition("symbol", "_stripe")
    return partitioned.dropDuplicates([*TRADE_KEY, "_stripe"]).drop("_stripe")


def filter_to_buckets(
    trades: DataFrame, bucket_starts: DataFrame, width: int
) -> DataFrame:
    """Keep trades in or near the buckets of ``width`` listed in the single-column ``bucket_starts``.

    The time ranges, at most one per calendar hour, are collected eagerly and merged when less than an hour apart. They
    are pushed down to Parquet as a few range predicates, so the hours between a late trade and the rest are skipped.
    """
    by_hour = bucket_starts.toDF("start").groupBy(time_bucket("start", HOUR_MS))
    ranges = []
    for _, start, end in sorted(
        by_hour.agg(F.min("start"), F.max("start") + width - 1).collect()
    ):
        ranges.append(
            (
                (
                    ranges.pop()[0]
                    if ranges and start - ranges[-1][1] < HOUR_MS
                    else start
                ),
                end,
            )
        )
    return trades.filter(
        " OR ".join(f"timestamp BETWEEN {start} AND {end}" for start, end in ranges)
        or "false"
    )


def build_trade_sequence(
    trades: DataFrame, *columns: str, by_day: bool = False, short_blocks: bool = False
) -> DataFrame:
    """Return deduplicated trades with symbol, timestamp, id and ``columns``, in time-ordered blocks per symbol.

    ``by_day`` adds ``trade_date``, for sequences that restart at midnight. For ``short_blocks``, see
    ``deduplicate_with_blocks``.
    """
    keys = ["symbol", "trade_date"] if by_day else ["symbol"]
    projected = trades.withColumn("trade_date", utc_day("timestamp")).select(
        *keys, *TRADE_ORDER, *columns
    )
    return deduplicate_with_blocks(
        projected, ["symbol", *TRADE_ORDER], short_blocks
    ).drop("copies")
