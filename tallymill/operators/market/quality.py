"""Data quality checks for stored trades: duplicates, missing values, id gaps and reconciliation with archives."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tallymill.functions.times import utc_day
from tallymill.functions.trades import (
    SYMBOL_DATE_KEY,
    TRADE_KEY,
    finite_or_null,
    sum_or_zero,
)
from tallymill.operators.market import archives
from tallymill.operators.market.cleaning import with_finite_amounts
from tallymill.operators.ordering import deduplicate_with_blocks, with_neighbours
from tallymill.scratch import materialize
from tallymill.sources.hosts import get_latest_archives

# quote_qty may differ from price * quantity by up to absolute + relative * abs(price * quantity).
QUOTE_ABSOLUTE_TOLERANCE = 1e-8
QUOTE_RELATIVE_TOLERANCE = 1e-6


def _with_previous_trade(trades: DataFrame, where: Column) -> DataFrame:
    """Deduplicate trades, add the previous id and timestamp per symbol in id order, and filter by ``where``.

    The predicate can reference ``copies``, ``previous_id`` and ``previous_timestamp``.
    """

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_id": F.lag("trade_id").over(window),
            "previous_timestamp": F.lag("timestamp").over(window),
        }

    deduplicated = deduplicate_with_blocks(trades, TRADE_KEY)
    return with_neighbours(
        deduplicated, ["symbol"], ["trade_id"], 1, build_lag_columns, where
    )


def _follows_gap() -> Column:
    return F.expr("previous_id + 1 < trade_id")


def summarize_days(stored_trades: DataFrame, *keys: str) -> DataFrame:
    """Return the row count, id range, time range and volume per symbol, ``trade_date`` and any extra ``keys``."""
    return stored_trades.groupBy(*SYMBOL_DATE_KEY, *keys).agg(
        F.count("*").alias("num_trades"),
        F.min("trade_id").alias("first_id"),
        F.max("trade_id").alias("last_id"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        sum_or_zero(finite_or_null("quantity")).alias("total_quantity"),
    )


def find_id_gaps(trades: DataFrame) -> DataFrame:
    """Return the missing id ranges between each symbol's min and max trade id, with the timestamps on either side."""
    return _with_previous_trade(
        trades.select(*TRADE_KEY, "timestamp"), where=_follows_gap()
    ).selectExpr(
        "symbol",
        "previous_id + 1 AS first_missing",
        "trade_id - 1 AS last_missing",
        "trade_id - 1 - previous_id AS num_missing",
        "previous_timestamp AS timestamp_before",
        "timestamp AS timestamp_after",
    )


def audit(trades: DataFrame) -> DataFrame:
    """Count rows, distinct trades and distinct trades failing each quality check, per symbol and UTC day."""
    required_columns = ("price", "quantity", "quote_qty", "is_buyer_maker")
    notional = F.expr("price * quantity")
    tolerance = QUOTE_ABSOLUTE_TOLERANCE + QUOTE_RELATIVE_TOLERANCE * F.abs(notional)
    checks = {
        "incomplete": F.greatest(*map(F.isnull, required_columns)),
        "not_positive": F.least("price", "quantity") <= 0,
        "quote_mismatch": F.abs(F.col("quote_qty") - notional) > tolerance,
        "after_gap": _follows_gap(),
    }
    group_keys = ("symbol", utc_day("timestamp").alias("trade_date"))
    flagged_trades = _with_previous_trade(
        with_finite_amounts(trades.select(*TRADE_KEY, "timestamp", *required_columns)),
        where=F.greatest(F.col("copies") > 1, *checks.values()),
    )
    issue_counts = flagged_trades.groupBy(*group_keys).agg(
        F.sum(F.col("copies") - 1).alias("repeats"),
        *(F.count_if(check).alias(name) for name, check in checks.items()),
    )
    return (
        trades.groupBy(*group_keys)
        .count()
        .join(issue_counts, list(SYMBOL_DATE_KEY), "left")
        .fillna(0)
        .selectExpr(
            *SYMBOL_DATE_KEY,
            "count AS num_rows",
            "count - repeats AS num_trades",
            *checks,
        )
    )


def reconcile(trades: DataFrame, published_archives: DataFrame) -> DataFrame:
    """Compare each stored symbol's trades with each day's latest archive, skipping days where it is invalid.

    Counts the trade ids found on only one side, and those on both whose price, quantity and timestamp match or differ.
    """
    latest_archives = get_latest_archives(
        published_archives, trades.select("symbol").distinct()
    )
    blocks = materialize(archives.decompress_archives(latest_archives))
    valid_days = materialize(archives.validate_archives(blocks).filter("error IS NULL"))
    archived = archives.extract_valid_trades(blocks, valid_days, ["archive_id"])
    stored = trades.withColumn("trade_date", utc_day("timestamp")).join(
        valid_days, list(SYMBOL_DATE_KEY), "left_semi"
    )
    fields = ("price", "quantity", "timestamp")
    combined = archived.select(
        *SYMBOL_DATE_KEY, "trade_id", *fields, F.lit(False).alias("is_stored")
    ).union(stored.select(*SYMBOL_DATE_KEY, "trade_id", *fields, F.lit(True)))
    # A field matches across an id's rows if it is always null, or never null with min equal to max.
    match_sql = " AND ".join(
        f"count({name}) IN (0, count(*)) AND min({name}) <=> max({name})"
        for name in fields
    )
    by_id = (
        combined.filter("trade_id IS NOT NULL")
        .groupBy(*SYMBOL_DATE_KEY, "trade_id")
        .agg(
            *map(
                F.expr,
                (
                    "any(is_stored) AS stored",
                    "any(NOT is_stored) AS published",
                    f"{match_sql} AS agree",
                ),
            )
        )
    )
    statuses = {
        "only_archive": "NOT stored",
        "only_store": "NOT published",
        "different": "stored AND published AND NOT agree",
        "matching": "stored AND published AND agree",
    }
    counts = by_id.groupBy(*SYMBOL_DATE_KEY).agg(
        *(
            F.count_if(F.expr(predicate)).alias(name)
            for name, predicate in statuses.items()
        )
    )
    return (
        valid_days.select(*SYMBOL_DATE_KEY)
        .join(counts, list(SYMBOL_DATE_KEY), "left")
        .fillna(0, list(statuses))
    )
