"""Queries that load CSV files, write the partitioned trade store and upsert the feed into it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.times import DAY_MS, time_bucket
from tallymill.functions.trades import TRADE_FIELDS, TRADE_KEY
from tallymill.jobs import csv_files, feed
from tallymill.jobs.bar_tables import candle_table
from tallymill.operators.market.quality import summarize_days
from tallymill.plans.shared_sql import (
    CANDLE_COLUMNS,
    DISCRETE_COLUMNS,
    FINITE_AMOUNTS,
    SIDE,
    TRADE_DATE,
    bucket_sql,
)
from tallymill.scratch import scratch_path
from tallymill.sources.catalog import read_table, table_path
from tallymill.sources.trade_store import trade_store, overwrite_daily_partitions


def trades_csv_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load each non-empty CSV line as a typed trade or a quarantined row with the rejection reason as its status."""
    result = csv_files.load_csv(
        spark, table_path(tables, "trade_csv_lines"), scratch_path(spark, "csv-load")
    )
    return result.trades.unionByName(
        result.quarantine.drop("line"), allowMissingColumns=True
    )


TRADES_CSV_LOAD_SQL = r"""
    WITH checked AS (
        SELECT *,
               CASE
                   WHEN len(f) != 7 THEN 'field_count'
                   WHEN list_bool_and([
                            x = '' OR regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL
                            FOR x IN [f[1], f[5]]
                        ])
                    AND list_bool_and([
                            x = '' OR regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                      AND coalesce(isfinite(TRY_CAST(x AS DOUBLE)), false)
                            FOR x IN f[2:4]
                        ])
                    AND list_bool_and([lower(x) IN ('', 'true', 'false') FOR x IN f[6:7]]) THEN 'ok'
                   ELSE 'bad_value'
               END AS status
        FROM (SELECT *, string_split(line, ',') AS f FROM trade_csv_lines WHERE line != '')
    )
    SELECT file_name, line_no, upper(split_part(file_name, '-', 1)) AS symbol, status,
           TRY_CAST(f[1] AS BIGINT) AS trade_id, TRY_CAST(f[2] AS DOUBLE) AS price,
           TRY_CAST(f[3] AS DOUBLE) AS quantity, TRY_CAST(f[4] AS DOUBLE) AS quote_qty,
           TRY_CAST(f[5] AS BIGINT) AS timestamp,
           TRY_CAST(f[6] AS BOOLEAN) AS is_buyer_maker, TRY_CAST(f[7] AS BOOLEAN) AS is_best_match
    FROM (SELECT * REPLACE (CASE WHEN status = 'ok' THEN f END AS f) FROM checked)
"""


def csv_to_discrete_trades(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return hourly volume-weighted bars per side from CSV with millisecond or microsecond timestamps."""
    return csv_files.csv_to_bars(
        spark, table_path(tables, "trade_csv_lines"), scratch_path(spark, "csv-bars")
    ).bars


CSV_TO_DISCRETE_TRADES_SQL = f"""
    SELECT symbol, {bucket_sql(3600000)} AS open_time, {SIDE} AS side, {DISCRETE_COLUMNS}
    FROM (
        SELECT * REPLACE (if(timestamp >= 100000000000000, timestamp // 1000, timestamp) AS timestamp)
        FROM ({TRADES_CSV_LOAD_SQL})
        WHERE price IS NOT NULL AND quantity IS NOT NULL AND timestamp IS NOT NULL
    )
    GROUP BY ALL
"""


def trades_write_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Write all daily partitions, overwrite the latest day to simulate a rerun, and return daily summaries."""
    trades = read_table(spark, tables, "trades").withColumn("symbol", F.upper("symbol"))
    store = trade_store(spark, scratch_path(spark, "trade-store"))
    overwrite_daily_partitions(trades, store)
    (latest_day_start_ms,) = trades.agg(time_bucket(F.max("timestamp"), DAY_MS)).first()
    overwrite_daily_partitions(
        trades.filter(F.col("timestamp") >= latest_day_start_ms), store
    )
    return summarize_days(store.read())


TRADES_WRITE_DAILY_SQL = f"""
    SELECT upper(symbol) AS symbol, {TRADE_DATE} AS trade_date, count(*) AS num_trades,
           min(trade_id) AS first_id, max(trade_id) AS last_id,
           min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
           coalesce(sum(quantity) FILTER (isfinite(quantity)), 0) AS total_quantity
    FROM trades
    GROUP BY ALL
"""


def trades_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the feed into the trade store and return one row per trade with its change type."""
    store = feed.initialize_store(
        read_table(spark, tables, "trades"), scratch_path(spark, "trade-store")
    )
    changes = feed.merge_feed(read_table(spark, tables, "trade_feed"), store).select(
        *TRADE_KEY, "change"
    )
    merged = store.read()
    # Only rows from the feed can have changed, so skip the join for the rest.
    feed_trades = merged.filter("delivery_id IS NOT NULL").join(
        changes, list(TRADE_KEY), "left"
    )
    all_trades = feed_trades.unionByName(
        merged.filter("delivery_id IS NULL"), allowMissingColumns=True
    )
    return all_trades.select("symbol", *TRADE_FIELDS, "change").fillna(
        {"change": "unchanged"}
    )


_MERGED_TRADES_CTE = """
    WITH stored AS (
        SELECT DISTINCT symbol, trade_id, price, quantity, quote_qty, timestamp, is_buyer_maker, is_best_match
        FROM trades
    ),
    winners AS (
        SELECT symbol, trade_id, price, quantity, quote_qty, timestamp, is_buyer_maker, is_best_match
        FROM trade_feed
        QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY symbol, trade_id)
    ),
    merged AS (FROM winners UNION ALL FROM stored ANTI JOIN winners USING (symbol, trade_id))
"""

TRADES_UPSERT_SQL = f"""
    {_MERGED_TRADES_CTE}
    SELECT merged.*,
           CASE WHEN stored.trade_id IS NULL THEN 'inserted'
                WHEN merged IS DISTINCT FROM stored THEN 'updated'
                ELSE 'unchanged' END AS change
    FROM merged LEFT JOIN stored ON merged.symbol = stored.symbol AND merged.trade_id = stored.trade_id
"""


def candles_incremental_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Incrementally update the stored one-minute candles from the feed, flagging affected candles as ``touched``."""
    store = feed.initialize_store(
        read_table(spark, tables, "trades"), scratch_path(spark, "trade-store")
    )
    candles = candle_table(spark, scratch_path(spark, "candles"))
    candles.fill(store.read())
    feed.merge_feed(read_table(spark, tables, "trade_feed"), store, candles)
    return candles.read()


CANDLES_INCREMENTAL_MERGE_SQL = f"""
    {_MERGED_TRADES_CTE},
    reached AS (
        SELECT DISTINCT symbol, {bucket_sql(60000)} AS open_time, true AS touched
        FROM (FROM winners UNION ALL FROM stored SEMI JOIN winners USING (symbol, trade_id))
    ),
    rebuilt AS (
        SELECT symbol, {bucket_sql(60000)} AS open_time, {CANDLE_COLUMNS}
        FROM (SELECT {FINITE_AMOUNTS} FROM merged)
        GROUP BY ALL
    )
    SELECT rebuilt.*, coalesce(touched, false) AS touched FROM rebuilt LEFT JOIN reached USING (symbol, open_time)
"""
