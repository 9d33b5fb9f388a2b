"""Queries that run a streaming job over an entire input table and return the job's output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions.trades import TRADE_FIELDS
from tallymill.plans.packed import PACKED_FILE_STATS_SQL
from tallymill.plans.shared_sql import (
    CANDLE_COLUMNS,
    DISCRETE_COLUMNS,
    DUMP_ARTICLES,
    FINITE_AMOUNTS,
    SIDE,
    VALID_TRADES,
    bucket_sql,
    words_sql,
)
from tallymill.scratch import scratch_path
from tallymill.sources.catalog import table_path
from tallymill.sources.trade_store import trade_store
from tallymill.streaming import archives, bars, bursts, dumps, totals
from tallymill.streaming.runner import read_stream


def _run_streaming_job(
    spark: SparkSession,
    tables: str,
    table_name: str,
    job: Callable[[DataFrame, str], StreamingQuery],
) -> str:
    """Stream all available data in ``table_name`` through ``job`` and return the output path."""
    output_path = scratch_path(spark, "stream")
    job(
        read_stream(spark, table_path(tables, table_name), table_name), output_path
    ).awaitTermination()
    return output_path


def stream_archive_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Stream archives into the trade store and return the trades from each day's latest valid archive."""
    store = trade_store(
        spark,
        _run_streaming_job(spark, tables, "trade_archives", archives.ingest_published),
    )
    return store.read().select("symbol", "trade_date", "archive_id", *TRADE_FIELDS)


def stream_candles(spark: SparkSession, tables: str) -> DataFrame:
    """Build one-second candles from the deduplicated trade stream."""
    return (
        bars.get_live_candles_table(
            spark, _run_streaming_job(spark, tables, "trades", bars.maintain_candles)
        )
        .read()
        .drop("touched")
    )


STREAM_CANDLES_SQL = f"""
    SELECT symbol, {bucket_sql(1000)} AS open_time, {CANDLE_COLUMNS}
    FROM (SELECT DISTINCT {FINITE_AMOUNTS} FROM trades)
    GROUP BY ALL
"""


def stream_discrete_trades(spark: SparkSession, tables: str) -> DataFrame:
    """Build one-second volume-weighted bars from the streamed feed, dropping duplicate and late deliveries."""
    output_path = _run_streaming_job(
        spark, tables, "trade_feed", bars.maintain_discrete_trades
    )
    return (
        bars.get_live_discrete_trades_table(spark, output_path).read().drop("touched")
    )


STREAM_DISCRETE_TRADES_SQL = f"""
    SELECT symbol, {bucket_sql(1000)} AS open_time, {SIDE} AS side, {DISCRETE_COLUMNS}
    FROM (
        SELECT {FINITE_AMOUNTS}
        FROM trade_feed
        WHERE epoch_us(received_at) <= (timestamp + 600000) * 1000
        QUALIFY delivery_id = min(delivery_id) OVER (PARTITION BY symbol, trade_id)
    )
    GROUP BY ALL
"""


def stream_feed_monitor(spark: SparkSession, tables: str) -> DataFrame:
    """Return each symbol's latest price and delivery latency metrics from the streamed feed."""
    return totals.FEED_BOARD.read(
        spark,
        _run_streaming_job(spark, tables, "trade_feed", totals.maintain_feed_board),
    )


STREAM_FEED_MONITOR_SQL = """
    WITH delays AS (
        SELECT symbol, CAST(floor(epoch_us(received_at) / 1000) AS BIGINT) - timestamp AS delay FROM trade_feed
    ),
    latest AS (
        SELECT symbol, trade_id AS last_trade_id, timestamp AS last_timestamp, price AS last_price
        FROM trade_feed
        WHERE isfinite(price)
        QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC, trade_id DESC, delivery_id DESC) = 1
    )
    SELECT symbol, last_trade_id, last_timestamp, last_price,
           count(*) AS num_deliveries, count(*) FILTER (delay > 600000) AS num_late, max(delay) AS max_delay_ms
    FROM delays LEFT JOIN latest USING (symbol)
    GROUP BY ALL
"""


def stream_trade_bursts(spark: SparkSession, tables: str) -> DataFrame:
    """Sessionize the streamed trades into bursts separated by more than 30 seconds of inactivity."""
    return bursts.live_bursts(
        spark, _run_streaming_job(spark, tables, "trades", bursts.maintain_bursts)
    )


STREAM_TRADE_BURSTS_SQL = f"""
    WITH spaced AS (
        SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY symbol ORDER BY timestamp) AS pause
        FROM ({VALID_TRADES})
    )
    SELECT symbol, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
           max(price) AS high, min(price) AS low, sum(quantity) AS volume, count(*) AS num_trades
    FROM (SELECT *, count(*) FILTER (pause > 30000) OVER (PARTITION BY symbol ORDER BY timestamp) AS burst FROM spaced)
    GROUP BY symbol, burst
"""


def stream_dump_articles(spark: SparkSession, tables: str) -> DataFrame:
    """Reassemble articles from the streamed dump lines."""
    return dumps.live_articles(
        spark, _run_streaming_job(spark, tables, "dump_lines", dumps.maintain_articles)
    )


STREAM_DUMP_ARTICLES_SQL = DUMP_ARTICLES


def stream_word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return word and capitalization counts for the streamed articles."""
    return totals.WORD_COUNTS.read(
        spark,
        _run_streaming_job(spark, tables, "articles", totals.maintain_word_counts),
    )


STREAM_WORD_COUNTS_SQL = f"""
    SELECT lower(token) AS word,
           CASE WHEN is_russian THEN 'russian' WHEN is_latin THEN 'latin' ELSE 'mixed' END AS script,
           count(*) AS total_count, count(*) FILTER (token[1] != lower(token[1])) AS uppercase_count,
           count(DISTINCT article_id) AS num_articles
    FROM ({words_sql()})
    GROUP BY ALL
"""


def stream_packed_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact count, sum, min and max of each packed file from its streamed chunks."""
    return totals.PACKED_STATS.read(
        spark,
        _run_streaming_job(
            spark, tables, "packed_chunks", totals.maintain_packed_stats
        ),
    )


STREAM_PACKED_STATS_SQL = f"""
    SELECT file_name, num_chunks, status = 'damaged' AS damaged, num_values, total, min_value, max_value
    FROM ({PACKED_FILE_STATS_SQL})
    JOIN (SELECT file_name, count(*) AS num_chunks FROM packed_chunks GROUP BY file_name) USING (file_name)
"""
