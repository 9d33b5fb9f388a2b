"""Queries that fetch, extract and load published trade archives. The ``trade_archives`` table acts as the host."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.trades import SYMBOL_DATE_KEY, TRADE_FIELDS
from tallymill.jobs import ingest as jobs
from tallymill.jobs.bars import build_candles
from tallymill.operators.market import archives, quality
from tallymill.scratch import scratch_path
from tallymill.sources.catalog import read_table, table_path
from tallymill.sources.hosts import ArchiveHost, get_latest_archives, open_host
from tallymill.sources.tables import StoredTable
from tallymill.sources.trade_store import trade_store, overwrite_daily_partitions
from tallymill.sources.zips import read_member_lines


def _open_archive_host(spark: SparkSession, tables: str) -> ArchiveHost:
    return open_host(spark, table_path(tables, "trade_archives"))


def _read_trade_archives(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "trade_archives")


def _create_trade_store(spark: SparkSession, tables: str) -> StoredTable:
    store = trade_store(spark, scratch_path(spark, "trade-store"))
    overwrite_daily_partitions(read_table(spark, tables, "trades"), store)
    return store


def archive_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest every requested day whose latest archive is valid and return the stored trades."""
    store_path = scratch_path(spark, "trade-store")
    jobs.ingest(
        read_table(spark, tables, "ingest_requests"),
        _open_archive_host(spark, tables),
        store_path,
    )
    return trade_store(spark, store_path).read().select(*SYMBOL_DATE_KEY, *TRADE_FIELDS)


def archive_ingest_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count the days with a valid, missing or invalid archive for each request."""
    requests = read_table(spark, tables, "ingest_requests")
    outcomes = jobs.check_archives(
        requests, _open_archive_host(spark, tables), scratch_path(spark, "outcomes")
    )
    return archives.build_request_report(requests, outcomes)


def archive_ingest_resume(spark: SparkSession, tables: str) -> DataFrame:
    """Resume a backfill on a store preloaded with ``trades`` and return the status of each requested day."""
    store = _create_trade_store(spark, tables)
    outcomes = jobs.ingest(
        read_table(spark, tables, "ingest_requests"),
        _open_archive_host(spark, tables),
        store.path,
        resume=True,
    )
    return outcomes.select(*SYMBOL_DATE_KEY, "status", "num_trades")


def archive_reload_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Reload all published archives into a store preloaded with ``trades`` and summarize each day and its source."""
    store = _create_trade_store(spark, tables)
    jobs.reload_archives(_read_trade_archives(spark, tables), store.path)
    return quality.summarize_days(store.read(), "archive_id").drop(
        "first_timestamp", "last_timestamp"
    )


def archives_to_candles(spark: SparkSession, tables: str) -> DataFrame:
    """Run the pipeline end to end: load each day's latest archive into the store, then write one-second candles."""
    store_path = scratch_path(spark, "trade-store")
    jobs.reload_archives(
        get_latest_archives(_read_trade_archives(spark, tables)), store_path
    )
    return build_candles(
        spark, store_path, scratch_path(spark, "candles"), "1s", as_published=True
    ).drop("interval_ms")


def archive_store_reconcile(spark: SparkSession, tables: str) -> DataFrame:
    """Count missing, extra and mismatched trades in the store for each day with a valid archive."""
    return quality.reconcile(
        read_table(spark, tables, "trades"), _read_trade_archives(spark, tables)
    )


def archive_lines_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Read the raw numbered lines of every published archive. An empty or unreadable archive yields a single row."""
    return read_member_lines(_read_trade_archives(spark, tables), ["archive_id"]).drop(
        "error"
    )


def archive_mirror(spark: SparkSession, tables: str) -> DataFrame:
    """Mirror requested archives to a landing directory and report each URL, with size and checksum if fetched."""
    requests = read_table(spark, tables, "ingest_requests")
    report = jobs.mirror_archives(
        requests, _open_archive_host(spark, tables), scratch_path(spark, "landing")
    )
    return report.select(
        *SYMBOL_DATE_KEY,
        "file_name",
        "url",
        "num_requests",
        "fetched",
        "size_bytes",
        "sha256"
    )


ARCHIVE_MIRROR_SQL = """
    WITH asked AS (
        SELECT upper(symbol) AS symbol,
               CAST(unnest(generate_series(coalesce(start_date, DATE '2025-01-01'), run_date, INTERVAL 1 DAY)) AS DATE)
                   AS trade_date
        FROM ingest_requests
    ),
    served AS (FROM trade_archives QUALIFY archive_id = max(archive_id) OVER (PARTITION BY symbol, trade_date))
    SELECT symbol, trade_date, symbol || '-trades-' || trade_date || '.zip' AS file_name,
           'https://archive.example/trades/' || symbol || '/' || file_name AS url, num_requests,
           payload IS NOT NULL AS fetched, octet_length(payload) AS size_bytes, sha256(payload) AS sha256
    FROM (SELECT *, count(*) AS num_requests FROM asked GROUP BY ALL) LEFT JOIN served USING (symbol, trade_date)
"""
