"""Catalog of standard tables, each stored as a Parquet file or directory at ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.trades import TRADE_SCHEMA
from tallymill.sources.parquet import repartition_small_scan

LINES_SCHEMA = "file_name string, line_no bigint, line string"

SCHEMAS = {
    "trades": f"symbol string, {TRADE_SCHEMA}",
    "trade_feed": f"delivery_id bigint, symbol string, {TRADE_SCHEMA}, received_at timestamp",
    "trade_csv_lines": LINES_SCHEMA,
    "trade_archives": "archive_id bigint, symbol string, trade_date date, published_at timestamp, payload binary",
    "ingest_requests": "request_id bigint, symbol string, start_date date, run_date date",
    "dump_lines": LINES_SCHEMA,
    "articles": "article_id bigint, url string, title string, content string",
    "name_lexicon": "word string, kind string",
    "packed_chunks": "file_name string, chunk_no bigint, payload binary",
}


def table_path(tables: str, table_name: str) -> str:
    """Return the path of the standard table ``table_name`` in the ``tables`` directory."""
    return f"{str(tables).rstrip('/')}/{table_name}.parquet"


def is_table_path(path: str) -> bool:
    """Return whether ``path`` refers to a Parquet table rather than raw files."""
    return path.rstrip("/").endswith(".parquet")


def read_as(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet data at ``path`` with the schema of the standard table ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, tables: str, table_name: str) -> DataFrame:
    """Read the standard table ``table_name`` from the ``tables`` directory."""
    return read_as(spark, table_path(tables, table_name), table_name)


def read_articles(spark: SparkSession, tables: str) -> DataFrame:
    """Read the ``articles`` table, partitioned across all cores because tokenizing costs far more than the scan."""
    return repartition_small_scan(read_table(spark, tables, "articles"))
