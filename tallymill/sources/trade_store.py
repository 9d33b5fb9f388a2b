"""The daily trade store and a unified reader for all supported Parquet trade layouts."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.times import utc_day, utc_hour
from tallymill.functions.trades import (
    TRADE_FIELDS,
    TRADE_SCHEMA,
    extract_symbol_from_file_name,
)
from tallymill.scratch import materialize
from tallymill.sources.files import SharedPath
from tallymill.sources.ingest_log import IngestLog
from tallymill.sources.parquet import read_parquet
from tallymill.sources.tables import StoredTable, hash_bucket

logger = logging.getLogger(__name__)

BY_SYMBOL_AND_DAY = ("symbol", "trade_date")
BY_DAY = ("trade_date",)
# Layouts for stores updated in place, so a correction or late trade rewrites only a small part of its day.
BY_DAY_AND_BUCKET = ("trade_date", "bucket")
BY_DAY_AND_HOUR = ("trade_date", "hour")

# Part of the on-disk format of stores partitioned by bucket.
NUM_SYMBOL_BUCKETS = 16

# Below this many trades per day, opening a file costs more than copying its rows. This matters from MANY_DAYS days up.
SPARSE_DAY_TRADE_THRESHOLD = 5_000
MANY_DAYS = 200

# archive_id and delivery_id identify the row's source archive or feed delivery, if any.
STORE_SCHEMA = f"symbol string, trade_date date, {TRADE_SCHEMA}, archive_id bigint, delivery_id bigint"


def _detect_partition_layout(spark: SparkSession, path: str) -> tuple[str, ...] | None:
    """Infer the partition columns from the first directory name at each level."""
    folder, layout = SharedPath(spark, path), ()
    while child := folder.first_child("{symbol,trade_date,bucket,hour}=*"):
        folder = folder / child
        layout = (*layout, child.partition("=")[0])
    return layout or None


def trade_store(
    spark: SparkSession, path: str, layout: tuple[str, ...] | None = None
) -> StoredTable:
    """Open the store at ``path``. Existing stores keep their partitioning; new ones default to symbol and day."""
    existing_layout = _detect_partition_layout(spark, path)
    if layout and existing_layout and layout != existing_layout:
        raise ValueError(
            f"{path} is laid out by {', '.join(existing_layout)}, not by {', '.join(layout)}"
        )
    layout = layout or existing_layout or BY_SYMBOL_AND_DAY
    sort_by = tuple(
        name for name in ("symbol", "timestamp", "trade_id") if name not in layout
    )
    schema = ", ".join(
        [
            STORE_SCHEMA,
            *(f"{name} int" for name in layout if name not in BY_SYMBOL_AND_DAY),
        ]
    )
    return StoredTable(spark, path, schema, layout, sort_by)


def with_layout_columns(trades: DataFrame, layout: tuple[str, ...]) -> DataFrame:
    """Add the partition columns in ``layout`` that are derived from ``symbol`` and ``timestamp``."""
    derived_columns = {
        "trade_date": utc_day("timestamp"),
        "hour": utc_hour("timestamp"),
        "bucket": hash_bucket("symbol", NUM_SYMBOL_BUCKETS),
    }
    return trades.withColumns(
        {name: derived_columns[name] for name in layout if name in derived_columns}
    )


def overwrite_daily_partitions(trades: DataFrame, store: StoredTable) -> None:
    """Write ``trades`` partitioned by UTC day, overwriting those days and leaving the others unchanged."""
    store.journal().recover()
    store.replace(with_layout_columns(trades, store.partition_by))


def _drop_incomplete_trades(trades: DataFrame, path: str) -> DataFrame:
    """Drop trades with a null ID or timestamp. Parquet statistics let the count skip files without nulls."""
    is_incomplete = F.isnull("trade_id") | F.isnull("timestamp")
    if num_incomplete := trades.filter(is_incomplete).count():
        logger.warning(
            "Setting aside %d trades of %s that have no id or no time",
            num_incomplete,
            path,
        )
    return trades.filter(~is_incomplete)


def _has_many_sparse_days(log: IngestLog) -> bool:
    if not log.exists():
        return False
    num_days, mean_trades = (
        log.read()
        .filter("status = 'loaded'")
        .agg(F.count("*"), F.avg("num_trades"))
        .first()
    )
    return num_days >= MANY_DAYS and mean_trades < SPARSE_DAY_TRADE_THRESHOLD


def read_trades(
    spark: SparkSession,
    path: str,
    start_ms: int | None = None,
    end_ms: int | None = None,
) -> DataFrame:
    """Read trades in ``[start_ms, end_ms)`` from a Parquet file, a directory of Parquet files or a daily store.

    If there is no ``symbol`` column, it is derived from the file name. Daily stores are partition-pruned to the
    requested range. Any field may be empty in the source data; trades without an ID or timestamp cannot be ordered
    or assigned to a bar, so they are dropped and counted in a warning. Raises ``ValueError`` for any other ``path``.

    Stores with many sparse days are materialized to a scratch table, so each file is opened once across all passes.
    """
    log = IngestLog(spark, path)
    is_store = _detect_partition_layout(spark, path) is not None or log.exists()
    trades = trade_store(spark, path).read() if is_store else read_parquet(spark, path)
    if "symbol" not in trades.columns:
        trades = trades.withColumn(
            "symbol", extract_symbol_from_file_name("_metadata.file_name")
        )
    columns_to_cast = (
        name for name, dtype in trades.dtypes if TRADE_FIELDS.get(name, dtype) != dtype
    )
    trades = trades.withColumns(
        {name: F.col(name).cast(TRADE_FIELDS[name]) for name in columns_to_cast}
    )
    if start_ms is not None:
        trades = trades.filter(F.col("timestamp") >= start_ms)
        if is_store:
            trades = trades.filter(F.col("trade_date") >= utc_day(F.lit(start_ms)))
    if end_ms is not None:
        trades = trades.filter(F.col("timestamp") < end_ms)
        if is_store:
            trades = trades.filter(F.col("trade_date") <= utc_day(F.lit(end_ms - 1)))
    return _drop_incomplete_trades(
        materialize(trades) if _has_many_sparse_days(log) else trades, path
    )
