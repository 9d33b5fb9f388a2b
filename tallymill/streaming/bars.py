"""Incrementally maintain bars from a stream of trades.

Trades and duplicates can arrive arbitrarily late, so a watermark could never evict state and Spark's state store
would retain every trade. Instead, incoming rows are appended to a log partitioned by hour, and each batch rebuilds
only the affected bars from that log. A replayed batch only appends duplicates, which the rebuild ignores.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions.times import MINUTE_MS
from tallymill.functions.trades import TRADE_KEY
from tallymill.jobs.bar_tables import BarTable, candle_table, discrete_trade_table
from tallymill.operators.joins import join_summary
from tallymill.scratch import materialize, temporary_folder
from tallymill.sources.tables import StoredTable
from tallymill.sources.trade_store import (
    BY_DAY,
    BY_DAY_AND_HOUR,
    with_layout_columns,
    trade_store,
)
from tallymill.streaming.runner import start

LATENESS_THRESHOLD_MS = 10 * MINUTE_MS

# Number of batches between small-file compactions of the log partitions being written.
BATCHES_PER_COMPACTION = 32

_ID_RANGE_SCHEMA = (
    "symbol string, hour int, first_id bigint, last_id bigint, trade_date date"
)
_DUPLICATE_DELIVERY_SCHEMA = (
    "delivery_id bigint, symbol string, timestamp bigint, trade_date date"
)


def _append_with_compaction(table: StoredTable, rows: DataFrame, batch_id: int) -> None:
    table.journal().recover()
    if (batch_id + 1) % BATCHES_PER_COMPACTION:
        table.append(rows)
    else:
        existing = table.read_partitions(rows)
        table.rewrite(
            existing.unionByName(rows, allowMissingColumns=True)
            .select(*existing.columns)
            .distinct()
        )


def get_live_candles_table(
    spark: SparkSession, output: str, interval: str = "1s"
) -> BarTable:
    """Return the table that ``maintain_candles`` writes under ``output``."""
    return candle_table(spark, f"{output}/candles", interval)


def maintain_candles(
    trades: DataFrame, output: str, every: str | None = None, interval: str = "1s"
) -> StreamingQuery:
    """Incrementally update candles from out-of-order trades, counting duplicate trades only once."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        log = trade_store(batch.sparkSession, f"{output}/trades", BY_DAY_AND_HOUR)
        incoming = with_layout_columns(batch, BY_DAY_AND_HOUR)
        _append_with_compaction(log, incoming, batch_id)
        get_live_candles_table(batch.sparkSession, output, interval).refresh(
            incoming, log.read_partitions(incoming)
        )

    return start(trades, output, process_batch, every)


def get_live_discrete_trades_table(
    spark: SparkSession, output: str, interval: str = "1s"
) -> BarTable:
    """Return the table that ``maintain_discrete_trades`` writes under ``output``."""
    return discrete_trade_table(spark, f"{output}/bars", interval)


def read_late_deliveries(spark: SparkSession, output: str) -> DataFrame:
    """Read the late deliveries excluded by ``maintain_discrete_trades``, with their batch ID in ``batch``."""
    return spark.read.parquet(f"{output}/late")


class _DeliveryLog:
    """Tracks all deliveries, which of them are duplicates, and the trade ID ranges seen in each hour."""

    def __init__(self, spark: SparkSession, output: str):
        self._deliveries = trade_store(spark, f"{output}/deliveries", BY_DAY_AND_HOUR)
        self._outranked = StoredTable(
            spark, f"{output}/outranked", _DUPLICATE_DELIVERY_SCHEMA, BY_DAY
        )
        self._id_spans = StoredTable(
            spark, f"{output}/id_spans", _ID_RANGE_SCHEMA, BY_DAY
        )
        for table in (self._deliveries, self._id_spans):
            table.journal().recover()

    def add(self, incoming: DataFrame, batch_id: int, scratch_dir: str) -> DataFrame:
        """Log the ``incoming`` deliveries and return all duplicate deliveries of the same trades."""
        id_ranges = incoming.groupBy("symbol", *BY_DAY_AND_HOUR).agg(
            F.min("trade_id").alias("first_id"), F.max("trade_id").alias("last_id")
        )
        id_ranges = materialize(id_ranges, scratch_dir)
        candidates = incoming.unionByName(
            self._earlier(incoming, id_ranges), allowMissingColumns=True
        )
        stats = candidates.groupBy(*TRADE_KEY).agg(
            F.min("delivery_id").alias("first"), F.count("*").alias("count")
        )
        duplicates = join_summary(
            candidates, stats.filter("count > 1"), list(TRADE_KEY)
        ).filter("delivery_id > first")
        duplicates = materialize(
            duplicates.select("delivery_id", "symbol", "timestamp", "trade_date"),
            scratch_dir,
        )
        for table, rows in (
            (self._id_spans, id_ranges),
            (self._deliveries, incoming),
            (self._outranked, duplicates),
        ):
            _append_with_compaction(table, rows, batch_id)
        return duplicates

    def counted(self, partitions: DataFrame) -> DataFrame:
        """Return the deliveries in the given hourly ``partitions`` that are the first for their trade."""
        duplicates = self._outranked.read_partitions(partitions)
        return self._deliveries.read_partitions(partitions).join(
            duplicates, "delivery_id", "left_anti"
        )

    def _earlier(self, incoming: DataFrame, id_ranges: DataFrame) -> DataFrame:
        """Return logged deliveries of the same trades. IDs increase, so few hourly ranges overlap the new ones."""
        overlaps = F.expr(
            "old.symbol = new.symbol AND old.first_id <= new.last_id AND new.first_id <= old.last_id"
        )
        partitions = (
            self._id_spans.read()
            .alias("old")
            .join(id_ranges.alias("new"), overlaps, "left_semi")
        )
        candidates = self._deliveries.read_partitions(partitions)
        return candidates.join(
            incoming.select(*TRADE_KEY).distinct(), list(TRADE_KEY), "left_semi"
        )


def maintain_discrete_trades(
    feed: DataFrame,
    output: str,
    every: str | None = None,
    interval: str = "1s",
    late_after_ms: int = LATENESS_THRESHOLD_MS,
) -> StreamingQuery:
    """Incrementally update volume-weighted bars per side from each trade's first on-time delivery.

    The first delivery has the lowest ``delivery_id``; a lower ID in a later batch supersedes the one used so far.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        is_late = F.col("received_at") > F.timestamp_millis(
            F.col("timestamp") + late_after_ms
        )
        batch.filter(is_late).write.mode("overwrite").parquet(
            f"{output}/late/batch={batch_id}"
        )
        on_time = with_layout_columns(batch.filter(~is_late), BY_DAY_AND_HOUR)
        log = _DeliveryLog(spark, output)
        with temporary_folder(spark, "batch") as scratch_dir:
            affected = on_time.unionByName(
                log.add(on_time, batch_id, scratch_dir), allowMissingColumns=True
            )
            get_live_discrete_trades_table(spark, output, interval).refresh(
                affected, log.counted(affected)
            )

    return start(feed, output, process_batch, every)
