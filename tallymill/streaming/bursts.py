"""Sessionize a stream of trades into bursts separated by inactivity gaps.

Spark's session windows either drop late rows or keep every session in state, and process each symbol in one task.
A burst can be extended or merged from its aggregates alone, so the output table itself serves as the state.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions.times import SECOND_MS, time_bucket, utc_day
from tallymill.operators.market.cleaning import filter_valid_trades
from tallymill.scratch import materialize, temporary_folder
from tallymill.sources.tables import PartitionOverwrite, StoredTable
from tallymill.streaming.runner import start

SESSION_GAP_MS = 30 * SECOND_MS

_BURST_SCHEMA = (
    "symbol string, first_timestamp bigint, last_timestamp bigint, high double, low double, "
    "volume double, num_trades bigint, last_date date"
)

# Aggregate function applied to each column when merging trading intervals.
_MERGE_AGGREGATIONS = {
    "first_timestamp": F.min,
    "last_timestamp": F.max,
    "high": F.max,
    "low": F.min,
    "volume": F.sum,
    "num_trades": F.sum,
}


def _aggregate_intervals(intervals: DataFrame, group_col: str) -> DataFrame:
    aggregations = (
        agg_func(name).alias(name) for name, agg_func in _MERGE_AGGREGATIONS.items()
    )
    return intervals.groupBy("symbol", group_col).agg(*aggregations).drop(group_col)


def aggregate_partial_bursts(
    trades: DataFrame, quiet_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Pre-aggregate trades by symbol and ``quiet_ms`` time bucket. A bucket is too short to contain a session gap."""
    trade_intervals = filter_valid_trades(trades).selectExpr(
        "symbol",
        "timestamp AS first_timestamp",
        "timestamp AS last_timestamp",
        "price AS high",
        "price AS low",
        "quantity AS volume",
        "1L AS num_trades",
    )
    return _aggregate_intervals(
        trade_intervals.withColumn("slot", time_bucket("first_timestamp", quiet_ms)),
        "slot",
    )


def merge_bursts(intervals: DataFrame, quiet_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Merge partial and existing bursts that overlap or are within ``quiet_ms`` of each other.

    A symbol has at most one partial and one existing burst per time bucket, so the size of its window partition is
    bounded by the time range rather than the trade count.
    """
    window = Window.partitionBy("symbol").orderBy("first_timestamp")
    prev_max_end = F.max("last_timestamp").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "follows_gap", F.col("first_timestamp") - prev_max_end > quiet_ms
    )
    return _aggregate_intervals(
        flagged.withColumn("burst_no", F.count_if("follows_gap").over(window)),
        "burst_no",
    )


def _table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(
        spark,
        f"{output}/bursts",
        _BURST_SCHEMA,
        ("last_date",),
        ("symbol", "first_timestamp"),
    )


def live_bursts(spark: SparkSession, output: str) -> DataFrame:
    """Read the bursts that ``maintain_bursts`` writes under ``output``."""
    return _table(spark, output).read().drop("last_date")


def maintain_bursts(
    trades: DataFrame,
    output: str,
    every: str | None = None,
    quiet_ms: int = SESSION_GAP_MS,
) -> StreamingQuery:
    """Maintain one row per burst from out-of-order trades. A late trade can merge two bursts into one."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table = _table(batch.sparkSession, output)
        journal = table.journal()
        change_id = f"batch-{batch_id}"
        journal.recover()
        # Skip a replayed batch that was already applied, or its volumes would be double-counted.
        if journal.has_applied(change_id):
            return
        with temporary_folder(batch.sparkSession, "batch") as scratch_dir:
            partials = materialize(
                aggregate_partial_bursts(batch, quiet_ms), scratch_dir
            )
            min_timestamp, max_timestamp = partials.agg(
                F.min("first_timestamp"), F.max("last_timestamp")
            ).first()
            if min_timestamp is None:
                return
            merge_candidates = table.read().filter(
                (F.col("last_date") >= utc_day(F.lit(min_timestamp - quiet_ms)))
                & (F.col("first_timestamp") <= max_timestamp + quiet_ms)
            )
            days = merge_candidates.select("last_date").union(
                partials.select(utc_day("last_timestamp"))
            )
            bursts = merge_bursts(
                table.read_partitions(days).drop("last_date").unionByName(partials),
                quiet_ms,
            )
            overwrite = PartitionOverwrite(
                table,
                bursts.withColumn("last_date", utc_day("last_timestamp")),
                may_empty=days,
            )
            journal.apply(overwrite, change_id=change_id)

    return start(trades, output, process_batch, every)
