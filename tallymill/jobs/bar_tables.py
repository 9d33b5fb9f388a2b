"""Incrementally maintained bar tables. Only bars affected by new or corrected trades are rebuilt."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.times import (
    MINUTE_MS,
    Intervals,
    time_bucket,
    utc_day,
    utc_hour,
)
from tallymill.operators.market import bars
from tallymill.operators.market.cleaning import (
    deduplicate_trades,
    deduplicate_trades_by_id_range,
    filter_to_buckets,
)
from tallymill.scratch import materialize, temporary_folder
from tallymill.sources.tables import StoredTable

_BAR_KEY = ["symbol", "open_time"]


class BarTable:
    """A table of bars at ``path``, aggregated from trades by ``build_bars`` in buckets of ``width_ms`` milliseconds.

    The table is partitioned by date, and also by hour for sub-minute bars because of their row count. In addition to
    ``schema``, it has a ``touched`` flag that marks the bars built by ``refresh``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        width_ms: int,
        build_bars: Callable[[DataFrame], DataFrame],
    ):
        self._width, self._build = width_ms, build_bars
        partition_cols = (
            ("trade_date", "hour") if width_ms < MINUTE_MS else ("trade_date",)
        )
        stored_schema = f"{schema}, touched boolean, trade_date date, hour int"
        self._table = StoredTable(
            spark, path, stored_schema, partition_cols, tuple(_BAR_KEY)
        )

    def exists(self) -> bool:
        return self._table.exists()

    def read(self) -> DataFrame:
        return self._table.read().drop("trade_date", "hour")

    def fill(self, trades: DataFrame, touched: bool = False) -> None:
        """Build bars from all ``trades``, which must be deduplicated, and overwrite the corresponding partitions."""
        self._table.journal().recover()
        bars_df = self._bars(trades, touched).hint(
            "rebalance", *self._table.partition_by
        )
        self._table.replace(bars_df, distributed=True)

    def refresh(self, changes: DataFrame, trades: DataFrame) -> None:
        """Rebuild the bars covering each ``symbol`` and ``timestamp`` in ``changes``, deleting any with no trades left.

        ``trades`` must include all current trades for those bars and may contain duplicates. If the table does not
        exist yet, it is built from all of ``trades``.
        """
        self._table.journal().recover()
        if not self.exists():
            self.fill(deduplicate_trades(trades), touched=True)
            return
        open_time = time_bucket("timestamp", self._width)
        with temporary_folder(self._table.spark, "bars") as temp_dir:
            buckets = _add_partition_columns(
                materialize(
                    changes.select("symbol", open_time.alias("open_time")).distinct(),
                    temp_dir,
                )
            )
            candidate_trades = filter_to_buckets(
                trades, buckets.select("open_time"), self._width
            ).withColumn("open_time", open_time)
            rebuilt_bars = self._bars(
                deduplicate_trades_by_id_range(
                    candidate_trades.join(buckets, _BAR_KEY, "left_semi")
                ),
                touched=True,
            )
            unchanged_bars = self._table.read_partitions(buckets).join(
                buckets, _BAR_KEY, "left_anti"
            )
            self._table.rewrite(
                unchanged_bars.unionByName(rebuilt_bars), may_empty=buckets
            )

    def _bars(self, trades: DataFrame, touched: bool) -> DataFrame:
        return _add_partition_columns(self._build(trades)).withColumn(
            "touched", F.lit(touched)
        )


def _add_partition_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"trade_date": utc_day("open_time"), "hour": utc_hour("open_time")}
    )


def candle_table(spark: SparkSession, path: str, interval: str = "1m") -> BarTable:
    """Return the table of candles at ``path`` for one ``interval``."""
    width_ms = Intervals(interval).common_width
    return BarTable(
        spark,
        path,
        bars.CANDLE_SCHEMA,
        width_ms,
        lambda trades: bars.candles(trades, width_ms),
    )


def discrete_trade_table(spark: SparkSession, path: str, interval: str) -> BarTable:
    """Return the table of per-side volume-weighted bars at ``path`` for one ``interval``."""
    bar_intervals = Intervals(interval)

    def build_bars(trades: DataFrame) -> DataFrame:
        return bars.discrete_trades(trades, bar_intervals).drop("interval_ms")

    return BarTable(
        spark, path, bars.DISCRETE_SCHEMA, bar_intervals.common_width, build_bars
    )
