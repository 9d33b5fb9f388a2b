"""Running totals per symbol, word or file.

State is one small row per key and does not grow with the event count, so these are plain streaming aggregations.
Each batch emits the new totals for the keys it changed, and upserting them is idempotent.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions import text
from tallymill.functions.trades import TRADE_ORDER, is_finite
from tallymill.operators.packed.statistics import summarize
from tallymill.operators.text.words import compute_word_usage
from tallymill.sources.layers import LayeredTable
from tallymill.sources.packed import with_chunk_sizes
from tallymill.streaming.bars import LATENESS_THRESHOLD_MS
from tallymill.streaming.runner import start


@dataclass(frozen=True)
class TotalsSpec:
    """Definition of a running totals table with one row per ``key``."""

    key: str
    schema: str

    def read(self, spark: SparkSession, output: str) -> DataFrame:
        """Read the totals stored under ``output``."""
        return self._table(spark, output).read()

    def maintain(
        self, totals: DataFrame, output: str, every: str | None
    ) -> StreamingQuery:
        def process_batch(updates: DataFrame, _: int) -> None:
            self._table(updates.sparkSession, output).upsert(updates)

        return start(totals, output, process_batch, every, output_mode="update")

    def _table(self, spark: SparkSession, output: str) -> LayeredTable:
        return LayeredTable(spark, f"{output}/totals", self.schema, self.key)


FEED_BOARD = TotalsSpec(
    key="symbol",
    schema="symbol string, last_trade_id bigint, last_timestamp bigint, last_price double, "
    "num_deliveries bigint, num_late bigint, max_delay_ms bigint",
)
WORD_COUNTS = TotalsSpec(
    key="word",
    schema="word string, script string, total_count bigint, uppercase_count bigint, num_articles bigint",
)
PACKED_STATS = TotalsSpec(
    key="file_name",
    schema="file_name string, num_chunks bigint, damaged boolean, num_values bigint, "
    "total decimal(38,0), min_value bigint, max_value bigint",
)


def maintain_feed_board(
    feed: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``FEED_BOARD``: each symbol's latest price by trade time, delivery counts and maximum delay."""
    latest_trade = F.max(
        F.when(is_finite("price"), F.struct(*TRADE_ORDER, "delivery_id", "price"))
    )
    delay_ms = F.unix_millis("received_at") - F.col("timestamp")
    feed_stats = feed.groupBy("symbol").agg(
        *(
            latest_trade[name].alias(f"last_{name}")
            for name in ("trade_id", "timestamp", "price")
        ),
        F.count("*").alias("num_deliveries"),
        F.count_if(delay_ms > LATENESS_THRESHOLD_MS).alias("num_late"),
        F.max(delay_ms).alias("max_delay_ms"),
    )
    return FEED_BOARD.maintain(feed_stats, output, every)


def maintain_word_counts(
    articles: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``WORD_COUNTS``: total, capitalized and article counts for each lowercased word."""
    counts = compute_word_usage(articles, fold_case=True).withColumn(
        "script", text.script("word")
    )
    return WORD_COUNTS.maintain(counts, output, every)


def maintain_packed_stats(
    chunks: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``PACKED_STATS``: each file's exact count, sum, minimum and maximum.

    A single corrupt chunk permanently invalidates the statistics for its file.
    """
    return PACKED_STATS.maintain(
        summarize(with_chunk_sizes(chunks)).drop("size_bytes"), output, every
    )
