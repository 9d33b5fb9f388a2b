"""Jobs for plain daily CSV files named ``{symbol}-trades-{date}.csv``. A malformed line does not affect other lines."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.times import Intervals, normalize_epoch_millis
from tallymill.functions.trades import TRADE_FIELDS, extract_symbol_from_file_name
from tallymill.jobs.bars import DISCRETE_INTERVALS
from tallymill.operators.market.bars import discrete_trades
from tallymill.operators.market.csv_lines import parse_trade_lines
from tallymill.scratch import materialize, temporary_folder
from tallymill.sources.lines import read_lines, read_unnumbered_lines
from tallymill.sources.parquet import (
    require_source_outside_output,
    repartition_small_scan,
    write_table,
)

logger = logging.getLogger(__name__)


class CsvLoadResult(NamedTuple):
    """The trades and quarantined lines written by ``load_csv``."""

    trades: DataFrame
    quarantine: DataFrame


class CsvBarsResult(NamedTuple):
    """The bars written by ``csv_to_bars`` and the number of skipped input lines."""

    bars: DataFrame
    skipped_lines: int


def _parse_lines(lines: DataFrame) -> DataFrame:
    return parse_trade_lines(repartition_small_scan(lines)).withColumn(
        "symbol", extract_symbol_from_file_name("file_name")
    )


def load_csv(spark: SparkSession, source: str, output: str) -> CsvLoadResult:
    """Load valid lines from ``source`` as typed trades; quarantine other non-blank lines with their text and reason.

    A single write overwrites both ``{output}/kind=trades`` and ``{output}/kind=quarantine``, so the two partitions
    stay consistent and reruns are idempotent.
    """
    require_source_outside_output(spark, source, output)
    lines = _parse_lines(read_lines(spark, source)).filter("status != 'blank'")
    is_invalid = F.col("status") != "ok"
    routing_cols = {
        "kind": F.when(is_invalid, "quarantine").otherwise("trades"),
        "line": F.when(is_invalid, F.col("line")),
    }
    output_df = write_table(
        lines.withColumns(routing_cols), output, folder_per=["kind"]
    )
    metadata_cols = ("file_name", "line_no", "symbol", "status")
    return CsvLoadResult(
        trades=output_df.filter("kind = 'trades'").select(
            *metadata_cols, *TRADE_FIELDS
        ),
        quarantine=output_df.filter("kind = 'quarantine'").select(
            *metadata_cols, "line"
        ),
    )


def csv_to_bars(
    spark: SparkSession, source: str, output: str, interval: str = "1h"
) -> CsvBarsResult:
    """Write per-side volume-weighted bars directly from CSV files with millisecond or microsecond timestamps.

    Lines that are malformed or missing a price, quantity or timestamp are skipped and counted. ``open_time`` is in
    milliseconds.
    """
    require_source_outside_output(spark, source, output)
    bar_intervals = Intervals(interval, DISCRETE_INTERVALS)
    trades = _parse_lines(read_unnumbered_lines(spark, source)).withColumns(
        {
            "timestamp": normalize_epoch_millis("timestamp"),
            "skipped": F.expr("price IS NULL OR quantity IS NULL OR timestamp IS NULL"),
        }
    )
    with temporary_folder(spark, "csv-bars") as temp_dir:
        # Include the skipped flag in the grouping key to count skipped lines in the same pass.
        aggregated = materialize(
            discrete_trades(trades, bar_intervals, ["skipped", "symbol"]).drop(
                "interval_ms"
            ),
            temp_dir,
        )
        skipped_lines = (
            aggregated.filter("skipped").agg(F.sum("num_trades")).first()[0] or 0
        )
        bars = write_table(
            aggregated.filter("NOT skipped").drop("skipped"),
            output,
            ["symbol", "open_time", "side"],
        )
    logger.info("Skipped %d lines of %s", skipped_lines, source)
    return CsvBarsResult(bars, skipped_lines)
