"""Manifests, validation and trade extraction for daily trade archives."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.trades import SYMBOL_DATE_KEY, TRADE_FIELDS
from tallymill.operators.market.csv_lines import line_status, with_trade_fields
from tallymill.sources.tables import (
    MIN_FILE_ROWS,
    SMALL_FLAG_COLUMN,
    estimate_write_tasks,
)
from tallymill.sources.zips import (
    CorruptArchivePolicy,
    explode_block_lines,
    read_member_blocks,
)

ARCHIVE_VERSION_KEY = (*SYMBOL_DATE_KEY, "archive_id")

# Start date for backfill requests that do not specify one.
DEFAULT_START_DATE = date(2025, 1, 1)


def explode_requested_days(requests: DataFrame) -> DataFrame:
    """Return ``request_id``, upper-cased ``symbol`` and ``trade_date`` for each day from start to run date, inclusive."""
    start = F.coalesce("start_date", F.lit(DEFAULT_START_DATE))
    return requests.filter(start <= F.col("run_date")).select(
        "request_id",
        F.upper("symbol").alias("symbol"),
        F.explode(F.sequence(start, "run_date")).alias("trade_date"),
    )


def build_manifest(requests: DataFrame, base_url: str) -> DataFrame:
    """Return one row per requested symbol and day, with its ``file_name``, ``url`` and ``num_requests``."""
    file_name = F.format_string(
        "%s-trades-%s.zip", "symbol", F.col("trade_date").cast("string")
    )
    url = F.concat_ws("/", F.lit(base_url.rstrip("/")), "symbol", file_name)
    return (
        explode_requested_days(requests)
        .groupBy(*SYMBOL_DATE_KEY)
        .agg(
            file_name.alias("file_name"),
            url.alias("url"),
            F.count("*").alias("num_requests"),
        )
    )


def decompress_archives(
    archives: DataFrame, keys: Sequence[str] = ARCHIVE_VERSION_KEY
) -> DataFrame:
    """Decompress ``archives`` into text blocks.

    Materialize the result to use it in both ``validate_archives`` and ``extract_valid_trades``.
    """
    return read_member_blocks(archives, keys, CorruptArchivePolicy.APPEND)


def validate_archives(
    blocks: DataFrame, keys: Sequence[str] = ARCHIVE_VERSION_KEY
) -> DataFrame:
    """Return one row per archive with its ``keys``, first ``error`` (null if valid) and ``num_trades`` (0 if invalid).

    An archive is valid if its first member is read without errors and every non-empty line parses as a trade.
    """
    # Grouping by error allows a hash aggregate over the lines; max(error) would force a sort aggregate.
    line_stats = (
        explode_block_lines(blocks, keys)
        .withColumn("status", line_status())
        .groupBy(*keys, "error")
        .agg(
            F.expr("count_if(status = 'ok')").alias("num_lines"),
            F.expr("min(IF(status IN ('ok', 'blank'), NULL, line_no))").alias(
                "bad_line_no"
            ),
        )
    )
    parse_error = F.concat(
        F.lit("line "),
        F.min("bad_line_no"),
        F.lit(" is not seven fields of the expected types"),
    )
    error = F.coalesce(F.max("error"), parse_error)
    return line_stats.groupBy(*keys).agg(
        error.alias("error"),
        F.when(error.isNull(), F.sum("num_lines")).otherwise(0).alias("num_trades"),
    )


def extract_valid_trades(
    blocks: DataFrame, valid_archives: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Parse typed trades from the ``blocks`` that match ``valid_archives`` on ``join_keys``.

    ``valid_archives`` holds the materialized, error-free rows of ``validate_archives``. Its trade counts are used to
    partition the result evenly for writing: a small archive goes to one task and is flagged in ``SMALL_FLAG_COLUMN``,
    while a large one is split into long contiguous chunks.
    """
    num_trades, num_archives = valid_archives.selectExpr(
        "zeroifnull(sum(num_trades))", "count(*)"
    ).first()
    num_tasks = estimate_write_tasks(blocks.sparkSession, num_trades, num_archives)
    size_flags = valid_archives.groupBy(*join_keys).agg(
        (F.sum("num_trades") < MIN_FILE_ROWS).alias(SMALL_FLAG_COLUMN)
    )
    chunk_id = F.expr(
        f"IF({SMALL_FLAG_COLUMN}, 0, first_line_no DIV {max(num_trades // (2 * num_tasks), MIN_FILE_ROWS)})"
    )
    lines = explode_block_lines(
        blocks.join(size_flags, list(join_keys)).repartition(
            num_tasks, *SYMBOL_DATE_KEY, chunk_id
        ),
        (*ARCHIVE_VERSION_KEY, SMALL_FLAG_COLUMN),
    )
    return with_trade_fields(lines.filter("line != ''")).select(
        *ARCHIVE_VERSION_KEY, *TRADE_FIELDS, SMALL_FLAG_COLUMN
    )


def _status_aggregates() -> list[Column]:
    status = F.col("status")
    return [
        F.count("*").alias("attempted"),
        F.count_if(status.isin("loaded", "kept")).alias("succeeded"),
        F.count_if(status == "missing").alias("missing"),
        F.count_if(status == "failed").alias("broken"),
        F.sum("num_trades").alias("num_trades"),
    ]


def build_request_report(requests: DataFrame, load_results: DataFrame) -> DataFrame:
    """Count statuses and trades per request; ``load_results`` has ``status`` and ``num_trades`` for every requested day."""
    status_counts = (
        explode_requested_days(requests)
        .join(load_results, list(SYMBOL_DATE_KEY))
        .groupBy("request_id")
        .agg(*_status_aggregates())
    )
    return (
        requests.selectExpr("request_id", "upper(symbol) AS symbol")
        .join(status_counts, "request_id", "left")
        .fillna(0)
    )


def build_symbol_report(load_results: DataFrame) -> DataFrame:
    """Count statuses and trades per symbol, counting each day once."""
    return load_results.groupBy("symbol").agg(*_status_aggregates())
