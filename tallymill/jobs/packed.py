"""Jobs that create, validate, export and sort packed integer files.

A ``source`` is a packed file of any size, a directory of packed files or a ``.parquet`` table of their chunks.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.packed.records import (
    find_corrupt_files,
    generate_random_chunks,
)
from tallymill.operators.packed.sorting import sorted_values
from tallymill.operators.packed.statistics import summarize
from tallymill.scratch import materialize
from tallymill.sources.packed import RECORD_BYTES, read_chunks, write_packed
from tallymill.sources.parquet import require_source_outside_output

logger = logging.getLogger(__name__)

GIB = 1 << 30
DEFAULT_SIZE_BYTES = 2 * GIB


def _log_bytes_written(index: DataFrame, output: str) -> int:
    size_bytes, num_rejected = index.selectExpr(
        "zeroifnull(sum(size_bytes))", "zeroifnull(sum(num_rejected))"
    ).first()
    logger.info("Wrote %d bytes (%.2f GiB) to %s", size_bytes, size_bytes / GIB, output)
    if num_rejected:
        logger.warning(
            "Rejected %d values that are null or do not fit 32 unsigned bits",
            num_rejected,
        )
    return size_bytes


def create_random_files(
    spark: SparkSession,
    output: str,
    size_bytes: int = DEFAULT_SIZE_BYTES,
    seed: int = 0,
) -> int:
    """Write as many uniform random records as fit in ``size_bytes`` to ``output``, and return the bytes written.

    Concatenated in name order, the ``*.bin`` files form one packed file, deterministic for a given seed and size.
    """
    if size_bytes < 0:
        raise ValueError("The size must not be negative")
    chunks = generate_random_chunks(spark, size_bytes // RECORD_BYTES, seed)
    return _log_bytes_written(write_packed(chunks, output, "payload"), output)


def compute_file_stats(
    spark: SparkSession, source: str, per_file: bool = True
) -> DataFrame:
    """Compute the size, count, exact sum, minimum and maximum per file or across all files.

    A file truncated mid-record gets the ``status`` ``damaged`` and no statistics other than its size.
    """
    keys = ["file_name"] if per_file else []
    return summarize(read_chunks(spark, source), keys).selectExpr(
        *keys,
        "IF(damaged, 'damaged', 'ok') AS status",
        "size_bytes",
        "num_values",
        "total",
        "min_value",
        "max_value"
    )


def filter_valid_chunks(chunks: DataFrame) -> DataFrame:
    """Drop all chunks of corrupt files, logging a warning for each such file."""
    corrupt_files = materialize(find_corrupt_files(chunks))
    for (file_name,) in corrupt_files.toLocalIterator():
        logger.warning("Leaving out %s: it is cut inside a record", file_name)
    return chunks.join(corrupt_files, "file_name", "left_anti")


def export_column(
    df: DataFrame, output: str, value_column: str, group_column: str | None = None
) -> DataFrame:
    """Export an integer column as packed files, split by ``group_column``; log the outcome and return the index."""
    if group_column is not None:
        # Range partitioning keeps a small group in one file and spreads a large one over many tasks.
        df = df.select(group_column, value_column).repartitionByRange(
            group_column, value_column
        )
    index = write_packed(df, output, value_column, group_column)
    _log_bytes_written(index, output)
    return index


def sort_files(spark: SparkSession, source: str, output: str) -> int:
    """Write the values of all valid files to ``output``, sorted ascending across its files in name order."""
    require_source_outside_output(spark, source, output)
    return _log_bytes_written(
        write_packed(
            sorted_values(filter_valid_chunks(read_chunks(spark, source))), output
        ),
        output,
    )
