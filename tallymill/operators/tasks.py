"""Repartitioning helpers that keep task size bounded as the input grows.

Spark sizes shuffle partitions by compressed bytes, up to a fixed partition count. Narrow rows expand to many times
that size when sorted or aggregated, so these helpers derive the partition count from the row count instead.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

TASK_ROWS = 400_000


def _choose_num_partitions(rows: DataFrame, num_rows: int) -> int:
    """Return a partition count for ``num_rows``, never below the session setting because the rows may be wide."""
    return max(
        math.ceil(num_rows / TASK_ROWS),
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_by_range(
    rows: DataFrame, order: Sequence[str], num_rows: int
) -> DataFrame:
    """Range-partition about ``num_rows`` rows by ``order``. Spark picks the partition count if they fit in one task."""
    if num_rows <= TASK_ROWS:
        return rows.repartitionByRange(*order)
    return rows.repartitionByRange(_choose_num_partitions(rows, num_rows), *order)


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], num_rows: int
) -> DataFrame:
    """Hash-partition by ``keys`` if ``num_rows`` exceeds one task, replacing the next window or group-by shuffle."""
    return (
        rows
        if num_rows <= TASK_ROWS
        else rows.repartition(_choose_num_partitions(rows, num_rows), *keys)
    )
