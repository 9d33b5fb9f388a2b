"""Sorting packed integers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.packed.records import unpack_with_hashed_positions, total_bytes
from tallymill.sources.packed import estimate_num_tasks

_TIEBREAKER_BITS = 31


def sorted_values(chunks: DataFrame) -> DataFrame:
    """Return every ``value`` in ascending order, both within and across partitions.

    The sort key is one long per record: the value in the high bits and a hash of its position in the low bits. The
    hash acts as a salt, spreading a heavily skewed value across tasks.
    """
    tiebreaker = F.pmod(F.xxhash64("position"), F.lit(1 << _TIEBREAKER_BITS))
    keys = unpack_with_hashed_positions(chunks).select(
        (F.shiftleft("value", _TIEBREAKER_BITS) + tiebreaker).alias("key")
    )
    partitioned = keys.repartitionByRange(
        estimate_num_tasks(chunks.sparkSession, total_bytes(chunks)), "key"
    )
    return partitioned.sortWithinPartitions("key").select(
        F.shiftright("key", _TIEBREAKER_BITS).alias("value")
    )
