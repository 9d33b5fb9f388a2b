"""Exact and approximate statistics for packed integers.

Where possible, each task pre-aggregates its chunks with NumPy and Spark merges the partial results, which avoids
creating one row per value.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.operators.packed.records import is_cut, values
from tallymill.sources.packed import RECORD_BYTES, DecodedChunks, map_decoded_chunks

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# 2 ** 14 HyperLogLog registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14
_HALF_BITS = 16


def _compute_chunk_stats(task: Iterator[DecodedChunks]) -> Iterator[pa.RecordBatch]:
    # A chunk is smaller than 8 GiB, so its sum fits in 63 bits.
    for decoded in task:
        yield decoded.result(
            total=np.add.reduceat(decoded.values, decoded.starts, dtype=np.uint64),
            min_value=np.minimum.reduceat(decoded.values, decoded.starts),
            max_value=np.maximum.reduceat(decoded.values, decoded.starts),
        )


def summarize(chunks: DataFrame, keys: Sequence[str] = ("file_name",)) -> DataFrame:
    """Compute ``num_chunks``, ``size_bytes``, ``damaged``, and the value count, exact sum, min and max per ``keys``.

    The last four are null if the group has a corrupt chunk. This is a single aggregation, so it supports streaming.
    """
    stats_schema = "total bigint, min_value bigint, max_value bigint"
    per_chunk = map_decoded_chunks(
        chunks, [*keys, "size_bytes"], _compute_chunk_stats, stats_schema, outer=True
    )
    size_bytes = F.zeroifnull(F.sum("size_bytes"))
    is_valid = F.count_if(is_cut()) == 0
    metrics = {
        "num_values": F.call_function("div", size_bytes, F.lit(RECORD_BYTES)),
        "total": F.zeroifnull(F.sum(F.col("total").cast("decimal(38,0)"))),
        "min_value": F.min("min_value"),
        "max_value": F.max("max_value"),
    }
    return per_chunk.groupBy(*keys).agg(
        F.count("*").alias("num_chunks"),
        size_bytes.alias("size_bytes"),
        (~is_valid).alias("damaged"),
        *(F.when(is_valid, metric).alias(name) for name, metric in metrics.items()),
    )


def compute_histogram(chunks: DataFrame, bits: int) -> DataFrame:
    """Return ``num_values`` per ``bucket``, defined by a value's top ``bits`` bits. Empty buckets are omitted."""

    def count_buckets(task: Iterator[DecodedChunks]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.int64)
        for decoded in task:
            counts += np.bincount(
                decoded.values >> (8 * RECORD_BYTES - bits), minlength=len(counts)
            )
        buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": buckets, "num_values": counts[buckets]})

    per_task = map_decoded_chunks(
        chunks, [], count_buckets, "bucket bigint, num_values bigint"
    )
    return per_task.groupBy("bucket").agg(F.sum("num_values").alias("num_values"))


def compute_exact_percentiles(chunks: DataFrame) -> DataFrame:
    """Return the exact percentile ``value`` and its ``num_at_or_below`` for each integer ``percent`` from 0 to 100.

    Uses two counting passes instead of a sort. The first builds a histogram of the upper 16 bits (at most 65,536
    buckets) to locate the 101 target ranks. The second counts each distinct value in the target buckets only.
    """
    spark = chunks.sparkSession
    histogram = compute_histogram(chunks, _HALF_BITS).toArrow().sort_by("bucket")
    buckets = histogram["bucket"].to_numpy()
    sizes = histogram["num_values"].to_numpy()
    cumulative = np.cumsum(sizes)
    percents = np.arange(101 if len(buckets) else 0, dtype=np.int32)
    ranks = np.maximum(-(-percents.astype(np.int64) * sizes.sum() // 100), 1)
    indices = np.searchsorted(cumulative, ranks)
    targets = spark.createDataFrame(
        pa.table(
            {
                "percent": percents,
                "rank": ranks,
                "bucket": buckets[indices],
                "before": (cumulative - sizes)[indices],
            }
        )
    )
    is_target = np.zeros(1 << _HALF_BITS, bool)
    is_target[buckets[indices]] = True

    def count_target_values(task: Iterator[DecodedChunks]) -> Iterator[pa.RecordBatch]:
        for decoded in task:
            distinct, counts = np.unique(
                decoded.values[is_target[decoded.values >> _HALF_BITS]],
                return_counts=True,
            )
            yield decoded.result(value=distinct, count=counts)

    running_window = Window.partitionBy("bucket").orderBy("value")
    return (
        map_decoded_chunks(
            chunks, [], count_target_values, "value bigint, count bigint"
        )
        .groupBy(F.shiftright("value", _HALF_BITS).alias("bucket"), "value")
        .agg(F.sum("count").alias("count"))
        .withColumn("so_far", F.sum("count").over(running_window))
        .join(targets, "bucket")
        .filter("before + so_far - count < rank AND rank <= before + so_far")
        .selectExpr("percent", "value", "before + so_far AS num_at_or_below")
    )


def estimate_file_profiles(chunks: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Return the exact count, approximate distinct count and approximate quartiles of each file that has values."""
    quartiles = F.percentile_approx(
        "value", list(QUARTILES.values()), int(1 / rank_error)
    )
    return (
        values(chunks, "file_name")
        .groupBy("file_name")
        .agg(
            F.count("*").alias("num_values"),
            F.hll_sketch_estimate(F.hll_sketch_agg("value", _SKETCH_BITS)).alias(
                "distinct_estimate"
            ),
            *(quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
        )
    )
