"""Statistical tests for uniform randomness in packed files."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.ordering import BLOCK
from tallymill.operators.packed.records import FILE_ORDER, assign_chunk_blocks, values
from tallymill.sources.packed import DecodedChunks, map_decoded_chunks

_TOP_BYTE_SHIFT = 24
_NUM_BYTE_VALUES = 256

# Per-segment state needed to merge runs that cross segment boundaries.
_RUN_SUMMARY_FIELDS = (
    "length",
    "first_value",
    "first_run",
    "last_value",
    "last_run",
    "longest_run",
)
_RUN_SUMMARY_SCHEMA = ", ".join(f"{name} bigint" for name in _RUN_SUMMARY_FIELDS)


def _summarize_chunk_runs(task: Iterator[DecodedChunks]) -> Iterator[pa.RecordBatch]:
    for decoded in task:
        is_run_start = np.r_[True, decoded.values[1:] != decoded.values[:-1]]
        is_run_start[decoded.starts] = True
        run_starts = np.flatnonzero(is_run_start)
        run_lengths = np.diff(run_starts, append=len(decoded.values))
        first_runs = np.searchsorted(run_starts, decoded.starts)
        last_runs = np.r_[first_runs[1:], len(run_starts)] - 1
        yield decoded.result(
            length=decoded.counts,
            first_value=decoded.values[decoded.starts],
            first_run=run_lengths[first_runs],
            last_value=decoded.values[run_starts[last_runs]],
            last_run=run_lengths[last_runs],
            longest_run=np.maximum.reduceat(run_lengths, first_runs),
        )


def _merge_run_summaries(left: Column, right: Column) -> Column:
    run_continues = left["last_value"] == right["first_value"]
    merged_run = left["last_run"] + right["first_run"]
    fields = (
        left["length"] + right["length"],
        left["first_value"],
        F.when(
            run_continues & (left["first_run"] == left["length"]), merged_run
        ).otherwise(left["first_run"]),
        right["last_value"],
        F.when(
            run_continues & (right["last_run"] == right["length"]), merged_run
        ).otherwise(right["last_run"]),
        F.greatest(
            left["longest_run"], right["longest_run"], F.when(run_continues, merged_run)
        ),
    )
    return F.struct(
        *(field.alias(name) for field, name in zip(fields, _RUN_SUMMARY_FIELDS))
    )


def _reduce_run_summaries(
    summaries: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    ordered = F.sort_array(F.collect_list(F.struct(order, "stretch")))["stretch"]
    merged = F.aggregate(
        F.slice(ordered, 2, F.size(ordered)), ordered[0], _merge_run_summaries
    )
    return summaries.groupBy(*keys).agg(merged.alias("stretch"))


def find_longest_runs(chunks: DataFrame) -> DataFrame:
    """Return each file's ``longest_run`` of equal consecutive values, merging chunk summaries by block, then file."""
    per_chunk = map_decoded_chunks(
        assign_chunk_blocks(chunks),
        [*FILE_ORDER, BLOCK],
        _summarize_chunk_runs,
        _RUN_SUMMARY_SCHEMA,
    )
    per_chunk = per_chunk.withColumn("stretch", F.struct(*_RUN_SUMMARY_FIELDS))
    per_block = _reduce_run_summaries(per_chunk, ["file_name", BLOCK], "chunk_no")
    return _reduce_run_summaries(per_block, ["file_name"], BLOCK).select(
        "file_name", "stretch.longest_run"
    )


def audit_randomness(chunks: DataFrame) -> DataFrame:
    """Return the value count, distinct count, top-byte chi-square and longest run of each file that has values."""
    top_byte = F.shiftright("value", _TOP_BYTE_SHIFT)
    expected = F.sum("count") / _NUM_BYTE_VALUES
    sum_of_squares = F.aggregate(
        F.collect_list("count"),
        F.lit(0.0),
        lambda acc, observed: acc + F.pow(observed - expected, 2),
    )
    distribution_stats = (
        values(chunks, "file_name")
        .groupBy("file_name", "value")
        .count()
        .groupBy("file_name", top_byte)
        .agg(F.sum("count").alias("count"), F.count("*").alias("num_distinct"))
        .groupBy("file_name")
        .agg(
            F.sum("count").alias("num_values"),
            F.sum("num_distinct").alias("num_distinct"),
            (
                sum_of_squares / expected + (_NUM_BYTE_VALUES - F.count("*")) * expected
            ).alias("chi_square"),
        )
    )
    return distribution_stats.join(find_longest_runs(chunks), "file_name")
