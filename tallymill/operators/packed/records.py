"""Generate chunks, detect corrupt files, and unpack chunks into one row per value."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.ordering import running_sums, with_blocks
from tallymill.sources.packed import (
    RECORD_BYTES,
    DecodedChunks,
    map_decoded_chunks,
    estimate_num_tasks,
    with_chunk_sizes,
)

FILE_ORDER = ("file_name", "chunk_no")

# A chunk costs as much to process as a few hundred typical rows.
_CHUNK_WEIGHT = 256
# Changing this size changes the values generated for a given seed.
_RANDOM_CHUNK_BYTES = 1 << 20


def is_cut() -> Column:
    """Return whether a chunk ends with a truncated record, which marks its whole file as corrupt."""
    return F.col("size_bytes") % RECORD_BYTES != 0


def assign_chunk_blocks(chunks: DataFrame) -> DataFrame:
    """Assign block numbers to chunks, ordered by file name and chunk number."""
    return with_blocks(chunks, FILE_ORDER, _CHUNK_WEIGHT)


def generate_random_chunks(
    spark: SparkSession, count: int, seed: int = 0, num_tasks: int | None = None
) -> DataFrame:
    """Generate the ordered chunks of a single file of ``count`` uniform random values.

    Each chunk has its own generator, seeded by ``seed`` and its number, so the output is independent of partitioning.
    """
    size_bytes = count * RECORD_BYTES

    def generate_payloads(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk_no in (
            chunk_id for batch in batches for chunk_id in batch["id"].to_pylist()
        ):
            bits = np.random.PCG64([chunk_no, seed % 2**64]).random_raw(
                _RANDOM_CHUNK_BYTES // 8
            )
            payload = bits.astype("<u8", copy=False).tobytes()[
                : size_bytes - chunk_no * _RANDOM_CHUNK_BYTES
            ]
            yield pa.record_batch({"chunk_no": [chunk_no], "payload": [payload]})

    chunk_ids = spark.range(
        0,
        -(-size_bytes // _RANDOM_CHUNK_BYTES),
        1,
        num_tasks or estimate_num_tasks(spark, size_bytes),
    )
    chunks = with_chunk_sizes(
        chunk_ids.mapInArrow(generate_payloads, "chunk_no bigint, payload binary")
    )
    return chunks.selectExpr(
        "*", "'random' AS file_name", f"chunk_no * {_RANDOM_CHUNK_BYTES} AS offset"
    )


def total_bytes(chunks: DataFrame) -> int:
    """Return the total size of all chunks in bytes."""
    return chunks.agg(F.zeroifnull(F.sum("size_bytes"))).first()[0]


def find_corrupt_files(chunks: DataFrame) -> DataFrame:
    """Return the ``file_name`` of every corrupt file."""
    return chunks.filter(is_cut()).select("file_name").distinct()


def values(chunks: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpack chunks into one row per record, with the chunk's ``passthrough_cols`` and ``value``."""

    def unpack(task: Iterator[DecodedChunks]) -> Iterator[pa.RecordBatch]:
        for decoded in task:
            chunk_indices = (
                np.repeat(np.arange(len(decoded.starts)), decoded.counts)
                if passthrough_cols
                else None
            )
            yield decoded.result(chunk_indices, value=decoded.values)

    return map_decoded_chunks(chunks, passthrough_cols, unpack, "value bigint")


def _unpack_with_positions(task: Iterator[DecodedChunks]) -> Iterator[pa.RecordBatch]:
    for decoded in task:
        chunk_indices = np.repeat(np.arange(len(decoded.starts)), decoded.counts)
        offsets = (
            decoded.rows["bytes_before"].to_numpy() // RECORD_BYTES - decoded.starts
        )
        yield decoded.result(
            chunk_indices,
            position=np.arange(len(chunk_indices)) + offsets[chunk_indices],
            value=decoded.values,
        )


def _unpack_at_offsets(
    chunks: DataFrame, byte_offset_expr: str, *passthrough_cols: str
) -> DataFrame:
    with_offsets = chunks.withColumn("bytes_before", F.expr(byte_offset_expr))
    unpacked = map_decoded_chunks(
        with_offsets,
        [*passthrough_cols, "bytes_before"],
        _unpack_with_positions,
        "position bigint, value bigint",
    )
    return unpacked.drop("bytes_before")


def unpack_with_file_positions(chunks: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpack each ``value`` with its ``file_name``, 0-based ``position`` in that file, and ``passthrough_cols``.

    Join file metadata to the chunks first and pass it through. For files on disk, Spark estimates the size of the
    values from the file listing, so a join after unpacking may broadcast all of them.
    """
    if "offset" in chunks.columns:
        return _unpack_at_offsets(chunks, "offset", "file_name", *passthrough_cols)
    with_running_bytes = running_sums(
        assign_chunk_blocks(chunks),
        ["file_name"],
        ["chunk_no"],
        bytes_so_far=F.col("size_bytes"),
    )
    return _unpack_at_offsets(
        with_running_bytes, "bytes_so_far - size_bytes", "file_name", *passthrough_cols
    )


def unpack_with_global_positions(file_chunks: DataFrame) -> DataFrame:
    """Unpack each ``value`` with its ``position`` across a directory's files in name order. No file may be corrupt."""
    return _unpack_at_offsets(file_chunks, "file_start + offset")


def unpack_with_hashed_positions(chunks: DataFrame) -> DataFrame:
    """Unpack each ``value`` with a deterministic ``position`` offset by a hash of its chunk. Collisions are rare."""
    return _unpack_at_offsets(chunks, f"xxhash64({', '.join(FILE_ORDER)})")
