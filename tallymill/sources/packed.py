"""Read and write packed files: headerless sequences of 4-byte big-endian unsigned integers.

Files are represented as a DataFrame of chunks with ``file_name``, ``chunk_no`` and ``size_bytes``. A chunk either
stores its bytes inline in ``payload`` or references a byte range with ``path`` and ``offset``, in which case the
decoding task reads only that range. This makes files splittable and allows them to exceed 2 GiB. Byte-range chunks
also have ``file_start``, the cumulative size of the preceding files in name order.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.sources.catalog import is_table_path, read_as
from tallymill.sources.files import (
    SharedPath,
    resolve_arrow_path,
    atomic_output,
    open_input,
)
from tallymill.sources.parquet import require_safe_overwrite

RECORD_DTYPE = np.dtype(">u4")
RECORD_BYTES = RECORD_DTYPE.itemsize
MAX_VALUE = 2**32 - 1

CHUNK_BYTES = 4 << 20
MIN_TASK_BYTES = 1 << 20
MAX_TASK_BYTES = 256 << 20

# Column metadata key for the task count, which is needed because byte-range rows do not reflect the data size.
_NUM_TASKS = "num_tasks"

_INDEX_SCHEMA = "group string, file_name string, num_values bigint, num_rejected bigint, size_bytes bigint"
_INDEX_ARROW_SCHEMA = pa.schema(
    {
        "group": pa.string(),
        "file_name": pa.string(),
        "num_values": pa.int64(),
        "num_rejected": pa.int64(),
        "size_bytes": pa.int64(),
    }
)


class DecodedChunks(NamedTuple):
    """A batch of non-empty chunks in a task: their ``rows``, concatenated ``values`` and offsets (``starts``)."""

    rows: pa.RecordBatch
    values: np.ndarray
    starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts, append=len(self.values))

    def result(
        self, chunk_indices: np.ndarray | None = None, **columns: np.ndarray
    ) -> pa.RecordBatch:
        """Return all rows, or those at ``chunk_indices``, with ``columns`` appended as 64-bit integers."""
        rows = self.rows if chunk_indices is None else self.rows.take(chunk_indices)
        added_arrays = [
            pa.array(column.astype(np.int64, copy=False)) for column in columns.values()
        ]
        return pa.record_batch(
            [*rows.columns, *added_arrays], [*rows.schema.names, *columns]
        )


def estimate_num_tasks(spark: SparkSession, size_bytes: int) -> int:
    """Estimate the number of tasks needed to process ``size_bytes`` of records."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(size_bytes / MIN_TASK_BYTES)
    )
    return max(math.ceil(size_bytes / MAX_TASK_BYTES), parallelism, 1)


def encode(values: np.ndarray) -> bytes:
    return values.astype(RECORD_DTYPE).tobytes()


def with_chunk_sizes(chunks_df: DataFrame) -> DataFrame:
    """Add ``size_bytes`` to a batch or streaming DataFrame of ``file_name``, ``chunk_no`` and ``payload``."""
    return chunks_df.withColumn("size_bytes", F.length("payload").cast("bigint"))


def _is_hidden(relative_path: str) -> bool:
    return any(part.startswith(("_", ".")) for part in relative_path.split("/"))


def _list_files(spark: SparkSession, path: str) -> pa.Table:
    """List the file at ``path`` or the files under it, excluding hidden files and the ``write_packed`` Parquet index."""
    location = SharedPath(spark, path).require()
    qualified_path = location.qualified()
    filesystem, root = resolve_arrow_path(qualified_path)
    if location.is_folder():
        entries = filesystem.get_file_info(arrow_fs.FileSelector(root, recursive=True))
        all_files = sorted(
            (entry.path[len(root) :].lstrip("/"), entry.size)
            for entry in entries
            if entry.is_file
        )
        sizes = {
            name: size
            for name, size in all_files
            if not _is_hidden(name) and not is_table_path(name)
        }
    else:
        qualified_path, _, name = qualified_path.rpartition("/")
        sizes = {name: filesystem.get_file_info(root).size}
    file_bytes = np.fromiter(sizes.values(), np.int64)
    return pa.table(
        {
            "file_name": pa.array(list(sizes), pa.string()),
            "path": pa.array(
                [f"{qualified_path}/{name}" for name in sizes], pa.string()
            ),
            "file_bytes": file_bytes,
            "file_start": np.cumsum(file_bytes) - file_bytes,
        }
    )


def read_chunks(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read chunks from a packed file, a directory of them or a ``.parquet`` table. An empty file yields one chunk."""
    if is_table_path(path):
        return with_chunk_sizes(read_as(spark, path, "packed_chunks"))
    if chunk_bytes <= 0 or chunk_bytes % RECORD_BYTES:
        raise ValueError(f"Chunks must hold whole records of {RECORD_BYTES} bytes")
    files = _list_files(spark, path)
    num_tasks = estimate_num_tasks(
        spark, pc.sum(files["file_bytes"], min_count=0).as_py()
    )
    return (
        spark.createDataFrame(files)
        .selectExpr(
            "*",
            f"explode(sequence(0, greatest(file_bytes - 1, 0) DIV {chunk_bytes})) AS chunk_no",
        )
        .selectExpr(
            "file_name",
            "chunk_no",
            f"least({chunk_bytes}, file_bytes - chunk_no * {chunk_bytes}) AS size_bytes",
            "path",
            f"chunk_no * {chunk_bytes} AS offset",
            "file_start",
        )
        .withMetadata("path", {_NUM_TASKS: num_tasks})
    )


def _decode_payloads(
    batch: pa.RecordBatch, carried: list[str]
) -> Iterator[DecodedChunks]:
    payloads = batch["payload"].cast(pa.large_binary())
    _, offset_buffer, data = payloads.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[payloads.offset :][
        : len(payloads) + 1
    ]
    values = np.frombuffer(data[offsets[0] : offsets[-1]], RECORD_DTYPE).astype(
        np.uint32
    )
    yield DecodedChunks(
        batch.select(carried), values, (offsets[:-1] - offsets[0]) // RECORD_BYTES
    )


def _decode_ranges(
    batch: pa.RecordBatch, carried: list[str]
) -> Iterator[DecodedChunks]:
    for row_index, chunk in enumerate(
        batch.select(["path", "offset", "size_bytes"]).to_pylist()
    ):
        with open_input(chunk["path"]) as file:
            file.seek(chunk["offset"])
            data = file.read_buffer(chunk["size_bytes"])
        if data.size != chunk["size_bytes"]:
            raise OSError(f"{chunk['path']} has shrunk since it was listed")
        values = np.frombuffer(data, RECORD_DTYPE).astype(np.uint32)
        yield DecodedChunks(
            batch.select(carried).slice(row_index, 1), values, np.zeros(1, np.int64)
        )


def map_decoded_chunks(
    chunks_df: DataFrame,
    carried: Sequence[str],
    func: Callable[[Iterator[DecodedChunks]], Iterable[pa.RecordBatch]],
    added_schema: str,
    *,
    outer: bool = False,
) -> DataFrame:
    """Apply ``func`` to each task's decoded chunks. It must yield the ``carried`` and ``added_schema`` columns.

    Chunks that are empty or contain a partial record are dropped. With ``outer``, each produces one row with nulls
    in the added columns instead, so those columns must be bigints.
    """
    carried = list(carried)
    if "payload" in chunks_df.columns:
        decode, source_cols = _decode_payloads, ["payload"]
    else:
        decode, source_cols = _decode_ranges, ["path", "offset"]
        chunks_df = chunks_df.repartition(chunks_df.schema["path"].metadata[_NUM_TASKS])
    schema = StructType(
        [
            *(chunks_df.schema[name] for name in carried),
            *StructType.fromDDL(added_schema),
        ]
    ).toNullable()
    output_cols = schema.names

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        skipped_batches = []

        def decode_valid_chunks() -> Iterator[DecodedChunks]:
            for batch in batches:
                sizes = batch["size_bytes"].to_numpy()
                is_valid = (sizes > 0) & (sizes % RECORD_BYTES == 0)
                if outer:
                    skipped_batches.append(batch.select(carried).filter(~is_valid))
                if is_valid.any():
                    yield from decode(
                        batch if is_valid.all() else batch.filter(is_valid), carried
                    )

        yield from func(decode_valid_chunks())
        for skipped in skipped_batches:
            nulls = [
                pa.nulls(skipped.num_rows, pa.int64())
                for _ in output_cols[len(carried) :]
            ]
            yield pa.record_batch([*skipped.columns, *nulls], output_cols)

    return chunks_df.select(
        *dict.fromkeys([*carried, *source_cols, "size_bytes"])
    ).mapInArrow(process_partition, schema)


def _split_by_group(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str | None, pa.Array]]:
    for batch in batches:
        if "group" not in batch.schema.names:
            yield None, batch["value"]
            continue
        runs = pc.run_end_encode(batch["group"])
        ends = runs.run_ends.to_pylist()
        for group, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
            yield group, batch["value"][start:end]


def _encode_records(array: pa.Array) -> Iterator[tuple[bytes | pa.Buffer, int]]:
    """Yield the encoded bytes and the number of rejected values for an array of integers or binary payloads."""
    if pa.types.is_integer(array.type):
        values = array.fill_null(-1).to_numpy()
        valid_values = values[(values >= 0) & (values <= MAX_VALUE)]
        yield encode(valid_values), len(values) - len(valid_values)
    else:
        yield from ((payload.as_buffer(), 0) for payload in array)


def _write_part_files(
    batches: Iterable[pa.RecordBatch], output_dir: str
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    index = []
    for group, runs in groupby(_split_by_group(batches), itemgetter(0)):
        group_prefix = "" if group is None else f"{quote(group, safe='')}-"
        entry = {
            "group": group,
            "file_name": f"values-{group_prefix}{partition_id:08d}.bin",
            "num_rejected": 0,
        }
        with atomic_output(f"{output_dir}/{entry['file_name']}") as file:
            for _, run in runs:
                for records, num_rejected in _encode_records(run):
                    file.write(records)
                    entry["num_rejected"] += num_rejected
            index.append(
                {
                    **entry,
                    "size_bytes": file.tell(),
                    "num_values": file.tell() // RECORD_BYTES,
                }
            )
    yield pa.RecordBatch.from_pylist(index, _INDEX_ARROW_SCHEMA)


def write_packed(
    df: DataFrame, path: str, value: str = "value", group: str | None = None
) -> DataFrame:
    """Write the ``value`` column as packed ``*.bin`` files under ``path``, overwriting previous output.

    The column must contain either integers or binary payloads of complete, already packed records.
    Each partition writes one file, or one per value of ``group``. Without groups, concatenating the files in name
    order preserves the row order. Values that are null or outside the uint32 range are counted and dropped.

    Also writes and returns a Parquet index with one row per file: ``group``, ``file_name``, ``num_values``,
    ``num_rejected`` and ``size_bytes``. It shares the directory, so its ``_SUCCESS`` marker covers the packed files.
    """
    dtype = dict(df.dtypes)[value]
    if dtype not in ("tinyint", "smallint", "int", "bigint", "binary"):
        raise TypeError(f"{value} is not an integer or binary column")
    spark = df.sparkSession
    require_safe_overwrite(spark, path, "values-*.bin", ".draft-*")
    output_dir = SharedPath(spark, path).qualified()
    value_expr = (
        F.col(value).cast("binary" if dtype == "binary" else "bigint").alias("value")
    )
    if group is None:
        df = df.select(value_expr)
    else:
        df = df.select(
            value_expr, F.col(group).cast("string").alias("group")
        ).sortWithinPartitions("group")
    df.mapInArrow(
        lambda batches: _write_part_files(batches, output_dir), _INDEX_SCHEMA
    ).write.mode("overwrite").parquet(path)
    return (
        spark.read.schema(_INDEX_SCHEMA)
        .option("pathGlobFilter", "*.parquet")
        .parquet(path)
    )
