"""Distributed listing and reading of large numbers of small Parquet files.

Spark's reader keeps the full file index on the driver, assigns only a few files to each task, and spends more time
on per-file setup than on reading a small file.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
import pyarrow.fs as arrow_fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from tallymill.sources.files import resolve_arrow_path

SMALL_FILE_BYTES = 128 << 10
FILES_PER_TASK = 2_000
BATCH_BYTES = 2 << 20

_FILE_ARROW_SCHEMA = pa.schema({"_file": pa.string(), "_size": pa.int64()})


def list_files(
    spark: SparkSession, root: str, partition_by: Sequence[str]
) -> DataFrame:
    """Lazily list a table's Parquet files as ``_file`` (the path relative to ``root``) and ``_size``."""

    def list_top_level_dirs(_: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_arrow_path(root)
        entries = filesystem.get_file_info(arrow_fs.FileSelector(base_path))
        dir_names = (
            entry.base_name
            for entry in entries
            if entry.type == arrow_fs.FileType.Directory
        )
        partition_dirs = [
            name for name in dir_names if name.startswith(f"{partition_by[0]}=")
        ]
        yield pa.record_batch({"folder": pa.array(partition_dirs, pa.string())})

    def list_partition_files(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_arrow_path(root)
        for name in (name for batch in batches for name in batch["folder"].to_pylist()):
            partition_dir = f"{base_path}/{name}"
            entries = filesystem.get_file_info(
                arrow_fs.FileSelector(partition_dir, recursive=True)
            )
            sizes = {
                name + entry.path.removeprefix(partition_dir): entry.size
                for entry in entries
                if entry.is_file
            }
            yield pa.record_batch(
                [list(sizes), list(sizes.values())], schema=_FILE_ARROW_SCHEMA
            )

    dirs_df = spark.range(1, numPartitions=1).mapInArrow(
        list_top_level_dirs, "folder string"
    )
    repartitioned_df = dirs_df.repartition(spark.sparkContext.defaultParallelism)
    data_file_regex = (
        r"\A"
        + "".join(f"{name}=[^/]*/" for name in partition_by)
        + r"[^_./][^/]*\.parquet\z"
    )
    return repartitioned_df.mapInArrow(
        list_partition_files, "_file string, _size bigint"
    ).where(F.col("_file").rlike(data_file_regex))


def _tables_to_list_array(tables: list[pa.Table], schema: pa.Schema) -> pa.ListArray:
    """Convert each table to one list of row structs, filling missing columns with nulls."""
    combined = pa.concat_tables(
        [schema.empty_table(), *tables], promote_options="permissive"
    ).cast(schema)
    rows = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in combined.columns], fields=list(schema)
    )
    return pa.ListArray.from_arrays(
        pa.array(accumulate(map(len, tables), initial=0), pa.int32()), rows
    )


def with_file_rows(
    files_df: DataFrame, num_files: int, root: str, schema: StructType
) -> DataFrame:
    """Explode ``num_files`` small files from ``list_files`` into one row per record, adding the ``schema`` columns.

    A downstream filter on the columns of ``files_df`` prunes files without opening them.
    """
    arrow_schema = to_arrow_schema(schema)

    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filesystem, base_path = resolve_arrow_path(root)
        for batch in batches:
            tables, buffered_bytes = [], 0
            for name in batch.to_pylist():
                with filesystem.open_input_file(f"{base_path}/{name}") as file:
                    parquet_file = pq.ParquetFile(pa.BufferReader(file.read_buffer()))
                tables.append(parquet_file.read(arrow_schema.names, use_threads=False))
                buffered_bytes += tables[-1].get_total_buffer_size()
                if buffered_bytes >= BATCH_BYTES:
                    yield _tables_to_list_array(tables, arrow_schema)
                    tables, buffered_bytes = [], 0
            if tables:
                yield _tables_to_list_array(tables, arrow_schema)

    num_tasks = max(
        math.ceil(num_files / FILES_PER_TASK),
        files_df.sparkSession.sparkContext.defaultParallelism,
    )
    return files_df.repartition(num_tasks, "_file").select(
        "*", F.inline(F.arrow_udf(read_files, ArrayType(schema))("_file"))
    )
