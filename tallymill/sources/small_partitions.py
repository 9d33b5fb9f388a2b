"""Read and write tables with large numbers of small partitions."""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as arrow_fs
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.sources.files import resolve_arrow_path, atomic_output

_FOLDER_COLUMN = "_folder"

# Partition values that Spark uses in directory names without escaping.
_PATH_SAFE_VALUE_PATTERN = r"\A[A-Za-z0-9_.-]+\z"
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _split_by_folder(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str | None, pa.RecordBatch]]:
    for batch in batches:
        runs = pc.run_end_encode(batch[_FOLDER_COLUMN])
        rows = batch.drop_columns([_FOLDER_COLUMN])
        ends = runs.run_ends.to_pylist()
        for partition_dir, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
            yield partition_dir, rows[start:end]


def _is_path_missing(qualified_path: str) -> bool:
    filesystem, path = resolve_arrow_path(qualified_path)
    return filesystem.get_file_info(path).type == arrow_fs.FileType.NotFound


def write_new_partitions(
    df: DataFrame, root: str, partition_by: Sequence[str], sort_by: Sequence[str]
) -> DataFrame:
    """Lazily write each new partition as a single file under ``root`` and return the rows still to be written.

    All rows of a partition must be in the same task. Each file is written atomically, bypassing Spark's sequential
    per-directory commit. Rows are passed through if their partition already exists (including from a previous task
    attempt) or its directory name needs escaping.
    """
    file_name = f"part-{uuid.uuid4()}.snappy.parquet"
    data_cols = [name for name in df.columns if name not in partition_by]

    def write_partitions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition_dir, runs in groupby(_split_by_folder(batches), itemgetter(0)):
            partition_batches = map(itemgetter(1), runs)
            if partition_dir and _is_path_missing(f"{root}/{partition_dir}"):
                table = pa.Table.from_batches(list(partition_batches)).select(data_cols)
                with atomic_output(f"{root}/{partition_dir}/{file_name}") as file:
                    pq.write_table(
                        table, file, compression="snappy", store_schema=False
                    )
            else:
                yield from partition_batches

    segments = (
        F.when(
            F.col(name).rlike(_PATH_SAFE_VALUE_PATTERN),
            F.concat(F.lit(f"/{name}="), name),
        )
        for name in partition_by
    )
    sorted_df = df.sortWithinPartitions(*partition_by, *sort_by)
    with_path_df = sorted_df.withColumn(
        _FOLDER_COLUMN, F.substr(F.concat(*segments), F.lit(2))
    )
    return with_path_df.mapInArrow(write_partitions, df.schema.toNullable())


def _unescape_partition_value(value: Column) -> Column:
    return F.url_decode(F.replace(value, F.lit("+"), F.lit("%2B")))


def with_partition_columns(
    df: DataFrame,
    partition_dtypes: Sequence[tuple[str, str]],
    path_col: str | None = None,
) -> DataFrame:
    """Add partition columns, given as (name, type) pairs, to a file scan that skipped partition discovery.

    Values are parsed from the file path alone, so filters on them still prune files. Instead of a scan, ``df`` may be
    a file listing with plain (not URI-encoded) paths in ``path_col``.
    """
    path = F.col(path_col or "_metadata.file_path")
    partition_exprs = {}
    for depth, (name, dtype) in enumerate(reversed(partition_dtypes), 2):
        dir_name = F.substring_index(F.substring_index(path, "/", -depth), "/", 1)
        # Values are escaped once in the directory name and again in the file URI.
        raw_value = F.substring_index(dir_name, "=", -1)
        unescaped = _unescape_partition_value(
            raw_value if path_col else _unescape_partition_value(raw_value)
        )
        value = F.when(raw_value.contains("%"), unescaped).when(
            raw_value != _NULL_PARTITION_VALUE, raw_value
        )
        df, partition_exprs[name] = df.filter(
            dir_name.startswith(f"{name}=")
        ), value.try_cast(dtype)
    return df.withColumns(partition_exprs)
