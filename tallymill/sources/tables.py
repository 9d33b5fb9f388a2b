"""Partitioned Parquet tables with partition-level updates.

Updates use Spark's dynamic partition overwrite. This module works around two of its limitations:
it cannot truncate a partition, and a job that crashes while swapping directories can lose the rows it was merging.
Concurrent writers to the same table are not supported.
"""

import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import takewhile
from operator import and_

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from tallymill.scratch import materialize, temporary_folder
from tallymill.sources.files import SharedPath
from tallymill.sources.parquet import empty_table, listing_in_few_tasks
from tallymill.sources.small_files import SMALL_FILE_BYTES, list_files, with_file_rows
from tallymill.sources.small_partitions import (
    write_new_partitions,
    with_partition_columns,
)

# A truncated partition contains a single placeholder row with this flag set and null data columns.
PLACEHOLDER_COLUMN = "_vacant"

# Flags the rows of a small partition that are colocated in one task. Not persisted.
SMALL_FLAG_COLUMN = "_small"

# Partition columns whose cardinality grows only with time.
_TIME_PARTITION_COLUMNS = ("trade_date", "last_date", "hour")

# Partition column for ``hash_bucket`` values, which have a fixed cardinality.
_BUCKET_COLUMN = "bucket"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

MIN_FILE_ROWS = 100_000
MAX_FILE_ROWS = 4_000_000

# Partition discovery is single-threaded, so above about this many partitions, tasks parse values from file paths.
MOST_DISCOVERED = 2_000

# Partition commits are also single-threaded. If a new table has more small partitions than this, tasks write them
# directly, unless that is slower: one commit costs about as much as transferring COMMIT_COST_ROWS rows to Arrow.
MAX_COMMIT_PARTITIONS = 200
COMMIT_COST_ROWS = 3_000


def estimate_write_tasks(
    spark: SparkSession, num_rows: int, num_partitions: int
) -> int:
    """Estimate the number of write tasks. Sizing by bytes alone, Spark would give one task hundreds of small files."""
    useful_tasks = max(num_partitions, num_rows // MIN_FILE_ROWS)
    return max(
        math.ceil(num_rows / MAX_FILE_ROWS),
        min(spark.sparkContext.defaultParallelism, useful_tasks),
        1,
    )


def hash_bucket(key: str, num_buckets: int) -> Column:
    """Return the bucket number of each row in a table that is hash-partitioned by ``key``."""
    return F.pmod(F.xxhash64(key), num_buckets).cast("int")


def _build_partition_path(partition_by: Sequence[str]) -> Column:
    return F.concat_ws(
        "/", *(F.concat(F.lit(f"{name}="), name) for name in partition_by)
    )


def _with_placeholder_rows(
    rows: DataFrame, partitions_df: DataFrame | None, partition_by: Sequence[str]
) -> DataFrame:
    if partitions_df is None:
        return rows
    placeholders_df = (
        partitions_df.select(*partition_by)
        .distinct()
        .withColumn(PLACEHOLDER_COLUMN, F.lit(True))
    )
    return rows.unionByName(placeholders_df, allowMissingColumns=True)


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table at ``path``, partitioned by ``partition_by``. ``schema`` includes the partition columns."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...]
    sort_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        return (
            SharedPath(self.spark, self.path).count_children(
                f"{self.partition_by[0]}=*"
            )
            > 0
        )

    def read(self) -> DataFrame:
        """Read all current rows, or return an empty DataFrame if the table does not exist yet."""
        return (
            self._scan()
            .filter(f"{PLACEHOLDER_COLUMN} IS NULL")
            .drop(PLACEHOLDER_COLUMN)
        )

    def read_partitions(self, rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Read the partitions that match ``rows`` on the ``by`` columns (all partition columns by default)."""
        return (
            self._scan_partitions(rows, by)
            .filter(f"{PLACEHOLDER_COLUMN} IS NULL")
            .drop(PLACEHOLDER_COLUMN)
        )

    def listings(self) -> DataFrame:
        """Return each partition's ``listing``, a hash of its file paths and modification times. No file is opened."""
        if not self.exists():
            return empty_table(self.spark, f"{self.schema}, listing bigint").select(
                *self.partition_by, "listing"
            )
        keys_df = empty_table(self.spark, self.schema).select(*self.partition_by)
        reader = self.spark.read.format("binaryFile").schema(
            f"{_BINARY_FILE_SCHEMA}, {keys_df.schema.toDDL()}"
        )
        files_df = reader.load(self.path, pathGlobFilter="*.parquet")
        file_hashes_df = files_df.selectExpr(
            *self._columns(keys_df), "xxhash64(path, modificationTime) AS mark"
        )
        return file_hashes_df.groupBy(*self.partition_by).agg(
            F.bit_xor("mark").alias("listing")
        )

    def partition_sizes(self, rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return ``num_rows`` for each existing partition that matches ``rows``, including truncated partitions."""
        existing_df = self._scan_partitions(rows, by)
        return existing_df.groupBy(*self.partition_by).agg(
            F.count_if(F.isnull(PLACEHOLDER_COLUMN)).alias("num_rows")
        )

    def append(self, rows: DataFrame) -> None:
        """Append ``rows``, writing one file per partition unless it would be too large."""
        self._writer(rows.hint("rebalance", *self.partition_by)).mode("append").parquet(
            self.path
        )

    def replace(
        self,
        rows: DataFrame,
        emptied: DataFrame | None = None,
        distributed: bool = False,
        num_tasks: int | None = None,
    ) -> None:
        """Overwrite the partitions in ``rows``, truncate those in ``emptied``, and leave the rest unchanged.

        Range partitioning gives a small partition one file and spreads a large one across tasks. It evaluates its
        input more than once, so callers should repartition expensive input themselves and set ``distributed``.
        Such rows may be flagged with ``SMALL_FLAG_COLUMN``; on a mounted file system, their new partitions are then
        written one at a time, each atomically. The same applies to a new table with many small partitions. Pass the
        result of ``estimate_write_tasks`` as ``num_tasks``, if known, to avoid counting rows before repartitioning.
        """
        rows = _with_placeholder_rows(
            rows if distributed else self._in_ranges(rows, num_tasks),
            emptied,
            self.partition_by,
        )
        if SMALL_FLAG_COLUMN in rows.columns:
            rows = self._without_new_small_partitions(rows)
        self._writer(rows.drop(SMALL_FLAG_COLUMN)).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)

    def upsert(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Insert ``rows``, replacing existing rows with the same ``key``. A key must always map to one partition."""
        self.journal().recover()
        if not self.exists():
            self.replace(rows.hint("rebalance", *self.partition_by), distributed=True)
            return
        with temporary_folder(self.spark, "upsert") as temp_dir:
            rows = materialize(rows, temp_dir)
            self.rewrite(
                self.read_partitions(rows)
                .join(rows, list(key), "left_anti")
                .unionByName(rows)
            )

    def rewrite(
        self,
        rows: DataFrame,
        may_empty: DataFrame | None = None,
        beforehand: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite partitions like ``replace``, but with crash recovery for rows derived from this table.

        See ``PartitionOverwrite`` for the ``beforehand`` hook.
        """
        if self.exists():
            self.journal().apply(PartitionOverwrite(self, rows, may_empty, beforehand))
            return
        if beforehand:
            beforehand(rows)
        self.replace(rows)

    def journal(self) -> "Journal":
        """Return the journal for changes that affect only this table."""
        return Journal(f"{self.path}/_journal", self)

    def _scan_partitions(self, rows: DataFrame, by: Sequence[str]) -> DataFrame:
        """Scan matching partitions, collecting only low-cardinality time and bucket keys and semi-joining on the rest."""
        by = list(by or self.partition_by)
        if not self.exists():
            return self._scan()
        keys_df = rows.select(*by).distinct()
        if time_cols := list(
            takewhile(
                lambda name: name in _TIME_PARTITION_COLUMNS and name in by,
                self.partition_by,
            )
        ):
            pruning_cols = (
                [*time_cols, _BUCKET_COLUMN] if _BUCKET_COLUMN in by else time_cols
            )
            paths = (
                keys_df.select(
                    _build_partition_path(time_cols),
                    _build_partition_path(pruning_cols),
                )
                .distinct()
                .collect()
            )
            folders = (
                SharedPath(self.spark, self.path) / name
                for name in sorted({prefix for prefix, _ in paths if prefix})
            )
            scan_df = self._scan([str(folder) for folder in folders if folder.exists()])
            if _BUCKET_COLUMN in by:
                scan_df = scan_df.filter(
                    _build_partition_path(pruning_cols).isin(
                        [path for _, path in paths]
                    )
                )
            return (
                scan_df
                if pruning_cols == by
                else scan_df.join(keys_df, by, "left_semi").select(*scan_df.columns)
            )
        key_ranges = keys_df.agg(
            *(F.array(F.min(name), F.max(name)) for name in by)
        ).first()
        in_range = reduce(
            and_, (F.col(name).between(*bounds) for name, bounds in zip(by, key_ranges))
        )
        # Filtering the small side of the join too enables dynamic partition pruning within the range.
        scan_df = self._scan().filter(in_range)
        return scan_df.join(keys_df.filter(in_range), by, "left_semi").select(
            *scan_df.columns
        )

    def _scan(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Scan the whole table, or only the given ``folders`` without listing the others."""
        empty_df = empty_table(
            self.spark, f"{self.schema}, {PLACEHOLDER_COLUMN} boolean"
        )
        if folders == [] or not self.exists():
            return empty_df
        by_paths = not folders and self._has_many_partitions()
        if by_paths and (root := self._mounted_root()):
            return self._scan_by_size(root, empty_df)
        return self._scan_paths(folders or [self.path], empty_df, by_paths)

    def _scan_paths(
        self, paths: Sequence[str], template_df: DataFrame, by_paths: bool
    ) -> DataFrame:
        reader = self.spark.read.schema(template_df.schema).options(
            basePath=self.path, pathGlobFilter="*.parquet"
        )
        with listing_in_few_tasks(self.spark):
            scan_df = reader.parquet(*paths, recursiveFileLookup=by_paths)
        if by_paths:
            scan_df = with_partition_columns(
                scan_df, self._partition_kinds(template_df)
            )
        return scan_df.selectExpr(*self._columns(template_df))

    def _scan_by_size(self, root: str, template_df: DataFrame) -> DataFrame:
        """List files on executors, then read small files with Arrow if there are many, and the rest with Spark."""
        files_df = materialize(list_files(self.spark, root, self.partition_by))
        is_small = F.col("_size") <= SMALL_FILE_BYTES
        num_small = files_df.filter(is_small).count()
        scans = []
        if num_small > MOST_DISCOVERED:
            small_files_df = with_partition_columns(
                files_df.filter(is_small), self._partition_kinds(template_df), "_file"
            )
            rows = with_file_rows(
                small_files_df,
                num_small,
                root,
                template_df.drop(*self.partition_by).schema,
            )
            scans, files_df = [
                rows.selectExpr(*self._columns(template_df))
            ], files_df.filter(~is_small)
        paths = sorted(
            f"{root}/{name}" for (name,) in files_df.select("_file").collect()
        )
        # Partition discovery is cheap on a bounded batch of files and avoids parsing the path for every row.
        for start in range(0, len(paths), MOST_DISCOVERED):
            scans.append(
                self._scan_paths(
                    paths[start : start + MOST_DISCOVERED], template_df, by_paths=False
                )
            )
        return reduce(DataFrame.union, scans or [template_df])

    def _partition_kinds(self, template_df: DataFrame) -> list[tuple[str, str]]:
        return [(name, dict(template_df.dtypes)[name]) for name in self.partition_by]

    def _mounted_root(self) -> str | None:
        """Return the root URI if on a mounted file system. Others may need Hadoop settings that only Spark has."""
        root = SharedPath(self.spark, self.path).qualified()
        return root if root.startswith("file:") else None

    def _has_many_partitions(self) -> bool:
        """Check the partition count, estimated from the first directory per level. False if partitioned by time first."""
        if self.partition_by[0] in _TIME_PARTITION_COLUMNS:
            return False
        folder = SharedPath(self.spark, self.path)
        estimated_count = 1
        for name in self.partition_by:
            estimated_count *= folder.count_children(f"{name}=*")
            folder /= folder.first_child(f"{name}=*") or ""
        return estimated_count > MOST_DISCOVERED

    def _columns(self, template_df: DataFrame) -> list[str]:
        """Build select expressions that restore empty strings in partition columns.

        Directory names do not distinguish an empty string from null, and partition values here are never null.
        """
        return [
            (
                f"coalesce(`{name}`, '') AS `{name}`"
                if name in self.partition_by and dtype == "string"
                else f"`{name}`"
            )
            for name, dtype in template_df.dtypes
        ]

    def _in_ranges(self, rows: DataFrame, num_tasks: int | None) -> DataFrame:
        range_cols = (*self.partition_by, *self.sort_by)
        if len(self.partition_by) == 1:
            return rows.repartitionByRange(*range_cols)
        if num_tasks:
            return rows.repartitionByRange(num_tasks, *range_cols)
        sizes_df = (
            rows.groupBy(*self.partition_by)
            .count()
            .withColumn(SMALL_FLAG_COLUMN, F.col("count") < MIN_FILE_ROWS)
        )
        num_rows, num_partitions, num_small_rows, num_small_partitions = (
            sizes_df.selectExpr(
                "zeroifnull(sum(count))",
                "count(*)",
                f"sum(IF({SMALL_FLAG_COLUMN}, count, 0))",
                f"count_if({SMALL_FLAG_COLUMN})",
            ).first()
        )
        has_many_small = num_small_partitions > max(
            MAX_COMMIT_PARTITIONS, num_rows // COMMIT_COST_ROWS
        )
        if not has_many_small or self.exists() or not self._mounted_root():
            return rows.repartitionByRange(
                estimate_write_tasks(self.spark, num_rows, num_partitions), *range_cols
            )
        small_tasks = estimate_write_tasks(
            self.spark, num_small_rows, num_small_partitions
        )
        if num_small_partitions == num_partitions:
            return rows.repartition(small_tasks, *self.partition_by).withColumn(
                SMALL_FLAG_COLUMN, F.lit(True)
            )
        large_keys_df = materialize(sizes_df.filter(~F.col(SMALL_FLAG_COLUMN)))
        join_condition = [
            rows[name].eqNullSafe(large_keys_df[name]) for name in self.partition_by
        ]
        large_tasks = estimate_write_tasks(
            self.spark, num_rows - num_small_rows, num_partitions - num_small_partitions
        )
        small_df = rows.join(large_keys_df, join_condition, "left_anti").repartition(
            small_tasks, *self.partition_by
        )
        large_df = rows.join(
            large_keys_df, join_condition, "left_semi"
        ).repartitionByRange(large_tasks, *range_cols)
        return small_df.withColumn(SMALL_FLAG_COLUMN, F.lit(True)).union(
            large_df.withColumn(SMALL_FLAG_COLUMN, F.lit(False))
        )

    def _without_new_small_partitions(self, rows: DataFrame) -> DataFrame:
        if not (root := self._mounted_root()):
            return rows
        # A placeholder has a null flag, but counts as small because it is the only row in its partition.
        is_small = F.coalesce(SMALL_FLAG_COLUMN, F.lit(True))
        unwritten_df = write_new_partitions(
            rows.filter(is_small).drop(SMALL_FLAG_COLUMN),
            root,
            self.partition_by,
            self.sort_by,
        )
        return unwritten_df.unionByName(rows.filter(~is_small).drop(SMALL_FLAG_COLUMN))

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.sortWithinPartitions(
            *self.partition_by, *self.sort_by
        ).write.partitionBy(*self.partition_by)


@dataclass(frozen=True)
class PartitionOverwrite:
    """Replacement rows for some partitions of a table. Partitions in ``may_empty`` that get no rows are truncated.

    ``beforehand`` is a pre-commit hook, called before the table is modified. It receives the rows staged in the
    journal, so they are not recomputed. If it fails, the table is left unchanged.
    """

    table: StoredTable
    rows: DataFrame
    may_empty: DataFrame | None = None
    beforehand: Callable[[DataFrame], None] | None = None


@dataclass(frozen=True)
class _TableStats:
    """Statistics collected while staging a table's rows. The defaults apply when recovering a previous run."""

    num_tasks: int | None = None
    may_empty: bool = True


class Journal:
    """A write-ahead log that makes partition overwrites of one or more tables all-or-nothing across crashes.

    New partitions are staged in the journal before being copied into the tables. Recovery replays any change
    that was fully staged but never marked as applied.
    """

    def __init__(self, folder: str, *tables: StoredTable):
        self._tables = tables
        self._pending = SharedPath(tables[0].spark, f"{folder}/pending")
        self._applied = SharedPath(tables[0].spark, f"{folder}/applied")

    def has_applied(self, change_id: str) -> bool:
        return (self._applied / change_id).exists()

    def mark_applied(self, change_id: str) -> None:
        (self._applied / change_id).make_file()

    def recover(self) -> None:
        """Replay pending changes from an interrupted run. Call this before reading the tables for a new change."""
        for name in self._pending.child_names():
            change_id = name.rpartition(".")[0]
            if (self._pending / f"{name}/_SAVED").exists() and not self.has_applied(
                change_id
            ):
                self._publish(self._pending / name, change_id, tallies={})

    def apply(
        self, *overwrites: PartitionOverwrite, change_id: str | None = None
    ) -> None:
        """Stage and publish ``overwrites``. For idempotency, pass a ``change_id`` and check ``has_applied`` first."""
        change_id = change_id or uuid.uuid4().hex
        staging_dir = self._pending / f"{change_id}.{uuid.uuid4().hex}"
        staging_dir.make_folder()
        try:
            table_stats = {
                overwrite.table.path: self._save(staging_dir, overwrite)
                for overwrite in overwrites
            }
        except Exception:
            staging_dir.remove_if_made_here()
            raise
        (staging_dir / "_SAVED").make_file()
        self._publish(staging_dir, change_id, table_stats)
        staging_dir.remove_if_made_here()

    def _save(
        self, staging_dir: SharedPath, overwrite: PartitionOverwrite
    ) -> _TableStats:
        """Write the new partitions to ``staging_dir``, collecting row and partition counts in the same pass."""
        table = overwrite.table
        observation = Observation()
        rows = _with_placeholder_rows(
            overwrite.rows, overwrite.may_empty, table.partition_by
        )
        is_placeholder = (
            F.isnotnull(PLACEHOLDER_COLUMN)
            if PLACEHOLDER_COLUMN in rows.columns
            else F.lit(False)
        )
        rows.observe(
            observation,
            F.count_if(~is_placeholder).alias("rows"),
            F.count_if(is_placeholder).alias("vacancies"),
            F.approx_count_distinct(F.xxhash64(*table.partition_by)).alias(
                "partitions"
            ),
        ).write.parquet(f"{staging_dir}/{self._tables.index(table)}")
        counts = observation.get
        if overwrite.beforehand:
            overwrite.beforehand(
                self._saved(staging_dir, table)
                .filter(F.isnull(PLACEHOLDER_COLUMN))
                .drop(PLACEHOLDER_COLUMN)
            )
        return _TableStats(
            estimate_write_tasks(table.spark, counts["rows"], counts["partitions"]),
            counts["vacancies"] > 0,
        )

    def _saved(self, staging_dir: SharedPath, table: StoredTable) -> DataFrame:
        reader = table.spark.read.schema(
            f"{table.schema}, {PLACEHOLDER_COLUMN} boolean"
        )
        return reader.parquet(f"{staging_dir}/{self._tables.index(table)}")

    def _publish(
        self,
        staging_dir: SharedPath,
        change_id: str,
        tallies: Mapping[str, _TableStats],
    ) -> None:
        for table_index in filter(str.isdigit, staging_dir.child_names()):
            table = self._tables[int(table_index)]
            staged_df = self._saved(staging_dir, table)
            stats = tallies.get(table.path, _TableStats())
            rows = staged_df.filter(F.isnull(PLACEHOLDER_COLUMN)).drop(
                PLACEHOLDER_COLUMN
            )
            non_empty_keys_df = rows.select(*table.partition_by).distinct()
            to_truncate_df = staged_df.filter(PLACEHOLDER_COLUMN).join(
                non_empty_keys_df, list(table.partition_by), "left_anti"
            )
            table.replace(
                rows,
                to_truncate_df if stats.may_empty else None,
                num_tasks=stats.num_tasks,
            )
        self.mark_applied(change_id)
