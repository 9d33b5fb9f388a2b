"""Scratch space on shared storage, for intermediate results that must survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, suppress

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.files import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"
WAREHOUSE_SETTING = "spark.sql.warehouse.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _scratch_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to the warehouse if all executors can access it."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    warehouse_dir = spark.conf.get(WAREHOUSE_SETTING)
    if warehouse_dir.startswith("file:") and not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return warehouse_dir.rstrip("/")


def _application_folder(spark: SparkSession) -> SharedPath:
    return SharedPath(
        spark, f"{_scratch_root(spark)}/tallymill-{spark.sparkContext.applicationId}"
    )


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the application's scratch directory, which is deleted on exit."""
    folder = _application_folder(spark)
    with suppress(FileExistsError):
        folder.make_folder()
        folder.remove_at_exit_if_made_here()
    return f"{folder}/{label}-{uuid.uuid4().hex}"


def ship_file(spark: SparkSession, label: str, content: bytes) -> str:
    """Distribute ``content`` to every executor as a local file and return its name for ``SparkFiles.get``.

    Executors added later also fetch the file, so it is kept outside the scratch space until the application exits.
    """
    file_name = f"tallymill-{label}-{uuid.uuid4().hex}"
    path = SharedPath(spark, f"{_scratch_root(spark)}/{file_name}")
    path.make_file(content)
    path.remove_at_exit_if_made_here()
    spark.sparkContext.addFile(path.qualified())
    return file_name


@contextmanager
def _remove_on_exit(folder: SharedPath) -> Iterator[str]:
    if not folder.exists():
        folder.make_folder()
    try:
        yield str(folder)
    finally:
        folder.remove_if_made_here()


def temporary_folder(spark: SparkSession, label: str) -> AbstractContextManager[str]:
    """Create a scratch directory that is deleted recursively when the ``with`` block exits."""
    return _remove_on_exit(SharedPath(spark, scratch_path(spark, label)))


def scratch_space(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager that deletes scratch files when the block exits, without waiting for JVM exit.

    Lazy DataFrames may depend on those files, so write or collect them inside the block. If the application used
    scratch space before the block, nothing is deleted.
    """
    return _remove_on_exit(_application_folder(spark))


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet, under ``folder`` or in the scratch space, and read the result back.

    This truncates lineage and gives the planner accurate size statistics, so a downstream join broadcasts the
    table if it is small and shuffles it otherwise.
    """
    spark = rows.sparkSession
    path = (
        f"{folder}/table-{uuid.uuid4().hex}" if folder else scratch_path(spark, "table")
    )
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, clean up shuffle files as each query finishes instead of waiting for garbage collection.

    Intended for steps that shuffle roughly their full input size and then ``materialize`` the result.
    """
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) != "true"
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")
