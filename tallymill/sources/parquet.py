"""Helpers for reading and writing plain Parquet."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.files import SharedPath

# Entries that Spark's writers and committers create in an output directory.
_SPARK_OUTPUT_PATTERNS = ("part-*", "_SUCCESS", "_temporary", "__magic*", ".*.crc")

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from joins and unions."""
    return (
        spark.range(1)
        .selectExpr(f"CAST(NULL AS struct<{schema}>) AS fields")
        .select("fields.*")
        .limit(0)
    )


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a single ``.parquet`` file or a directory of them, ignoring other files.

    Raises ``ValueError`` for any other path and for a directory without Parquet files.
    """
    location = SharedPath(spark, path)
    if not location.is_folder() and not (
        path.endswith(".parquet") and location.exists()
    ):
        raise ValueError(f"{path} is neither a .parquet file nor a folder")
    try:
        return spark.read.option("pathGlobFilter", "*.parquet").parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            raise ValueError(f"{path} holds no .parquet files") from error
        raise


@contextmanager
def listing_in_few_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap file listing at a few tasks per core instead of one per directory, unless already configured."""
    was_unset = spark.conf.get(_LISTING_PARALLELISM_SETTING, None) is None
    if was_unset:
        spark.conf.set(
            _LISTING_PARALLELISM_SETTING, 4 * spark.sparkContext.defaultParallelism
        )
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_LISTING_PARALLELISM_SETTING)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan only if it has fewer partitions than cores, to parallelize expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= num_cores else df.repartition(num_cores)


def require_safe_overwrite(
    spark: SparkSession, path: str, *extra_patterns: str
) -> None:
    """Raise ``ValueError`` if ``path`` contains anything other than previous output, as an overwrite would delete it."""
    target = SharedPath(spark, path)
    patterns = ",".join([*_SPARK_OUTPUT_PATTERNS, *extra_patterns])
    if target.exists() and (
        not target.is_folder()
        or target.count_children(f"{{{patterns}}}") < target.count_children("*")
    ):
        raise ValueError(
            f"{path} holds something other than earlier output and will not be replaced"
        )


def require_source_outside_output(
    spark: SparkSession, source: str, output: str
) -> None:
    """Raise ``ValueError`` if overwriting ``output`` would delete ``source``."""
    source_prefix, output_prefix = (
        f"{SharedPath(spark, path).qualified().rstrip('/')}/"
        for path in (source, output)
    )
    if source_prefix.startswith(output_prefix):
        raise ValueError(f"The output {output} would replace the input {source}")


def write_table(
    df: DataFrame,
    path: str,
    order_by: Sequence[str] = (),
    folder_per: Sequence[str] = (),
    formerly_per: Sequence[str] = (),
    in_ranges: bool = False,
) -> DataFrame:
    """Write ``df`` to ``path``, overwriting previous output, and return a DataFrame that reads it back.

    The output is partitioned by the ``folder_per`` columns. Within a partition, reading the files in name order
    yields rows sorted by ``order_by``. ``formerly_per`` lists other partition columns that previous output may have
    used. Set ``in_ranges`` if ``df`` is already range-partitioned in the output order, to sort only within partitions.
    """
    require_safe_overwrite(
        df.sparkSession, path, *(f"{name}=*" for name in (*folder_per, *formerly_per))
    )
    sort = df.sortWithinPartitions if in_ranges else df.orderBy
    sorted_df = sort(*folder_per, *order_by) if order_by else df
    sorted_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy(*folder_per).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
