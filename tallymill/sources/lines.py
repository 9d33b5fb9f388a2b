"""Line-based text readers. ``path`` is a UTF-8 file, a directory of them or a ``.parquet`` table of numbered lines."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.scratch import materialize
from tallymill.sources.catalog import LINES_SCHEMA, is_table_path
from tallymill.sources.files import SharedPath


def _scan(spark: SparkSession, path: str) -> DataFrame:
    SharedPath(spark, path).require()
    return spark.read.text(path, recursiveFileLookup=True)


def _relative_path(uri_col: str, root: SharedPath) -> Column:
    """Return the file path relative to ``root``, or the base name if ``root`` is the file itself."""
    root_depth = sum(map(bool, root.qualified().split("/"))) - (not root.is_folder())
    decoded_uri = F.url_decode(F.replace(uri_col, F.lit("+"), F.lit("%2B")))
    segments = F.array_remove(F.split(decoded_uri, "/"), "")
    return F.array_join(F.slice(segments, root_depth + 1, F.size(segments)), "/")


def read_unnumbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` with its base ``file_name``, without computing line numbers."""
    if is_table_path(path):
        return read_lines(spark, path).drop("line_no")
    return _scan(spark, path).selectExpr("_metadata.file_name", "value AS line")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` with its ``file_name``, relative to the input directory, and its 1-based ``line_no``.

    Large files are read in parallel splits. Lines are numbered within each split and then offset by the line count
    of the preceding splits, which avoids sorting the text.
    """
    if is_table_path(path):
        return spark.read.schema(LINES_SCHEMA).parquet(path)
    # Materialize the scan: the IDs are consecutive within a split, but are not stable across scans.
    lines_df = materialize(
        _scan(spark, path).selectExpr(
            "_metadata.file_path",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS id",
            "value AS line",
        )
    )
    split_keys = ["file_path", "split_start"]
    preceding_splits = (
        Window.partitionBy("file_path")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_offsets_df = lines_df.groupBy(*split_keys).agg(
        _relative_path("file_path", SharedPath(spark, path)).alias("file_name"),
        (
            F.zeroifnull(F.sum(F.count("*")).over(preceding_splits)) + 1 - F.min("id")
        ).alias("shift"),
    )
    return lines_df.join(materialize(split_offsets_df), split_keys).selectExpr(
        "file_name", "id + shift AS line_no", "line"
    )
