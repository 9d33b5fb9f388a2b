"""The file source and ``foreachBatch`` sink shared by all streaming jobs.

Each job stores its checkpoint inside its output directory, so the two are moved or deleted together. On restart,
Spark replays the unfinished batch, so every job's batch handler is idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymill.sources.catalog import SCHEMAS
from tallymill.sources.files import SharedPath


def read_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet directory or single file at ``path``, using the schema of a standard table."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark ignores files a week older than the newest one, which could skip restored or copied files.
    reader = reader.option("maxFileAge", "36500d")
    location = SharedPath(spark, path).require()
    if location.is_folder():
        return reader.option("pathGlobFilter", "*.parquet").parquet(path)
    # The file source only accepts a single file as a glob pattern.
    folder, _, file_name = location.qualified().rpartition("/")
    return reader.parquet(f"{folder}/{{{file_name}}}")


def start(
    df: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query with trigger interval ``every`` (e.g. "10 seconds"). If unset, process available data and stop."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{output}/_checkpoint")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
