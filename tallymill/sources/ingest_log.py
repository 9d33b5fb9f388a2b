"""Persistent audit log of each ingest run's per-day outcomes, stored inside the trade store."""

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.sources.files import SharedPath
from tallymill.sources.parquet import empty_table

OUTCOME_SCHEMA = "symbol string, trade_date date, archive_id bigint, status string, error string, num_trades bigint"


class IngestLog:
    """Ingest outcomes partitioned by run. A run is finished once its daily partitions are committed to the store."""

    def __init__(self, spark: SparkSession, store_path: str):
        self._spark = spark
        self._runs = SharedPath(spark, f"{store_path}/_ingest_log/runs")
        self._open = SharedPath(spark, f"{store_path}/_ingest_log/open")

    def exists(self) -> bool:
        return self._runs.exists()

    @contextmanager
    def run(self, outcomes: DataFrame) -> Iterator[DataFrame]:
        """Log ``outcomes`` and yield the persisted copy for loading. The run stays unfinished if the block raises."""
        run_id = f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        marker = self._open / run_id
        marker.make_file()
        run_path = f"{self._runs}/run={run_id}"
        outcomes.write.parquet(run_path)
        yield self._spark.read.schema(OUTCOME_SCHEMA).parquet(run_path)
        marker.remove_if_made_here()

    def read(self) -> DataFrame:
        """Return all outcomes with their ``run`` id, which sorts by start time, and the run's ``finished`` flag."""
        schema = f"{OUTCOME_SCHEMA}, run string"
        if self.exists():
            outcomes = self._spark.read.schema(schema).parquet(str(self._runs))
        else:
            outcomes = empty_table(self._spark, schema)
        return outcomes.withColumn(
            "finished", ~F.col("run").isin(self._open.child_names())
        )

    def latest_loads(self) -> DataFrame:
        """Return the ``archive_id`` and ``finished`` flag of the latest load attempt for each symbol and date."""
        return (
            self.read()
            .filter("status = 'loaded'")
            .groupBy("symbol", "trade_date")
            .agg(
                F.max_by("archive_id", "run").alias("archive_id"),
                F.max_by("finished", "run").alias("finished"),
            )
        )
