"""Streaming ingestion of newly published trade archives."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallymill.jobs.ingest import reload_archives
from tallymill.streaming.runner import start


def ingest_published(
    archives: DataFrame, store_path: str, every: str | None = None
) -> StreamingQuery:
    """Load the latest valid version of each day into the trade store and record invalid archives in its ingest log."""

    def process_batch(batch: DataFrame, _: int) -> None:
        reload_archives(batch, store_path)

    return start(archives, store_path, process_batch, every)
