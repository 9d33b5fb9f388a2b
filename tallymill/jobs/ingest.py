"""Jobs that ingest daily trade archives into the trade store.

Each archive is decompressed once into a staging table and fully validated before any of its trades are written, so an
invalid day writes nothing and never aborts a run. Each job returns its outcomes, and jobs that load data also record
them in the store's ``IngestLog``:

``loaded``      the day's partition was overwritten with the archive's trades
``missing``     the host has no archive for the day
``failed``      the archive could not be fetched, opened or parsed; ``error`` gives the reason
``kept``        the day was already stored, so it was not fetched
``superseded``  the archive is valid, but the day already has this or a later version
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.trades import SYMBOL_DATE_KEY
from tallymill.operators.market import archives
from tallymill.operators.market.archives import ARCHIVE_VERSION_KEY
from tallymill.scratch import materialize, temporary_folder
from tallymill.sources.catalog import SCHEMAS
from tallymill.sources.hosts import ArchiveHost
from tallymill.sources.ingest_log import IngestLog
from tallymill.sources.parquet import write_table
from tallymill.sources.tables import StoredTable
from tallymill.sources.trade_store import BY_SYMBOL_AND_DAY, trade_store

_FETCH_COLUMNS = (*ARCHIVE_VERSION_KEY, "fetch_error")


def build_requests(
    spark: SparkSession,
    symbols: Sequence[str],
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Build one request per symbol, from ``start_date`` (or the default start) to ``end_date`` (or today in UTC)."""
    end_date = end_date or datetime.now(UTC).date()
    rows = [
        (request_id, symbol, start_date, end_date)
        for request_id, symbol in enumerate(symbols, 1)
    ]
    return spark.createDataFrame(rows, SCHEMAS["ingest_requests"])


def _open_store(spark: SparkSession, path: str) -> tuple[StoredTable, IngestLog]:
    store = trade_store(spark, path, BY_SYMBOL_AND_DAY)
    store.journal().recover()
    return store, IngestLog(spark, path)


def _compute_load_statuses(manifest: DataFrame, blocks: DataFrame) -> DataFrame:
    validation_results = archives.validate_archives(blocks, _FETCH_COLUMNS)
    return manifest.join(validation_results, list(SYMBOL_DATE_KEY), "left").selectExpr(
        *SYMBOL_DATE_KEY,
        "archive_id",
        "CASE WHEN num_trades IS NULL THEN 'missing' WHEN error IS NULL THEN 'loaded' ELSE 'failed' END AS status",
        "IF(num_trades IS NULL, concat('no archive at ', url), coalesce(fetch_error, error)) AS error",
        "zeroifnull(num_trades) AS num_trades",
    )


def _overwrite_loaded_days(
    blocks: DataFrame, outcomes: DataFrame, join_keys: Sequence[str], store: StoredTable
) -> None:
    """Overwrite the daily partitions of ``loaded`` archives, matching blocks to outcomes on ``join_keys``."""
    loaded = outcomes.filter("status = 'loaded'")
    trades = archives.extract_valid_trades(blocks, loaded, join_keys)
    store.replace(trades, emptied=loaded.filter("num_trades = 0"), distributed=True)


def _get_completed_days(
    manifest: DataFrame, store: StoredTable, log: IngestLog
) -> DataFrame:
    """Return the manifest's stored days, excluding any that an interrupted run may have left partially written."""
    unfinished_loads = log.latest_loads().filter("NOT finished")
    return (
        store.partition_sizes(manifest)
        .join(unfinished_loads, list(SYMBOL_DATE_KEY), "left_anti")
        .selectExpr(*SYMBOL_DATE_KEY, "'kept' AS status", "num_rows AS num_trades")
    )


def ingest(
    requests: DataFrame, host: ArchiveHost, store_path: str, *, resume: bool = False
) -> DataFrame:
    """Fetch the requested days and write their trades partitioned by symbol and day, leaving other days unchanged.

    Days that are already stored are overwritten, or skipped without fetching if ``resume`` is set. Downloads go to
    a temporary directory that is deleted when the job ends. Returns one outcome per requested symbol and day.
    """
    spark = requests.sparkSession
    store, log = _open_store(spark, store_path)
    manifest = archives.build_manifest(requests, host.base_url)
    with temporary_folder(spark, "ingest") as temp_dir:
        if resume:
            completed_days = materialize(
                _get_completed_days(manifest, store, log), temp_dir
            )
            manifest = manifest.join(completed_days, list(SYMBOL_DATE_KEY), "left_anti")
        blocks = materialize(
            archives.decompress_archives(
                host.fetch(manifest, temp_dir), _FETCH_COLUMNS
            ),
            temp_dir,
        )
        outcomes = _compute_load_statuses(manifest, blocks)
        if resume:
            outcomes = outcomes.unionByName(completed_days, allowMissingColumns=True)
        with log.run(outcomes) as logged_outcomes:
            _overwrite_loaded_days(blocks, logged_outcomes, SYMBOL_DATE_KEY, store)
    return logged_outcomes


def check_archives(requests: DataFrame, host: ArchiveHost, output: str) -> DataFrame:
    """Dry-run ``ingest``: fetch and validate the requested days, then save and return only the outcomes."""
    manifest = archives.build_manifest(requests, host.base_url)
    with temporary_folder(requests.sparkSession, "ingest") as temp_dir:
        return write_table(
            _compute_load_statuses(
                manifest,
                archives.decompress_archives(
                    host.fetch(manifest, temp_dir), _FETCH_COLUMNS
                ),
            ),
            output,
        )


def reload_archives(published_archives: DataFrame, store_path: str) -> DataFrame:
    """Update each day to its latest valid archive among ``published_archives`` and those previously loaded.

    Invalid and outdated archives are ignored, so the job is idempotent and archives can arrive in any order.
    Returns one outcome per archive.
    """
    spark = published_archives.sparkSession
    store, log = _open_store(spark, store_path)
    # A version whose load was interrupted can be retried; one that finished loading is skipped.
    min_versions = log.latest_loads().selectExpr(
        *SYMBOL_DATE_KEY, "archive_id + int(finished) AS due_from"
    )
    latest_valid_id = F.max(F.expr("IF(error IS NULL, archive_id, NULL)")).over(
        Window.partitionBy(*SYMBOL_DATE_KEY)
    )
    status = (
        F.when(F.isnotnull("error"), "failed")
        .when(F.col("archive_id") >= F.greatest(latest_valid_id, "due_from"), "loaded")
        .otherwise("superseded")
    )
    with temporary_folder(spark, "reload") as temp_dir:
        blocks = materialize(archives.decompress_archives(published_archives), temp_dir)
        validation_results = archives.validate_archives(blocks).join(
            min_versions, list(SYMBOL_DATE_KEY), "left"
        )
        with log.run(
            validation_results.select(
                *ARCHIVE_VERSION_KEY, status.alias("status"), "error", "num_trades"
            )
        ) as logged_outcomes:
            _overwrite_loaded_days(blocks, logged_outcomes, ["archive_id"], store)
    return logged_outcomes


def mirror_archives(
    requests: DataFrame, host: ArchiveHost, landing_dir: str
) -> DataFrame:
    """Copy the requested archives as is to ``landing_dir``, and return the manifest with each copy's result.

    The report is also saved under ``_report/latest`` in ``landing_dir``.
    """
    copy_results = host.mirror(
        archives.build_manifest(requests, host.base_url), landing_dir
    )
    return write_table(
        copy_results.withColumn("fetched", F.isnull("error")),
        f"{landing_dir}/_report/latest",
    )
