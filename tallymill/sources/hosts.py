"""Sources of daily archives: an HTTP host, a directory with the same layout, or a table of published archives."""

import hashlib
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from http import HTTPStatus
from http.client import HTTPException, IncompleteRead
from io import BytesIO
from typing import IO
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.trades import SYMBOL_DATE_KEY
from tallymill.scratch import materialize
from tallymill.sources.catalog import is_table_path, read_as
from tallymill.sources.files import SharedPath, atomic_output, open_input

DEFAULT_PARALLEL_FETCHES = 4
TIMEOUT_SECONDS = 60
_COPY_BUFFER_BYTES = 1 << 20
_BYTES_PER_TASK = 32 << 20
_ARCHIVES_PER_TASK = 4_000
_WEB_SCHEMES = ("http://", "https://")

_RESULT_SCHEMA = (
    "missing boolean, error string, path string, size_bytes bigint, sha256 string"
)
_RESULT_ARROW_SCHEMA = pa.schema(
    {
        "missing": pa.bool_(),
        "error": pa.string(),
        "path": pa.string(),
        "size_bytes": pa.int64(),
        "sha256": pa.string(),
    }
)


def get_latest_archives(
    archives: DataFrame,
    filter_keys: DataFrame | None = None,
    staging_dir: str | None = None,
) -> DataFrame:
    """Return the archive with the highest ``archive_id`` for each symbol and date.

    ``filter_keys`` restricts the result to the given symbols or symbol-date pairs. The latest ids are computed and
    materialized without the payloads, so payloads are not shuffled unless the id list is too large to broadcast.
    """
    latest_ids = archives.groupBy(*SYMBOL_DATE_KEY).agg(
        F.max("archive_id").alias("archive_id")
    )
    if filter_keys is not None:
        latest_ids = latest_ids.join(filter_keys, filter_keys.columns, "left_semi")
    return archives.join(
        materialize(latest_ids.select("archive_id"), staging_dir),
        "archive_id",
        "left_semi",
    )


def _open_archive(entry: dict) -> AbstractContextManager[IO[bytes]]:
    if "payload" not in entry:
        url = entry["url"]
        return (
            urlopen(url, timeout=TIMEOUT_SECONDS)
            if url.startswith(_WEB_SCHEMES)
            else open_input(url)
        )
    if entry["archive_id"] is None:
        raise FileNotFoundError(entry["url"])
    if entry["payload"] is None:
        raise OSError(f"{entry['url']} has no content")
    return BytesIO(entry["payload"])


def _is_not_found_error(error: Exception) -> bool:
    return isinstance(error, FileNotFoundError) or (
        isinstance(error, HTTPError) and error.code == HTTPStatus.NOT_FOUND
    )


def _fetch_archive(entry: dict, folder: str) -> dict:
    path = f"{folder}/{entry['file_name']}"
    digest, size_bytes = hashlib.sha256(), 0
    try:
        if "/" in entry["file_name"]:
            raise ValueError(f"{entry['file_name']} is not a plain file name")
        with _open_archive(entry) as source, atomic_output(path) as target:
            while chunk := source.read(_COPY_BUFFER_BYTES):
                target.write(chunk)
                digest.update(chunk)
                size_bytes += len(chunk)
            # An HTTP response shorter than its Content-Length looks like a normal EOF, so check explicitly.
            if remaining_bytes := getattr(source, "length", None):
                raise IncompleteRead(b"", remaining_bytes)
    except (OSError, HTTPException, ValueError) as error:
        return {
            "missing": _is_not_found_error(error),
            "error": f"{type(error).__name__}: {error}",
        }
    return {
        "missing": False,
        "path": path,
        "size_bytes": size_bytes,
        "sha256": digest.hexdigest(),
    }


def _fetch_archive_batches(
    batches: Iterable[pa.RecordBatch], kept: list[str], folder: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows))
        results = pa.RecordBatch.from_pylist(
            [_fetch_archive(entry, folder) for entry in entries], _RESULT_ARROW_SCHEMA
        )
        yield pa.record_batch(
            [*batch.select(kept).columns, *results.columns],
            [*kept, *_RESULT_ARROW_SCHEMA.names],
        )


def _fetch_archives(
    entries: DataFrame, folder: str, parallel_fetches: int
) -> DataFrame:
    """Download the entries to ``folder`` using ``parallel_fetches`` tasks, each fetching one archive at a time."""
    target_dir = SharedPath(entries.sparkSession, folder).qualified()
    passthrough_schema = entries.drop("payload").schema
    passthrough_columns = passthrough_schema.names
    return entries.repartition(parallel_fetches).mapInArrow(
        lambda batches: _fetch_archive_batches(
            batches, passthrough_columns, target_dir
        ),
        f"{passthrough_schema.toDDL()}, {_RESULT_SCHEMA}",
    )


@dataclass(frozen=True)
class RemoteHost:
    """Serves ``{base_url}/{SYMBOL}/{SYMBOL}-trades-{date}.zip`` over HTTP or from a file system."""

    base_url: str
    parallel_fetches: int = DEFAULT_PARALLEL_FETCHES

    def mirror(self, manifest: DataFrame, folder: str) -> DataFrame:
        """Return a lazy DataFrame that downloads the manifest's archives to ``folder`` on every action.

        Adds ``missing`` and ``error``, plus the downloaded file's ``path``, ``size_bytes`` and ``sha256`` on success.
        """
        return _fetch_archives(manifest, folder, self.parallel_fetches)

    def fetch(self, manifest: DataFrame, staging_dir: str) -> DataFrame:
        """Fetch the manifest's archives that exist on the host. The result is reusable while ``staging_dir`` exists."""
        downloads = materialize(
            self.mirror(manifest, f"{staging_dir}/archives"), staging_dir
        ).filter("NOT missing")
        # Downloads are throttled to protect the host; downstream processing can use full parallelism.
        size_bytes, num_archives = downloads.selectExpr(
            "zeroifnull(sum(size_bytes))", "count(*)"
        ).first()
        # Opening a small archive costs more than decompressing it, so size partitions by file count as well as bytes.
        num_cores = min(
            downloads.sparkSession.sparkContext.defaultParallelism, num_archives
        )
        num_partitions = max(
            1 + size_bytes // _BYTES_PER_TASK,
            1 + num_archives // _ARCHIVES_PER_TASK,
            num_cores,
        )
        return downloads.repartition(num_partitions).selectExpr(
            *SYMBOL_DATE_KEY,
            "CAST(NULL AS bigint) AS archive_id",
            "error AS fetch_error",
            "path",
        )


@dataclass(frozen=True)
class TableHost:
    """Serves each day's latest archive from a table like ``trade_archives``. ``base_url`` is only a label."""

    archives: DataFrame
    base_url: str = "https://archive.example/trades/"
    parallel_fetches: int = DEFAULT_PARALLEL_FETCHES

    def mirror(self, manifest: DataFrame, folder: str) -> DataFrame:
        """See ``RemoteHost.mirror``."""
        latest_archives = get_latest_archives(
            self.archives, manifest.select(*SYMBOL_DATE_KEY)
        ).select(*SYMBOL_DATE_KEY, "archive_id", "payload")
        return _fetch_archives(
            manifest.join(latest_archives, list(SYMBOL_DATE_KEY), "left"),
            folder,
            self.parallel_fetches,
        ).drop("archive_id")

    def fetch(self, manifest: DataFrame, staging_dir: str) -> DataFrame:
        """Like ``RemoteHost.fetch``, but read the payloads directly from the table without copying them."""
        latest_archives = get_latest_archives(
            self.archives, manifest.select(*SYMBOL_DATE_KEY), staging_dir
        )
        return latest_archives.selectExpr(
            *SYMBOL_DATE_KEY,
            "archive_id",
            "CAST(NULL AS string) AS fetch_error",
            "payload",
        )


ArchiveHost = RemoteHost | TableHost


def open_host(
    spark: SparkSession, source: str, parallel_fetches: int = DEFAULT_PARALLEL_FETCHES
) -> ArchiveHost:
    """Return the host for ``source``: an HTTP(S) base URL, a ``.parquet`` table of archives, or a directory."""
    if source.startswith(_WEB_SCHEMES):
        return RemoteHost(source, parallel_fetches)
    if is_table_path(source):
        return TableHost(
            read_as(spark, source, "trade_archives"), parallel_fetches=parallel_fetches
        )
    folder = SharedPath(spark, source)
    if not folder.is_folder():
        raise ValueError(f"{source} is neither a URL, a .parquet table nor a folder")
    return RemoteHost(folder.qualified(), parallel_fetches)
