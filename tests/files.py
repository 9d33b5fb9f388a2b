"""Helpers for inspecting job output files and injecting write failures."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallymill.sources.tables import StoredTable

SIMULATED_CRASH_MESSAGE = "interrupted on purpose"


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def list_data_files(folder: Path | str, pattern: str = "*=*") -> set[Path]:
    """List the Parquet files in partitions matching ``pattern``. Every write produces new file names."""
    return set(Path(folder).glob(f"{pattern}/**/*.parquet"))


def read_in_file_order(folder: Path) -> pa.Table:
    return pa.concat_tables(
        pq.ParquetFile(file).read() for file in sorted(folder.glob("*.parquet"))
    )


@contextmanager
def failing_writes(first: int = 1) -> Iterator[None]:
    """Make each partition overwrite store only one row and then fail, starting at call number ``first``."""
    original_replace, calls = StoredTable.replace, []

    def failing_replace(table, rows, emptied=None, **options):
        calls.append(table)
        if len(calls) < first:
            return original_replace(table, rows, emptied, **options)
        original_replace(table, rows.limit(1))
        raise SimulatedCrash(SIMULATED_CRASH_MESSAGE)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoredTable, "replace", failing_replace)
        yield


@contextmanager
def dying_in_write(number: int = 1) -> Iterator[None]:
    """Inject a crash during the block's ``number``th write and assert that it raises ``SimulatedCrash``."""
    with failing_writes(number), pytest.raises(SimulatedCrash):
        yield
