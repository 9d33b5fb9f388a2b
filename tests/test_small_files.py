"""Tests for distributed listing and reading of stores with many small files."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallymill.jobs import ingest
from tallymill.sources import hosts, small_files, tables
from tallymill.sources.trade_store import trade_store, overwrite_daily_partitions
from tests.comparing import assert_rows, collect_rows
from tests.files import list_data_files
from tests.made_up import (
    EIGHT_TRADES_CSV,
    Trade,
    make_archive,
    make_df,
    january,
    make_zip,
)
from tests.running import get_physical_plan


@pytest.fixture
def store(spark, tmp_path):
    """A trade store with 30 small daily partitions, one with only empty fields, and one with no rows."""
    csv_texts = [*30 * [EIGHT_TRADES_CSV], ",,,,,,", ""]
    archives = [
        make_archive(index, f"S{index}", 1, make_zip(csv_text))
        for index, csv_text in enumerate(csv_texts)
    ]
    ingest.reload_archives(
        make_df(spark, "trade_archives", archives), str(tmp_path / "the store")
    )
    return trade_store(spark, str(tmp_path / "the store"))


def test_small_file_reader_avoids_driver_listing_and_returns_same_rows(
    store, monkeypatch
):
    # Add dummy non-Parquet files that the reader must ignore.
    for name in ("notes.txt", ".draft.parquet", "_old.parquet"):
        (Path(store.path) / "symbol=S1/trade_date=2025-01-01" / name).write_text(
            "not Parquet"
        )
    expected = store.read()
    monkeypatch.setattr(tables, "MOST_DISCOVERED", 2)
    monkeypatch.setattr(small_files, "BATCH_BYTES", 600)
    actual = store.read()
    assert not [file for file in actual.inputFiles() if "symbol=" in file]
    assert actual.dtypes == expected.dtypes
    assert_rows(actual, collect_rows(expected))


def test_large_files_use_native_parquet_reader(spark, store, monkeypatch):
    single_trade_df = make_df(spark, "trades", [Trade("A B/C", 1)])
    large_df = single_trade_df.withColumn(
        "trade_id", F.explode(F.expr("transform(sequence(1, 30000), n -> xxhash64(n))"))
    )
    overwrite_daily_partitions(
        large_df.union(make_df(spark, "trades", [Trade("THIN", 1)])), store
    )
    expected = collect_rows(store.read())
    monkeypatch.setattr(tables, "MOST_DISCOVERED", 2)
    monkeypatch.setattr(tables, "SMALL_FILE_BYTES", 20_000)
    actual = store.read()
    num_large_files = sum(
        file.stat().st_size > 20_000 for file in list_data_files(store.path)
    )
    assert sum("symbol=" in file for file in actual.inputFiles()) == num_large_files > 0
    assert_rows(actual, expected)


def test_resume_counts_large_partitions_without_per_row_path_parsing(
    spark, store, monkeypatch
):
    monkeypatch.setattr(tables, "MOST_DISCOVERED", 12)
    monkeypatch.setattr(tables, "SMALL_FILE_BYTES", 0)
    assert "substring_index" not in get_physical_plan(store.read())
    requests = ingest.build_requests(
        spark, ["s0", "s31", "s9", "other"], end_date=january(1)
    )
    outcomes = ingest.ingest(
        requests,
        hosts.TableHost(make_df(spark, "trade_archives", [])),
        store.path,
        resume=True,
    )
    expected = [
        ("S0", "kept", 8),
        ("S31", "kept", 0),
        ("S9", "kept", 8),
        ("OTHER", "missing", 0),
    ]
    assert_rows(outcomes.select("symbol", "status", "num_trades"), expected)
