"""Stores with many small daily partitions avoid single-threaded per-partition work."""

from pathlib import Path

import pytest

from tallymill.jobs import ingest
from tallymill.operators.market.archives import build_manifest
from tallymill.sources import hosts
from tallymill.sources.trade_store import (
    read_trades,
    trade_store,
    overwrite_daily_partitions,
)
from tallymill.streaming.archives import ingest_published
from tallymill.streaming.runner import read_stream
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

CSV_BY_DAY = {1: EIGHT_TRADES_CSV, 2: EIGHT_TRADES_CSV, 3: ""}
DAILY_ROW_COUNTS = [(january(1), 8), (january(2), 8)]


def _make_archives_df(spark):
    return make_df(
        spark,
        "trade_archives",
        [
            make_archive(day, "ABC", day, make_zip(csv_text))
            for day, csv_text in CSV_BY_DAY.items()
        ],
    )


def _make_requests_df(spark):
    return ingest.build_requests(spark, ["abc"], end_date=january(3))


def _count_rows_by_day(spark, store_path: Path):
    return trade_store(spark, str(store_path)).read().groupBy("trade_date").count()


def _get_committed_days(store_path: Path) -> set[str]:
    """Return the date partitions written through Spark's commit protocol, identified by their checksum files."""
    return {file.parent.name for file in store_path.glob("symbol=*/*/.*.crc")}


def test_new_small_partitions_bypass_commit_and_rerun_overwrites_them(spark, tmp_path):
    for num_committed in (0, 3):
        ingest.ingest(
            _make_requests_df(spark),
            hosts.TableHost(_make_archives_df(spark)),
            str(tmp_path),
        )
        assert (
            len(list_data_files(tmp_path)) == 3
            and len(_get_committed_days(tmp_path)) == num_committed
        )
        assert_rows(_count_rows_by_day(spark, tmp_path), DAILY_ROW_COUNTS)


def test_partition_values_parsed_from_paths_still_allow_pruning(
    spark, tmp_path, monkeypatch
):
    trades = [
        Trade(symbol, 1)
        for symbol in ("ABC", "", "007", "A/B", "A B+C", "50%2F", "A=B", "UNREAD")
    ]
    store = trade_store(spark, str(tmp_path / "the store"))
    overwrite_daily_partitions(make_df(spark, "trades", trades), store)
    # Corrupt this partition so the read fails unless it is skipped.
    for file in list_data_files(store.path, "symbol=UNREAD"):
        file.write_text("deliberately broken")
    monkeypatch.setattr("tallymill.sources.tables.MOST_DISCOVERED", 2)
    actual = store.read().filter("symbol != 'UNREAD'").select("symbol", "trade_date")
    assert "PartitionFilters: []" in get_physical_plan(actual)
    assert_rows(actual, [(trade.symbol, january(1)) for trade in trades[:-1]])


def test_many_small_partitions_are_scanned_only_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallymill.sources.trade_store.MANY_DAYS", 2)
    ingest.reload_archives(_make_archives_df(spark), str(tmp_path))
    trades = read_trades(spark, str(tmp_path))
    # Corrupt the files so that a second scan would fail.
    for file in list_data_files(tmp_path):
        file.write_text("deliberately broken")
    assert_rows(trades.groupBy("trade_date").count(), DAILY_ROW_COUNTS)


def test_partitions_from_directory_host_bypass_commit(spark, tmp_path):
    host_path = tmp_path / "host"
    store_path = tmp_path / "store"
    (host_path / "ABC").mkdir(parents=True)
    for day, csv_text in CSV_BY_DAY.items():
        (host_path / "ABC" / f"ABC-trades-{january(day)}.zip").write_bytes(
            make_zip(csv_text)
        )
    ingest.ingest(
        _make_requests_df(spark),
        hosts.open_host(spark, str(host_path)),
        str(store_path),
    )
    assert not _get_committed_days(store_path)
    assert_rows(_count_rows_by_day(spark, store_path), DAILY_ROW_COUNTS)


def test_streamed_partitions_bypass_commit_across_arrow_batches(
    spark, tmp_path, configure
):
    source_path = str(tmp_path / "published")
    store_path = tmp_path / "store"
    _make_archives_df(spark).write.parquet(source_path)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})
    ingest_published(
        read_stream(spark, source_path, "trade_archives"), str(store_path)
    ).awaitTermination()
    assert len(list_data_files(store_path)) == 3 and not _get_committed_days(store_path)
    assert_rows(_count_rows_by_day(spark, store_path), DAILY_ROW_COUNTS)


def test_reload_commits_only_overwritten_partitions(spark, tmp_path):
    overwrite_daily_partitions(
        make_df(spark, "trades", [Trade("ABC", 99)]), trade_store(spark, str(tmp_path))
    )
    ingest.reload_archives(_make_archives_df(spark), str(tmp_path))
    assert _get_committed_days(tmp_path) == {"trade_date=2025-01-01"}
    assert_rows(_count_rows_by_day(spark, tmp_path), DAILY_ROW_COUNTS)


def test_large_partition_is_split_across_tasks_and_fully_committed(spark, tmp_path):
    csv_text = "\n".join(f"{index},1,1,1,{index},True,True" for index in range(300_000))
    large_archive_df = make_df(
        spark, "trade_archives", [make_archive(4, "ABC", 4, make_zip(csv_text))]
    )
    ingest.reload_archives(
        _make_archives_df(spark).union(large_archive_df), str(tmp_path)
    )
    assert _get_committed_days(tmp_path) == {"trade_date=2025-01-04"}
    assert_rows(
        _count_rows_by_day(spark, tmp_path), [*DAILY_ROW_COUNTS, (january(4), 300_000)]
    )


def test_resume_adds_small_partitions_without_commit(spark, tmp_path):
    overwrite_daily_partitions(
        make_df(spark, "trades", [Trade("ABC", 99)]), trade_store(spark, str(tmp_path))
    )
    ingest.ingest(
        _make_requests_df(spark),
        hosts.TableHost(_make_archives_df(spark)),
        str(tmp_path),
        resume=True,
    )
    assert _get_committed_days(tmp_path) == {"trade_date=2025-01-01"}
    assert_rows(_count_rows_by_day(spark, tmp_path), [(january(1), 1), (january(2), 8)])


def test_small_fetched_archives_are_distributed_across_all_cores(spark, tmp_path):
    (tmp_path / "host/ABC").mkdir(parents=True)
    for day in range(1, 21):
        (tmp_path / f"host/ABC/ABC-trades-{january(day)}.zip").write_bytes(
            make_zip(EIGHT_TRADES_CSV)
        )
    host = hosts.open_host(spark, str(tmp_path / "host"))
    manifest = build_manifest(
        ingest.build_requests(spark, ["abc"], end_date=january(20)), host.base_url
    )
    fetched_df = host.fetch(manifest, str(tmp_path / "work"))
    assert fetched_df.count() == 20
    assert fetched_df.rdd.getNumPartitions() == min(
        spark.sparkContext.defaultParallelism, 20
    )


@pytest.mark.parametrize(
    "busy_trades, committed",
    [(3, {"symbol=A%2FB"}), (60, {"symbol=A%2FB", "symbol=BUSY"})],
)
def test_new_store_commits_only_large_or_path_escaped_partitions(
    spark, tmp_path, monkeypatch, busy_trades, committed
):
    monkeypatch.setattr("tallymill.sources.tables.MIN_FILE_ROWS", 50)
    low_volume_trades = [
        Trade(symbol, 1) for symbol in ("A/B", *(f"S{index}" for index in range(210)))
    ]
    trades = make_df(
        spark,
        "trades",
        [
            *low_volume_trades,
            *low_volume_trades,
            *(Trade("BUSY", trade_id) for trade_id in range(busy_trades)),
        ],
    )
    overwrite_daily_partitions(trades, store := trade_store(spark, str(tmp_path)))
    assert {
        file.parents[1].name for file in tmp_path.glob("symbol=*/*/.*.crc")
    } == committed
    assert len(list_data_files(tmp_path, "symbol=S*")) == 210
    assert_rows(store.read().select(*trades.columns), collect_rows(trades))
