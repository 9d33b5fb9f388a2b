"""Tests for fetching, extracting and storing trade archives, and for loading plain CSV files."""

import io
from pathlib import Path
from urllib.error import HTTPError

import pytest

from tallymill.functions.times import DAY_MS
from tallymill.jobs import csv_files, ingest
from tallymill.jobs.bars import build_candles, build_discrete_trades
from tallymill.operators.market.sequences import detect_price_spikes
from tallymill.plans import ingest as plans
from tallymill.plans.steps import zip_csv_scan
from tallymill.plans.streams import stream_archive_ingest
from tallymill.scratch import CHECKPOINT_SETTING
from tallymill.sources import hosts, zips
from tallymill.sources.ingest_log import IngestLog
from tallymill.sources.trade_store import (
    read_trades,
    trade_store,
    overwrite_daily_partitions,
)
from tests import brute_force
from tests.brute_force import (
    parse_archive_trades,
    get_requested_days,
    group_by,
    load,
    get_latest_archives,
)
from tests.comparing import assert_rows, collect_rows
from tests.files import list_data_files, dying_in_write
from tests.made_up import (
    EIGHT_TRADES_CSV,
    NEW_YEAR_MS,
    Trade,
    make_archive,
    make_df,
    january,
    make_zip_with_bad_checksum,
    make_zip,
)


def _get_all_requested_days(tables):
    return {
        day
        for request in load(tables, "ingest_requests")
        for day in get_requested_days(request)
    }


def _compute_expected_outcome(latest_archives, day):
    trades = (
        parse_archive_trades(latest_archives[day]) if day in latest_archives else None
    )
    return (
        "missing"
        if day not in latest_archives
        else "failed" if trades is None else "loaded"
    ), len(trades or [])


def _compute_expected_lines(tables):
    expected = []
    for archive in load(tables, "trade_archives"):
        member_name, lines = brute_force.read_first_member(archive.payload) or (
            None,
            [],
        )
        line_rows = [
            (archive.archive_id, line_no, "ok", member_name, line)
            for line_no, line in enumerate(lines, 1)
        ]
        expected += line_rows or [
            (
                archive.archive_id,
                0,
                "empty" if member_name else "unreadable",
                member_name,
                None,
            )
        ]
    return expected


@pytest.mark.query(run=plans.archive_lines_scan)
def test_archive_lines_scan_reads_all_archives(result, tables):
    assert_rows(result, _compute_expected_lines(tables))


@pytest.mark.query(run=zip_csv_scan)
def test_zip_csv_scan_reads_latest_archives(result, tables):
    day_by_archive_id = {
        archive.archive_id: day for day, archive in get_latest_archives(tables).items()
    }
    expected = [
        (*day_by_archive_id[row[0]], row[1], row[4])
        for row in _compute_expected_lines(tables)
        if row[0] in day_by_archive_id and row[2] == "ok"
    ]
    assert_rows(result, expected)


@pytest.mark.query(run=plans.archive_ingest)
def test_ingest_stores_requested_days_with_valid_archives(result, tables):
    requested_days = _get_all_requested_days(tables)
    expected = [
        (*day, *trade[1:])
        for day, archive in get_latest_archives(tables).items()
        if day in requested_days
        for trade in parse_archive_trades(archive) or []
    ]
    assert_rows(result, expected)


@pytest.mark.query(run=plans.archive_ingest_report)
def test_report_counts_outcomes_independently_per_request(result, tables):
    latest_archives = get_latest_archives(tables)
    expected = []
    for request in load(tables, "ingest_requests"):
        outcomes = [
            _compute_expected_outcome(latest_archives, day)
            for day in get_requested_days(request)
        ]
        status_counts = (
            sum(status == target_status for status, _ in outcomes)
            for target_status in ("loaded", "missing", "failed")
        )
        num_trades = sum(count for _, count in outcomes)
        expected.append(
            (
                request.request_id,
                request.symbol.upper(),
                len(outcomes),
                *status_counts,
                num_trades,
            )
        )
    assert_rows(result, expected)


@pytest.mark.query(run=plans.archive_ingest_resume)
def test_resume_keeps_stored_days(result, tables):
    stored_by_day = group_by(brute_force.load_trades(tables), brute_force.day_of)
    latest_archives = get_latest_archives(tables)
    expected = [
        (
            (*day, "kept", len(stored_by_day[day]))
            if day in stored_by_day
            else (*day, *_compute_expected_outcome(latest_archives, day))
        )
        for day in _get_all_requested_days(tables)
    ]
    assert_rows(result, expected)


@pytest.mark.query(run=plans.archive_reload_merge)
def test_reload_keeps_latest_valid_version_per_day(result, tables):
    stored_by_day = group_by(brute_force.load_trades(tables), brute_force.day_of)
    version_by_day = {day: (None, trades) for day, trades in stored_by_day.items()}
    version_by_day |= {
        day: (archive.archive_id, parse_archive_trades(archive))
        for day, archive in get_latest_archives(tables, True).items()
    }
    expected = []
    for day, (archive_id, trades) in version_by_day.items():
        ids = [trade.trade_id for trade in trades if trade.trade_id is not None]
        quantity = sum(
            (
                trade.quantity
                for trade in trades
                if brute_force.is_finite(trade.quantity)
            ),
            0.0,
        )
        expected += (
            [(*day, archive_id, len(trades), min(ids), max(ids), quantity)]
            if trades
            else []
        )
    assert_rows(result, expected)


@pytest.mark.query(run=stream_archive_ingest)
def test_streaming_ingest_keeps_latest_valid_version_per_day(result, tables):
    valid_archives = get_latest_archives(tables, only_good=True)
    expected = [
        (*day, archive.archive_id, *trade[1:])
        for day, archive in valid_archives.items()
        for trade in parse_archive_trades(archive)
    ]
    assert_rows(result, expected)


@pytest.mark.query(run=plans.archives_to_candles)
def test_archives_are_aggregated_into_candles(result, tables):
    trades = (
        trade
        for archive in get_latest_archives(tables).values()
        for trade in parse_archive_trades(archive) or []
    )
    complete_trades = (
        trade
        for trade in trades
        if None not in (trade.trade_id, trade.price, trade.quantity, trade.timestamp)
    )
    trades_by_second = group_by(
        complete_trades, lambda trade: (trade.symbol, trade.timestamp // 1000 * 1000)
    )
    expected = []
    for key, candle_trades in trades_by_second.items():
        prices = [
            price
            for *_, price in sorted(
                (trade.timestamp, trade.trade_id, trade.price)
                for trade in candle_trades
            )
        ]
        volume = sum(trade.quantity for trade in candle_trades)
        expected.append(
            (*key, prices[0], max(prices), min(prices), prices[-1], volume, len(prices))
        )
    assert_rows(result.drop_columns("random"), expected)
    assert all(
        row.random in {trade.price for trade in trades_by_second[row[:2]]}
        for row in collect_rows(result)
    )


@pytest.mark.query(run=plans.archive_store_reconcile)
def test_reconciliation_counts_missing_extra_and_changed_trades(result, tables):
    stored_by_day = group_by(brute_force.load_trades(tables), brute_force.day_of)
    symbols = {symbol for symbol, _ in stored_by_day}
    expected = []

    def index_by_trade_id(trades):
        groups = group_by(
            (trade for trade in trades if trade.trade_id is not None),
            lambda trade: trade.trade_id,
        )
        return {
            key: {(trade.price, trade.quantity, trade.timestamp) for trade in group}
            for key, group in groups.items()
        }

    for day, archive in get_latest_archives(tables).items():
        if (
            archive.symbol in symbols
            and (archived_trades := parse_archive_trades(archive)) is not None
        ):
            archived_by_id, stored_by_id = index_by_trade_id(
                archived_trades
            ), index_by_trade_id(stored_by_day[day])
            match_flags = [
                archived_by_id[key] == stored_by_id[key]
                for key in archived_by_id.keys() & stored_by_id.keys()
            ]
            expected.append(
                (
                    *day,
                    len(archived_by_id) - len(match_flags),
                    len(stored_by_id) - len(match_flags),
                    match_flags.count(False),
                    match_flags.count(True),
                )
            )
    assert_rows(result, expected)


def test_multi_block_members_preserve_lines_and_are_checksummed_first(
    spark, monkeypatch
):
    monkeypatch.setattr(zips, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(zips, "BATCH_CHARACTERS", 12_000)
    lines = [f"строка {number}" * (number % 3) for number in range(3000)] + [
        "1" * 20_000
    ]
    text = "\r\n".join(lines)
    archives = [
        make_archive(1, "A", 1, make_zip(text)),
        make_archive(2, "A", 2, make_zip_with_bad_checksum(text)),
    ]
    actual = zips.read_member_lines(
        make_df(spark, "trade_archives", archives), ["archive_id"]
    )
    expected = [(1, line_no, "ok", line) for line_no, line in enumerate(lines, 1)] + [
        (2, 0, "unreadable", None)
    ]
    assert_rows(actual.select("archive_id", "line_no", "status", "line"), expected)


def test_storage_error_fails_task_instead_of_marking_archive_corrupt(monkeypatch):
    class FailingStream(io.BytesIO):
        def read(self, size=None):
            raise OSError("connection reset")

    monkeypatch.setattr(
        zips, "open_input", lambda _: FailingStream(make_zip(EIGHT_TRADES_CSV))
    )
    with pytest.raises(zips.StorageError, match="connection reset"):
        list(
            zips._iter_member_blocks(
                "store://archive.zip", zips.CorruptArchivePolicy.APPEND
            )
        )


def test_archive_to_bars_pipeline_tolerates_empty_fields_and_non_parquet_files(
    spark, tmp_path, caplog
):
    lines = [
        f"{trade_id},{9 if trade_id == 3 else 1},1,1,{NEW_YEAR_MS + trade_id},True,True"
        for trade_id in range(7)
    ]
    lines += [
        "7,1,1,1,,True,True",
        f",1,1,1,{NEW_YEAR_MS},True,True",
        f"8,,,,{NEW_YEAR_MS},,",
    ]
    store_path = str(tmp_path / "store")
    ingest.reload_archives(
        make_df(
            spark,
            "trade_archives",
            [make_archive(1, "A", 1, make_zip("\n".join(lines)))],
        ),
        store_path,
    )
    (tmp_path / "store/symbol=A/trade_date=2025-01-01/notes.txt").write_text(
        "not Parquet"
    )
    candles = build_candles(spark, store_path, str(tmp_path / "candles"), "1s")
    assert_rows(
        candles.select("open_time", "high", "num_trades"), [(NEW_YEAR_MS, 9.0, 8)]
    )
    assert "Setting aside 2 trades" in caplog.text
    side_bars = build_discrete_trades(spark, store_path, str(tmp_path / "sides"), "1s")
    assert_rows(
        side_bars.select("open_time", "side", "num_trades"),
        [(NEW_YEAR_MS, "sell", 7), (NEW_YEAR_MS, "buy", 1)],
    )
    assert_rows(
        detect_price_spikes(read_trades(spark, store_path)).select(
            "trade_id", "direction"
        ),
        [(3, "up")],
    )


class TestFolderHost:
    """Four days: a good archive, none, a file that is no archive, and an archive with a second member."""

    @pytest.fixture(autouse=True)
    def host(self, spark, tmp_path):
        self.spark, self.store, self.folder = (
            spark,
            tmp_path / "store",
            tmp_path / "the host",
        )
        (self.folder / "ABC").mkdir(parents=True)
        self.publish(1, make_zip(EIGHT_TRADES_CSV))
        self.publish(3, b"not an archive")
        self.publish(4, make_zip("9,1,1,1,5,True,True", "ignored"))

    def publish(self, day, payload):
        (self.folder / "ABC" / f"ABC-trades-{january(day)}.zip").write_bytes(payload)

    def run(self, first=None, last=4, **options):
        requests = ingest.build_requests(
            self.spark, ["abc"], first and january(first), january(last)
        )
        outcomes = ingest.ingest(
            requests,
            hosts.open_host(self.spark, str(self.folder)),
            str(self.store),
            **options,
        )
        return [row.status for row in outcomes.orderBy("trade_date").collect()]

    def stored(self):
        return dict(
            collect_rows(
                trade_store(self.spark, str(self.store))
                .read()
                .groupBy("trade_date")
                .count()
            )
        )

    def test_failures_are_logged_and_isolated_and_leave_no_temp_files(self):
        assert self.run() == ["loaded", "missing", "failed", "loaded"]
        assert self.stored() == {january(1): 8, january(4): 1}
        errors = dict(
            collect_rows(
                IngestLog(self.spark, str(self.store))
                .read()
                .select("trade_date", "error")
            )
        )
        assert (
            "ABC-trades-2025-01-02.zip" in errors[january(2)]
            and "not a zip file" in errors[january(3)]
        )
        checkpoint_dir = Path(self.spark.conf.get(CHECKPOINT_SETTING))
        assert not [
            *checkpoint_dir.glob("*/ingest-*"),
            *self.store.rglob("*.zip"),
            *self.store.rglob("*.csv"),
        ]

    def test_rerun_overwrites_only_requested_partitions(self):
        self.run()
        first_day_files = list_data_files(self.store, "*/trade_date=2025-01-01")
        self.publish(4, make_zip(EIGHT_TRADES_CSV))
        assert self.run(first=4) == ["loaded"]
        assert self.stored() == {january(1): 8, january(4): 8}
        assert list_data_files(self.store, "*/trade_date=2025-01-01") == first_day_files

    def test_resume_retries_only_missing_and_failed_days(self):
        self.run(resume=True)
        files_before = list_data_files(self.store)
        self.publish(1, b"would fail if it were fetched")
        self.publish(2, make_zip(""))
        self.publish(3, make_zip(EIGHT_TRADES_CSV))
        assert self.run(resume=True) == ["kept", "loaded", "loaded", "kept"]
        assert files_before < list_data_files(self.store)
        assert self.run(resume=True) == 4 * ["kept"]

    def test_resume_reloads_partially_written_partition(self):
        with dying_in_write():
            self.run(last=1)
        assert self.stored() == {january(1): 1}
        assert self.run(last=1, resume=True) == ["loaded"]
        assert self.stored() == {january(1): 8}

    def test_mirror_writes_only_exact_copies(self, tmp_path):
        requests = ingest.build_requests(
            self.spark, ["abc", "../abc"], end_date=january(4)
        )
        report = ingest.mirror_archives(
            requests,
            hosts.open_host(self.spark, str(self.folder)),
            str(tmp_path / "copy"),
        )
        assert report.filter("NOT fetched AND error IS NOT NULL").count() == 5
        mirrored_files = {
            file.name: file.read_bytes()
            for file in (tmp_path / "copy").iterdir()
            if file.is_file()
        }
        assert mirrored_files == {
            file.name: file.read_bytes() for file in (self.folder / "ABC").iterdir()
        }


class _FakeResponse(io.BytesIO):
    """Fake HTTP response with ``length`` bytes still expected at EOF."""

    def __init__(self, body, length):
        super().__init__(body)
        self.length = length


@pytest.mark.parametrize(
    "answer, missing, error",
    [
        (_FakeResponse(b"whole", 0), False, None),
        (_FakeResponse(b"cut sh", 3), False, "IncompleteRead"),
        (HTTPError("", 404, "Not Found", None, None), True, "HTTPError"),
        (HTTPError("", 503, "Unavailable", None, None), False, "HTTPError"),
        (TimeoutError("timed out"), False, "TimeoutError"),
    ],
)
def test_http_failures_are_classified_and_leave_no_partial_file(
    tmp_path, monkeypatch, answer, missing, error
):
    def fake_urlopen(url, timeout):
        if isinstance(answer, Exception):
            raise answer
        return answer

    monkeypatch.setattr(hosts, "urlopen", fake_urlopen)
    result = hosts._fetch_archive(
        {"file_name": "a.zip", "url": "https://archive.example/a.zip"},
        f"file:{tmp_path}",
    )
    assert (result["missing"], result.get("error", "").partition(":")[0] or None) == (
        missing,
        error,
    )
    assert [file.name for file in tmp_path.iterdir()] == ([] if error else ["a.zip"])


def test_reload_is_idempotent_order_independent_and_preserves_other_partitions(
    spark, tmp_path
):
    store = trade_store(spark, str(tmp_path))
    initial_trades = [
        Trade("ABC", day, timestamp=NEW_YEAR_MS + day * DAY_MS) for day in range(3)
    ]
    overwrite_daily_partitions(make_df(spark, "trades", initial_trades), store)
    third_day_files = list_data_files(tmp_path, "*/trade_date=2025-01-03")
    newer_archives = [
        make_archive(5, "ABC", 1, make_zip(EIGHT_TRADES_CSV)),
        make_archive(6, "ABC", 2, make_zip("")),
        make_archive(7, "ABC", 3, None),
    ]
    older_archives = [
        make_archive(1, "ABC", 1, make_zip("1,1,1,1,1,,")),
        make_archive(2, "ABC", 2, make_zip(EIGHT_TRADES_CSV)),
    ]

    def reload(archives):
        outcomes = ingest.reload_archives(
            make_df(spark, "trade_archives", archives), store.path
        )
        return [row.status for row in outcomes.orderBy("archive_id").collect()]

    with dying_in_write():
        reload(newer_archives)
    assert reload(newer_archives) == ["loaded", "loaded", "failed"]
    files = list_data_files(tmp_path)
    assert reload(older_archives + newer_archives) == 4 * ["superseded"] + ["failed"]
    assert list_data_files(tmp_path) == files > third_day_files
    assert_rows(
        store.read().groupBy("trade_date", "archive_id").count(),
        [(january(1), 5, 8), (january(3), None, 1)],
    )


def test_csv_load_quarantines_malformed_lines(spark, tmp_path):
    source_dir = tmp_path / "csv"
    source_dir.mkdir()
    (source_dir / "abc-trades-2025-01-01.csv").write_text(
        f"a,b,c,d,e,f,g\n{EIGHT_TRADES_CSV}\n1,2\n9,,1,1,1,,\n"
    )
    for _ in range(2):
        load_result = csv_files.load_csv(spark, str(source_dir), str(tmp_path / "out"))
    assert load_result.trades.filter("symbol = 'ABC'").count() == 9
    expected = [(1, "bad_value", "a,b,c,d,e,f,g"), (11, "field_count", "1,2")]
    assert_rows(load_result.quarantine.select("line_no", "status", "line"), expected)
    bars_result = csv_files.csv_to_bars(spark, str(source_dir), str(tmp_path / "bars"))
    assert bars_result.skipped_lines == 4
    assert_rows(
        bars_result.bars.select("side", "num_trades"), [("buy", 4), ("sell", 4)]
    )
