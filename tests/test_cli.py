"""End-to-end CLI tests for the three main workflows."""

import pytest

from tallymill import cli
from tallymill.sources.catalog import table_path
from tests.files import read_in_file_order
from tests.made_up import EIGHT_TRADES_CSV, Trade, make_delivery, write_tables, make_zip


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_create_sort_and_sum_packed_files(run, tmp_path):
    assert "1048576 bytes" in run(
        "create-packed", "--output", tmp_path / "random", "--size", 1 / 1024
    )
    run("sort-packed", "--input", tmp_path / "random", "--output", tmp_path / "sorted")
    stats_before, stats_after = (
        run("packed-stats", "--input", tmp_path / name, "--as-one")
        for name in ("random", "sorted")
    )
    assert stats_before == stats_after and "ok\t1048576\t262144\t" in stats_after


def test_ingest_archives_and_build_bars(run, tmp_path):
    (tmp_path / "host" / "ABC").mkdir(parents=True)
    (tmp_path / "host" / "ABC" / "ABC-trades-2025-01-01.zip").write_bytes(
        make_zip(EIGHT_TRADES_CSV)
    )
    store_path = tmp_path / "store"
    stdout = run(
        "ingest",
        "abc",
        "--source",
        tmp_path / "host",
        "--output",
        store_path,
        "--end-date",
        "2025-01-02",
    )
    assert "ABC\t2025-01-02\tmissing" in stdout and "ABC\t2\t1\t1\t0\t8" in stdout
    feed_path = table_path(
        write_tables(tmp_path, trade_feed=[make_delivery(1, Trade("ABC", 9))]),
        "trade_feed",
    )
    assert "inserted\t1" in run(
        "merge-feed",
        "--input",
        feed_path,
        "--output",
        store_path,
        "--candles",
        tmp_path / "minutes",
    )
    run(
        "candles",
        "--input",
        store_path,
        "--output",
        tmp_path / "candles",
        "--interval",
        "500ms",
        "1s",
    )
    run("roll-up", "--input", tmp_path / "candles", "--output", tmp_path / "longer")
    run(
        "discrete-trades",
        "--input",
        store_path,
        "--output",
        tmp_path / "hours",
        "--interval",
        "1h",
    )
    assert read_in_file_order(tmp_path / "longer" / "interval_ms=60000")[
        "num_trades"
    ].to_pylist() == [8, 1]
    assert read_in_file_order(tmp_path / "hours")["num_trades"].to_pylist() == [5, 4]


def test_load_analyze_and_merge_dump(run, tmp_path):
    dump_path = tmp_path / "dump.txt"
    lexicon_path = tmp_path / "lexicon.csv"
    dump_path.write_text(
        "https://example.org/a\tСтатья\t" + 6 * "Фома\n", encoding="utf-8"
    )
    lexicon_path.write_text("Фома,given\n", encoding="utf-8")
    assert "Loaded 1 articles" in run(
        "load-dump", "--input", dump_path, "--output", tmp_path / "articles"
    )
    assert "Frequent names:\n  Фома 6" in run(
        "analyze-dump", "--input", dump_path, "--lexicon", lexicon_path
    )
    assert "inserted\t1" in run(
        "merge-dump", "--input", dump_path, "--output", tmp_path / "corpus"
    )


def test_queries_and_streams_run_by_name(run, odd_tables, tmp_path):
    assert "spark" in run("query", "top_latin_word", "--input", odd_tables)
    run(
        "stream",
        "feed-board",
        "--input",
        table_path(odd_tables, "trade_feed"),
        "--output",
        tmp_path,
    )
    assert list((tmp_path / "totals").glob("layer=*"))


def test_invalid_input_path_exits_with_error_message(run, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run(
            "candles",
            "--input",
            tmp_path,
            "--output",
            tmp_path / "out",
            "--interval",
            "1s",
        )
    assert "holds no .parquet files" in capsys.readouterr().err
