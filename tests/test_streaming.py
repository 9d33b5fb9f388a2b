"""Streaming jobs match batch results with out-of-order input, multiple micro-batches and crash recovery."""

import os
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallymill.cli import STREAMING_JOBS
from tallymill.functions.times import DAY_MS, HOUR_MS
from tallymill.plans import streams as plans
from tallymill.sources.catalog import table_path
from tallymill.sources.ingest_log import IngestLog
from tallymill.sources.trade_store import trade_store
from tallymill.streaming import bars, bursts, dumps, totals
from tallymill.streaming.runner import read_stream
from tests import brute_force
from tests.comparing import assert_matches_sql, assert_rows
from tests.files import SIMULATED_CRASH_MESSAGE, list_data_files, failing_writes
from tests.made_up import NEW_YEAR_MS, Trade, make_arrow_table, make_delivery


class StreamHarness:
    """Run a streaming job on a source directory, processing one file per micro-batch."""

    def __init__(self, spark, folder, table, job):
        self.spark = spark
        self.table = table
        self.job = job
        self.folder = folder / "inbox"
        self.output = str(folder / "output")
        self.folder.mkdir()

    def deliver(self, arrow_table):
        file_index = len(list(self.folder.iterdir()))
        path = self.folder / f"{file_index}.parquet"
        pq.write_table(arrow_table, path)
        os.utime(path, (file_index + 1, file_index + 1))

    def start(self):
        return self.job(
            read_stream(self.spark, str(self.folder), self.table, files_per_batch=1),
            self.output,
        )

    def work_off(self):
        self.start().awaitTermination()


@pytest.fixture(scope="module")
def outputs(spark, odd_tables, tmp_path_factory):
    """Each job's output path after processing its edge-case table in three batches, crashing while writing the second."""
    jobs = STREAMING_JOBS | {
        "articles": (
            partial(dumps.maintain_articles, segment_lines=20_000),
            "dump_lines",
        )
    }
    harnesses = {
        name: StreamHarness(spark, tmp_path_factory.mktemp(name), table, job)
        for name, (job, table) in jobs.items()
    }

    def start_batch(batch_index):
        for harness in harnesses.values():
            arrow_table = pq.read_table(table_path(odd_tables, harness.table))
            harness.deliver(
                arrow_table[
                    batch_index
                    * arrow_table.num_rows
                    // 3 : (batch_index + 1)
                    * arrow_table.num_rows
                    // 3
                ]
            )
        return [harness.start() for harness in harnesses.values()]

    for query in start_batch(0):
        query.awaitTermination()
    with failing_writes():
        for query in start_batch(1):
            with pytest.raises(StreamingQueryException, match=SIMULATED_CRASH_MESSAGE):
                query.awaitTermination()
    for query in start_batch(2):
        query.awaitTermination()
    return {name: harness.output for name, harness in harnesses.items()}


def test_candles(spark, outputs, odd_tables):
    candles = bars.get_live_candles_table(spark, outputs["candles"])
    assert_matches_sql(
        candles.read().drop("touched"), plans.STREAM_CANDLES_SQL, odd_tables
    )


def test_discrete_trades_and_late_deliveries(spark, outputs, odd_tables):
    output_path = outputs["discrete-trades"]
    actual = (
        bars.get_live_discrete_trades_table(spark, output_path).read().drop("touched")
    )
    assert_matches_sql(actual, plans.STREAM_DISCRETE_TRADES_SQL, odd_tables)
    late_deliveries_sql = "SELECT delivery_id FROM trade_feed WHERE epoch_us(received_at) > (timestamp + 600000) * 1000"
    assert_matches_sql(
        bars.read_late_deliveries(spark, output_path).select("delivery_id"),
        late_deliveries_sql,
        odd_tables,
    )


@pytest.mark.parametrize(
    "job, read, statement",
    [
        pytest.param(job, read, statement, id=job)
        for job, read, statement in [
            ("bursts", bursts.live_bursts, plans.STREAM_TRADE_BURSTS_SQL),
            ("articles", dumps.live_articles, plans.STREAM_DUMP_ARTICLES_SQL),
            ("feed-board", totals.FEED_BOARD.read, plans.STREAM_FEED_MONITOR_SQL),
            ("word-counts", totals.WORD_COUNTS.read, plans.STREAM_WORD_COUNTS_SQL),
            ("packed-stats", totals.PACKED_STATS.read, plans.STREAM_PACKED_STATS_SQL),
        ]
    ],
)
def test_output_table_matches_reference_sql(
    spark, outputs, odd_tables, job, read, statement
):
    assert_matches_sql(read(spark, outputs[job]), statement, odd_tables)


def test_archives(spark, outputs, odd_tables):
    output_path = outputs["archives"]
    valid_archives = brute_force.get_latest_archives(
        odd_tables, only_good=True
    ).values()
    expected = [
        (archive.archive_id, *trade)
        for archive in valid_archives
        for trade in brute_force.parse_archive_trades(archive)
    ]
    assert_rows(
        trade_store(spark, output_path).read().select("archive_id", *Trade._fields),
        expected,
    )
    invalid_archives = [
        archive
        for archive in brute_force.load(odd_tables, "trade_archives")
        if brute_force.parse_archive_trades(archive) is None
    ]
    logged_failures = (
        IngestLog(spark, output_path).read().filter("finished AND error IS NOT NULL")
    )
    assert_rows(
        logged_failures.select("archive_id"),
        [(archive.archive_id,) for archive in invalid_archives],
    )


def test_earlier_delivery_in_later_batch_replaces_duplicate_from_another_day(
    spark, tmp_path
):
    harness = StreamHarness(
        spark, tmp_path, "trade_feed", bars.maintain_discrete_trades
    )
    harness.deliver(
        make_arrow_table(
            "trade_feed",
            [
                make_delivery(
                    2, Trade("ABC", 1, price=9.0, timestamp=NEW_YEAR_MS + DAY_MS)
                )
            ],
        )
    )
    harness.deliver(
        make_arrow_table(
            "trade_feed",
            [
                make_delivery(1, Trade("ABC", 1, price=5.0)),
                make_delivery(3, Trade("ABC", 1)),
            ],
        )
    )
    harness.work_off()
    actual = bars.get_live_discrete_trades_table(spark, harness.output).read()
    assert_rows(
        actual.select("open_time", "vwap_price", "num_trades"), [(NEW_YEAR_MS, 5.0, 1)]
    )


def test_late_trade_merges_bursts_across_midnight_and_replay_is_idempotent(
    spark, tmp_path
):
    midnight = NEW_YEAR_MS + DAY_MS
    harness = StreamHarness(spark, tmp_path, "trades", bursts.maintain_bursts)
    harness.deliver(
        make_arrow_table(
            "trades",
            [
                Trade("ABC", offset_ms, timestamp=midnight + offset_ms)
                for offset_ms in (-30_001, 29_999)
            ],
        )
    )
    harness.work_off()
    assert bursts.live_bursts(spark, harness.output).count() == 2
    harness.deliver(
        make_arrow_table("trades", [Trade("ABC", 0, timestamp=midnight - 1)])
    )
    harness.work_off()
    # Delete the last batch's commit file so Spark treats the batch as incomplete and replays it.
    for commit_file in (tmp_path / "output" / "_checkpoint" / "commits").glob("*1*"):
        commit_file.unlink()
    harness.work_off()
    merged_burst = ("ABC", midnight - 30_001, midnight + 29_999, 1.0, 1.0, 3.0, 3)
    assert_rows(bursts.live_bursts(spark, harness.output), [merged_burst])


def test_late_lines_extend_and_split_articles_and_attach_orphan_lines(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, "dump_lines", partial(dumps.maintain_articles, segment_lines=3)
    )
    lines = ["http://a\tА\tодин", "два", "http://b\tБ\tтри", "четыре"]
    lines += ["http://c\tВ\tпять", "шесть", "http://d\tГ\t", "семь"]
    for line_numbers in ([2, 3, 4, 6, 7], [5], [8], [1]):
        harness.deliver(
            make_arrow_table(
                "dump_lines",
                [("dump", line_no, lines[line_no - 1]) for line_no in line_numbers],
            )
        )
    harness.work_off()
    expected = [(1, "один\nдва"), (3, "три\nчетыре"), (5, "пять\nшесть"), (7, "\nсемь")]
    assert_rows(
        dumps.live_articles(spark, harness.output).select("line_no", "content"),
        expected,
    )


def test_late_trade_skips_unaffected_hourly_partitions_and_log_is_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(bars, "BATCHES_PER_COMPACTION", 3)
    harness = StreamHarness(spark, tmp_path, "trades", bars.maintain_candles)
    for batch_index, hours in enumerate([(0, 5, 9), (0, 9), (0, 9)]):
        trades = [
            Trade(
                "ABC", 10 * hour + batch_index, timestamp=NEW_YEAR_MS + hour * HOUR_MS
            )
            for hour in hours
        ]
        harness.deliver(make_arrow_table("trades", trades))
        harness.work_off()
        # Corrupt this hourly partition so the next batch fails if it reads it.
        for file in list_data_files(harness.output, "trades/*/hour=5"):
            file.write_text("deliberately broken")
    assert_rows(
        bars.get_live_candles_table(spark, harness.output).read().select("num_trades"),
        [(3,), (1,), (3,)],
    )
    assert len(list_data_files(harness.output, "trades/*/hour=*")) == 3
