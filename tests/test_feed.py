"""Tests for merging the trade feed into a trade store and its candle table."""

import os
import re

import pytest

from tallymill.functions.times import DAY_MS
from tallymill.jobs import feed
from tallymill.jobs.bar_tables import candle_table
from tallymill.plans import store as plans
from tallymill.plans.store import CANDLES_INCREMENTAL_MERGE_SQL, TRADES_UPSERT_SQL
from tallymill.sources.catalog import read_table
from tallymill.sources.trade_store import (
    BY_DAY,
    BY_DAY_AND_BUCKET,
    BY_SYMBOL_AND_DAY,
    with_layout_columns,
    trade_store,
    overwrite_daily_partitions,
)
from tests.comparing import assert_matches_sql, assert_rows
from tests.files import list_data_files, dying_in_write
from tests.made_up import NEW_YEAR_MS, Trade, make_delivery, make_df
from tests.running import get_physical_plan, run_queries

STORED_TRADES = [
    Trade("ABC", trade_id, timestamp=NEW_YEAR_MS + day * DAY_MS)
    for trade_id, day in enumerate([0, 0, 1, 2], 1)
]
# Trade 3, the only row in its daily partition, moves to the previous day; trade 5 is an insert.
FEED = [
    make_delivery(1, Trade("ABC", 3, price=9.0)),
    make_delivery(2, Trade("ABC", 3, price=2.0)),
    make_delivery(3, Trade("ABC", 5)),
]
MERGED_TRADES = [
    *STORED_TRADES[:2],
    Trade("ABC", 3, price=2.0),
    STORED_TRADES[3],
    Trade("ABC", 5),
]
CANDLES = [
    ("ABC", NEW_YEAR_MS, 1.0, 2.0, 1.0, 1.0, 4.0, 4, True),
    ("ABC", NEW_YEAR_MS + 2 * DAY_MS, 1.0, 1.0, 1.0, 1.0, 1.0, 1, False),
]


def _set_up_tables(spark, base_dir, layout=BY_DAY):
    store = trade_store(spark, str(base_dir / "trades"), layout)
    candles = candle_table(spark, str(base_dir / "candles"))
    overwrite_daily_partitions(make_df(spark, "trades", STORED_TRADES), store)
    candles.fill(store.read())
    return store, candles


@pytest.mark.parametrize("layout", [BY_DAY, BY_DAY_AND_BUCKET, BY_SYMBOL_AND_DAY])
def test_timestamp_update_moves_trade_without_rewriting_other_partitions(
    spark, tmp_path, layout
):
    store, candles = _set_up_tables(spark, tmp_path, layout)
    third_day_files = list_data_files(tmp_path, "**/trade_date=2025-01-03")
    changes = feed.merge_feed(make_df(spark, "trade_feed", FEED), store, candles)
    assert_rows(changes.select("trade_id", "change"), [(3, "updated"), (5, "inserted")])
    assert_rows(store.read().select(*Trade._fields), MERGED_TRADES)
    assert_rows(candles.read(), CANDLES)
    files = list_data_files(tmp_path, "*/*=*")
    assert len(third_day_files) == 2 and third_day_files < files

    assert feed.merge_feed(make_df(spark, "trade_feed", FEED), store, candles).isEmpty()
    assert list_data_files(tmp_path, "*/*=*") == files


@pytest.mark.parametrize(
    "failing_write", [1, 2, 3], ids=["id spans", "candles", "trades"]
)
def test_retrying_interrupted_merge_loses_no_data(spark, tmp_path, failing_write):
    store, candles = _set_up_tables(spark, tmp_path)
    with dying_in_write(failing_write):
        feed.merge_feed(make_df(spark, "trade_feed", FEED), store, candles)
    feed.merge_feed(make_df(spark, "trade_feed", FEED), store, candles)
    assert_rows(store.read().select(*Trade._fields), MERGED_TRADES)
    assert_rows(candles.read(), CANDLES)


def test_out_of_order_batches_match_single_merge(spark, odd_tables, tmp_path):
    store = feed.initialize_store(
        read_table(spark, odd_tables, "trades"), str(tmp_path / "trades")
    )
    candles = candle_table(spark, str(tmp_path / "candles"))
    candles.fill(store.read())
    for batch_filter in ("delivery_id >= 90", "delivery_id < 110"):
        feed.merge_feed(
            read_table(spark, odd_tables, "trade_feed").filter(batch_filter),
            store,
            candles,
        )
    expected_trades_sql = f"SELECT * EXCLUDE (change) FROM ({TRADES_UPSERT_SQL})"
    assert_matches_sql(
        store.read().select(*Trade._fields), expected_trades_sql, odd_tables
    )
    expected_candles_sql = (
        f"SELECT * EXCLUDE (touched) FROM ({CANDLES_INCREMENTAL_MERGE_SQL})"
    )
    assert_matches_sql(candles.read().drop("touched"), expected_candles_sql, odd_tables)


def test_store_rejects_mismatched_partition_layout(spark, tmp_path):
    store, _ = _set_up_tables(spark, tmp_path)
    with pytest.raises(ValueError, match="laid out by trade_date"):
        trade_store(spark, store.path, BY_SYMBOL_AND_DAY)


def test_subsequent_merge_does_not_read_other_days_or_rewrite_other_symbols(
    spark, tmp_path
):
    store = feed.initialize_store(
        make_df(spark, "trades", [*STORED_TRADES, Trade("XYZ", 1)]), str(tmp_path)
    )
    for delivery_id in (1, 2):
        feed.merge_feed(
            make_df(
                spark,
                "trade_feed",
                [make_delivery(delivery_id, Trade("ABC", 1, price=5.0))],
            ),
            store,
        )
    # Corrupt the other daily partitions so that reading them would fail the merge.
    for file in list_data_files(tmp_path, "trade_date=2025-01-0[23]"):
        original_stat = file.stat()
        file.write_text("deliberately broken")
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    files_before = list_data_files(tmp_path)
    changes = feed.merge_feed(
        make_df(spark, "trade_feed", [make_delivery(3, Trade("ABC", 2, price=7.0))]),
        store,
    )
    assert_rows(changes.select("change"), [("updated",)])
    assert len(files_before) == 4 and len(files_before - list_data_files(tmp_path)) == 1


def test_merge_scans_restored_partitions_with_old_mtimes(spark, tmp_path):
    store = feed.initialize_store(
        make_df(spark, "trades", STORED_TRADES[:2]), str(tmp_path)
    )
    feed.merge_feed(
        make_df(spark, "trade_feed", [make_delivery(0, STORED_TRADES[0])]), store
    )
    overwrite_daily_partitions(make_df(spark, "trades", STORED_TRADES[2:]), store)
    for file in list_data_files(tmp_path, "trade_date=2025-01-0[23]"):
        os.utime(file, (1_000, 1_000))
    changes = feed.merge_feed(make_df(spark, "trade_feed", FEED), store)
    assert_rows(changes.select("trade_id", "change"), [(3, "updated"), (5, "inserted")])
    assert_rows(store.read().select(*Trade._fields), MERGED_TRADES)


@pytest.mark.query(run=plans.candles_incremental_merge)
def test_bars_are_rebuilt_from_trade_id_stripes(finished):
    assert any("_stripe" in plan for plan in finished.written_plans)


def test_initialize_store_shuffles_trades_once(spark, tmp_path):
    def initialize(session, _tables):
        return (
            feed.initialize_store(
                make_df(session, "trades", 2 * STORED_TRADES), str(tmp_path)
            )
            .read()
            .select(*Trade._fields)
        )

    query_run = run_queries(spark, "", [initialize])[initialize].result()
    assert [plan.count("Exchange ") for plan in query_run.written_plans] == [1]
    assert_rows(query_run.rows, STORED_TRADES)


@pytest.mark.query(run=plans.trades_upsert)
def test_upsert_joins_only_feed_rows_with_changes(finished):
    assert (
        "Union" in finished.plan.partition("Join")[0]
        and "isnotnull(delivery_id" in finished.plan
    )


def test_merged_trades_are_computed_once_for_store_and_bars(spark, tmp_path):
    store, candles = _set_up_tables(spark, tmp_path, BY_DAY_AND_BUCKET)

    def merge(session, _tables):
        feed.merge_feed(make_df(session, "trade_feed", FEED), store, candles)
        return candles.read()

    query_run = run_queries(spark, "", [merge])[merge].result()
    assert (
        len(
            re.findall(
                r"Join \[symbol#\d+, trade_id#.*LeftAnti",
                "\n".join(query_run.written_plans),
            )
        )
        == 1
    )
    assert_rows(query_run.rows, CANDLES)


def test_read_partitions_prunes_buckets_without_join(spark, tmp_path):
    xyz_trades = [trade._replace(symbol="XYZ") for trade in STORED_TRADES]
    store = feed.initialize_store(
        make_df(spark, "trades", [*STORED_TRADES, *xyz_trades]), str(tmp_path)
    )
    actual = store.read_partitions(
        with_layout_columns(
            make_df(spark, "trades", [STORED_TRADES[0], xyz_trades[2]]),
            BY_DAY_AND_BUCKET,
        )
    )
    assert "Join" not in get_physical_plan(actual)
    assert_rows(actual.select(*Trade._fields), [*STORED_TRADES[:2], xyz_trades[2]])


def test_failed_bar_write_leaves_store_and_journal_unchanged(spark, tmp_path):
    store, candles = _set_up_tables(spark, tmp_path)
    files_before = list_data_files(store.path)
    with dying_in_write(2):
        feed.merge_feed(make_df(spark, "trade_feed", FEED), store, candles)
    assert list_data_files(store.path) == files_before and not list_data_files(
        store.path, "_journal"
    )


def test_merge_creates_missing_store_and_bar_table(spark, tmp_path):
    store = trade_store(spark, str(tmp_path / "trades"), BY_DAY_AND_BUCKET)
    candles = candle_table(spark, str(tmp_path / "candles"))
    feed.merge_feed(make_df(spark, "trade_feed", FEED), store, candles)
    assert_rows(
        store.read().select(*Trade._fields), [MERGED_TRADES[2], MERGED_TRADES[4]]
    )
    assert_rows(
        candles.read(), [("ABC", NEW_YEAR_MS, 2.0, 2.0, 1.0, 1.0, 2.0, 2, True)]
    )


def test_merge_deduplicates_and_never_matches_null_symbols(spark, tmp_path):
    null_symbol_trade = Trade(None, 1)
    null_price_trade = Trade("", 1, price=None)
    store = feed.initialize_store(
        make_df(spark, "trades", 2 * [*STORED_TRADES, null_symbol_trade, Trade("", 1)]),
        str(tmp_path / "trades"),
    )
    candles = candle_table(spark, str(tmp_path / "candles"))
    candles.fill(store.read())
    deliveries = 2 * [
        *FEED,
        make_delivery(4, null_symbol_trade),
        make_delivery(5, null_price_trade),
    ]
    feed.merge_feed(make_df(spark, "trade_feed", deliveries), store, candles)
    assert_rows(
        store.read().select(*Trade._fields),
        [*MERGED_TRADES, null_symbol_trade, null_symbol_trade, null_price_trade],
    )
    edge_case_candles = [
        (None, NEW_YEAR_MS, 1.0, 1.0, 1.0, 1.0, 1.0, 1, False),
        ("", NEW_YEAR_MS, None, None, None, None, 1.0, 1, True),
    ]
    assert_rows(candles.read(), [*CANDLES, *edge_case_candles])


def test_empty_partition_check_skips_partitions_receiving_trades(spark, tmp_path):
    store = feed.initialize_store(
        make_df(spark, "trades", STORED_TRADES), str(tmp_path)
    )
    # Swap the trades of two single-row daily partitions.
    swapped_trades = [
        STORED_TRADES[2]._replace(timestamp=STORED_TRADES[3].timestamp),
        STORED_TRADES[3]._replace(timestamp=STORED_TRADES[2].timestamp),
    ]

    def merge(session, _tables):
        feed.merge_feed(
            make_df(
                session,
                "trade_feed",
                [
                    make_delivery(*indexed_trade)
                    for indexed_trade in enumerate(swapped_trades)
                ],
            ),
            store,
        )
        return store.read().select(*Trade._fields)

    query_run = run_queries(spark, "", [merge])[merge].result()
    assert query_run.written_plans[-1].count("FileScan") == 1
    assert_rows(query_run.rows, [*STORED_TRADES[:2], *swapped_trades])


def test_rewrite_does_not_run_count_job(spark, tmp_path):
    store = feed.initialize_store(
        make_df(spark, "trades", STORED_TRADES), str(tmp_path)
    )
    df, sc = store.read(), spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "rewrite")
    try:
        store.rewrite(df)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    # One job each to materialize the rows, sample range boundaries, shuffle and write.
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("rewrite")) <= 4
    assert_rows(store.read().select(*Trade._fields), STORED_TRADES)


def test_null_timestamp_update_clears_previous_partition(spark, tmp_path):
    store = feed.initialize_store(
        make_df(spark, "trades", STORED_TRADES), str(tmp_path)
    )
    null_timestamp_trade = STORED_TRADES[2]._replace(timestamp=None)
    feed.merge_feed(
        make_df(spark, "trade_feed", [(1, *null_timestamp_trade, None)]), store
    )
    assert_rows(
        store.read().select(*Trade._fields),
        [*STORED_TRADES[:2], null_timestamp_trade, STORED_TRADES[3]],
    )
