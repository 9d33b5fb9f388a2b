"""Tests for candles, volume-weighted bars and reading stored trades."""

import math

import pyarrow.parquet as pq
import pytest

from tallymill.functions.times import DAY_MS, MINUTE_MS, Intervals, time_bucket
from tallymill.jobs.bars import build_candles, build_discrete_trades
from tallymill.operators.market import bars
from tallymill.plans import bars as plans
from tallymill.plans.steps import random_price, sort_bars
from tallymill.sources.catalog import read_table, table_path
from tallymill.sources.trade_store import (
    read_trades,
    trade_store,
    overwrite_daily_partitions,
)
from tests import brute_force
from tests.comparing import assert_matches_sql, assert_rows, collect_rows
from tests.files import read_in_file_order
from tests.made_up import NEW_YEAR_MS, Trade, make_arrow_table, make_df

EIGHT_TRADES = [
    Trade("ABC", 8, 110.0, 2.0, 221.0, NEW_YEAR_MS + 60_000, True),
    Trade("ABC", 2, 102.0, 3.0, 306.0, NEW_YEAR_MS, False),
    Trade("ABC", 6, 98.0, 4.0, 392.0, NEW_YEAR_MS + 999, True),
    Trade("ABC", 1, 100.0, 1.0, 100.0, NEW_YEAR_MS, False),
    Trade("ABC", 4, 101.0, 2.0, 202.0, NEW_YEAR_MS + 250, True),
    Trade("ABC", 7, 105.0, 0.0, 0.0, NEW_YEAR_MS + 1000, False),
    Trade("ABC", 3, 99.0, 2.0, 198.0, NEW_YEAR_MS + 249, True),
    Trade("ABC", 5, 103.0, 1.0, 103.0, NEW_YEAR_MS + 500, False),
]


@pytest.fixture
def trade_file(tmp_path):
    """Write ``EIGHT_TRADES`` to a daily Parquet file whose symbol appears only in the file name."""
    path = tmp_path / "daily" / "abc-trades-2025-01-01.parquet"
    path.parent.mkdir()
    pq.write_table(
        make_arrow_table("trades", EIGHT_TRADES).drop_columns("symbol"), path
    )
    return path


def test_candles_match_expected_values(spark, trade_file, tmp_path):
    candles_df = build_candles(spark, str(trade_file), str(tmp_path / "out"), "1s")
    assert_rows(
        candles_df.drop("random"),
        [
            (1000, "ABC", NEW_YEAR_MS, 100.0, 103.0, 98.0, 98.0, 13.0, 6),
            (1000, "ABC", NEW_YEAR_MS + 1000, 105.0, 105.0, 105.0, 105.0, 0.0, 1),
            (1000, "ABC", NEW_YEAR_MS + 60_000, 110.0, 110.0, 110.0, 110.0, 2.0, 1),
        ],
    )


def test_discrete_trades_without_symbol_grouping_match_expected_values(
    spark, trade_file, tmp_path
):
    build_discrete_trades(
        spark, str(trade_file), str(tmp_path / "out"), "1s", per_symbol=False
    )
    assert collect_rows(read_in_file_order(tmp_path / "out")) == [
        (1000, NEW_YEAR_MS, "buy", 101.8, 5.0, 509.0, 3),
        (1000, NEW_YEAR_MS, "sell", 99.0, 8.0, 792.0, 3),
        (1000, NEW_YEAR_MS + 1000, "buy", None, 0.0, 0.0, 1),
        (1000, NEW_YEAR_MS + 60_000, "sell", 110.0, 2.0, 221.0, 1),
    ]


def test_microsecond_timestamps_are_bucketed_by_requested_interval(spark, tmp_path):
    input_path = str(tmp_path / "micros.parquet")
    pq.write_table(
        make_arrow_table(
            "trades",
            [
                trade._replace(timestamp=trade.timestamp * 1000)
                for trade in EIGHT_TRADES
            ],
        ),
        input_path,
    )
    candles_df = build_candles(
        spark, input_path, str(tmp_path / "out"), "1m", time_unit="us"
    )
    expected = [
        (60_000, NEW_YEAR_MS * 1000, 7),
        (60_000, (NEW_YEAR_MS + 60_000) * 1000, 1),
    ]
    assert_rows(candles_df.select("interval_ms", "open_time", "num_trades"), expected)


def test_pre_epoch_timestamps_are_floored(spark):
    assert collect_rows(spark.range(-1, 1).select(time_bucket("id", 500))) == [
        (-500,),
        (0,),
    ]


def test_written_bars_are_sorted_and_overwrite_previous_output(
    spark, sample_tables, tmp_path
):
    input_path = table_path(sample_tables, "trades")
    build_candles(spark, input_path, str(tmp_path), ["500ms", "1m"])
    build_candles(spark, input_path, str(tmp_path), ["1s", "1m"])
    assert {partition_dir.name for partition_dir in tmp_path.glob("interval_ms=*")} == {
        "interval_ms=1000",
        "interval_ms=60000",
    }
    keys = collect_rows(
        read_in_file_order(tmp_path / "interval_ms=1000").select(
            ["symbol", "open_time"]
        )
    )
    assert keys == sorted(set(keys))


def test_refuses_to_overwrite_input_or_unrelated_files(spark, trade_file, tmp_path):
    output_dir = tmp_path / "out"
    build_candles(spark, str(trade_file), str(output_dir), ["1s", "1m"])
    build_candles(spark, str(trade_file), str(output_dir), "1s")
    (output_dir / "notes.txt").write_text("someone's notes")
    for target in (output_dir, output_dir / "notes.txt"):
        with pytest.raises(ValueError, match="other than earlier output"):
            build_candles(spark, str(trade_file), str(target), "1s")
    with pytest.raises(ValueError, match="would replace the input"):
        build_candles(spark, str(trade_file), str(trade_file.parent), "1s")
    assert trade_file.exists() and (output_dir / "notes.txt").exists()


@pytest.mark.parametrize(
    "job, interval",
    [(build_candles, "250ms"), (build_candles, "1h"), (build_discrete_trades, "1m")],
)
def test_unsupported_intervals_are_rejected(spark, trade_file, tmp_path, job, interval):
    with pytest.raises(ValueError, match="Unsupported interval"):
        job(spark, str(trade_file), str(tmp_path / "out"), interval)


def _group_prices_by_bucket(tables, interval_ms):
    """Return the set of finite prices for each symbol and time bucket."""
    buckets = brute_force.group_by(
        brute_force.load_trades(tables),
        lambda trade: (trade.symbol, trade.timestamp // interval_ms),
    )
    return {
        (symbol, bucket_index * interval_ms): {
            trade.price for trade in trades if brute_force.is_finite(trade.price)
        }
        for (symbol, bucket_index), trades in buckets.items()
    }


@pytest.mark.query(run=plans.candles_build)
def test_candles_match_reference_sql_and_sample_price_from_own_bucket(result, tables):
    assert_matches_sql(
        result.drop_columns("random"), plans.CANDLES_WITHOUT_RANDOM_PRICE_SQL, tables
    )
    prices = {
        interval_ms: _group_prices_by_bucket(tables, interval_ms)
        for interval_ms in (500, 1000, 60_000)
    }
    assert all(
        row.random in (prices[row.interval_ms][row.symbol, row.open_time] or {None})
        for row in collect_rows(result)
    )


@pytest.mark.query(run=random_price)
def test_random_price_is_null_only_for_buckets_without_finite_prices(result, tables):
    prices = _group_prices_by_bucket(tables, 1000)
    assert_rows(result.drop_columns("random"), prices)
    assert all(
        row.random in (prices[row[:2]] or {None}) for row in collect_rows(result)
    )


@pytest.mark.parametrize(
    "largest_id, compact", [(2**53 - 1, True), (2**53, False), (2**63 - 1, False)]
)
def test_open_and_close_are_correct_around_compact_sort_key_limit(
    spark, largest_id, compact
):
    sort_keys = [
        (0, largest_id - 1),
        (0, largest_id),
        (1, 0),
        (998, largest_id - 2),
        (999, 1),
    ]
    rows = [
        Trade("ABC", trade_id, float(price), timestamp=timestamp)
        for price, (timestamp, trade_id) in enumerate(sort_keys)
    ]
    trades_df = make_df(spark, "trades", rows)
    assert (
        trades_df.select(bars.compact_sort_key(trades_df, 1000)).dtypes[0][1]
        == "bigint"
    ) == compact
    assert collect_rows(bars.candles(trades_df, 1000).select("open", "close")) == [
        (0.0, 4.0)
    ]


@pytest.mark.query(run=plans.random_trade_sample)
def test_trades_are_sampled_uniformly_from_input(result, tables):
    priced_trades = {
        trade[:2]: trade
        for trade in brute_force.load_trades(tables)
        if brute_force.is_finite(trade.price)
    }
    trades_by_minute = brute_force.group_by(
        priced_trades.values(),
        lambda trade: (trade.symbol, trade.timestamp // 60_000 * 60_000),
    )
    sample = collect_rows(result)
    assert sorted(row[:3] for row in sample) == sorted(
        (*key, len(trades)) for key, trades in trades_by_minute.items()
    )
    quantiles = []
    for row in sample:
        candidates = sorted(
            (trade.trade_id, trade.timestamp, trade.price)
            for trade in trades_by_minute[row.symbol, row.open_time]
        )
        quantile = (candidates.index(row[3:]) + 0.5) / len(candidates)
        quantiles += [quantile] if len(candidates) > 1 else []
    assert abs(sum(quantiles) / len(quantiles) - 0.5) < 1 / math.sqrt(len(quantiles))


def test_sample_depends_on_seed_but_not_partitioning(spark, sample_tables):
    trades_df = read_table(spark, sample_tables, "trades")
    sample = set(
        collect_rows(bars.sample_trade_per_bucket(trades_df, MINUTE_MS, seed=1))
    )
    assert sample == set(
        collect_rows(
            bars.sample_trade_per_bucket(trades_df.repartition(7), MINUTE_MS, seed=1)
        )
    )
    assert sample != set(
        collect_rows(bars.sample_trade_per_bucket(trades_df, MINUTE_MS, seed=2))
    )


@pytest.mark.parametrize("intervals", [["1s"], ["500ms", "1s"]])
def test_candle_random_price_is_uniform_and_depends_on_seed_but_not_partitioning(
    spark, intervals
):
    trades_df = spark.range(20_000).selectExpr(
        "'ABC' AS symbol",
        "id AS trade_id",
        "200 * id AS timestamp",
        "double(id % 5) AS price",
        "1D AS quantity",
    )

    def sample_prices(df, seed):
        candles_df = bars.build_candles_with_random_price(
            df, Intervals(intervals), seed=seed
        )
        return dict(
            collect_rows(
                candles_df.filter("interval_ms = 1000").select("open_time", "random")
            )
        )

    prices = sample_prices(trades_df, seed=1)
    # Each of five prices is expected 800 times, with a standard deviation of 25.
    assert all(700 < list(prices.values()).count(price) < 900 for price in range(5))
    assert prices == sample_prices(trades_df.repartition(7), seed=1)
    assert 700 < len(prices.items() & sample_prices(trades_df, seed=2).items()) < 900


@pytest.mark.parametrize("per_symbol", [True, False])
def test_each_interval_partition_is_sorted_across_files(
    spark, sample_tables, tmp_path, configure, per_symbol
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    input_path = table_path(sample_tables, "trades")
    build_discrete_trades(
        spark, input_path, str(tmp_path), ["250ms", "1h"], per_symbol=per_symbol
    )
    for partition_dir in (
        tmp_path / "interval_ms=250",
        tmp_path / "interval_ms=3600000",
    ):
        keys = collect_rows(
            read_in_file_order(partition_dir).select(
                ["symbol"] * per_symbol + ["open_time", "side"]
            )
        )
        assert len(list(partition_dir.glob("*.parquet"))) > 1 and keys == sorted(
            set(keys)
        )


def test_sort_bars_orders_by_time(spark, sample_tables):
    keys = collect_rows(
        sort_bars(spark, sample_tables).select("open_time", "symbol", "side")
    )
    assert keys == sorted(keys)


def test_read_trades_returns_same_rows_from_file_directory_and_store(
    spark, trade_file, tmp_path
):
    store = trade_store(spark, str(tmp_path / "store"))
    overwrite_daily_partitions(make_df(spark, "trades", EIGHT_TRADES), store)
    for directory in (trade_file.parent, tmp_path / "store"):
        (directory / "notes.txt").write_text("not Parquet")
    expected = [trade for trade in EIGHT_TRADES if trade.trade_id in (4, 5, 6)]
    for path in (trade_file, trade_file.parent, store.path):
        assert_rows(
            read_trades(spark, str(path), NEW_YEAR_MS + 250, NEW_YEAR_MS + 1000).select(
                *Trade._fields
            ),
            expected,
        )


def test_time_range_prunes_daily_partitions(spark, tmp_path):
    daily_trades = [
        Trade("ABC", day, timestamp=NEW_YEAR_MS + day * DAY_MS) for day in range(3)
    ]
    overwrite_daily_partitions(
        make_df(spark, "trades", daily_trades), trade_store(spark, str(tmp_path))
    )
    for file in tmp_path.glob("*/trade_date=2025-01-0[13]/*.parquet"):
        file.write_text("deliberately broken")
    second_day_df = read_trades(
        spark, str(tmp_path), NEW_YEAR_MS + DAY_MS, NEW_YEAR_MS + 2 * DAY_MS
    )
    assert collect_rows(second_day_df.select("trade_id")) == [(1,)]


@pytest.mark.parametrize(
    "name, message",
    [("", "holds no"), ("trades.csv", "neither"), ("absent.parquet", "neither")],
)
def test_read_trades_rejects_invalid_paths(spark, tmp_path, name, message):
    (tmp_path / "trades.csv").write_text("1,2,3")
    with pytest.raises(ValueError, match=message):
        read_trades(spark, str(tmp_path / name))
