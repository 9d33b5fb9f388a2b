"""Tests that markouts shuffle trades once and remain correct and balanced under timestamp skew."""

import pytest
from pyspark.sql import functions as F

from tallymill.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, SECOND_MS
from tallymill.operators import tasks
from tallymill.operators.market.sequences import compute_markouts
from tallymill.plans.sequences import TRADE_MARKOUTS_SQL, trade_markouts
from tallymill.sources.catalog import read_table
from tests.comparing import assert_matches_sql, assert_rows
from tests.made_up import NEW_YEAR_MS, Trade, make_df, write_tables
from tests.running import get_physical_plan

TASK_ROWS = 200
LINEAR_PRICE_TRADES = [
    Trade("ABC", n, price=201.0 + n, timestamp=NEW_YEAR_MS + n * 15 * SECOND_MS)
    for n in range(-200, 200)
]
SAME_TIMESTAMP_TRADES = [
    Trade("ABC", n, price=float(n), quantity=1.0 + n % 3) for n in range(1000, 3000)
]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch, configure):
    monkeypatch.setattr(tasks, "TASK_ROWS", TASK_ROWS)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_trades_are_shuffled_once(spark, tmp_path):
    tables = write_tables(
        tmp_path, trades=LINEAR_PRICE_TRADES + LINEAR_PRICE_TRADES[::7]
    )
    markouts = trade_markouts(spark, tables)
    assert_matches_sql(markouts, TRADE_MARKOUTS_SQL, tables)
    final_plan = get_physical_plan(markouts).partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1
    assert final_plan.partition("FileScan")[0].count("Exchange ") == 1


def test_skewed_timestamp_is_split_across_tasks(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        trades=LINEAR_PRICE_TRADES + SAME_TIMESTAMP_TRADES + SAME_TIMESTAMP_TRADES[::7],
    )
    markouts = (
        trade_markouts(spark, tables)
        .withColumn("task", F.spark_partition_id())
        .toArrow()
    )
    assert_matches_sql(markouts.drop_columns("task"), TRADE_MARKOUTS_SQL, tables)
    assert (
        max(markouts["task"].value_counts().field("counts").to_pylist())
        <= len(SAME_TIMESTAMP_TRADES) / 5
    )


def test_horizon_can_exceed_default_time_bucket(spark, tmp_path):
    tables = write_tables(tmp_path, trades=LINEAR_PRICE_TRADES)
    markouts = compute_markouts(
        read_table(spark, tables, "trades"),
        {"price_1s": SECOND_MS, "price_1m": HOUR_MS // 4},
    )
    assert_matches_sql(
        markouts,
        TRADE_MARKOUTS_SQL.replace("+ 60000 >=", f"+ {HOUR_MS // 4} >="),
        tables,
    )


@pytest.mark.parametrize("task_rows", [TASK_ROWS, 4], ids=["whole stretches", "slices"])
def test_handles_null_keys_duplicates_and_conflicting_rows_per_id(
    spark, monkeypatch, task_rows
):
    monkeypatch.setattr(tasks, "TASK_ROWS", task_rows)
    trades = [
        Trade(None, 1),
        Trade("", 1, timestamp=None),
        Trade("", 2, price=2.0, timestamp=-1),
        Trade("", 2, price=2.0, timestamp=-1, is_buyer_maker=None),
        Trade("", 3, price=3.0, timestamp=SECOND_MS - 1, is_buyer_maker=True),
        Trade("", None, price=9.0, timestamp=SECOND_MS - 1),
        Trade("", None, price=6.0, timestamp=MINUTE_MS - 1),
        Trade("", 4, price=8.0, quantity=None, timestamp=MINUTE_MS),
        Trade("", 5, price=5.0, timestamp=DAY_MS),
    ]
    expected = [
        *2 * [("", 2, "buy", 2.0, None, 3.0, None)],
        ("", 3, "sell", 3.0, 2.0, 3.0, None),
        ("", None, "buy", 9.0, 2.0, 3.0, None),
        ("", None, "buy", 6.0, 2.0, None, None),
        ("", 5, "buy", 5.0, 6.0, 5.0, 5.0),
    ]
    assert_rows(compute_markouts(make_df(spark, "trades", 2 * trades)), expected)
