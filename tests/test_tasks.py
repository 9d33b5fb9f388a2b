"""Task count scales with row count, regardless of the session's shuffle partition setting."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tallymill.functions.times import MINUTE_MS, Intervals
from tallymill.operators import ordering, tasks
from tallymill.operators.market import bars, quality, range_bars, sequences
from tests.made_up import NEW_YEAR_MS, Trade, make_df
from tests.running import run_queries

NUM_TRADES = 2000
TASK_ROWS = 100


@pytest.fixture
def trades(spark, monkeypatch, tiny_blocks):
    monkeypatch.setattr(tasks, "TASK_ROWS", TASK_ROWS)
    rows = [
        Trade("ABC", trade_id, timestamp=NEW_YEAR_MS + 10 * trade_id * MINUTE_MS)
        for trade_id in range(NUM_TRADES)
    ]
    return make_df(spark, "trades", rows)


def test_multi_interval_bars_have_bounded_partition_size(trades):
    actual = bars.discrete_trades(trades, Intervals(["250ms", "1h"]))
    assert (
        max(
            row["count"]
            for row in actual.groupBy(F.spark_partition_id()).count().collect()
        )
        <= 2 * TASK_ROWS
    )


def _assert_small_tasks(operator, trades):
    """Assert that the range and block shuffles each use at least roughly one partition per ``TASK_ROWS`` rows."""

    def query(_spark, _tables):
        return operator(trades)

    query_result = run_queries(trades.sparkSession, "", [query])[query].result()
    plans = "\n".join([*query_result.written_plans, query_result.plan])
    for shuffle_pattern in (
        r"rangepartitioning\([^)]*, (\d+)\)",
        r"hashpartitioning\([^)]*_block#\w+, (\d+)\)",
    ):
        assert (
            max(map(int, re.findall(shuffle_pattern, plans)))
            >= 0.9 * NUM_TRADES / TASK_ROWS
        )


def test_audit_runs_in_small_tasks(trades):
    _assert_small_tasks(quality.audit, trades)


def test_range_bars_run_in_small_tasks(trades):
    _assert_small_tasks(range_bars.range_bars, trades)


def test_running_vwap_runs_in_small_tasks(trades):
    _assert_small_tasks(sequences.running_day_vwap, trades)


def test_turnover_bars_run_in_small_tasks(trades):
    _assert_small_tasks(sequences.turnover_bars, trades)


@pytest.mark.parametrize(
    "operator", [sequences.turnover_bars, sequences.running_day_vwap]
)
def test_running_sums_avoid_partition_skew(spark, monkeypatch, operator):
    monkeypatch.setattr(tasks, "TASK_ROWS", TASK_ROWS)
    monkeypatch.setattr(
        sequences,
        "running_sums",
        running_sums_spy := Mock(wraps=sequences.running_sums),
    )
    operator(
        make_df(
            spark,
            "trades",
            [Trade("ABC", trade_id) for trade_id in range(100 * TASK_ROWS)],
        )
    )
    partition_sizes = (
        ordering.repartition_by_block(*running_sums_spy.call_args.args[:2])
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] <= 2.5 * TASK_ROWS
