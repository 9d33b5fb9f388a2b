"""Tests for invariants that every named query must satisfy."""

import re

import pytest

from tallymill.cli import get_named_queries
from tallymill.plans import bars, steps, words
from tallymill.scratch import materialize
from tests.running import run_queries

QUERIES = get_named_queries()

# Expected row counts for queries that return rows even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "packed_file_create": 16,
    "u32_stats": 1,
    "u32_write": 1,
    "avg_word_length": 1,
    "article_count": 1,
    "dump_analysis_report": 2,
}


@pytest.fixture(scope="module")
def runs_on_empty_tables(spark, empty_tables):
    return run_queries(spark, empty_tables, QUERIES.values())


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(runs_on_empty_tables, name):
    assert runs_on_empty_tables[
        QUERIES[name]
    ].result().rows.num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize(
    "name",
    [
        pytest.param(name, marks=pytest.mark.query(run=QUERIES[name]))
        for name in QUERIES
    ],
)
def test_plans_have_no_cross_join_unpartitioned_window_or_row_wise_udf(finished, name):
    assert not finished.plan_faults()


def test_detects_cross_join_before_materialization(spark):
    def cross_join_query(spark, _tables_dir):
        return materialize(spark.range(3).crossJoin(spark.range(3).toDF("other")))

    assert (
        run_queries(spark, "", [cross_join_query])[cross_join_query]
        .result()
        .plan_faults()
    )


@pytest.mark.query(run=steps.candles)
def test_candles_shuffle_once_and_prune_columns(finished):
    final_plan = finished.plan.partition("== Initial Plan ==")[0]
    assert final_plan.count("Exchange ") == 1
    assert "partial_min_by" in final_plan and "quote_qty" not in final_plan


@pytest.mark.query(run=bars.discrete_trades_build)
def test_base_bars_are_exploded_per_interval_after_last_shuffle(finished):
    (plan,) = finished.written_plans
    assert re.findall("Generate|Exchange", plan) == ["Generate", "Exchange", "Exchange"]


@pytest.mark.query(run=words.longest_word)
def test_longest_word_does_not_shuffle_vocabulary(finished):
    assert "hashpartitioning" not in finished.plan


@pytest.mark.query(run=bars.trades_range_scan)
def test_time_range_filter_is_pushed_down(finished):
    assert re.search(
        r"PushedFilters: \[[^]]*GreaterThanOrEqual\(timestamp,\d+\), LessThan\(timestamp",
        finished.plan,
    )
    assert "Exchange" not in finished.plan
