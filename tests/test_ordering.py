"""Block-based window operations match standard windows and split skewed keys across blocks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallymill.operators import ordering
from tallymill.operators.ordering import BLOCK
from tallymill.scratch import materialize
from tests.comparing import assert_rows, collect_rows
from tests.running import get_physical_plan, run_queries

pytestmark = pytest.mark.usefixtures("tiny_blocks")

BASE_COLUMNS = ("key", "id")


@pytest.fixture
def rows(spark):
    """Skewed data: one hot key with half of the rows, many small keys, and a mostly null column."""
    return spark.range(1000).selectExpr(
        "IF(id % 2 = 0, 'hot', concat('ключ', id % 97)) AS key",
        "id",
        "IF(id % 200 = 30, id, NULL) AS rare",
    )


def _make_key_window():
    return Window.partitionBy("key").orderBy("id")


def test_blocks_follow_sort_order_and_respect_size_limit(rows):
    blocks = [
        row[BLOCK]
        for row in ordering.with_blocks(rows, BASE_COLUMNS)
        .orderBy(*BASE_COLUMNS)
        .collect()
    ]
    assert blocks == sorted(blocks)
    assert max(map(blocks.count, set(blocks))) <= ordering.BLOCK_ROWS


@pytest.mark.parametrize("num_rows", [300, 30_000, 3_000_000])
def test_block_size_is_independent_of_input_size(spark, num_rows):
    skewed_df = spark.range(num_rows).selectExpr(
        "IF(id % 3 = 0, NULL, id % 7) AS key", "id"
    )
    block_sizes = ordering.with_blocks(skewed_df, BASE_COLUMNS).groupBy(BLOCK).count()
    assert block_sizes.agg(F.max("count"), F.sum("count")).first() == (
        ordering.BLOCK_ROWS,
        num_rows,
    )


@pytest.mark.parametrize("copies, num_shuffles", [(2, 1), (500, 2)])
def test_deduplication_adds_shuffle_only_when_duplicates_overflow_a_block(
    rows, copies, num_shuffles
):
    duplicated_df = rows.withColumn(
        "copy", F.explode(F.expr(f"sequence(1, IF(id = 4, {copies}, 1))"))
    ).drop("copy")
    assert_rows(
        ordering.deduplicate_with_blocks(duplicated_df, BASE_COLUMNS)
        .groupBy("copies")
        .count(),
        [(1, 999), (copies, 1)],
    )
    assert (
        get_physical_plan(
            ordering._deduplicate_by_range(materialize(duplicated_df), BASE_COLUMNS)
        ).count("Exchange ")
        == num_shuffles
    )


def test_running_sums(rows):
    actual = ordering.running_sums(
        ordering.with_blocks(rows, BASE_COLUMNS), ["key"], ["id"], total=F.col("id")
    )
    assert_rows(
        actual.select(*BASE_COLUMNS, "total"),
        collect_rows(rows.select(*BASE_COLUMNS, F.sum("id").over(_make_key_window()))),
    )


def test_running_max_propagates_across_all_null_blocks(rows):
    actual = ordering.with_running_max(
        ordering.with_blocks(rows, BASE_COLUMNS), ["key"], ["id"], latest=F.col("rare")
    )
    assert_rows(
        actual.select(*BASE_COLUMNS, "latest"),
        collect_rows(
            rows.select(*BASE_COLUMNS, F.max("rare").over(_make_key_window()))
        ),
    )


@pytest.mark.parametrize("reach", [1, 7, 60])
def test_sliding_window_spans_any_number_of_blocks(rows, reach):
    def build_neighbour_columns(window):
        return {"near": F.collect_list("id").over(window.rowsBetween(-reach, reach))}

    actual = ordering.with_neighbours(
        ordering.with_blocks(rows, BASE_COLUMNS),
        ["key"],
        ["id"],
        reach,
        build_neighbour_columns,
    )
    assert_rows(
        actual.select(*BASE_COLUMNS, "near"),
        collect_rows(
            rows.withColumns(build_neighbour_columns(_make_key_window())).select(
                *BASE_COLUMNS, "near"
            )
        ),
    )


def test_ranks_are_consecutive_across_large_tie_groups(rows):
    counts = rows.selectExpr("string(id) AS item", "coalesce(rare, 1) AS count")
    expected, running_total = [], 0
    for rank, (item, count) in enumerate(
        sorted(collect_rows(counts), key=lambda row: (-row[1], row[0])), 1
    ):
        running_total += count
        expected.append((item, count, rank, running_total))
    assert_rows(ordering.rank_by_count(counts, "count", "item", "so_far"), expected)


def test_deduplication_uses_one_sort_and_no_aggregate(spark, rows):
    def query(_spark, _tables):
        return (
            ordering.deduplicate_with_blocks(rows.union(rows), BASE_COLUMNS)
            .groupBy("copies")
            .count()
        )

    query_result = run_queries(spark, "", [query])[query].result()
    (plan,) = query_result.written_plans
    assert "Aggregate" not in plan and plan.count("Sort [") == 1
    assert_rows(query_result.rows, [(2, 1000)])


def test_deduplication_handles_nulls_nans_and_signed_zeros(spark):
    values = [None, None, float("nan"), float("nan"), 0.0, -0.0, 1.0]
    df = spark.createDataFrame(
        [(None, 1, value) for value in values], "key string, id long, value double"
    )
    assert_rows(
        ordering.deduplicate_with_blocks(df, BASE_COLUMNS).select("copies"),
        [(2,), (2,), (2,), (1,)],
    )
