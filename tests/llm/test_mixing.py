"""Tests for target sizes and document sampling in source mixing."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tallymill.llm import mixing, queries
from tallymill.llm.mixing import (
    mix_sources,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose, split_words

ROUND_ROBIN_WEIGHTS = round_robin_weights([5, 2, 1])


def compute_expected_targets(source_sizes: dict) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = sum(source_sizes.values()) - sum(capped_targets.values())
        targets = {
            source: Fraction(remaining_budget * weight, sum(uncapped_weights.values()))
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 3 * source_sizes[source]
            for source in uncapped_weights
            if targets[source] > 3 * source_sizes[source]
        }
        if not newly_capped:
            return targets | capped_targets
        capped_targets |= newly_capped


def assert_valid_plan(plan: list) -> None:
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    targets = compute_expected_targets(
        {
            source: sum(row["size"] for row in rows)
            for source, rows in rows_by_source.items()
        }
    )
    for source, rows in rows_by_source.items():
        source_size = sum(row["size"] for row in rows)
        assert all(
            row.source_size == source_size
            and row.target == pytest.approx(float(targets[source]))
            for row in rows
        )
        assert abs(sum(row.taken for row in rows) - targets[source]) <= max(
            row["size"] for row in rows
        )
        assert all(
            abs(row.copies - targets[source] / max(source_size, 1)) < 1 for row in rows
        )
        assert all(
            row.taken == row.copies * row["size"] <= 3 * row["size"] for row in rows
        )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    sources = ["hot"] * 300 + ["B", "a", "\uffff", "😀", "", None] * 20 + ["A tiny one"]
    records = [(prose(rng, rng.randint(1, 60)), source) for source in sources]
    records += [
        *((text, "hot") for text in EDGE_CASE_TEXTS),
        (None, "wordless"),
        (prose(rng, 20_000), "a"),
    ]
    return [
        *((doc_id, *record) for doc_id, record in enumerate(records)),
        *[(-1, "twice", "B")] * 2,
        (None, "no id", "B"),
    ]


def test_sampled_sizes_are_within_one_document_of_capped_targets(
    spark, rows, tiny_blocks
):
    plan = plan_mix(
        documents(spark, rows, "source string"), ROUND_ROBIN_WEIGHTS
    ).collect()
    expected_sizes = Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    assert Counter((row.doc_id, row["size"]) for row in plan) == expected_sizes
    assert_valid_plan(plan)
    assert [row.copies for row in plan if row.source == "A tiny one"] == [3]


def test_mix_matches_plan_and_depends_on_seed_but_not_row_order(spark, rows):
    docs_df = documents(spark, rows, "source string")
    planned_copies = Counter(
        row.doc_id
        for row in plan_mix(docs_df, ROUND_ROBIN_WEIGHTS).collect()
        for _ in range(row.copies)
    )
    mixed_df = mix_sources(
        documents(spark, rows[::-1], "source string").repartition(3),
        ROUND_ROBIN_WEIGHTS,
    )
    assert (
        mixed_df.columns == docs_df.columns
        and Counter(row.doc_id for row in mixed_df.collect()) == planned_copies
    )
    assert (
        Counter(
            row.doc_id
            for row in mix_sources(docs_df, ROUND_ROBIN_WEIGHTS, seed=1).collect()
        )
        != planned_copies
    )


def test_named_weights_exclude_unlisted_sources_and_respect_upsampling_cap(spark):
    rows = [
        (doc_id, "two words", source)
        for doc_id, source in enumerate(["a", None, *["other"] * 50])
    ]
    mixed_df = mix_sources(
        documents(spark, rows, "source string"), weights_by_name({"a": 1, None: 2.5})
    )
    assert Counter(row.source for row in mixed_df.collect()) == {"a": 3, None: 3}


def test_empty_input_returns_no_rows(spark):
    assert (
        plan_mix(documents(spark, [], "source string"), ROUND_ROBIN_WEIGHTS).count()
        == 0
    )


def test_source_mix_query_returns_valid_plan(answer):
    assert_valid_plan(answer(queries.source_mix).collect())


def test_hot_source_causes_no_partition_skew_without_auto_broadcast(
    spark, configure, tiny_blocks, monkeypatch
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    monkeypatch.setattr(
        mixing, "running_sums", running_sums_spy := Mock(wraps=mixing.running_sums)
    )
    docs_df = spark.range(4_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'hot' AS source"
    )
    assert (
        plan_mix(docs_df, ROUND_ROBIN_WEIGHTS, share=1.5).agg(F.sum("taken")).first()[0]
        == 6_000
    )
    partition_counts = (
        running_sums_spy.call_args.args[0]
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_counts) < 1_000
