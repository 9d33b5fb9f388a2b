"""Tests that data collected for model training stays within its size limits."""

from collections import Counter

import pytest

from tallymill.llm import selections


def test_samples_distinct_untruncated_texts_within_row_and_byte_limits(spark):
    rows = [("short", f"text {i}") for i in range(500)] + [
        ("long", f"{i:100}") for i in range(500)
    ]
    rows += [("copied", "the same")] * 500 + [
        ("short", None),
        (None, "unlabelled"),
        ("huge", "x" * 1_001),
    ]
    df = spark.createDataFrame(rows, "label string, text string")
    sample = selections.sample_labelled_texts(
        df, rows_per_label=20, bytes_per_label=1_000
    )
    assert Counter(sample["label"].to_pylist()) == {
        "short": 20,
        "long": 10,
        "copied": 1,
    }
    assert sample == selections.sample_labelled_texts(
        df.repartition(3), rows_per_label=20, bytes_per_label=1_000
    )


def test_long_texts_do_not_displace_short_texts_from_sample(spark):
    rows = [("mixed", f"{i:{width}}") for i in range(20) for width in (20, 990)] + [
        ("long", "x" * 990)
    ]
    sample = selections.sample_labelled_texts(
        spark.createDataFrame(rows, "label string, text string"), 50, 1_000
    )
    assert Counter(sample["label"].to_pylist()) == {"mixed": 20, "long": 1}


def test_rejects_too_many_labels(spark):
    with pytest.raises(ValueError, match="labels"):
        selections.sample_labelled_texts(
            spark.range(1_000).selectExpr("id AS label", "'text' AS text"), 1, 10
        )


def test_frequent_words_are_counted_across_all_rows(spark):
    rows = [("a", "often often sometimes")] * 4 + [
        ("a", "twice twice once"),
        ("b", "own own once"),
        ("b", None),
    ]
    words = selections.get_frequent_words(
        spark.createDataFrame(rows, "label string, text string"), words_per_label=2
    )
    assert [tuple(row.values()) for row in words.to_pylist()] == [
        ("a", "often"),
        ("b", "own"),
        ("a", "sometimes"),
    ]
