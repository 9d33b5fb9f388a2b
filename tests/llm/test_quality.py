"""Tests for quality signals against brute force, the exact binomial bound, and the cutoffs' false rejection guarantee."""

import math
import random
import re
from collections import Counter

import pytest

from tallymill.llm import queries
from tallymill.llm.quality.risk import upper_bound
from tallymill.llm.quality.rules import evaluate_quality
from tallymill.llm.tables import read_table
from tests.comparing import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    split_words,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_base_signals(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    signals = (
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return (
        doc_id,
        len(words),
        *signals,
        len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    )


def make_labels_df(spark, rows: list[tuple]):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, quality int")
    )


@pytest.mark.parametrize(
    "failures, trials", [(0, 1), (0, 59), (3, 100), (99, 100), (400, 1_000)]
)
def test_binomial_tail_at_upper_bound_equals_significance_level(failures, trials):
    rate = upper_bound(failures, trials, 0.05)
    tail = sum(
        math.comb(trials, count) * rate**count * (1 - rate) ** (trials - count)
        for count in range(failures + 1)
    )
    assert tail == pytest.approx(0.05, rel=1e-6)


def test_upper_bound_handles_extreme_counts():
    assert upper_bound(0, 0, 0.05) == upper_bound(7, 7, 0.05) == 1
    assert upper_bound(10**7, 10**9, 0.05) == pytest.approx(
        0.01 + 1.645 * math.sqrt(0.0099 / 10**9), rel=1e-6
    )


def test_unlabelled_edge_cases_match_expected_signals_and_base_rule(spark):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, "a a a a", "a b c", "a b c", "x\n\n \nx\nx\r\n \n<#|>"]
    texts += [prose(rng, 49), prose(rng, 40_000, "cc")]
    rows = [
        *enumerate(texts),
        *[(99, prose(rng, 50))] * 2,
        (99, "$ " * 80),
        (None, prose(rng, 60)),
    ]
    quality_df = evaluate_quality(
        documents(spark, [(*row, None) for row in rows], "lang string"),
        make_labels_df(spark, []),
    )
    expected = [compute_expected_base_signals(*row) for row in rows]
    assert_rows(
        quality_df.select(*BASE_COLUMNS, "kept"),
        ((*row, not row[-1]) for row in expected),
    )


def test_each_stratum_uses_only_cutoffs_validated_on_its_holdout(spark):
    # Synthetic data: symbols indicate low quality in "prose" and the sparsely labelled "rare", but occur in 20% of good "code".
    rng = random.Random(1)
    cases = [("prose", 1, False)] * 300 + [("prose", 0, True)] * 400
    cases += [("code", 1, False)] * 160 + [("code", 1, True)] * 40
    cases += (
        [("rare", 1, False)] * 5 + [("rare", 0, True)] * 5 + [("prose", None, True)]
    )
    rows = [
        (doc_id, prose(rng, 60).replace(" ", "## " if has_symbols else " "), stratum)
        for doc_id, (stratum, _, has_symbols) in enumerate(cases)
    ]
    labels_df = make_labels_df(
        spark,
        [*((doc_id, case[1]) for doc_id, case in enumerate(cases)), (0, 0), (None, 1)],
    )
    results = evaluate_quality(
        documents(spark, rows, "lang string"), labels_df
    ).collect()
    assert {cases[row.doc_id] for row in results if not row.kept} == {
        ("prose", 0, True),
        ("prose", None, True),
    }
    assert all(
        row.failed_rules == ["symbols"] and row.cutoffs["symbols"] < 1
        for row in results
        if not row.kept
    )
    assert all(
        0 < row.rejection_bound <= 0.05 for row in results if row.lang == "prose"
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        evaluate_quality(
            documents(spark, [], "lang string"), make_labels_df(spark, [(1, 1)])
        ).count()
        == 0
    )


def test_quality_query_matches_expected_signals_and_limits_false_rejections(
    spark, sample_tables, answer
):
    quality_df = answer(queries.quality_verdicts)
    docs = read_table(spark, sample_tables, "documents").collect()
    assert_rows(
        quality_df.select(BASE_COLUMNS),
        (compute_expected_base_signals(row.doc_id, row.text) for row in docs),
    )
    labelled_df = quality_df.filter("NOT base_failed").join(
        read_table(spark, sample_tables, "labels"), "doc_id"
    )
    confusion_matrix = Counter((row.quality, row.kept) for row in labelled_df.collect())
    assert (
        confusion_matrix[1, False] <= 0.05 * confusion_matrix[1, True]
        and confusion_matrix[0, False] > 0
    )
