"""Tests for the toxicity network's gradients, sliding windows, and classification of held-out texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm import queries
from tallymill.llm.learning import Sequences
from tallymill.llm.tables import read_table
from tallymill.llm.toxicity.classifier import fit_toxicity_classifier, score_toxicity
from tallymill.llm.toxicity.model import (
    STRIDE_WORDS,
    WINDOW_WORDS,
    build_overlapping_windows,
)
from tallymill.llm.toxicity.network import PADDING, Network
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)


def generate_toxic_text(rng: random.Random) -> str:
    """Generate synthetic toxic text: three words with a shared stem and random suffixes."""
    return " ".join(f"grubl{prose(rng, 1)}" for _ in range(3))


def make_labels_df(spark, rows: list[tuple]):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, toxic int")
    )


@pytest.fixture(scope="module")
def scorer(spark):
    rng = random.Random(0)
    rows = [
        (
            i,
            f"{prose(rng, i + 5)} {generate_toxic_text(rng) * (i % 4 == 0)} {prose(rng, 20)}",
        )
        for i in range(200)
    ]
    labels = [
        *((i, int(i % 4 == 0)) for i in range(200)),
        (0, 0),
        (1, None),
        (None, 1),
        (200, 0),
        (201, 0),
    ]
    return fit_toxicity_classifier(
        documents(spark, [*rows, rows[0], (200, None), (201, "42")]),
        make_labels_df(spark, labels),
    )


@pytest.fixture
def small_network() -> tuple[Network, np.ndarray]:
    rng = np.random.default_rng(0)
    return Network(
        *(rng.normal(size=weights.shape) for weights in Network.at_random(3, 2, rng))
    ), rng.normal(size=(4, 3))


def test_gradients_match_finite_differences(small_network):
    network, inputs = small_network
    windows = np.array([[0, 1, 2, 1], [3, 0, PADDING, PADDING]]).T
    d_logits = np.array([1.0, -0.5])
    gradients, d_inputs = network.traced_logits(inputs, windows)[1](d_logits)
    base_loss = network.logits(inputs, windows) @ d_logits
    for weights, gradient in zip((*network, inputs), (*gradients, d_inputs)):
        for index in np.ndindex(weights.shape):
            weights[index] += 1e-7
            perturbed_loss = network.logits(inputs, windows) @ d_logits
            assert gradient[index] == pytest.approx(
                (perturbed_loss - base_loss) / 1e-7, abs=1e-5
            )
            weights[index] -= 1e-7


def test_logits_depend_on_word_order_but_not_padding(small_network):
    network, inputs = small_network
    base_logits, padded_logits, reversed_logits = (
        network.logits(inputs, np.array([window]).T)
        for window in ([0, 1], [0, 1, PADDING], [1, 0])
    )
    assert base_logits == pytest.approx(padded_logits) and base_logits != pytest.approx(
        reversed_logits
    )


def test_windows_overlap_and_cover_all_words_within_text_boundaries():
    lengths = np.array(
        [0, 1, WINDOW_WORDS, WINDOW_WORDS + 1, WINDOW_WORDS + 3 * STRIDE_WORDS]
    )
    windows, counts = build_overlapping_windows(
        Sequences(lengths, np.arange(lengths.sum()), pa.array([]))
    )
    assert counts.tolist() == [1, 1, 1, 2, 4]
    for text_windows, stop, length in zip(
        np.split(windows.T, np.cumsum(counts)), np.cumsum(lengths), lengths
    ):
        assert set(text_windows.ravel()) - {PADDING} == set(range(stop - length, stop))
        assert (text_windows[1:, 0] < text_windows[:-1, -1]).all()


def test_flags_unseen_toxic_text_at_any_position_without_false_positives(spark, scorer):
    rng = random.Random(1)
    clean_texts = [prose(rng, length) for length in (3, 30, 300, 30_000)]
    toxic_texts = [
        f"{text} {generate_toxic_text(rng).upper()}!" for text in clean_texts
    ] + [f"{generate_toxic_text(rng)} {text}" for text in clean_texts]
    rows = (
        score_toxicity(
            documents(spark, list(enumerate(clean_texts + toxic_texts))), scorer
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.predicted for row in rows] == [0] * len(clean_texts) + [1] * len(
        toxic_texts
    )


def test_scores_edge_case_and_duplicate_rows(spark, scorer):
    rows = score_toxicity(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]), scorer
    ).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) and all(
        0 <= row.score < 0.7 for row in rows
    )
    assert {row.score for row in rows if not row.text} == {0}


def test_handles_empty_inputs_and_single_class_labels(spark, scorer):
    assert score_toxicity(documents(spark, []), scorer).count() == 0
    docs_df = documents(spark, [(1, "some words")])
    for labels in ([], [(1, 1)]):
        assert (
            score_toxicity(
                docs_df, fit_toxicity_classifier(docs_df, make_labels_df(spark, labels))
            )
            .first()
            .score
            == 0
        )


def test_toxicity_query_meets_recall_and_false_positive_thresholds(
    spark, sample_tables, answer
):
    scored_df = answer(queries.toxicity_scores)
    rows = (
        scored_df.join(read_table(spark, sample_tables, "labels"), "doc_id")
        .filter("held_out")
        .collect()
    )
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.7
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.05
