"""Tests for CRF inference against brute force, and for language identification on held-out and code-switched texts."""

import itertools
import random

import numpy as np
import pytest

from tallymill.llm import queries
from tallymill.llm.language.crf import forward_backward
from tallymill.llm.language.identify import fit_language_tagger, identify_languages
from tallymill.llm.tables import read_table
from tests.llm.samples import EDGE_CASE_TEXTS, SYLLABLES, documents, prose


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(0)
    rows = [
        (None, prose(rng, 80, language), language)
        for language in SYLLABLES
        for _ in range(30)
    ]
    rows += [(1, text, "aa") for text in EDGE_CASE_TEXTS] + [(2, prose(rng, 50), None)]
    return fit_language_tagger(documents(spark, rows, "lang string"))


def collect_language_predictions(spark, tagger, texts: list) -> list:
    return (
        identify_languages(documents(spark, list(enumerate(texts))), tagger)
        .orderBy("doc_id")
        .collect()
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 5, 3])
    transitions = rng.normal(size=(3, 3))
    emissions = rng.normal(size=(lengths.sum(), 3))
    marginals = np.zeros_like(emissions)
    transition_counts = np.zeros_like(transitions)
    for positions in np.split(np.arange(len(emissions)), np.cumsum(lengths)[:-1]):
        paths = np.array(list(itertools.product(range(3), repeat=len(positions))), int)
        weights = np.exp(
            emissions[positions, paths].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    for actual, expected in zip(
        forward_backward(emissions, lengths, transitions),
        (marginals, transition_counts),
    ):
        np.testing.assert_allclose(actual, expected)


def test_identifies_language_of_short_and_long_held_out_texts(spark, tagger):
    rng = random.Random(1)
    cases = [
        (language, length) for language in SYLLABLES for length in (2, 5, 40, 30_000)
    ]
    predictions = collect_language_predictions(
        spark,
        tagger,
        [prose(rng, length, language).title() for language, length in cases],
    )
    assert [row.lang_pred for row in predictions] == [language for language, _ in cases]
    assert all(0.9 < row.score <= 1 for row in predictions)


def test_segments_code_switched_text_at_language_boundaries(spark, tagger):
    rng = random.Random(2)
    (row,) = collect_language_predictions(
        spark,
        tagger,
        [f"{prose(rng, 10, 'bb')} 42 {prose(rng, 24, 'aa')}. {prose(rng, 6, 'cc')}"],
    )
    assert row.segments == [("bb", 10), ("aa", 24), ("cc", 6)]
    assert row.lang_pred == "aa" and row.score == pytest.approx(0.6, abs=0.02)
    assert (tagger.transitions.argmax(axis=1) == np.arange(3)).all()


def test_shared_boilerplate_does_not_dominate_prediction(spark):
    rng = random.Random(3)
    # Synthetic footer that belongs to no language and has ten times as many words as the body being classified.
    footer = " ".join("".join(rng.choices("αβγδεζηθ", k=5)) for _ in range(300))
    rows = [
        (None, f"{prose(rng, 80, language)} {footer}", language)
        for language in SYLLABLES
        for _ in range(60)
    ]
    tagger = fit_language_tagger(documents(spark, rows, "lang string"))
    predictions = collect_language_predictions(
        spark,
        tagger,
        [f"{prose(rng, 30, language)} {footer}" for language in SYLLABLES],
    )
    assert [row.lang_pred for row in predictions] == list(SYLLABLES)
    assert all(row.score > 0.5 for row in predictions)


def test_single_language_tagger_predicts_with_full_confidence(spark):
    tagger = fit_language_tagger(
        documents(spark, [(1, prose(random.Random(4), 80), "aa")], "lang string")
    )
    predictions = collect_language_predictions(spark, tagger, ["any words", ""])
    assert [(row.lang_pred, row.score) for row in predictions] == [
        ("aa", 1),
        ("und", 0),
    ]


def test_only_texts_without_letters_are_undetermined(spark, tagger):
    for row in collect_language_predictions(
        spark, tagger, [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "漢", "²\u0301_"]
    ):
        if any(character.isalpha() for character in row.text or ""):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_untrained_tagger_predicts_undetermined(spark):
    untrained_tagger = fit_language_tagger(documents(spark, [], "lang string"))
    assert {
        (row.lang_pred, row.score)
        for row in collect_language_predictions(
            spark, untrained_tagger, ["some words", None]
        )
    } == {("und", 0)}
    assert collect_language_predictions(spark, untrained_tagger, []) == []


def test_language_predictions_query_meets_accuracy_threshold(
    spark, sample_tables, answer
):
    predictions_df = answer(queries.language_predictions)
    rows = (
        predictions_df.join(read_table(spark, sample_tables, "documents"), "doc_id")
        .filter("held_out")
        .collect()
    )
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.97
