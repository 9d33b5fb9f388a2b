"""Tests for each stage of the corpus pipeline, using synthetic documents with injected data quality issues."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tallymill.scratch import materialize
from tests.llm.samples import SYLLABLES, documents, prose

EXTRA_COLUMNS_SCHEMA = "lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    passage = prose(rng, 70, "cc")
    records = [
        (doc_id, prose(rng, 100, language), language)
        for doc_id, language in enumerate(list(SYLLABLES) * 10)
    ]
    records += [
        (30, prose(rng, 20_000), None),
        *[(31, prose(rng, 90), "aa")] * 2,
        (None, prose(rng, 40), "aa"),
    ]
    records += [(40, None, "aa"), (41, "", None), (42, "1 2 3", "bb")]
    records += [(43, " ".join(prose(rng, 30, lang) for lang in SYLLABLES), None)]
    records += [(50, records[0][1].upper(), "aa")]
    records += [(60, passage, "cc"), (61, f"{prose(rng, 99, 'cc')} {passage}", "cc")]
    return [
        (*record, rng.choice(["web", "books", None]), len(record[1] or ""))
        for record in records
    ]


def test_each_stage_transforms_rows_and_preserves_columns(spark, rows):
    docs_df = documents(spark, rows, EXTRA_COLUMNS_SCHEMA)
    columns, stage_outputs = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, "unused"))
        stage_outputs.append(docs_df.collect())
    language_filtered, near_deduped, passage_deduped, mixed, encoded = stage_outputs
    id_counts = [Counter(row.doc_id for row in output) for output in stage_outputs]

    assert Counter(row[0] for row in rows) - id_counts[0] == Counter([40, 41, 42, 43])
    assert [row.lang for row in language_filtered if row.doc_id == 30] == ["aa"]
    assert id_counts[0] - id_counts[1] == Counter([31, 50])
    assert id_counts[1] - id_counts[2] == Counter([60])
    (shortened,) = set(passage_deduped) - set(near_deduped)
    assert (
        shortened.doc_id == 61
        and len(shortened.text.split()) == 99
        and shortened.n_chars == len(shortened.text)
    )
    assert set(mixed) < set(passage_deduped) and 1 < max(id_counts[3].values()) <= 3
    assert id_counts[4] == id_counts[3] and all(
        row.n_tokens == len(row.ids) > 0 for row in encoded
    )
    assert {row.score for row in mixed} == {"extra"}


@pytest.mark.parametrize("num_rows", [0, 12])
def test_pipeline_runs_end_to_end_from_directory(spark, rows, tmp_path, num_rows):
    documents(spark, rows[:num_rows], EXTRA_COLUMNS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == ["doc_id", "lang", "source", "n_tokens", "ids"]
    assert result_df.count() == pytest.approx(num_rows, rel=0.25)
