"""Tests for exact top-k search against brute-force scoring of all pairs."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm import queries, search
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.samples import with_conflicting_columns


def compute_expected_top_k(query_rows: list[tuple], candidates: list[tuple], k: int):
    for query_id, query_vector in query_rows:
        other_candidates = (
            candidate for candidate in candidates if candidate[0] != query_id
        )
        neg_scores = [
            (-sum(map(math.prod, zip(query_vector, vector))), vec_id)
            for vec_id, vector in other_candidates
        ]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:k], 1)
        )


@pytest.mark.parametrize("largest", [1, 100, 2**28])
def test_top_k_handles_ties_duplicates_and_large_components_across_blocks(
    spark, largest
):
    vectors = (
        np.random.default_rng(0).integers(-largest, largest + 1, (400, 40)).tolist()
    )
    candidate_rows = list(
        enumerate([*vectors, *[vectors[0]] * 200, [0] * 40, vectors[1][:7], []], -50)
    )
    query_rows = candidate_rows[::23] + candidate_rows[-3:]
    input_dfs = (
        with_conflicting_columns(
            spark.createDataFrame(rows * 2, "vec_id long, vector array<long>")
        )
        for rows in (query_rows, candidate_rows)
    )
    top_k_df = search.top_inner_products(
        *input_dfs, k=5, queries_per_block=10, candidates_per_block=150
    )
    assert_rows(top_k_df, compute_expected_top_k(query_rows, candidate_rows, 5))


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_embeddings = [
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate([[1.0, -0.001], [0.5, 0.5], [-1.0, 0.0], *invalid_embeddings]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = search.quantize_embeddings(
        with_conflicting_columns(
            spark.createDataFrame(rows, "vec_id long, embedding array<float>")
        )
    )
    valid_rows = list(enumerate([[256, -1], [128, 128], [-256, 0]]))
    assert_rows(
        search.top_inner_products(vectors_df, vectors_df),
        compute_expected_top_k(valid_rows, valid_rows, 5),
    )
    assert search.top_inner_products(vectors_df, vectors_df.limit(0)).count() == 0
    assert search.top_inner_products(vectors_df.limit(0), vectors_df).count() == 0


def test_clips_score_on_int64_overflow(spark):
    vectors_df = search.quantize_embeddings(
        spark.createDataFrame(
            [(1, [1e30]), (2, [1e30])], "vec_id long, embedding array<float>"
        )
    )
    assert_rows(
        search.top_inner_products(vectors_df, vectors_df),
        [(1, 1, 2, 2**63 - 1), (2, 1, 1, 2**63 - 1)],
    )


def test_prunes_candidates_below_threshold_before_reading_remaining_dimensions():
    vectors = [[9] * 32, [-9] * 32]
    query_vectors, candidates = search._prepare_vectors(
        *[pa.table({"vec_id": [0, 1], "vector": vectors})] * 2
    )
    # Overwrite a block after the bounds are computed: if it were read, the second candidate would score highest.
    candidates.blocks[1, :, 1] = 1_000
    _, candidate_indices, _ = search._find_pairs_above_threshold(
        query_vectors.part(0, 1), candidates, np.array([100.0])
    )
    assert candidate_indices.tolist() == [0]


def test_nearest_embeddings_query_matches_reference_sql(sample_tables, answer):
    assert_matches_sql(
        answer(queries.nearest_embeddings),
        queries.NEAREST_EMBEDDINGS_SQL,
        sample_tables,
    )
