"""Exact top-k inner product search using columnar branch and bound.

Candidates are stored with one row per dimension, and scores are accumulated one block of dimensions at a time. The
contribution of the remaining dimensions is bounded by the product of the two remaining norms (Cauchy-Schwarz). After
each block, candidates that can no longer reach a query's top k are pruned and the arrays are compacted.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.batches import expand_ranges, list_lengths, lengths_to_row_indices
from tallymill.scratch import materialize

QUERIES_PER_BLOCK = 4_096
CANDIDATES_PER_BLOCK = 8_192

_DIMENSION_BATCH_SIZE = 16
_QUERY_BATCH_SIZE = 128
_CANDIDATE_BATCH_SIZE = 1_024

# Below this fraction of unpruned pairs, scoring a sparse pair list is cheaper than dense matrix multiplication.
_SPARSE_THRESHOLD = 1 / 32

# Inner products are exact in floating point for vectors with a squared norm below this limit.
_FLOAT_EXACT_LIMIT = 2.0**50


class _Vectors(NamedTuple):
    """One column per vector: its components by block, and an integer upper bound on the norm left after each block."""

    ids: np.ndarray
    blocks: np.ndarray
    remaining: np.ndarray

    def part(self, start: int, stop: int) -> "_Vectors":
        return _Vectors(*(array[..., start:stop] for array in self))


def _to_dimension_blocks(vectors: pa.ListArray, num_blocks: int) -> np.ndarray:
    lengths = list_lengths(vectors)
    matrix = np.zeros((num_blocks * _DIMENSION_BATCH_SIZE, len(vectors)), np.int64)
    matrix[expand_ranges(0, lengths), lengths_to_row_indices(lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix.reshape(num_blocks, _DIMENSION_BATCH_SIZE, len(vectors))


def _remaining_norms(blocks: np.ndarray) -> np.ndarray:
    squared_norms = (blocks * blocks).sum(axis=1)
    ceil_sqrt = np.frompyfunc(lambda x: math.isqrt(int(x) - 1) + 1 if x else 0, 1, 1)
    return ceil_sqrt(squared_norms.sum(axis=0) - squared_norms.cumsum(axis=0)).astype(
        blocks.dtype
    )


def _prepare_vectors(*tables: pa.Table) -> list[_Vectors]:
    """Return each table's vectors sorted by id, as floats if scores stay exact and as Python integers otherwise."""
    tables = [table.sort_by("vec_id") for table in tables]
    vector_arrays = [table["vector"].combine_chunks() for table in tables]
    num_blocks = math.ceil(
        max(list_lengths(vectors).max(initial=1) for vectors in vector_arrays)
        / _DIMENSION_BATCH_SIZE
    )
    block_arrays = [
        _to_dimension_blocks(vectors, num_blocks) for vectors in vector_arrays
    ]
    max_squared_norm = max(
        np.square(blocks, dtype=float).sum(axis=(0, 1)).max(initial=0)
        for blocks in block_arrays
    )
    block_arrays = [
        blocks.astype(float if max_squared_norm < _FLOAT_EXACT_LIMIT else object)
        for blocks in block_arrays
    ]
    return [
        _Vectors(table["vec_id"].to_numpy(), blocks, _remaining_norms(blocks))
        for table, blocks in zip(tables, block_arrays)
    ]


def _find_pairs_above_threshold(
    queries: _Vectors, candidates: _Vectors, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the query index, candidate index and score of every pair that exceeds its query's threshold."""
    block_indices = iter(range(len(queries.blocks)))
    active, scores = np.arange(len(candidates.ids)), 0
    for block in block_indices:
        scores = scores + queries.blocks[block].T @ candidates.blocks[block].take(
            active, axis=1
        )
        pair_mask = (
            scores
            + np.outer(queries.remaining[block], candidates.remaining[block, active])
            > thresholds[:, None]
        )
        keep_mask = pair_mask.any(axis=0)
        if not keep_mask.all():
            active, scores, pair_mask = (
                array.compress(keep_mask, axis=-1)
                for array in (active, scores, pair_mask)
            )
        if np.count_nonzero(pair_mask) <= _SPARSE_THRESHOLD * pair_mask.size:
            break
    rows, columns = np.nonzero(pair_mask)
    columns, scores = active[columns], scores[pair_mask]
    for block in block_indices:
        scores = scores + (
            queries.blocks[block][:, rows] * candidates.blocks[block][:, columns]
        ).sum(axis=0)
        keep_mask = (
            scores
            + queries.remaining[block, rows] * candidates.remaining[block, columns]
            > thresholds[rows]
        )
        rows, columns, scores = rows[keep_mask], columns[keep_mask], scores[keep_mask]
    return rows, columns, scores


def _select_top_k(queries: _Vectors, candidates: _Vectors, k: int) -> pa.Table:
    """Return each query's top ``k``. Candidates are sorted by id, so a later one must strictly exceed the k-th score."""
    thresholds = np.full(len(queries.ids), -np.inf, queries.blocks.dtype)
    top_k = [np.empty(0, np.int64), np.empty(0, np.int64), thresholds[:0]]
    start = 0
    while start < len(candidates.ids):
        # Start with small batches, since nothing can be pruned until the thresholds are set.
        batch = candidates.part(
            start, start + min(max(start, 2 * k), _CANDIDATE_BATCH_SIZE)
        )
        rows, columns, scores = _find_pairs_above_threshold(queries, batch, thresholds)
        non_self_mask = queries.ids[rows] != batch.ids[columns]
        rows, ids, scores = (
            np.append(old, new[non_self_mask])
            for old, new in zip(top_k, (rows, batch.ids[columns], scores))
        )
        order, ranks = np.lexsort((ids, -scores, rows)), expand_ranges(
            0, np.bincount(rows)
        )
        top_k = [array[order[ranks < k]] for array in (rows, ids, scores)]
        thresholds[rows[order[ranks == k - 1]]] = scores[order[ranks == k - 1]]
        start += len(batch.ids)
    rows, ids, scores = top_k
    scores = np.clip(scores, -(2**63), 2**63 - 1).astype(np.int64)
    return pa.table({"query_id": queries.ids[rows], "vec_id": ids, "score": scores})


def _search_tile(query_rows: pa.Table, candidate_rows: pa.Table, *, k: int) -> pa.Table:
    queries, candidates = _prepare_vectors(query_rows, candidate_rows)
    starts = range(0, max(len(queries.ids), 1), _QUERY_BATCH_SIZE)
    return pa.concat_tables(
        _select_top_k(queries.part(start, start + _QUERY_BATCH_SIZE), candidates, k)
        for start in starts
    )


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector``: floor(scale * x) for each x in ``embedding``, or null if not finite."""

    def quantize_component(value: Column) -> Column:
        return F.when(F.abs(value) < math.inf, F.floor(value.cast("double") * scale))

    return embeddings.select(
        "vec_id", F.transform("embedding", quantize_component).alias("vector")
    )


def _assign_blocks(
    vectors_df: DataFrame, block_size: int, block_column: str
) -> tuple[DataFrame, Column]:
    """Return distinct valid vectors with a hashed block id in ``block_column``, and a column that explodes all block ids."""
    typed_df = vectors_df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    valid_df = materialize(
        typed_df.filter(
            "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
        ).distinct()
    )
    num_blocks = max(math.ceil(valid_df.count() / block_size), 1)
    bucketed_df = valid_df.withColumn(
        block_column, F.pmod(F.hash("vec_id", "vector"), F.lit(num_blocks))
    )
    return bucketed_df, F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))).alias(
        block_column
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    queries_per_block: int = QUERIES_PER_BLOCK,
    candidates_per_block: int = CANDIDATES_PER_BLOCK,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Inputs can be any size: each is
    hash-partitioned into blocks, and a task searches one candidate block against one query block at a time.

    Ties go to the smaller id, and a query never matches its own id. Rows with a null id, vector or component are
    dropped. Duplicate rows count once, and different queries with the same id share one ranking. Shorter vectors are
    zero-padded. Scores are exact, but are clipped to the range of a long. Empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    tile_keys = ["query_block", "candidate_block"]
    queries, query_blocks = _assign_blocks(queries, queries_per_block, "query_block")
    candidates, candidate_blocks = _assign_blocks(
        candidates, candidates_per_block, "candidate_block"
    )
    query_groups = queries.select("*", candidate_blocks).groupBy(tile_keys)
    candidate_groups = candidates.select("*", query_blocks).groupBy(tile_keys)
    matches_df = query_groups.cogroup(candidate_groups).applyInArrow(
        partial(_search_tile, k=k), "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
