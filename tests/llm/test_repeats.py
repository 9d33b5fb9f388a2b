"""Tests for suffix arrays and byte- and word-level passage deduplication against brute-force references."""

import hashlib
import itertools
import os
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallymill.llm import queries
from tallymill.llm.repeats import routing
from tallymill.llm.repeats.substring_dedup import remove_repeated_words
from tallymill.llm.repeats.suffix_array import (
    build_permuted_lcp_array,
    build_suffix_array,
)
from tallymill.llm.repeats.suffix_dedup import remove_repeated_bytes
from tallymill.llm.repeats.units import ByteUnits
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose, split_words


def mask_to_spans(mask: list[bool]) -> list[dict]:
    boundaries = np.flatnonzero(np.diff([False, *mask, False])).tolist()
    return [
        {"start": start, "stop": stop}
        for start, stop in zip(boundaries[::2], boundaries[1::2])
    ]


def build_removal_mask(length: int, window: int, starts) -> list[bool]:
    mask = [False] * length
    for start in starts:
        mask[start : start + window] = [True] * window
    return mask


def get_sliding_windows(sequence, window: int) -> list:
    return [
        sequence[start : start + window] for start in range(len(sequence) - window + 1)
    ]


def compute_expected_byte_dedup(rows: list[tuple], window: int):
    texts = [(text or "").encode() for _, text in rows]
    ngram_counts = Counter(
        ngram for text in texts for ngram in get_sliding_windows(text, window)
    )
    for (doc_id, _), text in zip(rows, texts):
        mask = build_removal_mask(
            len(text),
            window,
            (
                start
                for start, ngram in enumerate(get_sliding_windows(text, window))
                if ngram_counts[ngram] > 1
            ),
        )
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, mask) if not is_removed
        )
        yield doc_id, len(text), sum(mask), mask_to_spans(
            mask
        ), kept_bytes, kept_bytes.decode(errors="ignore")


def compute_expected_word_dedup(rows: list[tuple], window: int):
    tokenized_docs = [
        (np.inf if doc_id is None else doc_id, tuple(split_words(text)))
        for doc_id, text in rows
    ]
    first_doc_by_ngram = {
        ngram: sort_key
        for sort_key, words in sorted(tokenized_docs, reverse=True)
        for ngram in get_sliding_windows(words, window)
    }
    for (doc_id, _), (sort_key, words) in zip(rows, tokenized_docs):
        starts = (
            start
            for start, ngram in enumerate(get_sliding_windows(words, window))
            if first_doc_by_ngram[ngram] < sort_key
        )
        mask = build_removal_mask(len(words), window, starts)
        kept_text = " ".join(
            word for word, is_removed in zip(words, mask) if not is_removed
        )
        yield doc_id, len(words), sum(mask), mask_to_spans(mask), kept_text


def assert_dedup_matches_reference(
    spark, rows: list[tuple], min_bytes: int, window: int, **limits
) -> None:
    byte_dedup_df = remove_repeated_bytes(documents(spark, rows), min_bytes, **limits)
    columns = ["doc_id", "n_bytes", "n_removed", "removed", "kept_bytes", "kept_text"]
    assert_rows(
        byte_dedup_df.select(columns), compute_expected_byte_dedup(rows, min_bytes)
    )
    word_dedup_df = remove_repeated_words(documents(spark, rows), window, **limits)
    columns = ["doc_id", "n_words", "n_removed", "removed", "kept_text"]
    assert_rows(
        word_dedup_df.select(columns), compute_expected_word_dedup(rows, window)
    )


@given(st.lists(st.sampled_from([0, 1, 255]), max_size=80).map(bytes))
def test_suffix_and_lcp_arrays_match_naive_sort(text):
    data = np.frombuffer(text, np.uint8)
    expected_order = sorted(range(len(text)), key=lambda start: text[start:])
    assert build_suffix_array(data).tolist() == expected_order
    expected_lcp = {
        pos: len(os.path.commonprefix([text[pos:], text[prev_pos:]]))
        for prev_pos, pos in itertools.pairwise(expected_order)
    }
    actual_lcp = build_permuted_lcp_array(data, build_suffix_array(data))
    assert actual_lcp.tolist() == [expected_lcp.get(pos, 0) for pos in range(len(text))]


def test_suffix_array_recursion_handles_ranks_exceeding_16_bits():
    text = random.Random(0).randbytes(400_000)
    text += text[:30]
    assert build_suffix_array(np.frombuffer(text, np.uint8)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start : start + 40]
    )


def test_dedup_handles_edge_cases_duplicates_and_shared_passages(spark):
    rng = random.Random(1)
    shared_passage, intra_doc_passage, duplicate_text, duplicate_row_passage = (
        prose(rng, 60, language) for language in ("cc", "bb", "aa", "aa")
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{prose(rng, rng.randint(0, 40), 'cc')} {shared_passage} {prose(rng, rng.randint(0, 40), 'cc')}"
            for _ in range(9)
        ),
        f"{intra_doc_passage} {prose(rng, 20)}\n{intra_doc_passage}",
        duplicate_text,
        duplicate_text,
        duplicate_text.replace(" ", " \t"),
        *("z" * length for length in (199, 200)),
        "y" * 201,
        "ab " * 68,
        "la " * 2_000,
        f"{prose(rng, 30_000)} {shared_passage}",
    ]
    duplicate_rows = [(900, f"{duplicate_row_passage} and {duplicate_row_passage}")] * 2
    assert_dedup_matches_reference(
        spark,
        [
            *enumerate(texts, -3),
            *duplicate_rows,
            (None, duplicate_text),
            (901, "a"),
            (901, shared_passage),
        ],
        200,
        13,
    )


@pytest.mark.parametrize("min_bytes, window", [(24, 12), (2, 2)])
def test_dedup_is_exact_when_every_minimiser_is_split(spark, min_bytes, window):
    rng = random.Random(2)
    rows = [
        (doc_id, " ".join(rng.choices("aé", k=rng.randint(0, 120))))
        for doc_id in range(60)
    ]
    assert_dedup_matches_reference(
        spark, rows, min_bytes, window, most_pieces=2, shard_bytes=2_000
    )


def test_chunked_hashing_preserves_windows_at_chunk_boundaries(spark, monkeypatch):
    monkeypatch.setattr(routing, "_HASHED_UNITS", 64)
    words = prose(random.Random(4), 2_000).split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[333:900])),
        (3, " ".join(words[1_500:] + words[:777])),
    ]
    assert_dedup_matches_reference(spark, rows, 200, 13)


def test_empty_input_returns_no_rows(spark):
    assert_dedup_matches_reference(spark, [], 200, 13)


def test_passage_shared_by_all_documents_causes_no_shard_skew(spark, tmp_path):
    rng = random.Random(3)
    passage = prose(rng, 80)
    rows = [
        (doc_id, 0, 0, 1, f"{prose(rng, 40)} {passage} {prose(rng, 40)}".encode())
        for doc_id in range(300)
    ]
    texts_df = spark.createDataFrame(
        rows, "doc long, variant int, start int, copies long, text binary"
    )
    segment_dfs = list(
        routing.WindowRouter(
            ByteUnits, 200, judge=None, most_pieces=20
        )._balanced_pieces(texts_df, str(tmp_path))
    )
    segments = [segment for df in segment_dfs for segment in df.collect()]
    assert (
        len(segment_dfs) > 1
        and max(Counter(segment.minimiser for segment in segments).values()) <= 20
    )
    assert sum(
        segment.copies * (len(segment.text) - 199) for segment in segments
    ) == sum(len(row[4]) - 199 for row in rows)


def test_dedup_queries_match_reference(sample_tables, answer):
    table = pq.read_table(f"{sample_tables}/documents.parquet")
    rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    assert_rows(
        answer(queries.suffix_array_dedup),
        (
            (*row[:3], len(row[3]), hashlib.sha256(row[4]).hexdigest())
            for row in compute_expected_byte_dedup(rows, 200)
        ),
    )
    assert_matches_sql(
        answer(queries.substring_dedup), queries.SUBSTRING_DEDUP_SQL, sample_tables
    )
