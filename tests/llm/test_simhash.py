"""Tests for SimHash fingerprints, near-duplicate pairs and connected components against brute-force references."""

import itertools
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from tallymill.llm import queries, simhash
from tests.comparing import assert_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose, split_words
from tests.running import get_physical_plan, run_queries


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def compute_simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], ">u8"
    )
    bit_counts = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)))


def compute_expected_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [compute_simhash(text) for _, text in rows]
    bits = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= 2
    component_ids = np.array(
        [2**63 - 1 if doc_id is None else doc_id for doc_id, _ in rows]
    )
    previous_ids = None
    while not np.array_equal(component_ids, previous_ids):
        component_ids, previous_ids = (
            np.where(adjacency, component_ids, component_ids[:, None]).min(axis=1),
            component_ids,
        )
    return list(
        zip((doc_id for doc_id, _ in rows), fingerprints, component_ids.tolist())
    )


@pytest.mark.parametrize(
    "max_distance, most_per_signature", [(0, 256), (2, 256), (2, 3), (3, 20)]
)
def test_finds_exactly_the_pairs_within_hamming_distance(
    spark, max_distance, most_per_signature
):
    rng = random.Random(max_distance)
    base_fingerprint = rng.getrandbits(64)
    flippable_bits = [0, 3, 15, 16, 30, 31, 32, 33, 47, 48, 62, 63]
    fingerprints = {
        base_fingerprint
        ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 4)))
        for _ in range(200)
    }
    fingerprints_df = spark.createDataFrame(
        [(signed(fingerprint),) for fingerprint in fingerprints] * 2, "fingerprint long"
    )
    expected_pairs = (
        pair
        for pair in itertools.combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= max_distance
    )
    pairs_df = simhash.find_near_duplicate_pairs(
        fingerprints_df, max_distance, most_per_signature
    )
    assert_rows(pairs_df, (sorted(map(signed, pair)) for pair in expected_pairs))


def test_dedup_handles_edge_cases_duplicates_and_transitive_chains(spark):
    rng = random.Random(0)
    words, edit_chain = prose(rng, 400).split(), []
    for _ in range(25):
        words[rng.randrange(len(words))] = "changed"
        edit_chain.append(" ".join(words))
    texts = [
        *EDGE_CASE_TEXTS,
        "TWO\nWORDS",
        "É a b",
        "é a b",
        *edit_chain,
        prose(rng, 30_000),
    ]
    rows = [
        *enumerate(texts, -2),
        *[(500, "the same row twice")] * 2,
        (500, "another"),
        (None, "one"),
        (None, "alone"),
    ]
    expected = compute_expected_groups(rows)
    docs_df = documents(spark, rows)
    groups_df = simhash.near_duplicate_groups(docs_df).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert_rows(
        groups_df,
        (
            (doc_id, signed(fingerprint), component_id)
            for doc_id, fingerprint, component_id in expected
        ),
    )

    deduped_df = simhash.drop_near_duplicates(docs_df)
    representatives = {
        row
        for row, (doc_id, _, component_id) in zip(rows, expected)
        if component_id in (doc_id, 2**63 - 1)
    }
    assert (
        deduped_df.columns == docs_df.columns and len(representatives) < len(rows) - 15
    )
    assert_rows(deduped_df.select("doc_id", "text"), representatives)


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).count() == 0


def test_simhash_groups_query_matches_reference(sample_tables, answer):
    table = pq.read_table(f"{sample_tables}/documents.parquet")
    expected = compute_expected_groups(
        list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    )
    groups_df = answer(queries.simhash_groups)
    assert_rows(
        groups_df,
        (
            (doc_id, f"{fingerprint:016x}", component_id)
            for doc_id, fingerprint, component_id in expected
        ),
    )


def get_signature_join_strategies(spark, operator) -> set[str]:
    """Return the join strategies ``operator`` uses for the signature self-join when the input's estimated size is small."""

    def query(session, _tables_dir):
        return operator(
            documents(session, [(1, "one small text"), (2, "another small text")])
        )

    plans = run_queries(spark, "", [query])[query].result().written_plans
    return {
        strategy
        for plan in plans
        for strategy in re.findall(r"(\w+Join) \[value#.*, Inner", plan)
    }


def test_drop_near_duplicates_does_not_broadcast_signatures(spark):
    assert get_signature_join_strategies(spark, simhash.drop_near_duplicates) == {
        "SortMergeJoin"
    }


def test_near_duplicate_groups_does_not_broadcast_signatures(spark):
    assert get_signature_join_strategies(spark, simhash.near_duplicate_groups) == {
        "SortMergeJoin"
    }


@pytest.mark.parametrize(
    "operator", [simhash.near_duplicate_groups, simhash.drop_near_duplicates]
)
def test_document_level_tables_are_not_broadcast(spark, operator):
    result_df = operator(
        documents(spark, [(1, "one small text"), (2, "another small text")])
    )
    assert len(result_df.collect()) == 2
    assert "Broadcast" not in get_physical_plan(result_df)
