"""Near-duplicate detection using 64-bit SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance ``k`` are split into ``k // 2 + 1`` segments, some segment differs in at
most one bit (Zhang et al., "HmSearch", 2013). Each fingerprint is therefore indexed by every segment and its one-bit
wildcard variants. An equi-join on these signatures finds all candidate pairs, which are verified by full distance.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from tallymill.functions.columns import struct_array_literal
from tallymill.llm.batches import (
    to_list_array,
    expand_ranges,
    apply_in_chunks,
    list_lengths,
    lengths_to_offsets,
)
from tallymill.llm.rows import (
    ROW_KEY,
    ROW_COLUMN,
    text_or_empty,
    unwrap_rows,
    with_row_key,
)
from tallymill.llm.words import split_words
from tallymill.operators.graphs import connected_components
from tallymill.operators.joins import join_summary
from tallymill.scratch import materialize, releasing_shuffles, temporary_folder

FINGERPRINT_BITS = 64
SEED = 42

# Signatures with more fingerprints than this are split before the join to limit skew.
MAX_PER_SIGNATURE = 256

_SIGNATURE_KEY = ["value", "wild", "free", "slack"]
_VARIANT_TYPE = StructType().add("segment", "long").add("wildcard", "long")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = split_words(pc.ascii_lower(texts))
    lengths = list_lengths(words)
    shingle_counts = np.maximum(lengths - shingle_words + 1, 1)
    widths = np.minimum(lengths, shingle_words).repeat(shingle_counts)
    word_indices = expand_ranges(
        expand_ranges(lengths_to_offsets(lengths)[:-1], shingle_counts), widths
    )
    shingles = pc.binary_join(
        to_list_array(widths, words.flatten().take(word_indices)), " "
    ).cast(pa.binary())
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles.to_numpy(zero_copy_only=False), repeat(SEED)),
        np.uint64,
    )
    offsets = lengths_to_offsets(shingle_counts)[:-1]
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in np.arange(FINGERPRINT_BITS, dtype=np.uint64):
        fingerprints |= (
            2 * np.add.reduceat(hashes >> bit & 1, offsets) > shingle_counts
        ) << bit
    return pa.array(fingerprints.view(np.int64) * (lengths > 0))


def _bitmask(bits: list[int]) -> int:
    """Return a signed long with only ``bits`` set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)


def _generate_variants(free: int, slack: int) -> Iterator[Row]:
    """Yield each segment of the ``free`` bits and its one-bit wildcard variants.

    Fingerprints that differ in at most ``slack`` of these bits match on at least one variant. When ``slack`` is even,
    the last segment needs no wildcards: two differences in every other segment exhaust the distance budget.
    """
    bits = [bit for bit in range(FINGERPRINT_BITS) if free >> bit & 1]
    num_segments = slack // 2 + 1
    for index in range(num_segments):
        segment = bits[
            len(bits) * index // num_segments : len(bits) * (index + 1) // num_segments
        ]
        yield Row(segment=_bitmask(segment), wildcard=0)
        if slack % 2 or index < num_segments - 1:
            yield from (
                Row(segment=_bitmask(segment), wildcard=_bitmask([bit]))
                for bit in segment
            )


def _build_signatures(
    fingerprints: DataFrame, variant_specs: list[tuple[int, int]]
) -> DataFrame:
    """Explode each fingerprint into one signature per variant of its ``free`` bits and ``slack``.

    ``variant_specs`` must list every (``free``, ``slack``) pair in the input. A signature holds the bits not yet
    indexed (``free``), the wildcard bits (``wild``), the ``value`` of all other bits and the remaining ``slack``.
    """
    variants = (
        F.when(
            F.expr(f"free = {free}L AND slack = {slack}"),
            struct_array_literal(_generate_variants(free, slack), _VARIANT_TYPE),
        )
        for free, slack in variant_specs
    )
    # Signatures are many times larger than their input, so partitions must not be coalesced based on input size.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        fingerprints.repartition(num_partitions, "fingerprint")
        .select("*", F.inline(F.coalesce(*variants)))
        .selectExpr(
            "fingerprint",
            "free & ~segment AS free",
            "wild | wildcard AS wild",
            "slack - int(wildcard != 0) AS slack",
        )
        .selectExpr("*", "fingerprint & ~(free | wild) AS value")
    )


def _verify_candidate_pairs(signatures: DataFrame, max_distance: int) -> DataFrame:
    """Self-join on signature and return the pairs within ``max_distance``.

    Pairs that agree on a wildcard bit are skipped, since the variant without that wildcard finds them.
    """
    low, high = (
        signatures.withColumnRenamed("fingerprint", name) for name in ("low", "high")
    )
    is_match = f"low < high AND (low ^ high) & wild = wild AND bit_count(low ^ high) <= {max_distance}"
    # Force a sort-merge join: Spark estimates the size before the explode and would broadcast millions of signatures.
    return (
        low.join(high.hint("merge"), _SIGNATURE_KEY)
        .filter(is_match)
        .select("low", "high")
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    max_per_signature: int = MAX_PER_SIGNATURE,
) -> DataFrame:
    """Return all pairs (``low``, ``high``) of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    Near-duplicates concentrate in a few skewed signatures. These are re-indexed by variants of their free bits until
    every signature has at most ``max_per_signature`` fingerprints, or too few free bits to hold many more.
    """
    spark = fingerprints.sparkSession
    pending = fingerprints.selectExpr(
        "fingerprint", "-1L AS free", "0L AS wild", f"{max_distance} AS slack"
    ).distinct()
    variant_specs, pairs = [(-1, max_distance)], []
    with temporary_folder(spark, "signatures") as temp_dir, releasing_shuffles(spark):
        while variant_specs:
            signatures = _build_signatures(pending, variant_specs)
            sizes = signatures.groupBy(*_SIGNATURE_KEY).count()
            skewed = materialize(
                sizes.filter(
                    f"count > {max_per_signature} AND bit_count(free) > slack"
                ),
                temp_dir,
            )
            # Safe to collect: the number of specs is bounded by how 64 bits are segmented, not by the data size.
            variant_specs = skewed.select("free", "slack").distinct().collect()
            pairs.append(
                _verify_candidate_pairs(
                    signatures.join(skewed, _SIGNATURE_KEY, "left_anti"), max_distance
                )
            )
            if variant_specs:
                pending = materialize(
                    signatures.join(skewed, _SIGNATURE_KEY, "left_semi"), temp_dir
                )
        return materialize(reduce(DataFrame.union, pairs).distinct())


def _assign_components(
    keyed_docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row key with its ``fingerprint`` and ``first``, the smallest row key in its connected component.

    Per-document tables can look small on disk even when their hash tables are large, so they always use sort-merge
    joins, which avoid loading a whole table into one process.
    """
    if shingle_words < 1 or not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"Shingles need a word, and the distance must be from 0 to {FINGERPRINT_BITS - 1}"
        )
    fingerprint = apply_in_chunks(
        partial(_compute_fingerprints, shingle_words),
        "long",
        text_or_empty(f"{ROW_COLUMN}.text"),
    )
    fingerprints = materialize(
        keyed_docs.select(*ROW_KEY, fingerprint.alias("fingerprint")).distinct()
    )
    components = connected_components(
        find_near_duplicate_pairs(fingerprints, max_distance)
    )
    assigned = fingerprints.join(
        components.withColumnRenamed("node", "fingerprint").hint("merge"),
        "fingerprint",
        "left",
    )
    assigned = assigned.withColumn("component", F.coalesce("component", "fingerprint"))
    min_keys = assigned.groupBy("component").agg(
        F.min(F.struct(*ROW_KEY)).alias("first")
    )
    return join_summary(assigned, min_keys.hint("merge"), "component")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Add each document's ``fingerprint`` (a long) and ``component_id``, the smallest ``doc_id`` in its group.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's ASCII-lowercased shingles.
    Groups are the connected components of documents whose fingerprints differ in at most ``max_distance`` bits.
    Fingerprints are deduplicated first, so exact duplicates generate no candidate pairs.

    A text with fewer than ``shingle_words`` words is a single shingle. A null text or one without words has
    fingerprint 0 and is matched like any other. Duplicate rows get the same result. A null ``doc_id`` is treated as
    the maximum long. Ties leave the bit at 0. Long texts are not truncated, and empty input returns no rows.
    """
    keyed_docs = with_row_key(docs)
    assigned = keyed_docs.join(
        _assign_components(keyed_docs, shingle_words, max_distance).hint("merge"),
        ROW_KEY,
    )
    return unwrap_rows(
        assigned, fingerprint=F.col("fingerprint"), component_id=F.col("first.doc")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest ``doc_id``, unchanged, from each of the ``near_duplicate_groups``."""
    keyed_docs = with_row_key(docs)
    min_keys = _assign_components(keyed_docs, shingle_words, max_distance).filter(
        F.col("first") == F.struct(*ROW_KEY)
    )
    return unwrap_rows(
        keyed_docs.join(min_keys.hint("merge"), ROW_KEY, "left_semi").dropDuplicates(
            ROW_KEY
        )
    )
