"""Mix sources to target weights using systematic sampling.

Each document has an expected copy count of ``target / source_size``. These counts are accumulated within each source
and shifted by one random offset. A document is sampled once for each integer that its interval of the cumulative sum
crosses. Sorting by size keeps each source's deviation from its target below the size of its largest document.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.rows import (
    ROW_KEY,
    ROW_COLUMN,
    text_or_empty,
    unwrap_rows,
    with_row_key,
)
from tallymill.llm.words import extract_words
from tallymill.operators.ordering import BLOCK, rank_by_count, running_sums, with_blocks
from tallymill.scratch import materialize

# Adds a ``weight`` column to a DataFrame with one row per source.
WeightFunction = Callable[[DataFrame], DataFrame]

# Null-safe join key: encodes the source as two non-null columns so that the null source also matches.
_SOURCE_KEY = ["unnamed", "name"]

# Fixed-point scale for summing expected copy counts, so that rounding does not depend on partitioning.
_WEIGHT_SCALE = 10**12


def weights_by_name(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name, with ``None`` for the null source. Unlisted sources get 0 and are excluded."""
    weight_map = F.create_map(
        *(
            F.lit(item)
            for pair in weights.items()
            if pair[0] is not None
            for item in pair
        )
    )
    weight = F.when(F.col("unnamed"), weights.get(None)).otherwise(
        weight_map.cast("map<string, double>")[F.col("name")]
    )
    return lambda sources: sources.withColumn("weight", F.zeroifnull(weight))


def round_robin_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted in code-point order with null last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = rank_by_count(
            sources.withColumn("named", F.expr("int(NOT unnamed)")), "named", "name"
        )
        weight = F.lit([float(value) for value in cycle])[
            ((F.col("position") - 1) % len(cycle)).cast("int")
        ]
        return ranked.withColumn("weight", weight).drop("named", "position")

    return assign_weights


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` size in proportion to its weight, redistributing the excess from capped sources."""
    cap = F.col("source_size") * max_copies
    words_per_weight = 0.0
    num_capped = -1
    while True:
        is_capped = (F.col("weight") > 0) & (F.col("weight") * words_per_weight >= cap)
        totals = sources.agg(
            F.count_if(is_capped).alias("capped"),
            (
                F.sum("source_size") * share
                - F.sum(F.when(is_capped, cap).otherwise(0))
            ).alias("left"),
            F.sum(F.when(~is_capped & (F.col("weight") > 0), F.col("weight"))).alias(
                "weight"
            ),
        ).first()
        if totals.capped == num_capped or not totals.weight:
            return sources.withColumn(
                "target",
                F.least(
                    cap, F.greatest(F.col("weight") * words_per_weight, F.lit(0.0))
                ),
            )
        words_per_weight = max(words_per_weight, totals.left / totals.weight)
        num_capped = totals.capped


def _sample_copy_counts(
    sampling_units: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Add each document's ``copies``. The cumulative sum is computed in blocks to handle skewed sources."""
    sort_columns = ["mass", "lot", *ROW_KEY]
    blocked_units = with_blocks(
        sampling_units.withColumn("lot", F.xxhash64(F.lit(seed), *ROW_KEY)),
        [*_SOURCE_KEY, *sort_columns],
    )
    sampling_rate = F.zeroifnull(F.try_divide("target", "source_size"))
    targets = targets.withColumns(
        {
            "expected": F.round(sampling_rate * _WEIGHT_SCALE).cast("decimal(20, 0)"),
            "offset": F.pmod(
                F.xxhash64(F.lit(seed), *_SOURCE_KEY), F.lit(_WEIGHT_SCALE)
            ),
        }
    )
    # Replicate the targets per block first: joining on source alone would shuffle a hot key into one partition.
    block_targets = materialize(
        blocked_units.select(*_SOURCE_KEY, BLOCK).distinct().join(targets, _SOURCE_KEY)
    )
    cumulative = running_sums(
        blocked_units.join(block_targets, [*_SOURCE_KEY, BLOCK]),
        _SOURCE_KEY,
        sort_columns,
        so_far=F.col("expected"),
    )
    copies_expr = f"(so_far + offset) DIV {_WEIGHT_SCALE} - (so_far + offset - expected) DIV {_WEIGHT_SCALE}"
    return cumulative.withColumn("copies", F.expr(copies_expr))


def _build_mix_plan(
    docs: DataFrame, weights: WeightFunction, share: float, max_copies: int, seed: int
) -> DataFrame:
    source = F.col(ROW_COLUMN)["source"].cast("string")
    rows = with_row_key(docs).withColumns(
        {"unnamed": source.isNull(), "name": F.coalesce(source, F.lit(""))}
    )
    join_keys = [*_SOURCE_KEY, *ROW_KEY]
    word_count = F.size(extract_words(text_or_empty(f"{ROW_COLUMN}.text"))).cast("long")
    sampling_units = materialize(
        rows.groupBy(*join_keys, word_count.alias("size"))
        .count()
        .selectExpr("*", "size * count AS mass")
    )
    sources = materialize(
        weights(
            sampling_units.groupBy(*_SOURCE_KEY).agg(F.sum("mass").alias("source_size"))
        )
    )
    return rows.join(
        _sample_copy_counts(
            sampling_units, _with_targets(sources, share, max_copies), seed
        ),
        join_keys,
    )


def plan_mix(
    docs: DataFrame,
    weights: WeightFunction,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count for a mix of ``share`` times the total word count of ``docs``.

    Adds ``size`` and ``source_size`` in words, the ``target`` of the document's ``source``, ``copies`` and ``taken``
    (words sampled). Targets are capped at ``max_copies`` times the source size, and copy counts at ``max_copies``. If
    all sources hit the cap, the mix is smaller than requested. The result depends on ``seed`` but not on row order.

    Null text has size 0, and null is a valid source. Sources with no words or no positive weight get a target of 0.
    Duplicate rows are all counted and are sampled as one unit. ``doc_id`` may be null or non-unique. Documents of
    equal size are ordered by hash, and documents are never truncated. Empty input returns no rows.
    """
    plan = _build_mix_plan(docs, weights, share, max_copies, seed)
    output_columns = {
        name: F.col(name) for name in ("size", "source_size", "target", "copies")
    }
    return unwrap_rows(plan, **output_columns, taken=F.col("size") * F.col("copies"))


def mix_sources(
    docs: DataFrame,
    weights: WeightFunction,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs``, returning each row unchanged as many times as ``plan_mix`` specifies."""
    plan = _build_mix_plan(docs, weights, share, max_copies, seed)
    return unwrap_rows(
        plan.select(
            ROW_COLUMN, F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        )
    )
