"""Word statistics for vocabularies too large to count exactly. Shuffles mergeable sketches instead of words."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions import text

# 2 ** 14 HyperLogLog registers give a standard error of 0.8 percent.
SKETCH_BITS = 14

# The frequent-items sketch overcounts by at most this factor * total count / number of items tracked.
_FREQUENT_ITEMS_ERROR = 3.5


def _extract_normalized_words(articles: DataFrame) -> DataFrame:
    tokens = text.split_tokens(
        text.normalized(text.clean_text("content", text.WORD_CHARACTERS))
    )
    words = articles.select(F.explode(tokens).alias("word")).filter(
        text.is_word("word")
    )
    return words.withColumn("script", text.script("word"))


def estimate_vocabulary_sizes(articles: DataFrame) -> DataFrame:
    """Return exact occurrences and approximate distinct words per script and word length (0 means all lengths)."""
    by_length = (
        _extract_normalized_words(articles)
        .groupBy("script", F.length("word").alias("length"))
        .agg(
            F.count("*").alias("occurrences"),
            F.hll_sketch_agg("word", SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        by_length.withColumn("length", F.explode(F.array("length", F.lit(0))))
        .groupBy("script", "length")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def estimate_frequent_words(
    articles: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Return all Russian and Latin words whose relative frequency within their script is at least ``min_support``.

    Words below half that frequency are never returned. The error in ``count_estimate`` is less than
    ``min_support * script_total / 4``.
    """
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / (min_support / 4))
    return (
        _extract_normalized_words(articles)
        .groupBy("script")
        .agg(
            F.count("*").alias("script_total"),
            F.expr(
                f"approx_top_k(word, {math.ceil(2 / min_support)}, {max_items_tracked})"
            ).alias("top"),
        )
        .filter("script != 'mixed'")
        .select(
            "script", F.inline("top").alias("word", "count_estimate"), "script_total"
        )
        .filter(F.col("count_estimate") >= 0.75 * min_support * F.col("script_total"))
    )
