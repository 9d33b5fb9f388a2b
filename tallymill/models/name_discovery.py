"""Discover names missing from a lexicon by scoring title-case words on their similarity to known names.

The model is naive Bayes over suffix and context features. It consists only of counts, so a word's own label can be
subtracted exactly (leave-one-out): every score comes from a model that never saw that word's label.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions import text
from tallymill.operators.text.names import NAME_KINDS
from tallymill.scratch import materialize

# Pseudo-count, in words, that smooths each feature value towards the prior.
SMOOTHING_WORDS = 5
# The features are correlated, so their evidence is discounted rather than added in full.
EVIDENCE_DISCOUNT = 0.5
SHARE_STEPS = 4


def _compute_token_usage(articles: DataFrame, count_threshold: int) -> DataFrame:
    """Count title-case uses, lower-case uses and capitalized neighbours for each frequent title-case ``token``."""
    trigrams = F.expr(
        "arrays_zip(array_prepend(tokens, NULL), tokens, slice(tokens, 2, size(tokens)))"
    )
    is_title = text.is_standalone_name("token")
    return (
        articles.select(text.tokens("content", text.NAME_CHARACTERS).alias("tokens"))
        .select(F.inline(trigrams).alias("previous", "token", "following"))
        .withColumn("lowered", F.lower("token"))
        .groupBy("lowered")
        .agg(
            F.count_if(is_title).alias("count"),
            F.expr("count_if(token = lowered)").alias("lower_count"),
            F.count_if(is_title & text.is_capitalized("previous")).alias(
                "after_capital"
            ),
            F.count_if(is_title & text.is_capitalized("following")).alias(
                "before_capital"
            ),
        )
        .filter(F.col("count") > count_threshold)
        .withColumn("token", F.initcap("lowered"))
    )


def _features() -> Column:
    def bucketize_ratio(expression: str) -> Column:
        return F.floor(F.expr(expression) * SHARE_STEPS)

    features = {
        "last two letters": [F.substring("token", -2, 2)],
        "last three letters": [F.substring("token", -3, 3)],
        "capitalized": [bucketize_ratio("count / (count + lower_count)")],
        "neighbours": [
            bucketize_ratio("after_capital / count"),
            bucketize_ratio("before_capital / count"),
        ],
        "frequency": [F.floor(F.log2("count"))],
    }
    return F.array(
        *(F.concat_ws(":", F.lit(name), *values) for name, values in features.items())
    )


def score_names(
    articles: DataFrame, lexicon: DataFrame, count_threshold: int = 5
) -> DataFrame:
    """Score every title-case ``token`` that occurs more than ``count_threshold`` times.

    ``score`` ranges from 0 to 1, and ``listed`` indicates whether the lexicon already has the token as a name.
    """
    is_name = F.bool_or(F.col("kind").isin(*NAME_KINDS)) & ~F.bool_or(
        F.col("kind") == "stop"
    )
    labels = lexicon.groupBy(F.col("word").alias("token")).agg(is_name.alias("listed"))
    words = materialize(
        _compute_token_usage(articles, count_threshold)
        .join(labels, "token", "left")
        .fillna({"listed": False})
    )

    token_features = words.select(
        "token", "count", "listed", F.explode(_features()).alias("feature")
    )
    # Small enough to broadcast: the alphabet allows at most 33 ** 3 suffixes of each length, and other values are few.
    feature_counts = token_features.groupBy("feature").agg(
        F.count_if("listed").alias("names"), F.count("*").alias("seen")
    )
    totals = words.select(
        F.struct(F.count_if("listed").alias("names"), F.count("*").alias("seen"))
    ).scalar()
    own_label = F.col("listed").cast("int")
    prior = F.col("prior")
    smoothed_rate = (F.col("names") - own_label + SMOOTHING_WORDS * prior) / (
        F.col("seen") - 1 + SMOOTHING_WORDS
    )

    def log_odds(probability: Column) -> Column:
        return F.log(probability / (1 - probability))

    total_log_odds = log_odds(prior) + EVIDENCE_DISCOUNT * F.sum(
        log_odds(smoothed_rate) - log_odds(prior)
    )
    return (
        token_features.withColumn(
            "prior", (totals["names"] - own_label + 1) / (totals["seen"] + 1)
        )
        .join(F.broadcast(feature_counts), "feature")
        .groupBy("token", "count", "listed", "prior")
        .agg((1 / (1 + F.exp(-total_log_odds))).alias("score"))
        .drop("prior")
    )
