"""Lexicon-based personal name extraction. Matching is exact, and duplicate lexicon entries do not affect counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions import text
from tallymill.operators.text.tokens import clean_token_counts, with_next_token

NAME_KINDS = ("given", "surname")


def remove_stop_words(df: DataFrame, lexicon: DataFrame, *columns: str) -> DataFrame:
    """Drop rows that have a stop word in any of ``columns``."""
    stop_words = lexicon.filter("kind = 'stop'").select(
        F.col("word").alias("_stop_word")
    )
    for column in columns:
        df = df.join(stop_words, F.col(column) == F.col("_stop_word"), "left_anti")
    return df


def filter_by_lexicon(
    df: DataFrame, lexicon: DataFrame, column: str, kinds: tuple[str, ...] = NAME_KINDS
) -> DataFrame:
    """Keep rows whose ``column`` matches a lexicon entry of one of ``kinds`` and is not a stop word."""
    lexicon_words = lexicon.filter(F.col("kind").isin(*kinds)).select(
        F.col("word").alias("_listed_word")
    )
    return remove_stop_words(
        df.join(lexicon_words, F.col(column) == F.col("_listed_word"), "left_semi"),
        lexicon,
        column,
    )


def count_lexicon_names(
    raw_counts: DataFrame, lexicon: DataFrame, threshold: int = 5
) -> DataFrame:
    """Return ``name`` and ``count`` for lexicon given names and surnames that occur more than ``threshold`` times."""
    candidates = (
        clean_token_counts(raw_counts, text.NAME_CHARACTERS)
        .filter(text.is_standalone_name("token"))
        .groupBy(F.col("token").alias("name"))
        .agg(F.sum("count").alias("count"))
    )
    return filter_by_lexicon(
        candidates.filter(F.col("count") > threshold), lexicon, "name"
    )


def extract_title_case_bigrams(
    articles: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Extract title-case bigrams as ``token``, ``next_token`` and the combined ``name``. Bigrams may overlap."""
    return (
        with_next_token(
            articles, text.tokens("content", text.NAME_CHARACTERS), *passthrough_cols
        )
        .filter(text.is_name_part("token") & text.is_name_part("next_token"))
        .withColumn("name", F.concat_ws(" ", "token", "next_token"))
    )


def full_names(
    articles: DataFrame, lexicon: DataFrame, threshold: int = 5
) -> DataFrame:
    """Return ``name`` and ``count`` for title-case bigrams with no stop word and a count above ``threshold``."""
    counts = (
        extract_title_case_bigrams(articles)
        .groupBy("token", "next_token", "name")
        .count()
    )
    frequent_bigrams = counts.filter(F.col("count") > threshold)
    return remove_stop_words(frequent_bigrams, lexicon, "token", "next_token").select(
        "name", "count"
    )


def name_index(
    articles: DataFrame, lexicon: DataFrame, context_tokens: int = 3
) -> DataFrame:
    """Count ``mentions`` per lexicon name and article, with the first mention's token position and ``context``."""

    def build_mention(position: Column) -> Column:
        start = F.greatest(position - context_tokens, F.lit(1))
        context = F.array_join(
            F.slice("tokens", start, position + context_tokens + 1 - start), " "
        )
        return F.struct(
            F.element_at("tokens", position), position.cast("bigint"), context
        )

    # Slice the contexts before exploding to avoid copying the token array for every mention.
    positions = F.array_compact(
        F.transform(
            "tokens", lambda token, i: F.when(text.is_standalone_name(token), i + 1)
        )
    )
    candidates = articles.select(
        "article_id", text.tokens("content", text.NAME_CHARACTERS).alias("tokens")
    ).select(
        "article_id",
        F.inline(F.transform(positions, build_mention)).alias(
            "name", "position", "context"
        ),
    )
    return (
        filter_by_lexicon(candidates, lexicon, "name")
        .groupBy("name", "article_id")
        .agg(
            F.count("*").alias("mentions"),
            F.min("position").alias("first_position"),
            F.min_by("context", "position").alias("context"),
        )
    )
