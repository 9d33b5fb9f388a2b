"""Russian dotted abbreviations. Tokens keep only Russian letters and dots, so ``1990г.`` counts as ``г.``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions import text
from tallymill.operators.text.tokens import clean_token_counts, with_next_token

# A short abbreviation has at most four characters, including a complete run of 1-3 lowercase letters and then a dot.
MAX_SHORT_LENGTH = 4
STEM_PATTERN = f"[{text.RUSSIAN_LOWER}]{{1,3}}"
SHORT_PATTERN = rf"(^|\.){STEM_PATTERN}\."

# A compound abbreviation is a maximal sequence of tokens that consist only of single dotted letters.
_DOTTED_LETTERS_PATTERN = rf"(?:[{text.RUSSIAN_LOWER}]\.)++(?!\S)"
COMPOUND_PATTERN = (
    rf"(?<!\S){_DOTTED_LETTERS_PATTERN}(?:\s++{_DOTTED_LETTERS_PATTERN})*+"
)


def find_short_abbreviations(raw_counts: DataFrame, threshold: int = 10) -> DataFrame:
    """Return ``abbrev`` and ``count`` for tokens like ``др.`` or ``т.е.`` that occur more than ``threshold`` times.

    Short words at the end of a sentence also match; use ``find_dotted_stems`` to distinguish them.
    """
    token = F.col("token")
    return (
        clean_token_counts(
            raw_counts.filter(token.contains(".")), text.ABBREVIATION_CHARACTERS
        )
        .filter((F.length(token) <= MAX_SHORT_LENGTH) & token.rlike(SHORT_PATTERN))
        .groupBy(token.alias("abbrev"))
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") > threshold)
    )


def find_compound_abbreviations(articles: DataFrame, threshold: int = 10) -> DataFrame:
    """Count abbreviations of several dotted letters. ``т. е.`` counts as ``т.е.`` and adds to its ``spaced_count``."""
    matches = F.regexp_extract_all(
        text.clean_text("content", text.ABBREVIATION_CHARACTERS),
        F.lit(COMPOUND_PATTERN),
        0,
    )
    return (
        articles.select(F.explode(matches).alias("written"))
        .withColumn("abbrev", F.regexp_replace("written", r"\s+", ""))
        .filter("length(abbrev) > 2")
        .groupBy("abbrev")
        .agg(
            F.count("*").alias("count"),
            F.expr("count_if(written != abbrev)").alias("spaced_count"),
        )
        .filter(F.col("count") > threshold)
    )


def find_dotted_stems(
    articles: DataFrame, threshold: int = 10, min_dotted_ratio: int = 9
) -> DataFrame:
    """Return dotted and bare counts for short lowercase stems that occur with a dot more than ``threshold`` times.

    ``is_stable`` flags true abbreviations: those with at least ``min_dotted_ratio`` dotted uses per bare use.
    ``before_lower_count`` counts dots that are followed by a lowercase letter and so do not end a sentence.
    """
    token = F.col("token")
    is_dotted = token.endswith(".")
    return (
        with_next_token(articles, text.tokens("content", text.ABBREVIATION_CHARACTERS))
        .filter(
            (F.length(token) <= MAX_SHORT_LENGTH) & token.rlike(rf"^{STEM_PATTERN}\.?$")
        )
        .groupBy(F.substring_index(token, ".", 1).alias("stem"))
        .agg(
            F.count_if(is_dotted).alias("dotted_count"),
            F.count_if(~is_dotted).alias("bare_count"),
            F.count_if(
                is_dotted & F.col("next_token").rlike(f"^[{text.RUSSIAN_LOWER}]")
            ).alias("before_lower_count"),
        )
        .filter(F.col("dotted_count") > threshold)
        .withColumn(
            "is_stable", F.col("dotted_count") >= min_dotted_ratio * F.col("bare_count")
        )
    )
