"""Article tokenization: individual tokens, bigrams and token counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions import text
from tallymill.functions.columns import prevent_filter_pushdown


def count_raw_tokens(articles: DataFrame, having: str | None = None) -> DataFrame:
    """Split ``content`` on whitespace and return each raw ``token`` with its ``count``.

    Cleaning preserves whitespace, so it can be applied after aggregation. It then runs once per distinct token
    rather than over the whole corpus, and the counts can be reused for every token type. If ``having`` is set, only
    tokens containing a character from that regex character class are counted and shuffled.
    """
    tokens = articles.select(F.explode(F.split("content", r"\s")).alias("token"))
    return (
        (tokens.filter(F.col("token").rlike(f"[{having}]")) if having else tokens)
        .groupBy("token")
        .count()
    )


def clean_token_counts(raw_counts: DataFrame, allowed_chars: str) -> DataFrame:
    """Clean each token from ``count_raw_tokens``. The result may contain empty or duplicate tokens."""
    return raw_counts.select(
        prevent_filter_pushdown(text.clean_text("token", allowed_chars)).alias("token"),
        "count",
    )


def build_shared_token_counts(articles: DataFrame) -> DataFrame:
    """Build a compact version of the ``count_raw_tokens`` output for storage, without characters no token type uses."""
    cleaned_counts = clean_token_counts(
        count_raw_tokens(articles), text.WORD_CHARACTERS + text.ABBREVIATION_CHARACTERS
    )
    return cleaned_counts.groupBy("token").agg(F.sum("count").alias("count"))


def explode_words(articles: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per word occurrence, with ``passthrough_cols`` and ``raw_word``."""
    raw_word = F.explode(text.tokens("content", text.WORD_CHARACTERS)).alias("raw_word")
    return articles.select(*passthrough_cols, raw_word).filter(text.is_word("raw_word"))


def with_next_token(
    articles: DataFrame, tokens: Column, *passthrough_cols: str
) -> DataFrame:
    """Explode ``tokens`` into rows of ``passthrough_cols``, ``token`` and ``next_token`` (null for the last token)."""
    return articles.select(*passthrough_cols, tokens.alias("tokens")).select(
        *passthrough_cols,
        F.inline(F.expr("arrays_zip(tokens, slice(tokens, 2, size(tokens)))")).alias(
            "token", "next_token"
        ),
    )
