"""TF-IDF keyword extraction: words that are frequent in one article and rare in the others."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions import text
from tallymill.operators.joins import join_summary
from tallymill.operators.text.tokens import explode_words
from tallymill.scratch import materialize

# Round scores to this many decimals when ranking, so that floating-point error does not break ties.
_TIE_DECIMALS = 9


def keywords(articles: DataFrame, per_article: int = 10) -> DataFrame:
    """Return each article's top normalized words by TF-IDF ``score``.

    The score is ``occurrences * log(N / num_articles)``, where N is the number of articles that have words. Words
    found in all N are excluded. ``position`` is 1-based, with ties broken by ascending word.
    """
    grouped = explode_words(articles, "article_id").groupBy(
        "article_id", text.normalized("raw_word").alias("word")
    )
    term_freqs = materialize(grouped.agg(F.count("*").alias("occurrences")))
    num_docs = term_freqs.select("article_id").distinct().count()
    doc_freqs = (
        term_freqs.groupBy("word")
        .agg(F.count("*").alias("num_articles"))
        .filter(F.col("num_articles") < num_docs)
    )
    score = F.col("occurrences") * F.log(num_docs / F.col("num_articles"))
    position = F.row_number().over(
        Window.partitionBy("article_id").orderBy(
            -F.round("score", _TIE_DECIMALS), "word"
        )
    )
    return (
        join_summary(term_freqs, doc_freqs, "word")
        .withColumn("score", score)
        .withColumn("position", position)
        .filter(F.col("position") <= per_article)
        .selectExpr(
            "article_id",
            "word",
            "bigint(position) AS position",
            "occurrences",
            "num_articles",
            "score",
        )
    )
