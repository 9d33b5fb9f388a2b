"""Word statistics for a corpus.

Most functions take ``words``, the output of ``word_counts``, so that several reports can share one pass over the text.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions import text
from tallymill.operators.ordering import rank_by_count, top_k
from tallymill.operators.text.tokens import clean_token_counts, with_next_token
from tallymill.scratch import materialize

# Latin letters and their Russian homoglyphs, in matching order.
LATIN_HOMOGLYPHS = "aceopxy"
RUSSIAN_HOMOGLYPHS = "асеорху"


def word_counts(raw_counts: DataFrame) -> DataFrame:
    """Derive ``raw_word`` and ``count`` from ``count_raw_tokens``. A word may have several rows; sum their counts."""
    return (
        clean_token_counts(raw_counts, text.WORD_CHARACTERS)
        .toDF("raw_word", "count")
        .filter(text.is_word("raw_word"))
    )


def _filter_russian_words(words: DataFrame) -> DataFrame:
    return words.filter(text.is_russian("raw_word"))


def longest_word(words: DataFrame) -> DataFrame:
    """Return the longest Russian ``raw_word`` and its ``length``, if any, breaking ties lexicographically."""
    return top_k(
        _filter_russian_words(words).select(
            "raw_word", F.length("raw_word").alias("length")
        ),
        "length",
        "raw_word",
        1,
    )


def compute_mean_word_length(words: DataFrame) -> DataFrame:
    """Return one row with the ``avg_length`` of all ``num_words`` Russian word occurrences (null if there are none)."""
    return _filter_russian_words(words).selectExpr(
        "sum(length(raw_word) * count) / sum(count) AS avg_length",
        "zeroifnull(sum(count)) AS num_words",
    )


def top_latin_word(words: DataFrame) -> DataFrame:
    """Return the most frequent lowercased Latin ``word`` and its ``count``, breaking ties lexicographically."""
    latin_words = words.filter(text.is_latin("raw_word")).groupBy(
        F.lower("raw_word").alias("word")
    )
    return top_k(latin_words.agg(F.sum("count").alias("count")), "count", "word", 1)


def capitalized_words(
    words: DataFrame, threshold: int = 10, threshold_on: str = "uppercase_count"
) -> DataFrame:
    """Return lowercased Russian words capitalized in over half their occurrences and more than ``threshold`` times.

    With ``threshold_on="total_count"``, the threshold applies to all occurrences, regardless of case.
    """
    uppercase_count = F.when(text.is_capitalized("raw_word"), F.col("count")).otherwise(
        0
    )
    return (
        _filter_russian_words(words)
        .groupBy(F.lower("raw_word").alias("word"))
        .agg(
            F.sum(uppercase_count).alias("uppercase_count"),
            F.sum("count").alias("total_count"),
        )
        .filter(
            (F.col(threshold_on) > threshold)
            & F.expr("2 * uppercase_count > total_count")
        )
    )


def find_proper_nouns(articles: DataFrame, threshold: int = 10) -> DataFrame:
    """Run ``capitalized_words`` without sentence-initial tokens. Sentences end at ``.``, ``!``, ``?`` or a newline."""
    sentences = F.split(
        text.clean_text("content", text.WORD_CHARACTERS + ".!?"), "[.!?\n]"
    )
    non_initial_words = (
        articles.select(F.explode(sentences).alias("sentence"))
        .select(F.posexplode(text.split_tokens("sentence")).alias("place", "raw_word"))
        .filter(F.expr("place > 0") & text.is_word("raw_word"))
    )
    return capitalized_words(non_initial_words.groupBy("raw_word").count(), threshold)


def _count_normalized_words(words: DataFrame) -> DataFrame:
    return (
        _filter_russian_words(words)
        .groupBy(text.normalized("raw_word").alias("word"))
        .agg(F.sum("count").alias("count"))
    )


def rank_words_by_frequency(words: DataFrame) -> DataFrame:
    """Rank normalized Russian words by descending count, adding ``position`` and cumulative text ``coverage``."""
    counts = materialize(_count_normalized_words(words))
    total = counts.agg(F.sum("count")).scalar()
    return rank_by_count(counts, "count", "word", running_count="coverage").withColumn(
        "coverage", F.col("coverage") / total
    )


def find_spelling_variants(words: DataFrame) -> DataFrame:
    """Find lowercased variants of Russian words spelled with both ё and е, and flag the most frequent variant."""
    spellings = (
        _filter_russian_words(words)
        .groupBy(F.lower("raw_word").alias("spelling"))
        .agg(F.sum("count").alias("count"))
    )
    word_window = Window.partitionBy("word")
    return (
        spellings.select(
            "spelling", text.normalize_yo("spelling").alias("word"), "count"
        )
        .withColumns(
            {
                "share": F.col("count") / F.sum("count").over(word_window),
                "is_usual": F.row_number().over(
                    word_window.orderBy(F.desc("count"), "spelling")
                )
                == 1,
                "num_spellings": F.count("*").over(word_window),
            }
        )
        .filter("num_spellings > 1")
        .drop("num_spellings")
    )


def find_mixed_script_words(words: DataFrame) -> DataFrame:
    """Find lowercased mixed-script words, with the Russian spelling where replacing homoglyphs produces one."""
    counts = materialize(
        words.groupBy(F.lower("raw_word").alias("word")).agg(
            F.sum("count").alias("count")
        )
    )
    normalized_word = F.translate("word", LATIN_HOMOGLYPHS, RUSSIAN_HOMOGLYPHS)
    mixed_words = counts.filter(text.script("word") == "mixed").withColumn(
        "swapped", normalized_word
    )
    is_repairable = text.is_russian("swapped")
    return mixed_words.join(
        counts.toDF("swapped", "swapped_count"), "swapped", "left"
    ).select(
        "word",
        "count",
        F.when(is_repairable, F.col("swapped")).alias("repaired"),
        F.when(is_repairable, F.zeroifnull("swapped_count")).alias("repaired_count"),
    )


def find_collocations(articles: DataFrame, threshold: int = 10) -> DataFrame:
    """Find bigrams of normalized Russian words that occur more than ``threshold`` times and compute their ``lift``."""
    tokens = text.split_tokens(
        text.normalized(text.clean_text("content", text.WORD_CHARACTERS))
    )
    # Every word starts exactly one bigram (the second word may be null), so bigram counts also give unigram counts.
    bigram_counts = materialize(
        with_next_token(articles, tokens)
        .toDF("first_word", "second_word")
        .groupBy("first_word", "second_word")
        .count()
        .filter(text.is_word("first_word") & text.is_russian("first_word"))
    )
    unigram_counts = bigram_counts.groupBy("first_word").agg(
        F.sum("count").alias("first_count")
    )
    unigram_counts = materialize(
        unigram_counts.filter(F.col("first_count") > threshold)
    )
    total = bigram_counts.agg(F.sum("count").cast("double")).scalar()
    return (
        bigram_counts.filter(F.col("count") > threshold)
        .join(unigram_counts, "first_word")
        .join(unigram_counts.toDF("second_word", "second_count"), "second_word")
        .select("first_word", "second_word", "count", "first_count", "second_count")
        .withColumn(
            "lift",
            F.col("count") * total / F.expr("double(first_count) * second_count"),
        )
    )


def compute_word_usage(articles: DataFrame, fold_case: bool = False) -> DataFrame:
    """Compute ``total_count``, ``uppercase_count`` and document frequency (``num_articles``) for each ``word``.

    Words are deduplicated within each article's row, so this needs only one aggregation and supports streaming.
    """
    tokenized = articles.select(
        text.clean_text("content", text.WORD_CHARACTERS).alias("letters")
    ).select(
        text.split_tokens("letters").alias("raw_word"),
        text.split_tokens(F.lower("letters") if fold_case else "letters").alias("word"),
    )
    # Occurrences come first, each with its raw form, followed by the distinct words with a null raw_word.
    word_entries = F.expr("arrays_zip(concat(word, array_distinct(word)), raw_word)")
    return (
        tokenized.select(F.inline(word_entries).alias("word", "raw_word"))
        .filter(text.is_word("word"))
        .groupBy("word")
        .agg(
            F.count("raw_word").alias("total_count"),
            F.count_if(text.is_capitalized("raw_word")).alias("uppercase_count"),
            F.count_if(F.isnull("raw_word")).alias("num_articles"),
        )
    )


def vocabulary(articles: DataFrame) -> DataFrame:
    """Return each distinct raw word with its normalized form, script flags, and occurrence and article counts."""
    return compute_word_usage(articles).select(
        F.col("word").alias("raw_word"),
        text.normalized("word").alias("word"),
        text.is_russian("word").alias("is_russian"),
        text.is_latin("word").alias("is_latin"),
        F.col("total_count").alias("occurrences"),
        "num_articles",
    )


def profile_articles(articles: DataFrame) -> DataFrame:
    """Compute word counts by script and Russian word statistics for each article, without a shuffle."""
    words = F.filter(
        text.tokens(F.expr("coalesce(content, '')"), text.WORD_CHARACTERS), text.is_word
    )
    words_by_script = articles.select("article_id", words.alias("words")).select(
        "article_id",
        F.size("words").alias("num_words"),
        F.size(F.filter("words", text.is_latin)).alias("num_latin"),
        F.filter("words", text.is_russian).alias("russian"),
    )
    counts = {
        "russian_words": F.size("russian"),
        "latin_words": F.col("num_latin"),
        "mixed_words": F.expr("num_words - num_latin - size(russian)"),
        "capitalized_words": F.size(F.filter("russian", text.is_capitalized)),
        "distinct_words": F.size(
            F.array_distinct(F.transform("russian", text.normalized))
        ),
    }
    return words_by_script.select(
        "article_id",
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
        F.expr("try_divide(length(array_join(russian, '')), size(russian))").alias(
            "avg_length"
        ),
        F.expr(
            "array_min(transform(russian, word -> struct(-length(word), word AS word))).word"
        ).alias("longest_word"),
    )
