"""Queries on the words and abbreviations of the stored articles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.text import LATIN
from tallymill.jobs.corpus import write_keywords, write_vocabulary
from tallymill.operators.ordering import rank_by_count
from tallymill.operators.text import abbreviations as dotted
from tallymill.operators.text import estimates, words
from tallymill.operators.text.tokens import count_raw_tokens, explode_words
from tallymill.plans.shared_sql import token_pairs_sql, tokens_sql, words_sql
from tallymill.scratch import scratch_path
from tallymill.sources.catalog import read_articles, read_table


def _word_counts(
    spark: SparkSession, tables: str, having: str | None = None
) -> DataFrame:
    return words.word_counts(count_raw_tokens(read_articles(spark, tables), having))


def _read_word_occurrences(spark: SparkSession, tables: str) -> DataFrame:
    """Return each word occurrence with a count of 1, for aggregates that each task can compute without a shuffle."""
    return explode_words(read_articles(spark, tables)).withColumn("count", F.lit(1))


def word_table(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return the vocabulary: each raw word with its normalized form, script and counts."""
    return write_vocabulary(
        read_articles(spark, tables), scratch_path(spark, "vocabulary")
    )


WORD_TABLE_SQL = f"""
    SELECT token AS raw_word, normal_form AS word, is_russian, is_latin,
           count(*) AS occurrences, count(DISTINCT article_id) AS num_articles
    FROM ({words_sql()})
    GROUP BY ALL
"""


def article_keywords(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return each article's top ten keywords by TF-IDF score."""
    return write_keywords(read_articles(spark, tables), scratch_path(spark, "keywords"))


ARTICLE_KEYWORDS_SQL = f"""
    WITH uses AS (SELECT article_id, normal_form AS word, count(*) AS occurrences FROM ({words_sql()}) GROUP BY ALL),
    scored AS (
        SELECT *, count(*) OVER (PARTITION BY word) AS num_articles,
               occurrences * ln((SELECT count(DISTINCT article_id) FROM uses) / num_articles) AS score
        FROM uses
    )
    SELECT article_id, word, row_number() OVER (PARTITION BY article_id ORDER BY -round(score, 9), word) AS position,
           occurrences, num_articles, score
    FROM scored
    WHERE score > 0
    QUALIFY position <= 10
"""


def longest_word(spark: SparkSession, tables: str) -> DataFrame:
    """Return the longest Russian word in the corpus."""
    return words.longest_word(_read_word_occurrences(spark, tables))


LONGEST_WORD_SQL = f"""
    SELECT token AS raw_word, CAST(length(token) AS INTEGER) AS length
    FROM ({words_sql()})
    WHERE is_russian
    ORDER BY length DESC, raw_word
    LIMIT 1
"""


def avg_word_length(spark: SparkSession, tables: str) -> DataFrame:
    """Return the mean length and count of Russian word occurrences, along with the total article count."""
    num_articles = read_table(spark, tables, "articles").agg(F.count("*")).scalar()
    return words.compute_mean_word_length(
        _read_word_occurrences(spark, tables)
    ).withColumn("num_articles", num_articles)


AVG_WORD_LENGTH_SQL = f"""
    SELECT avg(length(token)) AS avg_length, count(*) AS num_words, (SELECT count(*) FROM articles) AS num_articles
    FROM ({words_sql()})
    WHERE is_russian
"""


def top_latin_word(spark: SparkSession, tables: str) -> DataFrame:
    """Return the most frequent Latin-script word."""
    return words.top_latin_word(_word_counts(spark, tables, having=LATIN))


TOP_LATIN_WORD_SQL = f"""
    SELECT normal_form AS word, count(*) AS count
    FROM ({words_sql()})
    WHERE is_latin
    GROUP BY ALL
    ORDER BY count DESC, word
    LIMIT 1
"""


def capitalized_words(spark: SparkSession, tables: str) -> DataFrame:
    """Return Russian words capitalized more than ten times and in most occurrences, ranked by frequency."""
    return rank_by_count(
        words.capitalized_words(_word_counts(spark, tables)), "total_count", "word"
    )


CAPITALIZED_WORDS_SQL = f"""
    SELECT lower(token) AS word, count(*) FILTER (regexp_matches(token, '^[А-ЯЁ]')) AS uppercase_count,
           count(*) AS total_count, row_number() OVER (ORDER BY total_count DESC, word) AS position
    FROM ({words_sql()})
    WHERE is_russian
    GROUP BY word
    HAVING uppercase_count > 10 AND uppercase_count > total_count / 2
"""


def proper_nouns(spark: SparkSession, tables: str) -> DataFrame:
    """Return Russian words that are usually capitalized even when they do not start a sentence."""
    return words.find_proper_nouns(read_articles(spark, tables))


PROPER_NOUNS_SQL = rf"""
    WITH sentences AS (SELECT unnest(regexp_split_to_array(content, '[.!?\n]')) AS content FROM articles)
    SELECT lower(token) AS word, count(*) FILTER (regexp_matches(token, '^[А-ЯЁ]')) AS uppercase_count,
           count(*) AS total_count
    FROM ({words_sql("sentences")})
    WHERE is_russian AND place > 1
    GROUP BY word
    HAVING uppercase_count > 10 AND uppercase_count > total_count / 2
"""


def word_frequency_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """Rank all Russian words by frequency and compute their cumulative text coverage."""
    return words.rank_words_by_frequency(_word_counts(spark, tables))


WORD_FREQUENCY_RANKS_SQL = f"""
    SELECT *, row_number() OVER by_use AS position, sum(count) OVER by_use / sum(count) OVER () AS coverage
    FROM (SELECT normal_form AS word, count(*) AS count FROM ({words_sql()}) WHERE is_russian GROUP BY ALL)
    WINDOW by_use AS (ORDER BY count DESC, word)
"""


def article_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Return each article's word counts by script, mean word length and longest word."""
    return words.profile_articles(read_articles(spark, tables))


ARTICLE_PROFILES_SQL = f"""
    SELECT article_id,
           count(*) FILTER (is_russian) AS russian_words,
           count(*) FILTER (is_latin) AS latin_words,
           count(*) FILTER (NOT is_russian AND NOT is_latin) AS mixed_words,
           count(*) FILTER (is_russian AND regexp_matches(token, '^[А-ЯЁ]')) AS capitalized_words,
           count(DISTINCT normal_form) FILTER (is_russian) AS distinct_words,
           avg(length(token)) FILTER (is_russian) AS avg_length,
           first(token ORDER BY length(token) DESC, token) FILTER (is_russian) AS longest_word
    FROM (SELECT article_id FROM articles) LEFT JOIN ({words_sql()}) USING (article_id)
    GROUP BY article_id
"""


def spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ё and е spelling variants that normalize to the same word, flagging the most frequent one."""
    return words.find_spelling_variants(_word_counts(spark, tables))


SPELLING_VARIANTS_SQL = f"""
    SELECT *, count / sum(count) OVER (PARTITION BY word) AS share,
           row_number() OVER (PARTITION BY word ORDER BY count DESC, spelling) = 1 AS is_usual
    FROM (
        SELECT lower(token) AS spelling, normal_form AS word, count(*) AS count
        FROM ({words_sql()})
        WHERE is_russian
        GROUP BY ALL
    )
    QUALIFY count(*) OVER (PARTITION BY word) > 1
"""


def mixed_script_words(spark: SparkSession, tables: str) -> DataFrame:
    """Return mixed-script words, which the single-script reports exclude, with their likely Russian spellings."""
    return words.find_mixed_script_words(_word_counts(spark, tables))


MIXED_SCRIPT_WORDS_SQL = f"""
    WITH counts AS (
        SELECT lower(token) AS word, is_russian, is_latin, count(*) AS count FROM ({words_sql()}) GROUP BY ALL
    ),
    mixed AS (
        SELECT word, count,
               CASE WHEN regexp_full_match(word, '[а-яёaceopxy]+')
                    THEN translate(word, 'aceopxy', 'асеорху') END AS repaired
        FROM counts
        WHERE NOT is_russian AND NOT is_latin
    )
    SELECT mixed.*, CASE WHEN repaired IS NOT NULL THEN coalesce(counts.count, 0) END AS repaired_count
    FROM mixed LEFT JOIN counts ON repaired = counts.word
"""


def word_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """Return frequent Russian bigrams with their lift, the ratio of observed to expected frequency."""
    return words.find_collocations(read_articles(spark, tables))


WORD_COLLOCATIONS_SQL = f"""
    WITH uses AS (
        SELECT article_id, place, normal_form AS word,
               count(*) OVER (PARTITION BY normal_form) AS own_count, count(*) OVER () AS total
        FROM ({words_sql()})
        WHERE is_russian
    )
    SELECT a.word AS first_word, b.word AS second_word, count(*) AS count,
           a.own_count AS first_count, b.own_count AS second_count,
           count(*) * max(a.total) / (a.own_count * b.own_count) AS lift
    FROM uses a JOIN uses b ON a.article_id = b.article_id AND a.place + 1 = b.place
    GROUP BY a.word, b.word, a.own_count, b.own_count
    HAVING count(*) > 10
"""


def vocabulary_size_estimate(spark: SparkSession, tables: str) -> DataFrame:
    """Return occurrence counts and approximate distinct word counts by script and word length."""
    return estimates.estimate_vocabulary_sizes(read_articles(spark, tables))


def frequent_words_estimate(spark: SparkSession, tables: str) -> DataFrame:
    """Return approximate counts for words that make up at least 0.2% of the occurrences in their script."""
    return estimates.estimate_frequent_words(read_articles(spark, tables))


def abbreviations(spark: SparkSession, tables: str) -> DataFrame:
    """Return dotted tokens of up to four characters that occur more than ten times, ranked by frequency."""
    abbreviation_counts = dotted.find_short_abbreviations(
        count_raw_tokens(read_articles(spark, tables), having=".")
    )
    return rank_by_count(abbreviation_counts, "count", "abbrev")


ABBREVIATIONS_SQL = f"""
    SELECT token AS abbrev, count(*) AS count, row_number() OVER (ORDER BY count(*) DESC, token) AS position
    FROM ({tokens_sql(".")})
    WHERE length(token) <= 4 AND regexp_matches(token, '(^|[.])[а-яё]{{1,3}}[.]')
    GROUP BY token
    HAVING count(*) > 10
"""


def compound_abbreviations(spark: SparkSession, tables: str) -> DataFrame:
    """Return frequent abbreviations of several dotted letters, counting spaced and unspaced variants together."""
    return dotted.find_compound_abbreviations(read_articles(spark, tables))


COMPOUND_ABBREVIATIONS_SQL = f"""
    WITH pieces AS (
        SELECT *, place - row_number() OVER (PARTITION BY article_id ORDER BY place) AS run
        FROM ({tokens_sql(".")})
        WHERE regexp_full_match(token, '([а-яё][.])+')
    )
    SELECT abbrev, count(*) AS count, count(*) FILTER (num_pieces > 1) AS spaced_count
    FROM (
        SELECT string_agg(token, '' ORDER BY place) AS abbrev, count(*) AS num_pieces
        FROM pieces
        GROUP BY article_id, run
    )
    WHERE length(abbrev) >= 4
    GROUP BY abbrev
    HAVING count(*) > 10
"""


def stable_abbreviations(spark: SparkSession, tables: str) -> DataFrame:
    """Return short dotted stems, distinguishing true abbreviations from sentence-final words."""
    return dotted.find_dotted_stems(read_articles(spark, tables))


STABLE_ABBREVIATIONS_SQL = f"""
    SELECT rtrim(token, '.') AS stem,
           count(*) FILTER (token LIKE '%.') AS dotted_count,
           count(*) FILTER (token NOT LIKE '%.') AS bare_count,
           count(*) FILTER (token LIKE '%.' AND regexp_matches(next_token, '^[а-яё]')) AS before_lower_count,
           dotted_count >= 9 * bare_count AS is_stable
    FROM ({token_pairs_sql(".")})
    WHERE regexp_full_match(token, '[а-яё]{{1,3}}[.]?')
    GROUP BY stem
    HAVING dotted_count > 10
"""
