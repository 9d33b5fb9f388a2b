"""Queries on the names and people in the stored articles."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.text import RUSSIAN_UPPER
from tallymill.jobs.corpus import write_name_index
from tallymill.operators.ordering import rank_by_count
from tallymill.operators.text import mentions, names, people
from tallymill.operators.text.tokens import count_raw_tokens
from tallymill.plans.shared_sql import token_pairs_sql, tokens_sql
from tallymill.scratch import scratch_path
from tallymill.sources.catalog import read_articles, read_table

IS_LEXICON_NAME = """
    regexp_full_match(token, '[А-ЯЁ][а-яё]{2,20}')
    AND token IN (SELECT word FROM name_lexicon WHERE kind IN ('given', 'surname'))
    AND token NOT IN (SELECT word FROM name_lexicon WHERE kind = 'stop')
"""

_TITLE_CASE_BIGRAMS = f"""
    SELECT article_id, token, token || ' ' || next_token AS name
    FROM ({token_pairs_sql("")})
    WHERE regexp_full_match(token, '[А-ЯЁ][а-яё]{{1,20}}') AND regexp_full_match(next_token, '[А-ЯЁ][а-яё]{{1,20}}')
      AND token NOT IN (SELECT word FROM name_lexicon WHERE kind = 'stop')
      AND next_token NOT IN (SELECT word FROM name_lexicon WHERE kind = 'stop')
"""


def _read_articles_and_lexicon(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame]:
    return read_articles(spark, tables), read_table(spark, tables, "name_lexicon")


def listed_names(spark: SparkSession, tables: str) -> DataFrame:
    """Return the lexicon's given names and surnames that occur more than five times, ranked by frequency."""
    articles, lexicon = _read_articles_and_lexicon(spark, tables)
    return rank_by_count(
        names.count_lexicon_names(count_raw_tokens(articles, RUSSIAN_UPPER), lexicon),
        "count",
        "name",
    )


LISTED_NAMES_SQL = f"""
    SELECT token AS name, count(*) AS count, row_number() OVER (ORDER BY count(*) DESC, token) AS position
    FROM ({tokens_sql("")})
    WHERE {IS_LEXICON_NAME}
    GROUP BY token
    HAVING count(*) > 5
"""


def full_names(spark: SparkSession, tables: str) -> DataFrame:
    """Return two-word names, in the lexicon or not, that occur more than five times, ranked by frequency."""
    return rank_by_count(
        names.full_names(*_read_articles_and_lexicon(spark, tables)), "count", "name"
    )


FULL_NAMES_SQL = f"""
    SELECT name, count(*) AS count, row_number() OVER (ORDER BY count(*) DESC, name) AS position
    FROM ({_TITLE_CASE_BIGRAMS})
    GROUP BY name
    HAVING count(*) > 5
"""


def name_index(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return an inverted index from lexicon names to articles, with the context of each first mention."""
    return write_name_index(
        *_read_articles_and_lexicon(spark, tables), scratch_path(spark, "name-index")
    )


NAME_INDEX_SQL = f"""
    SELECT token AS name, article_id, count(*) AS mentions, min(place) AS first_position,
           arg_min(context, place) AS context
    FROM (
        SELECT *, array_to_string(list(token) OVER near, ' ') AS context
        FROM ({tokens_sql("")})
        WINDOW near AS (PARTITION BY article_id ORDER BY place ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
    )
    WHERE {IS_LEXICON_NAME}
    GROUP BY ALL
"""


def person_cooccurrence(spark: SparkSession, tables: str) -> DataFrame:
    """Return pairs of people who co-occur in at least two articles, with the Jaccard index of their article sets."""
    return people.compute_cooccurrence(
        people.extract_person_mentions(*_read_articles_and_lexicon(spark, tables))
    )


PERSON_COOCCURRENCE_SQL = f"""
    WITH named AS (
        SELECT *, count(*) OVER (PARTITION BY name) AS num_articles
        FROM (
            SELECT DISTINCT article_id, name
            FROM ({_TITLE_CASE_BIGRAMS})
            WHERE token IN (SELECT word FROM name_lexicon WHERE kind = 'given')
        )
    )
    SELECT a.name AS person_a, b.name AS person_b, count(*) AS shared_articles,
           a.num_articles AS articles_a, b.num_articles AS articles_b,
           count(*) / (a.num_articles + b.num_articles - count(*)) AS overlap
    FROM named a JOIN named b ON a.article_id = b.article_id AND a.name < b.name
    GROUP BY a.name, b.name, a.num_articles, b.num_articles
    HAVING count(*) >= 2
"""


def person_circles(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster people into connected components, linking those who frequently co-occur."""
    return people.cluster_people(
        people.extract_person_mentions(*_read_articles_and_lexicon(spark, tables))
    )


PERSON_CIRCLES_SQL = f"""
    WITH RECURSIVE links AS (
        SELECT unnest([person_a, person_b]) AS person, unnest([person_b, person_a]) AS other
        FROM ({PERSON_COOCCURRENCE_SQL})
        WHERE 6 * shared_articles >= articles_a + articles_b - shared_articles
    ),
    reachable AS (
        SELECT person, other FROM links
        UNION
        SELECT reachable.person, links.other FROM reachable JOIN links ON reachable.other = links.person
    )
    SELECT person, circle, count(*) OVER (PARTITION BY circle) AS circle_size, num_links
    FROM (SELECT person, min(other) AS circle FROM reachable GROUP BY person)
    JOIN (SELECT person, count(*) AS num_links FROM links GROUP BY person) USING (person)
"""


def person_mention_resolution(spark: SparkSession, tables: str) -> DataFrame:
    """Count each person's mentions by full name, inflected form, name with an initial or single name."""
    return mentions.resolve_mentions(*_read_articles_and_lexicon(spark, tables))


def title_mention_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Compute PageRank for people who have an article, using mentions between their articles as edges."""
    return people.compute_title_pagerank(read_articles(spark, tables))
