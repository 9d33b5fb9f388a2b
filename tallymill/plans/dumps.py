"""Queries that parse new dumps into articles, analyze them and merge them into the corpus."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs import corpus as jobs
from tallymill.operators.text.dumps import assign_lines_to_articles
from tallymill.plans.names import IS_LEXICON_NAME
from tallymill.plans.shared_sql import (
    DUMP_ARTICLES,
    LINES_WITH_HEADER,
    tokens_sql,
    words_sql,
)
from tallymill.scratch import materialize, scratch_path
from tallymill.sources.catalog import read_table, table_path


def dump_line_owners(spark: SparkSession, tables: str) -> DataFrame:
    """Map each dump line to its article, flagging orphan lines and malformed headers."""
    return assign_lines_to_articles(read_table(spark, tables, "dump_lines"))


DUMP_LINE_OWNERS_SQL = f"""
    SELECT owned.file_name, owned.line_no,
           CASE WHEN header_line_no IS NULL THEN 'orphan'
                WHEN header_line_no = owned.line_no THEN 'header'
                ELSE 'body' END AS role,
           header_line_no,
           CASE WHEN header_line_no IS NOT NULL THEN split_part(headers.line, chr(9), 1) END AS url,
           role != 'header' AND regexp_matches(owned.line, '^ *[hH][tT][tT][pP][sS]?://') AS near_header
    FROM ({LINES_WITH_HEADER}) owned
    LEFT JOIN dump_lines headers ON owned.file_name = headers.file_name AND header_line_no = headers.line_no
"""


def dump_to_articles(spark: SparkSession, tables: str) -> DataFrame:
    """Assemble articles from the dump lines, then write and return the resulting table."""
    return jobs.load_dump(
        spark,
        table_path(tables, "dump_lines"),
        scratch_path(spark, "articles"),
        with_ids=False,
    )


DUMP_TO_ARTICLES_SQL = f"SELECT * EXCLUDE (num_lines) FROM ({DUMP_ARTICLES})"


def dump_analysis_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report the dump's article count and six statistics on words, abbreviations and names."""
    return jobs.analyze_dump(
        spark,
        table_path(tables, "dump_lines"),
        read_table(spark, tables, "name_lexicon"),
    )


DUMP_ANALYSIS_REPORT_SQL = f"""
    WITH loaded AS ({DUMP_ARTICLES}), words AS ({words_sql("loaded")})
    SELECT 'articles' AS task, '' AS item, CAST(count(*) AS DOUBLE) AS value FROM loaded
    UNION ALL (SELECT 'longest', token, length(token) FROM words WHERE is_russian ORDER BY 3 DESC, 2 LIMIT 1)
    UNION ALL (SELECT 'average', '', avg(length(token)) FROM words WHERE is_russian)
    UNION ALL (SELECT 'latin', lower(token), count(*) FROM words WHERE is_latin GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 1)
    UNION ALL (
        SELECT 'capitalized', lower(token), count(*) FROM words WHERE is_russian GROUP BY 2
        HAVING count(*) FILTER (regexp_matches(token, '^[А-ЯЁ]')) > greatest(10, count(*) / 2)
        ORDER BY 3 DESC, 2 LIMIT 20
    )
    UNION ALL (
        SELECT 'abbreviation', token, count(*) FROM ({tokens_sql(".", "loaded")})
        WHERE length(token) < 5 AND regexp_matches(token, '(^|[.])[а-яё]{{1,3}}[.]')
        GROUP BY 2 HAVING count(*) > 10 ORDER BY 3 DESC, 2 LIMIT 20
    )
    UNION ALL (
        SELECT 'name', token, count(*) FROM ({tokens_sql("", "loaded")}) WHERE {IS_LEXICON_NAME}
        GROUP BY 2 HAVING count(*) > 5 ORDER BY 3 DESC, 2 LIMIT 20
    )
"""


def articles_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the dump into the stored corpus by URL and return every article with its change type."""
    corpus = jobs.Corpus(spark, scratch_path(spark, "corpus"))
    corpus.create(read_table(spark, tables, "articles"))
    changes = corpus.merge(jobs.read_dump(spark, table_path(tables, "dump_lines")))
    return corpus.articles().join(changes, "url", "left").fillna({"change": "kept"})


_MERGED_ARTICLES_CTE = f"""
    WITH stored AS (
        SELECT url, title, content FROM articles QUALIFY article_id = max(article_id) OVER (PARTITION BY url)
    ),
    incoming AS (
        SELECT url, title, content
        FROM ({DUMP_ARTICLES})
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY file_name DESC, line_no DESC) = 1
    ),
    kept AS (FROM stored ANTI JOIN incoming USING (url))
"""

ARTICLES_UPSERT_SQL = f"""
    {_MERGED_ARTICLES_CTE}
    SELECT *, 'kept' AS change FROM kept
    UNION ALL
    SELECT incoming.*,
           CASE WHEN stored.url IS NULL THEN 'inserted'
                WHEN incoming IS DISTINCT FROM stored THEN 'updated'
                ELSE 'unchanged' END
    FROM incoming LEFT JOIN stored ON incoming.url = stored.url
"""


def word_counts_incremental(spark: SparkSession, tables: str) -> DataFrame:
    """Return stored word counts before and after merging the dump. The update reads only the changed articles."""
    corpus = jobs.Corpus(spark, scratch_path(spark, "corpus"))
    corpus.create(read_table(spark, tables, "articles"))
    corpus.count_words()
    old_counts = materialize(corpus.word_counts().toDF("word", "old_count"))
    corpus.merge(jobs.read_dump(spark, table_path(tables, "dump_lines")))
    return old_counts.join(
        corpus.word_counts().toDF("word", "new_count"), "word", "full"
    ).fillna(0)


WORD_COUNTS_INCREMENTAL_SQL = f"""
    {_MERGED_ARTICLES_CTE},
    versions AS (
        SELECT true AS is_old, content FROM stored
        UNION ALL
        SELECT false, content FROM (FROM kept UNION ALL FROM incoming)
    )
    SELECT normal_form AS word, count(*) FILTER (is_old) AS old_count, count(*) FILTER (NOT is_old) AS new_count
    FROM ({words_sql("versions")})
    GROUP BY word
"""
