"""Parse encyclopedia dumps, in which ``url TAB title TAB text`` starts an article and other lines continue it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.ordering import BLOCK, rank_by_count, with_running_max

# A header starts with a URL without whitespace, a tab, a non-empty title and another tab.
HEADER_PATTERN = r"^https?://\S+\t[^\t]+\t"
NEAR_HEADER_PATTERN = r"^ *(?i:https?)://"

BLOCK_LINES = 4096

_LINE_BITS = 38
_ARTICLE_FIELDS = ("url", "title", "content")


def _split_header(rows: DataFrame, text_col: str) -> DataFrame:
    """Replace ``text_col`` with ``url``, ``title`` and ``content`` columns. Any further tabs stay in the content."""
    fields = F.split(text_col, "\t", len(_ARTICLE_FIELDS))
    return rows.withColumns(
        {name: fields[i] for i, name in enumerate(_ARTICLE_FIELDS)}
    ).drop(text_col)


def extract_headers(lines: DataFrame) -> DataFrame:
    """Return only the header lines, parsed into ``url``, ``title`` and the first line of ``content``."""
    return _split_header(lines.filter(F.col("line").rlike(HEADER_PATTERN)), "line")


def _forward_fill_header(
    lines: DataFrame, header: Column, block_lines: int
) -> DataFrame:
    """Forward-fill ``header`` from the header lines of each file. Its value must increase with ``line_no``."""
    blocked_lines = lines.withColumn(
        BLOCK, F.call_function("div", "line_no", F.lit(block_lines))
    )
    header_or_null = F.when(F.col("line").rlike(HEADER_PATTERN), header)
    return with_running_max(
        blocked_lines, ["file_name"], ["line_no"], header=header_or_null
    )


def assign_lines_to_articles(
    lines: DataFrame, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Label each line with its article and ``role``: ``header``, ``body``, or ``orphan`` if no header precedes it.

    ``near_header`` flags lines that start like a URL but are not valid headers, the usual sign of a corrupt dump.
    """
    header = F.struct("line_no", F.substring_index("line", "\t", 1).alias("url"))
    role = F.expr(
        "CASE WHEN header IS NULL THEN 'orphan' WHEN header.line_no = line_no THEN 'header' ELSE 'body' END"
    )
    return _forward_fill_header(lines, header, block_lines).select(
        "file_name",
        "line_no",
        role.alias("role"),
        F.col("header.line_no").alias("header_line_no"),
        "header.url",
        ((role != "header") & F.col("line").rlike(NEAR_HEADER_PATTERN)).alias(
            "near_header"
        ),
    )


def _concat_article_lines(lines: DataFrame, block_lines: int) -> DataFrame:
    """Concatenate each article's lines into ``text``, keeping its first ``line_no``."""
    return (
        _forward_fill_header(lines, F.col("line_no"), block_lines)
        .filter("header IS NOT NULL")
        .groupBy("file_name", "header")
        .agg(
            F.min("line_no").alias("line_no"),
            F.array_join(
                F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"], "\n"
            ).alias("text"),
            F.count("*").alias("num_lines"),
        )
    )


def assemble_articles(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Return one row per header: ``file_name``, ``line_no``, ``url``, ``title``, ``content`` and ``num_lines``.

    The content is the rest of the header line and the lines up to the next header, joined by newlines and
    otherwise unchanged. Lines before a file's first header are dropped, and URLs are not deduplicated.
    """
    articles = _split_header(_concat_article_lines(lines, block_lines), "text")
    return articles.select("file_name", "line_no", *_ARTICLE_FIELDS, "num_lines")


def with_article_ids(articles: DataFrame, lines: DataFrame) -> DataFrame:
    """Add an ``article_id``, increasing by file name and line number, to the ``articles`` parsed from ``lines``."""
    files = rank_by_count(
        lines.select("file_name", F.lit(1).alias("count")).distinct(),
        "count",
        "file_name",
    )
    article_id = F.shiftleft(F.col("position") - 1, _LINE_BITS) + F.col("line_no")
    return articles.join(files, "file_name").select(
        article_id.alias("article_id"), *articles.columns
    )


def summarize_files(lines: DataFrame) -> DataFrame:
    """Return the ``first_header`` line number and ``num_articles`` for each ``file_name`` that has a header."""
    by_file = extract_headers(lines).groupBy("file_name")
    return by_file.agg(
        F.min("line_no").alias("first_header"), F.count("*").alias("num_articles")
    )


def extract_content_lines(lines: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return the ``content`` of all articles, one row per line, using ``summaries`` from ``summarize_files``.

    Tokens never span lines, so word statistics match those of whole articles without having to sort or
    concatenate the text.
    """
    article_lines = lines.join(summaries, "file_name").filter("line_no >= first_header")
    header_content = F.split("line", "\t", len(_ARTICLE_FIELDS))[2]
    content = F.when(F.col("line").rlike(HEADER_PATTERN), header_content).otherwise(
        F.col("line")
    )
    return article_lines.select(content.alias("content"))
