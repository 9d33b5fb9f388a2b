"""Corpus report with the article count and six statistics on words, abbreviations and names."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallymill.operators.ordering import top_k
from tallymill.operators.text import words
from tallymill.operators.text.abbreviations import find_short_abbreviations
from tallymill.operators.text.names import full_names, count_lexicon_names

REPORT_ROWS = 20

# Section headings, in report order.
HEADINGS = {
    "articles": "Articles loaded",
    "longest": "Longest Russian word",
    "average": "Mean length of a Russian word",
    "latin": "Commonest Latin word",
    "capitalized": "Mostly capitalized words",
    "abbreviation": "Frequent abbreviations",
    "name": "Frequent names",
}
OPTIONAL_HEADINGS = {"full_name": "Frequent two-word names"}


def _build_section(
    task: str, df: DataFrame, item_col: str | None, value_col: str
) -> DataFrame:
    return df.select(
        F.lit(task), item_col or F.lit(""), F.col(value_col).cast("double")
    ).toDF("task", "item", "value")


def build_full_name_section(
    articles: DataFrame, lexicon: DataFrame, limit: int = REPORT_ROWS
) -> DataFrame:
    """Return the most frequent two-word names as rows to append to the output of ``build_corpus_report``."""
    return _build_section(
        "full_name",
        top_k(full_names(articles, lexicon), "count", "name", limit),
        "name",
        "count",
    )


def build_corpus_report(
    file_stats: DataFrame,
    raw_counts: DataFrame,
    lexicon: DataFrame,
    limit: int = REPORT_ROWS,
) -> DataFrame:
    """Build the report as ``task``, ``item`` and ``value`` rows, keeping the top ``limit`` by count in each list.

    ``file_stats`` provides ``num_articles``. Every other section scans ``raw_counts``, so pass a materialized table.
    """

    def build_top_k_section(
        task: str, df: DataFrame, item_col: str, value_col: str
    ) -> DataFrame:
        return _build_section(
            task, top_k(df, value_col, item_col, limit), item_col, value_col
        )

    word_counts = words.word_counts(raw_counts)
    mean_length = words.compute_mean_word_length(word_counts)
    sections = [
        _build_section(
            "articles",
            file_stats.selectExpr("zeroifnull(sum(num_articles)) AS count"),
            None,
            "count",
        ),
        _build_section(
            "longest", words.longest_word(word_counts), "raw_word", "length"
        ),
        _build_section("average", mean_length, None, "avg_length"),
        _build_section("latin", words.top_latin_word(word_counts), "word", "count"),
        build_top_k_section(
            "capitalized", words.capitalized_words(word_counts), "word", "total_count"
        ),
        build_top_k_section(
            "abbreviation", find_short_abbreviations(raw_counts), "abbrev", "count"
        ),
        build_top_k_section(
            "name", count_lexicon_names(raw_counts, lexicon), "name", "count"
        ),
    ]
    return reduce(DataFrame.union, sections)


def format_report(rows: Iterable[Row]) -> str:
    """Format ``build_corpus_report`` rows as text, with lists sorted by descending count and a two-decimal mean."""
    sorted_rows = sorted(rows, key=lambda row: (-(row.value or 0), row.item))
    optional_headings = {
        task: OPTIONAL_HEADINGS[task]
        for task, *_ in sorted_rows
        if task in OPTIONAL_HEADINGS
    }
    lines = []
    for task, heading in (HEADINGS | optional_headings).items():
        decimals = 2 if task == "average" else 0
        entries = [
            f"{row.item} {row.value:.{decimals}f}".strip()
            for row in sorted_rows
            if row.task == task and row.value is not None
        ]
        lines += [f"{heading}:", *(f"  {entry}" for entry in entries or ["none"])]
    return "\n".join(lines)
