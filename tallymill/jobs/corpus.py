"""Jobs that load dumps, analyze them and merge them into a stored corpus."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions import text
from tallymill.operators.text import names, words
from tallymill.operators.text.dumps import (
    assemble_articles,
    extract_content_lines,
    summarize_files,
    with_article_ids,
)
from tallymill.operators.text.keywords import keywords
from tallymill.operators.text.report import build_corpus_report, build_full_name_section
from tallymill.operators.text.tokens import (
    count_raw_tokens,
    build_shared_token_counts,
    explode_words,
)
from tallymill.operators.versions import classify_change, get_latest_records
from tallymill.scratch import materialize, temporary_folder
from tallymill.sources.layers import LayeredTable
from tallymill.sources.lines import read_lines
from tallymill.sources.parquet import require_source_outside_output, write_table
from tallymill.sources.tables import Journal

logger = logging.getLogger(__name__)

_ARTICLE_COLUMNS = ("url", "title", "content")
_INITIAL_WORD_COUNT = "first-word-count"


def read_dump(spark: SparkSession, source: str) -> DataFrame:
    """Read articles from a dump file, a directory of dump files or a ``.parquet`` table of dump lines."""
    return assemble_articles(read_lines(spark, source)).drop("num_lines")


def load_dump(
    spark: SparkSession, source: str, output: str, with_ids: bool = True
) -> DataFrame:
    """Overwrite ``output`` with the articles from the dump at ``source``, log their count and return them.

    ``with_ids`` adds an ``article_id`` column so that the output matches the standard ``articles`` schema.
    """
    require_source_outside_output(spark, source, output)
    lines = read_lines(spark, source)
    articles = assemble_articles(lines).drop("num_lines")
    articles = write_table(
        with_article_ids(articles, lines) if with_ids else articles, output
    )
    logger.info("Loaded %d articles from %s", articles.count(), source)
    return articles


def analyze_dump(
    spark: SparkSession, source: str, lexicon: DataFrame, full_names: bool = False
) -> DataFrame:
    """Build the corpus report for the dump at ``source``. Use ``format_report`` to render its rows as text.

    The text is tokenized once, and all six results are derived from the token counts. Setting ``full_names`` adds a
    section on two-word names, which requires a second pass.
    """
    lines = read_lines(spark, source)
    file_summaries = materialize(summarize_files(lines))
    report = build_corpus_report(
        file_summaries,
        materialize(
            build_shared_token_counts(extract_content_lines(lines, file_summaries))
        ),
        lexicon,
    )
    return (
        report.union(build_full_name_section(assemble_articles(lines), lexicon))
        if full_names
        else report
    )


def write_vocabulary(articles: DataFrame, output: str) -> DataFrame:
    """Write and return the vocabulary of ``articles``."""
    return write_table(words.vocabulary(articles), output)


def write_keywords(articles: DataFrame, output: str) -> DataFrame:
    """Write and return the keywords for each article."""
    return write_table(keywords(articles), output)


def write_name_index(articles: DataFrame, lexicon: DataFrame, output: str) -> DataFrame:
    """Write and return the index of names listed in ``lexicon``, sorted by name so that lookups scan few files."""
    return write_table(
        names.name_index(articles, lexicon), output, ["name", "article_id"]
    )


def _with_digest(articles: DataFrame) -> DataFrame:
    return articles.select(
        *_ARTICLE_COLUMNS,
        F.sha2(F.to_json(F.struct("title", "content")), 256).alias("digest"),
    )


class Corpus:
    """A directory storing the latest version of each article, keyed by URL, and an optional word count table.

    Merges detect changes by comparing digests instead of reading the stored text, and write only the changed rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "url string, title string, content string, digest string"
        self._articles = LayeredTable(spark, f"{path}/articles", schema, "url")
        self._word_counts = LayeredTable(
            spark, f"{path}/word_counts", "word string, count bigint", "word"
        )
        self._journal = Journal(
            f"{path}/_journal", self._articles.stored, self._word_counts.stored
        )

    def articles(self) -> DataFrame:
        return self._articles.read().select(*_ARTICLE_COLUMNS)

    def word_counts(self) -> DataFrame:
        """Return the ``count`` of each normalized ``word`` in the stored articles."""
        return self._word_counts.read().filter("count > 0")

    def create(self, articles: DataFrame) -> None:
        """Initialize the corpus, keeping the row with the highest ``article_id`` per URL. Fails if it already exists."""
        if self._articles.stored.exists():
            raise FileExistsError(
                f"{self._articles.stored.path} already holds a corpus"
            )
        self._articles.create(
            _with_digest(get_latest_records(articles, ["url"], "article_id"))
        )

    def count_words(self) -> None:
        """Compute the initial word counts, if not already done. Later merges update them incrementally."""
        self._journal.recover()
        if self._journal.has_applied(_INITIAL_WORD_COUNT):
            return
        counts = words.word_counts(count_raw_tokens(self.articles()))
        counts = counts.groupBy(text.normalized("raw_word").alias("word")).agg(
            F.sum("count").alias("count")
        )
        self._word_counts.create(counts)
        self._journal.mark_applied(_INITIAL_WORD_COUNT)

    def merge(self, dump_articles: DataFrame) -> DataFrame:
        """Upsert the last article for each URL in a dump, and update the word counts for the changed articles.

        Both tables are updated atomically and the merge is idempotent, so an interrupted merge is safe to retry.
        Returns ``url`` and ``change``, which is ``inserted``, ``updated`` or ``unchanged``.
        """
        self._journal.recover()
        with temporary_folder(dump_articles.sparkSession, "merge") as temp_dir:
            incoming = get_latest_records(
                dump_articles, ["url"], F.struct("file_name", "line_no")
            )
            incoming = materialize(_with_digest(incoming), temp_dir)
            existing_digests = (
                self._articles.read()
                .join(incoming, "url", "left_semi")
                .selectExpr("url", "digest AS former")
            )
            change_type = classify_change(F.col("former"), F.col("digest")).alias(
                "change"
            )
            changes = materialize(
                incoming.join(existing_digests, "url", "left").select(
                    "url", change_type
                )
            )
            changed_urls = changes.filter("change != 'unchanged'")
            upserts = incoming.join(changed_urls, "url", "left_semi")
            rewrites = [self._articles.change(upserts)]
            if self._journal.has_applied(_INITIAL_WORD_COUNT):
                counts = self._corrected_counts(
                    upserts,
                    self.articles().join(changed_urls, "url", "left_semi"),
                    temp_dir,
                )
                rewrites.append(self._word_counts.change(counts))
            self._journal.apply(*rewrites)
        return changes

    def _corrected_counts(
        self, new_articles: DataFrame, old_articles: DataFrame, temp_dir: str
    ) -> DataFrame:
        """Return updated totals for words whose frequency differs between the old and new article versions."""
        signed_content = new_articles.selectExpr("content", "1L AS sign").union(
            old_articles.selectExpr("content", "-1L")
        )
        deltas = (
            explode_words(signed_content, "sign")
            .groupBy(text.normalized("raw_word").alias("word"))
            .agg(F.sum("sign").alias("count"))
            .filter("count != 0")
        )
        deltas = materialize(deltas, temp_dir)
        existing_counts = self.word_counts().join(deltas, "word", "left_semi")
        return (
            existing_counts.unionByName(deltas)
            .groupBy("word")
            .agg(F.sum("count").alias("count"))
        )
