"""Reassemble articles from dump file lines that arrive out of order.

A new line can extend an article, split one in two or supply the header for orphaned lines. All lines are therefore
retained, and each batch reassembles the line range between the stored headers on either side of its own lines.
Lines and articles are partitioned by file and line number segment, and only the affected segments are read.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.operators.joins import join_summary
from tallymill.operators.text.dumps import assemble_articles
from tallymill.scratch import materialize, temporary_folder
from tallymill.sources.catalog import LINES_SCHEMA
from tallymill.sources.tables import StoredTable
from tallymill.streaming.runner import start

LINES_PER_SEGMENT = 1 << 20

_SEGMENT_KEY = ("file_name", "segment")
_LINE_KEY = ["file_name", "line_no"]
_ARTICLE_SCHEMA = "file_name string, line_no bigint, url string, title string, content string, num_lines bigint"


def _table(spark: SparkSession, path: str, schema: str) -> StoredTable:
    return StoredTable(
        spark, path, f"{schema}, segment bigint", _SEGMENT_KEY, ("line_no",)
    )


def live_articles(spark: SparkSession, output: str) -> DataFrame:
    """Read the articles that ``maintain_articles`` writes under ``output``."""
    return _table(spark, f"{output}/articles", _ARTICLE_SCHEMA).read().drop("segment")


def _find_affected_line_ranges(incoming: DataFrame, articles: StoredTable) -> DataFrame:
    """Return the line range to reassemble in each file.

    ``start`` is the last stored header at or before the batch's first line, and ``stop`` is the first one after its
    last line. Either is null if there is no such header.
    """
    batch_bounds = incoming.groupBy("file_name").agg(
        F.min("line_no").alias("first"), F.max("line_no").alias("last")
    )
    headers = articles.read_partitions(incoming, by=["file_name"]).select(*_LINE_KEY)
    nearest_headers = (
        join_summary(headers, batch_bounds, "file_name")
        .groupBy("file_name")
        .agg(
            F.expr("max(IF(line_no <= first, line_no, NULL))").alias("start"),
            F.expr("min(IF(line_no > last, line_no, NULL))").alias("stop"),
        )
    )
    return batch_bounds.select("file_name").join(nearest_headers, "file_name", "left")


def maintain_articles(
    lines: DataFrame,
    output: str,
    every: str | None = None,
    segment_lines: int = LINES_PER_SEGMENT,
) -> StreamingQuery:
    """Maintain one row per article from the lines seen so far. ``segment_lines`` must not change for an ``output``."""

    def segment_id(line_no_col: str) -> Column:
        return F.call_function("div", line_no_col, F.lit(segment_lines))

    def process_batch(batch: DataFrame, _: int) -> None:
        spark = batch.sparkSession
        line_log = _table(spark, f"{output}/lines", LINES_SCHEMA)
        articles = _table(spark, f"{output}/articles", _ARTICLE_SCHEMA)
        articles.journal().recover()
        # A replayed batch only appends duplicates, which are dropped below.
        line_log.append(batch.withColumn("segment", segment_id("line_no")))
        with temporary_folder(spark, "batch") as scratch_dir:
            line_ranges = materialize(
                _find_affected_line_ranges(batch, articles), scratch_dir
            )
            is_out_of_range = (F.col("segment") < segment_id("start")) | (
                F.col("segment") > segment_id("stop")
            )
            segments = line_log.partition_sizes(line_ranges, by=["file_name"]).join(
                line_ranges, "file_name"
            )
            affected_lines = (
                line_log.read_partitions(
                    segments.filter(~is_out_of_range.eqNullSafe(True))
                )
                .join(line_ranges, "file_name")
                .filter("(line_no < start OR line_no >= stop) IS NOT TRUE")
                .select(*_LINE_KEY, "line")
                .distinct()
            )
            articles.upsert(
                assemble_articles(affected_lines).withColumn(
                    "segment", segment_id("line_no")
                ),
                _LINE_KEY,
            )

    return start(lines, output, process_batch, every)
