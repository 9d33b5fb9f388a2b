"""Collect text samples and frequent words to the driver for model training, within caller-specified size limits."""

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallymill.llm.words import extract_words
from tallymill.scratch import materialize, temporary_folder

MAX_LABELS = 512

# Texts above this fraction of the byte limit are considered last, so that a few cannot dominate the sample.
_OVERSIZED_SHARE = 1 / 8

# Words longer than this are excluded from the frequent word list.
MAX_WORD_BYTES = 64


def _lookup(mapping: dict, key_column: str) -> Column:
    return (
        F.create_map(*(F.lit(x) for pair in mapping.items() for x in pair))[
            F.col(key_column)
        ]
        if mapping
        else F.lit(None)
    )


def _sample_within_limits(
    hashes_df: DataFrame, rows_per_label: int, bytes_per_label: int
) -> DataFrame:
    """Select the rows with the lowest hash (``lot``) per ``label``, within the row count and total ``size`` limits."""
    label_counts = hashes_df.groupBy("label").count().take(MAX_LABELS + 1)
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"There are more than {MAX_LABELS} labels")
    # Hashes are uniform, so this collects about twice the requested rows for exact selection on the driver.
    fraction = _lookup(
        {label: (2 * rows_per_label + 20) / count for label, count in label_counts},
        "label",
    )
    candidates = hashes_df.where(F.col("lot") / 2.0**64 + 0.5 <= fraction).collect()
    sampled_rows = []
    row_counts = Counter()
    byte_counts = Counter()
    for row in sorted(
        candidates,
        key=lambda row: (row["size"] > _OVERSIZED_SHARE * bytes_per_label, row),
    ):
        if (
            row_counts[row.label] < rows_per_label
            and byte_counts[row.label] + row["size"] <= bytes_per_label
        ):
            sampled_rows.append(row.asDict())
            row_counts[row.label] += 1
            byte_counts[row.label] += row["size"]
    return hashes_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(sampled_rows, to_arrow_schema(hashes_df.schema))
    )


def sample_labelled_texts(
    docs: DataFrame,
    rows_per_label: int,
    bytes_per_label: int,
    labels: DataFrame | None = None,
) -> pa.Table:
    """Return a deterministic random sample of distinct, untruncated ``text`` values per ``label``, within both limits.

    The label comes from ``docs``, or from ``labels`` joined on ``doc_id``. Sampling runs on text hashes, so only the
    selected texts are shuffled. Rows with a null label or empty text are excluded. Raises ``ValueError`` if there are
    more than ``MAX_LABELS`` labels.
    """
    texts_df = docs.withColumns(
        {"lot": F.xxhash64("text"), "size": F.octet_length("text")}
    )
    hashes_df = (
        texts_df if labels is None else texts_df.join(labels, "doc_id")
    ).select("label", "lot", "size")
    valid_df = hashes_df.where(
        F.isnotnull("label") & F.col("size").between(1, bytes_per_label)
    ).distinct()
    with temporary_folder(docs.sparkSession, "sample") as temp_dir:
        sampled_keys_df = _sample_within_limits(
            materialize(valid_df, temp_dir), rows_per_label, bytes_per_label
        )
        sampled_df = texts_df.select("lot", "size", "text").join(
            F.broadcast(sampled_keys_df), ["lot", "size"]
        )
        sample_table = sampled_df.select("lot", "label", "text").distinct().toArrow()
    return sample_table.sort_by(
        [("lot", "ascending"), ("label", "ascending")]
    ).drop_columns("lot")


def get_frequent_words(df: DataFrame, words_per_label: int) -> pa.Table:
    """Return up to ``words_per_label`` of the most frequent words in ``text`` per label, as ``label`` and ``word``.

    The frequency cutoff comes from a histogram, so no task has to sort a vocabulary. Words must occur at least twice.
    """
    words_df = df.where("label IS NOT NULL").select(
        "label", F.explode(extract_words(F.col("text"))).alias("word")
    )
    counts_df = (
        words_df.where(F.octet_length("word") <= MAX_WORD_BYTES)
        .groupBy("label", "word")
        .count()
    )
    with temporary_folder(df.sparkSession, "words") as temp_dir:
        bucketed_df = materialize(
            counts_df.where("count > 1").withColumn(
                "grade", F.expr("int(16 * log2(count))")
            ),
            temp_dir,
        )
        cumulative_counts, min_buckets = Counter(), {}
        for bucket, label, num_words in sorted(
            bucketed_df.groupBy("grade", "label").count().collect(), reverse=True
        ):
            cumulative_counts[label] += num_words
            if cumulative_counts[label] <= words_per_label:
                min_buckets[label] = bucket
        frequent_df = bucketed_df.where(
            F.col("grade") >= _lookup(min_buckets, "label")
        ).select("label", "word")
        return frequent_df.toArrow().sort_by(
            [("word", "ascending"), ("label", "ascending")]
        )
